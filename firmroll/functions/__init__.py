"""Column expressions for the fields of a company record. All of them run inside the JVM."""
