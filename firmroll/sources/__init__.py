"""Readers for deliveries and tables, and the versioned store that loads publish to."""
