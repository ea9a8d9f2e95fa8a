"""Batch jobs that read the tables in a folder, apply operators and publish the results."""
