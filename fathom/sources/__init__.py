"""Readers and writers for tables, files, databases and the catalog."""
