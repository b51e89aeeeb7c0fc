"""Readers and writers for export files, topics, tables, CSV reports and scratch space."""
