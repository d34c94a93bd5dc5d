"""Readers and writers for typed tables, CSV files, scratch space and published output."""
