"""Readers and writers for tables, dump files, training files and vector files."""
