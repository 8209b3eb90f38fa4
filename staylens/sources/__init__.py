"""Readers and writers: table folders, monthly CSV files, layer publishing."""
