"""Readers and writers for tables, uploaded files, published files and scratch storage."""
