"""Readers and writers for tables, CSV files, JSON documents and boundary archives."""
