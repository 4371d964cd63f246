"""Readers and parsers for source tables, CSV files and landed JSON, HTML and RSS responses."""
