"""Readers: stored tables, raw CSV text, CSV files, JSON feeds and JDBC."""
