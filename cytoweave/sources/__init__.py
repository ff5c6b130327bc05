"""Readers and writers for input tables, incoming count matrix directories and saved results."""
