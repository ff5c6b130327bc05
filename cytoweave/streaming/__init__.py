"""Structured Streaming jobs that incrementally update stored tables as sequencing data arrives."""
