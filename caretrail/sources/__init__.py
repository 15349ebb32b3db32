"""Readers, writers and schemas for input files, extracts and stored tables."""
