"""Readers for the plant's inputs: tables, files and raw lines."""
