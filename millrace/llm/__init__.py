"""Preparation of training data for language models: filters, duplicate removal, mixing, encoding and archives."""
