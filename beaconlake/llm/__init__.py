"""Preparing text collections for training language models: filters, near-duplicate removal, mixing, formats."""
