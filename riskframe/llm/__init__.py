"""Preparing text for training language models: archives, filters, search and packing."""
