"""Preparing training text at scale: token files, filters, near duplicates, search and packing."""
