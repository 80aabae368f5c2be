"""Readers and writers of the datasets, each with a declared schema."""
