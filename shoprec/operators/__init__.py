"""Transformations of reviews and the catalog: parsing, profiling, indexing and splitting."""
