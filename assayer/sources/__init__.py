"""Readers and writers for tables, delimited text, images, word vectors, models and job outputs."""
