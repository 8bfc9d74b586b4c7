"""Readers and writers for input tables, line-delimited files, published outputs and persistent tables."""
