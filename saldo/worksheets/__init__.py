"""Worksheets: queries that expose intermediate steps of the period close, for tracing data lineage."""
