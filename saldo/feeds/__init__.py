"""Validation and ingestion of the detail layer's six CSV feeds."""
