"""Accounting controls that flag postings, master data and loads for review."""
