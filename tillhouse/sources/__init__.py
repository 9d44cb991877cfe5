"""Readers and parsers for the warehouse's inputs.

Parsers accept both batch and streaming DataFrames and never drop rows. Invalid rows have a rejection
``reason`` and retain their original text in ``raw``. Both columns are null for valid rows.
"""
