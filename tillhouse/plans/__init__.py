"""The warehouse's transformations, as functions from DataFrames to DataFrames.

Streaming jobs apply them to each micro-batch, and batch jobs to whole tables.
"""
