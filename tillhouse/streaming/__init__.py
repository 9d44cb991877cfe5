"""Structured Streaming jobs that keep the warehouse up to date.

Each job has its own checkpoint and writes only its own outputs, so jobs can be started,
stopped and replayed independently. Each also has a wrapper function taking ``(spark, data_dir)`` that
runs it on a directory of tables and returns its output.
"""
