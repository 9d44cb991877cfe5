"""Sinks for JSON outputs, keyed tables and scratch directories.

Every write goes to a new directory that is committed atomically. Nothing is overwritten, so
readers and retried jobs never see a partial write.
"""
