"""Batch jobs that repair, restore, compact and export the warehouse.

Each job writes to ``target`` or to the warehouse at ``root``. If no location is given, it writes to the
shared scratch directory, where the result is kept until the application ends.
"""
