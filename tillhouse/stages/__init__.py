"""Individual stages of the warehouse jobs, exposed as standalone queries.

They run the same code as the jobs and return the intermediate records after routing, parsing or
a single lookup. Use them to debug unexpected values in an enriched row.
"""
