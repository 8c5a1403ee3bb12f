"""Streaming jobs.

They have the same signature as the batch jobs and return the tables they maintain.

Late data is accepted indefinitely, so a watermark could never evict state. Unbounded state, such
as the messages already processed, is therefore kept in the store's Parquet tables rather than in
executor memory.
"""
