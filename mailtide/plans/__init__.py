"""Batch jobs.

A job takes a session, the folder that holds the tables and optional ``Settings``. It reads its
tables, commits any changes to the store, and returns its result as a DataFrame. A module named
``<jobs>_sql`` states the same results in DuckDB SQL, which the tests compare the jobs with.
"""
