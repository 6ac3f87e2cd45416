"""Batch jobs.

Each job takes a session and the folder of the input tables and returns a DataFrame. Jobs that
store something also take ``out_dir``; without it they use a new folder on shared storage.
A module named ``*_sql`` states the results of its neighbour in DuckDB SQL, for the tests.
"""
