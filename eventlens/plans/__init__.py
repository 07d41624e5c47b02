"""Whole jobs over a folder of tables.

Each function takes a session and the folder holding the input tables
(``<folder>/<table>.parquet``) plus the job's parameters, and returns the
job's result as a DataFrame.  The operators they chain live in
``eventlens.operators``; the command line in ``eventlens.__main__`` runs them
and writes their results.
"""
