"""Predefined queries. Each takes a session and a directory of input tables and returns a DataFrame.

Queries that write output also take ``out_dir``, which defaults to a new scratch directory.
Dates and lists default to the worked example in :mod:`minutebook.plans.example`. Each module has a
sibling ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
