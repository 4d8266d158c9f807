"""Read-only reports on the tables. Each report takes DataFrames and returns a DataFrame.

Reports on the master treat each row as a case, even if its ref is duplicated. ``functions.timelines``
defines a case's steps and amounts, and ``functions.states`` defines its flow. Strings are compared
exactly, nulls form their own group, and days are elapsed time divided by 24 hours. The files in
``sql/`` contain equivalent DuckDB queries, which the tests use as reference implementations.
"""
