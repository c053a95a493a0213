"""Jobs and reports, grouped by subject area.

Most have two forms: a transformation from DataFrames to a DataFrame, and a `(spark, folder)` entry point that runs
it on a folder of raw tables. Entry points that persist their result write to a new work folder; the `write_`
functions take an explicit output path instead. The `.sql` files are equivalent queries in plain SQL.
"""
