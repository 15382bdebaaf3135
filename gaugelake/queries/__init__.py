"""All jobs and reports, exposed as functions of ``(spark, data_dir)`` over a directory of Parquet tables.

The directory is never modified: jobs that write run on a scratch lake initialized from its tables.
Where the result can be expressed in SQL, a ``_SQL`` constant next to the function holds the equivalent DuckDB query.
"""
