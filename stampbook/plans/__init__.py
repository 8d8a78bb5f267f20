"""Batch jobs, grouped by domain.

A job is a function `(spark, data_dir, **options)` that returns its result as a DataFrame. It reads
the warehouse in `data_dir` and passes the tables to plain DataFrame transformations, which can also
be used on their own. Jobs that write output take a `target`. If it is omitted, they do a trial run
into a scratch directory that lasts until the session ends. The same applies to `rejects_dir`, the
directory for rejected records and data quality reports.
"""
