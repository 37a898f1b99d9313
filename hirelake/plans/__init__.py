"""Predefined queries. Each takes a session and a directory of input tables and returns a DataFrame.

Queries that publish output write to a new directory under ``spark.checkpoint.dir``. To choose
the output directory, call the jobs in ``hirelake.jobs`` and ``hirelake.streaming``.
"""
