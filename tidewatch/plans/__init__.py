"""Predefined queries over a directory of stored feeds, each a function of ``(spark, data_dir)``.

End-to-end queries replay the stored rows to a job as files or messages, run the job and read back
its output. A ``*_SQL`` constant next to a query is its reference implementation in DuckDB SQL;
the tests compare the two results.
"""
