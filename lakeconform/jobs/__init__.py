"""Built-in jobs. Each takes a SparkSession and an input table directory (see ``inputs``) and returns a DataFrame.

Jobs that write data also accept an output directory, ``out``, which defaults to a new directory in the session's
shared scratch space. Jobs that also accept ``dates`` can run incrementally against the same ``out``, processing only
the drops for those dates.

Each ``*_sql`` module is an independent DuckDB SQL implementation of the matching job module, used as a cross-check.
"""
