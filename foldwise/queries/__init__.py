"""Predefined queries over a folder containing the tables in ``foldwise.sources.tables``.

Each takes (spark, folder) and returns a DataFrame. Those that also write files put them in a new
folder under ``spark.checkpoint.dir``; call the job in ``foldwise.plans`` to set the output path.

Each ``*_SQL`` constant is a brute-force reference implementation of the preceding query in DuckDB
SQL. The tests compare the two results; Spark never runs the reference SQL.
"""
