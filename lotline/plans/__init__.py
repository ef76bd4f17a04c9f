"""Ready-made jobs. Each takes a session and a folder of raw Parquet tables, and returns a DataFrame.

In place of the folder's path, a ``datasets.TableFolder`` also sets the roll year and the cutoff.

A job only wires tables to the operators that do the work. One that stores something takes an optional
``output_root``; without it, a fresh folder in the cluster's shared folder is used. Beside each module,
``<module>_sql.py`` states its results in DuckDB SQL for the tests to compare with.
"""
