"""Predefined queries over a data folder, exposed as functions of ``(spark, data_dir)``.

Each module has a matching ``_sql`` module with equivalent queries in plain DuckDB SQL. The tests compare their
results.
"""
