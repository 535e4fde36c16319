"""Schedulable batch jobs. Each reads a data folder, writes its outputs and returns its main result.

A job takes ``(spark, data_dir, output_dir)``. If ``output_dir`` is omitted, it writes to a new folder under
``spark.checkpoint.dir``. A job only overwrites its own tables in the output folder.
"""
