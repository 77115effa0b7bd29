"""Predefined jobs for the datasets in :mod:`tabloom.sources.datasets`.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``.
"""
