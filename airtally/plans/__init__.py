"""Batch layer jobs and reports, with one package per subject area.

Each module defines its logic as functions of DataFrames or tables, followed by the queries that run it on a
dataset directory. The queries take ``(spark, data_dir)`` and are exposed through ``airtally report``.
"""
