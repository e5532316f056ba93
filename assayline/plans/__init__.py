"""Batch jobs and reports.

Each module provides DataFrame transformations, each with a corresponding query function that takes
``(spark, data_dir)`` and reads the input tables from that directory.
"""
