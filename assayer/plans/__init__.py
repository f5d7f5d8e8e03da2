"""Batch jobs, with one package per workload.

Each job takes a SparkSession and the directory of its input tables and returns its main result.
Jobs that write additional artifacts (models, reports, files) also take an ``output`` path. All
other arguments are keyword options.
"""
