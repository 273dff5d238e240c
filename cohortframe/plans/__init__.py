"""Batch jobs, grouped by domain. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output also take an ``output_dir`` (see ``sources.run.Run``). Jobs that can read a dataset directory
also take a ``dataset_root`` (see ``sources.inputs.Inputs``). The ``.sql`` file next to a job is an independent DuckDB
reference implementation; the tests compare the two results.
"""
