"""Named jobs: each takes a SparkSession and the folder of landed tables.

These are the entry points a scheduler calls.  Each reads the landed
Parquet tables of one folder, runs its plan and returns the result
DataFrame; jobs that own a warehouse table also write it.
"""
