"""Batch jobs. Each ``run_*`` function takes a SparkSession and paths, and writes its results."""
