"""Steps of a job kept as Parquet in the shared checkpoint folder.

A stored step is read back by later steps, so it is computed once and a lost
executor costs only the tasks that were running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkgraph.session import new_run_dir


class Steps:
    """Tables of one run of a job, each below the run's own folder."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_run_dir(spark, job)

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write a step and return it as a table that no longer depends on its inputs."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
