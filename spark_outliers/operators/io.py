"""Materialising results as written tables, which also cuts their lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back from there."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """The intermediate tables of one run, in a new folder below the shared checkpoint folder.

    ``save`` writes a table and reads it back: the data is computed once, survives the loss
    of an executor, and gives the optimizer real sizes.  ``drop`` removes a table that this
    object wrote, once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, label: str):
        from spark_outliers.session import scratch_path

        self.spark = spark
        self.root = scratch_path(spark, label)
        self.names: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        table = write_table(df, f"{self.root}/{name}")
        self.names.add(name)
        return table

    def drop(self, *names: str) -> None:
        jvm = self.spark.sparkContext._jvm
        for name in self.names.intersection(names):
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self.names.discard(name)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and return it read back."""
    return Workspace(df.sparkSession, label).save(df, "table")
