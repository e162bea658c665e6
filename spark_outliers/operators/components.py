"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_outliers.operators.io import Workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, comp)`` for every node of ``edges`` (``src``, ``dst``); comp = smallest node.

    Each round gives a node the smallest label among its neighbours and its own, then jumps
    every label to its label's label, which roughly halves path lengths per round.  Labels
    are written to the shared folder each round, which cuts the lineage; superseded rounds
    are removed.  It ends when a round moves no label: labels only fall, so it always ends.
    Edges with a null end are ignored; without edges the result is empty.
    """
    work = Workspace(edges.sparkSession, "components")
    forward = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    both = work.save(forward.union(forward.select("dst", "src")).distinct(), "edges")
    labels = work.save(both.groupBy(F.col("src").alias("node")).agg(F.min(F.least("src", "dst")).alias("comp")), "round0")
    done = 0
    while True:
        offers = both.join(labels.withColumnRenamed("node", "dst"), "dst").select(F.col("src").alias("node"), "comp", F.lit(None).cast(labels.schema["comp"].dataType).alias("old"))
        merged = labels.select("node", "comp", F.col("comp").alias("old")).unionByName(offers).groupBy("node").agg(F.min("comp").alias("comp"), F.min("old").alias("old"))
        # Written first, both sides of the next join are plain tables, and Spark can split the rows
        # of a large component over tasks.
        merged = work.save(merged, f"merged{done + 1}")
        jumps = merged.select(F.col("node").alias("comp"), F.col("comp").alias("jump"))
        moved = merged.join(jumps, "comp", "left").select("node", F.least("comp", "jump").alias("comp"), "old")
        labels = work.save(moved.select("node", "comp", (F.col("comp") != F.col("old")).alias("moved")), f"round{done + 1}")
        work.drop(f"round{done}", f"merged{done + 1}")
        done += 1
        if labels.where("moved").isEmpty():
            work.drop("edges")
            return labels.select("node", "comp")
        labels = labels.select("node", "comp")
