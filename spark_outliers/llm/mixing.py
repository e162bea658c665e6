"""Mix documents of several sources to target weights by systematic sampling.

Within a source every document has the same expected number of copies, its source's target
divided by its source's size.  The prefix sum of the expected copies, moved by one random
offset per source, crosses whole numbers; a document is taken once per crossing.  Documents
are laid out by size, so the words taken from a source differ from its target by less than
the size of its longest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_outliers.llm.words import read
from spark_outliers.operators.io import Workspace

_BITS = 24  # expected copies are whole multiples of 2**-24, so that sums are exact


def word_count(text: Column) -> Column:
    """Number of runs of non-blank characters; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Per source: ``source, source_size, target`` in words.

    Sources in code point order, null last, take the weights in turn and share the total
    size by them.  No target exceeds ``max_repeats`` times its source's size; what is above
    goes to the other sources by weight.  So a target is ``min(cap, level * weight)`` for one
    common level, the largest among the levels left after fixing the smallest caps first.
    One row per source is ranked here, never the documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    totals = totals.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
    totals = totals.withColumn("_cap", F.col("source_size") * float(max_repeats))
    rising = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    fixed = F.coalesce(F.sum("_cap").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    shared = F.sum("_weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = totals.withColumn("_level", (F.sum("source_size").over(everything) - fixed) / shared)
    target = F.least("_cap", F.max("_level").over(everything) * F.col("_weight"))
    return totals.select("source", "source_size", target.alias("target"))


def mix_sizes(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """Decide how often the mix takes each document of ``sizes`` (``doc_id, source, size``).

    Adds ``source_size, target`` (words of the document's source) and ``copies``.  A source
    without words gives no copies.  Repeated rows are sampled as separate documents; a column
    ``_row`` that tells them apart is kept.  The
    layout is a range partition by source, size and id, so a source holding most documents
    is spread over many tasks; only one total per task and source is summed across tasks.
    """
    work = Workspace(sizes.sparkSession, "mixing")
    row = [c for c in sizes.columns if c == "_row"]
    sizes = work.save(sizes.select("doc_id", "source", "size", *row), "sizes")
    targets = work.save(source_targets(sizes, weights, max_repeats), "targets").withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") * 2**_BITS)).otherwise(0).cast("long")
    rated = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn("_rate", rate)
    dealt = rated.repartitionByRange("source", "size", "doc_id", *row).withColumn("_part", F.spark_partition_id())
    upto = Window.partitionBy("_part", "source").orderBy("size", "doc_id", *row).rowsBetween(Window.unboundedPreceding, 0)
    summed = work.save(dealt.withColumn("_upto", F.sum("_rate").over(upto)), "summed")

    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = summed.groupBy("_part", "source").agg(F.max("_upto").alias("_all")).select(F.col("_part").alias("_p"), F.col("source").alias("_s"), F.coalesce(F.sum("_all").over(before), F.lit(0)).alias("_start"))
    starts = work.save(starts, "starts")
    offset = F.pmod(F.xxhash64(F.col("source"), F.lit(seed)), F.lit(2**_BITS))
    end = F.col("_start") + F.col("_upto") + offset
    copies = F.shiftright(end, _BITS) - F.shiftright(end - F.col("_rate"), _BITS)
    placed = summed.join(starts, (F.col("_part") == F.col("_p")) & F.col("source").eqNullSafe(F.col("_s")))
    return placed.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), *row)


def mix_documents(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as the mix takes it, columns kept.

    Ids can be missing or shared, so a row is known by its place in the files it is stored in.
    Documents that are not read straight from files are written first.  Any column names are fine.
    """
    try:
        place = docs.metadataColumn("_metadata")
        docs.select(place["row_index"])
    except AnalysisException:
        docs = Workspace(docs.sparkSession, "mixed").save(docs, "documents")
        place = docs.metadataColumn("_metadata")
    row = F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("at"))
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), row.alias("_row"))
    taken = mix_sizes(sizes, weights, max_repeats, seed).where("copies > 0").select("_row", "copies")
    whole = docs.select(row.alias("_row"), F.struct(*[docs[c] for c in docs.columns]).alias("_document"))
    repeats = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return whole.join(taken, "_row").select("_document", repeats.alias("_copy")).select("_document.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix of all documents takes from each of them."""
    docs = read(spark, data_dir, "documents")
    mixed = mix_sizes(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
