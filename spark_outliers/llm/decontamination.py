"""Find and remove benchmark passages in training documents.

The benchmark's word windows form a hash set that every task holds.  Each document's word
windows are looked up in it; a hit is then compared word by word before it counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_outliers.llm.words import NOT_ALPHANUMERIC, Splitter, map_batches, raw_texts, read, windows
from spark_outliers.operators.io import Workspace
from spark_outliers.session import ship_package

WORDS = Splitter(NOT_ALPHANUMERIC, fold_case=True)
WINDOW = 13
BLOCK_WINDOWS = 500_000  # windows held by a task at once, about 60 MB
_HITS = "array<struct<item_id:string,first:int,end:int>>"
_HIT = pa.struct([("item_id", pa.string()), ("first", pa.int32()), ("end", pa.int32())])


def benchmark_windows(benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """Distinct ``item_id, words``: the word hashes of each window of each item, packed.

    An item with fewer words is one window; one without words (or null) has none.
    """
    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, packed = [], []
        for item, (words,) in zip(batch.column("item_id").to_pylist(), WORDS.texts(batch.column("text"))):
            size = min(length, len(words))
            for k in range(len(words) - size + 1 if size else 0):
                ids.append(item)
                packed.append(words[k : k + size].tobytes())
        return pa.RecordBatch.from_pydict({"item_id": pa.array(ids, pa.string()), "words": pa.array(packed, pa.binary())})

    items = benchmark.select(F.col("item_id").cast("string"), "text")
    return map_batches(items, cut, "item_id string, words binary").distinct()


class WindowSet:
    """Windows of one length, sorted by hash, with the items that hold each."""

    def __init__(self, length: int, packed: list[bytes], items: list[list[str]]):
        words = np.frombuffer(b"".join(packed), np.uint64).reshape(-1, length)
        hashes = np.array([windows(row, length)[0] for row in words], np.uint64)
        order = np.argsort(hashes)
        self.length, self.hashes, self.words, self.items = length, hashes[order], words[order], [items[k] for k in order]

    def find(self, words: np.ndarray, hashes: np.ndarray) -> list[tuple[str, int, int]]:
        """``(item, first word, end)`` of every window that occurs, neighbours joined.

        ``hashes`` are those of the text's windows.
        """
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        found: dict[str, list[list[int]]] = {}
        for at in np.flatnonzero(self.hashes[place] == hashes).tolist():
            if np.array_equal(self.words[place[at]], words[at : at + self.length]):
                for item in self.items[place[at]]:
                    runs = found.setdefault(item, [])
                    if runs and at <= runs[-1][1]:
                        runs[-1][1] = at + self.length
                    else:
                        runs.append([at, at + self.length])
        return [(item, *run) for item, runs in found.items() for run in runs]


def mark_hits(docs: DataFrame, benchmark: DataFrame, length: int = WINDOW, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with its ``n_words`` and ``hits``.

    A hit is a run of words covered by windows of one benchmark item.  The windows go to the
    tasks in blocks of bounded size; a benchmark of several blocks is scanned for one block
    after another, and each pass adds its hits to the rows that the one before wrote.
    Null text has no words; items without an id are named by empty text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = Workspace(spark, "decontamination")
    found = benchmark_windows(benchmark, length).groupBy("words").agg(F.collect_list(F.coalesce("item_id", F.lit(""))).alias("items"))
    found = work.save(found, "windows")
    blocks = max(1, -(-found.count() // block_windows))
    marked = docs.select(F.struct("*").alias("row"), F.lit(0).cast("long").alias("n_words"), F.array().cast(_HITS).alias("hits"))
    for k in range(blocks):
        rows = found.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == k).toArrow().to_pandas()
        lengths = rows["words"].map(len) // 8
        sets = spark.sparkContext.broadcast([WindowSet(int(n), own["words"].tolist(), [list(x) for x in own["items"]]) for n, own in rows.groupby(lengths)])
        marked = marked.withColumn("new", _scanner(sets)(F.col("row.text")))
        marked = marked.select("row", F.col("new.n_words").alias("n_words"), F.concat("hits", "new.hits").alias("hits"))
        if k + 1 < blocks:
            marked = work.save(marked, f"block{k}")
            work.drop(f"block{k - 1}")
    return marked


def _scanner(sets):
    @F.arrow_udf(f"struct<n_words:long,hits:{_HITS}>")
    def scan(text: pa.Array) -> pa.Array:
        out = []
        for words, *hashes in WORDS.texts(text, *(s.length for s in sets.value)):
            hits = [{"item_id": i, "first": a, "end": b} for s, own in zip(sets.value, hashes) for i, a, b in s.find(words, own)]
            out.append({"n_words": len(words), "hits": hits})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("hits", pa.list_(_HIT))]))

    return scan


def hit_words(hits: Column) -> Column:
    """How many words the runs in ``hits`` cover together, each once."""
    runs = F.array_sort(F.transform(hits, lambda h: F.struct(h["first"].alias("first"), h["end"].alias("end"))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("covered"))
    step = lambda s, r: F.struct(F.greatest(s["end"], r["end"]).alias("end"), (s["covered"] + F.greatest(F.lit(0), r["end"] - F.greatest(s["end"], r["first"]))).alias("covered"))
    return F.aggregate(runs, start, step, lambda s: s["covered"])


def is_contaminated(n_hit: Column, n_words: Column, share: int = 20) -> Column:
    """Whether at least one in ``share`` words belongs to a benchmark passage."""
    return (n_hit > 0) & (n_hit * share >= n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold benchmark passages; the others unchanged."""
    marked = mark_hits(docs, benchmark)
    return marked.where(~is_contaminated(hit_words(F.col("hits")), F.col("n_words"))).select("row.*")


def remove_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with every benchmark passage cut out of its text; other text is unchanged."""
    @F.arrow_udf("string")
    def cut(text: pa.Array, hits: pa.Array) -> pa.Array:
        def left(whole: pa.StringScalar, raw: np.ndarray, runs: list[dict] | None) -> str | None:
            if not runs:
                return whole.as_py()
            starts, ends = WORDS.spans(raw)
            keep = np.ones(len(raw), bool)
            for run in runs:
                keep[starts[run["first"]] : ends[run["end"] - 1]] = False
            return raw[keep].tobytes().decode()

        return pa.array(map(left, text, raw_texts(text), hits.to_pylist()), pa.string(), size=len(text))

    marked = mark_hits(docs, benchmark)
    return marked.select(*[cut("row.text", "hits").alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    marked = mark_hits(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter(F.transform("hits", lambda h: h["item_id"]), lambda i: i != "")))
    counted = marked.select("row.doc_id", "n_words", hit_words(F.col("hits")).alias("n_hit"), items.alias("items"))
    return counted.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))
