"""Remove passages that an earlier document already holds, word for word.

A passage is a window of ``WINDOW`` consecutive words, known by its Rabin-Karp hash.  Spark
counts which hashes start in several documents.  Most windows occur once, so they are sifted
first: every window holds shorter windows, and the smallest of their hashes, its anchor, is
the same wherever the window stands.  Neighbouring windows mostly share their anchor, which
leaves about one anchor per thirteen words to count.  Only windows whose anchor occurs in
several documents are counted themselves.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_outliers.llm.filters import KeyFilter
from spark_outliers.llm.words import BLANKS, Splitter, map_batches, raw_texts, read, windows
from spark_outliers.operators.io import Workspace
from spark_outliers.session import ship_package

WORDS = Splitter(BLANKS, fold_case=False)
WINDOW = 50


def anchors(halves: np.ndarray, length: int) -> np.ndarray:
    """For every window of ``length`` words, the smallest hash among its half-length windows.

    ``halves`` are the hashes of a text's windows of ``length // 2`` words.
    """
    low, reach, width = halves, length - length // 2 + 1, 1
    if len(low) < reach:
        return low[:0]
    while 2 * width <= reach:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    return np.minimum(low[: len(low) - (reach - width)], low[reach - width :])


def _per_document(docs: DataFrame, length: int, choose) -> DataFrame:
    """Distinct ``key, doc_id`` of each document, with keys by ``choose(windows, anchors)``."""
    def list_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashed = WORDS.texts(batch.column("text"), length, length // 2)
        found = [np.unique(choose(whole, anchors(halves, length))) for _, whole, halves in hashed]
        rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
        return pa.RecordBatch.from_pydict({"key": np.concatenate(found).view(np.int64), "doc_id": batch.column("doc_id").take(pa.array(rows))})

    return map_batches(docs.select("doc_id", "text"), list_keys, "key long, doc_id long")


def _in_several(keys: DataFrame) -> DataFrame:
    """Keys that several documents hold, with the smallest ``first`` document."""
    held = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return held.where("first < last").select("key", "first")


def repeated_windows(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """``doc_id, repeats``: hashes of the document's windows that a smaller doc_id also holds."""
    work = Workspace(docs.sparkSession, "repeats")
    shared = KeyFilter(work.save(_in_several(_per_document(docs, length, lambda whole, low: low)).select("key"), "anchors"))
    held = work.save(_per_document(docs, length, lambda whole, low: whole[shared(low)]), "windows")
    later = held.join(_in_several(held), "key").where("doc_id > first")
    return work.save(later.groupBy("doc_id").agg(F.collect_list("key").alias("repeats")), "repeats")


def kept_words(raw: np.ndarray, repeats: np.ndarray, length: int) -> np.ndarray:
    """Which words stay: those outside the maximal runs of repeated windows."""
    words = WORDS.hashes(raw)
    starts = np.flatnonzero(np.isin(windows(words, length), np.asarray(repeats, np.int64).view(np.uint64)))
    change = np.zeros(len(words) + 1, np.int64)
    change[starts] += 1
    change[starts + length] -= 1
    return np.cumsum(change[:-1]) == 0


def without_repeats(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages cut out; texts that lose words are joined by blanks.

    Windows are judged on the input, so what is left may hold new repeats.  Texts without
    repeats, null texts and rows without a doc_id stay as they are.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("string")
    def cut(text: pa.Array, repeats: pa.Array) -> pa.Array:
        out = []
        for whole, raw, own in zip(text.to_pylist(), raw_texts(text), repeats.to_pylist()):
            if own:
                words = raw.tobytes().split()
                whole = b" ".join([w for w, keep in zip(words, kept_words(raw, own, length)) if keep]).decode()
            out.append(whole)
        return pa.array(out, pa.string())

    found = repeated_windows(docs, length).withColumnRenamed("doc_id", "_id")
    joined = docs.join(found, docs["doc_id"] == found["_id"], "left")
    return joined.select(*[cut(docs["text"], found["repeats"]).alias(c) if c == "text" else docs[c] for c in docs.columns])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to passages of earlier documents, and what is left."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    ship_package(spark)

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept_sha256:string>")
    def digest(text: pa.Array, repeats: pa.Array) -> pa.Array:
        out = []
        for raw, own in zip(raw_texts(text), repeats):
            words = raw.tobytes().split()
            kept = words
            if own.is_valid:
                stays = kept_words(raw, own.values.to_numpy(), WINDOW)
                kept = [w for w, keep in zip(words, stays) if keep]
            out.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept_sha256": hashlib.sha256(b" ".join(kept)).hexdigest()})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())]))

    return docs.join(repeated_windows(docs), "doc_id", "left").select("doc_id", digest("text", "repeats").alias("d")).select("doc_id", "d.*")
