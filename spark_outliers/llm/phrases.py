"""Mine phrases whose words stand together more often than their parts explain.

Most n-grams of a corpus occur once, so they are sifted before they are counted.  Each n-gram
falls into a hash partition, and every task writes one small summary per partition.  The
summaries of a partition are merged as Misra and Gries do: a summary with too many counters takes
the same number off each.  It has room for more counters than the partition's n-grams divided by
``min_count``, so it takes off less than ``min_count`` in all and loses no n-gram that is frequent
enough.  Where common n-grams make a partition larger than that, its summary grows instead.  A
second pass over the texts counts exactly what survived, by its words and not by its hash.

Languages are judged apart; texts without one count as ``und``.  Null and empty texts and texts
without words add nothing, repeated rows count each time, and an empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_outliers.llm.filters import KeyFilter
from spark_outliers.llm.words import Splitter, mix, raw_texts, read, windows
from spark_outliers.operators.io import Workspace
from spark_outliers.session import ship_package

BREAKS = b".,;:!?\n\x0b\x0c\r"  # no phrase runs across these
WORDS = Splitter(b" \t" + BREAKS, fold_case=True)
CHUNK = 1 << 22  # bytes of text worked on at once
PART = 1 << 24  # bytes of text whose n-grams make one hash partition
SLICES = 64  # of each language's phrases, ranked apart before they are ranked together

_BREAK = np.zeros(256, bool)
_BREAK[list(BREAKS)] = True


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    """Texts of one language joined by line breaks, about ``CHUNK`` bytes at a time."""
    held: dict[str, list[np.ndarray]] = {}
    sizes: dict[str, int] = {}
    for lang, raw in zip(batch.column("lang").to_pylist(), raw_texts(batch.column("text"))):
        held.setdefault(lang, []).append(raw)
        sizes[lang] = sizes.get(lang, 0) + len(raw)
        if sizes[lang] > CHUNK:
            yield lang, np.frombuffer(b"\n".join(held.pop(lang)), np.uint8)
            del sizes[lang]
    for lang, texts in held.items():
        yield lang, np.frombuffer(b"\n".join(texts), np.uint8)


def _ngrams(lang: str, raw: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1, the first words of all n-grams within pieces, and their hashes."""
    words = WORDS.hashes(raw)
    piece = np.cumsum(_BREAK[raw], dtype=np.int32)[WORDS.spans(raw)[0]]
    salt = np.uint64(xxhash.xxh64_intdigest(lang))
    for n in range(1, longest + 1):
        at = np.flatnonzero(piece[n - 1 :] == piece[: max(0, len(piece) - n + 1)])
        yield at, mix(windows(words, n)[at] ^ salt)


def _joined(raw: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words in lower case with one blank between, and where each starts and ends."""
    starts, ends = WORDS.spans(raw)
    kept = WORDS.inside[raw]
    text = np.where(kept, raw, np.uint8(ord(" ")))
    kept[ends[ends < len(raw)]] = True
    last = np.cumsum(ends - starts + 1) - 1
    return text[kept].tobytes().lower(), last - (ends - starts), last


class Summary:
    """A Misra-Gries summary that keeps every key counted ``min_count`` times or more.

    Counts stop at ``min_count``, since no such key can fall out any more.  Each key and its count
    share one number, so that they are sorted in place.
    """

    def __init__(self, min_count: int, capacity: int):
        self.min_count, self.capacity, self.taken = min_count, capacity, 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.uint32)
        self.new: list[np.ndarray] = []
        self.waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.new.append(keys.astype(np.uint64) << np.uint64(32) | np.minimum(counts, self.min_count).astype(np.uint64))
        self.waiting += len(keys)
        if self.waiting > self.capacity:
            self._merge()

    def _merge(self) -> None:
        pairs = np.concatenate([self.keys.astype(np.uint64) << np.uint64(32) | self.counts, *self.new])
        self.new, self.waiting = [], 0
        pairs.sort()
        keys = (pairs >> np.uint64(32)).astype(np.uint32)
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
        pairs &= np.uint64(0xFFFFFFFF)
        counts = np.add.reduceat(pairs, first) if len(first) else pairs
        self.keys, self.counts = keys[first], np.minimum(counts, self.min_count).astype(np.uint32)
        while len(self.keys) > self.capacity:
            less = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            if self.taken + less >= self.min_count:
                self.capacity *= 2
                continue
            self.taken += less
            left = self.counts > less
            self.keys, self.counts = self.keys[left], self.counts[left] - np.uint32(less)

    def frequent(self) -> np.ndarray:
        """Keys that may have been added ``min_count`` times; none that was is missing."""
        self._merge()
        return self.keys[self.counts + np.uint32(self.taken) >= self.min_count]


def _place(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """An n-gram's hash partition, and its name there."""
    return hashes % np.uint64(parts), (hashes >> np.uint64(32)).astype(np.uint32)


def _key(part: np.ndarray, name: np.ndarray) -> np.ndarray:
    return mix((name.astype(np.uint64) << np.uint64(32)) | part)


def _surviving(docs: DataFrame, longest: int, min_count: int, parts: int) -> DataFrame:
    """``key`` of each n-gram that can occur ``min_count`` times, and of few others."""
    capacity = longest * PART // 2 // min_count + 1  # a word and its separator take two bytes or more
    small = np.min_scalar_type(min_count)

    def summary(hashes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        part, name = _place(hashes, parts)
        order = np.argsort(part, kind="stable")
        own, first = np.unique(part[order], return_index=True)
        spans = [order[a:b] for a, b in zip(first.tolist(), [*first[1:].tolist(), len(order)])]
        columns = [[x[s].tobytes() for s in spans] for x in (name, np.minimum(counts, min_count).astype(small))]
        return pa.RecordBatch.from_pydict({"part": own.astype(np.int32), "names": pa.array(columns[0], pa.binary()), "counts": pa.array(columns[1], pa.binary())})

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, raw in _chunks(batch):
                for _, hashes in _ngrams(lang, raw, longest):
                    yield summary(*np.unique(hashes, return_counts=True))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, Summary] = {}
        for batch in batches:
            for part, names, counts in zip(*batch.columns):
                merged.setdefault(part.as_py(), Summary(min_count, capacity)).add(np.frombuffer(names.as_buffer(), np.uint32), np.frombuffer(counts.as_buffer(), small))
        for part, summary in merged.items():
            yield pa.RecordBatch.from_pydict({"key": _key(np.uint64(part), summary.frequent()).view(np.int64)})

    summaries = docs.mapInArrow(summarize, "part int, names binary, counts binary")
    return summaries.repartitionById(parts, "part").mapInArrow(merge, "key long")


def ngram_counts(docs: DataFrame, longest: int = 3, min_count: int = 10) -> DataFrame:
    """``lang, size, phrase, f``: how often each n-gram of up to ``longest`` words occurs.

    Those below ``min_count`` are left out.  The row of size 0 holds all words of a language.
    """
    ship_package(docs.sparkSession)
    work = Workspace(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART
    shared = KeyFilter(work.save(_surviving(texts, longest, min_count, parts), "surviving"))

    def rows(lang: str, size: int, phrases: list[bytes], counts: np.ndarray) -> pa.RecordBatch:
        columns = [pa.repeat(lang, len(phrases)), pa.repeat(np.int32(size), len(phrases)), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "size", "phrase", "f"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, raw in _chunks(batch):
                text, starts, ends = _joined(raw)
                yield rows(lang, 0, [b""], np.array([len(starts)]))
                for n, (at, hashes) in enumerate(_ngrams(lang, raw, longest), 1):
                    own = np.flatnonzero(shared(_key(*_place(hashes, parts))))
                    _, first, counts = np.unique(hashes[own], return_index=True, return_counts=True)
                    first = at[own[first]]
                    yield rows(lang, n, [text[a:b] for a, b in zip(starts[first].tolist(), ends[first + n - 1].tolist())], counts)

    counted = texts.mapInArrow(count, "lang string, size int, phrase string, f long")
    total = counted.groupBy("lang", "size", "phrase").agg(F.sum("f").alias("f"))
    return work.save(total.where((F.col("f") >= min_count) | (F.col("size") == 0)), "counts")


def _part(words: str, first: str, size: str) -> str:
    return f"array_join(slice({words}, {first}, {size}), ' ')"


def collocations(docs: DataFrame, longest: int = 3, min_count: int = 10, absorbed: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a`` times is cut in two where its parts, occurring ``l`` and ``r``
    times, explain it best; its score is ``a * a / (l * r)`` in millionths, rounded down.  A phrase
    gives way to a longer one that holds at least ``absorbed`` percent of its occurrences.  ``n``
    is the number of words of the language.
    """
    counts = ngram_counts(docs, longest, min_count)
    found = counts.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = found.select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr(_part("words", "1", "k")).alias("first"), F.expr(_part("words", "k + 1", "size - k")).alias("rest"))
    held = counts.where("size > 0")
    cuts = cuts.join(held.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(held.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    # Whole numbers of up to 38 digits keep the products exact.
    exact = {c: f"cast({c} as decimal(15, 0))" for c in "alr"}
    score = F.expr(f"cast(1000000 as decimal(7, 0)) * {exact['a']} * {exact['a']} div ({exact['l']} * {exact['r']})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inside = found.where("size > 2").select("lang", "a", "words", "size", F.explode(F.expr("sequence(2, size - 1)")).alias("m"))
    inside = inside.select("lang", "a", "words", "m", F.explode(F.expr("sequence(1, size - m + 1)")).alias("k"))
    longer = inside.groupBy("lang", F.expr(_part("words", "k", "m")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {absorbed} * a")

    # A language can hold most phrases, so the best of each slice are found first.
    ranked = kept.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(SLICES)))
    for keys in (["lang", "slice"], ["lang"]):
        best = Window.partitionBy(*keys).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    words = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of the documents in each language."""
    return collocations(read(spark, data_dir, "documents"))
