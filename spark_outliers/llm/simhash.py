"""Group documents by SimHash fingerprints that differ in a few bits, by a general pigeonhole rule.

If two fingerprints differ in at most ``RADIUS`` bits, and disjoint segments of the bits have
thresholds so that ``threshold + 1`` sums to ``RADIUS + 1``, then in some segment they differ in
no more bits than its threshold.  Segments and thresholds are chosen for the corpus at hand.
Correlated bits are laid side by side, so that a segment holds what they have in common.  The
number of pairs that would meet in a segment is estimated from how often each value of eight
bits occurs among all fingerprints, and dynamic programming picks the cheapest plan: short
segments that must be equal for few documents, longer ones that may differ for many.

Each fingerprint is then put into the buckets of its segments.  Fingerprints that meet are
compared whole, and a bucket gives only the links that hold its groups together, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_outliers.llm.words import map_batches, raw_texts, read
from spark_outliers.operators.components import connected_components
from spark_outliers.operators.io import Workspace
from spark_outliers.session import ship_package

SHINGLE = 3
SEED = 42
BITS = 64
RADIUS = 3
BLOCK = 8  # bits whose values are counted together
PROBE_COST = 100  # moving a row costs as much as comparing so many pairs
CROWD = 4096  # fingerprints of a bucket that one task compares with each other
FEW = 16  # buckets up to this size are compared together

Segment = tuple[int, int, int]  # first bit, bit after the last, threshold


def fingerprint(raw: np.ndarray) -> int:
    """A text's fingerprint: each bit by majority over its word shingles; 0 without words."""
    words = raw.tobytes().lower().split()
    if not words:
        return 0
    text = b" ".join(words)
    starts = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    n = max(1, len(words) - SHINGLE + 1)
    ends = starts[-n:] - 1
    hashes = np.array([xxhash.xxh64_intdigest(text[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends.tolist())], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for k in range(0, n, 1 << 16):
        ones += _bits(hashes[k : k + (1 << 16)]).sum(axis=0, dtype=np.int64)
    return int(_numbers(2 * ones[None] > n)[0])


def _bits(numbers: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _numbers(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view(np.uint64)[:, 0]


def _counted(prints: DataFrame, count, size: int) -> np.ndarray:
    """The sum over all fingerprints of ``count(bits)``, an array of ``size`` numbers."""
    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = count(_bits(batch.column("print").to_numpy().view(np.uint64)))
        own = np.flatnonzero(found)
        return pa.RecordBatch.from_pydict({"at": own, "n": found[own]})

    sums = map_batches(prints.select("print"), each, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size)
    out[sums["at"].to_numpy()] = sums["n"].to_numpy()
    return out


def arranged(together: np.ndarray, n: int) -> list[int]:
    """All bits, with correlated ones side by side; ``together`` counts where both are set."""
    share = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    close = np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    order = [int(close.sum(axis=0).argmax())]
    while len(order) < BITS:
        near = close[order[-(len(order) % BLOCK or BLOCK) :]].sum(axis=0)
        near[order] = -1
        order.append(int(near.argmax()))
    return order


def plan(counts: np.ndarray, radius: int = RADIUS) -> list[Segment]:
    """The cheapest segments for fingerprints whose blocks take their values ``counts`` times."""
    n = max(1.0, counts[0].sum())
    values = np.arange(1 << BLOCK)
    apart = np.bitwise_count(values[:, None] ^ values)
    spread = [[float(c @ (apart == d) @ c) / n**2 for d in range(BLOCK + 1)] for c in counts]
    blocks = len(counts)
    best: dict[tuple[int, int], tuple[float, list[Segment]]] = {(0, 0): (0.0, [])}
    for end in range(1, blocks + 1):
        for total in range(radius + 2):
            options = [best[end - 1, total]] if (end - 1, total) in best else []
            chance = np.ones(1)
            for start in range(end - 1, -1, -1):
                chance = np.convolve(chance, spread[start])
                width = (end - start) * BLOCK
                for threshold in range(total):
                    if (start, total - threshold - 1) in best:
                        cost, segments = best[start, total - threshold - 1]
                        probes = n * sum(comb(width, k) for k in range(threshold + 1))
                        pairs = n * n / 2 * chance[: threshold + 1].sum()
                        options.append((cost + PROBE_COST * probes + pairs, [*segments, (start * BLOCK, end * BLOCK, threshold)]))
            if options:
                best[end, total] = min(options)
    return best[blocks, radius + 1][1]


def probes(prints: np.ndarray, segment: Segment) -> Iterator[np.ndarray]:
    """The buckets of each fingerprint in a segment: its own value, and those near it."""
    first, end, threshold = segment
    own = (prints >> np.uint64(first)) & np.uint64((1 << (end - first)) - 1)
    for k in range(threshold + 1):
        for flipped in combinations(range(end - first), k):
            yield own ^ np.uint64(sum(1 << b for b in flipped))


def spanning_links(prints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Positions ``a`` and ``b`` of linked fingerprints, just enough to connect each group."""
    left = np.arange(len(prints))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            a = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[a]) <= RADIUS
            if near.any():
                yield int(a), left[near]
                reached.extend(left[near])
                left = left[~near]


def bucket_links(buckets: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Linked positions within runs of equal ``buckets``."""
    starts = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]]))
    sizes = np.diff([*starts, len(buckets)])
    few = np.repeat(sizes <= FEW, sizes)
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for step in range(1, min(FEW, len(buckets))):
        near = np.flatnonzero(few[:-step] & (buckets[:-step] == buckets[step:]) & (np.bitwise_count(prints[:-step] ^ prints[step:]) <= RADIUS))
        a.append(near)
        b.append(near + step)
    for start, size in zip(starts[sizes > FEW].tolist(), sizes[sizes > FEW].tolist()):
        for at, others in spanning_links(prints[start : start + size]):
            a.append(np.full(len(others), start + at))
            b.append(start + others)
    return np.concatenate(a), np.concatenate(b)


def _links(met: DataFrame) -> DataFrame:
    """``src, dst`` of linked rows; ``met`` is sorted so that the rows of a bucket follow each other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            whole, held = _cut(rows)
            if whole.num_rows:
                yield _linked(whole)
        if held is not None and held.num_rows:
            yield _linked(held)

    return met.mapInArrow(run, "src long, dst long")


def _buckets(rows: pa.Table) -> np.ndarray:
    """A number for each row that changes where the bucket does."""
    columns = [rows[c].to_numpy() for c in ("segment", "bucket", "low", "high")]
    return np.cumsum(np.concatenate([[0], np.any([c[1:] != c[:-1] for c in columns], axis=0)]))


def _cut(rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    """The buckets that are complete, and the last one, which may go on."""
    if not rows.num_rows:
        return rows, rows
    buckets = _buckets(rows)
    last = int(np.searchsorted(buckets, buckets[-1]))
    return rows.slice(0, last), rows.slice(last)


def _linked(rows: pa.Table) -> pa.RecordBatch:
    a, b = bucket_links(_buckets(rows), rows["print"].to_numpy().view(np.uint64))
    first = rows["first"].to_numpy()
    return pa.RecordBatch.from_pydict({"src": first[a], "dst": first[b]})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, print, component_id`` of every document.

    ``component_id`` is the smallest doc_id that a chain of fingerprints reaches, each at most
    ``RADIUS`` bits from the next.  Documents without words have the fingerprint 0 and are linked
    like any other.  Rows without a doc_id link nothing; they have the component of documents with
    their fingerprint, or null.  Repeated rows each have a row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = Workspace(spark, "simhash")

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = np.array([fingerprint(raw) for raw in raw_texts(batch.column("text"))], np.uint64)
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "print": prints.view(np.int64)})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = work.save(map_batches(texts, describe, "doc_id long, print long"), "prints")
    prints = work.save(described.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("first")), "distinct")

    both = _counted(prints, lambda bits: (bits.T.astype(np.float32) @ bits.astype(np.float32)).astype(np.int64).ravel(), BITS * BITS)
    order = arranged(both.reshape(BITS, BITS), prints.count())
    values = np.arange(BITS // BLOCK) << BLOCK
    by_block = lambda bits: np.bincount((np.packbits(bits[:, order], axis=1, bitorder="little") + values).ravel(), minlength=BITS // BLOCK << BLOCK)
    segments = plan(_counted(prints, by_block, BITS // BLOCK << BLOCK).reshape(BITS // BLOCK, -1))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            laid = _numbers(_bits(batch.column("print").to_numpy().view(np.uint64))[:, order])
            for k, segment in enumerate(segments):
                for buckets in probes(laid, segment):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(laid), k, np.int32)), pa.array(buckets.view(np.int64)), *batch.columns], ["segment", "bucket", "print", "first"])

    placed = work.save(prints.select("print", "first").mapInArrow(probe, "segment int, bucket long, print long, first long"), "placed")
    # A crowded bucket is cut into blocks, and each task compares two of them.
    crowds = placed.groupBy("segment", "bucket").count().where(F.col("count") > CROWD)
    crowds = work.save(crowds.select("segment", "bucket", F.ceil(F.col("count") / CROWD).alias("blocks")), "crowds")
    dealt = placed.join(crowds, ["segment", "bucket"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    dealt = dealt.select("*", F.pmod(F.xxhash64("print"), F.col("blocks")).alias("own"), F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other"))
    met = dealt.select("segment", "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print", "first")
    keys = ["segment", "bucket", "low", "high"]
    links = work.save(_links(met.repartition(*keys).sortWithinPartitions(*keys)), "links")
    work.drop("placed")

    groups = connected_components(links)
    grouped = work.save(prints.join(groups, prints["first"] == groups["node"], "left").select("print", F.coalesce("comp", "first").alias("component_id")), "grouped")
    return described.join(grouped, "print", "left").select("doc_id", "print", "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document and the group it belongs to."""
    found = near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
