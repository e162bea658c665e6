"""Join documents whose n-gram sets overlap strongly, with a prefix tree of ordered sets.

All sets are ordered alike: rare n-grams first, the most common last.  Two sets with enough
overlap must share an n-gram near the rare end, so those n-grams are the roots that bring
candidates together; a root held once needs no work.  Candidates are then stored as a tree
that starts from the common end, where near copies run along the same path.  A walk for one
query set counts each shared path once and leaves a branch as soon as the rest of the query
can no longer reach the required overlap.

Groups of near copies are not paired off.  Each set is first compared with a few leaders, and
only roots still shared by different groups are searched for further links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_outliers.llm.filters import KeyFilter
from spark_outliers.llm.words import BLANKS, Splitter, map_batches, read, slices, windows
from spark_outliers.operators.components import connected_components
from spark_outliers.operators.io import Workspace
from spark_outliers.session import ship_package

WORDS = Splitter(BLANKS, fold_case=True)
SHINGLE = 5
PERCENT = 75
RANGES = 1 << 20  # key ranges whose n-grams are counted together; the order alone depends on it
PARTS = 256  # of these counts, summed apart
BRANCH = 256  # sets in one tree
LEADERS = 8  # sets under a root that all others there are compared with first


def ngram_sets(texts: pa.Array, length: int = SHINGLE) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams as sorted 63-bit hashes; a shorter text is one n-gram."""
    for words, grams in WORDS.texts(texts, length):
        if 0 < len(words) < length:
            grams = windows(words, len(words))
        grams = np.sort(grams >> np.uint64(1))
        repeats = np.flatnonzero(grams[1:] == grams[:-1])
        yield np.delete(grams, repeats) if len(repeats) else grams


def set_id(keys: np.ndarray) -> int:
    """A 64-bit name that equal sets share, as a signed number."""
    name = (int(keys.sum()) * 0x9E3779B97F4A7C15 + len(keys)) % (1 << 64)
    return name - (name >> 63 << 64)


def sketch(keys: np.ndarray) -> bytes:
    """One bit for each of some key ranges: whether an odd number of ``keys`` falls there."""
    bits = 1 << max(8, len(keys).bit_length())
    counts = np.bincount((keys & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def least_apart(x: bytes, y: bytes) -> int:
    """At least so many n-grams are in only one of two sets: each can flip but one bit."""
    short, long = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    while len(long) > len(short):
        long = long[: len(long) // 2] ^ long[len(long) // 2 :]
    return int(np.bitwise_count(short ^ long).sum())


class Order:
    """The common order of n-grams: by about how many sets hold them, the rarest first, then by hash.

    ``counts`` holds the sets counted under each of some key ranges, all n-grams of a range
    together.  Most ranges hold rare n-grams only and are near the mean; what is held far more
    often stands out, and goes last.
    """

    def __init__(self, counts: np.ndarray):
        steps = 4 * np.log2(np.maximum(counts / max(counts.mean(), 1e-9), 1))
        self.level = np.minimum(steps, 63).astype(np.uint8)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        level = self.level[keys & np.uint64(RANGES - 1)].astype(np.uint64)
        return np.sort(level << np.uint64(58) | keys >> np.uint64(5))


def roots(ordered: np.ndarray) -> np.ndarray:
    """The rare end: a set with enough overlap holds one of these among its own rare end."""
    n = len(ordered)
    return ordered[: n - -(-PERCENT * n // 100) + 1] if n else ordered


def text_id(text: Column) -> Column:
    """A number that equal texts share."""
    return F.xxhash64(text)


def _share(size: Column) -> Column:
    """The smallest overlap that a set of this size needs with any other."""
    return F.ceil(size * PERCENT / 100)


def _candidates(met: DataFrame, depth: float = 0.0, part: float = 1.0) -> DataFrame:
    """Pairs ``a, b`` (``a > b``) that meet under enough roots to be linked, with their ``count``.

    ``met`` has a row per shared root with both sets, ``x`` and ``y``: their name ``a``, size
    ``n`` and the root's place ``at``.  The first thing that linked sets share lies at places
    that leave room for the whole overlap in both sets, so a pair is kept for one root there and
    roots further on make no rows.  With a ``depth``, that share of the roots that linked sets
    must have in common is counted, which ranks pairs; if ``met`` holds only some of the roots
    that pairs share, ``part`` of that number is asked for.
    """
    pairs = met.select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")).where("x.a <> y.a")
    n, m = F.col("x.n"), F.col("y.n")
    tail, overlap = _share(F.greatest(n, m)), F.ceil((n + m) * PERCENT / (100 + PERCENT))
    first = F.greatest(F.lit(1), F.ceil((overlap - tail + 1) * depth))
    room = F.least(n - F.col("x.at"), m - F.col("y.at"))
    close = pairs.where((F.least(n, m) >= tail) & (room > overlap - first))
    counted = close.groupBy(F.col("x.a").alias("a"), F.col("y.a").alias("b"), first.alias("first")).count()
    return counted.where(F.col("count") >= F.col("first") * part).select("a", "b", "count")


def tree_links(sets: list[np.ndarray], query: np.ndarray) -> list[bool]:
    """Which of ``sets`` are linked with ``query``; all are ordered from the common end.

    The sets are visited in the order of the tree's leaves.  ``hits`` holds the overlap after
    each step of the current path; the next set reuses it up to where the paths part.
    """
    m, climb = len(query), query[::-1]
    least = -(-PERCENT * m // 100)
    linked = [False] * len(sets)
    path, hits, dead = sets[0][:0], np.zeros(1, np.int64), None
    for k in sorted(range(len(sets)), key=lambda k: sets[k].astype(">u8").tobytes()):
        own = sets[k]
        both = min(len(path), len(own))
        differ = np.flatnonzero(path[:both] != own[:both])
        shared = int(differ[0]) if len(differ) else both
        if dead is not None and shared >= dead:
            continue
        shared = min(shared, len(hits) - 1)
        place = np.searchsorted(climb, own[shared:])
        found = (place < m) & (climb[np.minimum(place, m - 1)] == own[shared:])
        hits = np.concatenate([hits[: shared + 1], hits[shared] + np.cumsum(found)])
        # What the query still holds beyond each step bounds every set below it.
        short = np.flatnonzero(hits[shared + 1 :] + place < least)
        path, dead = own, shared + int(short[0]) + 1 if len(short) else None
        linked[k] = bool(dead is None and 100 * hits[-1] >= PERCENT * (len(own) + m - hits[-1]))
    return linked


def _not_apart(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs ``a, b`` without those whose sketches show that they cannot be linked."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    own = sketches.join(ids, "set_id", "left_semi").dropDuplicates(["set_id"])
    both = pairs.join(own.toDF("a", "n", "x"), "a").join(own.toDF("b", "m", "y"), "b")

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        apart = np.array([least_apart(x.as_py(), y.as_py()) for x, y in zip(batch.column("x"), batch.column("y"))], np.int64)
        size = batch.column("n").to_numpy() + batch.column("m").to_numpy()
        return batch.select(["a", "b"]).filter(pa.array((100 + PERCENT) * apart <= (100 - PERCENT) * size))

    return map_batches(both.select("a", "b", "n", "m", "x", "y"), keep, "a long, b long")


def _verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` that are linked.  Each ``b`` walks trees of at most about BRANCH sets."""
    sizes = pairs.groupBy("b").agg(F.ceil(F.count("*") / BRANCH).alias("trees"))
    dealt = pairs.join(sizes, "b").select("a", "b", F.pmod(F.xxhash64("a"), F.col("trees")).alias("tree"))
    members = dealt.join(sets.select(F.col("set_id").alias("a"), "ordered"), "a").select("b", "tree", "a", "ordered")
    queries = dealt.select("b", "tree").distinct().join(sets.select(F.col("set_id").alias("b"), "ordered"), "b").select("b", "tree", F.col("b").alias("a"), "ordered")

    def walk(table: pa.Table) -> pa.Table:
        ids, b = table.column("a").to_pylist(), table.column("b")[0].as_py()
        ordered = [np.frombuffer(x, np.uint64)[::-1] for x in table.column("ordered").to_pylist()]
        query = ordered[ids.index(b)]
        others = [k for k, a in enumerate(ids) if a != b]
        found = [ids[k] for k, ok in zip(others, tree_links([ordered[k] for k in others], query)) if ok] if others else []
        return pa.table({"src": pa.array(found, pa.int64()), "dst": pa.array([b] * len(found), pa.int64())})

    return members.unionByName(queries).groupBy("b", "tree").applyInArrow(walk, "src long, dst long")


def _range_counts(counted: DataFrame) -> np.ndarray:
    """The sum of all tasks' ``counts``, which come in ``part``s."""
    size = RANGES // PARTS

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                sums[part] = sums.get(part, np.zeros(size, np.int64)) + np.frombuffer(counts, np.uint16)
        yield pa.RecordBatch.from_pydict({"part": pa.array(list(sums), pa.int32()), "counts": pa.array([x.tobytes() for x in sums.values()], pa.binary())})

    sums = counted.select("part", "counts").repartition("part").mapInArrow(add, "part int, counts binary").toArrow()
    out = np.zeros((PARTS, size), np.int64)
    for part, counts in zip(sums["part"].to_pylist(), sums["counts"].to_pylist()):
        out[part] = np.frombuffer(counts, np.int64)
    return out.ravel()


def link_sets(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(documents, groups)``: each row's ``doc_id, text_id, n_shingles, set_id``, and each linked
    set's group as ``node, comp``.  Sets without a row in ``groups`` are linked with no other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = Workspace(spark, "jaccard")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(RANGES, np.int64)
        for batch in slices(batches):
            sets = list(ngram_sets(batch.column("text")))
            names = [set_id(s) for s in sets]
            if sets:
                keys = np.concatenate(list(dict(zip(names, sets)).values()))
                counts += np.bincount((keys & np.uint64(RANGES - 1)).astype(np.int64), minlength=RANGES)
            columns = [batch.column("doc_id"), batch.column("text_id"), pa.array(names, pa.int64()), pa.array(map(len, sets), pa.int64()), pa.array([sketch(s) for s in sets], pa.binary()), pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, columns_of)
        parts = np.minimum(counts, 65535).astype(np.uint16).reshape(PARTS, -1)
        held = np.flatnonzero(parts.any(axis=1))
        columns = [*(pa.nulls(len(held), kind) for kind in (*[pa.int64()] * 4, pa.binary())), pa.array(held, pa.int32()), pa.array([parts[k].tobytes() for k in held], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, columns_of)

    columns_of = ["doc_id", "text_id", "set_id", "n_shingles", "sketch", "part", "counts"]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = texts.select("doc_id", "text", text_id(F.col("text")).alias("text_id"))
    described = work.save(named.mapInArrow(describe, "doc_id long, text_id long, set_id long, n_shingles long, sketch binary, part int, counts binary"), "described")
    sketches = described.where("n_shingles > 0").select("set_id", "n_shingles", "sketch")
    order = spark.sparkContext.broadcast(Order(_range_counts(described.where("part is not null"))))

    def list_roots(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = {set_id(s): s for s in ngram_sets(batch.column("text"))}
        return pa.RecordBatch.from_pydict({"key": np.concatenate([roots(order.value(s)) for s in sets.values()]).view(np.int64)})

    held = map_batches(texts, list_roots, "key long").groupBy("key").count().where("count > 1").select("key")
    shared = KeyFilter(work.save(held, "roots"))

    def list_rooted(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = {set_id(s): order.value(s) for s in ngram_sets(batch.column("text"))}
        own = [np.flatnonzero(shared(roots(s))) for s in sets.values()]
        each = [len(x) for x in own]
        keys = np.concatenate([s[x] for s, x in zip(sets.values(), own)])
        return pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "set_id": np.repeat(np.array(list(sets), np.int64), each), "n": np.repeat([len(s) for s in sets.values()], each), "at": np.concatenate(own)})

    rooted = map_batches(texts, list_rooted, "key long, set_id long, n long, at long")
    rooted = work.save(rooted.groupBy("key", "set_id").agg(F.first("n").alias("n"), F.first("at").alias("at")), "rooted")
    met = work.save(rooted.join(rooted.groupBy("key").count().where("count > 1").select("key"), "key"), "met")
    work.drop("roots", "rooted")

    def ordered_sets(pairs: DataFrame, name: str) -> DataFrame:
        """``set_id, ordered`` of the sets in ``pairs``, and of a few others."""
        wanted = KeyFilter(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct())

        def list_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = {set_id(s): s for s in ngram_sets(batch.column("text"))}
            names = np.array(list(sets), np.int64)
            names = names[wanted(names.view(np.uint64))]
            return pa.RecordBatch.from_pydict({"set_id": names, "ordered": pa.array([order.value(sets[k]).tobytes() for k in names.tolist()], pa.binary())})

        return work.save(map_batches(texts, list_sets, "set_id long, ordered binary").dropDuplicates(["set_id"]), name)

    member = F.struct(F.col("set_id").alias("a"), "n", "at")
    # Under each root, all sets are compared with a few leaders.  The sets with the fewest rarer
    # n-grams are the least edited of a large group, and so the closest to the others.
    orders = [F.struct("at", F.xxhash64("set_id", F.lit(k))) for k in range(LEADERS // 2)] + [F.struct(F.xxhash64("set_id", F.lit(k))) for k in range(LEADERS // 2)]
    leaders = met.groupBy("key").agg(*[F.min_by(member, order).alias(f"l{k}") for k, order in enumerate(orders)])
    leaders = leaders.select("key", F.explode(F.array_distinct(F.array(*[f"l{k}" for k in range(len(orders))]))).alias("y"))
    near = _candidates(met.select("key", member.alias("x")).join(leaders, "key"), depth=0.25, part=0.5)
    best = Window.partitionBy("a").orderBy(F.desc("count"), F.desc("b"))
    near = near.select("a", "b", "count").union(near.select("b", "a", "count")).withColumn("place", F.row_number().over(best)).where("place <= 3")
    led = near.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    led = work.save(_not_apart(led, sketches), "led")
    links = work.save(_verify(led, ordered_sets(led, "led_sets")), "led_links")
    work.drop("led_sets")

    # Roots that one group holds alone are done.
    groups = connected_components(links)
    placed = met.join(groups, met["set_id"] == groups["node"], "left").select("key", member.alias("x"), F.coalesce("comp", "set_id").alias("comp"))
    sizes = placed.groupBy("key", "comp").count().groupBy("key").agg(F.max_by("comp", F.struct("count", "comp")).alias("largest"), F.count("*").alias("groups"))
    placed = work.save(placed.join(sizes.where("groups > 1").select("key", "largest"), "key"), "open")
    work.drop("met")

    # What is left is searched in full: under each root, every set outside the root's largest
    # group meets all sets of other groups.
    minor = placed.where("comp <> largest").select("key", F.col("x").alias("y"), F.col("comp").alias("y_comp"))
    across = placed.join(minor, "key").where("comp <> y_comp and (comp = largest or x.a > y.a)")
    others = work.save(_not_apart(_candidates(across).select("a", "b"), sketches), "others")
    more = work.save(_verify(others, ordered_sets(others, "sets")), "links")
    work.drop("sets")
    return described.where("part is null").select("doc_id", "text_id", "set_id", "n_shingles"), connected_components(links.unionByName(more))


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    ``component_id`` is the smallest doc_id that a chain of links reaches.  Documents with
    equal sets are linked; those without words (or with null text) only with themselves.
    """
    documents, groups = link_sets(docs)
    work = Workspace(docs.sparkSession, "groups")
    grouped = documents.join(groups, documents["set_id"] == groups["node"], "left").select("doc_id", "n_shingles", F.coalesce("comp", "set_id").alias("comp"))
    # Written tables on both sides let Spark split the rows of a large group over tasks.
    grouped = work.save(grouped, "grouped")
    firsts = work.save(grouped.where("n_shingles > 0").groupBy(F.col("comp").alias("_comp")).agg(F.min("doc_id").alias("first")), "firsts")
    joined = grouped.join(firsts, (F.col("comp") == F.col("_comp")) & (F.col("n_shingles") > 0), "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest doc_id.

    Rows without an id come last, and equal ids go by text.  Rows without words are copies of
    nothing, so all of them stay.  Any column names are fine.
    """
    documents, groups = link_sets(docs)
    grouped = documents.where("n_shingles > 0").join(groups, documents["set_id"] == groups["node"], "left")
    alike = grouped.groupBy(F.coalesce("comp", "set_id").alias("comp"), "doc_id", "text_id").count()
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "text_id")
    work = Workspace(docs.sparkSession, "copies")
    alike = work.save(alike, "alike")
    firsts = work.save(alike.groupBy("comp").agg(F.min(place).alias("first")), "firsts")
    marked = alike.join(firsts, "comp").withColumn("kept", place == F.col("first"))
    # Rows that go, and rows that stay once though there are several with their id and text.
    extra = work.save(marked.where("not kept or count > 1").select(F.xxhash64("doc_id", "text_id").alias("key"), "doc_id", "text_id", "kept"), "extra")

    # Most rows are of neither kind.  A key filter lets them pass, so that their texts stay put.
    listed = KeyFilter(extra.select("key"))
    suspect = F.arrow_udf(lambda keys: pa.array(listed(keys.to_numpy(zero_copy_only=False).view(np.uint64))), "boolean")
    doc_id, text = docs["doc_id"].cast("long"), text_id(docs["text"])
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), doc_id.alias("doc_id"), text.alias("text_id"), suspect(F.xxhash64(doc_id, text)).alias("suspect"))
    passed = rows.where("not suspect").select("row.*")
    rows = rows.where("suspect")
    same = rows["doc_id"].eqNullSafe(extra["doc_id"]) & (rows["text_id"] == extra["text_id"])
    passed = passed.unionByName(rows.join(extra, same, "left_anti").select("row.*"))
    if extra.where("kept").isEmpty():
        return passed
    several = rows.join(extra.where("kept").select("doc_id", "text_id"), same, "left_semi")
    several = several.groupBy("doc_id", "text_id").agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
    return passed.unionByName(several.select("row.*"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies each document belongs to."""
    return similar_documents(read(spark, data_dir, "documents"))
