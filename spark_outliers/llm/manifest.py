"""A dataset manifest: one hash over all documents, and for each document the proof that it is in it.

The manifest is a forest of hash trees.  Every source has a tree over its documents, and one more
tree joins the sources.  A node is labelled with the interval of leaf ranks that it covers, so
that its ancestors are the nodes whose interval contains its own.  Interval joins run level by
level: at each level a node can only lie in the run of ranks that it falls into, so a join key
holds one parent and at most ``FANOUT`` children, however large the source is.  The siblings of
a node are what is left of its parent's interval without its own.

Rows without a source form a source of their own, which comes first.  Rows without an id come
first in their source, and rows with equal ids are laid out by hash; repeated rows are leaves of
their own.  An empty table has no rows and no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_outliers.operators.io import Workspace

FANOUT = 16
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
_PARTITION_BITS = 33  # monotonically_increasing_id() counts rows below these bits


def _hash(text: Column) -> Column:
    return F.sha2(text, 256)


def field(value: Column) -> Column:
    """A value as text that cannot run into its neighbours: its byte count, a colon and itself."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_hash(**changed: Column) -> Column:
    """The hash of a document; ``changed`` replaces some of its columns."""
    return _hash(F.concat(*[field(changed.get(c, F.col(c))) for c in FIELDS]))


def _ranked(leaves: DataFrame, order: list[str], work: Workspace, name: str) -> DataFrame:
    """``leaves`` with their interval ``lo, hi`` in their ``tree`` and its number of leaves ``n``."""
    row = F.monotonically_increasing_id()
    placed = work.save(leaves.orderBy("tree", *order).withColumn("_row", row), name)
    placed = placed.withColumn("_part", F.shiftright("_row", _PARTITION_BITS))
    held = placed.groupBy("_part", "tree").agg(F.min("_row").alias("_first"), F.count("*").alias("_held"))
    before = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select("_part", "tree", "_first", F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_start"), F.sum("_held").over(Window.partitionBy("tree")).alias("n"))
    starts = work.save(starts, f"{name}_starts")
    at = F.col("_start") + F.col("_row") - F.col("_first")
    return placed.join(starts, ["_part", "tree"]).select(*leaves.columns, at.alias("lo"), at.alias("hi"), "n")


def _grow(nodes: DataFrame, work: Workspace, name: str) -> list[DataFrame]:
    """The levels above the leaves ``tree, n, lo, hi, hash``; each node also has its ``children``."""
    levels, span = [], 1
    largest = nodes.agg(F.max("n")).first()[0] or 0
    while span < largest:
        children = F.sort_array(F.collect_list(F.struct("lo", "hi", "hash"))).alias("children")
        runs = nodes.where(F.col("n") > span).groupBy("tree", "n", F.expr(f"lo div {span * FANOUT}")).agg(children)
        spans = [F.element_at("children", 1)["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi")]
        nodes = work.save(runs.select("tree", "n", *spans, _hash(F.array_join("children.hash", "")).alias("hash"), "children"), f"{name}_{len(levels)}")
        levels.append(nodes)
        span *= FANOUT
    return levels


def _tops(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``tree, hash`` of the node that covers its whole tree."""
    tops = leaves.where("n = 1").select("tree", "hash")
    for nodes in levels:
        tops = tops.unionByName(nodes.where("lo = 0 and hi = n - 1").select("tree", "hash"))
    return tops


def _descend(leaves: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``leaves`` with ``path`` and ``roots``, which ``above`` holds for the top of each ``tree``.

    A path has a step for each level: the hashes left and right of the node in its run.
    """
    parents = None
    for k in range(len(levels), -1, -1):
        nodes = levels[k - 1] if k else leaves
        whole = F.expr("lo = 0 and hi = n - 1")
        placed = nodes.where(whole).join(above, "tree")
        if parents is not None:
            span = FANOUT ** (k + 1)
            inside = (F.col("tree") == F.col("p.tree")) & (F.expr(f"lo div {span}") == F.expr(f"p.lo div {span}")) & F.expr("lo >= p.lo and hi <= p.hi")
            beside = [F.array_join(F.transform(F.filter("p.children", keep), lambda c: c["hash"]), "") for keep in (lambda c: c["hi"] < F.col("lo"), lambda c: c["lo"] > F.col("hi"))]
            step = F.struct(beside[0].alias("left"), beside[1].alias("right"))
            own = nodes.where(~whole).alias("own")
            renamed = parents.select(F.struct("tree", "lo", "hi", "children").alias("p"), "path", "roots")
            found = own.join(renamed, inside).select("own.*", F.concat(F.array(step), "path").alias("path"), "roots")
            placed = placed.unionByName(found)
        parents = placed
    return parents


def prove(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """For each document its ``leaf``, ``subroot`` (of its source), ``root`` and proof ``path``.

    ``received`` can be the leaf hash of each document as somebody else holds it, an expression
    over ``docs``; it is returned beside the proof, and ``folded(received, path)`` must give the
    root again.  Only the columns in ``FIELDS`` and those in ``received`` are read.
    """
    work = Workspace(docs.sparkSession, "manifest")
    hashed = docs.select("doc_id", "source", field(F.col("source")).alias("tree"), leaf_hash().alias("hash"), (leaf_hash() if received is None else received).alias("received"))
    leaves = work.save(_ranked(work.save(hashed, "leaves"), ["doc_id", "hash"], work, "sorted"), "ranked")
    levels = _grow(leaves.select("tree", "n", "lo", "hi", "hash"), work, "level")

    sources = leaves.where("lo = 0").select("source", "tree").join(_tops(leaves, levels), "tree")
    sources = _ranked(sources.select(F.lit("").alias("tree"), "source", F.col("tree").alias("of"), "hash"), ["source"], work, "sources")
    joined = _grow(sources.select("tree", "n", "lo", "hi", "hash"), work, "source_level")
    root = _tops(sources, joined).select("tree", F.expr("array() :: array<struct<left: string, right: string>>").alias("path"), F.array("hash").alias("roots"))
    above = _descend(sources, joined, root).select(F.col("of").alias("tree"), "path", F.concat(F.array("hash"), "roots").alias("roots"))
    above = work.save(above, "source_paths")

    proofs = _descend(leaves, levels, above)
    return proofs.select("doc_id", F.col("hash").alias("leaf"), F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "received", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives with the siblings on its path."""
    return F.aggregate(path, leaf, lambda own, step: _hash(F.concat(step["left"], own, step["right"])))


def path_hash(path: Column) -> Column:
    """One hash for all siblings on a path, from the leaf's up to the root's."""
    return _hash(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))
