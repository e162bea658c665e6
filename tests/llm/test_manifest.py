"""The manifest against a plain hash tree built in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from spark_outliers.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, path string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_tree(hashes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the siblings left and right of it, level by level."""
    paths, held = [[] for _ in hashes], [[k] for k in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(k, min(k + 16, len(hashes))) for k in range(0, len(hashes), 16)]
        for run in runs:
            for k in run:
                for leaf in held[k]:
                    paths[leaf].append(("".join(hashes[run.start : k]), "".join(hashes[k + 1 : run.stop])))
        held = [sum((held[k] for k in run), []) for run in runs]
        hashes = [sha("".join(hashes[k] for k in run)) for run in runs]
    return hashes[0], paths


def plain_proofs(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r)))
        trees.append((own, *plain_tree([plain_leaf(r) for r in own])))
    root, above = plain_tree([subroot for _, subroot, _ in trees])
    return [(r[0], plain_leaf(r), subroot, root, path + up) for (own, subroot, paths), up in zip(trees, above) for r, path in zip(own, paths)]


def got_proofs(proofs) -> list[tuple]:
    return [(r["doc_id"], r["leaf"], r["subroot"], r["root"], [(s["left"], s["right"]) for s in r["path"]]) for r in proofs.collect()]


def made_rows(sizes: dict) -> list[tuple]:
    return [(7 * k % 1009, source, "en" if k % 3 else None, k, f"Text {k} é" if k % 5 else None, "clash", "clash") for source, n in sizes.items() for k in range(n)]


@pytest.mark.parametrize(
    "sizes",
    [{"a": 1}, {None: 17}, {"a": 16, "b": 1}, {"hot": 600, None: 257, "": 3, "é": 33, "B": 1, "a": 16} | {f"s{k}": 1 + k % 2 for k in range(14)}],
    ids=["one leaf", "a last run of one", "one full run", "many sources"],
)
def test_proofs_match_a_plain_tree(spark, sizes):
    rows = made_rows(sizes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    key = lambda r: (r[1], r[4])
    proofs = manifest.prove(docs)
    assert sorted(got_proofs(proofs), key=key) == sorted(plain_proofs(rows), key=key)
    assert proofs.where(manifest.folded(F.col("received"), F.col("path")) != F.col("root")).isEmpty()


def test_repeated_rows_and_missing_values(spark):
    rows = [(None,) * 7, (None,) * 7, (1, "a", None, None, "", None, None), (1, "a", None, None, "", None, None), (1, "a", None, None, None, None, None), (2, None, "x", 1, "long " * 50_000, None, None)]
    key = lambda r: (r[1], r[4])
    assert sorted(got_proofs(manifest.prove(spark.createDataFrame(rows, SCHEMA))), key=key) == sorted(plain_proofs(rows), key=key)
    assert manifest.prove(spark.createDataFrame([], SCHEMA)).count() == 0


def test_changed_documents_do_not_give_the_root(spark):
    docs = spark.createDataFrame([(k, "ab"[k % 2], "en", k, f"Text {k}", None, None) for k in range(40)], SCHEMA)
    received = manifest.leaf_hash(text=F.when(F.col("n_chars") % 4 == 0, F.lower("text")).otherwise(F.col("text")))
    proofs = manifest.prove(docs, received)
    right = manifest.folded(F.col("received"), F.col("path")) == F.col("root")
    assert {r["doc_id"] for r in proofs.where(~right).collect()} == set(range(0, 40, 4))
