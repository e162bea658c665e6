"""Isolation forest: rows that random splits cut off early are odd in some combination of features.

Each tree needs only a small sample, so the trees are grown from one bounded sample on the
Spark driver and sent to the tasks, which score every row where it lies, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_outliers.session import ship_package

TREES = 300
SAMPLE = 256  # rows a tree is grown from
POOL = 50_000  # rows that the trees draw their samples from, about


@cache
def average_depth(rows: int) -> float:
    """Mean depth at which a random search tree of ``rows`` rows isolates one of them."""
    return 2 * sum(1 / k for k in range(1, rows)) - 2 * (rows - 1) / rows if rows > 1 else 0.0


def grow(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """One tree as rows ``(feature, cut, left, right, depth)``; a leaf has the feature -1.

    A part is cut at a random value of a random feature that varies in it, until its rows are
    equal or it lies ``ceil(log2(rows))`` deep.  A leaf's depth counts what is left below it.
    """
    limit = ceil(log2(len(points)))
    nodes: list[list[float]] = []
    todo = [(points, 0, -1, 0)]
    while todo:
        part, depth, parent, side = todo.pop()
        if parent >= 0:
            nodes[parent][side] = len(nodes)
        low, high = part.min(axis=0), part.max(axis=0)
        varied = np.flatnonzero(high > low)
        if depth == limit or not len(varied):
            nodes.append([-1, 0, 0, 0, depth + average_depth(len(part))])
            continue
        feature = rng.choice(varied)
        cut = rng.uniform(low[feature], high[feature])
        left = part[:, feature] <= cut
        todo += [(part[left], depth + 1, len(nodes), 2), (part[~left], depth + 1, len(nodes), 3)]
        nodes.append([feature, cut, 0, 0, depth])
    return np.array(nodes)


def depths(tree: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The depth of the part that each point falls into."""
    feature, child = tree[:, 0].astype(int), tree[:, 2:4].astype(int)
    at = np.zeros(len(points), int)
    while len(inner := np.flatnonzero(feature[at] >= 0)):
        node = at[inner]
        at[inner] = child[node, (points[inner, feature[node]] > tree[node, 1]).astype(int)]
    return tree[at, 4]


def isolation_scores(df: DataFrame, features: Sequence[str], seed: int = 0) -> Column:
    """``score`` of each row of ``df`` as a column: near 1 for rows that are easily isolated.

    The score is ``2 ** (-E / c)``, with the row's mean depth E over ``TREES`` trees and the average
    depth c of their samples.  It is null if ``df`` has fewer than two rows.  Missing features
    count as 0.  ``df`` is read twice to draw the sample, so it should be a written table.
    """
    ship_package(df.sparkSession)
    values = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features]
    total = df.count()
    if total < 2:
        return F.lit(None).cast("double")
    pool = df.select(*values)
    if total > POOL:
        pool = pool.sample(POOL / total, seed)
    points = pool.toPandas().to_numpy(float)
    points = points[np.lexsort(points.T)]  # the order in which rows arrive must not matter
    rng = np.random.default_rng(seed)
    size = min(SAMPLE, len(points))
    trees = [grow(points[rng.choice(len(points), size, replace=False)], rng) for _ in range(TREES)]
    shared = df.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("double")
    def score(rows: pd.DataFrame) -> pd.Series:
        own, place = np.unique(rows.to_numpy(float), axis=0, return_inverse=True)
        mean = sum(depths(tree, own) for tree in shared.value) / TREES
        return pd.Series(2 ** (-mean / average_depth(size)))[place.ravel()].reset_index(drop=True)

    return score(F.struct(*values))
