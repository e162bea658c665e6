"""Fingerprint groups against plain versions that compare everything with everything."""

import random

import numpy as np
import pytest
import xxhash

from spark_outliers.llm import simhash

SMALL = {c: c + 32 for c in range(65, 91)}


def plain_fingerprint(text) -> int:
    words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in (text or "").translate(SMALL)).split(" ") if w]
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict) -> dict:
    group = {d: d for d in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return group


def test_groups_match_all_pairs(docs, rows):
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    got = {r["doc_id"]: (r["print"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    groups = plain_groups(prints)
    assert got == {d: (prints[d], groups[d]) for d in prints}
    assert len(set(groups.values())) < len(groups) - 10


def test_repeated_rows_and_missing_ids(odd_docs, no_docs, rows):
    got = simhash.near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count()
    known = {(r["doc_id"], r["component_id"]) for r in got if r["doc_id"] is not None}
    assert len(known) == len(rows)
    # Null text has no words, like the empty texts 200 to 202; the other text has no copy.
    assert sorted((r["component_id"] for r in got if r["doc_id"] is None), key=str) == [200, None]
    assert simhash.near_duplicates(no_docs).count() == 0


def made_prints(n: int, seed: int) -> np.ndarray:
    """Random fingerprints, a crowd around one of them, and bits that go together."""
    rng = np.random.default_rng(seed)
    prints = rng.integers(0, 2**64, n, np.uint64)
    prints[: n // 2] = prints[0]
    for _ in range(4):
        prints[1 : n // 2] ^= np.uint64(1) << rng.integers(0, 64, n // 2 - 1, np.uint64)
    return np.unique(prints & ~np.uint64(0xF0) | (prints & np.uint64(0xF)) << np.uint64(4))


@pytest.mark.parametrize("cost, radius", [(100, 3), (0.001, 3), (10**9, 3), (1, 5), (1, 0)])
def test_every_close_pair_meets_in_a_segment(monkeypatch, cost, radius):
    monkeypatch.setattr(simhash, "PROBE_COST", cost)
    prints = made_prints(400, 1)
    blocks = prints.view(np.uint8).reshape(-1, 8)
    segments = simhash.plan(np.array([np.bincount(blocks[:, k], minlength=256) for k in range(8)], float), radius)
    assert sum(t + 1 for *_, t in segments) == radius + 1
    apart = np.bitwise_count(prints[:, None] ^ prints)
    met = np.zeros(apart.shape, bool)
    for first, end, threshold in segments:
        met |= np.bitwise_count(prints[:, None] >> np.uint64(first) << np.uint64(64 - end + first) ^ prints >> np.uint64(first) << np.uint64(64 - end + first)) <= threshold
    assert met[apart <= radius].all()


@pytest.mark.parametrize("few", [1, 16])
def test_links_of_buckets_connect_their_groups(monkeypatch, few):
    monkeypatch.setattr(simhash, "FEW", few)
    prints, rng = made_prints(600, 2), random.Random(4)
    buckets = np.sort(np.array([rng.choice([1, 2, 3, *range(10, 200)]) for _ in prints]))
    linked = {k: k for k in range(len(prints))}
    for a, b in zip(*simhash.bucket_links(buckets, prints)):
        assert buckets[a] == buckets[b] and (int(prints[a]) ^ int(prints[b])).bit_count() <= 3
        low, high = sorted((linked[a], linked[b]))
        linked = {d: low if g == high else g for d, g in linked.items()}
    expected = {}
    for bucket in set(buckets.tolist()):
        expected |= plain_groups({int(k): int(prints[k]) for k in np.flatnonzero(buckets == bucket)})
    assert linked == expected


def test_crowded_buckets_are_split(spark, docs, monkeypatch):
    whole = {tuple(r) for r in simhash.near_duplicates(docs).collect()}
    monkeypatch.setattr(simhash, "CROWD", 2)
    assert {tuple(r) for r in simhash.near_duplicates(docs).collect()} == whole
