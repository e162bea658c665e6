"""Phrases against plain counting of every n-gram."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from spark_outliers.llm import phrases

SMALL = {c: c + 32 for c in range(65, 91)}


def plain_collocations(rows, min_count, top):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(SMALL)):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            counts.update((lang, tuple(own[k : k + n])) for n in (1, 2, 3) for k in range(len(own) - n + 1))
    found = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= min_count}
    out = []
    for (lang, phrase), a in found.items():
        longer = [b for (other, p), b in found.items() if other == lang and len(p) > len(phrase) and phrase in [p[k : k + len(phrase)] for k in range(len(p))]]
        if any(100 * b >= 50 * a for b in longer):
            continue
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, _, (l, r) = min((10**6 * a * a // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
        out.append((lang, " ".join(phrase), a, l, r, words[lang], score))
    out.sort(key=lambda x: (x[0], -x[6], -x[2], x[1].encode()))
    rank = Counter()
    ranked = [(x[0], rank.update([x[0]]) or rank[x[0]], *x[1:]) for x in out]
    return [x for x in ranked if x[1] <= top]


def made_texts():
    rng = random.Random(3)
    words = [f"w{k}" for k in range(60)] + ["Été", "ÉTÉ", "x\x00y", "non break", "The", "the"]
    names = [["New", "york", "city"], ["carbon", "dioxide"], ["a", "b", "a", "b"], ["é", "é", "é"]]
    for k in range(300):
        text = []
        for _ in range(rng.choice([0, 1, 4, 40])):
            text += rng.choice(names) if rng.random() < 0.2 else [rng.choice(words)]
        yield rng.choice(["en", "de", None, "und", ""]), "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", "\r\n", "!"]) for w in text)


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_match_plain_counts(spark, monkeypatch, top):
    rows = [*made_texts(), (None, None), ("en", ""), ("fr", "  ,, "), ("en", "long tail " * 20_000)]
    monkeypatch.setattr(phrases, "PART", 50_000)
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, text string, phrase string, f int").repartition(4)
    got = [tuple(r) for r in phrases.collocations(docs, min_count=5, top=top).collect()]
    assert sorted(got) == sorted(plain_collocations(rows, 5, top))
    assert len(got) > 20


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


@pytest.mark.parametrize("capacity", [4, 1001, 5000])
def test_summaries_lose_no_frequent_key(capacity):
    rng = np.random.default_rng(5)
    summary, seen = phrases.Summary(10, capacity), Counter()
    for _ in range(200):
        keys, counts = np.unique(np.minimum(rng.zipf(1.3, 50), 10**6).astype(np.uint32), return_counts=True)
        summary.add(keys, counts)
        seen.update(dict(zip(keys.tolist(), counts.tolist())))
    frequent = set(summary.frequent().tolist())
    assert {k for k, n in seen.items() if n >= 10} <= frequent
    assert summary.taken < 10
    if capacity > 200 * 50 / 10:
        assert len(frequent) < len(seen) / 2


def test_merging_a_partition_needs_little_memory():
    """An executor merges several partitions at once, each from the summaries of many tasks."""
    rng, capacity = np.random.default_rng(5), 3 * phrases.PART // 2 // 10 + 1
    added = [np.unique(rng.integers(0, 2**32, capacity // 20, np.uint32)) for _ in range(30)]
    tracemalloc.start()
    summary = phrases.Summary(10, capacity)
    for keys in added:
        summary.add(keys, np.ones(len(keys), np.int64))
    summary.frequent()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6


@pytest.mark.parametrize("raw", [b"", b"one", b"  New\tYork  City.\nA b", b"x. "])
def test_phrases_are_cut_from_joined_words(raw):
    text, starts, ends = phrases._joined(np.frombuffer(raw, np.uint8))
    words = re.findall(rb"[^\t\n .]+", raw.lower())
    assert [text[a:b] for a, b in zip(starts, ends)] == words
    assert not words or text[starts[0] : ends[-1]] == b" ".join(words)
