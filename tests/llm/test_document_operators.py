"""Document operators against plain versions that compare everything with everything."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spark_outliers.llm import decontamination, jaccard, licenses, mixing, pii, quality, repeats
from spark_outliers.llm.words import map_batches

BLANK_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = {c: c + 32 for c in range(65, 91)}


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def words_of(text, pattern=BLANK_WORDS, fold=True) -> list[str]:
    return pattern.findall((text or "").translate(SMALL) if fold else (text or ""))


def test_mix_meets_targets_and_bounds(docs, rows):
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sizes(sized).collect()
    assert len(mixed) == len(rows)
    assert {r["doc_id"]: r["size"] for r in mixed} == {r[0]: len(words_of(r[1])) for r in rows}
    sizes = Counter()
    for r in mixed:
        sizes[r["source"]] += r["size"]
    # Share by weight, cap at three times the size, and share what is left again.
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: 1 + k % 3 for k, s in enumerate(order)}
    target, free = {}, set(order)
    while True:
        level = (sum(sizes.values()) - sum(target.values())) / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > 3 * sizes[s]}
        if not over:
            break
        target |= {s: 3 * sizes[s] for s in over}
        free -= over
    target |= {s: level * weights[s] for s in free}
    taken, longest = Counter(), Counter()
    for r in mixed:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(target[r["source"]])
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
        longest[r["source"]] = max(longest[r["source"]], r["size"])
    assert all(abs(taken[s] - target[s]) <= 2 * longest[s] + 1 for s in order)
    again = mixing.mix_sizes(sized.repartition(3)).collect()
    assert {(r["doc_id"], r["copies"]) for r in again} == {(r["doc_id"], r["copies"]) for r in mixed}


def test_mixed_documents_keep_their_columns(docs, odd_docs, no_docs):
    copies = {r["doc_id"]: r["copies"] for r in mixing.mix_sizes(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))).collect()}
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter({k: v for k, v in copies.items() if v})
    assert mixing.mix_documents(odd_docs).count() > 0
    assert mixing.mix_documents(no_docs).count() == 0


def test_columns_may_have_any_name(spark, tmp_path):
    names = ["copies", "_row", "_metadata", "_document", "_copy", "row", "suspect", "comp", "key", "_doc", "kept", "count"]
    rows = [(k, f"only text number {k} of these", "a", *[f"{c}{k}" for c in names]) for k in range(20)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    docs.write.parquet(f"{tmp_path}/docs")
    for given in (docs, spark.read.parquet(f"{tmp_path}/docs")):
        assert sorted(map(tuple, mixing.mix_documents(given).collect())) == rows
        assert sorted(map(tuple, jaccard.drop_near_copies(given).collect())) == rows


def test_rows_without_ids_share_their_copies(spark):
    rows = [(None, "two words", "a")] * 1000 + [(k, "two words", "b") for k in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = Counter(r["source"] for r in mixing.mix_documents(docs, weights=(1, 10), max_repeats=10).collect())
    assert abs(mixed["a"] - 100) <= 1 and abs(mixed["b"] - 1000) <= 1


@pytest.mark.parametrize("block_windows", [500_000, 7])
def test_benchmark_passages(spark, docs, rows, block_windows):
    texts = {r[0]: r[1] for r in rows}
    source = words_of(texts[0], PLAIN_WORDS)
    items = [(10, " ".join(source[:20])), (9, "SOLO"), (8, None), (7, "..."), (6, "no such words anywhere at all"), (5, " ".join(source[5:16])), (5, " ".join(source[5:16])), (None, "same, WORD; same word same")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    marked = decontamination.mark_hits(docs, benchmark, block_windows=block_windows)
    got = {r["row"]["doc_id"]: r for r in marked.withColumn("n_hit", decontamination.hit_words(F.col("hits"))).collect()}
    assert set(got) == set(texts)
    for doc_id, text in texts.items():
        words, hit, found = words_of(text, PLAIN_WORDS), set(), set()
        for item_id, item in items:
            own = words_of(item, PLAIN_WORDS)
            size = min(13, len(own))
            for k in range(len(own) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at] == own[k] and words[at : at + size] == own[k : k + size]:
                        hit.update(range(at, at + size))
                        found.add("" if item_id is None else str(item_id))
        assert (got[doc_id]["n_words"], got[doc_id]["n_hit"], {h["item_id"] for h in got[doc_id]["hits"]}) == (len(words), len(hit), found)


def test_removing_benchmark_passages(spark, docs, odd_docs, no_docs):
    benchmark = spark.createDataFrame([(1, "solo"), (2, "Same, word")], "item_id long, text string")
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert set(by_id(docs)) - set(by_id(kept)) == {204, 205, 206}
    cut = by_id(decontamination.remove_passages(docs, benchmark))
    assert cut[204]["text"] == "" and cut[206]["text"].strip() == "" and cut[200]["text"] is None
    assert cut[203] == by_id(docs)[203]
    assert decontamination.remove_contaminated(odd_docs, benchmark).count() == odd_docs.count() - 3
    assert decontamination.remove_contaminated(no_docs, benchmark).count() == 0
    assert decontamination.remove_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_similar_documents_match_all_pairs(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = words_of(text)
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    got = by_id(jaccard.similar_documents(docs))
    assert {d: (r["n_shingles"], r["component_id"]) for d, r in got.items()} == {d: (len(sets[d]), group[d]) for d in sets}
    assert len(set(group.values())) < len(group) - 10
    assert {r["doc_id"] for r in jaccard.drop_near_copies(docs).collect()} == set(group.values())


def test_widely_held_ngrams_come_last():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000, np.uint64)
    keys = keys[np.sort(np.unique(keys & np.uint64(jaccard.RANGES - 1), return_index=True)[1])]  # one in each range
    counts = np.bincount((keys & np.uint64(jaccard.RANGES - 1)).astype(np.int64), minlength=jaccard.RANGES)
    common = keys[:10]
    counts[(common & np.uint64(jaccard.RANGES - 1)).astype(np.int64)] += 400
    order = jaccard.Order(counts)
    assert set(order(keys)[-10:].tolist()) == set(order(common).tolist())
    assert len(np.unique(order(keys))) == len(keys)


def test_similar_documents_of_odd_rows(odd_docs, no_docs):
    assert jaccard.similar_documents(odd_docs).count() == odd_docs.count()
    assert jaccard.similar_documents(no_docs).count() == 0
    assert jaccard.drop_near_copies(odd_docs).columns == odd_docs.columns


def test_one_row_of_each_group_stays(spark):
    base = [f"w{k}" for k in range(60)]
    text, near, other, third = " ".join(base), " ".join([*base[:-1], "end"]), "quite another text of its own words", "and a third one that nobody copied"
    rows = [
        (1, text, "a"), (1, text, "a"), (1, text, "b"),  # repeated rows
        (5, near, "a"), (5, other, "a"),  # one id for a copy and for a text of its own
        (None, near, "a"), (None, third, "a"), (None, third, "a"),  # no ids
        (7, None, "a"), (8, "", "a"),
    ]
    kept = jaccard.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in kept), key=str) == sorted([(1, text), (5, other), (None, third), (7, None), (8, "")], key=str)
    same_id = spark.createDataFrame([(3, near, "a"), (3, text, "a"), (4, text, "a")], "doc_id long, text string, source string")
    assert [r["doc_id"] for r in jaccard.drop_near_copies(same_id).collect()] == [3]


def test_tree_walk_matches_set_arithmetic():
    rng = np.random.default_rng(3)
    for _ in range(40):
        base = rng.choice(300, rng.integers(1, 60), replace=False)
        sets = [np.unique(np.concatenate([rng.permutation(base)[: rng.integers(0, len(base) + 1)], rng.choice(300, rng.integers(1, 9))])).astype(np.uint64)[::-1] for _ in range(25)]
        query = np.unique(base).astype(np.uint64)[::-1]
        expected = [100 * len({*s.tolist()} & {*query.tolist()}) >= 75 * len({*s.tolist()} | {*query.tolist()}) for s in sets]
        assert jaccard.tree_links(sets, query) == expected


def test_sketches_never_overstate_the_difference():
    rng = np.random.default_rng(5)
    for n, m, shared in [(0, 3, 0), (300, 300, 290), (255, 256, 200), (2000, 1500, 1500), (40, 5000, 7)]:
        keys = rng.integers(0, 1 << 63, n + m - shared, dtype=np.uint64)
        x, y = np.sort(keys[:n]), np.sort(keys[n - shared :])
        assert jaccard.least_apart(jaccard.sketch(x), jaccard.sketch(y)) <= n + m - 2 * shared
    assert jaccard.least_apart(jaccard.sketch(x), jaccard.sketch(x)) == 0


def test_repeats_match_direct_search(spark, rows):
    rows = [(d, t) for d, t, *_ in rows]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(repeats.repeated_windows(df))
    first = {}
    words = {d: words_of(t, fold=False) for d, t in rows}
    for d in sorted(words):
        for k in range(len(words[d]) - 49):
            first.setdefault(tuple(words[d][k : k + 50]), d)
    cut = by_id(repeats.without_repeats(df))
    lost = 0
    for d, own in words.items():
        gone = {j for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < d for j in range(k, k + 50)}
        lost += bool(gone)
        assert (d in found) == bool(gone)
        assert words_of(cut[d]["text"], fold=False) == [w for k, w in enumerate(own) if k not in gone]
    assert lost > 10


def test_repeats_of_odd_rows(odd_docs, no_docs):
    cut = repeats.without_repeats(odd_docs)
    assert cut.columns == odd_docs.columns and cut.count() == odd_docs.count()
    assert repeats.without_repeats(no_docs).count() == 0


def test_quality_learns_from_labels(spark, data_root, odd_docs, no_docs):
    read = lambda t: spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet")
    labels = read("labels")
    score = quality.score_text(spark, quality.train(read("documents"), labels))
    held = read("documents").join(labels, "doc_id").where(quality.is_held_out(F.col("doc_id"))).select(score("text").alias("score"), "quality").toPandas()
    good, bad = held.score[held.quality == 1].to_numpy(), held.score[held.quality == 0].to_numpy()
    assert len(bad) > 50 and np.mean(good[:, None] > bad) > 0.97
    assert np.mean((held.score >= 0.3) == held.quality) > 0.95
    some = spark.createDataFrame([(0, 1), (3, 0), (6, 1), (None, 1), (9, None), (12, 5)], "doc_id long, quality int")
    for known in (some, some.limit(0)):
        kept = quality.keep_good(odd_docs, known)
        assert kept.columns == odd_docs.columns and kept.count() <= odd_docs.count()
        assert quality.keep_good(no_docs, known).count() == 0


def test_pair_tables_learn_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit(x[:3000], y[:3000])
    assert np.mean((model.score(x[3000:]) > 0.5) == y[3000:]) > 0.95


def test_license_phrases_and_rules():
    text = "This work is licensed under the GNU General Public License, version 3. Apache-License! CC BY; cc  by (MIT License)"
    found = licenses.detect(text)
    assert found["n_words"] == 20
    assert sorted((p["at"], p["label"]) for p in found["phrases"]) == [(6, "gpl"), (12, "apache"), (14, "cc-by"), (16, "cc-by"), (18, "mit")]
    assert [(f["label"], f["first"], f["end"]) for f in found["found"]] == [("gpl-3.0", 2, 12)]
    assert licenses.detect(None) == licenses.detect("") == {"n_words": 0, "phrases": [], "found": []}
    assert sum(map(len, licenses.RULES.values())) > 200


@pytest.mark.parametrize(
    "name, label",
    [
        ("Creative Commons Attribution-Share Alike", "cc-by-sa"),
        ("Creative Commons Attribution-ShareAlike", "cc-by-sa"),
        ("Creative Commons Attribution-NoDerivs", "cc-by-nd"),
        ("Creative Commons Attribution-No Derivatives", "cc-by-nd"),
        ("Creative Commons Attribution-Non-Commercial", "cc-by-nc"),
        ("GNU Library General Public License", "lgpl"),
        ("GNU Lesser General Public License", "lgpl"),
        ("Common Development and Distribution License", "cddl-1.0"),
        ("CDDL 1.0", "cddl-1.0"),
        ("European Union Public Licence", "eupl-1.2"),
        ("EUPL 1.2", "eupl-1.2"),
    ],
)
def test_every_spelling_of_a_license_is_found(name, label):
    assert {f["label"] for f in licenses.detect(f"Some text under {name}.")["found"]} == {label}


@pytest.mark.parametrize(
    "tag, labels",
    [
        ("MIT", ["mit"]),
        ("Apache-2.0", ["apache-2.0"]),
        ("GPL-3.0-only", ["gpl-3.0"]),
        ("BSD-3-Clause", ["bsd-3-clause"]),
        ("MPL-2.0", ["mpl-2.0"]),
        ("ISC", ["isc"]),
        ("GPL-2.0-or-later", ["gpl-2.0"]),
        ("(GPL-2.0-only WITH Linux-syscall-note) OR MIT", ["gpl-2.0", "mit"]),
        ("LicenseRef-Own OR Apache-2.0", ["apache-2.0"]),
    ],
)
def test_spdx_tags(tag, labels):
    found = licenses.detect(f"// SPDX-License-Identifier: {tag}\nint x;")["found"]
    assert [(f["label"], f["sure"]) for f in found] == [(label, 1.0) for label in labels]


def test_license_texts_are_known_by_their_sentences():
    texts = {
        "mit": "to deal in the Software without restriction, including",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "bsd-3-clause": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software",
        "zlib": "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.",
        "mpl-2.0": "If a copy of the MPL was not distributed with this file, You can obtain one at",
    }
    assert {label: {f["label"] for f in licenses.detect(text)["found"]} for label, text in texts.items()} == {label: {label} for label in texts}


def test_license_suppression_matches_pairwise_containment():
    rng = np.random.default_rng(1)
    rule = licenses.Rule(0, "x", None, 1.0)
    for _ in range(50):
        hits = list({(int(p), int(a), int(a + n), rule) for p, a, n in zip(rng.integers(0, 3, 30), rng.integers(0, 40, 30), rng.integers(1, 15, 30))})
        inside = lambda h, k: k[1] <= h[1] and h[2] <= k[2] and (k[0], k[1] - k[2]) < (h[0], h[1] - h[2])
        kept = licenses.suppress(hits)
        assert all(not any(inside(h, k) for k in kept) for h in kept)
        assert all(h in kept or any(k[1] <= h[1] and h[2] <= k[2] and k[0] <= h[0] for k in kept) for h in hits)


def test_license_scan_of_odd_rows(odd_docs, no_docs):
    assert licenses.scan_licenses(odd_docs).count() == odd_docs.count()
    assert licenses.scan_licenses(no_docs).count() == 0


# The personal data below is made up for these tests.
PERSONAL = [
    "mail a.b+c@x-y.example.com, z@y or @b.c and q@r.s@t.u; d@e..f",
    "1.2.3.4 256.1.1.1 001.2.3.4.5.6.7.8 1.2.3 0000000255.0.0.0",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111  1111 1111 1111 12345678901234567890",
    "+1 (017) 555-7713 +49 30 123456 +1 2 +12345678901234567 +1 .....",
    "é+1 (017) 555-7713 ü a@b.cd" * 3,
    "@" * 50 + "1" * 3000 + ".1" * 300,
]


def test_strict_personal_data_matches_plain_patterns():
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= sum(c.isdigit() for c in m) <= 19 and pii.passes_luhn("".join(c for c in m if c.isdigit()))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= sum(c.isdigit() for c in m) <= 15),
    }
    for text in PERSONAL:
        expected = [(kind, *m.span()) for kind, (pattern, holds) in plain.items() for m in re.finditer(pattern, text) if holds(m[0])]
        assert pii.strict_spans(text) == expected
    assert pii.passes_luhn("4111111111111111") and not pii.passes_luhn("4111111111111112")


def test_personal_data_is_masked(spark, docs, odd_docs, no_docs):
    texts = [*PERSONAL, *["call phone (212) 555-0188 now", "order no. 212-555-0188 shipped", "write to jo (at) mail (dot) com"] * 20, None, "nothing here"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {k: r["text"] for k, r in by_id(pii.mask_personal_data(df)).items()}
    assert masked[4].startswith("é[phone] ü [email]") and "555" not in masked[4]
    assert masked[6] == "call phone [phone] now"
    assert masked[7] == texts[7]
    assert masked[8] == "write to [email]"
    assert masked[len(texts) - 2] is None and masked[len(texts) - 1] == "nothing here"
    assert by_id(pii.mask_personal_data(docs)) == by_id(docs)
    assert pii.mask_personal_data(odd_docs).count() == odd_docs.count()
    assert pii.mask_personal_data(no_docs).count() == 0


def test_personal_data_without_cue_words(spark):
    # Invented numbers and names.
    personal = {"reach us: 212-555-0188 or": "phone", "it says 123-45-6789 here": "social_id", "Then Dr. Smith came": "person", "Then Mrs. Oyelaran came": "person"}
    others = ["order no. 212-555-0188 shipped", "serial 123-45-6789 here", "it was 111-555-0188 or", "it says 000-45-6789 here", "Thank you, Mr. Speaker"]
    for repeats in (1, 50):
        df = spark.createDataFrame(list(enumerate([*personal, *others] * repeats)), "doc_id long, text string")
        masked = by_id(pii.mask_personal_data(df))
        for k, (text, kind) in enumerate(personal.items()):
            assert f"[{kind}]" in masked[k]["text"], text
        assert [masked[k + len(personal)]["text"] for k in range(len(others))] == others


def test_surroundings_settle_what_no_labeler_knows(spark):
    # Invented addresses.
    texts = ["mail us under jo (at) mail (dot) com please", "serial shown as x (at) rate (dot) zz again"] * 40
    unsure = ["ask us under kim (at) firma (dot) jp please", "ask when shown as kim (at) firma (dot) jp again"]
    assert [[c[3] for c in pii.candidates(t, [])] for t in unsure] == [["00000"], ["00000"]]
    df = spark.createDataFrame(list(enumerate([*unsure, *texts])), "doc_id long, text string")
    masked = by_id(pii.mask_personal_data(df))
    assert [masked[k]["text"] for k in range(4)] == ["ask us under [email] please", unsure[1], "mail us under [email] please", texts[1]]


def test_votes_give_reliabilities():
    rng = np.random.default_rng(5)
    truth = rng.random(20_000) < 0.4
    right = np.array([0.95, 0.8, 0.65])
    votes = np.where((rng.random((20_000, 3)) < right) == truth[:, None], 1, -1)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    chance, found = pii.estimate(patterns, counts.astype(float))
    assert np.allclose(found, right, atol=0.05)
    assert chance[np.all(patterns == 1, axis=1)] > 0.9 > 0.1 > chance[np.all(patterns == -1, axis=1)]


def test_batches_are_worked_on_in_small_pieces(spark):
    """What a task makes from a batch takes several times its memory."""
    sizes = map_batches(spark.range(5000).coalesce(1), lambda batch: pa.RecordBatch.from_pydict({"n": [batch.num_rows]}), "n long")
    found = [r["n"] for r in sizes.collect()]
    assert sum(found) == 5000 and max(found) <= 2048
