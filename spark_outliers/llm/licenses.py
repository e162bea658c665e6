"""Find license texts in documents with ordered signature rules.

A rule is a regular expression over the document's words (lower-cased, joined by single
spaces) that needs one keyword.  Keywords present in the document select the rules that run.
SPDX tags are read as expressions of known ids.
Where detections overlap, the one of the more specific rule stays and those inside it go.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_outliers.llm.license_signatures import NAMES, SENTENCES, SPDX_IDS
from spark_outliers.llm.words import NOT_ALPHANUMERIC, read
from spark_outliers.session import ship_package

# Phrases that always count, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# How a text refers to a license by name, and how sure that is, with more specific wording first.
WORDINGS = [
    (r"(?:is |are )?licensed under (?:the )?(?:terms of )?(?:the )?", 0.95),
    (r"(?:is |are )?(?:released|distributed|published|available) under (?:the )?(?:terms of )?(?:the )?", 0.95),
    (r"subject to (?:the )?(?:terms of )?(?:the )?", 0.9),
    (r"permission is granted to copy distribute and or modify this [^ ]+ under (?:the )?(?:terms of )?(?:the )?", 0.95),
    (r"(?:see|read) (?:the )?(?:full )?(?:text of )?(?:the )?", 0.7),
    (r"copyright (?:[^ ]+ ){1,8}", 0.7),
    (r"", 0.6),
]
BEFORE = [(re.compile(rf"(?<= ){wording}\Z".encode()), sure) for wording, sure in WORDINGS]
REACH = 200  # bytes before a name in which its wording is looked for
# Words too common to select rules by, unless a pattern has no other.
FREQUENT = {"license", "public", "general", "software", "source", "open", "version", "free", "permission", "copyright", "distribute", "distribution"}


@dataclass(frozen=True)
class Rule:
    priority: int
    label: str
    pattern: re.Pattern | None
    sure: float
    named: bool = False  # the words before it tell how sure it is


def keyword(pattern: str) -> str:
    """The rarest-looking word that every text of ``pattern`` holds."""
    # A "#" takes the place of what a text may lack; words that touch it may be longer there.
    plain = pattern.replace("*", "# ").replace("%", "#")
    while "(" in plain:
        plain = re.sub(r"\(\?:( ?)([^()]*?)( ?)\)\??", lambda m: "#" if "|" in m[2] else f"{m[1]}#{m[3]}", plain)
    plain = re.sub(r"[^ ]+ \?[^ ]*", "#", plain)
    return max((w for w in plain.split() if re.fullmatch("[a-z0-9]+", w)), key=lambda w: (w not in FREQUENT, len(w)))


def make_rules() -> dict[bytes, list[Rule]]:
    """One rule for each name and sentence, by keyword."""
    rules: dict[bytes, list[Rule]] = {}
    for table, named in ((SENTENCES, False), (NAMES, True)):
        for line in table.strip().splitlines():
            label, pattern = line.split(": ", 1)
            words = pattern.replace("*", "(?:[^ ]+ ){1,12}").replace("%", "(?:version |v ?)?")
            weak = named or pattern == "all rights reserved"
            rule = Rule(len(WORDINGS) if weak else 0, label, re.compile(f" {words}(?= )".encode()), 0.6 if weak else 0.95, named)
            rules.setdefault(keyword(pattern).encode(), []).append(rule)
    return rules


RULES = make_rules()
_SEPARATE = bytes(32 if b in NOT_ALPHANUMERIC else b + 32 * (65 <= b <= 90) for b in range(256))
SPDX = {name.lower().encode().translate(_SEPARATE): Rule(0, name.lower(), None, 1.0) for name in SPDX_IDS}
_ID = b"(?:%s)(?: only| or later)?(?= )" % b"|".join(sorted(SPDX, key=len, reverse=True))
_OTHER_ID = rb"licenseref (?:[^ ]+ ){0,6}?[^ ]+(?= )"
_TERM = rb"(?:%s|%s)(?: with (?:[^ ]+ ){1,6}?(?:note|exception(?: [0-9]+)*)(?= ))?" % (_ID, _OTHER_ID)
_EXPRESSION = re.compile(rb" spdx license identifier %s(?: (?:and|or) %s)*" % (_TERM, _TERM))
_IN_EXPRESSION = re.compile(rb"(?: spdx license identifier| and| or) (?:licenseref [^ ]+|(%s)(?: only| or later)?)(?= )" % b"|".join(sorted(SPDX, key=len, reverse=True)))
_KIND = pa.struct([("n_words", pa.int64()), ("phrases", pa.list_(pa.struct([("at", pa.int64()), ("label", pa.string())]))), ("found", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64()), ("sure", pa.float64())])))])


def suppress(hits: list[tuple[int, int, int, Rule]]) -> list[tuple[int, int, int, Rule]]:
    """Drop each ``(priority, start, end, rule)`` that lies inside one of higher or equal rank."""
    kept: list[tuple[int, int, int, Rule]] = []
    for _, level in groupby(sorted(hits, key=lambda h: (h[0], h[1], -h[2], h[3].label)), key=lambda h: h[0]):
        before = sorted((start, end) for _, start, end, _ in kept)
        starts, reach, own = [s for s, _ in before], list(accumulate((e for _, e in before), max)), -1
        for hit in level:
            at = bisect_right(starts, hit[1]) - 1
            if hit[2] > max(own, reach[at] if at >= 0 else -1):
                kept.append(hit)
                own = hit[2]
    return sorted(kept, key=lambda h: h[1:3])


def matches(joined: bytes, words: set[bytes]) -> Iterator[tuple[int, int, int, Rule]]:
    """``(priority, start, end, rule)`` of all signatures in ``joined``, which holds ``words``."""
    for key in RULES.keys() & words:
        for rule in RULES[key]:
            for m in rule.pattern.finditer(joined):
                start, priority = m.start() + 1, rule.priority
                if rule.named:
                    before = joined[max(0, start - REACH) : start]
                    priority, found, sure = next((k, w, sure) for k, (wording, sure) in enumerate(BEFORE) if (w := wording.search(before)))
                    start -= len(found[0])
                    yield priority + 1, start, m.end(), replace(rule, sure=sure)
                else:
                    yield priority, start, m.end(), rule
    if b"spdx" in words:
        for tag in _EXPRESSION.finditer(joined):
            for m in _IN_EXPRESSION.finditer(joined, tag.start(), tag.end() + 1):
                if m[1]:
                    yield 0, m.start() + 1 if m.start() == tag.start() else m.start(1), m.end(), SPDX[m[1]]


def detect(text: str | None) -> dict:
    """``n_words``, the places of ``phrases``, and the detections ``found``, in word positions."""
    words = (text or "").encode().translate(_SEPARATE).split()
    joined = b" %s " % b" ".join(words)
    places = []
    for phrase, label in PHRASES.items():
        at = joined.find(b" %s " % phrase.encode())
        while at >= 0:
            places.append((at, label))
            at = joined.find(b" %s " % phrase.encode(), at + 1)
    hits = suppress(list(matches(joined, set(words))))
    if not places and not hits:
        return {"n_words": len(words), "phrases": [], "found": []}
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    word = lambda at: int(np.searchsorted(blanks, at))
    return {"n_words": len(words), "phrases": [{"at": word(at), "label": label} for at, label in places], "found": [{"label": r.label, "first": word(a) - 1, "end": word(b), "sure": r.sure} for _, a, b, r in hits]}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with ``licenses`` as `detect` gives them."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("struct<n_words:long,phrases:array<struct<at:long,label:string>>,found:array<struct<label:string,first:long,end:long,sure:double>>>")
    def scan(text: pa.Array) -> pa.Array:
        return pa.array([detect(t) for t in text.to_pylist()], _KIND)

    return docs.select(F.struct("*").alias("row"), scan("text").alias("licenses"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses each document names, where, and how surely."""
    scanned = scan_licenses(read(spark, data_dir, "documents").select("doc_id", "text")).select("row.doc_id", "licenses.*")
    names = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    places, base = F.transform("phrases", lambda p: p["at"]), F.transform("phrases", lambda p: p["label"])
    sure = F.greatest(F.coalesce(F.array_max(F.transform("found", lambda f: f["sure"])), F.lit(0.0)), F.when(F.size("phrases") > 0, 0.6).otherwise(0.0))
    return scanned.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"), names(base).alias("base_labels"), names(F.concat(base, F.transform("found", lambda f: f["label"]))).alias("labels"), sure.alias("score"))
