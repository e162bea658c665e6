"""Find and mask personal data by weighing several weak labelers.

Strict patterns give spans that always count.  Looser patterns give candidates, on which
labelers vote: the pattern's own check and shape, a gazetteer, cue words before the span, and
what stands right beside it.  Expectation-maximisation over the votes of all documents estimates
how reliable each labeler is, and so how likely each candidate is personal data.  On these
probabilities a classifier is trained that also reads the text: the words around a span and its
shape, which may settle what no labeler has an opinion on.  Votes and words are summed in Spark, so
the fitting sees all documents in tables whose size does not depend on them.
"""

from __future__ import annotations

import re
from binascii import crc32
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_outliers.llm.person_names import GIVEN_NAMES, SURNAMES
from spark_outliers.llm.words import read
from spark_outliers.operators.io import materialize
from spark_outliers.session import ship_package

KINDS = ["email", "ip", "card", "phone", "iban", "person", "social_id"]
STRICT = KINDS[:4]
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_OTHERS = re.compile(r"[^0-9]")

# Looser patterns for what the strict ones miss.
LOOSE = {
    "email": re.compile(r"\b[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]{1,63}){1,4}\b"),
    "phone": re.compile(r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])"),
    "iban": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"),
    "person": re.compile(r"\b(?:Mr|Mrs|Ms|Dr|Prof)\. [A-Z][a-z]{1,30}(?: [A-Z][a-z]{1,30})?"),
    "social_id": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
}
# Text without any of these cannot match the pattern; the others need a digit.
NEEDED = {"email": ("(at)", "(at]", "[at)", "[at]"), "person": ("Mr. ", "Mrs. ", "Ms. ", "Dr. ", "Prof. ")}
# Known values, and words that stand before personal data or before other numbers.
GAZETTEER = {
    "email": {"com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk"},
    "iban": {"AT", "BE", "CH", "DE", "ES", "FR", "GB", "IE", "IT", "LU", "NL", "PL", "PT", "SE"},
    "person": GIVEN_NAMES | SURNAMES,
}
CUES = {
    "email": re.compile(r"(?i)\b(?:e-?mail|mail|contact|write)\b"),
    "phone": re.compile(r"(?i)\b(?:phone|tel|telephone|mobile|cell|call|fax)\b"),
    "iban": re.compile(r"(?i)\b(?:iban|account|bank|transfer)\b"),
    "person": re.compile(r"(?i)\b(?:name|contact|patient|client|dear|signed)\b"),
    "social_id": re.compile(r"(?i)\b(?:ssn|social|security|insurance)\b"),
}
OTHER_NUMBERS = re.compile(r"(?i)\b(?:order|invoice|isbn|issn|version|part|serial|page|model|ref)\b")
# Titles also stand before offices, brands and figures of speech.
NOT_NAMES = {"Ambassador", "Bean", "Chair", "Chairman", "Chairwoman", "Chancellor", "Clean", "Justice", "Martens", "Mayor", "Minister", "Pepper", "President", "Right", "Secretary", "Speaker", "Who"}
# Possible numbers: area and exchange codes start with 2 to 9 and do not end in 11, and no part
# of a social id is all zeros.
POSSIBLE = {"phone": re.compile(r"[2-9](?!11|9)[0-9]{2}[2-9](?!11)[0-9]{6}"), "social_id": re.compile(r"(?!000|666|9)[0-9]{3}(?!00)[0-9]{2}(?!0000)[0-9]{4}")}
# Labelers, and how reliable each is before it is compared with the others.  A possible shape says
# little, since many other numbers have it.
LABELERS = {"check": 0.95, "shape": 0.65, "gazetteer": 0.8, "cue": 0.9, "beside": 0.9}

CLUES = 4096  # numbers that stand for words and shapes; a few share one
RARE = 10  # so many mean candidates are added to those of each clue, which tames rare ones
STRONGEST = 3  # steps of evidence that all clues of a span can give at most, for or against
CERTAIN = 0.55  # no evidence at all gives 0.5
_WORD = re.compile(r"\w+")


def passes_luhn(digits: str) -> bool:
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, ``@`` and dotted domain, in time linear in the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        done = found.end() if found else at + 1
        if found:
            yield start, done
        at = text.find("@", done)


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by kind and then start."""
    spans = [("email", *span) for span in _emails(text)]
    if not _DIGIT.search(text):
        return spans
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for kind, pattern, low, high in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = _OTHERS.sub("", m[0])
            if low <= len(digits) <= high and (kind == "phone" or passes_luhn(digits)):
                spans.append((kind, *m.span()))
    return spans


def _known(kind: str, found: str) -> int:
    if kind == "person":
        return int(not GAZETTEER[kind].isdisjoint(found.split()[1:]))
    parts = {"email": re.split("[^A-Za-z0-9]", found)[-1].lower(), "iban": found[:2]}
    if kind not in GAZETTEER:
        return 0
    return 1 if parts[kind] in GAZETTEER[kind] else 0 if kind == "email" else -1  # there are many more domains


def _iban_holds(found: str) -> bool:
    plain = found.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _check(kind: str, found: str) -> tuple[int, int]:
    """Votes on the span itself: what its check proves or rules out, and whether its shape fits."""
    if kind == "iban":
        return (1 if _iban_holds(found) else -1), 0
    if kind == "email":
        return 0, 0
    fits = found.split()[1] not in NOT_NAMES if kind == "person" else POSSIBLE[kind].fullmatch(_OTHERS.sub("", found))
    return (0, 1) if fits else (-1, 0)


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int, str]]:
    """Spans of the looser patterns that touch none of ``taken``, with the labelers' votes.

    Votes are ``+`` (personal), ``-`` (not) or ``0`` (no opinion), in the order of LABELERS.
    """
    used = np.array(sorted((a, b) for _, a, b in taken), int).reshape(-1, 2)
    out, has_digit = [], bool(_DIGIT.search(text))
    for kind, pattern in LOOSE.items():
        if not (any(part in text for part in NEEDED[kind]) if kind in NEEDED else has_digit):
            continue
        for m in pattern.finditer(text):
            a, b = m.span()
            if len(used) and np.any((used[:, 0] < b) & (a < used[:, 1])):
                continue
            before = text[max(0, a - 40) : a]
            cue = 1 if CUES[kind].search(before) else -1 if OTHER_NUMBERS.search(before) else 0
            beside = -1 if text[b : b + 1] in tuple("/=_%") or text[a - 1 : a] in tuple("/=_%$#") and a else 0
            out.append((kind, a, b, "".join("-0+"[v + 1] for v in (*_check(kind, m[0]), _known(kind, m[0]), cue, beside))))
    return out


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 50, start: float | np.ndarray = 0.8, balance: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each row of ``votes`` (-1, 0, 1), and each labeler's reliability.

    Labelers are taken as independent given the truth, and better than chance.  ``start`` is
    how reliable they are thought to be at first; it stays for those that only ever vote one
    way, which cannot be told from how common the truth is.  ``balance`` is that share of true
    rows, learned if not given.
    """
    both_ways = (votes > 0).any(0) & (votes < 0).any(0)
    right, prior = np.full(votes.shape[1], start), balance or 0.5
    for _ in range(rounds):
        odds = np.log(prior / (1 - prior)) + votes @ np.log(right / (1 - right))
        truth = 1 / (1 + np.exp(-odds))
        if balance is None:
            prior = np.clip((counts @ truth + 1) / (counts.sum() + 2), 0.05, 0.95)
        agrees = np.where(votes > 0, truth[:, None], np.where(votes < 0, 1 - truth[:, None], 0))
        right = np.where(both_ways, np.clip((counts @ agrees + 10 * np.asarray(start)) / (counts @ (votes != 0) + 10), 0.6, 0.98), start)
    return truth, right


def fit_logistic(x: np.ndarray, y: np.ndarray, counts: np.ndarray, start: np.ndarray, rounds: int = 1000) -> np.ndarray:
    """Weights of a logistic regression on probabilities ``y``.

    A ridge draws them to ``start``, which decides where there is little data.  Each step divides by
    the largest curve that the loss can have (Boehning and Lindsay, 1988), so none can overshoot.
    """
    w = start.copy()
    back = np.linalg.inv((x * (counts / 4)[:, None]).T @ x + np.eye(x.shape[1]))
    for _ in range(rounds):
        w += back @ (x.T @ (counts * (y - _chance(x @ w))) - (w - start))
    return w


def _chance(odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(odds / 2)


def clues(text: str, start: int, end: int) -> list[int]:
    """Numbers for the three words before a span, the two after it, and its shape."""
    before = _WORD.findall(text[max(0, start - 40) : start].lower())[-3:]
    after = _WORD.findall(text[end : end + 40].lower())[:2]
    shape = re.sub(r"[^\W\d_]+", "a", _DIGIT.sub("0", text[start:end]))
    return sorted({crc32(c.encode("utf-8", "replace")) % CLUES for c in (*(f"<{w}" for w in before), *(f">{w}" for w in after), f"={shape}")})


@dataclass
class Judge:
    """What was learned: the evidence of each clue by kind, and the accepted cases."""

    evidence: np.ndarray
    accepted: set[tuple[str, str, int]]

    def step(self, kind: str, found: list[int]) -> int:
        """Evidence of all clues of a span in whole steps."""
        return int(np.clip(np.rint(self.evidence[KINDS.index(kind), found].sum()), -STRONGEST, STRONGEST))

    def takes(self, text: str, kind: str, start: int, end: int, votes: str) -> bool:
        return (kind, votes, self.step(kind, clues(text, start, end))) in self.accepted


def train(docs: DataFrame) -> Judge:
    """Learn which candidates are personal data, from all of ``docs``.

    Without candidates nothing is accepted beyond the strict spans.
    """
    spark, judge = docs.sparkSession, Judge(np.zeros((len(KINDS), CLUES)), set())
    ship_package(spark)
    row = pa.struct([("kind", pa.string()), ("votes", pa.string()), ("clues", pa.list_(pa.int32()))])

    @F.arrow_udf("array<struct<kind:string,votes:string,clues:array<int>>>")
    def vote(text: pa.Array) -> pa.Array:
        texts = (t.as_py() or "" for t in text)
        return pa.array([[{"kind": k, "votes": v, "clues": clues(t, a, b)} for k, a, b, v in candidates(t, strict_spans(t))] for t in texts], pa.list_(row))

    found = materialize(docs.select(F.inline(vote("text"))), "personal_candidates")
    cases = found.groupBy("kind", "votes").count().orderBy("kind", "votes").toArrow().to_pandas()
    if cases.empty:
        return judge
    cases["truth"], right = estimate(_signs(cases["votes"]), cases["count"].to_numpy(float), start=np.array(list(LABELERS.values())), balance=0.5)

    # How much more often a clue stands with personal data than its kind does as a whole.
    logit = lambda p: np.log(p / (1 - p))
    usual = cases.groupby("kind")[["truth", "count"]].apply(lambda g: np.average(g["truth"], weights=g["count"]))
    believed = F.broadcast(spark.createDataFrame(cases[["kind", "votes", "truth"]]))  # one row for each combination of votes
    seen = found.join(believed, ["kind", "votes"]).select("kind", "truth", F.explode("clues").alias("clue"))
    seen = seen.groupBy("kind", "clue").agg(F.sum("truth").alias("truth"), F.count("*").alias("count")).toArrow().to_pandas()
    base = seen["kind"].map(usual).to_numpy(float)
    share = (seen["truth"] + RARE * base) / (seen["count"] + RARE)
    judge.evidence[[KINDS.index(k) for k in seen["kind"]], seen["clue"]] = logit(share) - logit(base)

    @F.arrow_udf("int")
    def step(kind: pa.Array, near: pa.Array) -> pa.Array:
        return pa.array([judge.step(k, c) for k, c in zip(kind.to_pylist(), near.to_pylist())], pa.int32())

    cases = found.groupBy("kind", "votes", step("kind", "clues").alias("step")).count().orderBy("kind", "votes", "step").toArrow().to_pandas().merge(cases.drop(columns="count"))
    judge.accepted = accept(cases, right)
    return judge


def _signs(votes: Iterator[str]) -> np.ndarray:
    return np.array([["-0+".index(c) - 1 for c in v] for v in votes])


def accept(cases: pd.DataFrame, right: np.ndarray) -> set[tuple[str, str, int]]:
    """The ``kind, votes, step`` that the classifier takes for personal data, trained on all ``cases``.

    It starts from how reliable the labelers are, and from clues taken at face value.
    """
    votes, odds = _signs(cases["votes"]), np.log(right / (1 - right))
    x = np.column_stack([np.ones(len(cases)), votes > 0, votes < 0, cases["step"], *(cases["kind"] == k for k in KINDS)]).astype(float)
    start = np.concatenate([[0], odds, -odds, [1], np.zeros(len(KINDS))])
    chance = _chance(x @ fit_logistic(x, cases["truth"].to_numpy(), cases["count"].to_numpy(float), start))
    return {(c.kind, c.votes, c.step) for c in cases[chance > CERTAIN].itertuples()}


def all_spans(text: str, judge: Judge) -> list[tuple[str, int, int]]:
    """Strict spans and accepted candidates, by kind and then start."""
    strict = strict_spans(text)
    more = [(k, a, b) for k, a, b, v in candidates(text, strict) if judge.takes(text, k, a, b, v)]
    return sorted(strict + more, key=lambda s: (KINDS.index(s[0]), s[1]))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span replaced by its kind in brackets; other text is unchanged.

    Where spans of several kinds overlap, they are masked together under the first one.
    """
    judge = train(docs)

    def masked(t: str | None) -> str | None:
        spans, parts, done = sorted(all_spans(t, judge), key=lambda s: s[1:]) if t else [], [], 0
        for kind, a, b in spans:
            if a >= done:
                parts += [t[done:a], f"[{kind}]"]
            done = max(done, b)
        return "".join([*parts, t[done:]]) if spans else t

    @F.arrow_udf("string")
    def mask(text: pa.Array) -> pa.Array:
        return pa.array((masked(t.as_py()) for t in text), pa.string(), size=len(text))  # one text at a time

    return docs.select(*[mask(docs["text"]).alias(c) if c == "text" else docs[c] for c in docs.columns])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by strict kind, and all spans."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    judge = train(docs)

    @F.arrow_udf("struct<strict:string,spans:string,kinds:array<string>>")
    def find(text: pa.Array) -> pa.Array:
        name = lambda spans: ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        rows = []
        for t in (t.as_py() or "" for t in text):
            strict = strict_spans(t)
            rows.append({"strict": name(strict), "spans": name(all_spans(t, judge)), "kinds": [k for k, _, _ in strict]})
        return pa.array(rows, pa.struct([("strict", pa.string()), ("spans", pa.string()), ("kinds", pa.list_(pa.string()))]))

    found = docs.select("doc_id", find("text").alias("found"))
    count = lambda kind: F.size(F.filter("found.kinds", lambda k: k == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, STRICT), F.sha2("found.strict", 256).alias("base_sha256"), F.col("found.spans").alias("spans"))
