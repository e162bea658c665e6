"""Allow or block web pages by URL, with pattern rules indexed by their rarest token.

A rule is a regular expression that can only match URLs holding certain tokens.  Each rule
is filed under the one of its tokens that the fewest URLs hold.  A URL looks up the rules of
its own tokens, and only those run.  Everything stays in one projection: no page is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_outliers.llm.words import read

MAX_RULES = 10_000
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is tried on host + path of URLs that hold every one of ``tokens``."""

    verdict: str
    name: str
    pattern: str
    tokens: tuple[str, ...]
    site: bool = False  # site rules come before general ones


def tokens_of(text: str) -> tuple[str, ...]:
    """The runs of ASCII letters and digits in a rule's literal text."""
    return tuple("".join(c if c.isascii() and c.isalnum() else " " for c in text).lower().split())


def site_rule(verdict: str, name: str) -> Rule:
    """A rule such as ``example.net/en/``: that host, its subdomains, and paths below it."""
    literal = "".join(c if c.isalnum() or c in "/_" else "\\" + c for c in name)
    return Rule(verdict, name, rf"^(?:[^/]*\.)?{literal}", tokens_of(name), site=True)


def word_rule(word: str) -> Rule:
    """Blocks a word standing alone anywhere in host or path."""
    return Rule("block", word, rf"(?i)(?:^|[^a-z0-9]){word}(?:[^a-z0-9]|$)", (word,))


SITE_RULES = [site_rule("block", "net/"), site_rule("allow", "example.net/en/"), site_rule("block", "example.com/de/"), site_rule("allow", "org/fr/")]
# Words that mark pages without prose worth reading: adult, gambling and spam sites, adverts
# and trackers, and pages that only serve accounts or shopping.
PAGE_WORDS = ["ads", "adserver", "adult", "banner", "bet", "betting", "cart", "casino", "checkout", "doubleclick", "escort", "jackpot", "login", "logout", "nude", "payday", "phishing", "pixel", "poker", "porn", "sex", "signin", "signup", "slots", "torrent", "tracker", "viagra", "warez", "webcam", "xxx"]
RULES = [*SITE_RULES, *map(word_rule, PAGE_WORDS)]


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(_after_scheme(url), "/", 1)).otherwise("")
    return F.coalesce(F.translate(F.substring_index(F.substring_index(rest, "?", 1), "#", 1), _CAPITALS, _SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.substring_index(_after_scheme(url), "?", 1), "#", 1)).otherwise("")
    return F.coalesce(F.when(F.instr(rest, "/") > 0, F.substring(rest, F.instr(rest, "/"), F.length(rest))).otherwise(""), F.lit(""))


def _after_scheme(url: Column) -> Column:
    return F.substring(url, F.instr(url, "://") + 3, F.length(url))


def url_tokens(text: Column) -> Column:
    """Distinct runs of ASCII letters and digits, lower-cased."""
    return F.array_distinct(F.regexp_extract_all(F.translate(text, _CAPITALS, _SMALL), F.lit("[a-z0-9]+"), F.lit(0)))


def rule_index(urls: DataFrame, rules: Sequence[Rule]) -> dict[str, list[Rule]]:
    """File each rule under the token that the fewest ``urls`` hold (ties: the longest).

    Only the rules' own tokens are counted, so at most one row per token comes back.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; a URL looks rules up in a literal map of at most {MAX_RULES}")
    wanted = sorted({t for r in rules for t in r.tokens})
    held = urls.select(F.explode(F.array_intersect(url_tokens(F.col("address")), F.array(*map(F.lit, wanted)))).alias("token"))
    counts = {row["token"]: row["count"] for row in held.groupBy("token").count().collect()}
    index: dict[str, list[Rule]] = {}
    for rule in rules:
        rarest = min(rule.tokens, key=lambda t: (counts.get(t, 0), -len(t), t))
        index.setdefault(rarest, []).append(rule)
    return index


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = tuple(RULES)) -> DataFrame:
    """Every row of ``pages`` as the struct ``row``, with ``host, path, match``.

    ``match`` is the deciding rule (``verdict, name, site``) or null: among the rules that
    match, site rules come first, then longer names, then names in code point order.  A null
    URL, or one without ``://``, has an empty host and path and matches nothing.
    """
    split = pages.select(F.struct("*").alias("row"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    split = split.withColumn("address", F.concat("host", "path"))
    index = rule_index(split.select("address"), rules)
    as_struct = lambda r: F.struct(F.lit(not r.site).alias("general"), F.lit(-len(r.name)).alias("short"), F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"), F.lit(r.pattern).alias("pattern"))
    filed = F.create_map(*[part for token, own in index.items() for part in (F.lit(token), F.array(*map(as_struct, own)))])
    known = F.array_intersect(url_tokens(F.col("address")), F.array(*map(F.lit, index)))
    candidates = F.flatten(F.transform(known, lambda t: F.element_at(filed, t)))
    fitting = F.filter(candidates, lambda r: F.regexp_like(F.col("address"), r["pattern"]))
    return split.withColumn("match", F.array_min(fitting)).select("row", "host", "path", "match")


def allowed_pages(pages: DataFrame, rules: Sequence[Rule] = tuple(RULES)) -> DataFrame:
    """The rows of ``pages`` that no rule blocks, unchanged."""
    return judge_urls(pages, rules).where(F.coalesce(F.col("match.verdict"), F.lit("allow")) == "allow").select("row.*")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page by its URL, and the site rule that decided it."""
    judged = judge_urls(read(spark, data_dir, "pages").select("page_id", "url"))
    rule = F.when(~F.col("match.general"), F.col("match.name"))
    return judged.select("row.page_id", "host", "path", rule.alias("rule"), F.coalesce("match.verdict", F.lit("allow")).alias("verdict"))
