"""Allow and block rules for URLs, indexed by the rarest literal word of each pattern.

A pattern is literal text with three signs: || at its start binds it to the beginning of
a host label, ^ stands for one separator or the end, and * for anything. Words between
separators in the pattern must occur as words in every URL that it fits. The rarest of
them in the URLs at hand is the rule's key, so a URL meets only the few rules whose key
it contains, and only those run their regular expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlift.operators.common import bounded_broadcast

SEPARATORS = r"[^\p{L}\p{N}_%]"
BROADCAST_RULES = 100_000


@dataclass(frozen=True)
class UrlRule:
    """name is reported for a URL that the pattern decides; the highest priority wins, then the smallest name."""

    name: str
    verdict: str
    pattern: str
    priority: int = 0


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """A rule for a host with all its subdomains, below a path. Longer rules come before shorter ones."""
    name = host + path
    return UrlRule(name, verdict, f"||{name}", 1000 + len(name))


# Hosts that carry spam or adult content, by the word that one of their labels begins with.
UNWANTED_WORDS = ("casino", "poker", "viagra", "porn", "xxx", "escort", "jackpot", "betting")
UNWANTED = tuple(UrlRule(f"{word} site", "block", f"||{word}^") for word in UNWANTED_WORDS)


def compile_rule(rule: UrlRule) -> tuple[str, list[str]]:
    """A regular expression over host and path, and the words that every URL it fits contains."""
    anchored = rule.pattern.startswith("||")
    body = rule.pattern[2:] if anchored else rule.pattern
    signs = {"*": ".*", "^": f"(?:{SEPARATORS}|$)"}
    regex = "".join(signs.get(part, re.escape(part)) for part in re.split(r"([*^])", body))
    regex = (r"(?s)^(?:[^/]*\.)?" if anchored else "(?s)") + regex
    # A word at an open end of the pattern, or beside *, may be part of a longer one.
    fenced = ("/" if anchored else "*") + body + "*"
    words = re.findall(r"(?<![\w%*])[\w%]+(?![\w%*])", fenced)
    return regex, sorted(set(words))


def host_of(url: Column) -> Column:
    """What follows the first :// up to a slash, question mark, hash or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Per row of pages: id, host, path, rule (the name of the deciding rule, or null) and verdict.

    A null URL, or one without ://, has an empty host and path and gets the default, as
    does any URL that no rule fits. Repeated rows stay; other columns are not returned.
    """
    spark = pages.sparkSession
    parts = pages.select(F.col(id_col).alias(id_col), host_of(F.col(url_col)).alias("host"),
                         path_of(F.col(url_col)).alias("path"))
    address = parts.select(F.concat("host", "path").alias("address")).where("address <> ''").distinct()
    worded = address.select("address", F.explode(F.array_distinct(
        F.concat(F.split("address", SEPARATORS), F.array(F.lit(""))))).alias("word"))

    compiled = [(r.name, r.verdict, r.priority, *compile_rule(r)) for r in rules]
    table = spark.createDataFrame(compiled, "rule string, verdict string, priority int, regex string, words array<string>")
    # The empty word, which every address has, is the key of a rule without a whole word.
    words = table.select("*", F.explode(F.when(F.size("words") > 0, F.col("words")).otherwise(F.array(F.lit("")))).alias("word"))
    counts = worded.join(bounded_broadcast(words.select("word").distinct(), BROADCAST_RULES), "word").groupBy("word").count()
    index = (words.join(counts, "word", "left")
             .groupBy("rule", "verdict", "priority", "regex")
             .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word")).alias("rarest"))
             .select("rule", "verdict", "priority", "regex", F.col("rarest.word").alias("word")))
    fitting = worded.join(bounded_broadcast(index, BROADCAST_RULES), "word").where(F.expr("address rlike regex"))
    decided = fitting.groupBy("address").agg(
        F.min(F.struct((-F.col("priority")).alias("order"), "rule", "verdict")).alias("best"))
    return (parts.join(decided, F.concat("host", "path") == F.col("address"), "left")
            .select(id_col, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
