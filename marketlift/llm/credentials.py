"""Finding secrets in texts, also those that only their company gives away.

Assigned passwords, cloud access ids and long hexadecimal keys are reported wherever they
stand. A user name, an opaque string of letters and digits or an address alone says
little. Together they are a login. So each identifier opens a scope of REACH characters to
both sides, and the interval join of scopes with secrets and endpoints keeps the weak
candidates whose counterpart lies there. Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlift.sources.store import Workspace

# How far from an identifier its secret and endpoint may stand, in characters.
REACH = 200
# Java's \b and lookarounds keep the weak patterns from starting inside a word.
ASSIGN = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
IDENTIFIER = (r"(?i)(?<![a-z0-9])(?:user(?:_?name|_?id)?|login|account(?:_?name|_?id)?|client_?id|(?:access_?)?key_?id)"
              r"[\"']?\x20*[:=]\x20*[\"']?([a-z0-9][a-z0-9@._+-]{2,})")
# Opaque: at least 16 characters with a capital, a small letter and a digit; or a value assigned to a short name.
SECRET = (r"(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}={0,2}"
          r"|(?<![A-Za-z0-9])(?i:pass|pwd|passphrase|auth|private_?key)[\"']?\x20*[:=]\x20*[\"']?[^\s\"',;]{4,}")
ENDPOINT = (r"(?<![A-Za-z0-9])(?:[a-z][a-z0-9+.-]{1,20}://[^\s\"'<>]+"
            r"|(?i:host|server|endpoint)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9][A-Za-z0-9.:-]{3,})")
# In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
SPANS = "array<struct<start: int, kind: int, end: int>>"


def find_spans(text: Column, pattern: str, kind: str, may_match: str | None = None, shortest_value: int = 0) -> Column:
    """Spans of the leftmost non-overlapping matches, in characters, the end exclusive.

    With `shortest_value`, matches are dropped whose first group is shorter. `may_match` is a
    pattern that every text with a kept match contains; the others are read only once.
    """
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(1 if shortest_value else 0))
    steps = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                         F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
                         F.transform(value, F.length).alias("value"))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (start + step["size"]).alias("end"))
        return F.struct((start + F.coalesce(step["size"], F.lit(0))).alias("at"),
                        F.when(step["value"] >= shortest_value, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    none = F.array().cast(SPANS)
    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(may_match or pattern), found).otherwise(none)


def linked_spans(parts: DataFrame) -> DataFrame:
    """(row, linked): weak candidates that have a counterpart, per row of (row, sure, weak).

    An identifier and a secret make each other count; endpoints count near such a pair. Each
    scope is cut into stretches of REACH characters, on which it meets what begins there, so a
    long text costs no more than its own near neighbours. Weak spans that overlap a sure one
    are left out, as that is reported anyway.
    """
    spans = parts.select("row", F.explode(F.concat("sure", "weak")).alias("span")).select("row", "span.*")
    is_identifier = F.col("kind").isin(KINDS.index("access"), KINDS.index("identifier"))
    low, high = F.col("start") - REACH, F.col("end") + REACH
    scopes = spans.where(is_identifier).select(
        "row", F.struct("start", "kind", "end").alias("identifier"),
        F.explode(F.sequence(F.floor(low / REACH), F.floor(high / REACH))).alias("stretch"))
    others = spans.where(~is_identifier).select(
        "row", F.struct("start", "kind", "end").alias("other"), F.floor(F.col("start") / REACH).alias("stretch"))
    near = scopes.join(others, ["row", "stretch"]).where(
        (F.col("other.start") < F.col("identifier.end") + REACH) & (F.col("other.end") > F.col("identifier.start") - REACH))
    # What lies around one identifier is bounded by its reach.
    logins = near.groupBy("row", "identifier").agg(F.collect_list("other").alias("others")).where(
        F.exists("others", lambda o: o["kind"] != KINDS.index("endpoint")))
    weak = logins.select("row", F.explode(F.array_append("others", F.col("identifier"))).alias("span")).where(
        F.col("span.kind") >= KINDS.index("identifier")).distinct().select("row", "span.*")
    sure = spans.where(F.col("kind") < KINDS.index("identifier")).join(weak.select("row").distinct(), "row", "left_semi")
    is_sure = F.col("kind") < KINDS.index("identifier")
    order = Window.partitionBy("row").orderBy("start", "kind")
    before = F.max(F.when(is_sure, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(is_sure, F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    alone = weak.unionByName(sure).select("*", before.alias("before"), after.alias("after")).where(
        ~is_sure & (F.coalesce("before", F.lit(0)) <= F.col("start")) & (F.coalesce("after", F.col("end")) >= F.col("end")))
    return alone.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).cast(SPANS).alias("linked"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """The doc_id of each document with `sure` and `linked` spans, ordered by start, then kind.

    A span holds start, kind (a place in KINDS) and end. Every row of the input gives one row,
    also repeated ones; a null or empty text has no spans. Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    sure = F.concat(find_spans(text, ASSIGN, "assign", ASSIGN[:-2] + "{6})", 6), find_spans(text, ACCESS, "access"),
                    find_spans(text, HEX, "hex"))
    found = docs.select("doc_id", text.alias("text"), F.array_sort(sure).alias("sure"),
                        find_spans(text, IDENTIFIER, "identifier").alias("identifiers"))
    text = F.col("text")
    company = F.concat("identifiers", find_spans(text, SECRET, "secret"), find_spans(text, ENDPOINT, "endpoint"))
    has_identifier = (F.size("identifiers") > 0) | F.exists("sure", lambda s: s["kind"] == KINDS.index("access"))
    parts = found.select("doc_id", F.monotonically_increasing_id().alias("row"), "sure",
                         F.when(has_identifier, company).otherwise(F.array().cast(SPANS)).alias("weak"))
    # Stored, so that row numbers stay and texts are read once.
    parts = Workspace(docs.sparkSession, "secrets").write("parts", parts)
    linked = linked_spans(parts.where(F.size("weak") > 0))
    return parts.join(linked, "row", "left").select(
        "doc_id", "sure", F.array_sort(F.coalesce("linked", F.array().cast(SPANS))).alias("linked"))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, separated by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def summarize(docs: DataFrame) -> DataFrame:
    """Per document the number of sure secrets by kind, a digest of their spans, and all spans."""
    found = find_secrets(docs)
    count = lambda kind: F.size(F.filter("sure", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.col("sure")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("sure", "linked"))).alias("spans"))
