"""Document quality rules: a table of thresholds compiled into one Spark projection.

Words are runs of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. The counts come from built-in functions only, in one pass
over each text and without a shuffle, so a document costs the same wherever it lies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
NOT_SYMBOLS = r"[^#*$%&|<>]+"
# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from had has have he her his i in is it not of on or that the this to was were "
    "which with you der die das und ist in zu den mit von auf für im dem nicht ein eine als auch es an sich le la les "
    "de des du et est en un une que qui dans pour sur pas par au avec el los las del y se por con para su al no lo"
)
# The languages of these words. Texts in others are not judged by them.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
# A window's place in the text takes the low bits of a packed number, its hash the rest.
PLACE_BITS = 26


@dataclass(frozen=True)
class Rule:
    """A document passes if low <= measure <= high; None leaves a side open."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


# Measures are SQL expressions over the counts made by `measures`.
BASE_RULES = (
    Rule("enough_words", "n_words", low=50),
    Rule("little_repetition", "100 * n_repeat_words - 50 * n_words", high=0),
)
RULES = (
    Rule("word_length", "try_divide(word_chars, n_words)", low=2, high=20),
    Rule("symbols_per_word", "try_divide(n_symbols, n_words)", high=0.1),
    Rule("stop_words", "if(has_stop_words, try_divide(n_stop_words, n_words), 1)", low=0.06),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", high=0.5),
)


def _hash_of(window: Column) -> Column:
    return F.shiftright(window, PLACE_BITS)


def _place_of(window: Column) -> Column:
    return window.bitwiseAND((1 << PLACE_BITS) - 1).cast("int")


def _same_window(a: Column, b: Column) -> Column:
    """Whether two packed windows hold the same three words."""
    same = _hash_of(a) == _hash_of(b)
    for k in range(3):
        same = same & (F.get("words", _place_of(a) + k) == F.get("words", _place_of(b) + k))
    return same


def _with_equal_neighbour(array: str, equal) -> Column:
    """The elements of a sorted array that equal the one before or after them."""
    return F.filter(array, lambda x, k: equal(x, F.get(array, k + 1)) | equal(x, F.get(array, k - 1)))


def _measured(docs: DataFrame, text_col: str) -> DataFrame:
    """Each row of docs as the struct `row`, beside the struct `counts` of its text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    language = F.coalesce(F.lower(F.regexp_extract(known, "^[A-Za-z]+", 0)), F.lit("en"))
    split = docs.select(
        F.struct("*").alias("row"),
        F.array_remove(F.split(text, WORD_BREAK), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.length(F.regexp_replace(text, NOT_SYMBOLS, "")).alias("n_symbols"),
        language.isin(*STOP_WORD_LANGUAGES).alias("has_stop_words"),
    )
    hashed = split.select(
        "row", "words", "n_symbols", "has_stop_words",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.size(F.filter("words", lambda w: w.isin(*dict.fromkeys(STOP_WORDS.split())))).alias("n_stop_words"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    # One number for each window of three words: its hash above its place in the text.
    # The last two places start no full window; a place beyond the text is null there.
    window = F.transform("hashes", lambda h, i: F.shiftleft(
        F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2)), PLACE_BITS
    ).bitwiseAND((1 << 63) - 1).bitwiseOR(i.cast("long")))
    carried = [c for c in hashed.columns if c != "hashes"]
    packed = hashed.select(*carried, F.sort_array(window).alias("windows"))
    alike = packed.select(*carried, _with_equal_neighbour(
        "windows", lambda a, b: _hash_of(a) == _hash_of(b)).alias("alike"))
    repeats = alike.select(*carried, F.sort_array(F.transform(
        _with_equal_neighbour("alike", _same_window), _place_of)).alias("places"))
    covered = F.transform("places", lambda p, k: F.least(
        F.lit(3), F.coalesce(F.get("places", k + 1) - p, F.lit(3))))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_stop_words"]
    # Generating the struct as a row of its own keeps later filters above it. A filter
    # pushed below would repeat the counting for every measure that it names.
    one = F.array(F.struct(
        *[F.col(name).cast("long").alias(name) for name in names],
        F.aggregate(covered, F.lit(0), lambda a, b: a + b).cast("long").alias("n_repeat_words"),
        "has_stop_words",
    ))
    return repeats.select("row", F.explode(one).alias("counts"))


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of docs: the id and the counts that rules refer to.

    n_words, word_chars (code points in words), n_symbols (characters of #*$%&|<>),
    n_dup_lines (lines with a word that equal an earlier one), n_repeat_words (words
    inside any window of three words that occurs at least twice in the text, its first
    occurrence included), n_lines (lines with a word), n_stop_words, and has_stop_words (the
    language in the column lang, if there is one, has a list of them; null counts as such).

    A null text counts as empty: every count is 0. Repeated rows stay. Other columns
    of docs are not returned, so their names cannot clash.

    Windows are sorted by a 37-bit hash and neighbours are compared word by word, so
    different windows never count as repeats.
    """
    return _measured(docs, text_col).select(F.col("row")[id_col].alias(id_col), "counts.*")


def passes(rules: tuple[Rule, ...]) -> Column:
    """The rule table as one boolean expression; a measure without a value fails."""
    verdict = F.lit(True)
    for rule in rules:
        value = F.expr(rule.measure)
        if rule.low is not None:
            verdict = verdict & F.coalesce(value >= rule.low, F.lit(False))
        if rule.high is not None:
            verdict = verdict & F.coalesce(value <= rule.high, F.lit(False))
    return verdict


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          base: tuple[Rule, ...] = BASE_RULES, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The counts of `measures`, base_failed (a base rule is broken) and kept (no rule is).

    Empty and null texts have no words and fail the base rules.
    """
    return (measures(docs, id_col, text_col)
            .withColumn("base_failed", ~passes(base))
            .withColumn("kept", ~F.col("base_failed") & passes(rules)))


def keep_good(docs: DataFrame, text_col: str = "text", base: tuple[Rule, ...] = BASE_RULES,
              rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of docs that break no rule, with their columns unchanged."""
    counted = _measured(docs, text_col).select("row", "counts.*")
    return counted.where(passes(base) & passes(rules)).select("row.*")
