"""Document quality rules: a table of thresholds compiled into one projection.

Counts and ratios of words, symbols, stop words and lines are plain column expressions, so the
whole report is a scan of the texts: no shuffle, no user functions, and a document never needs
more than its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACES = r"[\x20\x09-\x0D]+"
#: Very frequent words of English, French, German and Spanish.
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "that", "for", "with", "le", "la", "les", "des", "et", "en", "un",
              "du", "der", "die", "das", "und", "zu", "den", "von", "el", "los", "que", "y", "de", "del", "por")
#: (rule, expression over the report's counts, least value, greatest value); None: no bound.
RULES = (
    ("word_length", "word_chars / n_words", 2.0, 15.0),
    ("symbol_ratio", "n_symbols / n_words", None, 0.1),
    ("stop_word_ratio", "n_stop_words / n_words", 0.02, None),
    ("duplicate_line_ratio", "n_dup_lines / n_lines", None, 0.3),
)


def quality_report(docs: DataFrame, rules: tuple = RULES, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """One row per document: its counts, whether a base rule fails, the rules that fail, ``kept``.

    ``n_repeat_words`` counts the words inside three-word windows that the text has more than
    once. ``base_failed`` marks texts with fewer than ``min_words`` words or with more than
    ``max_repeat_percent`` percent of such words. A null or empty text counts as one without
    words: it fails the base rules and no ratio applies to it.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = text.withColumn("words", F.array_remove(F.split("text", _SPACES), "")) \
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    counted = words.select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("bigint").alias("n_stop_words"),
        _windows("words").alias("windows"))
    report = counted.withColumn("n_repeat_words", _covered("windows")).drop("windows").withColumn(
        "base_failed", F.expr(f"n_words < {min_words} or 100 * n_repeat_words > {max_repeat_percent} * n_words"))
    failed = F.array_compact(F.array(*[F.when(~_within(*rule[1:]), F.lit(rule[0])) for rule in rules]))
    return report.withColumn("failed_rules", failed) \
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def _within(value: str, least: float | None, greatest: float | None) -> Column:
    """Whether a ratio lies in its range; one that is undefined does."""
    value = value.replace(" / ", " / nullif(") + ", 0)" if " / " in value else value
    bounds = [f"{value} >= {least}"] * (least is not None) + [f"{value} <= {greatest}"] * (greatest is not None)
    return F.coalesce(F.expr(" and ".join(bounds) or "true"), F.lit(True))


def _windows(words: str) -> Column:
    """Hashes of all three-word windows in order."""
    return F.expr(f"""if(size({words}) < 3, array(),
        transform(sequence(0, size({words}) - 3), i -> xxhash64({words}[i], {words}[i + 1], {words}[i + 2])))""")


def _covered(windows: str) -> Column:
    """Words inside windows that occur twice or more: sorting brings equal windows together, and
    the starts of the repeated ones, sorted again, each add the words that the next leaves."""
    ranked = f"sort_array(transform({windows}, (h, i) -> struct(h, i)))"
    starts = f"""transform(array({ranked}), r -> sort_array(transform(filter(
        transform(r, (x, k) -> if(x.h <=> get(r, k - 1).h or x.h <=> get(r, k + 1).h, x.i, null)),
        x -> x is not null), x -> x)))[0]"""
    total = f"""transform(array({starts}), p -> aggregate(transform(p, (x, k) -> least(3, coalesce(get(p, k + 1) - x, 3))),
        0L, (a, x) -> a + x))[0]"""
    return F.expr(f"if(size(array_distinct({windows})) = size({windows}), 0L, {total})")
