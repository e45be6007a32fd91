"""Line-first quality rules: judge each line, then the document by what is left.

Lines fail as punctuation (mostly symbols, or no letter), as navigation (a row of
separated items, or a bare link) or as boilerplate (a line of under 200 characters with
a stock phrase of web pages; in a longer one the phrase is part of a text).
Failed lines go; a document is rejected when it loses too much of its text.
Document figures on words, symbols and repetition come from the whole text.
Built-in functions only.

Rows: a null text has no words and is rejected as too short.  Repeated rows, null
ids and further columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
MOST_LOST = 0.5

# Stock phrases of web pages, in lower case.
BOILERPLATE = (
    "accept all cookies", "all rights reserved", "click here", "cookie policy", "enable javascript", "privacy policy",
    "read more", "sign in", "sign up", "skip to content", "subscribe to our newsletter", "terms of service", "terms of use",
)


def line_fails(line: Column) -> Column:
    """Whether a line is mere punctuation, navigation or boilerplate; a blank line fails."""
    size = F.length(line)
    punctuation = ~line.rlike(r"\p{L}") | (6 * F.regexp_count(line, F.lit(SYMBOL)) > size)
    separators = F.regexp_count(line, F.lit(r"[|›»•·]"))
    navigation = ((separators >= 3) & (20 * separators > size)) | line.rlike(r"^\s*https?://\S+\s*$")
    boilerplate = (size < 200) & F.lower(line).rlike("|".join(BOILERPLATE))
    return punctuation | navigation | boilerplate


def with_repeated_words(docs: DataFrame) -> DataFrame:
    """Add n_repeat_words: words covered by windows that occur twice or more in the text.

    ``__windows`` holds the windows' hashes in text order.  Sorting brings equal
    ones side by side, so no text is compared with itself.  Each step is a column of
    its own, which Spark computes once.
    """
    rest = lambda name: F.slice(name, F.lit(2), F.greatest(F.size(name), F.lit(1)))
    unique = F.size(F.array_distinct("__windows")) == F.size("__windows")
    none = lambda kind: F.array().cast(kind)
    placed = F.sort_array(F.transform("__windows", lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
    twins = F.zip_with("__placed", rest("__placed"), lambda a, b: F.when(
        a["h"] == b["h"], F.array(a["at"], b["at"])).otherwise(none("array<int>")))
    steps = F.zip_with("__places", rest("__places"), lambda a, b: F.least(
        F.lit(WINDOW_WORDS), F.coalesce(b - a, F.lit(WINDOW_WORDS))))
    return (docs.withColumn("__placed", F.when(unique, none("array<struct<h:bigint,at:int>>")).otherwise(placed))
            .withColumn("__places", F.sort_array(F.array_distinct(F.flatten(twins))))
            .withColumn("n_repeat_words", F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step))
            .drop("__windows", "__placed", "__places"))


def text_figures(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, counted over whole texts."""
    text = F.coalesce("text", F.lit(""))
    # Runs of two, four and at last eight words, each hashed from two shorter ones.
    joined = lambda name, step: F.zip_with(
        name, F.slice(name, F.lit(1 + step), F.greatest(F.size(name), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = (docs.withColumn("__words", F.array_remove(F.split(text, WORD_BREAK), ""))
            .withColumn("__lines", lines)
            .withColumns({
                "n_words": F.size("__words").cast("long"),
                "word_chars": F.length(F.array_join("__words", "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
                "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
                "__hashes": F.transform("__words", lambda w: F.xxhash64(w))})
            .withColumn("__hashes", joined("__hashes", 1)).withColumn("__hashes", joined("__hashes", 2))
            .withColumn("__windows", F.slice(joined("__hashes", 4), F.lit(1), F.greatest(
                F.col("n_words").cast("int") - (WINDOW_WORDS - 1), F.lit(0))))
            .drop("__words", "__lines", "__hashes"))
    return with_repeated_words(counted)


def clean_lines(docs: DataFrame) -> DataFrame:
    """Add ``clean_text``, the lines that pass, and ``lost``, the share of the text in the others."""
    text = F.coalesce("text", F.lit(""))
    clean = F.array_join(F.filter(F.split(text, "\n"), lambda line: ~line_fails(line)), "\n")
    return (docs.withColumn("clean_text", clean)
            .withColumn("lost", F.when(F.length(text) > 0, 1 - F.length("clean_text") / F.length(text)).otherwise(0.0)))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Figures, cleaned text and verdict: ``base_failed`` for too few or too repetitive words, ``kept`` overall.

    Earlier columns of these names, or named like a figure, ``lost`` or ``clean_text``, are replaced.
    """
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    return (clean_lines(text_figures(docs)).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= MOST_LOST)))
