"""Quality rules for documents, with the frequency of lines across a host's documents.

Everything is column expressions and joins.  Each line is reduced to the hash
of its normalised form; a line that stands in too many documents of one host
is boilerplate, and a document that keeps too little without its boilerplate
is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
BLANK_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once for all its uses."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    return F.filter(F.split(text, BLANKS), lambda w: w != "")


def repeated_window_words(w: Column, width: int = 3) -> Column:
    """How many of the words ``w`` lie in windows of ``width`` words that occur twice or more."""
    hashes = F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, width)]))
    windows = let(hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - (width - 1), F.lit(0))))

    def count(h: Column) -> Column:
        # Equal windows stand together once sorted; what is left are the starts of repeated ones.
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        starts = let(placed, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: (x.h == F.get(s, i - 1).h) | (x.h == F.get(s, i + 1).h)), lambda x: x["at"])))
        return F.aggregate(
            starts, F.struct(F.lit(-width).alias("last"), F.lit(0).cast("long").alias("n")),
            lambda a, at: F.struct(at.alias("last"), (a["n"] + F.least(F.lit(width), at - a["last"])).alias("n")), lambda a: a["n"],
        )

    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(count(h)))


def line_hashes(text: Column) -> Column:
    """(hash, words) of each line with a word; case, digits and the width of blanks do not count."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANK_CHARS)) != "")
    normal = lambda x: F.regexp_replace(F.regexp_replace(F.lower(F.btrim(x, F.lit(BLANK_CHARS))), BLANKS, " "), "[0-9]+", "0")
    return F.transform(lines, lambda x: let(normal(x), lambda y: F.struct(
        F.xxhash64(y).alias("line"), (F.length(y) - F.length(F.translate(y, " ", "")) + 1).cast("long").alias("n"))))


def quality_report(
    documents: DataFrame, *, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text", min_words: int = 50,
    max_repeated_percent: int = 50, line_documents: int = 20, line_percent: int = 5, min_left_percent: int = 50,
) -> DataFrame:
    """Measures of each document, its words in boilerplate lines, and whether to keep it.

    A line is boilerplate if it stands in more than ``line_documents``
    documents of its host and in more than ``line_percent`` percent of them.
    A document fails at once with fewer than ``min_words`` words or with more
    than ``max_repeated_percent`` percent of them in repeated three-word
    windows.  It is depleted if less than ``min_words`` words or less than
    ``min_left_percent`` percent remain without boilerplate lines.

    Returns one row per input row.  A null text has no words; null hosts
    form one host; repeated rows count as documents of their own; other
    columns are left out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(text_col).alias("text")).withColumn(
        "key", F.xxhash64("id", "host", "text")
    )
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANK_CHARS)) != "")
    measures = rows.select(
        "id", "host", "key",
        let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_window_words(w).alias("n_repeat_words"))).alias("w"),
        F.length(F.translate(text, BLANK_CHARS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
    )
    hosts = rows.groupBy("host").agg(F.count("*").alias("n_documents"))
    common = (
        rows.select("host", F.explode(F.array_distinct(F.transform(line_hashes(text), lambda x: x.line))).alias("line"))
        .groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > line_documents)
        .join(hosts.withColumnRenamed("host", "of"), F.col("host").eqNullSafe(F.col("of")))
        .where(F.col("n") * 100 > F.col("n_documents") * line_percent)
        .select(F.col("host").alias("common_host"), F.col("line").alias("common_line"))
    )
    removed = (
        rows.select("host", "key", F.explode(line_hashes(text)).alias("x")).select("host", "key", "x.line", "x.n")
        .join(common, (F.col("line") == F.col("common_line")) & F.col("host").eqNullSafe(F.col("common_host")))
        .groupBy(F.col("key").alias("of_key")).agg(F.sum("n").alias("n_line_words"), F.count("*").alias("n_common_lines"))
    )
    # Equal rows share a key, and so count their lines together.
    equal = rows.groupBy(F.col("key").alias("of_key")).agg(F.count("*").alias("rows"))
    removed = removed.join(equal, "of_key").select("of_key", F.expr("n_line_words div rows").alias("n_boilerplate_words"))
    left = F.col("n_words") - F.col("n_boilerplate_words")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return (
        measures.join(removed, F.col("key") == F.col("of_key"), "left")
        .select(
            F.col("id").alias(id_col), "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words",
            F.coalesce("n_boilerplate_words", F.lit(0).cast("long")).alias("n_boilerplate_words"),
        )
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (left >= min_words) & (100 * left >= min_left_percent * F.col("n_words")))
    )
