"""Quality rules whose thresholds follow the data of each language and source.

Every document gets a few measures of its text. Mergeable quantile sketches (KLL)
of each measure per language and source give a fence: the upper quartile plus a
multiple of the spread between the quartiles. A document beyond a fence is
rejected, so each source is held to its own habits, and a group without outliers
loses nothing.

Where most of a group is junk, or where it has few documents, its quartiles say
little about good text. So the sketches are also merged per language and over all
documents, and a fence rises above that of the wider group only part of the way:
hardly for a single document, and half of it for very many. All steps are built-in
column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaystar.workspace import shared_root

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Measures, and the least distance of each fence above the upper quartile.
LEAST_DISTANCE = {"symbol_share": 0.03, "dup_line_share": 0.5, "repeat_share": 0.35}
SPREADS = 4.0
#: Documents with which a group's own fence gets half of its largest weight.
HALF_WEIGHT = 50


def _repeated_words(words: Column) -> Column:
    """Words covered by windows of three words that occur at least twice in the list."""
    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - 2),
        lambda i: F.struct(
            F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)).alias("window"), i.alias("place")
        ),
    )
    return F.when(F.size(words) >= 4, F.sort_array(windows))


def measure(docs: DataFrame) -> DataFrame:
    """Counts of every document's text, beside ``doc_id``, ``lang`` and ``source``.

    Words are runs of characters other than blanks and line breaks. ``word_chars`` are
    their code points, ``n_symbols`` the characters of ``#*$%&|<>``, ``n_dup_lines`` lines
    with a word that equal an earlier line, ``n_repeat_words`` the words inside windows
    of three words found at least twice. A NULL text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id",
        "lang",
        "source",
        F.filter(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != "").alias("lines"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    windowed = split.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("windows"),
    )
    # Equal windows are neighbours after sorting; a fold keeps the places of those that have an equal neighbour.
    same = F.filter(
        F.zip_with("windows", F.slice("windows", 2, F.greatest(F.size("windows") - 1, F.lit(0))), lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
        lambda pair: pair.a.window == pair.b.window,
    )
    places = windowed.withColumn("same", same).withColumn(
        "places",
        F.sort_array(
            F.array_distinct(F.concat(F.transform("same", lambda p: p.a.place), F.transform("same", lambda p: p.b.place)))
        ),
    )
    covered = F.aggregate(
        "places",
        F.struct(F.lit(0).alias("words"), F.lit(-2).alias("last")),
        lambda seen, at: F.struct((seen.words + F.least(F.lit(3), at - seen.last)).alias("words"), at.alias("last")),
        lambda seen: seen.words,
    )
    return places.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _fence(name: str) -> Column:
    """Fence that a sketch of a measure sets by itself, at most the largest value in it."""
    low, high, most = (F.kll_sketch_get_quantile_double(F.col(name), F.lit(q)) for q in (0.25, 0.75, 1.0))
    return F.least(high + F.greatest(SPREADS * (high - low), F.lit(LEAST_DISTANCE[name])), most)


def _raised(wider: Column, own: Column, rows: Column) -> Column:
    """``own`` fence, or where it lies above the ``wider`` group's, a point between both by the number of ``rows``."""
    return F.least(own, wider + (own - wider) * rows / (2 * (rows + HALF_WEIGHT)))


def fences(measured: DataFrame) -> DataFrame:
    """Upper fence of each share per language and source, from sketches over all its documents with words."""
    groups = measured.groupBy("lang", "source").agg(F.count("*").alias("rows"), *(F.kll_sketch_agg_double(m).alias(m) for m in LEAST_DISTANCE)).checkpoint()
    merged = [F.sum("rows").alias("rows"), *(F.kll_merge_agg_double(m).alias(m) for m in LEAST_DISTANCE)]
    corpus = groups.agg(*merged).select(*(_fence(m).alias(f"{m}_corpus") for m in LEAST_DISTANCE))
    languages = groups.groupBy("lang").agg(*merged).crossJoin(F.broadcast(corpus)).select(
        F.col("lang").alias("wider_lang"),
        *(_raised(F.col(f"{m}_corpus"), _fence(m), F.col("rows")).alias(f"{m}_wider") for m in LEAST_DISTANCE),
    )
    return groups.join(languages, F.col("lang").eqNullSafe(F.col("wider_lang"))).select(
        F.col("lang").alias("fence_lang"),
        F.col("source").alias("fence_source"),
        *(_raised(F.col(f"{m}_wider"), _fence(m), F.col("rows")).alias(f"{m}_fence") for m in LEAST_DISTANCE),
    )


def judge(docs: DataFrame) -> DataFrame:
    """Measures of every document and whether it is ``kept``.

    ``base_failed`` holds for fewer than 50 words, or more than half of the words inside
    repeated windows; such documents are not kept and do not shape the fences. Others
    are kept unless one of their shares lies above its fence. NULL languages and
    sources form groups of their own; repeated rows are judged alike; an empty table
    gives an empty result.

    The measures are checkpointed, so texts are read once for fences and verdicts.
    """
    shared_root(docs.sparkSession)
    some = F.col("n_words") > 0
    measured = (
        measure(docs)
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .withColumn("symbol_share", F.when(some, F.col("n_symbols") / F.col("word_chars")))
        .withColumn("dup_line_share", F.when(some, F.col("n_dup_lines") / F.col("n_lines")))
        .withColumn("repeat_share", F.when(some, F.col("n_repeat_words") / F.col("n_words")))
        .checkpoint()
    )
    limits = fences(measured.where(~F.col("base_failed")))
    joined = measured.join(
        limits, F.col("lang").eqNullSafe(F.col("fence_lang")) & F.col("source").eqNullSafe(F.col("fence_source")), "left"
    )
    within = [F.col(m) <= F.col(f"{m}_fence") for m in LEAST_DISTANCE]
    verdict = ~F.col("base_failed") & within[0] & within[1] & within[2]
    return joined.select(*measured.columns, F.coalesce(verdict, F.lit(False)).alias("kept"))


def document_quality_rules(spark: SparkSession, sources_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge(spark.read.parquet(f"{sources_dir}/documents.parquet"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
