"""Document quality filtering with adaptive thresholds per language and source.

Typical word lengths and symbol ratios differ between German and English, or between a forum and a
manual. Each document is therefore compared with its peer group: quantile sketches per language and
source estimate the quartiles of each signal, and outliers are filtered out. Only built-in Spark
functions are used, and the text column is scanned once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    map_from_entries,
    min_by,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from mazorca.llm.quantile_sketch import build_sketches, merge_sketches, sketch_quantiles
from mazorca.llm.tables import row_key, drop_rows_by_key
from mazorca.llm.words import WHITE_SPACE_CHARS
from mazorca.operators.joins import join_null_safe
from mazorca.scratch import stage

_PEER_GROUP_KEYS = ["lang", "source"]
_REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class Signal:
    """A ratio of two text measures. Only high values are flagged unless ``two_sided`` is set.

    ``least_spread`` is a floor on the interquartile range for low-variance groups, so that a single
    symbol does not make a document an outlier when its peers have none.
    """

    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.5, two_sided=True),
    "symbols": Signal("n_symbols", "n_words", 0.04),
    "capitals": Signal("n_capitals", "word_chars", 0.05),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.1),
    "repetition": Signal("n_repeat_words", "n_words", 0.1),
}


@dataclass(frozen=True)
class QualityRules:
    """Threshold settings for the quality filter.

    Regardless of its peer group, a document fails if it has fewer than ``min_words`` words or more
    than ``max_repeat_percent`` of them are in repeated n-grams. Otherwise, each signal may be up to
    ``reach`` interquartile ranges outside the quartiles. A source with fewer than ``min_peers``
    documents in a language falls back to language-level thresholds, and a language below that
    minimum falls back to corpus-level thresholds.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    reach: float = 3.0
    min_peers: int = 50


def judge_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    signals: Mapping[str, Signal] = SIGNALS,
) -> DataFrame:
    """Return each document's ID, ``lang``, ``source``, text measures and quality check results.

    The measures come from ``compute_text_measures``. ``base_failed`` is true if either absolute
    rule fails, ``outliers`` lists the signals outside their thresholds, and ``kept`` is true if all
    checks pass. Thresholds are inclusive. A null language or source is treated as a regular group.
    A null or empty text has all measures equal to 0, fails, and is excluded from threshold
    estimation. Duplicate rows each count towards the thresholds.
    """
    return (
        _apply_quality_rules(docs, rules, signals).select("key.doc_id", "*").drop("key")
    )


def keep_good_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    signals: Mapping[str, Signal] = SIGNALS,
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``judge_quality``, unchanged."""
    return drop_rows_by_key(
        docs, _apply_quality_rules(docs, rules, signals).filter("NOT kept")
    )


def compute_text_measures(text: Column) -> Column:
    """Return a struct of counts for the full text, splitting words on ASCII whitespace.

    The fields count words, code points in words, symbols in ``#*$%&|<>``, lines that duplicate an
    earlier line, words covered by repeated trigrams, uppercase letters and lines. Blank lines are
    ignored.
    """
    text = coalesce(text, lit(""))

    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeats(words),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    words = array_remove(split(text, f"[{WHITE_SPACE_CHARS}]"), "")
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE_CHARS}]")
    )
    return _evaluate_once(
        struct(words.alias("words"), lines.alias("lines")), build_counts
    )


def compute_adaptive_thresholds(
    measures: DataFrame, rules: QualityRules, signals: Mapping[str, Signal]
) -> DataFrame:
    """Compute ``limits`` per ``lang`` and ``source``, mapping signals to ``low`` and ``high``."""
    ratios = create_map(
        *(x for name, s in signals.items() for x in (lit(name), _signal_ratio(s)))
    )
    values = measures.select(
        *_PEER_GROUP_KEYS, explode(ratios).alias("signal", "value")
    )
    sketches = stage(build_sketches(values, [*_PEER_GROUP_KEYS, "signal"], "value"))

    # Roll up each source's sketch to the language and corpus levels.
    rollup_key = expr(
        """explode(transform(sequence(0, 2), width -> struct(
               width, if(width < 2, lang, NULL) AS lang, if(width < 1, source, NULL) AS source)))"""
    ).alias("circle")
    merged = merge_sketches(sketches.select("*", rollup_key), ["circle", "signal"])
    quartiles = sketch_quantiles(merged, ["circle", "signal"], {"q1": 0.25, "q3": 0.75})
    limits = coalesce(
        *(
            when(col("signal") == name, _outlier_bounds(s, rules.reach))
            for name, s in signals.items()
        )
    )
    eligible = quartiles.filter(
        (col("n") >= rules.min_peers) | (col("circle.width") == 2)
    )
    rollup_limits = eligible.groupBy("circle").agg(
        map_from_entries(collect_list(struct("signal", limits))).alias("limits")
    )
    groups = sketches.select(*_PEER_GROUP_KEYS).distinct().select("*", rollup_key)
    most_specific_limits = min_by("limits", "circle.width").alias("limits")
    return (
        groups.join(rollup_limits, "circle")
        .groupBy(*_PEER_GROUP_KEYS)
        .agg(most_specific_limits)
    )


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, signals: Mapping[str, Signal]
) -> DataFrame:
    counts = inline(array(compute_text_measures(docs["text"])))
    group_cols = (col(name).cast("string").alias(name) for name in _PEER_GROUP_KEYS)
    measures = stage(docs.select(row_key(docs).alias("key"), *group_cols, counts))
    thresholds = stage(compute_adaptive_thresholds(measures, rules, signals))

    def flag_outlier(name: str) -> Column:
        limits = col("limits")[name]
        return when(
            ~_signal_ratio(signals[name]).between(limits["low"], limits["high"]), name
        )

    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return (
        join_null_safe(measures, thresholds, _PEER_GROUP_KEYS, "left")
        .withColumn("base_failed", too_short | too_repetitive)
        .withColumn("outliers", array_compact(array(*map(flag_outlier, signals))))
        .withColumn("kept", expr("NOT base_failed AND size(outliers) = 0"))
        .drop("limits")
    )


def _signal_ratio(signal: Signal) -> Column:
    return try_divide(signal.numerator, signal.denominator)


def _outlier_bounds(signal: Signal, iqr_multiplier: float) -> Column:
    margin = iqr_multiplier * greatest(expr("q3 - q1"), lit(signal.least_spread))
    low = col("q1") - margin if signal.two_sided else lit(0.0)
    return struct(low.alias("low"), (col("q3") + margin).alias("high"))


def _count_words_in_repeats(words: Column) -> Column:
    # Sorting a text's n-grams makes duplicates adjacent in O(n log n), without a shuffle.
    n_ngrams = size(words) - (_REPEAT_NGRAM_SIZE - 1)
    positions = sequence(lit(1), n_ngrams)
    ngrams = transform(
        positions, lambda pos: concat_ws(" ", F.slice(words, pos, _REPEAT_NGRAM_SIZE))
    )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_ngram, next_ngram = (
                get(sorted_ngrams, index + offset)["phrase"] for offset in (-1, 1)
            )
            return (entry["phrase"] == prev_ngram) | (entry["phrase"] == next_ngram)

        starts = F.filter(sorted_ngrams, is_duplicate)["place"]
        spans = transform(
            starts, lambda pos: sequence(pos, pos + (_REPEAT_NGRAM_SIZE - 1))
        )
        return size(array_distinct(flatten(spans)))

    sorted_ngrams = sort_array(
        arrays_zip(ngrams.alias("phrase"), positions.alias("place"))
    )
    return when(
        n_ngrams > 1, _evaluate_once(sorted_ngrams, count_covered_words)
    ).otherwise(0)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    # Bind the expression to a lambda variable. Otherwise Spark re-evaluates it at every reference
    # inside a lambda.
    return transform(array(value), func)[0]
