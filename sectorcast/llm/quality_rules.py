"""Filter out documents whose text statistics are outliers for their language and source.

Two fixed rules remove texts that are too short or too repetitive. The rest are converted to feature
vectors and filtered by Mahalanobis distance, using a robust estimate of their group's distribution.
Everything is built from Spark SQL functions, and the text column is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    expr,
    get,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from sectorcast.llm.corpus import (
    skew_safe_left_join,
    read_corpus,
    text_digest,
    text_or_empty,
)
from sectorcast.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from sectorcast.sources.scratch import ScratchScope, materialize

REPEAT_WINDOW = 8

# Maps each variance-stabilized feature to the variation tolerated even in a zero-variance group,
# such as that caused by a repeated footer, a few numbers or a heading.
_FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_marks / word_chars)": 0.05,
    "n_dup_lines / n_lines": 0.12,
    "n_repeat_words / n_words": 0.10,
}
_BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_text_statistics(
    docs: DataFrame, carried: Sequence[Column] = ()
) -> DataFrame:
    """Count words, word characters, symbols, capitals, punctuation, lines and repetitions per text.

    A duplicate line is a non-blank line equal to an earlier one. A repeated word is part of an
    8-gram that occurs at least twice in the same text.
    """
    whitespace = r"\x20\x09-\x0D"
    tokenized = docs.select(
        "doc_id", "lang", "source", text_or_empty(), *carried
    ).withColumns(
        {
            "words": regexp_extract_all("text", lit(f"[^{whitespace}]+"), 0),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(f"[^{whitespace}]")
            ),
        }
    )

    def count_chars(pattern: str) -> Column:
        return F.length("text") - F.length(regexp_replace("text", f"{pattern}+", ""))

    counts = {
        "n_words": size("words"),
        "word_chars": F.length(concat_ws("", "words")),
        "n_symbols": count_chars(r"[#*$%&|<>]"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_marks": count_chars(r"\p{Punct}"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words"), REPEAT_WINDOW),
    }
    columns = [count.cast("long").alias(name) for name, count in counts.items()]
    return tokenized.select("*", text_digest(), *columns).drop("text", "words", "lines")


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    tail_probability: float = 1e-5,
    min_group: int = 100,
    steady_words: int = 60,
    carried: Sequence[Column] = (),
) -> DataFrame:
    """Return each row's counts, ``base_failed``, squared ``distance`` and ``kept`` flag.

    A document fails the base rules if it has no words, fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent repeated words; its distance is then null. It is an outlier if the
    chi-square p-value of its distance is below ``tail_probability``. Ratios are noisy for texts
    shorter than ``steady_words`` words, so their distance is scaled down proportionally.

    Documents are grouped by ``lang`` and ``source``, with null treated as a regular value. A group
    with fewer than ``min_group`` distinct texts falls back to the estimate for its language, then for
    the whole corpus. Texts are deduplicated for fitting, but each duplicate gets its own output row
    and the same result. Null text is treated as empty, texts are never truncated, and empty input
    produces no rows. ``carried`` columns are passed through, avoiding a join back to the input.
    """
    too_short = col("n_words") < max(min_words, 1)
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    stats = materialize(compute_text_statistics(docs, carried))
    stats = stats.withColumn("base_failed", too_short | too_repetitive)
    group_keys = [struct("lang", "source"), struct("lang", lit("any").alias("scope"))]
    features = stats.withColumns(
        {
            "x": when(~col("base_failed"), array(*map(expr, _FEATURES))),
            "own": to_json(group_keys[0]),
            "language": to_json(group_keys[1]),
        }
    )
    with ScratchScope() as scratch:
        points = features.filter("NOT base_failed").select(
            "own", "language", "digest", "x"
        )
        points = scratch.materialize(points.distinct().drop("digest"))
        reference_groups = materialize(_select_reference_groups(points, min_group))
        group_points = points.selectExpr(
            "explode(array(own, language, 'all')) AS group", "x"
        )
        used_groups = reference_groups.select(
            "group", lit(True).alias("in_use")
        ).distinct()
        group_points = (
            skew_safe_left_join(group_points, used_groups, ["group"], "x")
            .filter("in_use")
            .drop("in_use")
        )
        estimates = fit_robust_covariance(
            scratch.materialize(group_points), list(_FEATURES.values())
        )

    with_group = skew_safe_left_join(features, reference_groups, ["own"], "doc_id")
    distance = squared_mahalanobis_distance(len(_FEATURES)) * least(
        col("n_words") / steady_words, lit(1)
    )
    with_distance = skew_safe_left_join(
        with_group, estimates, ["group"], "doc_id"
    ).withColumn("distance", distance)
    max_distance = chi_square_quantile(1 - tail_probability, len(_FEATURES))
    is_kept = (~col("base_failed") & (col("distance") <= max_distance)).alias("kept")
    passthrough_cols = docs.select(*carried).columns
    return with_distance.select(
        "doc_id", *_BASE_COLUMNS, "base_failed", is_kept, "distance", *passthrough_cols
    )


def drop_low_quality(docs: DataFrame, **options: float) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, with all their columns."""
    evaluated = evaluate_quality(docs, carried=[struct("*").alias("row")], **options)
    return evaluated.filter("kept").select("row.*")


def run_quality_outliers(
    spark: SparkSession, data_dir: str, **options: float
) -> DataFrame:
    """Evaluate every document's statistics against those of its language and source."""
    return evaluate_quality(read_corpus(spark, data_dir), **options)


def _select_reference_groups(points: DataFrame, min_group: int) -> DataFrame:
    """Map each ``own`` group to the most specific ``group`` with ``min_group`` points, or ``all``."""
    group_sizes = points.groupBy("own", "language").agg(F.count("*").alias("own_size"))
    language_sizes = group_sizes.groupBy("language").agg(
        F.sum("own_size").alias("language_size")
    )
    return skew_safe_left_join(
        group_sizes, language_sizes, ["language"], "own"
    ).selectExpr(
        "own",
        f"""CASE WHEN own_size >= {min_group} THEN own
                 WHEN language_size >= {min_group} THEN language ELSE 'all' END AS group""",
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``body`` references it for every element of an array."""
    return transform(array(value), body)[0]


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count words in repeated n-grams. Most texts have none, so check hashes before building strings."""

    def map_ngrams(items: Column, func: Callable[[Column, Column], Column]) -> Column:
        starts = sequence(lit(1), size(items) - ngram_size + 1)
        return transform(
            starts, lambda start: func(F.slice(items, start, ngram_size), start)
        )

    def count_distinct_ngrams(hashes: Column) -> Column:
        return size(
            array_distinct(map_ngrams(hashes, lambda ngram, _: xxhash64(ngram)))
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_text, next_text = (
                get(sorted_ngrams, index + offset)["text"] for offset in (-1, 1)
            )
            return (ngram["text"] == prev_text) | (ngram["text"] == next_text)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, index: least(get(starts, index + 1) - start, lit(ngram_size)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    def to_ngram_struct(ngram: Column, start: Column) -> Column:
        return struct(concat_ws(" ", ngram).alias("text"), start.alias("start"))

    n_distinct = _let(
        transform(words, lambda word: xxhash64(word)), count_distinct_ngrams
    )
    return (
        when(size(words) <= ngram_size, 0)
        .when(n_distinct == size(words) - ngram_size + 1, 0)
        .otherwise(
            _let(
                _let(
                    sort_array(map_ngrams(words, to_ngram_struct)), find_repeat_starts
                ),
                count_covered_words,
            )
        )
    )
