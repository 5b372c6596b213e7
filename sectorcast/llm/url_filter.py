"""Classify URLs using rules and a tree of path templates learned from labelled URLs.

Each host has a tree with one level per path segment. Numbers and opaque ids become placeholders.
Then, level by level, sibling branches with statistically indistinguishable labels are merged into a
wildcard. A template is blocked if its block rate (``purity``), smoothed towards the rest of the
tree above it, is high. A few labels on ``/casino/17`` and ``/casino/942`` therefore also block
``/casino/5``.

The implementation uses only Spark SQL functions, and works on counts per distinct path shape rather
than on individual URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    format_string,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    translate,
    try_divide,
    when,
)

from sectorcast.llm.corpus import skew_safe_left_join, read_corpus, text_or_empty
from sectorcast.sources.scratch import ScratchScope, materialize


class Rule(NamedTuple):
    """Allows or blocks paths with the prefix ``path`` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str


DEFAULT_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


@dataclass(frozen=True)
class TreeSettings:
    """Parameters for building and classifying path templates.

    A branch with less than ``variable_share`` of its parent's URLs is treated as a path variable
    and merged into the wildcard ``*``, unless its labels deviate from the parent's by more than
    ``max_deviation`` standard deviations. Other branches with at least ``min_labels`` labels are
    merged as ``{first..last}`` if their block rates are indistinguishable at that sample size.
    Segments beyond ``max_depth`` collapse to ``**`` where they cannot change the verdict, and are
    otherwise expanded to any depth. Purity is smoothed with a pseudocount of ``prior_labels``,
    using ``prior_purity`` as the prior block rate at the root. A template is blocked when its
    purity is at least ``reject_from``.
    """

    max_deviation: float = 2.0
    min_labels: int = 10
    variable_share: float = 0.05
    max_depth: int = 6
    prior_labels: float = 3.0
    prior_purity: float = 0.1
    reject_from: float = 0.75


_COUNT_COLUMNS = ("urls", "labelled", "blocked")
# Terminates every shape, so that a page and a directory with the same name get different templates.
_END_MARKER = "?"
_VARIABLE_MARKER = "/"


def apply_rules(
    pages: DataFrame, rules: Sequence[Rule], label: Column | None = None
) -> DataFrame:
    """Return each ``page_id`` with its ``host``, ``path``, longest matching ``rule`` and ``ruling``.

    The output ``label`` is the rule's verdict if one matches, falling back to the given column.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is 'allow' or 'block'")
    host, path = (
        regexp_extract(text_or_empty("url"), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    parsed_df = pages.select(
        "page_id",
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
        (lit(None) if label is None else label).cast("string").alias("label"),
    )
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r), reverse=True)
    ]
    matched_df = parsed_df.withColumn(
        "best", coalesce(*rule_matches, lit(None).cast("array<string>"))
    )
    return matched_df.selectExpr(
        "page_id",
        "host",
        "path",
        "best[0] AS rule",
        "best[1] AS ruling",
        "coalesce(best[1], label) AS label",
    )


def learn_templates(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn a ``template`` and ``purity`` for each ``host`` and ``shape`` from labelled ``urls``."""
    with ScratchScope() as scratch:
        shapes = urls.groupBy("host", "shape").agg(
            F.count("*").alias("urls"),
            count_if(col("label").isin("allow", "block")).alias("labelled"),
            count_if(col("label") == "block").alias("blocked"),
        )
        shapes = scratch.materialize(shapes)
        roots = scratch.materialize(shapes.groupBy("host").agg(*_node_totals()))
        assignments = skew_safe_left_join(shapes, roots, ["host"], "shape").withColumns(
            {"template": lit(""), "prior": lit(settings.prior_purity)}
        )
        assignments = scratch.advance(
            shapes, assignments.withColumn("ahead", split("shape", "/"))
        )
        level = 0
        while not assignments.filter(size("ahead") > 0).isEmpty():
            with ScratchScope() as level_scratch:
                assignments = scratch.advance(
                    assignments,
                    _descend_level(assignments, level, settings, level_scratch),
                )
            level += 1
        purity = _smoothed_block_rate(
            col("node_blocked"), col("node_labelled"), settings
        )
        template = expr(
            f"coalesce(nullif(replace(template, '/{_END_MARKER}'), ''), '/') AS template"
        )
        return materialize(
            assignments.select("host", "shape", template, purity.alias("purity"))
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    label: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Assign each ``page_id`` a ``verdict`` from the rule matching its ``url``, or else its template.

    The tree is trained on rule verdicts, and on ``label`` ('allow', 'block' or null) for URLs that
    match no rule. Also returns ``host``, ``path``, ``rule``, ``template`` and ``purity``.

    A null URL, or one without ``://``, has an empty host and path. Block rules win ties between
    rules of equal length. Duplicate URLs are each counted and returned. Long URLs are never
    truncated, hosts without labels are allowed, and empty input gives empty output.
    """
    urls = apply_rules(pages, rules, label).withColumn("shape", _path_shape())
    scored_df = skew_safe_left_join(
        urls, learn_templates(urls, settings), ["host", "shape"], "page_id"
    )
    template_verdict = when(col("purity") >= settings.reject_from, "block").otherwise(
        "allow"
    )
    verdict = coalesce("ruling", template_verdict).alias("verdict")
    return scored_df.select(
        "page_id", "host", "path", "rule", verdict, "template", "purity"
    )


def run_url_verdicts(
    spark: SparkSession, data_dir: str, **settings: float
) -> DataFrame:
    """Classify every page's URL as allowed or blocked."""
    return classify_urls(
        read_corpus(spark, data_dir, "pages"), settings=TreeSettings(**settings)
    )


def _path_shape() -> Column:
    """Normalize ``path`` by masking hex ids and numbers and appending the end marker."""
    masked = regexp_replace("path", r"(?<=/)[0-9A-Fa-f-]{16,}+(?![^/.])", "{id}")
    segments = array_remove(split(regexp_replace(masked, "[0-9]+", "{n}"), "/"), "")
    return concat_ws("/", segments, lit(_END_MARKER))


def _node_totals() -> list[Column]:
    return [F.sum(column).alias(f"node_{column}") for column in _COUNT_COLUMNS]


def _smoothed_block_rate(
    blocked: Column, labelled: Column, settings: TreeSettings
) -> Column:
    return (blocked + settings.prior_labels * col("prior")) / (
        labelled + settings.prior_labels
    )


def _descend_level(
    assignments: DataFrame, level: int, settings: TreeSettings, scratch: ScratchScope
) -> DataFrame:
    """Assign each shape with remaining segments (``ahead``) to the child node for its next segment."""
    node_keys = ["host", "template"]
    node_stat_cols = [*(f"node_{column}" for column in _COUNT_COLUMNS), "prior"]
    active_df = assignments.filter(size("ahead") > 0)
    if level < settings.max_depth:
        active_df = _consume_segments(active_df, lit(1))
    else:
        active_df = scratch.materialize(
            _consume_deep_segments(active_df, node_keys, settings, scratch)
        )
    branches = active_df.groupBy(*node_keys, "segment", *node_stat_cols).agg(
        *[F.sum(column).alias(column) for column in _COUNT_COLUMNS]
    )
    branches = scratch.materialize(branches.withColumn("child", _child(settings)))

    children = branches.groupBy(*node_keys, "child", *node_stat_cols).agg(
        when(F.count("*") == 1, F.min("segment"))
        .when(col("child") == _VARIABLE_MARKER, "*")
        .otherwise(format_string("{%s..%s}", F.min("segment"), F.max("segment")))
        .alias("name"),
        *[F.sum(column).alias(column) for column in _COUNT_COLUMNS],
    )
    # Exclude a child's own labels from its prior to avoid double counting them down the tree.
    sibling_counts = (
        col(f"node_{column}") - col(column) for column in ("blocked", "labelled")
    )
    children = children.select(
        *node_keys,
        "child",
        "name",
        _smoothed_block_rate(*sibling_counts, settings).alias("prior"),
        *[col(column).alias(f"node_{column}") for column in _COUNT_COLUMNS],
    )
    child_lookup = branches.select(*node_keys, "segment", "child")
    with_child_df = skew_safe_left_join(
        active_df.drop(*node_stat_cols), child_lookup, [*node_keys, "segment"], "shape"
    )
    reassigned_df = skew_safe_left_join(
        with_child_df, scratch.materialize(children), [*node_keys, "child"], "shape"
    )
    reassigned_df = reassigned_df.withColumn(
        "template", concat_ws("/", "template", "name")
    )
    return assignments.filter(size("ahead") == 0).unionByName(
        reassigned_df.drop("child", "name", "segment")
    )


def _consume_segments(active_df: DataFrame, count: Column) -> DataFrame:
    """Remove the first ``count`` segments from ``ahead`` and concatenate them into ``segment``."""
    segment = array_join(F.slice("ahead", 1, count), "/")
    remaining = F.slice("ahead", count + 1, size("ahead"))
    return active_df.withColumns({"segment": segment, "ahead": remaining})


def _consume_deep_segments(
    active_df: DataFrame,
    node_keys: list[str],
    settings: TreeSettings,
    scratch: ScratchScope,
) -> DataFrame:
    """Consume all remaining segments as ``**`` if a node's verdict is final, else their common prefix.

    A single child has the same counts and prior as its parent, so the longest common prefix of a
    node's shapes can be consumed in one step.
    """
    bounds = active_df.groupBy(*node_keys).agg(
        F.min("ahead").alias("low"), F.max("ahead").alias("high")
    )
    first_mismatch = (
        "nullif(array_position(zip_with(low, high, (a, b) -> a <=> b), false), 0)"
    )
    prefix_lengths = bounds.selectExpr(
        *node_keys, f"int(coalesce({first_mismatch} - 1, size(low))) AS shared"
    )
    active_df = skew_safe_left_join(
        active_df, scratch.materialize(prefix_lengths), node_keys, "shape"
    )
    active_df = active_df.withColumn(
        "settled", _is_verdict_final(settings) & (size("ahead") > 1)
    )
    count = when(col("settled"), size("ahead")).otherwise(greatest("shared", lit(1)))
    segment = when(col("settled"), "**").otherwise(col("segment"))
    return (
        _consume_segments(active_df, count)
        .withColumn("segment", segment)
        .drop("shared", "settled")
    )


def _is_verdict_final(settings: TreeSettings) -> Column:
    """Check whether every template below a node would get the same verdict as the node.

    If all labels agree, purity can only move towards them. With at most one label it is unchanged.
    """
    blocked = col("node_blocked")
    labelled = col("node_labelled")
    is_rejected = (
        _smoothed_block_rate(blocked, labelled, settings) >= settings.reject_from
    )
    return (labelled <= 1) | (blocked == when(is_rejected, labelled).otherwise(0))


def _child(settings: TreeSettings) -> Column:
    """Return a branch's own segment, or a shared merge key. Only merge keys start with a slash."""
    block_rate = try_divide("node_blocked", "node_labelled")
    finite_population_correction = try_divide(
        expr("node_labelled - labelled"), expr("node_labelled - 1")
    )
    variance = (
        col("labelled") * block_rate * (1 - block_rate) * finite_population_correction
    )
    deviation = F.abs(col("blocked") - col("labelled") * block_rate)
    is_outlier = coalesce(
        deviation > settings.max_deviation * sqrt(variance) + 1e-9, lit(False)
    )
    is_variable = col("urls") < settings.variable_share * col("node_urls")
    # After the arcsine transform, any proportion of n labels has a standard error of 1 / (2 sqrt(n)).
    bucket_width = settings.max_deviation / (2 * settings.min_labels**0.5)
    bucket_key = expr(
        f"concat('/', floor(asin(sqrt(blocked / labelled)) / {bucket_width}D))"
    )
    return (
        when(col("segment") == _END_MARKER, _END_MARKER)
        .when(is_variable & ~is_outlier, _VARIABLE_MARKER)
        .when(col("labelled") >= settings.min_labels, bucket_key)
        .otherwise(col("segment"))
    )
