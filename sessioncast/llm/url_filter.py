"""URL filtering using explicit rules and a learned tree of path templates per host. Runs entirely in the JVM.

1. Numbers and long hexadecimal ids in a path are replaced with ``*``, as is any segment that is rare at its depth.
2. Each host's templates form a tree. Sibling branches with statistically indistinguishable label rates are merged
   into one ``{wanted}`` or ``{unwanted}`` branch to pool sparse labels.
3. A template's purity is its fraction of unwanted pages, smoothed towards the host's rate.

Pages are first counted per host and path shape. The tree is then built from those counts with aggregations and
salted joins, so no host has to fit in a single task.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessioncast.naming import deduplicate_names
from sessioncast.operators.joins import lookup
from sessioncast.runtime import materialize

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# A UUID, a long hexadecimal id, or a number.
_VARIABLE_PATTERN = (
    r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}|[0-9]+"
)
_WILDCARD = "*"


class Rule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, matching paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for building and scoring the template tree."""

    # A segment with fewer pages than this for its host and depth is replaced with a wildcard.
    min_pages: int = 3
    # Anything beyond this depth is treated as part of the last segment.
    max_depth: int = 16
    # To be merged, a branch needs at least min_labels labels and a rate within max_z standard errors of its siblings'.
    min_labels: int = 2
    max_z: float = 1.96
    # Smoothing pseudo-count. The prior is the host's rate for a template, and the base rate for a host.
    prior_labels: float = 4.0
    base_rate: float = 0.2
    min_purity: float = 0.7


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Classify each ``url`` as allowed or blocked, learning from the boolean ``unwanted`` label (null if unknown).

    Adds ``host``, ``path``, the matching ``rule`` (or null), the ``template``, its ``purity`` and the ``verdict``.
    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, a page is
    blocked when its purity is at least ``min_purity`` and allowed otherwise.

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes the query string and fragment.
    URLs that are null or lack ``://`` get an empty host and path, and are scored as one group. URLs are never
    truncated, and duplicate rows are each counted. All columns are preserved, except that existing columns with
    the names above are overwritten. Empty input returns an empty DataFrame.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    (shape_col,) = deduplicate_names(["shape"], pages.columns)
    parsed_df = (
        pages.drop("template", "purity")
        .withColumns({"host": host, "path": F.regexp_extract(url, _HOST_AND_PATH, 2)})
        .withColumn(
            shape_col,
            F.regexp_replace(F.btrim("path", F.lit("/")), _VARIABLE_PATTERN, _WILDCARD),
        )
    )
    templates = _score_templates(
        parsed_df.select("host", F.col(shape_col).alias("shape"), "unwanted"), settings
    )
    scored_df = lookup(
        parsed_df, templates.withColumnRenamed("shape", shape_col), ["host", shape_col]
    ).drop(shape_col)

    rule = _match_best_rule(rules)
    learned_verdict = F.when(F.col("purity") >= settings.min_purity, "block").otherwise(
        "allow"
    )
    return scored_df.withColumns(
        {"rule": rule["name"], "verdict": F.coalesce(rule["verdict"], learned_verdict)}
    )


def _match_best_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    match_exprs = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _score_templates(pages: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Compute the ``template`` and ``purity`` for each ``host`` and ``shape``."""
    count_exprs = (
        F.count("*").alias("pages"),
        F.count("unwanted").alias("labels"),
        F.count_if("unwanted").alias("bad"),
    )
    shapes = pages.groupBy("host", "shape").agg(*count_exprs)
    shapes = materialize(
        shapes.withColumn("segments", F.split("shape", "/", settings.max_depth))
    )
    shapes = materialize(_generalize_segments(shapes, settings))
    shapes = materialize(_merge_branches(shapes, settings))
    shapes = shapes.withColumn(
        "template", F.concat(F.lit("/"), F.array_join("segments", "/"))
    )

    def smooth_rate(prior: Column) -> Column:
        return (F.col("bad") + settings.prior_labels * prior) / (
            F.col("labels") + settings.prior_labels
        )

    host_rates = _sum_label_counts(shapes, "host").select(
        "host", smooth_rate(F.lit(settings.base_rate)).alias("host_rate")
    )
    templates = lookup(
        _sum_label_counts(shapes, "host", "template"), host_rates, ["host"]
    )
    purities = templates.select(
        "host", "template", smooth_rate(F.col("host_rate")).alias("purity")
    )
    return lookup(
        shapes.select("host", "shape", "template"), purities, ["host", "template"]
    )


def _generalize_segments(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    segments = _explode_segments(shapes)
    join_keys = ["host", "depth", "segment"]
    frequent_df = (
        segments.groupBy(*join_keys)
        .agg(F.sum("pages").alias("support"))
        .filter(F.col("support") >= settings.min_pages)
    )
    segment_expr = F.when(F.isnotnull("support"), F.col("segment")).otherwise(_WILDCARD)
    return _reassemble_segments(
        lookup(segments.drop("parent"), frequent_df, join_keys), segment_expr
    )


def _merge_branches(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Merge sibling branches with the same majority label, unless a two-proportion z-test shows their rates differ."""
    segments = _explode_segments(shapes)
    branch_keys = ["host", "parent", "segment"]
    sibling_keys = ["host", "parent", "leaning"]
    majority_label = F.when(2 * F.col("bad") > F.col("labels"), "{unwanted}").otherwise(
        "{wanted}"
    )
    branches = (
        _sum_label_counts(segments, *branch_keys)
        .filter(F.col("labels") >= settings.min_labels)
        .withColumn("leaning", majority_label)
    )
    sibling_totals = _sum_label_counts(branches, *sibling_keys).toDF(
        *sibling_keys, "all_labels", "all_bad"
    )

    other_labels = F.col("all_labels") - F.col("labels")
    pooled_rate = F.try_divide("all_bad", "all_labels")
    rate_diff = F.try_divide("bad", "labels") - F.try_divide(
        F.col("all_bad") - F.col("bad"), other_labels
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * F.try_divide(F.try_divide("all_labels", "labels"), other_labels)
    )
    mergeable_df = lookup(branches, sibling_totals, sibling_keys).filter(
        rate_diff * rate_diff <= settings.max_z**2 * variance
    )
    return _reassemble_segments(
        lookup(segments, mergeable_df.select(*branch_keys, "leaning"), branch_keys),
        F.coalesce("leaning", "segment"),
    )


def _explode_segments(shapes: DataFrame) -> DataFrame:
    """Explode each shape into one row per ``segment``, with its ``depth`` and its path prefix hash as ``parent``."""
    segments = shapes.select("*", F.posexplode("segments").alias("depth", "segment"))
    return segments.withColumn(
        "parent", F.xxhash64("depth", F.slice("segments", 1, F.col("depth")))
    ).drop("segments")


def _reassemble_segments(segments: DataFrame, segment_expr: Column) -> DataFrame:
    """Invert ``_explode_segments``, replacing each segment with ``segment_expr``."""
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("depth", segment_expr.alias("segment")))
    )
    return segments.groupBy("host", "shape", "pages", "labels", "bad").agg(
        sorted_segments["segment"].alias("segments")
    )


def _sum_label_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("labels").alias("labels"), F.sum("bad").alias("bad")
    )
