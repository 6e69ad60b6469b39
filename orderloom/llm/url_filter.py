"""URL classification by rules and a tree of path templates, using only DataFrame functions.

Each host's tree is built top-down, one path level at a time:

- Numbers, dates and IDs become ``{n}`` or ``{id}``, and infrequent segments become ``*``.
- Siblings whose bad-page rate is not significantly different from that of the most labelled one are
  merged with it, as in ``{en,...}``. Their subtrees are pooled from that level down.

A template is rejected if its smoothed bad-page rate reaches a threshold. Each step aggregates per
tree node, so a host's URLs never have to be collected into a single partition.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import join_skewed, stored

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_VARIABLE_SEGMENTS = {
    "{n}": "[0-9][0-9_-]*+",
    "{id}": "(?=[a-fA-F-]*+[0-9])[0-9a-fA-F-]{8,}+",
}
_COUNT_COLUMNS = ("urls", "labelled", "bad")


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class TreeConfig:
    """Settings for building and scoring path templates.

    A segment stays literal if it has at least ``min_urls`` URLs. Merging a branch or rejecting a
    template requires ``min_labels`` labelled pages. Siblings merge within ``max_z`` standard
    errors. A template's purity is its bad-page rate after adding ``smoothing`` pseudo-counts at
    the global rate. Segments deeper than ``depth`` levels are matched by ``**``.
    """

    min_urls: int = 3
    min_labels: int = 5
    max_z: float = 2.0
    smoothing: float = 2.0
    reject_from: float = 0.75
    depth: int = 6


def classify_urls(
    pages_df: DataFrame, rules: Sequence[Rule] = (), config: TreeConfig = TreeConfig()
) -> DataFrame:
    """Return a verdict for each (page_id, url, is_bad) row, where ``is_bad`` is null if unknown.

    The output columns are page_id, host, path, rule, verdict, template, labelled and purity. The
    longest matching rule takes precedence, with ties going to block rules. If no rule matches, the
    template determines the verdict.

    A null URL, or one without ``://``, has an empty host and path. IDs may be null, duplicate rows
    are each counted and classified, and other columns are ignored. Without labels, only rules can
    block a URL.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    urls_df = pages_df.select(
        "page_id",
        "is_bad",
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
        _normalize_path(path, config.depth).alias("shape"),
    )
    templates_df = _build_templates(urls_df, config)
    scored_df = join_skewed(
        urls_df, templates_df, ["host", "shape"], ["page_id", "path"], counted_in="urls"
    )

    is_rejected = (F.col("purity") >= config.reject_from) & (
        F.col("labelled") >= config.min_labels
    )
    rule = _match_rule(rules)
    verdict = F.coalesce(rule[1], F.when(is_rejected, BLOCK).otherwise(ALLOW))
    return scored_df.withColumns({"rule": rule[0], "verdict": verdict}).select(
        "page_id", "host", "path", "rule", "verdict", "template", "labelled", "purity"
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    """Return the name and verdict of the highest-priority matching rule, or null."""

    def build_match_expr(rule: Rule) -> Column:
        in_domain = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        is_match = in_domain & F.col("path").startswith(rule.path)
        return F.when(is_match, F.lit([rule.host + rule.path, rule.verdict]))

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    return F.coalesce(
        *map(build_match_expr, sorted_rules), F.lit(None).cast("array<string>")
    )


def _normalize_path(path: Column, depth: int) -> Column:
    """Drop empty path segments and replace variable-looking segments with wildcards."""
    normalized = F.regexp_replace(path, r"/(?=/|\z)", "")
    for wildcard, pattern in _VARIABLE_SEGMENTS.items():
        normalized = F.regexp_replace(
            normalized, rf"/{pattern}(?=[/.]|\z)", f"/{wildcard}"
        )
    return F.regexp_replace(normalized, rf"(?s)\A((?:/[^/]++){{{depth}}})/.*", "$1/**")


def _build_templates(urls_df: DataFrame, config: TreeConfig) -> DataFrame:
    """Return urls, template, labelled and purity for each host and normalized path (``shape``)."""
    paths_df = urls_df.groupBy("host", "shape").agg(
        F.count("*").alias("urls"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    )
    paths_df = stored(paths_df.withColumn("template", F.lit("")))
    depth = F.regexp_count("shape", F.lit("/"))
    max_depth, n_labelled, n_bad = paths_df.select(
        F.max(depth), F.sum("labelled"), F.sum("bad")
    ).first()

    resolved_df = paths_df.filter(depth == 0)
    for level in range(1, (max_depth or 0) + 1):
        segment = F.split_part("shape", F.lit("/"), F.lit(level + 1))
        paths_df = _extend_templates(
            paths_df.filter(depth >= level).withColumn("segment", segment), config
        )
        resolved_df = resolved_df.unionByName(paths_df.filter(depth == level))

    prior = config.smoothing * n_bad / n_labelled if n_labelled else 0.0
    stats_df = resolved_df.groupBy("host", "template").agg(
        F.sum("labelled").alias("labelled"),
        F.try_divide(F.sum("bad") + prior, F.sum("labelled") + config.smoothing).alias(
            "purity"
        ),
    )
    assignments_df = resolved_df.select("host", "shape", "urls", "template")
    return stored(
        join_skewed(assignments_df, stats_df, ["host", "template"], ["shape"])
    )


def _extend_templates(paths_df: DataFrame, config: TreeConfig) -> DataFrame:
    """Extend each normalized path's template with the branch that its ``segment`` maps to."""
    parent_keys = ["host", "template"]
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    branch = F.when(F.col("urls") >= config.min_urls, F.col("segment")).otherwise("*")
    children_df = stored(
        paths_df.groupBy(*parent_keys, "segment")
        .agg(*sums)
        .withColumn("branch", branch)
    )
    merged_df = stored(
        _merge_similar_branches(
            children_df.groupBy(*parent_keys, "branch").agg(*sums), parent_keys, config
        )
    )

    lookup_df = join_skewed(
        children_df.drop(*_COUNT_COLUMNS),
        merged_df,
        [*parent_keys, "branch"],
        ["segment"],
        "left",
    )
    joined_df = join_skewed(paths_df, lookup_df, [*parent_keys, "segment"], ["shape"])
    new_template = F.concat("template", F.lit("/"), F.coalesce("merged", "branch"))
    return stored(
        joined_df.select(
            "host", "shape", *_COUNT_COLUMNS, new_template.alias("template")
        )
    )


def _merge_similar_branches(
    branches_df: DataFrame, parent_keys: list[str], config: TreeConfig
) -> DataFrame:
    """Assign a shared name to branches that match their reference under a two-proportion z-test.

    Each parent has two reference branches (``trunk``): the most labelled of its mostly good
    branches and of its mostly bad ones. Comparing against these instead of every sibling keeps the
    cost linear.
    """
    group_keys = [*parent_keys, "mostly_bad"]
    eligible_df = branches_df.filter(F.col("labelled") >= config.min_labels)
    eligible_df = eligible_df.withColumn(
        "mostly_bad", 2 * F.col("bad") > F.col("labelled")
    )
    reference_df = eligible_df.groupBy(*group_keys).agg(
        F.max(F.struct("labelled", "branch", "bad")).alias("trunk")
    )

    n_branch = F.col("labelled")
    n_ref = F.col("trunk.labelled")
    pooled_rate = (F.col("bad") + F.col("trunk.bad")) / (n_branch + n_ref)
    std_error = F.sqrt(pooled_rate * (1 - pooled_rate) * (1 / n_branch + 1 / n_ref))
    similar_df = (
        join_skewed(eligible_df, reference_df, group_keys, ["branch"])
        .filter(F.col("branch") != F.col("trunk.branch"))
        .filter(
            F.abs(F.col("bad") / n_branch - F.col("trunk.bad") / n_ref)
            <= config.max_z * std_error
        )
    )
    members = F.explode(F.array("branch", "trunk.branch")).alias("branch")
    merged_name = F.concat(F.lit("{"), "trunk.branch", F.lit(",...}")).alias("merged")
    return similar_df.select(*parent_keys, members, merged_name).distinct()
