"""URL classification by explicit rules, falling back to the label statistics of per-host path templates.

The template tree is built from labelled URLs one level at a time, for all hosts at once and from aggregated counts, so
a hot host reduces to a few rows. Numbers and ids in a segment are replaced with placeholders. A branch stays literal
only if it is frequent and not shown to behave like its siblings; all others merge, with their subtrees, into the wildcard.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.skew import salted_lookup
from tallyhouse.sources.scratch import MeasuredFrame, checkpoint, measure, spill

ALLOW, BLOCK = "allow", "block"
WILDCARD, ANY_TAIL = "{*}", "{**}"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_ID_PATTERN = "(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}"
_COUNT_COLUMNS = ("urls", "labelled", "bad")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule that matches a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateTree:
    """The literal branches at each level, and the ``templates`` with their counts and ``purity``."""

    max_depth: int
    literals: tuple[MeasuredFrame, ...]
    templates: MeasuredFrame


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text between the first ``://`` and ``/``, ``?`` or ``#``; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the text after the host, up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 2)


def find_matching_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Ties go to the first rule."""

    def match_rule(rule: Rule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    return F.coalesce(
        *map(match_rule, longest_first),
        F.lit(None).cast("struct<name:string, verdict:string>"),
    )


def generate_weak_labels(
    pages: DataFrame, rules: Iterable[Rule], spam_words: Sequence[str]
) -> DataFrame:
    """Return ``url`` and a weak label ``bad`` for unreviewed crawled pages, as training data for classifying new URLs.

    A matching rule sets the label. Otherwise ``bad`` is whether ``html`` has a spam word, or null if ``html`` is null.
    """
    url = F.col("url")
    blocked_by_rule = (
        find_matching_rule(extract_host(url), extract_path(url), rules)["verdict"]
        == BLOCK
    )
    has_spam_word = F.col("html").rlike(
        rf"(?i)\b(?:{'|'.join(map(re.escape, spam_words)) or '(?!)'})\b"
    )
    return pages.select(url, F.coalesce(blocked_by_rule, has_spam_word).alias("bad"))


def fit_templates(
    examples: DataFrame,
    max_depth: int = 6,
    min_support: int = 5,
    max_z: float = 2.0,
    smoothing: float = 2.0,
) -> TemplateTree:
    """Learn templates from ``url`` and the boolean label ``bad``. Null labels affect only the tree's structure.

    A branch with fewer than ``min_support`` URLs merges into the wildcard. One with at least that many labels also
    merges if a two-proportion z-test against its siblings stays within ``max_z``. Segments beyond ``max_depth`` collapse
    into one trailing wildcard. Purity is the fraction of bad labels after adding ``smoothing`` pseudo-counts, half bad.
    """
    url, bad = F.col("url"), F.col("bad")
    grouped = examples.groupBy(
        extract_host(url).alias("host"),
        _split_path(extract_path(url), max_depth).alias("segments"),
    )
    counts = grouped.agg(
        F.count("*").alias("urls"),
        F.count(bad).alias("labelled"),
        F.count_if(bad).alias("bad"),
    )
    leaves = measure(counts, depth=F.max(F.size("segments")))
    paths, literals = leaves.rows, []
    for level in range(1, (leaves.figures["depth"] or 0) + 1):
        literals.append(
            measure(_find_literal_branches(paths, level, min_support, max_z))
        )
        paths = spill(
            _sum_counts(
                _generalise_paths(paths, level, literals[-1]), "host", "segments"
            )
        ).rows
    purity = (bad + smoothing / 2) / (F.col("labelled") + smoothing)
    templates = paths.select(
        "host",
        _format_template().alias("template"),
        *_COUNT_COLUMNS,
        purity.alias("purity"),
    )
    return TemplateTree(max_depth, tuple(literals), measure(templates))


def classify_urls(
    pages: DataFrame,
    tree: TemplateTree,
    rules: Iterable[Rule] = (),
    min_purity: float = 0.8,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each row's ``url``.

    A matching rule takes precedence. Otherwise a URL is blocked if its template's purity is at least ``min_purity``; a
    URL with an unseen template has null purity and is allowed. A null or malformed URL has an empty host and path, and
    is classified like any other. Duplicate rows get the same verdict, null ids are preserved, extra columns are
    ignored, and empty input returns no rows.
    """
    parsed = pages.select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    )
    with_shape = parsed.withColumn("shape", _split_path(F.col("path"), tree.max_depth))
    paths = checkpoint(
        with_shape.select("host", "shape", F.col("shape").alias("segments")).distinct()
    )
    for level, literals in enumerate(tree.literals, 1):
        paths = _generalise_paths(paths, level, literals)
    templates = paths.select("host", "shape", _format_template().alias("template"))
    template_stats = measure(
        salted_lookup(templates, tree.templates, "host", "template")
    )
    scored = salted_lookup(with_shape, template_stats, "host", "shape")

    rule = find_matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(
        rule["verdict"], F.when(F.col("purity") >= min_purity, BLOCK).otherwise(ALLOW)
    )
    return scored.select(
        *parsed.columns,
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        "template",
        "purity",
    )


def _split_path(path: Column, max_depth: int) -> Column:
    normalised = F.regexp_replace(
        F.regexp_replace(path, _ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    segments = F.array_remove(F.split(normalised, "/"), "")
    return F.when(F.size(segments) <= max_depth, segments).otherwise(
        F.array_append(F.slice(segments, 1, max_depth), ANY_TAIL)
    )


def _format_template() -> Column:
    return F.concat(F.lit("/"), F.array_join("segments", "/"))


def _sum_counts(df: DataFrame, *key: str | Column, prefix: str = "") -> DataFrame:
    return df.groupBy(*key).agg(
        *(F.sum(column).alias(prefix + column) for column in _COUNT_COLUMNS)
    )


def _find_literal_branches(
    paths: DataFrame, level: int, min_support: int, max_z: float
) -> DataFrame:
    level_paths = paths.filter(F.size("segments") >= level)
    parent = F.slice("segments", 1, level - 1).alias("parent")
    branch = F.slice("segments", 1, level).alias("branch")
    frequent = _sum_counts(level_paths, "host", parent, branch).filter(
        F.col("urls") >= min_support
    )
    branch_stats = lookup_join(
        frequent,
        _sum_counts(level_paths, "host", parent, prefix="all_"),
        "host",
        "parent",
    )

    n_branch = F.col("labelled")
    n_siblings = F.col("all_labelled") - F.col("labelled")
    pooled_rate = F.try_divide("all_bad", "all_labelled")
    rate_diff = F.try_divide("bad", n_branch) - F.try_divide(
        F.col("all_bad") - F.col("bad"), n_siblings
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (F.try_divide(F.lit(1), n_branch) + F.try_divide(F.lit(1), n_siblings))
    )
    is_similar = (F.least(n_branch, n_siblings) >= max(min_support, 1)) & (
        F.abs(rate_diff) <= max_z * F.sqrt(variance)
    )
    return branch_stats.filter(~is_similar).select(
        "host", "branch", F.lit(True).alias("literal")
    )


def _generalise_paths(
    paths: DataFrame, level: int, literals: MeasuredFrame
) -> DataFrame:
    """Replace each path's segment at ``level`` with the wildcard, unless it is on a literal branch."""
    flagged = salted_lookup(
        paths.withColumn("branch", F.slice("segments", 1, level)),
        literals,
        "host",
        "branch",
    )

    def generalise_segment(segment: Column, index: Column) -> Column:
        return F.when(
            (index == level - 1) & F.col("literal").isNull(), WILDCARD
        ).otherwise(segment)

    return flagged.withColumn(
        "segments", F.transform("segments", generalise_segment)
    ).drop("branch", "literal")
