"""URL filtering with explicit rules and a learned per-host path template tree, using only built-in Spark functions.

In a template, ``#`` matches a number or a long hexadecimal ID, and ``?`` matches any segment. Neither character can
appear in a URL path.
"""

import re
from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import DataFrame

from locusloom.functions.sql import exprs, literal, evaluate_once
from locusloom.llm.rows import unwrap_row, wrap_row
from locusloom.runtime import (
    Measured,
    checkpoint,
    materialize_with_metrics,
    salted_join,
    with_group_aggregates,
)

# Common keywords in gambling, pharmacy, loan and adult spam.
SPAM_WORDS = ("bets", "betting", "casino", "payday", "pills", "poker", "porn", "viagra")

_COUNT_AGGREGATES = (
    "sum(n_urls) AS n_urls",
    "sum(n_labelled) AS n_labelled",
    "sum(n_bad) AS n_bad",
)


class Rule(NamedTuple):
    """Applies ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def label_by_content(
    pages: DataFrame,
    spam_words: Sequence[str] = SPAM_WORDS,
    max_symbol_ratio: float = 0.05,
) -> DataFrame:
    """Add a weak ``is_bad`` label based on each page's ``html``, for crawls without manual labels.

    A page is bad if its text, with tags stripped, contains a spam word or exceeds ``max_symbol_ratio``.
    Pages with null ``html`` get a null label.
    """
    spam_regex = literal(rf"\b(?:{'|'.join(map(re.escape, spam_words)) or '(?!)'})\b")
    is_bad = f"rlike(visible, {spam_regex}) OR regexp_count(visible, '[#*$%&|]') > {max_symbol_ratio} * length(visible)"
    stripped = wrap_row(pages).selectExpr(
        "row",
        evaluate_once("lower(regexp_replace(row.html, '<[^<>]*+>', ' '))", "visible"),
    )
    return unwrap_row(stripped.selectExpr("row", f"{is_bad} AS is_bad"), "is_bad")


def _parse_urls(urls: DataFrame, max_depth: int) -> DataFrame:
    """Wrap each row in a ``row`` struct and add its ``host``, ``path`` and ``shape`` (normalized path segments).

    ``shape`` has at most ``max_depth`` segments; the last one holds the remainder of the path.
    """
    host, path = (
        f"nvl(regexp_extract(row.url, '://([^/?#]*)([^?#]*)', {group}), '')"
        for group in (1, 2)
    )
    id_regex = "(?<![0-9a-fA-F-])[0-9a-fA-F-]{16,}+|[0-9]++"
    return (
        wrap_row(urls)
        .selectExpr(
            "row",
            f"translate({host}, '{ascii_uppercase}', '{ascii_lowercase}') AS host",
            f"{path} AS path",
        )
        .selectExpr(
            "*",
            f"split(regexp_replace(substr(path, 2), '{id_regex}', '#'), '/', {max_depth}) AS shape",
        )
    )


def fit_templates(
    urls: DataFrame,
    max_depth: int = 6,
    min_labelled: int = 5,
    min_z: float = 3.0,
    smoothing: float = 2.0,
) -> DataFrame:
    """Fit a template tree for each host from the ``url`` and ``is_bad`` columns. A null ``is_bad`` means unlabelled.

    Under each node, a segment gets its own branch only if it has at least ``min_labelled`` labels and its bad-label
    rate differs from its siblings' by at least ``min_z`` standard errors. All other segments merge into the
    wildcard, and significant segments merge with each other if their rates fall in the same bucket of width 0.1.
    A node's ``purity`` is its bad-label rate, smoothed towards its parent's with a pseudocount of ``smoothing``.
    The tree has at most ``max_depth`` levels; the last treats the remainder of a path as one segment.

    Returns the edges: ``host``, ``level``, ``parent``, ``segment``, and the child's ``template``, ``n_urls``,
    ``n_labelled``, ``n_bad`` and ``purity``. URLs are pre-aggregated by path shape, so the cost per host depends on
    its number of distinct shapes. Duplicate rows are all counted, and empty input yields an empty tree.
    """
    shape_counts = materialize_with_metrics(
        _parse_urls(urls, max_depth)
        .groupBy("host", "shape")
        .agg(
            *exprs(
                "count(*) AS n_urls",
                "count(row.is_bad) AS n_labelled",
                "count_if(row.is_bad) AS n_bad",
            )
        )
        .selectExpr("*", "'' AS template"),
        "nvl(max(size(shape)), 0) AS deepest",
        "(nvl(sum(n_bad), 0) + 1) / (nvl(sum(n_labelled), 0) + 2) AS overall",
    )

    def purity_sql(prior: str) -> str:
        return (
            f"(n_bad + {smoothing}D * {prior}) / (n_labelled + {smoothing}D) AS purity"
        )

    shapes = shape_counts.frame
    count_columns = ["n_urls", "n_labelled", "n_bad"]
    roots = shapes.groupBy("host", "template").agg(*exprs(*_COUNT_AGGREGATES))
    root_columns = (
        "host",
        "0 AS level",
        "'' AS parent",
        "'' AS segment",
        "template",
        *count_columns,
    )
    levels = [
        materialize_with_metrics(
            roots.selectExpr(
                *root_columns, purity_sql(f"{shape_counts.figures['overall']}D")
            )
        )
    ]
    for level in range(1, shape_counts.figures["deepest"] + 1):
        if level > 1:
            shapes = _advance_templates(shapes, levels[-1], level - 1)
        edges = _build_child_edges(shapes, levels[-1].frame, level, min_labelled, min_z)
        columns = (
            "host",
            f"{level} AS level",
            "parent",
            "segment",
            "template",
            *count_columns,
        )
        levels.append(
            materialize_with_metrics(
                edges.selectExpr(*columns, purity_sql("parent_purity"))
            )
        )
    return reduce(DataFrame.union, (level.frame for level in levels)).selectExpr(
        "*", f"{max_depth} AS depth"
    )


def _build_child_edges(
    shapes: DataFrame, parents: DataFrame, level: int, min_labelled: int, min_z: float
) -> DataFrame:
    """Build the edges from the nodes in ``parents`` to their children at ``level``."""
    branches = (
        shapes.where(f"size(shape) >= {level}")
        .groupBy(*exprs("host", "template AS parent", f"shape[{level - 1}] AS segment"))
        .agg(*exprs(*_COUNT_AGGREGATES))
    )
    parent_stats = parents.selectExpr(
        "host",
        "template AS parent",
        "double(n_labelled) AS total",
        "double(n_bad) AS bad",
        "purity AS parent_purity",
    )
    # Chi-squared statistic of a branch against its siblings, equal to the squared z-score.
    chi_squared = """try_divide(total * pow(n_bad * total - n_labelled * bad, 2),
        n_labelled * (total - n_labelled) * bad * (total - bad))"""
    is_significant = f"n_labelled >= {min_labelled} AND {chi_squared} >= {min_z**2}"
    merged = checkpoint(
        salted_join(branches, parent_stats.distinct(), ["host", "parent"])
        .selectExpr(
            "*",
            f"if({is_significant}, least(10 * n_bad div n_labelled, 9), -1) AS tenth",
        )
        .groupBy(
            *exprs(
                "host",
                "parent",
                "parent_purity",
                "tenth",
                "if(tenth < 0, '?', segment) AS segment",
            )
        )
        .agg(
            *exprs(
                "sum(n_urls) AS urls",
                "sum(n_labelled) AS labelled",
                "sum(n_bad) AS bad",
            )
        )
    )
    return with_group_aggregates(
        merged,
        ["host", "parent", "tenth"],
        "concat(parent, '/', min(segment), if(count(*) > 1, concat('?and ', count(*) - 1, ' more'), '')) AS template",
        "sum(urls) AS n_urls",
        "sum(labelled) AS n_labelled",
        "sum(bad) AS n_bad",
    )


def _advance_templates(shapes: DataFrame, edges: Measured, level: int) -> DataFrame:
    """Advance each shape's ``template`` by exact segment match, then by wildcard; keep it if neither matches."""
    exact_edges = edges.select(
        "host", "parent AS template", "segment", "template AS by_name"
    )
    wildcard_edges = edges.where("segment = '?'").select(
        "host", "parent AS template", "template AS by_wildcard"
    )
    matches = shapes.selectExpr("*", f"get(shape, {level - 1}) AS segment")
    matches = salted_join(matches, exact_edges, ["host", "template", "segment"], "left")
    matches = salted_join(
        matches,
        wildcard_edges,
        ["host", "template"],
        "left",
        condition="segment IS NOT NULL",
    )
    other_columns = (name for name in shapes.columns if name != "template")
    return checkpoint(
        matches.selectExpr(
            *other_columns, "coalesce(by_name, by_wildcard, template) AS template"
        )
    )


def _longest_matching_rule_sql(rules: Sequence[Rule]) -> str:
    when_clauses = (
        f"""WHEN endswith(concat('.', host), {literal("." + rule.host)}) AND startswith(path, {literal(rule.path)})
        THEN array({literal(rule.host + rule.path)}, {literal(rule.verdict)})"""
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return f"CASE WHEN false THEN array('') {' '.join(when_clauses)} END"


def classify_urls(
    urls: DataFrame,
    tree: DataFrame,
    rules: Sequence[Rule] = (),
    min_purity: float = 0.7,
    min_labelled: int = 3,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` (allow or block).

    The longest matching rule takes precedence, with ties broken by list order. If no rule matches, a URL is blocked
    when its deepest matching node in ``tree`` has at least ``min_labelled`` labels and a purity of at least
    ``min_purity``. Hosts missing from the tree are allowed by default.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased; the path
    follows, up to a ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``. Rows are classified
    independently, regardless of length or duplicates, and empty input yields empty output. Result columns replace
    input columns of the same name; all other columns are preserved.
    """
    edges = materialize_with_metrics(
        tree, "nvl(max(level), 0) AS deepest", "nvl(max(depth), 1) AS depth"
    )
    parsed = _parse_urls(urls, edges.figures["depth"])
    shapes = parsed.selectExpr("host", "shape", "'' AS template").distinct()
    for level in range(1, edges.figures["deepest"] + 1):
        shapes = _advance_templates(shapes, edges.where(f"level = {level}"), level)
    nodes = edges.frame.select("host", "template", "n_labelled", "purity").distinct()
    tree_verdict = f"if(n_labelled >= {min_labelled} AND purity >= {min_purity}D, 'block', 'allow')"
    classified = (
        salted_join(
            parsed,
            salted_join(shapes, nodes, ["host", "template"]),
            ["host", "shape"],
            "left",
            "to_json(row)",
        )
        .selectExpr("*", f"{_longest_matching_rule_sql(rules)} AS ruling")
        .selectExpr(
            "*", "ruling[0] AS rule", f"nvl(ruling[1], {tree_verdict}) AS verdict"
        )
    )
    return unwrap_row(
        classified, "host", "path", "rule", "template", "purity", "verdict"
    )
