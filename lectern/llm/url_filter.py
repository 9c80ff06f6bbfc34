"""URL filtering with a per-host tree of path templates that propagates sparse labels to similar URLs.

The tree is stored as a table of leaves and generalised one level at a time, so a host's full tree never
has to fit in memory.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_overlap,
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from lectern.llm.runtime import Materializer, steps
from lectern.llm.text import lower_ascii
from lectern.operators.joins import join_lookup
from lectern.session import materialize

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Patterns for the dynamic parts of a path segment, mapped to their placeholders.
PATH_PLACEHOLDERS = {
    r"\b\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\b": "{uuid}",
    r"\b\p{XDigit}{16,}+\b": "{hex}",
    r"\d+": "{n}",
}
# Keywords that indicate gambling, adult, pharmacy, advertising and link-farm URLs.
SPAM_WORDS = (
    "ads",
    "adserver",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "gambling",
    "jackpot",
    "payday",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)


class UrlRule(NamedTuple):
    """A verdict for a host and all its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for generalising a host's paths into templates and deciding which to block.

    A segment seen in fewer than `min_support` URLs is treated as variable. A branch is merged with its
    siblings if its bad-label rate is within `similarity_z` standard errors of theirs. Segments beyond
    `depth` are collapsed into one final level. Purity is the bad-label rate, smoothed towards `prior` with
    a pseudocount of `smoothing`. Templates with a purity of at least `min_purity` are blocked.
    """

    min_support: int = 3
    similarity_z: float = 1.0
    depth: int = 6
    prior: float = 0.2
    smoothing: float = 1.0
    min_purity: float = 0.75


def extract_host(url: Column) -> Column:
    """Extract the lowercased host, from the first `://` up to `/`, `?` or `#`; empty if there is no `://`."""
    return lower_ascii(coalesce(regexp_extract(url, HOST_AND_PATH_PATTERN, 1), lit("")))


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment; empty if there is no `://`."""
    return coalesce(regexp_extract(url, HOST_AND_PATH_PATTERN, 2), lit(""))


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null. Ties go to the first listed."""
    cases = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))


def host_has_spam_word(url: Column, words: Sequence[str] = SPAM_WORDS) -> Column:
    """Return a weak label for unlabelled crawls: true if the host contains one of `words`, otherwise null."""
    return when(
        arrays_overlap(split(extract_host(url), "[^a-z]+"), lit(list(words))), True
    )


def _normalise_path_segments(path: Column, depth: int) -> Column:
    """Split a path into segments, replacing UUIDs, hex strings and numbers with placeholders."""
    for pattern, placeholder in PATH_PLACEHOLDERS.items():
        path = regexp_replace(path, pattern, placeholder)
    return array_remove(split(btrim(path, lit("/")), "/+", depth + 1), "")


def _count_and_sums(*names: str) -> list[Column]:
    return [count("*").alias("n_rows"), *(F.sum(name).alias(name) for name in names)]


def _node_key(depth: int) -> Column:
    """Build the key of a leaf's template node at `depth`. Hosts have no slashes, so keys are unambiguous."""
    return concat_ws("/", "host", F.slice("segments", 1, depth))


def _generalise_level(
    leaves: DataFrame, level: int, settings: TreeSettings, store: Materializer
) -> DataFrame:
    """Merge rare or statistically similar sibling branches at `level` into one `*` branch per parent."""
    eligible_leaves = leaves.filter(size("segments") >= level)
    grouped = eligible_leaves.groupBy(
        _node_key(level - 1).alias("parent"), _node_key(level).alias("node")
    )
    branches = grouped.agg(*_count_and_sums("n_urls", "n_labelled", "n_bad"))
    parent_totals = branches.groupBy("parent").agg(
        count("*").alias("n_rows"),
        F.sum("n_labelled").alias("all_labelled"),
        F.sum("n_bad").alias("all_bad"),
    )
    if (parent_totals := store(parent_totals.filter("n_rows > 1"))).isEmpty():
        return leaves
    siblings = join_lookup(branches, parent_totals, "parent", col("node")).filter(
        isnotnull("all_labelled")
    )

    # Two-proportion z-test of each branch against its siblings, cross-multiplied to avoid division.
    labelled = col("n_labelled").cast("double")
    bad = col("n_bad").cast("double")
    all_labelled = col("all_labelled").cast("double")
    all_bad = col("all_bad").cast("double")
    scaled_sq_diff = F.pow(bad * all_labelled - all_bad * labelled, 2) * all_labelled
    scaled_variance = (
        labelled * (all_labelled - labelled) * all_bad * (all_labelled - all_bad)
    )
    is_significant = scaled_sq_diff > settings.similarity_z**2 * scaled_variance
    is_comparable = (labelled > 0) & (labelled < all_labelled)
    merged = siblings.filter(
        ~is_significant & (is_comparable | (col("n_urls") < settings.min_support))
    )

    merged = store(merged.select("node", "n_rows", lit(True).alias("merged")))
    flagged = join_lookup(
        leaves.withColumn("node", _node_key(level)), merged, "node", col("leaf")
    )
    wildcarded = transform(
        "segments", lambda segment, i: when(i == level - 1, "*").otherwise(segment)
    )
    segments = when(col("merged"), wildcarded).otherwise(col("segments"))
    return store(flagged.withColumn("segments", segments).select(*leaves.columns))


def _score_leaves(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the generalised `template` of each `leaf`, along with that template's `purity`."""
    with steps(urls.sparkSession) as store:
        counts = [
            "count(*) AS n_urls",
            "count(bad) AS n_labelled",
            "count_if(bad) AS n_bad",
        ]
        leaves = store(urls.groupBy("leaf", "host", "segments").agg(*map(expr, counts)))
        for level in range(
            1, (leaves.agg(F.max(size("segments"))).first()[0] or 0) + 1
        ):
            leaves = _generalise_level(leaves, level, settings, store)

        leaves = leaves.withColumn("template", _node_key(settings.depth + 1))
        pseudocount = settings.smoothing
        purity = (col("n_bad") + settings.prior * pseudocount) / (
            col("n_labelled") + pseudocount
        )
        templates = leaves.groupBy("template").agg(
            *_count_and_sums("n_labelled", "n_bad")
        )
        templates = store(
            templates.select("template", "n_rows", purity.alias("purity"))
        )
        scored = join_lookup(leaves, templates, "template", col("leaf"))
        return materialize(
            scored.select("leaf", col("n_urls").alias("n_rows"), "template", "purity")
        )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, matching `rule`, `verdict`, `template` and `purity`.

    `is_bad` labels the rows of `pages` as true, false or null (unlabelled). A matching rule sets the URL's
    verdict and overrides its label. Other URLs are blocked only if their template is blocked, so
    templates without labels are allowed.

    A null URL, or one without `://`, has an empty host and path. Every row is counted and classified,
    regardless of `page_id`. Empty input produces an empty result.
    """
    url = col("url").cast("string")
    parsed = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        is_bad.alias("bad"),
    )
    urls = (
        parsed.withColumn("rule", match_longest_rule(col("host"), col("path"), rules))
        .withColumn(
            "bad", coalesce(col("rule.verdict") == "block", col("bad").cast("boolean"))
        )
        .withColumn("segments", _normalise_path_segments(col("path"), settings.depth))
        .withColumn("leaf", _node_key(settings.depth + 1))
    )
    scored = join_lookup(
        urls, _score_leaves(urls, settings), "leaf", struct("page_id", "path")
    )
    template_verdict = when(col("purity") >= settings.min_purity, "block").otherwise(
        "allow"
    )
    verdict = coalesce("rule.verdict", template_verdict).alias("verdict")
    return scored.select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        verdict,
        "template",
        "purity",
    )
