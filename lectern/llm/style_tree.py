"""Main-text extraction using a site style tree (Yi, Liu and Li, KDD 2003).

The DOM trees of a host's pages are merged by keying each element on its path from the root. A node of the
merged tree is important if it varies across pages, either in the arrangement of its children
(presentation) or in its text (content). Both are measured by entropy, computed from (node, feature)
counts, so a host's tree is a distributed table and is never loaded into a single task. Pages with the same
*layout* are then pruned identically.

Rotating ads and reader comments vary across pages just as articles do. Importance is therefore also
weighted by semantic markup, which is the only available signal for a host with a single page.
"""

import re
from collections import Counter
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from lectern.llm.html_outline import Outline
from lectern.llm.runtime import apply_arrow_udf, steps
from lectern.llm.text import text_or_empty
from lectern.llm.url_filter import extract_host
from lectern.operators.joins import join_lookup
from lectern.session import materialize

IMPORTANCE_THRESHOLD = 0.3
# The more styles a node has, the more its own importance is weighted relative to its children's.
ATTENUATION = 0.9
# The importance of text shared by all pages, and the weight of elements marked up as non-article content.
LEAST_IMPORTANCE, ASIDE_WEIGHT = 0.05, 0.01

STYLE, SENTENCE, LINKS = range(3)
SUMMARY_SCHEMA = (
    "digest long, layout long, elements array<struct<node: long, parent: int, aside: boolean>>, "
    "features array<struct<element: int, kind: byte, feature: long, n_chars: int>>"
)
_SENTENCE_END = re.compile(rb"[.!?|] ")


def _hash(data: bytes, seed: int = 0) -> int:
    return xxh64_intdigest(data, seed) >> 1


def _map_to_style_tree(
    host: str, outline: Outline
) -> tuple[int, list[tuple[int, int, bool]]]:
    """Return the page's layout hash and each element's style tree node, parent index and aside flag."""
    nodes = [_hash(host.encode())]
    sibling_counts = Counter()
    for element in outline.elements[1:]:
        sibling_counts[key := (element.parent, element.look.style)] += 1
        nodes.append(
            _hash(
                f"{element.look.style} {sibling_counts[key]}".encode(),
                nodes[element.parent],
            )
        )
    elements = list(
        zip(
            nodes,
            (element.parent for element in outline.elements),
            outline.declared_asides(),
        )
    )
    return _hash(repr(elements).encode()), elements


def _summarise_page(host: str, html: str) -> tuple:
    """Extract a page's style tree features: each element's style, distinct sentences and link text length."""
    outline = Outline(html)
    layout, elements = _map_to_style_tree(host, outline)
    features = {
        (i, STYLE, _hash(" ".join(e.children).encode())): 0
        for i, e in enumerate(outline.elements)
    }
    digest = layout
    for element, text, link_chars in outline.blocks:
        digest = _hash(data := text.encode(), digest)
        # Strip digits so that lines differing only in a date or counter match across pages.
        for sentence in _SENTENCE_END.split(data.translate(None, b"0123456789")):
            features[element, SENTENCE, _hash(sentence)] = len(sentence) + 1
        if link_chars:
            features[element, LINKS, 0] = (
                features.get((element, LINKS, 0), 0) + link_chars
            )
    return (
        digest,
        layout,
        elements,
        [(*feature, n_chars) for feature, n_chars in features.items()],
    )


def _diversity(kind: int, weight_col: str) -> Column:
    """Compute 1 minus the weighted mean entropy of a feature kind, with the node's page count as log base.

    A feature on d of m pages has entropy log(d) / log(m). For styles weighted by page count, the
    result is the entropy of the style distribution.
    """
    weight = when(col("kind") == kind, col(weight_col))
    mean_log = F.sum(weight * log("n_pages")) / F.sum(weight)
    return 1 - mean_log / log(greatest(_sum_for_kind(STYLE, "n_pages"), lit(2)))


def _sum_for_kind(kind: int, value_col: str) -> Column:
    return F.sum(when(col("kind") == kind, col(value_col)))


def _node_importance(summaries: DataFrame) -> DataFrame:
    """Compute each node's page count (`n_rows`), `n_styles`, and `presentation` and `content` importance."""
    features = summaries.select("elements", inline("features"))
    node = get("elements", col("element"))["node"].alias("node")
    feature_counts = features.groupBy(node, "kind", "feature").agg(
        count("*").alias("n_pages"), F.sum("n_chars").alias("n_chars")
    )
    link_density = coalesce(
        _sum_for_kind(LINKS, "n_chars") / _sum_for_kind(SENTENCE, "n_chars"), lit(0)
    )
    return feature_counts.groupBy("node").agg(
        _sum_for_kind(STYLE, "n_pages").alias("n_rows"),
        count_if(col("kind") == STYLE).alias("n_styles"),
        _diversity(STYLE, "n_pages").alias("presentation"),
        (_diversity(SENTENCE, "n_chars") * (1 - least(link_density, lit(1)))).alias(
            "content"
        ),
    )


def _prune(elements: list[dict], threshold: float) -> list[bool]:
    """Return a mask of the layout elements whose text should be kept.

    A subtree's importance is a weighted average of its presentation and the mean importance of its text and
    children. Unimportant subtrees are pruned, except for text that scores at least twice the cutoff.
    """
    text_scores = [
        (
            None
            if e["content"] is None
            else e["weight"] * max(e["content"], LEAST_IMPORTANCE)
        )
        for e in elements
    ]
    child_scores = [[] if score is None else [score] for score in text_scores]
    subtree_scores = [0.0] * len(elements)
    for i, element in reversed(list(enumerate(elements))):
        if child_scores[i]:
            child_weight = ATTENUATION ** element["n_styles"]
            presentation = element["weight"] * element["presentation"]
            subtree_scores[i] = (1 - child_weight) * presentation + child_weight * sum(
                child_scores[i]
            ) / len(child_scores[i])
            if i:
                child_scores[element["parent"]].append(subtree_scores[i])

    cutoff = threshold * max([LEAST_IMPORTANCE, *filter(None, text_scores)])
    pruned = [False]
    for element, score in zip(elements[1:], subtree_scores[1:]):
        pruned.append(pruned[element["parent"]] or score < cutoff)
    return [
        (score or 0) >= (2 * cutoff if is_pruned else cutoff)
        for score, is_pruned in zip(text_scores, pruned)
    ]


def _prune_layouts(
    sources: DataFrame, threshold: float, aside_weight: float
) -> DataFrame:
    """Return each `layout` with its page count (`n_rows`) and a mask of the elements to keep (`kept`)."""
    with steps(sources.sparkSession) as checkpoint:
        summary = apply_arrow_udf(
            _summarise_page, SUMMARY_SCHEMA, col("host"), col("html")
        )
        summaries = checkpoint(
            sources.select(summary.alias("summary")).select("summary.*")
        )
        # Deduplicate pages first, or a duplicated article would be mistaken for template boilerplate.
        nodes = checkpoint(_node_importance(summaries.dropDuplicates(["digest"])))

        layouts = summaries.groupBy("layout", "elements").agg(
            count("*").alias("n_pages")
        )
        layout_elements = layouts.select("*", posexplode("elements")).select(
            "layout", "n_pages", "pos", "col.*"
        )
        weight = when(col("aside"), aside_weight).otherwise(1.0).alias("weight")
        element = struct("pos", "parent", weight, "n_styles", "presentation", "content")
        trees = (
            join_lookup(layout_elements, nodes, "node", col("layout"))
            .groupBy("layout", col("n_pages").alias("n_rows"))
            .agg(sort_array(collect_list(element)).alias("elements"))
        )
        keep_mask = apply_arrow_udf(
            partial(_prune, threshold=threshold), "array<boolean>", col("elements")
        )
        return materialize(trees.select("layout", "n_rows", keep_mask.alias("kept")))


def _extract_blocks(host: str, html: str) -> tuple:
    outline = Outline(html)
    return _map_to_style_tree(host, outline)[0], [block[:2] for block in outline.blocks]


def extract_main_text(
    pages: DataFrame,
    threshold: float = IMPORTANCE_THRESHOLD,
    aside_weight: float = ASIDE_WEIGHT,
) -> DataFrame:
    """Return each row's `page_id`, `url` and main `text`, with boilerplate removed.

    Text is dropped if its importance is below `threshold` times the maximum in its layout. An `aside_weight`
    of 1 disables markup weighting, leaving only the entropy scores. Character references are decoded,
    whitespace within a block is collapsed, and blocks are joined with newlines in page order.

    Null HTML or HTML without text yields an empty string. Pages without a host are treated as one site.
    Duplicate pages count once for scoring, but every row gets its text regardless of its ID. Empty input
    returns no rows.
    """
    host = extract_host(col("url").cast("string"))
    sources = pages.select(
        "page_id", "url", host.alias("host"), text_or_empty("html").alias("html")
    )
    parsed_page = apply_arrow_udf(
        _extract_blocks,
        "layout long, blocks array<struct<element: int, text: string>>",
        col("host"),
        col("html"),
    )
    blocks = sources.select("page_id", "url", parsed_page.alias("page")).select(
        "page_id", "url", "page.*"
    )
    blocks_with_mask = join_lookup(
        blocks,
        _prune_layouts(sources, threshold, aside_weight),
        "layout",
        struct("page_id", "url"),
    )
    content_blocks = F.filter("blocks", lambda block: get("kept", block["element"]))
    return blocks_with_mask.select(
        "page_id", "url", array_join(content_blocks["text"], "\n").alias("text")
    )
