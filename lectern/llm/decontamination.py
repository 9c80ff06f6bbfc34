"""Benchmark decontamination using a prefix-filtered set similarity join, with DataFrame functions only.

Each benchmark item is split into sliding *windows* of words, and each window is represented as a set of
positional shingles. Any document span that meets the containment threshold must contain one of the window's
rarest shingles, known as its *prefix*. Only prefixes are joined with the corpus, so phrases that are frequent
in the corpus or shared by many items do not inflate the candidate set.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from lectern.llm.runtime import steps
from lectern.llm.text import (
    WORD_PATTERN,
    document_key,
    key_by_document,
    lower_ascii,
    text_or_empty,
)
from lectern.operators.joins import broadcast_if_small, join_lookup, apply_bloom_filter
from lectern.session import materialize

WINDOW_WORDS, SHINGLE_WORDS = 10, 5
WINDOWS_PER_FILE = 100_000


def _tokenize_words() -> Column:
    return regexp_extract_all(lower_ascii(text_or_empty()), lit(WORD_PATTERN), 0)


def _start_positions(n_words: Column, length: Column | int) -> Column:
    """Explode into each start position of a `length`-word span, or just 0 if `n_words` is too small."""
    return explode(sequence(lit(0), greatest(n_words - length, lit(0))))


def _hash_shingle(shingle_words: int) -> Column:
    """Hash the `span` elements of `words` starting at index `place`."""
    offsets = range(shingle_words)
    return xxhash64(
        *(when(col("span") > n, get("words", col("place") + n)) for n in offsets),
        "span",
    )


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per `item_id` and space-joined `window`, including duplicates."""
    items = benchmark.select("item_id", _tokenize_words().alias("words")).filter(
        size("words") > 0
    )
    words = F.slice("words", col("place") + 1, window_words)
    exploded = items.withColumn("place", _start_positions(size("words"), window_words))
    return exploded.select("item_id", array_join(words, " ").alias("window"))


def _estimate_file_count(item_windows: DataFrame) -> int:
    """Estimate the file count for a table that scales with the benchmark rather than the corpus."""
    return item_windows.count() // WINDOWS_PER_FILE + 1


def _build_window_shingles(
    item_windows: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Return the shingles of each distinct window, with the minimum overlap for a match as `needed`."""
    windows = (
        item_windows.select("window")
        .distinct()
        .withColumn("words", split("window", " "))
    )
    with_span = windows.withColumn("span", least(size("words"), lit(shingle_words)))
    n_shingles = size("words") - col("span") + 1
    return with_span.withColumn(
        "place", _start_positions(size("words"), col("span"))
    ).select(
        "window",
        "span",
        size("words").alias("length"),
        col("place").alias("offset"),
        _hash_shingle(shingle_words).alias("shingle"),
        n_shingles.alias("n_shingles"),
        ceil(F.round(n_shingles * min_containment, 9)).alias("needed"),
    )


def _find_candidate_shingles(
    docs: DataFrame, shingles: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Find possible benchmark shingles in the corpus, with the context a window could cover as `nearby`.

    Shingles are checked against a fixed-size Bloom filter during the scan to avoid shuffling the corpus.
    """
    spans = sorted(
        row.span for row in shingles.select("span").distinct().collect()
    ) or [shingle_words]
    doc_shingles = (
        docs.select(document_key().alias("document"), _tokenize_words().alias("words"))
        .withColumn("span", explode(lit(spans)))
        .withColumn("place", _start_positions(size("words"), col("span")))
        .withColumn("shingle", _hash_shingle(shingle_words))
    )
    context_start = greatest(col("place") + col("span") - window_words, lit(0))
    context = F.slice(
        "words", context_start + 1, col("place") + window_words - context_start
    )
    return apply_bloom_filter(doc_shingles, shingles, ["shingle"]).select(
        "document",
        "shingle",
        "place",
        size("words").alias("n_words"),
        context_start.alias("first_nearby"),
        array_join(context, " ").alias("nearby"),
    )


def _prefixes(shingles: DataFrame, candidates: DataFrame) -> DataFrame:
    """Select each window's rarest shingles, one more than a match may miss, with their frequency `n_rows`."""
    with_counts = shingles.join(
        candidates.groupBy("shingle").agg(count("*").alias("n_rows")), "shingle", "left"
    )
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("n_rows"), "shingle", "offset"
    )
    ranked = with_counts.withColumn("rank", row_number().over(by_frequency))
    return ranked.filter("rank <= n_shingles - needed + 1 AND n_rows > 0").drop("rank")


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose window is in bounds at the implied `start` and meets the containment threshold."""
    with_start = candidates.withColumn("start", col("place") - col("offset"))
    in_bounds = with_start.filter(
        "n_words >= length AND start >= first_nearby AND start + length <= n_words"
    )
    doc_words = F.slice(
        split("nearby", " "), col("start") - col("first_nearby") + 1, col("length")
    )
    aligned = in_bounds.withColumns(
        {"found": doc_words, "wanted": split("window", " ")}
    )
    matching_positions = F.filter(
        sequence(lit(1), "n_shingles"),
        lambda n: F.slice("found", n, col("span")) == F.slice("wanted", n, col("span")),
    )
    return aligned.filter(
        (col("found") == col("wanted")) | (size(matching_positions) >= col("needed"))
    )


def _find_window_occurrences(
    docs: DataFrame,
    item_windows: DataFrame,
    window_words: int,
    shingle_words: int,
    min_containment: float,
) -> DataFrame:
    """Materialize the window matches as `document`, `window`, and `start` and `length` in words."""
    if not (window_words >= 1 and shingle_words >= 1 and 0 < min_containment <= 1):
        raise ValueError(
            "lengths must be positive, and min_containment above 0 and at most 1"
        )
    n_files = _estimate_file_count(item_windows)
    with steps(docs.sparkSession) as store:
        shingles = store(
            _build_window_shingles(
                item_windows, shingle_words, min_containment
            ).repartition(n_files)
        )
        candidates = store(
            _find_candidate_shingles(docs, shingles, window_words, shingle_words)
        )
        prefixes = store(_prefixes(shingles, candidates).repartition(n_files))
        matches = _verify_candidates(
            join_lookup(candidates, prefixes, "shingle", struct("document", "place"))
        )
        return materialize(matches.select("document", "window", "start", "length"))


def _get_matched_items(matches: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Pair each `document` with the `item_id` of every item that contains one of its matched windows."""
    window_counts = matches.groupBy("window").agg(count("*").alias("n_rows"))
    item_lookup = item_windows.distinct().join(window_counts, "window")
    item_lookup = materialize(
        item_lookup.repartition(_estimate_file_count(item_windows))
    )
    doc_windows = matches.select("document", "window").distinct()
    return join_lookup(doc_windows, item_lookup, "window", col("document")).drop(
        "window"
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return `doc_id`, `n_words`, and sorted `hit_words` positions and matched `item_ids` for each row.

    `benchmark` has columns `item_id` and `text`. A window is `window_words` consecutive words of an item,
    or the entire item if it is shorter. Matching ignores ASCII case. A window matches a span of equal
    length that has at least the fraction `min_containment` of its shingles at the same offsets; 1 requires
    an exact match. Every word in a matched span counts as a hit.

    Null and empty texts have no words in either input. Items with a null id produce hits but are omitted
    from `item_ids`, and items that share an id count as one. Documents with null or duplicate ids are
    matched on their own text, and each gets an output row. An empty benchmark produces no hits, and an
    empty corpus produces no rows.
    """
    item_windows = _build_item_windows(benchmark, window_words)
    matches = _find_window_occurrences(
        docs, item_windows, window_words, shingle_words, min_containment
    )
    hit_positions = matches.select(
        "document", explode(sequence("start", expr("start + length - 1"))).alias("word")
    )
    positions_and_items = hit_positions.unionByName(
        _get_matched_items(matches, item_windows), allowMissingColumns=True
    )
    hits = positions_and_items.groupBy("document").agg(
        collect_set("word").alias("hit_words"), collect_set("item_id").alias("item_ids")
    )
    n_words = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    word_counts = docs.select(
        document_key().alias("document"), "doc_id", n_words.alias("n_words")
    )
    array_cols = (
        sort_array(coalesce(name, array())).alias(name)
        for name in ("hit_words", "item_ids")
    )
    return word_counts.join(hits, "document", "left").select(
        "doc_id", "n_words", *array_cols
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return the rows for which `find_contamination` reports no hits, preserving all columns."""
    windows = _build_item_windows(benchmark, window_words)
    matches = _find_window_occurrences(
        docs, windows, window_words, shingle_words, min_containment
    )
    contaminated = broadcast_if_small(
        materialize(matches.select("document").distinct())
    )
    return (
        key_by_document(docs)
        .join(contaminated, "document", "left_anti")
        .select("row.*")
    )
