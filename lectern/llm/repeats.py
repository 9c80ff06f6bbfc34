"""Suffix-array deduplication: remove every long passage that occurs earlier in the corpus.

A *window* is the first `min_length` bytes of a suffix. Sorting all suffixes of the corpus would shuffle
each byte many times, so they are partitioned such that identical windows always share a bucket:

1. Each window selects a minimizer (`core`), its k-gram with the smallest hash. Only the minimizer hashes
   are shuffled. Windows whose minimizer occurs once are unique and need no further processing.
2. Adjacent windows that share a minimizer form a *fragment*. Fragments are deduplicated to their earliest
   occurrence before the shuffle, so the cost of a passage does not depend on how often it repeats.
3. The suffixes of the fragments in each minimizer's bucket are sorted (`suffix_sort`). When adjacent
   suffixes share a full window, all but the earliest are duplicates. Oversized buckets are split by
   extending the minimizer, up to the full window if necessary.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from lectern.llm.arrays import (
    get_bytes_and_offsets,
    positions_in_sequences,
    run_lengths,
    start_offsets,
)
from lectern.llm.rolling import window_minima
from lectern.llm.runtime import (
    Batches,
    Materializer,
    map_arrow_batches,
    apply_arrow_udf,
    steps,
    rebatch_by_key,
)
from lectern.llm.suffix_sort import sort_suffixes
from lectern.llm.text import (
    DOCUMENT_KEY_SCHEMA,
    document_key,
    key_by_document,
    document_sort_key,
    encode_utf8,
)
from lectern.operators.joins import broadcast_if_small, join_lookup
from lectern.session import materialize

MIN_LENGTH = 100
BUCKET_FRAGMENTS, CUT_AT_ONCE = 512, 20_000
# A fragment has at most 64 windows, so their bitmask fits in a long. Each split divides the width by 8.
MOST_WINDOWS, SPLIT_FACTOR = 64, 8


def _pack_sites(
    starts: np.ndarray, n_windows: np.ndarray, minimizer_offsets: np.ndarray
) -> np.ndarray:
    """Pack each fragment's start, window count and minimizer offset into one long for the shuffle."""
    return starts << 16 | n_windows << 8 | minimizer_offsets


def _unpack_sites(sites: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return sites >> 16, sites >> 8 & 255, sites & 255


def _find_cores(batches: Batches, min_length: int, width: int) -> Batches:
    """Emit one row per fragment with its minimizer hash.

    `copy` numbers a minimizer's occurrences from 1 if it repeats within the batch, and is 0 otherwise.
    """
    for batch in batches:
        results = []
        for row, data in enumerate(batch["data"].to_pylist()):
            if len(data) >= min_length:
                hashes, positions, starts = window_minima(
                    data, min_length - width + 1, width
                )
                n_windows = (
                    np.concatenate((starts[1:], [len(data) - min_length + 1])) - starts
                )
                sites = _pack_sites(starts, n_windows, positions - starts)
                results.append((np.full(len(hashes), row), hashes, sites))
        if results:
            rows, hashes, sites = map(np.concatenate, zip(*results))
            order = np.argsort(hashes)
            copy_numbers = np.empty(len(hashes), np.int64)
            sizes = run_lengths(hashes[order])
            copy_numbers[order] = positions_in_sequences(sizes) + np.repeat(
                sizes > 1, sizes
            )
            columns = {
                "document": batch["document"].take(rows),
                "site": sites,
                "core": hashes,
                "copy": copy_numbers,
            }
            yield pa.record_batch(columns)


def _find_candidate_sites(texts: DataFrame, min_length: int, width: int) -> DataFrame:
    """Return each document's fragment `sites` whose minimizer occurs more than once in the corpus."""
    find_minimizers = partial(_find_cores, min_length=min_length, width=width)
    # Sort so that a retried task gets the same batches and shuffles each row to the same partition.
    sorted_texts = texts.sortWithinPartitions("document")
    minimizers = map_arrow_batches(
        sorted_texts,
        find_minimizers,
        f"{DOCUMENT_KEY_SCHEMA}, site long, core long, copy long",
    )
    # Only a batch's first occurrence needs a cross-batch check, so each group has at most one row per batch.
    window_spec = Window.partitionBy("core", greatest("copy", lit(1)))
    repeated = minimizers.withColumn("met", count("*").over(window_spec)).filter(
        "copy > 0 OR met > 1"
    )
    return repeated.groupBy("document").agg(
        sort_array(collect_set("site")).alias("sites")
    )


def _extract_fragments(batches: Batches, min_length: int) -> Batches:
    """Extract the `data` at each site in chunks, deduplicating a document's fragments within each chunk."""
    for batch in batches:
        texts = batch["data"].to_pylist()
        sites = batch["sites"].flatten().to_numpy()
        site_rows = np.repeat(np.arange(len(batch)), batch["sites"].value_lengths())
        for chunk_start in range(0, len(sites), CUT_AT_ONCE):
            rows = site_rows[chunk_start : chunk_start + CUT_AT_ONCE]
            starts, n_windows, minimizer_offsets = _unpack_sites(
                sites[chunk_start : chunk_start + CUT_AT_ONCE]
            )
            ends, first_seen = starts + n_windows + min_length - 1, {}
            for i, (row, start, end) in enumerate(
                zip(rows.tolist(), starts.tolist(), ends.tolist())
            ):
                first_seen.setdefault((row, texts[row][start:end]), i)
            indices, data = list(first_seen.values()), pa.array(
                [data for _, data in first_seen], pa.binary()
            )
            document = batch["document"].take(rows[indices])
            yield pa.record_batch(
                {
                    "document": document,
                    "start": starts[indices],
                    "lead": minimizer_offsets[indices],
                    "data": data,
                }
            )


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    sort_key = struct(document_sort_key(col("document")).alias("rank"), "start", "lead")
    first_occurrences = fragments.groupBy("data").agg(F.min(sort_key).alias("first"))
    return first_occurrences.select(
        "first.rank.document", "first.start", "first.lead", "data"
    )


def _split_fragments(fragments: DataFrame, min_length: int, width: int) -> DataFrame:
    """Split fragments into parts of at most `width` windows, at fixed offsets from the minimizer.

    The windows in each part share a longer substring, which replaces the minimizer as the bucket key.
    """
    minimizer_offset = col("lead")
    last_window = length("data") - min_length
    parts = sequence(
        floor((minimizer_offset - last_window) / width), floor(minimizer_offset / width)
    )
    key_start = minimizer_offset - col("part") * width
    first = greatest(key_start - width + 1, lit(0))
    last = least(key_start, last_window)
    return fragments.withColumn("part", explode(parts)).select(
        "document",
        (col("start") + first).alias("start"),
        (key_start - first).alias("lead"),
        substring(
            "data", (first + 1).cast("int"), (last - first + min_length).cast("int")
        ).alias("data"),
    )


def _bucket_fragments(
    fragments: DataFrame,
    min_length: int,
    width: int,
    most: int,
    checkpoint: Materializer,
) -> Iterator[DataFrame]:
    """Assign distinct fragments to a `bucket`, splitting buckets with more than `most` fragments."""
    while True:
        bucket_key = substring(
            "data", (col("lead") + 1).cast("int"), min_length - width + 1
        )
        distinct = checkpoint(
            _deduplicate_fragments(fragments).withColumn("bucket", xxhash64(bucket_key))
        )
        sizes = distinct.groupBy("bucket").agg(
            count("*").alias("n_rows"), lit(True).alias("crowded")
        )
        if (
            width == 1
            or (oversized := checkpoint(sizes.filter(col("n_rows") > most))).isEmpty()
        ):
            yield distinct
            return
        flagged = join_lookup(distinct, oversized, "bucket", col("data"))
        yield flagged.filter("crowded IS NULL").drop("crowded")
        width = max(width // SPLIT_FACTOR, 1)
        fragments = _split_fragments(flagged.filter("crowded"), min_length, width)


def _flag_first_occurrences(batches: Batches, min_length: int) -> Batches:
    """Emit a bitmask per fragment marking the windows that are first occurrences.

    Input must be sorted by bucket and corpus position. Fragments with no bits set are omitted.
    """
    for batch in rebatch_by_key(batches, "bucket"):
        data, bounds = get_bytes_and_offsets(batch["data"])
        n_windows = np.diff(bounds) - min_length + 1
        fragment_ids = np.repeat(np.arange(len(batch)), n_windows)
        window_offsets = positions_in_sequences(n_windows)

        # Identical windows have the same minimizer offset, so subdivide each bucket by that offset.
        sizes = run_lengths(batch["bucket"].to_numpy())
        fragment_keys = (
            np.repeat(np.arange(len(sizes)), sizes) * MOST_WINDOWS
            + batch["lead"].to_numpy()
        )
        group_keys = fragment_keys[fragment_ids] - window_offsets
        windows = np.argsort(group_keys, kind="stable")
        sizes = run_lengths(group_keys[windows])
        candidates = windows[np.repeat(sizes > 1, sizes)]

        is_first = np.ones(len(windows), np.int64)
        if len(candidates):
            order, lcp = sort_suffixes(
                data,
                (bounds[fragment_ids] + window_offsets)[candidates],
                sizes[sizes > 1],
                min_length,
            )
            is_first[candidates] = 0
            is_first[
                np.minimum.reduceat(candidates[order], np.flatnonzero(lcp < min_length))
            ] = 1
        bits = np.bitwise_or.reduceat(
            is_first << window_offsets, start_offsets(n_windows)
        )
        yield batch.select(["document", "start"]).append_column(
            "bits", pa.array(bits)
        ).filter(bits != 0)


def _merge_duplicate_windows(
    sites: list[int], firsts: list[dict] | None, min_length: int
) -> list[tuple[int, int]]:
    """Merge candidate windows into maximal byte spans, excluding first occurrences."""
    starts, n_windows, _ = _unpack_sites(np.array(sites))
    deltas = np.zeros(starts.max() + MOST_WINDOWS + 1, np.int8)
    deltas[starts] += 1
    deltas[starts + n_windows] -= 1
    is_duplicate = np.cumsum(deltas, dtype=np.int8)
    if firsts:
        bits = np.array([first["bits"] for first in firsts], "<i8").view(np.uint8)
        fragment_ids, window_offsets = np.divmod(
            np.flatnonzero(np.unpackbits(bits, bitorder="little")), MOST_WINDOWS
        )
        is_duplicate[
            np.array([first["start"] for first in firsts])[fragment_ids]
            + window_offsets
        ] = 0
    spans = []
    for start, stop in (
        np.flatnonzero(np.diff(is_duplicate, prepend=np.int8(0)))
        .reshape(-1, 2)
        .tolist()
    ):
        extends_previous = spans and start <= spans[-1][1]
        spans.append(
            (spans.pop()[0] if extends_previous else start, stop - 1 + min_length)
        )
    return spans


def _find_repeated_spans(
    docs: DataFrame, min_length: int, max_bucket_size: int
) -> DataFrame:
    """Compute and materialize the repeated `spans` of each `document` that has any."""
    if min_length < 1 or max_bucket_size < 1:
        raise ValueError("min_length and bucket_fragments must be positive")
    width = min(max(2 * min_length // 3, 1), MOST_WINDOWS)
    texts = docs.select(
        document_key().alias("document"), encode_utf8(col("text")).alias("data")
    )
    with steps(docs.sparkSession) as checkpoint:
        candidates = checkpoint(_find_candidate_sites(texts, min_length, width))
        fragments = map_arrow_batches(
            texts.join(candidates.hint("shuffle_hash"), "document"),
            partial(_extract_fragments, min_length=min_length),
            f"{DOCUMENT_KEY_SCHEMA}, start long, lead long, data binary",
        )
        levels = _bucket_fragments(
            fragments, min_length, width, max_bucket_size, checkpoint
        )
        buckets = reduce(DataFrame.unionByName, levels).repartition("bucket")
        first_occurrences = map_arrow_batches(
            buckets.sortWithinPartitions(
                "bucket", document_sort_key(col("document")), "start"
            ),
            partial(_flag_first_occurrences, min_length=min_length),
            f"{DOCUMENT_KEY_SCHEMA}, start long, bits long",
        )
        doc_masks = first_occurrences.groupBy("document").agg(
            collect_list(struct("start", "bits")).alias("firsts")
        )
        merge = partial(_merge_duplicate_windows, min_length=min_length)
        spans = apply_arrow_udf(
            merge, "array<struct<start: long, end: long>>", col("sites"), col("firsts")
        )
        doc_spans = checkpoint(
            candidates.join(doc_masks, "document", "left").select(
                "document", spans.alias("spans")
            )
        )
        return materialize(doc_spans.filter(size("spans") > 0))


def _split_around_spans(data: bytes, spans: list[dict] | None) -> list[bytes]:
    bounds = [
        0,
        *(offset for span in spans or () for offset in (span["start"], span["end"])),
        len(data),
    ]
    return [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def _remove_spans_as_bytes(data: bytes, spans: list[dict] | None) -> bytes:
    return b"".join(_split_around_spans(data, spans))


def _remove_spans_as_text(data: bytes | None, spans: list[dict] | None) -> str | None:
    if data is None:
        return None
    return "".join(
        part.decode(errors="ignore") for part in _split_around_spans(data, spans)
    )


def _with_repeated_spans(
    docs: DataFrame, min_length: int, max_bucket_size: int
) -> DataFrame:
    spans = _find_repeated_spans(docs, min_length, max_bucket_size)
    return key_by_document(docs).join(broadcast_if_small(spans), "document", "left")


def find_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    bucket_fragments: int = BUCKET_FRAGMENTS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, repeated UTF-8 byte `spans` [start, end) and `kept` bytes.

    A byte is repeated if it lies in a `min_length`-byte window that also occurs earlier, either in a
    document with a smaller ID or in the same document. Occurrences may overlap, and all are matched against
    the original input. `bucket_fragments` limits the size of each sort and does not affect the result.

    Null text is treated as empty. Null IDs sort last, and different texts with the same ID are ordered by
    digest. Duplicate rows count as one document and each gets its result. Empty input returns no rows.
    """
    data = encode_utf8(col("row.text"))
    return _with_repeated_spans(
        docs.select("doc_id", "text"), min_length, bucket_fragments
    ).select(
        "row.doc_id",
        length(data).cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        apply_arrow_udf(_remove_spans_as_bytes, "binary", data, col("spans")).alias(
            "kept"
        ),
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    bucket_fragments: int = BUCKET_FRAGMENTS,
) -> DataFrame:
    """Remove the spans reported by `find_repeats` from `text`, preserving all rows and columns of `docs`.

    A character split by a span boundary is removed entirely. Null text stays null; text may become empty.
    """
    data = when(isnotnull("spans"), encode_utf8(col("row.text")))
    text = coalesce(
        apply_arrow_udf(_remove_spans_as_text, "string", data, col("spans")), "row.text"
    )
    docs_with_spans = _with_repeated_spans(docs, min_length, bucket_fragments)
    return docs_with_spans.select(
        col("row").withField("text", text).alias("row")
    ).select("row.*")
