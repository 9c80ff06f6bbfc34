"""SimHash near-duplicate detection using the anchor points of a covering code.

A code over all 64 bits would replicate each fingerprint to thousands of anchors. Instead, the bits are split
into `max_distance // 2 + 1` blocks, so near-duplicate fingerprints differ by at most one bit in some block.
A block's anchors are the codewords of a Hamming code, which has covering radius 1. A fingerprint's *home*
anchor is the only one within that radius. Each fingerprint is replicated to every anchor within the radius
plus the block's threshold (16 anchors for a 31-bit block). Two near-duplicate fingerprints are therefore
always co-located at the home anchor of either one.
"""

from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
)
from xxhash import xxh64_intdigest

from lectern.llm.arrays import positions_in_sequences, run_lengths, start_offsets
from lectern.llm.components import connected_components
from lectern.llm.runtime import (
    Batches,
    Materializer,
    map_arrow_batches,
    apply_arrow_udf,
    steps,
    rebatch_by_key,
)
from lectern.llm.text import (
    document_key,
    key_by_document,
    document_sort_key,
    iter_word_chunks,
    encode_utf8,
)
from lectern.operators.joins import join_lookup
from lectern.session import materialize

SHINGLE_WORDS, MAX_DISTANCE, SEED = 3, 3, 42
ANCHOR_ROWS = 512
COMPARISON_BATCH_SIZE = 1 << 19


def _iter_shingle_chunks(data: bytes, shingle_words: int):
    words, is_short = [], True
    for chunk in iter_word_chunks(data.lower()):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk
        is_short = is_short and len(words) < shingle_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if words and is_short:
        yield [b" ".join(words)]


def _simhash(data: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingle_chunks(data, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Text with fewer than `shingle_words` words
    forms a single shingle. Null text and text without words have fingerprint 0.
    """
    return apply_arrow_udf(
        partial(_simhash, shingle_words=shingle_words), "long", encode_utf8(text)
    )


def assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per `fingerprint` and assigned `anchor`, with `at_home` marking its home anchors."""
    n_blocks = max_distance // 2 + 1
    check_bits = (64 // n_blocks + 1).bit_length() - 1
    length = 2**check_bits - 1
    # The syndrome is the XOR of the 1-based positions of a word's set bits. Codewords have syndrome 0.
    masks = [
        sum(1 << bit for bit in range(length) if bit + 1 >> check & 1)
        for check in range(check_bits)
    ]
    parities = [
        bit_count(col("word").bitwiseAND(mask)) % 2 * 2**check
        for check, mask in enumerate(masks)
    ]
    blocks = [
        shiftrightunsigned("fingerprint", i * length).bitwiseAND(2**length - 1)
        for i in range(n_blocks)
    ]
    words = fingerprints.select(
        "fingerprint", posexplode(array(*blocks)).alias("block", "word")
    )
    words = words.withColumn("syndrome", reduce(Column.bitwiseOR, parities))

    # Flipping two bits gives a codeword if their positions XOR to the syndrome. Position 0 is a no-op.
    flips = words.withColumn("flip", explode(sequence(lit(0), lit(length))))
    codeword = expr(
        "word ^ shiftrightunsigned(shiftleft(1L, flip) ^ shiftleft(1L, flip ^ syndrome), 1)"
    )
    return flips.filter("flip = 0 OR flip < (flip ^ syndrome)").select(
        "fingerprint",
        (codeword * n_blocks + col("block")).alias("anchor"),
        expr("flip = 0 AS at_home"),
    )


def _build_comparison_blocks(
    assignments: DataFrame, shard_size: int, checkpoint: Materializer
) -> DataFrame:
    """Group anchor assignments that can form candidate pairs into comparison blocks, keyed by `meeting`.

    To handle skew, a large anchor's home rows (hosts) and its full set of rows (guests) are sharded
    separately. Each pair of host and guest shards forms one block.
    """
    sizes = assignments.groupBy("anchor").agg(
        count("*").alias("n_rows"), count_if("at_home").alias("n_hosts")
    )
    shard_counts = [ceil(col(name) / shard_size) for name in ("n_hosts", "n_rows")]
    candidate_anchors = sizes.filter("n_rows > 1 AND n_hosts > 0").select(
        "anchor", "n_rows", *shard_counts
    )
    candidate_anchors = checkpoint(
        candidate_anchors.toDF("anchor", "n_rows", "host_parts", "guest_parts")
    )

    # Replicate every row once per host shard. Home rows are also replicated once per guest shard.
    replica_index = expr(
        "explode(sequence(0, host_parts + if(at_home, guest_parts, 0) - 1))"
    )
    guest_block_key = "xxhash64(anchor, turn, pmod(xxhash64(fingerprint), guest_parts))"
    host_block_key = (
        "xxhash64(anchor, pmod(xxhash64(fingerprint), host_parts), turn - host_parts)"
    )
    return (
        join_lookup(assignments, candidate_anchors, "anchor", col("fingerprint"))
        .withColumn("turn", replica_index)
        .withColumn("is_host", expr("turn >= host_parts"))
        .selectExpr(
            f"if(is_host, {host_block_key}, {guest_block_key}) AS meeting",
            "fingerprint",
            "is_host",
        )
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets with union-find. `roots` maps each element directly to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _link_close_pairs(batches: Batches, max_distance: int) -> Batches:
    """Compare each block's hosts with all its rows and emit a spanning forest of the near-duplicates."""
    for batch in rebatch_by_key(batches, "meeting"):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        distinct, node_ids = np.unique(fingerprints.view(np.int64), return_inverse=True)
        sizes = run_lengths(batch["meeting"].to_numpy())
        block_starts = np.repeat(start_offsets(sizes), sizes)
        block_sizes = np.repeat(sizes, sizes)
        host_rows = np.flatnonzero(batch["is_host"].to_numpy(zero_copy_only=False))
        roots = np.arange(len(distinct))
        chunk_size = max(COMPARISON_BATCH_SIZE // sizes.max(), 1)
        for start in range(0, len(host_rows), chunk_size):
            chunk = host_rows[start : start + chunk_size]
            left = np.repeat(chunk, block_sizes[chunk])
            right = block_starts[left] + positions_in_sequences(block_sizes[chunk])
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            roots = _union_sets(
                roots, node_ids[left[is_match]], node_ids[right[is_match]]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(distinct)))
        yield pa.record_batch(
            {"a": distinct[roots[non_roots]], "b": distinct[non_roots]}
        )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each distinct `fingerprint`, its `n_rows` and its component's canonical document (`eldest`)."""
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be between 0 and 15")
    with steps(fingerprints.sparkSession) as checkpoint:
        rank = F.min(document_sort_key(col("document"))).alias("rank")
        distinct = checkpoint(
            fingerprints.groupBy("fingerprint").agg(rank, count("*").alias("n_rows"))
        )
        blocks = _build_comparison_blocks(
            assign_anchors(distinct, max_distance), shard_size, checkpoint
        )
        sorted_blocks = blocks.repartition("meeting").sortWithinPartitions("meeting")
        edges = map_arrow_batches(
            sorted_blocks,
            partial(_link_close_pairs, max_distance=max_distance),
            "a long, b long",
        )
        components = connected_components(edges, checkpoint).withColumnRenamed(
            "node", "fingerprint"
        )

        clustered = distinct.join(components, "fingerprint", "left")
        clustered = checkpoint(
            clustered.withColumn("component", coalesce("component", "fingerprint"))
        )
        representatives = clustered.groupBy("component").agg(
            F.min("rank").alias("head"), count("*").alias("n_rows")
        )
        joined = join_lookup(
            clustered,
            checkpoint(representatives.filter("n_rows > 1")),
            "component",
            col("fingerprint"),
        )
        canonical_doc = coalesce("head", "rank")["document"].alias("eldest")
        return materialize(joined.select("fingerprint", "n_rows", canonical_doc))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash(col("text"), shingle_words)
    return materialize(
        docs.select(document_key().alias("document"), fingerprint.alias("fingerprint"))
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = ANCHOR_ROWS,
) -> DataFrame:
    """Cluster fingerprints and return `doc_id`, `fingerprint` and `component_id` for each row.

    The input must be materialized and have a `document` key and a `fingerprint` column. Fingerprints are
    linked if their Hamming distance is at most `max_distance`, and each connected component is identified
    by its minimum document ID. `shard_size` limits comparison block size and does not affect the result.
    """
    clustered = join_lookup(
        fingerprints,
        _cluster_fingerprints(fingerprints, max_distance, shard_size),
        "fingerprint",
        col("document"),
    )
    return clustered.select(
        col("document.id").alias("doc_id"),
        "fingerprint",
        col("eldest.id").alias("component_id"),
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, SimHash `fingerprint` and `component_id` (see `link_fingerprints`).

    Null and empty texts form one group. Documents with null IDs are linked normally, and a group with only
    null IDs has a null `component_id`. Duplicate rows are preserved. Empty input returns no rows.
    """
    return link_fingerprints(_compute_fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the minimum ID in each `group_near_duplicates` group, with all its columns.

    A text digest breaks ties when IDs are equal or all null. A duplicated row is kept only once.
    """
    groups = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance, ANCHOR_ROWS
    )
    canonical_keys = groups.select(col("eldest").alias("document")).distinct()
    # Match the join key types exactly so the join needs no cast and reuses the preceding shuffle.
    keyed_docs = key_by_document(docs).withColumn(
        "document", col("document").cast(canonical_keys.schema[0].dataType)
    )
    return (
        keyed_docs.dropDuplicates(["document"])
        .join(canonical_keys, "document")
        .select("row.*")
    )
