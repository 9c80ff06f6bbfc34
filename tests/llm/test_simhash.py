"""Verify SimHash near-duplicate groups against brute-force pairwise comparison."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from xxhash import xxh64_intdigest

from lectern.llm import queries
from lectern.llm.components import connected_components
from lectern.llm.runtime import steps
from lectern.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
    assign_anchors,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
)
from tests.support.rows import assert_same_rows, create_df


def reference_simhash(text: str | None) -> int:
    words = lower_ascii(text).encode().split()
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    bit_strings = [
        f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(bit_strings)]
            for column in zip(*bit_strings)
        ),
        2,
    )


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def brute_force_near_duplicates(
    fingerprints: list[tuple[int | None, int]], max_distance: int = 3
) -> list[tuple]:
    groups = {bits: {bits} for _, bits in fingerprints}
    for a, b in combinations(list(groups), 2):
        if (a ^ b).bit_count() <= max_distance and groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    ids_by_group = defaultdict(list)
    for doc_id, bits in fingerprints:
        ids_by_group[min(groups[bits])] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, bits, min(ids_by_group[min(groups[bits])], default=None))
        for doc_id, bits in fingerprints
    ]


def test_assign_anchors_returns_all_codewords_within_two_bits(spark):
    fingerprint = 0x5A5A1234
    anchors = (
        assign_anchors(create_df(spark, "fingerprint long", [(fingerprint,)]), 3)
        .filter("anchor % 2 = 0")
        .collect()
    )

    def is_codeword(bits: int) -> bool:
        return all(
            sum(bits >> n & (n + 1) >> parity_bit & 1 for n in range(31)) % 2 == 0
            for parity_bit in range(5)
        )

    neighbors = {
        fingerprint ^ sum(1 << n for n in flips)
        for distance in range(3)
        for flips in combinations(range(31), distance)
    }
    assert sorted(row.anchor // 2 for row in anchors) == sorted(
        filter(is_codeword, neighbors)
    )
    assert [
        (row.anchor // 2 ^ fingerprint).bit_count() for row in anchors if row.at_home
    ] == [1]


@pytest.mark.parametrize(
    ("max_distance", "anchor_rows"), [(3, 512), (3, 5), (1, 512), (5, 512)]
)
def test_fingerprint_chains_and_clusters_match_brute_force(
    spark, max_distance, anchor_rows
):
    rng = random.Random(max_distance)
    fingerprints = []
    for group_index in range(12):
        centre = bits = rng.getrandbits(64) if group_index else 0
        for _ in range(25):
            flips = rng.sample(range(64), rng.randint(0, max_distance + 1))
            bits = (bits if group_index % 2 else centre) ^ sum(1 << n for n in flips)
            fingerprints.append((rng.randrange(10**6), bits))
    schema = "document struct<id: long, digest: long>, fingerprint long"
    fingerprints_df = create_df(
        spark,
        schema,
        [((doc_id, 0), to_signed_int64(bits)) for doc_id, bits in fingerprints],
    )
    expected = [
        (doc_id, to_signed_int64(bits), min_id)
        for doc_id, bits, min_id in brute_force_near_duplicates(
            fingerprints, max_distance
        )
    ]
    assert_same_rows(
        link_fingerprints(fingerprints_df, max_distance, anchor_rows), expected
    )


def test_chain_and_star_graphs_each_form_one_component(spark, no_broadcasts):
    edges = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 400)]
    with steps(spark) as store:
        components_df = connected_components(
            create_df(spark, "a long, b long", edges), store
        )
        stats_df = components_df.groupBy("component").agg(
            F.min("node"), F.max("node"), count("*")
        )
        assert_same_rows(stats_df.drop("component"), [(0, 40, 41), (100, 399, 300)])


def test_edge_case_documents_match_brute_force(spark, no_broadcasts):
    rows = make_edge_case_documents(long_words=200_000) + [
        (1, "One"),
        (2, "oNE\ttwo"),
        (3, "one two"),
        (4, "one two three"),
    ]
    expected = brute_force_near_duplicates(
        [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    )
    actual_df = group_near_duplicates(documents(spark, rows))
    assert_same_rows(
        actual_df,
        [(doc_id, to_signed_int64(bits), min_id) for doc_id, bits, min_id in expected],
    )


def test_report_matches_brute_force_on_corpus(spark, corpus, corpus_texts):
    expected = brute_force_near_duplicates(
        [(doc_id, reference_simhash(text)) for doc_id, text in corpus_texts]
    )
    actual_df = queries.near_duplicate_groups(spark, corpus.folder)
    assert_same_rows(
        actual_df,
        [(doc_id, f"{bits:016x}", min_id) for doc_id, bits, min_id in expected],
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    first, second, third = (generate_text(seed, 80) for seed in range(3))
    rows = [
        (5, first),
        (2, first + " "),
        (None, first),
        (7, second),
        (7, second),
        (None, third),
        (9, None),
        (8, ""),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert_same_rows(
        deduplicated_df,
        [
            (*row, *CONFLICTING_COLUMNS)
            for row in [(2, first + " "), (7, second), (None, third), (8, "")]
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark)).isEmpty()
