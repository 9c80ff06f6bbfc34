"""Pack pieces of token ids into training sequences.

The packing plan is computed from the length histogram (see `packing_plan`). Pieces of equal length are
interchangeable, so each is assigned an index from which its sequence id and offset are calculated.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    pmod,
    repeat,
    row_number,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from lectern.llm.packing_plan import (
    DEPTH,
    MAX_PADDING,
    SplitPlan,
    Pack,
    plan_packs_with_splits,
)
from lectern.llm.tokens import ID_TYPE
from lectern.session import create_literal_df, materialize, shuffle_partitions

PART_SCHEMA = "length long, skipped long, part_length long"
SLOT_SCHEMA = "length long, first_number long, n_pieces long, per_sequence long, first_sequence long, first_offset long"


def _generate_slots(packs: Sequence[Pack]) -> Iterator[tuple[int, ...]]:
    """Yield a `SLOT_SCHEMA` row for each length in each pack, giving the range of pieces assigned to it."""
    assigned_counts, first_sequence = Counter(), 0
    for lengths, count in packs:
        offset = 0
        for length, group in groupby(lengths):
            per_sequence = len(list(group))
            yield length, assigned_counts[
                length
            ], per_sequence * count, per_sequence, first_sequence, offset
            assigned_counts[length] += per_sequence * count
            offset += per_sequence * length
        first_sequence += count


def _split_pieces(pieces: DataFrame, splits: SplitPlan) -> DataFrame:
    """Split each piece whose length appears in `splits` into its planned parts."""
    rows = (
        (length, offset, part)
        for length, parts in splits.items()
        for offset, part in zip(accumulate(parts, initial=0), parts)
    )
    parts = broadcast(
        create_literal_df(pieces.sparkSession, StructType.fromDDL(PART_SCHEMA), rows)
    )
    unsplit = pieces.select(struct("*").alias("piece"), col("length").cast("long"))
    offset = coalesce("skipped", lit(0))
    length = coalesce("part_length", "length")
    byte_offset, n_bytes = (
        (n_ids * ID_TYPE.itemsize).cast("int") for n_ids in (offset, length)
    )
    part = (
        col("piece")
        .withField("start", col("piece.start") + offset)
        .withField("length", length)
        .withField("ids", substring("piece.ids", byte_offset + 1, n_bytes))
    )
    return (
        unsplit.join(parts, "length", "left")
        .select(part.alias("piece"))
        .select("piece.*")
    )


def _assign_slots(pieces: DataFrame, packs: Sequence[Pack]) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset` from the slots planned for its length."""
    spark = pieces.sparkSession
    slots = create_literal_df(
        spark, StructType.fromDDL(SLOT_SCHEMA), _generate_slots(packs)
    )
    # Salt the partition key so that skewed lengths, such as a full window, are numbered in parallel.
    salt = pmod(xxhash64("doc_id", "start"), lit(shuffle_partitions(spark)))
    salted = pieces.select(
        struct("*").alias("piece"), col("length").cast("long"), salt.alias("lot")
    )
    bucket_sizes = salted.groupBy("length", "lot").count()

    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - col("count")
    bucket_window = Window.partitionBy("length", "lot").orderBy(xxhash64("piece"))
    numbered = salted.join(
        bucket_sizes.withColumn("earlier", bucket_offset), ["length", "lot"]
    ).withColumn("number", col("earlier") + row_number().over(bucket_window) - 1)
    with_slots = numbered.join(broadcast(slots), "length").withColumn(
        "rank", expr("number - first_number")
    )
    return with_slots.filter("rank >= 0 AND rank < n_pieces").select(
        "piece.*",
        expr("first_sequence + rank DIV per_sequence AS sequence_id"),
        expr("first_offset + rank % per_sequence * length AS offset"),
    )


def pack_pieces(
    pieces: DataFrame,
    window: int,
    depth: int = DEPTH,
    max_padding: float = MAX_PADDING,
    digest: Callable[[str], Column] | None = None,
) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with `doc_id`, `start`, `ids` and a `length` up to `window`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces are split further only if
    padding would otherwise exceed the `max_padding` fraction by at least one sequence. Existing
    `sequence_id` and `offset` columns are replaced. Duplicate pieces each get their own slot, and empty
    input produces no rows.

    If a `digest` such as `crc32` is given, it replaces `ids` so the token ids are neither materialized nor
    shuffled. In that case, `pieces` is recomputed if any splits are needed.
    """

    def materialize_pieces(df: DataFrame) -> DataFrame:
        return materialize(df.withColumn("ids", digest("ids")) if digest else df)

    pieces = pieces.drop("sequence_id", "offset")
    materialized = materialize_pieces(pieces)
    histogram = dict(
        materialized.groupBy(least("length", lit(window + 1))).count().collect()
    )
    splits, packs = plan_packs_with_splits(histogram, window, depth, max_padding)
    if splits:
        materialized = materialize_pieces(
            _split_pieces(pieces if digest else materialized, splits)
        )
    return _assign_slots(materialized, packs)


def assemble_sequences(packed: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per `sequence_id` with `ids` padded to `window`, `n_tokens` and the piece `offsets`.

    A sequence whose length is a power of two is left unpadded, to be batched with others of that length.
    """
    pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        pieces, F.sum("length").alias("n_tokens")
    )
    n_pad_tokens = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(window - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(
        repeat(lit(pad_id.to_bytes(ID_TYPE.itemsize, "little").hex()), n_pad_tokens)
    )
    ids = concat(
        aggregate(
            "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
        ),
        padding,
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
    )
