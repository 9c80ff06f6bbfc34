"""Streaming ingestion of the CRM enrollment feed into typed rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from lectern.functions.crm import all_not_null
from lectern.operators.joins import matching
from lectern.operators.merge import (
    first_per_key,
    read_matching_partitions,
    replace_keys,
)
from lectern.sources.json_lines import parse_feed
from lectern.sources.schemas import BIGINT, ENROLLMENT, FEED_LINE, STRING, columns
from lectern.sources.warehouse import Table, Transaction

FEED_ENROLLMENTS = Table(
    "raw.feed_enrollments", columns(ENROLLMENT, line_no=BIGINT), keyed_by="id"
)
FEED_QUARANTINE = Table(
    "quarantine.enrollment_feed", columns(FEED_LINE, problem=STRING), keyed_by="line_no"
)


def add_feed_lines(transaction: Transaction, lines: DataFrame) -> None:
    """Upsert the valid line with the lowest `line_no` for each id, and quarantine invalid lines.

    Only the partitions for the batch's id ranges are read. A partition is rewritten only if an incoming
    line has a lower `line_no` than the stored row with the same id.
    """
    parsed = transaction.hold(parse_feed(lines, ENROLLMENT))
    valid = parsed.filter(isnull("problem")).select(FEED_ENROLLMENTS.schema.names)
    existing = matching(
        read_matching_partitions(transaction, FEED_ENROLLMENTS, valid),
        valid.select("id").distinct(),
    )
    upserts = transaction.hold(
        first_per_key(valid, ["id"], ["line_no"])
        .join(existing.select("id", col("line_no").alias("stored_line")), "id", "left")
        .filter("stored_line IS NULL OR line_no < stored_line")
    )
    replace_keys(
        transaction,
        FEED_ENROLLMENTS,
        upserts.filter(all_not_null("stored_line")).select("id"),
        upserts,
    )
    transaction.append(FEED_QUARANTINE, parsed.filter(all_not_null("problem")))
