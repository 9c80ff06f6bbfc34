"""Backfill missed daily batches into a live warehouse and propagate them to its marts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from lectern.functions.numbers import to_money
from lectern.operators.dimensions import calendar_days
from lectern.plans import corrections, loads, publish
from lectern.plans.ingest import Batches, ingest_batches, stored_dimensions
from lectern.session import run_concurrently
from lectern.sources.layout import (
    CDM_PAYMENTS,
    CDM_REGISTRATION,
    RAW_ENROLLMENTS,
    RAW_USERS,
)
from lectern.sources.warehouse import Snapshot, Warehouse


def backfill(warehouse: Warehouse, batches: Batches, as_of: date) -> None:
    """Ingest the batches for days before `as_of` that have no data, and update every mart as of that date.

    A batch can contain rows with any event date, so the dated marts are reconciled against a recount and
    the days that differ are replaced. Months unchanged since their last full recount are skipped. This
    also completes a backfill that was interrupted after ingestion.
    """
    calendar, courses, sources = stored_dimensions(warehouse)
    ingest_batches(warehouse, batches.before(as_of))
    snapshot = warehouse.snapshot()

    def backfill_registration() -> None:
        months = corrections.months_to_recount(warehouse, CDM_REGISTRATION)
        corrections.repair_registration(
            warehouse, snapshot.read(RAW_USERS, months), date.max, months
        )
        corrections.note_recounted(warehouse, CDM_REGISTRATION, snapshot)
        publish.serve_registration(warehouse, as_of)

    def backfill_payments() -> None:
        months = corrections.months_to_recount(warehouse, CDM_PAYMENTS)
        enrollments = snapshot.read(RAW_ENROLLMENTS, months)
        corrections.repair_payments(
            warehouse, enrollments, courses, calendar, as_of, months
        )
        corrections.note_recounted(warehouse, CDM_PAYMENTS, snapshot)
        publish.serve_payments(warehouse, as_of)

    def backfill_funnel() -> None:
        loads.refresh_funnel(warehouse, sources)
        publish.serve_funnel(warehouse)

    def backfill_retention() -> None:
        loads.refresh_retention(warehouse, calendar)
        publish.serve_retention(warehouse)

    run_concurrently(
        warehouse.spark,
        [backfill_registration, backfill_payments, backfill_funnel, backfill_retention],
    )


def compute_daily_deltas(
    before: Snapshot, after: Snapshot, calendar: DataFrame
) -> DataFrame:
    """Return the marts' registrations, payments and revenue per calendar day, with deltas since `before`."""

    def union_marts(snapshot: Snapshot, sign: int) -> DataFrame:
        df = snapshot.read(CDM_REGISTRATION).unionByName(
            snapshot.read(CDM_PAYMENTS), allowMissingColumns=True
        )
        return df.withColumn("sign", lit(sign))

    def build_weighted_sums(weight: str, suffix: str) -> list[Column]:
        return [
            expr(f"coalesce(sum(users_count * {weight}), 0)").alias(
                f"registrations{suffix}"
            ),
            expr(f"coalesce(sum(successful_payments * {weight}), 0)").alias(
                f"payments{suffix}"
            ),
            to_money(expr(f"sum(revenue * {weight})")).alias(f"revenue{suffix}"),
        ]

    joined = calendar_days(calendar).join(
        union_marts(after, 1).union(union_marts(before, -1)), "date", "left"
    )
    return joined.groupBy("date").agg(
        *build_weighted_sums("greatest(sign, 0)", ""),
        *build_weighted_sums("sign", "_added"),
    )
