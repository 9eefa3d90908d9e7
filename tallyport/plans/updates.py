"""Update tables incrementally by rewriting only the partitions affected by new rows.

Every update is idempotent, so an interrupted job can simply be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, xxhash64

from tallyport.functions.measures import is_recurring
from tallyport.functions.quoting import identifier
from tallyport.functions.url_rules import UrlRule, matches_any
from tallyport.layout import key_columns
from tallyport.operators.checkouts import checkout_totals
from tallyport.operators.merging import latest_rows
from tallyport.operators.relational import select_distinct_values, anti_join_on_key
from tallyport.runtime import collect_bounded, persisted
from tallyport.sinks.partitioned import PeriodTable


def upsert_latest(table: PeriodTable, batch: DataFrame) -> None:
    """Upsert a batch, keeping the latest row per key regardless of the order batches arrive in.

    The batch is deduplicated first. Only existing rows whose key hash matches an incoming row are
    ranked against the batch; all others pass through unsorted.
    """
    key_hash = xxhash64(*map(identifier, key_columns(batch.columns)))

    def merge_rows(
        existing: DataFrame, incoming: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        hashes = incoming.select(key_hash.alias("new hash"))
        join_condition = key_hash == col("new hash")
        matched = existing.join(hashes, join_condition, "left_semi")
        return existing.join(hashes, join_condition, "left_anti"), latest_rows(
            matched.unionByName(incoming)
        )

    with persisted(latest_rows(batch)) as deduplicated:
        table.merge(deduplicated, merge_rows)


def replace_days(
    table: PeriodTable, recurring: DataFrame, series_cols: Sequence[str]
) -> None:
    """Overwrite the existing rows for each series and day present in the recurring feed.

    History rows with a null date belong to no day, so they are kept alongside the recurring rows.
    """

    def with_retain_flag(df: DataFrame) -> DataFrame:
        return df.withColumn("stays", isnull(table.day) & ~is_recurring())

    def merge_rows(
        existing: DataFrame, incoming: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        join_key = [*series_cols, table.day, "stays"]
        incoming_keys = with_retain_flag(incoming).select(*join_key).distinct()
        return (
            anti_join_on_key(with_retain_flag(existing), incoming_keys, join_key).drop(
                "stays"
            ),
            incoming,
        )

    table.merge(recurring, merge_rows)


def build_checkouts(
    table: PeriodTable, hits: DataFrame, rules: Sequence[UrlRule]
) -> None:
    """Rebuild the checkout totals from scratch."""
    table.overwrite(checkout_totals(hits, rules).withColumn("refreshed", lit(False)))


def refresh_checkouts(
    table: PeriodTable, hits: DataFrame, new_hits: DataFrame, rules: Sequence[UrlRule]
) -> None:
    """Recompute the days with a checkout in ``new_hits``, and mark their rows as ``refreshed``.

    Each day is re-aggregated from all its ``hits`` rather than incremented, which makes retries
    idempotent. The date filter is pushed down to the scan, so files for other days are skipped.
    """
    affected_days = select_distinct_values(new_hits.where(matches_any(rules)), "udate")
    days = [row.udate for row in collect_bounded(affected_days, "days")]
    predicates = ["udate IS NULL"] * (None in days)
    if date_literals := [f"DATE '{day}'" for day in days if day is not None]:
        predicates.append(f"udate IN ({', '.join(date_literals)})")
    if predicates:
        totals = checkout_totals(hits.where(" OR ".join(predicates)), rules)
        with persisted(totals.withColumn("refreshed", lit(True))) as refreshed_totals:
            table.upsert(refreshed_totals, ["udate"])
