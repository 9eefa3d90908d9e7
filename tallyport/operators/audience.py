"""Reports on panel audience composition and behaviour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    first,
    row_number,
    trim,
    trunc,
    when,
)

from tallyport.functions.measures import month_start, sum_or_zero
from tallyport.functions.text import ascii_lower
from tallyport.operators.merging import latest_rows


def mix_drift(traffic: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Measure distribution drift since the previous calendar month, per topic and dimension.

    ``drift`` is the total variation distance (0 to 1) between the two months' visitor shares.
    """
    group_keys = ["topic", "month_start", "dimension"]
    valid_traffic = traffic.where("date IS NOT NULL AND uniquevisitors > 0").select(
        "topic", month_start("date"), "uniquevisitors", *dimensions
    )

    def align_monthly_totals(df: DataFrame, *extra_keys: str) -> DataFrame:
        """Return current (``now``) and previous (``before``) visitor totals for each month."""
        return (
            df.groupBy("topic", "month_start", *extra_keys)
            .agg(F.sum("uniquevisitors").alias("visitors"))
            .selectExpr(
                "topic",
                *extra_keys,
                """stack(2, month_start, visitors, 0L, add_months(month_start, 1), 0L, visitors)
                   AS (month_start, now, before)""",
            )
            .groupBy("topic", "month_start", *extra_keys)
            .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        )

    id_cols = ["topic", "month_start", "uniquevisitors"]
    unpivoted = valid_traffic.unpivot(id_cols, list(dimensions), "dimension", "value")
    totals = (
        align_monthly_totals(valid_traffic)
        .where("now > 0 AND before > 0")
        .withColumnsRenamed({"now": "total_now", "before": "total_before"})
    )
    return (
        align_monthly_totals(unpivoted, "dimension", "value")
        .join(totals, ["topic", "month_start"])
        .groupBy(*group_keys)
        .agg(
            expr(
                "least(sum(abs(now / total_now - before / total_before)) / 2, 1D) AS drift"
            ),
            expr("count_if(before = 0) AS n_new"),
            expr("count_if(now = 0) AS n_gone"),
        )
    )


def spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values that differ from a more frequent one only in ASCII case or surrounding spaces."""
    spellings = (
        df.unpivot([], list(columns), "column_name", "spelling")
        .where("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("n_rows"))
    )
    # Each window partition has one row per distinct spelling, regardless of the input row count.
    by_frequency = Window.partitionBy(
        ascii_lower(trim("spelling")), "column_name"
    ).orderBy(desc("n_rows"), "spelling")
    return spellings.select(
        "column_name",
        "spelling",
        first("spelling").over(by_frequency).alias("usual_spelling"),
        "n_rows",
        first("n_rows").over(by_frequency).alias("usual_rows"),
    ).where("spelling != usual_spelling")


def top_episodes_weekly(viewing: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most watched episodes per week and country, using the latest row for each key."""
    ranking = Window.partitionBy("week_start", "countrycode").orderBy(
        desc("visitors"), "episodeid"
    )
    return (
        viewing.where("udate IS NOT NULL AND episodeid IS NOT NULL")
        .transform(latest_rows, ["uniquevisitors"])
        .groupBy(trunc("udate", "week").alias("week_start"), "countrycode", "episodeid")
        .agg(sum_or_zero("uniquevisitors").alias("visitors"))
        .withColumn("place", row_number().over(ranking))
        .where(col("place") <= top_n)
        .select("week_start", "countrycode", "place", "episodeid", "visitors")
    )


def loan_summary(applications: DataFrame) -> DataFrame:
    """Aggregate applicants, decisions and amounts by lender, month, purpose and credit band.

    Deduplicates to the latest row for each key, so redeliveries aren't double-counted.
    """
    applicants = col("uniqueguids")
    decision = ascii_lower("approved")
    return (
        latest_rows(applications)
        .groupBy("topic", month_start("udate"), "loanpurpose", "creditscore")
        .agg(
            sum_or_zero(applicants).alias("applicants"),
            sum_or_zero(when(decision == "yes", applicants)).alias("n_approved"),
            sum_or_zero(when(decision == "no", applicants)).alias("n_declined"),
            sum_or_zero(col("loanamount").cast("bigint") * applicants).alias(
                "amount_requested"
            ),
        )
        .withColumn(
            "approval_rate", expr("try_divide(n_approved, n_approved + n_declined)")
        )
    )
