"""Daily visitor totals, day-over-day changes and attribution of large variations."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.operators import relational, swings
from tallyport.queries.defaults import WINDOW
from tallyport.queries.terms import PCT_DIFF_SQL, VIDEO_KEY
from tallyport.settings import AUDIENCE
from tallyport.sources.tables import read_table


def lookback_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Filter ``video_stream`` to the variation check's lookback window: last due date onward."""
    return relational.filter_lookback(
        read_table(spark, folder, "video_stream"), "udate", WINDOW
    )


LOOKBACK_FILTER_SQL = "FROM video_stream WHERE udate > '2014-12-28'"


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum visitors by topic and date."""
    return relational.daily_totals(
        read_table(spark, folder, "site_traffic"), "date", ["topic"]
    )


DAILY_TOTALS_SQL = """
SELECT topic, date, sum(uniquevisitors)::bigint AS visitors
FROM site_traffic WHERE date IS NOT NULL GROUP BY ALL"""


def previous_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return each topic's daily total with the total from its previous available date."""
    return relational.with_previous_value(
        daily_totals(spark, folder), "date", "visitors", ["topic"]
    )


PREVIOUS_VALUE_SQL = f"""
SELECT *, lag(date) OVER days AS prev_date, lag(visitors) OVER days AS prev_visitors
FROM ({DAILY_TOTALS_SQL}) WINDOW days AS (PARTITION BY topic ORDER BY date)"""


def pct_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the day-over-day percentage change in visitors for each topic."""
    return swings.with_daily_changes(daily_totals(spark, folder), "date", ["topic"])


PCT_CHANGE_SQL = f"SELECT *, {PCT_DIFF_SQL} AS pct_diff FROM ({PREVIOUS_VALUE_SQL})"


def outside_band(spark: SparkSession, folder: str) -> DataFrame:
    """Return all dates in the full history when a topic's visitors changed by more than 10%."""
    return relational.filter_outside_band(pct_change(spark, folder), "pct_diff")


OUTSIDE_BAND_SQL = f"FROM ({PCT_CHANGE_SQL}) WHERE pct_diff > 10 OR pct_diff < -10"


def order_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Sort variation findings by topic, then by date descending."""
    findings_df = outside_band(spark, folder)
    return relational.order_findings(findings_df, "date", ["topic"], newest_first=True)


ORDER_FINDINGS_SQL = f"{OUTSIDE_BAND_SQL} ORDER BY topic, date DESC"


def daily_visitor_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily visitor changes in ``video_stream``, before and after deduplicating by key."""
    return swings.compute_changes_by_basis(
        read_table(spark, folder, "video_stream"), "udate"
    )


DAILY_VISITOR_CHANGES_SQL = f"""
WITH counted AS (
    SELECT 'delivered' AS basis, * FROM video_stream
    UNION ALL SELECT 'latest', * FROM video_stream
    QUALIFY row_number() OVER (PARTITION BY {VIDEO_KEY}
        ORDER BY delivered_at DESC, feed, uniquevisitors DESC NULLS LAST) = 1
), totals AS (
    SELECT basis, udate, sum(uniquevisitors)::bigint AS visitors,
        lag(udate) OVER days AS prev_date, lag(visitors) OVER days AS prev_visitors
    FROM counted WHERE udate IS NOT NULL GROUP BY basis, udate
    WINDOW days AS (PARTITION BY basis ORDER BY udate)
)
SELECT *, {PCT_DIFF_SQL} AS pct_diff, coalesce(abs(pct_diff) > 10, false) AS flagged FROM totals"""


def domain_variation(spark: SparkSession, folder: str) -> DataFrame:
    """Find dates exceeding the variation threshold per topic and domain, over the full history."""
    traffic_df = read_table(spark, folder, "site_traffic")
    return swings.find_variation_days(traffic_df, "date", ["topic", "domain"])


DOMAIN_VARIATION_SQL = f"""
SELECT *, {PCT_DIFF_SQL} AS pct_diff
FROM (
    SELECT topic, domain, date, sum(uniquevisitors)::bigint AS visitors,
        lag(date) OVER days AS prev_date, lag(visitors) OVER days AS prev_visitors
    FROM site_traffic WHERE date IS NOT NULL GROUP BY topic, domain, date
    WINDOW days AS (PARTITION BY topic, domain ORDER BY date))
WHERE abs(pct_diff) > 10"""


def swing_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Find which country, platform, gender, age band and episode changed most per flagged date."""
    video_df = read_table(spark, folder, "video_stream")
    return swings.attribute_variation(video_df, "udate", [*AUDIENCE, "episodeid"])


SWING_ATTRIBUTION_SQL = f"""
WITH totals AS (
    SELECT udate, sum(uniquevisitors) AS visitors, lag(udate) OVER days AS prev_date,
        lag(visitors) OVER days AS prev_visitors
    FROM video_stream WHERE udate IS NOT NULL GROUP BY udate WINDOW days AS (ORDER BY udate)
), swings AS (
    SELECT udate, prev_date FROM totals WHERE abs({PCT_DIFF_SQL}) > 10
), cells AS (
    SELECT udate AS day, uniquevisitors,
        unnest(['countrycode', 'platform', 'gender', 'age', 'episodeid']) AS dimension,
        unnest([countrycode, platform, gender, age, episodeid]) AS top_value
    FROM video_stream
), moves AS (
    SELECT udate, dimension, prev_date, top_value,
        coalesce(sum(uniquevisitors) FILTER (day = udate), 0)::bigint AS visitors,
        coalesce(sum(uniquevisitors) FILTER (day = prev_date), 0)::bigint AS prev_visitors
    FROM swings JOIN cells ON day BETWEEN prev_date AND udate GROUP BY ALL
)
SELECT *, visitors - prev_visitors AS delta FROM moves
QUALIFY row_number() OVER (
    PARTITION BY udate, dimension ORDER BY abs(delta) DESC, top_value NULLS LAST) = 1"""


def weekday_variation(spark: SparkSession, folder: str) -> DataFrame:
    """Find dates when a topic deviates from its same-weekday median over the prior four weeks."""
    return swings.find_weekday_anomalies(
        read_table(spark, folder, "site_traffic"), "date", ["topic"]
    )


WEEKDAY_VARIATION_SQL = f"""
WITH totals AS (FROM ({DAILY_TOTALS_SQL}) WHERE visitors IS NOT NULL)
SELECT today.*, median(earlier.visitors) AS baseline, count(*)::int AS n_weeks,
    today.visitors / nullif(baseline, 0) AS ratio
FROM totals today JOIN totals earlier
    ON earlier.topic = today.topic AND today.date - earlier.date IN (7, 14, 21, 28)
GROUP BY today.topic, today.date, today.visitors
HAVING n_weeks >= 2 AND 10 * abs(today.visitors - baseline) > abs(baseline)"""
