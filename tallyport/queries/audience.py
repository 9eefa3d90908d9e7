"""Panel audience reports: mix drift, spelling variants, top episodes and loan applications."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.operators import audience
from tallyport.queries.terms import LOAN_KEY, VIDEO_KEY
from tallyport.settings import AUDIENCE
from tallyport.sources.tables import read_table


def audience_mix_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure month-over-month drift in each topic's audience mix, which stable totals can hide."""
    traffic_df = read_table(spark, folder, "site_traffic")
    return audience.mix_drift(traffic_df, [*AUDIENCE, "browsertype"])


AUDIENCE_MIX_DRIFT_SQL = """
WITH cells AS (
    SELECT topic, date_trunc('month', date)::date AS month_start, uniquevisitors,
        unnest(['countrycode', 'platform', 'browsertype', 'gender', 'age']) AS dimension,
        coalesce('=' || unnest([countrycode, platform, browsertype, gender, age]), '') AS value
    FROM site_traffic WHERE date IS NOT NULL AND uniquevisitors > 0
), shares AS (
    SELECT topic, month_start, dimension, value, sum(uniquevisitors)
        / sum(sum(uniquevisitors)) OVER (PARTITION BY topic, month_start, dimension) AS share
    FROM cells GROUP BY topic, month_start, dimension, value
), earlier AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::date AS month_start) FROM shares
)
SELECT topic, month_start, dimension,
    sum(abs(coalesce(shares.share, 0) - coalesce(earlier.share, 0))) / 2 AS drift,
    count(*) - count(earlier.share) AS n_new, count(*) - count(shares.share) AS n_gone
FROM shares FULL JOIN earlier USING (topic, month_start, dimension, value)
GROUP BY 1, 2, 3 HAVING count(shares.share) > 0 AND count(earlier.share) > 0"""


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find values that differ only in case or padding, which split groups and hide duplicates."""
    video_df = read_table(spark, folder, "video_stream")
    return audience.spelling_variants(video_df, [*AUDIENCE, "city", "episodeid"])


SPELLING_VARIANTS_SQL = """
WITH cells AS (
    SELECT unnest(['countrycode', 'city', 'platform', 'gender', 'age', 'episodeid']) AS column_name,
        unnest([countrycode, city, platform, gender, age, episodeid]) AS spelling
    FROM video_stream
), spellings AS (
    SELECT *, count(*) AS n_rows, translate(trim(spelling, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM cells WHERE spelling IS NOT NULL GROUP BY ALL
)
SELECT column_name, spelling, first(spelling) OVER usual AS usual_spelling, n_rows,
    first(n_rows) OVER usual AS usual_rows
FROM spellings WINDOW usual AS (PARTITION BY column_name, folded ORDER BY n_rows DESC, spelling)
QUALIFY spelling != usual_spelling"""


def top_episodes_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most watched episodes per week and country, after deduplicating by row key."""
    return audience.top_episodes_weekly(read_table(spark, folder, "video_stream"))


TOP_EPISODES_WEEKLY_SQL = f"""
WITH latest AS (
    FROM video_stream WHERE udate IS NOT NULL AND episodeid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {VIDEO_KEY}
        ORDER BY delivered_at DESC, feed, uniquevisitors DESC NULLS LAST) = 1
), weekly AS (
    SELECT date_trunc('week', udate)::date AS week_start, countrycode, episodeid,
        coalesce(sum(uniquevisitors), 0)::bigint AS visitors
    FROM latest GROUP BY ALL
)
SELECT week_start, countrycode, (row_number() OVER chart)::int AS place, episodeid, visitors
FROM weekly WINDOW chart AS (PARTITION BY week_start, countrycode ORDER BY visitors DESC, episodeid)
QUALIFY place <= 10"""


def loan_applications_aggregated(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate deduplicated loan applications by lender, month, purpose and credit band."""
    return audience.loan_summary(read_table(spark, folder, "loan_applications"))


LOAN_APPLICATIONS_AGGREGATED_SQL = f"""
WITH latest AS (
    FROM loan_applications QUALIFY row_number() OVER (PARTITION BY {LOAN_KEY}
        ORDER BY delivered_at DESC, feed, uniqueguids DESC NULLS LAST) = 1
)
SELECT topic, date_trunc('month', udate)::date AS month_start, loanpurpose, creditscore,
    coalesce(sum(uniqueguids), 0)::bigint AS applicants,
    coalesce(sum(uniqueguids) FILTER (lower(approved) = 'yes'), 0)::bigint AS n_approved,
    coalesce(sum(uniqueguids) FILTER (lower(approved) = 'no'), 0)::bigint AS n_declined,
    coalesce(sum(loanamount::bigint * uniqueguids), 0)::bigint AS amount_requested,
    n_approved / nullif(n_approved + n_declined, 0) AS approval_rate
FROM latest GROUP BY 1, 2, 3, 4"""
