"""Detect URLs that look like checkout confirmation pages but are not matched by any rule."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    expr,
    ilike,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    replace,
    struct,
    when,
)

from tallyport.functions.dates import delivered_before
from tallyport.functions.measures import sum_or_zero
from tallyport.functions.url_rules import URL_COLUMNS, UrlRule, is_matched
from tallyport.models.logistic import ProbabilityModel
from tallyport.operators.skew import splittable_join
from tallyport.runtime import materialize

# URL substrings that indicate a successful or a failed checkout.
CONFIRMATION_KEYWORDS = ("success", "complete", "confirm", "receipt", "thank")
FAILURE_KEYWORDS = (
    "fail",
    "error",
    "cancel",
    "declin",
    "unsuccess",
    "incomplete",
    "unconfirm",
)


def _mask_numbers(column: str) -> Column:
    """Replace each number with ``%`` so that URLs differing only by an ID share a pattern."""
    return regexp_replace(column, "[0-9]+", "%")


def _extract_features() -> Column:
    """Extract the tokens and masked value of each URL component.

    Masked values are also crossed pairwise, because rules test components in combination.
    """
    masked_parts = [
        concat_ws("=", lit(part), _mask_numbers(part)) for part in URL_COLUMNS
    ]
    pairs = (concat_ws(" ", *pair) for pair in combinations(masked_parts, 2))
    tokens = (
        expr(
            rf"""transform(regexp_extract_all(lower(ifnull({part}, '')), r'(\p{{L}}+)'),
                           word -> '{part}~' || word)"""
        )
        for part in URL_COLUMNS
    )
    return concat(array(*masked_parts, *pairs), *tokens)


def score_new_addresses(
    hits: DataFrame, rules: Sequence[UrlRule], cutoff: date
) -> DataFrame:
    """Train on URLs seen before the cutoff, labelled by the rules, and score the newer URLs.

    Features come from the URL only. A URL with a high ``score`` that isn't ``matched`` should be
    reviewed.
    """
    urls = materialize(
        hits.groupBy(*URL_COLUMNS)
        .agg(bool_or(delivered_before(cutoff)).alias("is_known"))
        .withColumn("matched", is_matched(rules))
    )
    train_df = urls.where("is_known")
    model = ProbabilityModel.fit(train_df, _extract_features(), col("matched"), lit(1))
    return model.score(urls.where("NOT is_known").drop("is_known"), "score")


def suggest_rules(
    hits: DataFrame, rules: Sequence[UrlRule], min_days: int = 2
) -> DataFrame:
    """Suggest patterns for unmatched confirmation pages, using the rule table's columns.

    A confirmation page has a confirmation keyword (``evidence``) in its path or parameters. Numbers
    in the path become wildcards, and parameters are a condition only if they contain the keyword.
    Each pattern seen on at least ``min_days`` days is tested against all URLs of its host and
    dropped if it matches one with a failure keyword. ``n_caught`` counts the newly matched hits.

    ``confidence`` is the mean of three smoothed match rates under the current rules, computed over
    the other confirmation hits with the same keyword, the same page on any host, and the same host.
    """
    params_keyword = _find_keyword(col("params"), CONFIRMATION_KEYWORDS)
    evidence = coalesce(
        params_keyword, _find_keyword(col("path"), CONFIRMATION_KEYWORDS)
    )
    unmatched_date = when(~col("matched"), col("udate"))
    patterns = materialize(
        hits.withColumns({"evidence": evidence, "matched": is_matched(rules)})
        .dropna(subset=["evidence", "domain", "path"])
        .groupBy(
            lower("domain").alias("domain_like"),
            lower(_mask_numbers("path")).alias("path_like"),
            when(params_keyword.isNotNull(), col("params")).alias("params_equals"),
            "evidence",
        )
        .agg(
            count_if("matched").alias("n_counted"),
            count_if(~col("matched")).alias("n_rows"),
            sum_or_zero(when(~col("matched"), col("uniqueguids"))).alias("uniqueguids"),
            count_distinct(unmatched_date).alias("n_days"),
            F.min(unmatched_date).alias("first_seen"),
            F.max(unmatched_date).alias("last_seen"),
        )
        .withColumn("page", struct("path_like", "params_equals"))
    )
    # Patterns have no escape character, so a host name containing a wildcard would over-match.
    has_min_support = (col("n_rows") > 0) & (col("n_days") >= min_days)
    candidates = patterns.where(has_min_support & ~col("domain_like").rlike("[%_]"))
    scored = _validate_patterns(candidates, hits, rules)
    group_keys = ("evidence", "page", "domain_like")
    for key in group_keys:
        totals = patterns.groupBy(key).agg(
            expr("sum(n_counted) AS n_alike_counted"),
            expr("sum(n_counted + n_rows) AS n_alike"),
        )
        match_rate = expr("(n_alike_counted + 1) / (n_alike - n_rows + 2)")
        scored = splittable_join(scored, totals, [key]).withColumn(
            f"by_{key}", match_rate
        )
        scored = scored.drop("n_alike_counted", "n_alike")
    confidence = sum(col(f"by_{key}") for key in group_keys) / len(group_keys)
    return scored.select(
        *("domain_like", "path_like", "params_equals", "evidence"),
        confidence.alias("confidence"),
        *("n_rows", "n_caught", "uniqueguids", "n_days", "first_seen", "last_seen"),
    )


def _find_keyword(text: Column, keywords: Sequence[str]) -> Column:
    return regexp_substr(lower(text), lit("|".join(keywords)))


def _validate_patterns(
    patterns: DataFrame, hits: DataFrame, rules: Sequence[UrlRule]
) -> DataFrame:
    """Keep patterns that match no failure URL and count their new matches as ``n_caught``."""
    is_failure = _find_keyword(
        concat_ws(" ", "path", "params"), FAILURE_KEYWORDS
    ).isNotNull()
    urls = hits.groupBy(lower("domain").alias("domain_like"), "path", "params").agg(
        count_if(~is_matched(rules)).alias("n_uncounted")
    )
    escaped_pattern = replace("path_like", lit("\\"), lit("\\\\"))
    return (
        splittable_join(urls, patterns, ["domain_like"])
        .where("params_equals IS NULL OR params = params_equals")
        .where(ilike("path", escaped_pattern))
        .groupBy(*patterns.columns)
        .agg(
            F.sum("n_uncounted").alias("n_caught"),
            bool_or(is_failure).alias("is_denied"),
        )
        .where("NOT is_denied")
    )
