"""Predict the approval probability of loan applications."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
)

from tallyport.functions.dates import delivered_before
from tallyport.functions.text import ascii_lower
from tallyport.models.logistic import ProbabilityModel
from tallyport.runtime import materialize

PROFILE_COLUMNS = ("topic", "loanamount", "loanpurpose", "creditscore")


def _extract_features() -> Column:
    """Encode lender, purpose and credit band as categories, and the amount as cumulative bins.

    Bin edges grow by a factor of sqrt(2). Similar amounts share most of their bins, which lets
    the model generalise to rare amounts.
    """
    categories = (
        concat_ws("=", lit(name), name)
        for name in PROFILE_COLUMNS
        if name != "loanamount"
    )
    amount_bins = expr("""CASE WHEN loanamount > 0
                THEN transform(sequence(0, floor(2 * log2(loanamount))), step -> 'amount>' || step)
                ELSE array('no amount') END""")
    return concat(array(*categories), amount_bins)


def predict_approval_probabilities(applications: DataFrame, cutoff: date) -> DataFrame:
    """Train on decisions delivered before the cutoff and score each profile seen since.

    ``n_yes``, ``n_no`` and ``n_open`` count the profile's later rows, held out from training.
    """
    decision = ascii_lower("approved")
    profiles = materialize(
        applications.groupBy(
            *PROFILE_COLUMNS, delivered_before(cutoff).alias("is_known")
        ).agg(
            count_if(decision == "yes").alias("n_yes"),
            count_if(decision == "no").alias("n_no"),
            (count("*") - count_if(decision.isin("yes", "no"))).alias("n_open"),
        )
    )
    label_counts = profiles.where("is_known").selectExpr(
        *PROFILE_COLUMNS, "stack(2, true, n_yes, false, n_no) AS (approved, n_rows)"
    )
    train_df = label_counts.where("n_rows > 0")
    model = ProbabilityModel.fit(
        train_df, _extract_features(), col("approved"), col("n_rows")
    )
    return model.score(profiles.where("NOT is_known").drop("is_known"), "p_approved")
