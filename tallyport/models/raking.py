"""Raking weights that give every month of a topic the same audience distribution."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyport.functions.measures import month_start
from tallyport.runtime import spread


def raking_weights(
    traffic: DataFrame, dimensions: Sequence[str], n_iter: int = 20
) -> DataFrame:
    """Compute a ``weight`` per topic, month and audience cell by iterative proportional fitting.

    The weights align each month with the topic's overall marginal distributions, so that a change
    in panel composition isn't mistaken for a trend. Rows are pre-aggregated to cells, so each fit
    loads one month's cells, whose number depends on dimension cardinality, not traffic volume.
    """
    cell_keys = ["topic", "month_start", *dimensions]

    def fit_weights(month_pdf: pd.DataFrame) -> pd.DataFrame:
        visitors = month_pdf["visitors"].to_numpy(float)
        margins = [
            (
                pd.factorize(month_pdf[name], use_na_sentinel=False)[0],
                month_pdf[f"{name}_share"].to_numpy() * visitors.sum(),
            )
            for name in dimensions
        ]
        weights = np.ones(len(month_pdf))
        for category_codes, target in margins * n_iter:
            weights *= (
                target / np.bincount(category_codes, weights * visitors)[category_codes]
            )
        return month_pdf[[*cell_keys, "visitors"]].assign(weight=weights)

    def sum_visitors_by(*columns: str) -> Column:
        return F.sum("visitors").over(Window.partitionBy("topic", *columns))

    cells = (
        traffic.where("date IS NOT NULL AND uniquevisitors > 0")
        .groupBy("topic", month_start("date"), *dimensions)
        .agg(F.sum("uniquevisitors").alias("visitors"))
    )
    return (
        cells.withColumn("overall", sum_visitors_by())
        .withColumns(
            {
                f"{name}_share": sum_visitors_by(name) / col("overall")
                for name in dimensions
            }
        )
        .transform(spread, "topic", "month_start")
        .groupBy("topic", "month_start")
        .applyInPandas(fit_weights, f"{cells.schema.toDDL()}, weight double")
    )
