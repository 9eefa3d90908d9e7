"""Logistic regression with feature hashing to handle values not seen during training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyport.runtime import local_frame, scratch_folder, materialize

_EXAMPLE_SCHEMA = "terms array<string>, label double, weight double"

# One featureless, half-weight example per class lets training succeed on single-class or empty data.
_PRIOR_EXAMPLES = [([], 0.0, 0.5), ([], 1.0, 0.5)]

_MIN_PROBABILITY = 1e-6


def _hash_features(df: DataFrame, n_buckets: int) -> DataFrame:
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_buckets, binary=True
    )
    return hasher.transform(df)


@dataclass(frozen=True)
class ProbabilityModel:
    """Binary classifier over the array of string features that ``terms`` extracts from each row."""

    terms: Column
    regression: LogisticRegressionModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        terms: Column,
        label: Column,
        weight: Column,
        n_buckets: int = 2**14,
        reg_param: float = 1e-3,
        max_iter: int = 15,
    ) -> ProbabilityModel:
        """Train on weighted rows, merging those with the same terms and label into one example.

        The model is saved to the shared folder and reloaded. A freshly fitted model references its
        training data and session, so it can't always be serialised for executors.
        """
        spark = df.sparkSession
        merged = df.groupBy(terms, label.cast("double")).agg(
            F.sum(weight).cast("double")
        )
        train_df = (
            local_frame(spark, _PRIOR_EXAMPLES, _EXAMPLE_SCHEMA)
            .union(merged)
            .hint("rebalance")
        )
        estimator = LogisticRegression(
            weightCol="weight", regParam=reg_param, maxIter=max_iter
        )
        model_path = scratch_folder(spark)
        estimator.fit(_hash_features(materialize(train_df), n_buckets)).save(model_path)
        return cls(terms, LogisticRegressionModel.load(model_path))

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability, strictly between 0 and 1, as ``output_col``."""
        features = _hash_features(
            df.withColumn("terms", self.terms), self.regression.numFeatures
        )
        prob = (
            vector_to_array("probability")[1] * (1 - 2 * _MIN_PROBABILITY)
            + _MIN_PROBABILITY
        )
        return self.regression.transform(features).select(
            *df.columns, prob.alias(output_col)
        )
