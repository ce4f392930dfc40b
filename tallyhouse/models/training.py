"""Helpers to fit, save and apply models that use hashed feature tokens."""

from datetime import date

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, array, col, concat_ws, lit

# Feature hashing needs no vocabulary, so values unseen in training can still be scored.
NUM_FEATURES = 2**15


def build_feature_tokens(**features: Column) -> Column:
    """Build an array of ``name=value`` tokens. Null is treated as its own category."""
    return array(
        *(
            concat_ws("=", lit(name), value.cast("string"))
            for name, value in features.items()
        )
    )


def in_first_month(cutoff: date) -> Column:
    """Check whether an order placed on or after ``cutoff`` falls in the one-month evaluation window.

    Later orders are too recent for their outcome to be known.
    """
    return col("occurred_at") < add_months(lit(cutoff), 1)


def fit_and_save(estimator: Estimator, train_df: DataFrame, path: str) -> Model | None:
    """Fit on ``tokens`` and ``label``, save to ``path`` and return the reloaded model, or None for empty input."""
    if train_df.isEmpty():
        return None
    model = estimator.fit(_with_features(train_df))
    model.write().overwrite().save(path)
    return type(model).load(path)


def apply_model(model: Model, df: DataFrame) -> DataFrame:
    """Add the model's output columns to a DataFrame with a ``tokens`` column."""
    return model.transform(_with_features(df))


def _with_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    ).transform(df)
