"""Shared feature helpers and the time-based train/test split of the raw matches."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtstar.functions import compact_date, finite, total

# Models train on matches before this date; the remaining matches are held out for testing.
TRAIN_BEFORE = datetime.date(2020, 1, 1)


def with_train_flag(raw_df: DataFrame, train_before: datetime.date) -> DataFrame:
    """Keep raw matches with a valid date and add ``is_early`` to flag the training period."""
    date = compact_date("tourney_date")
    return raw_df.filter(date.isNotNull()).withColumn("is_early", date < train_before)


def with_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add the features as finite doubles. Each must be defined so that 0 can mean "missing"."""
    features_df = df.withColumns(
        {name: expr.cast("double") for name, expr in features.items()}
    )
    return features_df.withColumns(
        {name: F.zeroifnull(finite(name)) for name in features}
    )


def as_vector(features: Iterable[str]) -> Column:
    """Assemble feature columns into the ``features`` vector that MLlib expects."""
    return array_to_vector(F.array(*features)).alias("features")


def weighted_sum(features: Iterable[str], weights: Iterable[float]) -> Column:
    """Compute a linear model's score. Unlike ``transform``, this stays within Spark codegen."""
    return total(
        F.col(name) * float(weight)
        for name, weight in zip(features, weights, strict=True)
    )
