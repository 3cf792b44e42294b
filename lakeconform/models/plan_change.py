"""Predict the probability that each user changes plan."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    log1p,
    when,
)

from lakeconform.operators.history import is_valid_at
from lakeconform.runtime import materialize


def build_plan_change_examples(
    plays_df: DataFrame, history_df: DataFrame, cutoff: datetime | None
) -> DataFrame:
    """Build one training example per user known at ``cutoff``.

    The features are play and version counts up to the cutoff. The ``changed`` label marks a plan change after it.
    """
    cutoff_ts = lit(cutoff)
    plan = col("plan_tier")
    is_after_cutoff = col("valid_from") > cutoff_ts
    plan_at_cutoff = F.max(when(is_valid_at(cutoff_ts), plan))
    later_plan = when(is_after_cutoff, plan)
    changed = (F.min(later_plan) != plan_at_cutoff) | (
        F.max(later_plan) != plan_at_cutoff
    )
    users_df = history_df.groupBy("user_id").agg(
        count_if(~is_after_cutoff).alias("versions"), changed.alias("changed")
    )
    play_counts_df = (
        plays_df.filter(col("played_at") < cutoff_ts)
        .groupBy("user_id")
        .agg(count("*").alias("plays"))
    )
    return (
        users_df.filter(col("versions") > 0)
        .join(play_counts_df, "user_id", "left")
        .fillna({"plays": 0, "changed": False})
        .select("user_id", "plays", "versions", "changed")
    )


def with_change_probability(
    examples_df: DataFrame, l2_penalty: float = 0.005
) -> DataFrame:
    """Add a ``probability`` column from a logistic regression of ``changed`` on ln(1 + plays) and ln(versions).

    The model minimises mean log loss plus ``l2_penalty`` times the squared weights. Identical examples are
    aggregated into one weighted row first, which keeps the optimiser's iterations cheap.
    """
    examples_df = materialize(examples_df, "plan-change")
    weighted_df = examples_df.groupBy("plays", "versions", "changed").count()
    labels = [row.changed for row in examples_df.select("changed").distinct().collect()]
    probability = (
        _fit(weighted_df, l2_penalty)
        if len(labels) == 2
        else col("changed").cast("double")
    )
    return examples_df.withColumn("probability", probability)


def _fit(weighted_df: DataFrame, l2_penalty: float) -> Column:
    features = [log1p("plays"), log("versions")]
    train_df = weighted_df.select(
        array_to_vector(array(*features)).alias("features"),
        col("changed").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(
        regParam=2 * l2_penalty, standardization=False, weightCol="count", tol=1e-12
    ).fit(train_df)
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients.toArray(), features, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
