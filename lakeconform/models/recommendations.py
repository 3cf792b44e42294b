"""Recommend content that users have not played yet.

Users are clustered into taste groups, the whole catalogue is ranked by listener count within each group, and each
user gets their group's top-ranked unplayed items. This avoids a cross join between users and items: the cost
scales with the number of plays plus a fixed multiple of the number of items.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, try_divide

from lakeconform.operators.ranking import POSITION, first_free_positions, with_position
from lakeconform.operators.skew import salted_join
from lakeconform.runtime import materialize

TASTE_DIMENSIONS = 16
_PAIRS_PER_BLOCK = 2_000_000
_MAX_BLOCKS = 10_000
# Pseudo-count that smooths group scores towards global popularity, so items no member has played are still ranked.
PRIOR_LISTENERS = 20


def recommend(
    plays_df: DataFrame, count: int = 10, num_groups: int = 24, seed: int = 0
) -> DataFrame:
    """Return up to ``count`` top-ranked unplayed items per user.

    ``score`` estimates the share of the user's ``taste_group`` that has played the item.
    """
    interactions_df = materialize(
        plays_df.select("user_id", "content_id").distinct(), "heard"
    )
    user_groups_df = materialize(
        assign_taste_groups(interactions_df, num_groups, seed), "taste-groups"
    )
    interactions_df = salted_join(interactions_df, user_groups_df, ["user_id"])
    rankings_df = materialize(
        _rank_items_per_group(interactions_df, user_groups_df), "charts"
    )

    played_df = salted_join(interactions_df, rankings_df, ["taste_group", "content_id"])
    unplayed_df = first_free_positions(
        played_df, ["user_id", "taste_group"], count, "rank"
    )
    recommendations_df = salted_join(
        unplayed_df, rankings_df, ["taste_group", POSITION]
    )
    return recommendations_df.select(
        "user_id", "rank", "content_id", "score", "taste_group"
    )


def assign_taste_groups(
    interactions_df: DataFrame, num_groups: int, seed: int
) -> DataFrame:
    """Assign each user a ``taste_group``, training on all of the distinct ``(user_id, content_id)`` input rows.

    User factors from implicit ALS are normalised and clustered with k-means. ALS requires 32-bit IDs, so user IDs
    are hashed; the rare users whose hashes collide are assigned to the same group.
    """
    num_pairs = interactions_df.count()
    if not num_pairs:
        return interactions_df.select("user_id", lit(0).alias("taste_group"))
    user_hash = F.hash("user_id").alias("id")
    als = ALS(
        rank=TASTE_DIMENSIONS,
        maxIter=6,
        regParam=1.0,
        implicitPrefs=True,
        alpha=20.0,
        seed=seed,
    )
    als.setNumBlocks(min(num_pairs // _PAIRS_PER_BLOCK + 2, _MAX_BLOCKS))
    ratings_df = interactions_df.select(
        user_hash.alias("user"),
        col("content_id").alias("item"),
        lit(1.0).alias("rating"),
    )
    factors_df = als.fit(ratings_df).userFactors.select(
        "id", array_to_vector("features").alias("taste")
    )
    features_df = Normalizer(inputCol="taste", outputCol="features").transform(
        factors_df
    )
    # Only the row solver handles having fewer distinct vectors than clusters.
    kmeans = KMeans(
        k=num_groups,
        seed=seed,
        initMode="random",
        maxIter=10,
        solver="row",
        predictionCol="taste_group",
    )
    clusters_df = (
        kmeans.fit(features_df).transform(features_df).select("id", "taste_group")
    )
    return (
        interactions_df.select("user_id", user_hash)
        .distinct()
        .join(clusters_df, "id")
        .drop("id")
    )


def _rank_items_per_group(
    interactions_df: DataFrame, user_groups_df: DataFrame
) -> DataFrame:
    """Compute the ``score`` and ``position`` of every item in every taste group."""
    group_sizes = dict(user_groups_df.groupBy("taste_group").count().collect()) or {
        0: 0
    }
    prior = try_divide(PRIOR_LISTENERS * F.count("*"), lit(sum(group_sizes.values())))

    def build_group_score(group: int) -> Column:
        score = (count_if(col("taste_group") == group) + prior) / (
            group_sizes[group] + PRIOR_LISTENERS
        )
        return struct(lit(group).alias("taste_group"), score.alias("score"))

    scores_df = interactions_df.groupBy("content_id").agg(
        array(*map(build_group_score, group_sizes)).alias("scores")
    )
    return with_position(
        scores_df.select("content_id", inline("scores")),
        ["taste_group"],
        "score",
        "content_id",
    )
