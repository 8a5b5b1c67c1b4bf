"""Audience segmentation using k-means on each user's distribution of movie categories."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from marquee.analytics.catalog import with_movie_details
from marquee.analytics.ratings import get_rated_pairs
from marquee.operators.joins import NARROW_ROW_BYTES, lookup, total_bytes
from marquee.operators.ranking import number_rows
from marquee.workspace import materialize


def cluster_users_by_taste(
    ratings: DataFrame, movies: DataFrame, num_segments: int = 8, seed: int = 42
) -> DataFrame:
    """Return each user's segment and the squared distance from their category shares to its centroid."""
    counts = (
        with_movie_details(get_rated_pairs(ratings), movies, "category")
        .groupBy("user_id", "category")
        .count()
    )
    counts = materialize(counts, "user-categories")
    category_index = number_rows(
        counts.select("category").distinct(), ["category"], "axis"
    )
    dimensions, index_bytes = category_index.agg(
        count("*"), total_bytes(category_index)
    ).first()
    shares = materialize(
        _compute_category_shares(
            lookup(counts, category_index, "category", index_bytes), dimensions
        ),
        "category-mixes",
    )
    shares = shares.withColumn("features", array_to_vector("mix"))
    if dimensions:
        clustered = (
            KMeans(k=num_segments, seed=seed, predictionCol="cluster_no")
            .fit(shares)
            .transform(shares)
        )
    else:
        clustered = shares.withColumn("cluster_no", lit(0))
    # Recompute the centroids, because the fitted ones lag one assignment step behind.
    centroids = clustered.groupBy("cluster_no").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    squared_diffs = zip_with(
        "mix", "mean", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x).alias(
        "squared_distance"
    )
    with_centroids = lookup(
        clustered,
        centroids,
        "cluster_no",
        num_segments * (NARROW_ROW_BYTES + 8 * dimensions),
    )
    return with_centroids.select("user_id", "movie_count", "cluster_no", distance)


def _compute_category_shares(counts: DataFrame, dimensions: int) -> DataFrame:
    by_user = counts.groupBy("user_id").agg(
        F.sum("count").alias("movie_count"),
        map_from_entries(collect_list(struct("axis", "count"))).alias("counts"),
    )
    indices = sequence(lit(1).cast("bigint"), lit(dimensions))
    shares = transform(
        indices,
        lambda index: zeroifnull(try_element_at("counts", index)) / col("movie_count"),
    )
    return by_user.select("user_id", "movie_count", shares.alias("mix"))
