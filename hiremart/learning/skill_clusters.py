"""Cluster postings by skill profile, independently of job title."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    struct,
)

from hiremart.functions.columns import array_literal
from hiremart.operators.bounded import collect_if_within_limit
from hiremart.operators.itemsets import with_indicators
from hiremart.plans.history import POSTING_KEY
from hiremart.scratch import materialize
from hiremart.session import run_concurrently


def cluster_postings(
    skill_sets: DataFrame,
    skill_names: Sequence[str],
    n_clusters: int = 6,
    n_init: int = 4,
    iterations: int = 10,
) -> DataFrame:
    """Return each posting's `cluster` and the `squared_distance` from its binary skill vector to the centroid."""
    postings = materialize(skill_sets)
    profiles = materialize(postings.groupBy("skills").agg(count("*").alias("weight")))
    if (profile_rows := collect_if_within_limit(profiles, n_clusters)) is not None:
        # There are enough clusters to give each profile its own, so skip training.
        profile_array = array_literal(
            sorted(profile.skills for profile in profile_rows), "array<string>"
        )
        cluster_id = array_position(profile_array, col("skills")).cast("int") - 1
        return _with_distances(postings.withColumn("cluster", cluster_id))
    model = _fit_best_model(
        with_indicators(profiles, "skills", skill_names, "features"),
        n_clusters,
        n_init,
        iterations,
    )
    return _with_distances(
        model.transform(with_indicators(postings, "skills", skill_names, "features"))
    )


def _fit_best_model(
    profiles: DataFrame, n_clusters: int, n_init: int, iterations: int
) -> KMeansModel:
    """Return the lowest-cost model across several seeds, since k-means can converge to a poor local optimum."""
    estimators = [
        KMeans(
            k=n_clusters,
            maxIter=iterations,
            seed=seed,
            weightCol="weight",
            predictionCol="cluster",
        )
        for seed in range(n_init)
    ]
    models = run_concurrently(
        profiles.sparkSession,
        [partial(estimator.fit, profiles) for estimator in estimators],
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def _with_distances(assignments: DataFrame) -> DataFrame:
    """Compute each posting's squared distance to its cluster centroid.

    Centroids are recomputed from the final assignments, because the model's centroids are one iteration behind.
    For a binary vector x and centroid m, |x - m|^2 equals |m|^2 plus the sum of 1 - 2 * m[i] over the skills i in x.
    """
    mentions = assignments.select("cluster", posexplode("skills").alias("at", "skill"))
    skill_counts = mentions.groupBy("cluster", "skill").agg(
        count("*").alias("mentions"), count_if(col("at") == 0).alias("postings")
    )
    cluster_stats = skill_counts.groupBy("cluster").agg(
        F.sum("postings").alias("size"),
        F.sum(col("mentions") ** 2).alias("squares"),
        map_from_entries(collect_list(struct("skill", "mentions"))).alias("mentions"),
    )
    size = col("size")
    squared_distance = aggregate(
        "skills",
        col("squares") / size**2,
        lambda acc, skill: acc + 1 - 2 * col("mentions")[skill] / size,
    )
    # Small enough to broadcast: one count per cluster and skill.
    return assignments.join(broadcast(cluster_stats), "cluster").select(
        POSTING_KEY,
        F.size("skills").alias("skill_count"),
        "cluster",
        greatest(squared_distance, lit(0.0)).alias("squared_distance"),
    )
