"""Cluster jobs into roles using k-means on their required skills."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.once import select_non_null
from vacancylake.learning.features import MAX_ITERATIONS, warn_if_not_converged
from vacancylake.operators.joins import lookup
from vacancylake.operators.ranking import descending_order, top_n_per_key
from vacancylake.operators.staging import materialize, materialize_with_metrics
from vacancylake.plans.vocabulary import Vocabulary

CENTROIDS_SCHEMA = "cluster_id int, skill string, share double, cluster_size bigint"


def role_clusters(
    extractions: DataFrame,
    vocabulary: Vocabulary,
    model_dir: str,
    count: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Return ``id``, ``cluster_id`` and squared centroid ``distance`` for each extraction with a known skill.

    Writes two tables to ``model_dir``: ``centres``, the fraction of jobs in each cluster requiring
    each skill, and ``summary``, each cluster's size and top skills.
    """
    known_skills = vocabulary.translate(extractions, "skills", "known").select(
        "id", "known"
    )
    jobs = materialize_with_metrics(
        known_skills.select(
            "id", select_non_null(F.nullif("known", F.array())).alias("known")
        )
    )
    assignments = (
        _assign_clusters(jobs.rows, count, seed)
        if jobs.count
        else jobs.rows.withColumn("cluster_id", F.lit(0))
    )

    _compute_centroids(assignments).write.parquet(f"{model_dir}/centres")
    centroids = extractions.sparkSession.read.schema(CENTROIDS_SCHEMA).parquet(
        f"{model_dir}/centres"
    )
    _summarize_clusters(centroids).write.parquet(f"{model_dir}/summary")
    return _with_distance(assignments, centroids)


def _assign_clusters(jobs: DataFrame, count: int, seed: int) -> DataFrame:
    """Fit k-means on distinct skill sets weighted by frequency, then assign each job to a cluster."""
    skill_sets = materialize(
        jobs.groupBy("known").count().sortWithinPartitions("known")
    )
    vectorizer = CountVectorizer(inputCol="known", outputCol="features").fit(skill_sets)
    kmeans = KMeans(
        k=count, seed=seed, weightCol="count", maxIter=MAX_ITERATIONS, tol=0.01
    )
    model = kmeans.setPredictionCol("cluster_id").fit(vectorizer.transform(skill_sets))
    warn_if_not_converged(model.summary.numIter, "role clusters")
    return materialize(model.transform(vectorizer.transform(jobs)).drop("features"))


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    cluster_sizes = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return (
        assignments.select("cluster_id", F.explode("known").alias("skill"))
        .groupBy("cluster_id", "skill")
        .count()
        .join(cluster_sizes, "cluster_id")
        .select(
            "cluster_id",
            "skill",
            (F.col("count") / F.col("cluster_size")).alias("share"),
            "cluster_size",
        )
    )


def _summarize_clusters(centroids: DataFrame, top_n: int = 5) -> DataFrame:
    top_skills = top_n_per_key(
        centroids, ["cluster_id"], descending_order("share", "skill"), top_n, "place"
    )
    ordered_skills = F.sort_array(F.collect_list(F.struct("place", "skill")))["skill"]
    return top_skills.groupBy("cluster_id", "cluster_size").agg(
        ordered_skills.alias("leading_skills")
    )


def _with_distance(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each job's squared Euclidean distance to its centroid.

    Starting from the centroid's squared norm, each of the job's skills replaces share^2 with (1 - share)^2.
    """
    share = F.col("share")
    centroid_lookup = centroids.groupBy("cluster_id").agg(
        F.map_from_entries(F.collect_list(F.struct("skill", share))).alias("shares"),
        F.sum(share * share).alias("length"),
    )
    distance = F.aggregate(
        "known", "length", lambda acc, skill: acc + 1 - 2 * F.col("shares")[skill]
    )
    return lookup(assignments, centroid_lookup, ["cluster_id"], ["id"]).select(
        "id", "cluster_id", F.greatest(distance, F.lit(0.0)).alias("distance")
    )
