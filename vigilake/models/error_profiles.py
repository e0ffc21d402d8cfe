"""Clustering of studies by validation error profile, so that one upstream fix can cover many studies."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    desc,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from vigilake.functions.rules import Rules, is_valid, standard_rules
from vigilake.functions.text import is_blank
from vigilake.operators.validation import count_failure_patterns
from vigilake.sources.scratch import materialize

Centroids = list[list[float]]

_CONVERGENCE_TOLERANCE = 1e-12


def build_error_profiles(records: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Compute the fraction of invalid records failing each rule, for each non-blank study id that has any."""
    rules = rules or standard_rules()
    invalid = records.filter(~is_blank(col("study_id")) & ~is_valid(rules))
    failure_rates = (
        F.sum(col("failed")[index] * col("records")) / F.sum("records")
        for index in range(len(rules))
    )
    return (
        count_failure_patterns(invalid, rules, by=["study_id"])
        .groupBy("study_id")
        .agg(
            F.sum("records").alias("invalid_records"),
            array(*failure_rates).alias("profile"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Run k-means on `profile` and add `cluster_no` and `centre_distance`.

    No cluster is empty. There are fewer than `num_clusters` only if there are fewer distinct profiles.
    """
    profiles = materialize(profiles)
    distinct_profiles = [
        row.profile
        for row in profiles.select("profile")
        .distinct()
        .orderBy("profile")
        .take(num_clusters + 1)
    ]
    if len(distinct_profiles) <= num_clusters:
        centroids = distinct_profiles
    else:
        vectors = profiles.select(array_to_vector("profile").alias("features"))
        model = KMeans(k=num_clusters, seed=seed, tol=0.0, maxIter=100).fit(vectors)
        centroids = _refine_centroids(
            profiles,
            [centroid.tolist() for centroid in model.clusterCenters()],
            num_clusters,
        )
    return _assign_clusters(profiles, centroids)


def _refine_centroids(
    profiles: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Run Lloyd's algorithm to convergence, since MLlib may stop early or leave a cluster empty."""
    mean = array(*(avg(col("profile")[index]) for index in range(len(centroids[0]))))
    while True:
        assigned = _assign_clusters(profiles, centroids)
        means = [
            row.mean
            for row in sorted(
                assigned.groupBy("cluster_no").agg(mean.alias("mean")).collect()
            )
        ]
        if len(means) < num_clusters:
            outlier = (
                _assign_clusters(profiles, means)
                .orderBy(desc("centre_distance"), "profile")
                .first()
            )
            means.append(outlier.profile)
        elif all(
            abs(a - b) < _CONVERGENCE_TOLERANCE
            for old, new in zip(centroids, means)
            for a, b in zip(old, new)
        ):
            return centroids
        centroids = means


def _assign_clusters(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    def score_centroid(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with("profile", centroid, lambda a, b: (a - b) * (a - b))
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        return struct(distance.alias("centre_distance"), index.alias("cluster_no"))

    nearest = array_min(
        transform(lit(centroids).cast("array<array<double>>"), score_centroid)
    )
    return profiles.withColumns(
        {name: nearest[name] for name in ("cluster_no", "centre_distance")}
    )
