"""Style clustering, principal component analysis and imputation for the eleven scores."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapgrid.models.linear import compute_moments, predicted, fit_ridge_per_group
from snapgrid.operators.columns import create_local_table, stack
from snapgrid.operators.periods import DATE_COLUMN
from snapgrid.plans.daily import (
    code_history_window,
    get_complete_scores,
    get_daily_scores,
)
from snapgrid.sources.tables import KEY_COLUMNS, SCORE_MIDPOINT, SCORE_COLUMNS
from snapgrid.storage import materialize, materialize_with_count

_PROFILES_PER_TASK = 1_000_000
_MIN_TASKS = 4


def get_latest_score_profiles(ratings: DataFrame) -> DataFrame:
    """Return each code's latest complete set of scores as a ``profile`` array."""
    latest_scores = [
        F.max_by(score, DATE_COLUMN).cast("double") for score in SCORE_COLUMNS
    ]
    return (
        get_complete_scores(ratings)
        .groupBy("code")
        .agg(F.array(*latest_scores).alias("profile"))
    )


def cluster_by_style(
    ratings: DataFrame, num_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Run k-means on the profiles and return each code's cluster and distance to its centroid."""
    clustered = _with_clusters(
        materialize(get_latest_score_profiles(ratings)), num_clusters, seed
    )
    centroid = F.array(*[F.avg(F.get("profile", i)) for i in range(len(SCORE_COLUMNS))])
    centroids = F.broadcast(clustered.groupBy("cluster").agg(centroid.alias("centre")))
    squared_distance = " + ".join(
        f"pow(profile[{i}] - centre[{i}], 2)" for i in range(len(SCORE_COLUMNS))
    )
    return clustered.join(centroids, "cluster").selectExpr(
        "code", "bigint(cluster) AS cluster", f"sqrt({squared_distance}) AS distance"
    )


def _with_clusters(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    distinct_profiles, num_distinct = materialize_with_count(
        profiles.groupBy("profile").count()
    )
    if num_distinct <= num_clusters:
        centroids = sorted(row.profile for row in distinct_profiles.collect())
        centroid_position = F.array_position(
            F.lit(centroids).cast("array<array<double>>"), F.col("profile")
        )
        return profiles.withColumn("cluster", centroid_position - 1)
    features = array_to_vector(F.col("profile")).alias("features")
    # K-means initialization samples per partition, so partition deterministically for reproducibility.
    num_partitions = max(_MIN_TASKS, num_distinct // _PROFILES_PER_TASK)
    partitioned = distinct_profiles.repartition(
        num_partitions, "profile"
    ).sortWithinPartitions("profile")
    k_means = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.02, weightCol="count")
    model = k_means.setPredictionCol("cluster").fit(
        partitioned.select(features, "count")
    )
    return model.transform(profiles.select("*", features))


def principal_components(ratings: DataFrame, num_components: int = 3) -> DataFrame:
    """Return the score loadings for the top ``num_components`` principal components.

    Each component's sign is chosen so that its largest-magnitude loading is positive.
    """
    moments = compute_moments(get_complete_scores(ratings), SCORE_COLUMNS)
    records = []
    if moments and moments.count > 1:
        eigenvalues, eigenvectors = np.linalg.eigh(
            moments.scatter / (moments.count - 1)
        )
        total_variance = float(eigenvalues.sum())
        for component in range(1, num_components + 1):
            variance, eigenvector = (
                max(float(eigenvalues[-component]), 0.0),
                eigenvectors[:, -component],
            )
            loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
            variance_ratio = variance / total_variance if total_variance > 0 else None
            records += [
                (component, *pair, variance, variance_ratio)
                for pair in zip(SCORE_COLUMNS, loadings)
            ]
    schema = "component long, score string, loading double, variance double, variance_share double"
    return create_local_table(ratings.sparkSession, records, schema)


def impute_scores(ratings: DataFrame, holdout_date: date | None = None) -> DataFrame:
    """Impute every null score, plus all scores on ``holdout_date`` for evaluation.

    For each score, a regression on the observed values weights a code's nearest observations in
    time against its mean. A code with no other observations gets the score's overall mean.
    """
    is_holdout = F.col(DATE_COLUMN).eqNullSafe(F.lit(holdout_date))
    observed = {
        f"{score}_seen": F.when(~is_holdout, F.col(score).cast("double"))
        for score in SCORE_COLUMNS
    }
    panel = get_daily_scores(ratings).withColumns(observed)
    features = {
        f"{s}_{name}": value
        for s in SCORE_COLUMNS
        for name, value in _imputation_features(f"{s}_seen")
    }
    suffixes = ("seen", "nearby", "usual")
    columns_by_score = {
        s: [
            F.col(s).alias("actual"),
            *[F.col(f"{s}_{suffix}").alias(suffix) for suffix in suffixes],
        ]
        for s in SCORE_COLUMNS
    }
    long_df = materialize(panel.withColumns(features)).select(
        *KEY_COLUMNS, stack("score", columns_by_score)
    )

    models = fit_ridge_per_group(
        long_df, "score", ["nearby", "usual"], "seen", penalty=1.0
    )
    score_stats = long_df.groupBy("score").agg(
        F.min("seen").alias("least"),
        F.avg("seen").alias("mean"),
        F.max("seen").alias("greatest"),
    )
    raw_estimate = F.coalesce(
        predicted(["nearby", "usual"]), "nearby", "mean", F.lit(SCORE_MIDPOINT)
    )
    estimate = F.least("greatest", F.greatest("least", raw_estimate))
    return (
        long_df.filter("seen IS NULL")
        .join(models, "score", "left")
        .join(F.broadcast(score_stats), "score")
        .select(*KEY_COLUMNS, "score", "actual", estimate.alias("estimate"))
    )


def _imputation_features(observed_column: str) -> list[tuple[str, Column]]:
    """Build the mean of a code's adjacent non-null values and its leave-one-out mean."""
    previous_value = F.expr(f"lag({observed_column}) IGNORE NULLS").over(
        code_history_window()
    )
    next_value = F.expr(f"lead({observed_column}) IGNORE NULLS").over(
        code_history_window()
    )
    full_window = code_history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    leave_one_out_sum = F.sum(observed_column).over(full_window) - F.zeroifnull(
        observed_column
    )
    leave_one_out_count = F.count(observed_column).over(full_window) - F.isnotnull(
        observed_column
    ).cast("int")
    return [
        (
            "nearby",
            F.coalesce((previous_value + next_value) / 2, previous_value, next_value),
        ),
        ("usual", F.try_divide(leave_one_out_sum, leave_one_out_count)),
    ]
