"""Unsupervised segmentation of requests by clustering on the first two principal components of their features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.mining import silhouette, ward
from casemill.mining.components import pca
from casemill.mining.kmeans import kmeans, kmeans_sweep
from casemill.plans.features import KEY_COLUMN, load_feature_table
from casemill.plans.inputs import Inputs
from casemill.plans.marts import FEATURE_COLUMNS
from casemill.plans.registry import job
from casemill.reporting import report
from casemill.scratch import columnar_checkpoint
from casemill.session import create_small_df

PCA_COLUMNS = ("pc1", "pc2")


def _project_requests(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Return the features and PCA coordinates of requests that have no missing features."""
    features_df = columnar_checkpoint(
        load_feature_table(spark, data_dir)
        .select(KEY_COLUMN, *FEATURE_COLUMNS)
        .dropna()
    )
    pca_model = pca(features_df, FEATURE_COLUMNS, len(PCA_COLUMNS))
    report("request_components", variance_shares=pca_model.variance_shares.tolist())
    return features_df.withColumns(pca_model.coordinates())


def _assign_segments(spark: SparkSession, data_dir: Inputs, k: int) -> DataFrame:
    points_df = _project_requests(spark, data_dir)
    model = kmeans(points_df, PCA_COLUMNS, k)
    report("request_segments", centres=model.centres.tolist(), inertia=model.inertia)
    return points_df.withColumn("nearest", model.nearest()).select(
        *points_df.columns,
        F.col("nearest.cluster").alias("segment"),
        "nearest.squared_distance",
    )


@job
def request_components(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Project each request's features onto the first two principal components for plotting and clustering."""
    return _project_requests(spark, data_dir).select(KEY_COLUMN, *PCA_COLUMNS)


@job
def request_segments(spark: SparkSession, data_dir: Inputs, k: int = 2) -> DataFrame:
    """Return each request's k-means segment (best of ten initializations) and squared distance to its centroid."""
    return _assign_segments(spark, data_dir, k).drop(*FEATURE_COLUMNS)


@job
def segment_profiles(spark: SparkSession, data_dir: Inputs, k: int = 2) -> DataFrame:
    """Profile each segment by its request count and the mean of each feature in its original units."""
    feature_means = [F.avg(name).alias(name) for name in FEATURE_COLUMNS]
    return (
        _assign_segments(spark, data_dir, k)
        .groupBy("segment")
        .agg(F.count("*").alias("requests"), *feature_means)
    )


@job
def silhouette_scores(
    spark: SparkSession,
    data_dir: Inputs,
    k: int = 2,
    tolerance: float = silhouette.TOLERANCE,
) -> DataFrame:
    """Compute each request's silhouette score, from -1 (poorly clustered) to 1 (well clustered)."""
    segmented_df = _assign_segments(spark, data_dir, k).select(
        KEY_COLUMN, *PCA_COLUMNS, "segment"
    )
    return silhouette.with_silhouettes(
        segmented_df, PCA_COLUMNS, {"silhouette": "segment"}, tolerance
    )


@job
def segment_count_sweep(
    spark: SparkSession,
    data_dir: Inputs,
    counts: Sequence[int] = (2, 3, 4, 5),
    tolerance: float = silhouette.TOLERANCE,
) -> DataFrame:
    """Compute centroids, inertia and mean silhouette score for each k in ``counts``.

    The best k is selected by silhouette score, because inertia always decreases as k grows.
    """
    points_df = request_components(spark, data_dir).drop(KEY_COLUMN)
    models = kmeans_sweep(points_df, PCA_COLUMNS, counts)
    cluster_columns = {
        f"cluster_of_{k}": model.nearest().cluster for k, model in models.items()
    }
    mean_scores = silhouette.mean_silhouettes(
        points_df.withColumns(cluster_columns),
        PCA_COLUMNS,
        list(cluster_columns),
        tolerance,
    )
    scores_by_k = dict(zip(counts, mean_scores.values()))
    best_k = max(
        sorted(k for k in counts if scores_by_k[k] is not None),
        key=scores_by_k.get,
        default=None,
    )
    rows = [
        (
            k,
            model.points,
            *model.centres.T.tolist(),
            model.inertia,
            scores_by_k[k],
            k == best_k,
        )
        for k, model in models.items()
    ]
    schema = (
        "k int, points bigint, centres_pc1 array<double>, centres_pc2 array<double>, inertia double, "
        "mean_silhouette double, is_best boolean"
    )
    return create_small_df(spark, rows, schema)


@job
def silhouette_profiles(
    spark: SparkSession,
    data_dir: Inputs,
    counts: Sequence[int] = (2, 3, 4, 5),
    tolerance: float = silhouette.TOLERANCE,
) -> DataFrame:
    """Count requests per k, segment and silhouette score bin of width 0.1, for silhouette plots.

    Small segments and scores near zero show where k-means split a dense region only to produce k clusters.
    """
    points_df = request_components(spark, data_dir).drop(KEY_COLUMN)
    cluster_columns = {
        f"segment_{k}": model.nearest().cluster
        for k, model in kmeans_sweep(points_df, PCA_COLUMNS, counts).items()
    }
    score_columns = {f"score_{k}": f"segment_{k}" for k in counts}
    scored_df = silhouette.with_silhouettes(
        points_df.withColumns(cluster_columns), PCA_COLUMNS, score_columns, tolerance
    )

    def build_score_bin(k: int) -> Column:
        bin_start = F.floor(F.col(f"score_{k}") * 10) / 10
        return F.struct(
            F.lit(k).alias("k"),
            F.col(f"segment_{k}").alias("segment"),
            bin_start.alias("score_from"),
        )

    binned_df = scored_df.select(F.inline(F.array(*map(build_score_bin, counts))))
    return binned_df.groupBy(*binned_df.columns).agg(F.count("*").alias("requests"))


@job
def ward_segments(
    spark: SparkSession,
    data_dir: Inputs,
    counts: Sequence[int] = (2, 3, 4),
    tolerance: float = ward.TOLERANCE,
) -> DataFrame:
    """Assign each request a Ward hierarchical cluster for each k in ``counts``, as a cross-check on k-means."""
    points_df = request_components(spark, data_dir)
    cluster_counts = {f"cluster_of_{k}": k for k in counts}
    clustered_df = ward.ward_hierarchy(points_df, PCA_COLUMNS, tolerance).with_clusters(
        points_df, cluster_counts
    )
    report(
        "ward_segments",
        mean_silhouettes=silhouette.mean_silhouettes(
            clustered_df, PCA_COLUMNS, list(cluster_counts)
        ),
    )
    return clustered_df


@job
def ward_merge_tree(
    spark: SparkSession,
    data_dir: Inputs,
    leaves: int = 30,
    tolerance: float = ward.TOLERANCE,
) -> DataFrame:
    """Return the top nodes of the Ward dendrogram. A large gap between merge heights indicates a natural cut."""
    dendrogram_df = ward.ward_hierarchy(
        request_components(spark, data_dir), PCA_COLUMNS, tolerance
    ).merge_tree(spark, leaves)
    centroid_columns = [
        F.col("centre")[axis].alias(f"centre_{name}")
        for axis, name in enumerate(PCA_COLUMNS)
    ]
    return dendrogram_df.select(
        "node",
        "left_node",
        "right_node",
        "size",
        *centroid_columns,
        "height",
        "above_cut",
    )
