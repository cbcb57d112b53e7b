"""Hierarchical clustering of daily load profiles.

Ward's method compares all pairs, so it runs on a bounded summary: k-means reduces any number of
profiles to weighted centres, the centres are merged, and each profile inherits its centre's labels.
Up to the centre limit, every distinct profile is its own centre and the result is exact Ward clustering.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from loadloom.functions.numeric import scaled_ratio
from loadloom.kernels.ward import ward_cuts
from loadloom.operators.shapes import HOUR_COLUMNS, load_shape

CLUSTER_COUNTS = (2, 3, 4, 5, 6)
MAX_CENTRES = 1024
_CENTRE = "_centre"
# K-means stops on convergence; this limit only guards against a fit that never converges.
_MAX_ITERATIONS = 1000


def label_column_name(num_clusters: int) -> str:
    """Return the name of the label column for a clustering with ``num_clusters`` clusters."""
    return f"cluster_num_{num_clusters}"


def _assign_centres(profiles: DataFrame, max_centres: int) -> DataFrame:
    hashed_profiles = profiles.withColumn(_CENTRE, xxhash64(*HOUR_COLUMNS))
    if (
        hashed_profiles.select(_CENTRE).distinct().limit(max_centres + 1).count()
        <= max_centres
    ):
        return hashed_profiles
    vectors = VectorAssembler(
        inputCols=list(HOUR_COLUMNS), outputCol="_vector"
    ).transform(profiles)
    kmeans = KMeans(
        featuresCol="_vector",
        predictionCol=_CENTRE,
        k=max_centres,
        maxIter=_MAX_ITERATIONS,
        seed=1,
    )
    return kmeans.fit(vectors).transform(vectors).drop("_vector")


def _relabel_by_size(labels: np.ndarray, sizes: np.ndarray) -> list[int]:
    """Renumber clusters from 0 by descending size, breaking ties by the lowest centre index."""
    _, first_centre_indices, cluster_indices = np.unique(
        labels, return_index=True, return_inverse=True
    )
    ranking = np.lexsort((first_centre_indices, -np.bincount(cluster_indices, sizes)))
    return np.argsort(ranking)[cluster_indices].tolist()


def cluster_load_shapes(
    profiles: DataFrame,
    id_columns: Sequence[str],
    cluster_counts: Sequence[int] = CLUSTER_COUNTS,
    max_centres: int = MAX_CENTRES,
) -> DataFrame:
    """Add ``cluster_num_<k>`` for each k in ``cluster_counts`` to a materialized table of unscaled profiles.

    Labels start at 0 in descending order of cluster size, with ties broken by the smallest ``id_columns``.
    Clusters are nested: profiles that share a cluster also share one at every smaller k.
    """
    assigned = _assign_centres(profiles, max_centres)
    summary = assigned.groupBy(_CENTRE).agg(
        count("*").alias("size"),
        F.min(struct(*id_columns)).alias("first_member"),
        array(*map(avg, HOUR_COLUMNS)).alias("mean"),
    )
    centres = sorted(summary.collect(), key=lambda centre: centre["first_member"])
    sizes = np.array([centre["size"] for centre in centres])
    labels_by_k = ward_cuts(
        np.array([centre["mean"] for centre in centres]), sizes, cluster_counts
    )
    label_columns = {
        label_column_name(k): pa.array(
            _relabel_by_size(labels_by_k[k], sizes), pa.int32()
        )
        for k in cluster_counts
    }
    lookup = pa.table(
        {
            _CENTRE: pa.array([centre[_CENTRE] for centre in centres], pa.int64()),
            **label_columns,
        }
    )
    return assigned.join(
        broadcast(profiles.sparkSession.createDataFrame(lookup)), _CENTRE
    ).drop(_CENTRE)


def summarize_clusters(
    clustered: DataFrame, cluster_counts: Sequence[int] = CLUSTER_COUNTS
) -> DataFrame:
    """Return the cluster size, percentage share and load shape per ``k``, ``cluster`` and ``hour``."""
    shapes = load_shape(
        _explode_by_cluster_count(clustered, cluster_counts), ["k", "cluster"]
    )
    with_totals = shapes.withColumn(
        "total_profiles", F.sum("days").over(Window.partitionBy("k", "hour"))
    )
    percent = (scaled_ratio("days", "total_profiles", 10_000) / 100).alias("percent")
    return with_totals.select(
        "k",
        "cluster",
        "hour",
        "total_profiles",
        col("days").alias("profiles"),
        percent,
        "mean_load",
        "value",
    )


def cluster_centres(
    clustered: DataFrame, cluster_counts: Sequence[int] = CLUSTER_COUNTS
) -> DataFrame:
    """Return the number of ``profiles`` and their mean, as the array ``centre``, per ``k`` and ``cluster``."""
    centre = array(*map(avg, HOUR_COLUMNS)).alias("centre")
    return (
        _explode_by_cluster_count(clustered, cluster_counts)
        .groupBy("k", "cluster")
        .agg(count("*").alias("profiles"), centre)
    )


def assign_nearest_clusters(
    profiles: DataFrame,
    centres: DataFrame,
    cluster_counts: Sequence[int] = CLUSTER_COUNTS,
) -> DataFrame:
    """Return one row per profile and ``k``, with the ``cluster``, ``centre`` and ``distance`` of the nearest centre.

    Ties go to the lowest label. ``train_profiles`` is the number of profiles used to fit the centres.
    """

    def add_distance(candidate: Column) -> Column:
        squared_diffs = zip_with(
            array(*HOUR_COLUMNS),
            candidate.centre,
            lambda load, mean: F.pow(load - mean, 2),
        )
        distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x, sqrt)
        return struct(
            distance.alias("distance"),
            candidate.cluster.alias("cluster"),
            candidate.centre.alias("centre"),
        )

    candidates = collect_list(struct("cluster", "centre")).alias("options")
    centres_by_k = (
        centres.filter(col("k").isin(*cluster_counts))
        .groupBy("k")
        .agg(F.sum("profiles").alias("train_profiles"), candidates)
    )
    with_candidates = profiles.withColumn("k", explode(lit(list(cluster_counts)))).join(
        broadcast(centres_by_k), "k"
    )
    with_nearest = with_candidates.withColumn(
        "nearest", array_min(transform("options", add_distance))
    )
    nearest_columns = "nearest.cluster", "nearest.centre", "nearest.distance"
    return with_nearest.select(
        *profiles.columns, "k", "train_profiles", *nearest_columns
    )


def _explode_by_cluster_count(
    clustered: DataFrame, cluster_counts: Sequence[int]
) -> DataFrame:
    assignments = (
        struct(lit(k).alias("k"), col(label_column_name(k)).alias("cluster"))
        for k in cluster_counts
    )
    return clustered.select(*HOUR_COLUMNS, inline(array(*assignments)))
