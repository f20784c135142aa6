"""Cluster sponsors by their distribution of trial phases, e.g. early-stage versus late-stage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialhouse.operators.joins import adaptive_skew_join
from trialhouse.schema import STUDIES
from trialhouse.sources.scratch import materialize
from trialhouse.sources.tables import Source, open_tables

_SPONSOR = "lead_sponsor_agency"


def cluster_sponsor_portfolios(
    spark: SparkSession,
    source: Source,
    *,
    clusters: int = 5,
    min_studies: int = 5,
    seed: int = 7,
) -> DataFrame:
    """Cluster sponsors with k-means, using their share of studies in each phase as features.

    Returns:
        One row per sponsor that has at least ``min_studies`` studies with a non-null phase: the
        count of those ``studies``, its ``cluster`` and its ``distance`` to the cluster centroid.
    """
    phase_counts_df = (
        open_tables(spark, source)
        .curated(STUDIES, _SPONSOR, "phase")
        .dropna()
        .groupBy(_SPONSOR, "phase")
        .count()
    )
    totals_df = phase_counts_df.groupBy(_SPONSOR).agg(F.sum("count").alias("studies"))
    shares_df = materialize(
        phase_counts_df.join(
            totals_df.filter(F.col("studies") >= min_studies), _SPONSOR
        ).select(
            _SPONSOR,
            "studies",
            "phase",
            (F.col("count") / F.col("studies")).alias("share"),
        )
    )
    clustered_df = materialize(
        shares_df.join(_assign_clusters(shares_df, clusters, seed), _SPONSOR)
    )
    return _centroid_distances(clustered_df)


def _assign_clusters(shares_df: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Assign a ``cluster`` to each sponsor, using one feature dimension per distinct phase."""
    phases_df = shares_df.select("phase").distinct()
    if not (num_features := phases_df.count()):
        return shares_df.select(_SPONSOR, F.lit(0).cast("long").alias("cluster"))
    # An unpartitioned window is safe here: all phases must fit in a single centroid vector anyway.
    phases_df = phases_df.withColumn(
        "dimension", F.row_number().over(Window.orderBy("phase")) - 1
    )
    entries = F.sort_array(F.collect_list(F.struct("dimension", "share")))
    feature_vector = _sparse_vector(
        num_features, entries["dimension"], entries["share"]
    )
    features_df = materialize(
        adaptive_skew_join(shares_df, phases_df, ["phase"])
        .groupBy(_SPONSOR)
        .agg(feature_vector.alias("features"))
    )
    # The block solver fails if there are fewer distinct feature vectors than clusters.
    model = KMeans(k=clusters, seed=seed, maxIter=100, tol=1e-3, solver="row").fit(
        features_df
    )
    cluster = F.col("prediction").cast("long").alias("cluster")
    return model.transform(features_df).select(_SPONSOR, cluster)


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector via JSON to avoid a Python UDF, as Spark has no built-in for this."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*[field.alias(name) for name, field in fields.items()]).alias(
        "vector"
    )
    schema = StructType().add("vector", VectorUDT())
    return F.from_json(F.to_json(F.struct(vector)), schema)["vector"]


def _centroid_distances(clustered_df: DataFrame) -> DataFrame:
    """Compute each sponsor's distance to its cluster centroid, from one row per sponsor and phase.

    The identity |p - m|^2 = |m|^2 + sum(p * (p - 2m)) covers phases where a sponsor has no studies.
    """
    cluster_sizes_df = clustered_df.groupBy("cluster").agg(
        F.count_distinct(_SPONSOR).alias("sponsors")
    )
    centroids_df = (
        clustered_df.groupBy("cluster", "phase")
        .agg(F.sum("share").alias("total"))
        .join(cluster_sizes_df, "cluster")
        .select("cluster", "phase", (F.col("total") / F.col("sponsors")).alias("mean"))
    )
    squared_norms_df = centroids_df.groupBy("cluster").agg(
        F.sum(F.pow("mean", 2)).alias("norm")
    )
    share, mean = F.col("share"), F.col("mean")
    squared_distance = F.max("norm") + F.sum(share * (share - 2 * mean))
    return (
        adaptive_skew_join(
            clustered_df,
            centroids_df.join(squared_norms_df, "cluster"),
            ["cluster", "phase"],
        )
        .groupBy(_SPONSOR, "studies", "cluster")
        .agg(F.sqrt(F.greatest(squared_distance, F.lit(0.0))).alias("distance"))
    )
