"""Silhouette scores for rule-based segments and quarterly archetype transitions."""

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtape.ml import silhouette
from moodtape.ml.clustering import Clustering, fit_profile_scalings, with_vector
from moodtape.ml.kmeans import KMeansSettings
from moodtape.operators.archetypes import build_segmented_profiles
from moodtape.operators.features import PROFILE_FEATURES, profile_aggregates
from moodtape.session import run_concurrently
from moodtape.storage.workspace import materialize

ALL_SEGMENTS = -1


def segment_silhouettes(labelled_df: DataFrame) -> DataFrame:
    """Compute each account's exact silhouette score for its rule-based segment.

    This is quadratic in the number of accounts; for millions, use ``approx_segment_silhouette``.
    """
    scores_df = silhouette.exact_silhouettes(_build_segment_vectors(labelled_df))
    return scores_df.drop("grouping").withColumnRenamed("cluster", "segment")


def approx_segment_silhouette(
    labelled_df: DataFrame, tolerance: float = 0.02
) -> DataFrame:
    """Estimate the mean silhouette per segment and overall (``ALL_SEGMENTS``) in linear time."""
    members_df = _build_segment_vectors(labelled_df)
    moments_df = materialize(
        silhouette.cluster_moments(members_df, len(PROFILE_FEATURES))
    )
    summary_df = (
        silhouette.estimated_silhouettes(members_df, moments_df, tolerance)
        .rollup("cluster")
        .agg(
            F.count("*").alias("n_accounts"),
            F.avg("silhouette").alias("mean_silhouette"),
        )
    )
    return summary_df.withColumnRenamed("cluster", "segment").fillna(
        ALL_SEGMENTS, ["segment"]
    )


def archetype_changes(
    labelled_df: DataFrame, settings: KMeansSettings = KMeansSettings()
) -> DataFrame:
    """Cluster each quarter independently and track each account's archetype across quarters.

    Returns one row per account and quarter with labelled days. Cluster IDs are not comparable
    across fits, so ``movement`` (new, stayed or moved) compares archetype names. In a quarter with
    too few accounts it is unclustered, with null cluster and archetype, and the account's next
    quarter is compared with its last clustered one.
    """
    quarter = F.trunc("trade_date", "quarter").alias("quarter_start")
    profiles_df = materialize(
        labelled_df.groupBy("account", quarter).agg(*profile_aggregates())
    )
    quarters_df = (
        profiles_df.groupBy("quarter_start")
        .count()
        .filter(F.col("count") > settings.min_k)
    )

    def cluster_quarter(quarter_start: dt.date) -> DataFrame:
        accounts_df = profiles_df.filter(F.col("quarter_start") == quarter_start)
        assigned_df = Clustering.fit(accounts_df, settings).assign(accounts_df)
        return assigned_df.select("account", "quarter_start", "cluster", "archetype")

    quarters = [row.quarter_start for row in quarters_df.collect()]
    clustered_dfs = run_concurrently(
        labelled_df.sparkSession, [partial(cluster_quarter, q) for q in quarters]
    )
    unclustered_df = profiles_df.filter(
        ~F.col("quarter_start").isin(quarters)
    ).selectExpr(
        "account", "quarter_start", "int(NULL) AS cluster", "string(NULL) AS archetype"
    )
    archetype = F.col("archetype")
    account_window = Window.partitionBy("account").orderBy("quarter_start")
    assignment = F.when(archetype.isNotNull(), F.struct("quarter_start", "archetype"))
    previous = F.max(assignment).over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    movement = (
        F.when(archetype.isNull(), "unclustered")
        .when(previous.isNull(), "new")
        .when(previous["archetype"] == archetype, "stayed")
        .otherwise("moved")
    )
    return reduce(DataFrame.unionByName, clustered_dfs, unclustered_df).withColumns(
        {
            "previous_quarter_start": previous["quarter_start"],
            "previous_archetype": previous["archetype"],
            "movement": movement,
        }
    )


def _build_segment_vectors(labelled_df: DataFrame) -> DataFrame:
    profiles_df = materialize(build_segmented_profiles(labelled_df))
    return with_vector(profiles_df, fit_profile_scalings(profiles_df)).select(
        F.lit(0).alias("grouping"),
        "account",
        F.col("segment").alias("cluster"),
        "vector",
    )
