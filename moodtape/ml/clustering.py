"""K-means clustering of accounts by behaviour, with k selected by silhouette score."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape.errors import UnusableInputError
from moodtape.ml import kmeans, silhouette
from moodtape.ml.kmeans import Centres, KMeansSettings
from moodtape.ml.partitioning import spread
from moodtape.ml.preprocessing import NumericScaling, fit_scalings
from moodtape.operators.archetypes import describe_groups
from moodtape.operators.features import PROFILE_FEATURES
from moodtape.operators.joins import join_lookup
from moodtape.settings import MODEL_TASK_ROWS
from moodtape.sources.outputs import OutputFolder
from moodtape.storage.workspace import checkpoint, materialize, create_small_dataframe

_CANDIDATE_SCHEMA = (
    "k int, n_accounts bigint, cluster_sizes array<bigint>, cost double, silhouette double, "
    "is_best boolean"
)


def fit_profile_scalings(profiles_df: DataFrame) -> list[NumericScaling]:
    """Fit standard scaling so the ten profile features contribute equally to distances."""
    return fit_scalings(profiles_df, dict.fromkeys(PROFILE_FEATURES, 0.0))


def with_vector(
    profiles_df: DataFrame, scalings: Sequence[NumericScaling]
) -> DataFrame:
    """Add a ``vector`` array column containing the profile's z-scores."""
    return profiles_df.withColumn(
        "vector", F.array(*(scaling.z_score() for scaling in scalings))
    )


class ClusteringCandidate(NamedTuple):
    """Metrics of the best fit for one value of k."""

    k: int
    cluster_sizes: list[int]
    cost: float
    silhouette: float


@dataclass(frozen=True)
class Sweep:
    """The best k-means fit for each candidate number of clusters."""

    scalings: list[NumericScaling]
    centres: dict[int, Centres]
    members: DataFrame
    moments: DataFrame
    tolerance: float

    @classmethod
    def fit(
        cls, profiles_df: DataFrame, settings: KMeansSettings = KMeansSettings()
    ) -> "Sweep":
        """Standardize materialized account profiles and cluster them for every k."""
        n_accounts = profiles_df.count()
        if n_accounts <= settings.min_k:
            raise UnusableInputError(
                f"Clustering needs at least {settings.min_k + 1} accounts; found {n_accounts}."
            )
        scalings = fit_profile_scalings(profiles_df)
        vectors_df = with_vector(profiles_df, scalings).select("account", "vector")
        rows_per_task = MODEL_TASK_ROWS.get(profiles_df.sparkSession)
        points_df = checkpoint(
            spread(vectors_df, ["account"], n_accounts, rows_per_task)
        )
        k_values = range(settings.min_k, min(settings.max_k, n_accounts - 1) + 1)
        centres = kmeans.fit_best_centres(points_df, k_values, settings)
        members_df = materialize(
            kmeans.assign(points_df, centres).withColumnRenamed("k", "grouping")
        )
        moments_df = materialize(silhouette.cluster_moments(members_df, len(scalings)))
        return cls(
            scalings, centres, members_df, moments_df, settings.silhouette_tolerance
        )

    def assignments(self) -> DataFrame:
        """Return the cluster, distance to its centroid and total fit cost per k and account."""
        costs_df = self.moments.groupBy("grouping").agg(F.sum("cost").alias("cost"))
        clusters_df = self.moments.drop("cost").join(costs_df, "grouping")
        distance = F.sqrt(F.expr(kmeans.squared_distance_to("mean")))
        joined_df = join_lookup(
            self.members, clusters_df, silhouette.CLUSTER_KEY, rows_per_key="size"
        )
        return joined_df.select(
            F.col("grouping").alias("k"),
            "account",
            "cluster",
            distance.alias("distance"),
            "cost",
        )

    def candidates(self) -> list[ClusteringCandidate]:
        """Return fits with at least two clusters, by descending silhouette and then ascending k."""
        scores_df = silhouette.estimated_silhouettes(
            self.members, self.moments, self.tolerance
        )
        scores_by_k = dict(
            scores_df.groupBy("grouping").avg("silhouette").dropna().collect()
        )
        clusters = self.moments.collect()
        candidates = (
            ClusteringCandidate(
                k,
                cluster_sizes=sorted(
                    (c.size for c in clusters if c.grouping == k), reverse=True
                ),
                cost=sum(c.cost for c in clusters if c.grouping == k),
                silhouette=mean_score,
            )
            for k, mean_score in scores_by_k.items()
        )
        return sorted(
            candidates, key=lambda candidate: (-candidate.silhouette, candidate.k)
        )

    def candidate_table(self) -> DataFrame:
        """Return ``candidates`` as a DataFrame with an ``is_best`` flag."""
        rows = (
            {
                **fit._asdict(),
                "n_accounts": sum(fit.cluster_sizes),
                "is_best": rank == 0,
            }
            for rank, fit in enumerate(self.candidates())
        )
        return create_small_dataframe(
            self.members.sparkSession, rows, _CANDIDATE_SCHEMA
        )


@dataclass(frozen=True)
class Clustering:
    """The selected k-means model, which assigns account profiles to named clusters."""

    scalings: list[NumericScaling]
    centres: Centres
    archetypes: list[str]
    best_k: int
    silhouette_scores: dict[str, float]
    silhouette_tolerance: float
    # True if any cluster was large enough that scores were approximated within the tolerance.
    silhouettes_estimated: bool

    @classmethod
    def fit(
        cls, profiles_df: DataFrame, settings: KMeansSettings = KMeansSettings()
    ) -> "Clustering":
        """Sweep over k, select the fit with the best silhouette score, and name its clusters."""
        sweep = Sweep.fit(profiles_df, settings)
        candidates = sweep.candidates()
        best_k = candidates[0].k if candidates else settings.min_k
        centres = sweep.centres[best_k]
        summary_df = describe_groups(
            _assign_clusters(profiles_df, sweep.scalings, centres), "cluster"
        )
        archetype_rows = sorted(summary_df.select("cluster", "archetype").collect())
        scores = {str(fit.k): fit.silhouette for fit in sorted(candidates)}
        max_cluster_size = max((fit.cluster_sizes[0] for fit in candidates), default=0)
        is_approx = max_cluster_size > silhouette.exact_cluster_size(sweep.tolerance)
        archetypes = [name for _, name in archetype_rows]
        return cls(
            sweep.scalings,
            centres,
            archetypes,
            best_k,
            scores,
            sweep.tolerance,
            is_approx,
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "Clustering":
        """Load a clustering model written by ``save``."""
        folder = OutputFolder(spark, location)
        folder.require(["clustering.json"], written_by="the model job")
        model_data = folder.read_json("clustering.json")
        scalings = [NumericScaling(**entry) for entry in model_data["scalings"]]
        return cls(**{**model_data, "scalings": scalings})

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the feature scalings, centres, archetypes, best k and scores as JSON."""
        with OutputFolder(spark, location).rewriting() as folder:
            folder.write_json("clustering.json", asdict(self))

    def assign(self, profiles_df: DataFrame) -> DataFrame:
        """Add each profile's nearest ``cluster``, its ``distance`` and its ``archetype``."""
        archetype = F.get(F.lit(self.archetypes), "cluster")
        return _assign_clusters(profiles_df, self.scalings, self.centres).withColumn(
            "archetype", archetype
        )


def _assign_clusters(
    profiles_df: DataFrame, scalings: Sequence[NumericScaling], centres: Centres
) -> DataFrame:
    assigned_df = with_vector(profiles_df, scalings).withColumn(
        "nearest", kmeans.nearest_centre(centres)
    )
    distance = F.sqrt("nearest.squared_distance").alias("distance")
    return assigned_df.select(*profiles_df.columns, "nearest.cluster", distance)
