"""MLlib classifiers that predict the next day's PnL bucket."""

import random
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import cached_property, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape.errors import UnusableInputError
from moodtape.ml.partitioning import spread
from moodtape.ml.preprocessing import Preprocessor
from moodtape.ml.voting import Grove, count_votes
from moodtape.operators.features import DAY_KEY, get_latest_records
from moodtape.operators.labels import (
    BUCKETS,
    CATEGORICAL_INPUTS,
    LABEL,
    NUMERIC_INPUTS,
    TARGET,
    prepare_model_inputs,
    compute_class_weights,
)
from moodtape.session import run_concurrently
from moodtape.sources.outputs import OutputFolder
from moodtape.storage.workspace import (
    checkpoint,
    materialize,
    new_scratch_path,
    scratch_scope,
)

PREDICTION = "predicted_bucket"
PROBABILITIES = [f"prob_{bucket.lower()}" for bucket in BUCKETS]
TEST_PREDICTION_COLUMNS = [*DAY_KEY, LABEL, TARGET, PREDICTION, *PROBABILITIES]
FORECAST_INPUTS = [*DAY_KEY, "realized_pnl", "trades_count"]
FORECAST_SCHEMA = """
    account string, trade_date date, realized_pnl double, trades_count bigint,
    predicted_next_day_bucket string, prob_loss double, prob_neutral double, prob_profit double
"""

_MODEL_FILE = "classifier.json"
_CATEGORY_TABLE = "categories"
_SUBFOREST_TASKS_PER_CORE = 4
_FEWEST_GROVES_AT_ONCE = 2
_MOST_GROVES_AT_ONCE = 8
_NODE_COLUMNS = (
    "treeID AS tree",
    "nodeData.id",
    "nodeData.leftChild AS left",
    "nodeData.rightChild AS right",
    "nodeData.split.featureIndex AS feature",
    "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
    "nodeData.impurityStats AS weights",
)

# Task count of each subforest currently being trained, across all forests.
_active_training_tasks: list[int] = []
_training_condition = threading.Condition()


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters."""

    trees: int = 350
    max_depth: int = 10
    min_leaf_rows: int = 2
    seed: int = 42
    grove_trees: int = 50
    # Training rows per partition. MLlib samples per partition, so this also affects the model.
    partition_rows: int = 100_000


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for each bucket's gradient-boosted tree ensemble."""

    trees: int = 20
    max_depth: int = 3
    min_leaf_rows: int = 10
    step_size: float = 0.1
    seed: int = 42
    partition_rows: int = 100_000


class TrainingSet(NamedTuple):
    """Training data prepared for MLlib, with its fitted preprocessor and observed buckets."""

    preprocessor: Preprocessor
    buckets: list[str]
    rows: DataFrame
    n_rows: int

    @classmethod
    def prepare(
        cls,
        train_df: DataFrame,
        numeric: Sequence[str] = NUMERIC_INPUTS,
        categorical: Sequence[str] = CATEGORICAL_INPUTS,
    ) -> "TrainingSet":
        """Fit the preprocessor and class weights on the labelled training rows only."""
        preprocessor, weights = run_concurrently(
            train_df.sparkSession,
            [
                partial(Preprocessor.fit, train_df, numeric, categorical),
                compute_class_weights(train_df).collect,
            ],
        )
        if not weights:
            raise UnusableInputError("There are no training rows.")
        bucket = F.col(LABEL)
        weight = F.coalesce(
            *(F.when(bucket == row[LABEL], row.weight) for row in weights)
        )
        label = (F.array_position(F.lit(list(BUCKETS)), bucket) - 1).cast("double")
        # Declare all classes so that a bucket missing from the training data gets probability 0.
        metadata = {"ml_attr": {"type": "nominal", "vals": list(BUCKETS)}}
        prepared_df = preprocessor.with_features(train_df).select(
            *DAY_KEY,
            "features",
            label.alias("label", metadata=metadata),
            weight.alias("weight"),
        )
        buckets = sorted(row[LABEL] for row in weights)
        return cls(
            preprocessor, buckets, prepared_df, sum(row.n_rows for row in weights)
        )

    def partitioned(self, partition_rows: int) -> DataFrame:
        """Repartition and checkpoint; layout depends only on the data and ``partition_rows``."""
        return checkpoint(
            spread(self.rows, DAY_KEY, self.n_rows, partition_rows).drop(*DAY_KEY)
        )


@dataclass(frozen=True)
class Classifier(ABC):
    """An ensemble of MLlib models, with its preprocessor and the buckets seen in training."""

    preprocessor: Preprocessor
    buckets: list[str]
    models: list[Model]

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols``, the predicted bucket and class probabilities per account-day.

        The prediction is the most probable bucket, with ties going to the lower PnL bucket. All
        models are applied map-side, so nothing is shuffled or materialized.
        """
        numeric_cols = [scaling.feature for scaling in self.preprocessor.numbers]
        scored_df = self._scores(prepare_model_inputs(df, numeric_cols), keep_cols)
        scores = [F.col("scores")[index] for index in range(len(BUCKETS))]
        probabilities = {
            name: score / sum(scores) for name, score in zip(PROBABILITIES, scores)
        }
        argmax = F.array_position(F.array(*PROBABILITIES), F.greatest(*PROBABILITIES))
        prediction = F.element_at(F.lit(list(BUCKETS)), argmax.cast("int")).alias(
            PREDICTION
        )
        return scored_df.withColumns(probabilities).select(
            *keep_cols, prediction, *PROBABILITIES
        )

    def predict_test_days(self, test_df: DataFrame) -> DataFrame:
        """Return predictions for labelled days, with the actual bucket and next-day PnL."""
        return self.score(test_df, [*DAY_KEY, LABEL, TARGET])

    def forecast(self, daily_df: DataFrame) -> DataFrame:
        """Predict each account's next-day bucket from its latest record in ``daily_df``."""
        return to_forecast(self.score(get_latest_records(daily_df), FORECAST_INPUTS))

    @abstractmethod
    def _scores(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and a ``scores`` array with one score for each of ``BUCKETS``."""


@dataclass(frozen=True)
class TreeEnsemble(Classifier):
    """The full or truncated trees of ``models``, stored as arrays for fast inference."""

    groves: list[Grove] = field(compare=False, repr=False)

    def _scores(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        votes = self._votes("features.indices", "features.values")
        return self.preprocessor.with_feature_parts(df).select(
            *keep_cols, votes.alias("scores")
        )

    @cached_property
    def _votes(self) -> Callable[[str, str], Column]:
        """The voting UDF, cached to avoid resending the trees for every streaming micro-batch."""
        subforests = self.groves

        def compute_votes(indices: pa.Array, values: pa.Array) -> pa.Array:
            return count_votes(subforests, indices, values)

        return F.arrow_udf(compute_votes, "array<double>")


@dataclass(frozen=True)
class Forest(TreeEnsemble):
    """A random forest over the three buckets, split into subforests whose votes are summed.

    Trees are independent, so subforests can be trained concurrently. This takes half as long as a
    single MLlib fit of all trees: per-task histograms are smaller, and executors can work on one
    subforest while another's splits are being aggregated.
    """

    settings: ForestSettings

    @classmethod
    def fit(
        cls, train_set: TrainingSet, settings: ForestSettings = ForestSettings()
    ) -> "Forest":
        """Train each subforest on the full training set, with seeds derived from the forest's."""
        rng = random.Random(settings.seed)
        estimators = [
            RandomForestClassifier(
                numTrees=min(settings.grove_trees, settings.trees - tree_offset),
                maxDepth=settings.max_depth,
                minInstancesPerNode=settings.min_leaf_rows,
                seed=rng.getrandbits(31),
                featureSubsetStrategy="sqrt",
                weightCol="weight",
                # Cache node IDs to avoid traversing every tree from the root on each iteration.
                cacheNodeIds=True,
                # Disable checkpointing, which by default writes that cache every ten iterations.
                checkpointInterval=-1,
            )
            for tree_offset in range(0, settings.trees, settings.grove_trees)
        ]
        train_df = train_set.partitioned(settings.partition_rows)
        spark = train_df.sparkSession
        n_tasks = train_df.rdd.getNumPartitions()

        def fit_subforest(
            estimator: RandomForestClassifier,
        ) -> RandomForestClassificationModel:
            with _reserve_training_slots(spark, n_tasks):
                return estimator.fit(train_df)

        fit_jobs = [partial(fit_subforest, estimator) for estimator in estimators]
        models = run_concurrently(spark, fit_jobs, _MOST_GROVES_AT_ONCE)
        subforests = run_concurrently(
            spark, [partial(_extract_subforest, spark, model) for model in models]
        )
        return cls(
            train_set.preprocessor, train_set.buckets, models, subforests, settings
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "Forest":
        """Load a forest written by ``save``."""
        folder = OutputFolder(spark, location)
        folder.require([_MODEL_FILE, _CATEGORY_TABLE], written_by="the model job")
        metadata = folder.read_json(_MODEL_FILE)
        paths = [folder.path(name) for name in metadata["groves"]]
        load_jobs = [
            partial(RandomForestClassificationModel.read().session(spark).load, path)
            for path in paths
        ]
        # Materialize a copy so the loaded forest keeps working if the saved one is overwritten.
        categories_df = materialize(folder.read_table(_CATEGORY_TABLE))
        preprocessor = Preprocessor.from_document(
            metadata["preprocessor"], categories_df
        )
        settings = ForestSettings(**metadata["settings"])
        read_jobs = [
            partial(_read_subforest, spark, path, settings.max_depth) for path in paths
        ]
        models = run_concurrently(spark, load_jobs)
        subforests = run_concurrently(spark, read_jobs)
        return cls(preprocessor, metadata["buckets"], models, subforests, settings)

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the subforests in MLlib format, along with the settings and preprocessor."""
        names = [f"groves/{index}" for index in range(len(self.models))]
        with OutputFolder(spark, location).rewriting() as folder:
            save_jobs = [
                partial(
                    model.write().session(spark).overwrite().save, folder.target(name)
                )
                for name, model in zip(names, self.models)
            ]
            save_jobs.append(
                partial(folder.write_table, _CATEGORY_TABLE, self.preprocessor.slots)
            )
            run_concurrently(spark, save_jobs)
            metadata = {
                "groves": names,
                "settings": asdict(self.settings),
                "buckets": self.buckets,
                "preprocessor": self.preprocessor.document(),
            }
            folder.write_json(_MODEL_FILE, metadata)

    def cut_to(self, depth: int) -> TreeEnsemble:
        """Truncate the trees to ``depth``, matching a smaller ``max_depth`` without retraining.

        Trees are built level by level, so their upper levels do not depend on the maximum depth.
        """
        subforests = [subforest.cut_to(depth) for subforest in self.groves]
        return TreeEnsemble(self.preprocessor, self.buckets, self.models, subforests)


@dataclass(frozen=True)
class BoostedTrees(Classifier):
    """Gradient-boosted trees, trained one-vs-rest because MLlib's GBT is binary only."""

    @classmethod
    def fit(
        cls, train_set: TrainingSet, settings: BoostingSettings = BoostingSettings()
    ) -> "BoostedTrees":
        """Train one binary model per bucket concurrently."""
        train_df = train_set.partitioned(settings.partition_rows)

        def fit_one_vs_rest(bucket: str) -> GBTClassificationModel:
            is_bucket = (F.col("label") == BUCKETS.index(bucket)).cast("double")
            return GBTClassifier(
                maxIter=settings.trees,
                maxDepth=settings.max_depth,
                minInstancesPerNode=settings.min_leaf_rows,
                stepSize=settings.step_size,
                seed=settings.seed,
                labelCol="is_bucket",
                weightCol="weight",
            ).fit(train_df.withColumn("is_bucket", is_bucket))

        fit_jobs = [partial(fit_one_vs_rest, bucket) for bucket in train_set.buckets]
        models = run_concurrently(train_df.sparkSession, fit_jobs)
        return cls(train_set.preprocessor, train_set.buckets, models)

    def _scores(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        scored_df = self.preprocessor.with_features(df).select(*keep_cols, "features")
        probs = {}
        for bucket, model in zip(self.buckets, self.models):
            disabled_cols = {model.rawPredictionCol: "", model.predictionCol: ""}
            scored_df = model.transform(
                scored_df, {**disabled_cols, model.probabilityCol: f"_chance_{bucket}"}
            )
            probs[bucket] = vector_to_array(f"_chance_{bucket}")[1]
        scores = F.array(*(probs.get(bucket, F.lit(0.0)) for bucket in BUCKETS))
        return scored_df.select(*keep_cols, scores.alias("scores"))


def to_forecast(scored_df: DataFrame) -> DataFrame:
    """Project scored account-days onto the forecast schema."""
    bucket = F.col(PREDICTION).alias("predicted_next_day_bucket")
    return scored_df.select(*FORECAST_INPUTS, bucket, *PROBABILITIES)


def get_train_test_sets(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets of a ``labels.time_split``; raise if the test set is empty."""
    train_df = split_df.filter("is_train")
    test_df = split_df.filter("NOT is_train")
    if test_df.isEmpty():
        raise UnusableInputError(
            "There are no rows to test on: the labelled days must span at least two dates."
        )
    return train_df, test_df


@contextmanager
def _reserve_training_slots(spark: SparkSession, n_tasks: int) -> Iterator[None]:
    """Block while other fits saturate the cores, since each caches its own copy of the data."""
    task_limit = _SUBFOREST_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    with _training_condition:
        while (
            len(_active_training_tasks) >= _FEWEST_GROVES_AT_ONCE
            and sum(_active_training_tasks) >= task_limit
        ):
            _training_condition.wait()
        _active_training_tasks.append(n_tasks)
    try:
        yield
    finally:
        with _training_condition:
            _active_training_tasks.remove(n_tasks)
            _training_condition.notify_all()


def _extract_subforest(
    spark: SparkSession, model: RandomForestClassificationModel
) -> Grove:
    """Save the model and read its trees back, the only way to get leaf class weights in Python."""
    with scratch_scope(spark):
        path = new_scratch_path(spark)
        model.write().session(spark).save(path)
        return _read_subforest(spark, path, model.getMaxDepth())


def _read_subforest(spark: SparkSession, path: str, depth: int) -> Grove:
    return Grove.of(
        spark.read.parquet(f"{path}/data").selectExpr(*_NODE_COLUMNS).toArrow(), depth
    )
