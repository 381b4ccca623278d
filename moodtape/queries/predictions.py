"""Queries for next-day profitability predictions and model evaluation."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.ml import evaluation, experiments
from moodtape.ml.classifier import Forest, TrainingSet, get_train_test_sets
from moodtape.ml.evaluation import Confusion
from moodtape.operators import labels, views
from moodtape.plans import end_to_end, model_reports, modelling, scoring
from moodtape.queries import datasets
from moodtape.storage.workspace import materialize, new_output_folder


def model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full model job and return its summary metrics."""
    output_dir = new_output_folder(spark, "model-job")
    return modelling.run_model_job(
        spark, datasets.path(data_dir, "handoff"), output_dir
    )


def study_to_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each account's segments, archetype and next-day forecast from fills and sentiment."""
    input_paths = datasets.table_paths(data_dir, "fills", "sentiment")
    return end_to_end.run_end_to_end(
        spark, *input_paths, new_output_folder(spark, "end-to-end")
    )


def predict_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest on earlier days, save it, and predict the later held-out days."""
    output_dir = new_output_folder(spark, "classifier")
    return modelling.run_classifier(
        spark, datasets.path(data_dir, "handoff"), output_dir
    )


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next-day bucket from each account's latest labelled day, ranked newest first."""
    split_df = datasets.load_train_test_split(spark, data_dir)
    return views.rank_by_recency(
        materialize(fit_forest_on_split(split_df).forecast(split_df))
    )


def forecast_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the model, then forecast each account's next day from its latest day."""
    output_dir = new_output_folder(spark, "forecast")
    model_path = train_and_save_forest(spark, data_dir, output_dir)
    return scoring.run_forecast(
        spark, model_path, datasets.path(data_dir, "handoff"), output_dir
    )


def forest_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's precision, recall and F1 on the test set."""
    confusion = Confusion.of(write_and_read_test_predictions(spark, data_dir))
    return evaluation.report_to_df(spark, confusion.report())


def forest_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's confusion matrix over the buckets seen in training."""
    train_df, test_df = get_train_test_sets(
        datasets.load_train_test_split(spark, data_dir)
    )
    forest = fit_forest_on_split(train_df)
    matrix = Confusion.of(forest.predict_test_days(test_df)).matrix(forest.buckets)
    return evaluation.confusion_matrix_to_df(spark, forest.buckets, matrix)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's feature importances on the test set."""
    return experiments.feature_importance(
        datasets.load_train_test_split(spark, data_dir)
    )


def baseline_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classification report for the persistence baseline (tomorrow equals today)."""
    confusion = _baseline_confusion(datasets.load_train_test_split(spark, data_dir))
    return evaluation.report_to_df(spark, confusion.report(with_balanced_accuracy=True))


def baseline_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persistence baseline's confusion matrix over the buckets seen in training."""
    split_df = datasets.load_train_test_split(spark, data_dir)
    train_label_rows = (
        split_df.filter("is_train").select(labels.LABEL).distinct().collect()
    )
    buckets = sorted(bucket for (bucket,) in train_label_rows)
    return evaluation.confusion_matrix_to_df(
        spark, buckets, _baseline_confusion(split_df).matrix(buckets)
    )


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth and leaf size on a validation period within the training set."""
    return experiments.tune_forest(
        datasets.load_train_test_split(spark, data_dir).filter("is_train")
    )


def predict_with_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from boosted trees, for comparison with the random forest."""
    return experiments.predict_with_boosting(
        datasets.load_train_test_split(spark, data_dir)
    )


def predict_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from a random forest with added lag and rolling features."""
    return experiments.predict_with_history(datasets.daily_features(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly accuracy, training the forest only on data known before each quarter."""
    return experiments.walk_forward_backtest(datasets.daily_features(spark, data_dir))


def fit_forest_on_split(split_df: DataFrame) -> Forest:
    """Fit the model job's random forest on the training rows of a train/test split."""
    return Forest.fit(TrainingSet.prepare(split_df.filter("is_train")))


def train_and_save_forest(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Train the forest on the handoff table, save it under ``output_dir`` and return its path."""
    model_path = f"{output_dir}/{model_reports.CLASSIFIER_MODEL}"
    fit_forest_on_split(datasets.load_train_test_split(spark, data_dir)).save(
        spark, model_path
    )
    return model_path


def write_and_read_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the test predictions report and read it back, without saving the model."""
    handoff_path = datasets.path(data_dir, "handoff")
    output_dir = new_output_folder(spark, "predictions")
    return modelling.run_classifier(spark, handoff_path, output_dir, save_model=False)


def _baseline_confusion(split_df: DataFrame) -> Confusion:
    return Confusion.of(
        evaluation.predict_persistence_baseline(split_df.filter("NOT is_train"))
    )
