"""Queries that build model inputs from the handoff table: features, labels, split and scaling."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.ml.clustering import fit_profile_scalings
from moodtape.ml.preprocessing import Preprocessor
from moodtape.operators import features, labels
from moodtape.operators.cleaning import clean_fills
from moodtape.plans import training_set
from moodtape.queries import datasets
from moodtape.storage.workspace import materialize, new_output_folder


def clean_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the handoff table's numbers and dates, fill missing labels and drop rows with no key."""
    return clean_fills(datasets.load_handoff(spark, data_dir))


def clean_bare_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the handoff cleaning to raw fills, which lack date, win, leverage and label columns."""
    return clean_fills(datasets.fills(spark, data_dir))


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of behaviour features per account and day, with next-day targets."""
    return datasets.daily_features(spark, data_dir)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lag and rolling window features for each account-day."""
    return features.build_rolling_features(datasets.load_account_days(spark, data_dir))


def latest_account_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest trading day and latest labelled day."""
    return features.get_latest_account_days(datasets.load_account_days(spark, data_dir))


def profitability_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every account-day, labelled by the profit of its next active day."""
    output = new_output_folder(spark, "buckets")
    return training_set.run_bucket_export(
        spark, datasets.path(data_dir, "handoff"), output
    )


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled account-days, with complete and bounded model inputs."""
    return datasets.labelled_days(spark, data_dir)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled account-days chronologically into about 80% train and 20% test."""
    keys = datasets.load_days_for_profiling(spark, data_dir).select(*features.DAY_KEY)
    return labels.time_split(materialize(keys))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test set sizes and the split date."""
    return labels.summarize_split(time_split(spark, data_dir))


def fills_to_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled account-days with a train/test split from raw fills and sentiment."""
    input_paths = datasets.table_paths(data_dir, "fills", "sentiment")
    return training_set.run_training_set(
        spark, *input_paths, new_output_folder(spark, "training-set")
    )


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputation values, means, scales and categories fitted on the training set."""
    return _fit_preprocessor(
        datasets.load_train_test_split(spark, data_dir)
    ).statistics()


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, standardize and one-hot encode all labelled days using training set statistics."""
    split_df = datasets.load_train_test_split(spark, data_dir)
    preprocessor = _fit_preprocessor(split_df)
    encoded = preprocessor.with_indicators(split_df)
    return encoded.select(
        *features.DAY_KEY, "is_train", *preprocessor.z_scores(), "indicators"
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class weights that balance the profit buckets in the training set."""
    return labels.compute_class_weights(
        datasets.load_train_test_split(spark, data_dir).filter("is_train")
    )


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's profile of ten behavioural features."""
    return features.build_account_profiles(
        datasets.load_days_for_profiling(spark, data_dir)
    )


def scaled_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize account profiles to z-scores so that all ten features have equal weight."""
    profiles = materialize(account_profiles(spark, data_dir))
    z_scores = (scaling.z_score() for scaling in fit_profile_scalings(profiles))
    return profiles.select("account", *z_scores)


def _fit_preprocessor(split_df: DataFrame) -> Preprocessor:
    return Preprocessor.fit(
        split_df.filter("is_train"), labels.NUMERIC_INPUTS, labels.CATEGORICAL_INPUTS
    )
