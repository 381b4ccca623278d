"""Imputation, standardization and one-hot encoding, with parameters fitted on training rows.

MLlib's ``Imputer`` does not interpolate its median and fails on an empty column, and its
``StandardScaler`` divides by the sample standard deviation. Fitting with plain aggregates avoids
these problems. Categorical values are dirty strings of unbounded cardinality, so they are kept in
a lookup table, joined to the rows, and encoded as a sparse vector unless cardinality is low.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodtape.operators.joins import join_lookup, estimate_size_bytes
from moodtape.operators.quantiles import Quantile, collect_quantiles
from moodtape.operators.ranking import add_global_row_number
from moodtape.session import run_concurrently
from moodtape.storage.workspace import materialize, create_small_dataframe

_STATISTICS_SCHEMA = (
    "feature string, n_missing bigint, fill_number double, center double, spread double, "
    "fill_text string"
)
# Type tag of a sparse vector in MLlib's serialized format.
_SPARSE_VECTOR_TYPE = 0
# Up to this many indicators, a dense vector is similar in size and much cheaper to build and read.
_MOST_DENSE_INDICATORS = 32


@dataclass(frozen=True)
class NumericScaling:
    """Imputation and standardization parameters for one numeric feature."""

    feature: str
    n_missing: int
    fill_number: float
    center: float
    spread: float

    def z_score(self) -> Column:
        """Return the feature's z-score, ``(value - center) / spread``, after imputing nulls."""
        imputed = _fill_null_sql(self.feature, self.fill_number)
        return F.expr(
            f"({imputed} - {self.center}D) / {self.spread}D AS `z_{self.feature}`"
        )


@dataclass(frozen=True)
class CategoryEncoding:
    """Imputation value and cardinality of one categorical feature."""

    feature: str
    n_missing: int = 0
    fill_text: str | None = None
    n_categories: int = 0


@dataclass(frozen=True)
class Preprocessor:
    """Fitted preprocessing parameters for all of a model's features."""

    numbers: list[NumericScaling]
    categories: list[CategoryEncoding]
    # Materialized lookup from (feature, value) to one-hot index (``slot``), and its size in bytes.
    slots: DataFrame = field(compare=False)
    slot_bytes: int

    @classmethod
    def fit(
        cls, train_df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
    ) -> "Preprocessor":
        """Fit on a materialized DataFrame. Nulls are imputed with the exact median or the mode."""

        def fit_numeric() -> list[NumericScaling]:
            medians = collect_quantiles(
                train_df, {name: Quantile(name) for name in numeric}
            )
            return fit_scalings(
                train_df, {name: medians[name] or 0.0 for name in numeric}
            )

        fit_tasks = [fit_numeric, lambda: fit_encodings(train_df, categorical)]
        scalings, (encodings, slots) = run_concurrently(
            train_df.sparkSession, fit_tasks
        )
        return cls(scalings, encodings, slots, estimate_size_bytes(slots))

    @classmethod
    def from_document(cls, document: Mapping, slots: DataFrame) -> "Preprocessor":
        """Restore a preprocessor from its ``document`` and the ``slots`` table saved with it."""
        return cls(
            [NumericScaling(**entry) for entry in document["numbers"]],
            [CategoryEncoding(**entry) for entry in document["categories"]],
            slots,
            document["slot_bytes"],
        )

    def document(self) -> dict:
        """Return every field except ``slots`` as a JSON-serializable dict."""
        return {
            "numbers": list(map(asdict, self.numbers)),
            "categories": list(map(asdict, self.categories)),
            "slot_bytes": self.slot_bytes,
        }

    @property
    def n_indicators(self) -> int:
        """The total number of categories across all categorical features."""
        return sum(encoding.n_categories for encoding in self.categories)

    def z_scores(self) -> list[Column]:
        """Return one standardized ``z_`` column per numeric feature."""
        return [scaling.z_score() for scaling in self.numbers]

    def with_indicators(self, df: DataFrame) -> DataFrame:
        """Add the one-hot ``indicators`` array. Values unseen during fitting set no indicator."""
        zeros = F.array_repeat(F.lit(0), self.n_indicators)
        indicators = F.transform(
            zeros, lambda _, i: F.array_contains("_slots", i).cast("int")
        )
        return self._with_slots(df).withColumn("indicators", indicators).drop("_slots")

    def with_feature_parts(self, df: DataFrame) -> DataFrame:
        """Like ``with_features``, but as a plain struct with ``indices`` and ``values``."""
        n_numeric = len(self.numbers)
        one_hot_indices = F.transform("_slots", lambda slot: slot + n_numeric)
        ones = F.array_repeat(F.lit(1.0), F.size("_slots"))
        sparse_struct = F.struct(
            F.lit(_SPARSE_VECTOR_TYPE).alias("type"),
            F.lit(n_numeric + self.n_indicators).alias("size"),
            F.concat(F.lit(list(range(n_numeric))), one_hot_indices).alias("indices"),
            F.concat(F.array(*self.z_scores()), ones).alias("values"),
        )
        return self._with_slots(df).withColumn("features", sparse_struct).drop("_slots")

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add the model's ``features`` vector: the z-scores followed by the one-hot indicators."""
        if self.n_indicators <= _MOST_DENSE_INDICATORS:
            one_hot = (
                F.array_contains("_slots", i).cast("double")
                for i in range(self.n_indicators)
            )
            dense = array_to_vector(F.array(*self.z_scores(), *one_hot))
            return self._with_slots(df).withColumn("features", dense).drop("_slots")
        # Spark has no function to build a sparse vector, but it can parse one from JSON losslessly.
        as_json = F.to_json(F.struct(F.col("features").alias("vector")))
        vector = F.from_json(
            as_json, StructType().add("vector", VectorUDT()), {"mode": "FAILFAST"}
        )
        return self.with_feature_parts(df).withColumn("features", vector["vector"])

    def statistics(self) -> DataFrame:
        """Return one row per feature with its fitted parameters and its ``categories``."""
        records = map(asdict, self.numbers + self.categories)
        params_df = create_small_dataframe(
            self.slots.sparkSession, records, _STATISTICS_SCHEMA
        )
        vocabulary = self.slots.groupBy("feature").agg(
            F.collect_list("value").alias("categories")
        )
        is_categorical = F.col("center").isNull()
        return params_df.join(vocabulary, "feature", "left").withColumn(
            "categories",
            F.when(is_categorical, F.sort_array(F.coalesce("categories", F.array()))),
        )

    def _with_slots(self, df: DataFrame) -> DataFrame:
        """Add ``_slots``: the one-hot indices of the row's known categories, in ascending order."""
        slot_columns = [f"_slot_{i}" for i in range(len(self.categories))]
        for name, encoding in zip(slot_columns, self.categories):
            feature_slots = self.slots.filter(F.col("feature") == encoding.feature)
            lookup = feature_slots.select(
                F.col("value").alias("_value"), F.col("slot").alias(name)
            )
            imputed = F.coalesce(encoding.feature, F.lit(encoding.fill_text))
            keyed_df = df.withColumn("_value", imputed)
            df = join_lookup(
                keyed_df, lookup, ["_value"], "left", lookup_bytes=self.slot_bytes
            )
        matched_slots = F.array_compact(F.array(*slot_columns).cast("array<int>"))
        return df.withColumn("_slots", matched_slots).drop("_value", *slot_columns)


def fit_scalings(
    df: DataFrame, fill_values: Mapping[str, float]
) -> list[NumericScaling]:
    """Compute each column's mean and population standard deviation after imputing nulls."""

    def build_stats_sql(name: str) -> str:
        x = _fill_null_sql(name, fill_values[name])
        # Means of equal values can differ by rounding error. Treat such a column as constant.
        has_variance = f"max({x}) - min({x}) > 1e-13 * abs(max({x}))"
        return f"""struct(
            count_if(`{name}` IS NULL) AS n_missing,
            if({has_variance}, avg({x}), coalesce(min({x}), 0)) AS center,
            if({has_variance}, stddev_pop({x}), 1) AS spread
        ) AS `{name}`"""

    stats = df.selectExpr(*map(build_stats_sql, fill_values)).first()
    return [
        NumericScaling(feature=name, fill_number=fill_value, **stats[name].asDict())
        for name, fill_value in fill_values.items()
    ]


def fit_encodings(
    df: DataFrame, columns: Sequence[str]
) -> tuple[list[CategoryEncoding], DataFrame]:
    """Compute each column's mode (smallest value on ties) and the one-hot index of every value.

    Indices are assigned in the given column order, then by sorted value within each column.
    Only one row per column is collected to the driver.
    """
    unpivoted = df.unpivot([], list(columns), "feature", "value")
    value_counts = materialize(unpivoted.groupBy("feature", "value").count())
    summaries = value_counts.groupBy("feature").agg(
        F.expr("coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS n_missing"),
        F.expr(
            "min(if(value IS NULL, NULL, struct(-count, value))).value AS fill_text"
        ),
        F.count("value").alias("n_categories"),
    )
    encodings = {row.feature: CategoryEncoding(*row) for row in summaries.collect()}
    sort_keys = [F.array_position(F.lit(list(columns)), F.col("feature")), "value"]
    numbered = add_global_row_number(
        value_counts.select("feature", "value").dropna(), sort_keys
    )
    slots = numbered.selectExpr("feature", "value", "int(place - 1) AS slot")
    return [encodings.get(name, CategoryEncoding(name)) for name in columns], slots


def _fill_null_sql(name: str, fill_number: float) -> str:
    return f"coalesce(CAST(`{name}` AS DOUBLE), {fill_number}D)"
