"""Two-stage language identification: predict the family, then the language within that family.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams, so an SVM
for two related languages can focus on the features that distinguish them. A label's family is
looked up by language code, or inferred by clustering if the code is not listed.
"""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtape.errors import UnusableInputError
from moodtape.llm.rows import sample_texts
from moodtape.llm.tasks import map_texts, ship_package_to_workers
from moodtape.storage.workspace import materialize, create_small_dataframe

UNDETERMINED = "und"

# ISO 639-1 codes by family. Labels such as pt-BR or SR_Latn are matched on their primary subtag.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-iranian": ("bn", "fa", "hi", "mr", "ne", "ur"),
    "austronesian": ("id", "ms", "tl"),
}
_OTHER_FAMILY = "other"

_FEATURE_BITS = 14
_FEATURES = 2**_FEATURE_BITS
# Odd multipliers for hashing n-grams of 1 to 4 bytes.
_MULTIPLIERS = tuple(map(np.uint32, (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)))
_BLOCK_BYTES = 65_536
# Keeps letters and non-ASCII bytes. Digits and punctuation carry little signal and become spaces.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
# Training data is augmented with excerpts of this many words to improve accuracy on short texts.
_EXCERPT_WORDS = 1, 2, 4, 12

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModelSettings:
    """Training settings for the SVMs."""

    # Maximum texts per class of an SVM. Each SVM is trained in one task, so this bounds task size.
    sample_texts: int = 1_000
    # The SVM C parameter: the cost of a margin violation relative to the weight norm.
    penalty: float = 1.0
    max_epochs: int = 20
    tolerance: float = 0.05
    families: Mapping[str, Sequence[str]] = field(default_factory=lambda: FAMILIES)
    # Maximum cluster size when labels without a listed family are grouped by text similarity.
    family_size: int = 8
    # Caps the size of the broadcast model, at 64 KB per SVM. Enough for about 300 languages.
    max_machines: int = 4_096


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Class names and one SVM per pair of classes, in ``combinations`` order."""

    names: list[str]
    weights: np.ndarray

    def winner(self, features: Features) -> tuple[str, float]:
        """Return the class with the most votes and a confidence based on its smallest margin.

        Ties are broken by that margin, then by the order of ``names``.
        """
        if len(self.names) == 1:
            return self.names[0], 1.0
        indices, values = features
        by_class = {name: [] for name in self.names}
        margins = (self.weights.take(indices, axis=1) @ values).tolist()
        for (first, second), margin in zip(combinations(self.names, 2), margins):
            by_class[first].append(margin)
            by_class[second].append(-margin)
        best = max(
            by_class, key=lambda n: (sum(m > 0 for m in by_class[n]), min(by_class[n]))
        )
        return best, (1 + math.tanh(2 * min(by_class[best]))) / 2


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
    ) -> "LanguageModel":
        """Train on the ``text`` and ``lang`` columns, ignoring rows where either is null.

        Each SVM is trained in its own task, on a sample of ``settings.sample_texts`` distinct full
        texts per class. Raises an error if more than ``settings.max_machines`` SVMs are needed.
        """
        label = F.col("lang").cast("string")
        sample = materialize(sample_texts(docs, label, settings.sample_texts))
        labels = (
            sample.filter("place = 1").select("label").take(settings.max_machines + 2)
        )
        _check_svm_limit(len(labels) - 1, settings)
        by_family = _group_labels_by_family(
            sample, sorted(row.label for row in labels), settings
        )
        class_maps = [
            by_family,
            *({name: [name] for name in names} for names in by_family.values()),
        ]
        _check_svm_limit(
            sum(math.comb(len(classes), 2) for classes in class_maps), settings
        )
        class_pairs = [
            pair for classes in class_maps for pair in combinations(classes.values(), 2)
        ]

        weights = _train_pairwise_svms(sample, class_pairs, settings)
        classifiers = []
        for classes in class_maps:
            classifier_weights, weights = np.split(
                weights, [math.comb(len(classes), 2)]
            )
            classifiers.append(OneVsOneClassifier(list(classes), classifier_weights))
        return cls(classifiers[0], dict(zip(by_family, classifiers[1:])))

    def identify(self, docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Add ``lang_pred``, ``score`` (0 to 1) and ``family``, based only on each row's full text.

        Null texts and texts without letters get ``und``, a score of 0 and a null family, as do all
        texts if the model has no trained languages. Does not shuffle.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "lang_pred string, score double, family string"
        return map_texts(docs, lambda text: model.value.predict(text), schema, keep)

    def predict(self, data: bytes) -> tuple[str, float, str | None]:
        """Return the language, score and family of a single UTF-8 text."""
        text = data.decode(errors="replace")
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, None
        features = extract_ngram_features(text)
        family, family_score = self.families.winner(features)
        language, language_score = self.languages[family].winner(features)
        return language, family_score * language_score, family


def extract_ngram_features(text: str) -> Features:
    """Return a sparse unit vector: hashed n-gram indices and square-rooted relative frequencies."""
    padding = len(_MULTIPLIERS) - 1
    letters = b" " * padding + text.lower().encode().translate(_LETTERS_ONLY) + b" "
    data, counts = np.frombuffer(letters, np.uint8), 0
    for start in range(0, len(data) - padding, _BLOCK_BYTES):
        block = data[start : start + _BLOCK_BYTES + padding].astype(np.uint32)
        ngrams, hashes = np.uint32(0), []
        for lag, multiplier in enumerate(_MULTIPLIERS):
            ngrams = ngrams << 8 | block[padding - lag : len(block) - lag]
            hashes.append(ngrams * multiplier >> (32 - _FEATURE_BITS))
        counts += np.bincount(np.concatenate(hashes), minlength=_FEATURES)
    indices = np.flatnonzero(counts > 0)
    nonzero_counts = counts[indices].astype(np.float32)
    return indices, np.sqrt(nonzero_counts / nonzero_counts.sum())


def train_svm(
    examples: Sequence[Features], signs: Sequence[int], settings: LanguageModelSettings
) -> np.ndarray:
    """Train a linear SVM with squared hinge loss on +1/-1 labels and return its weights.

    Uses dual coordinate descent (Hsieh et al., 2008).
    """
    weights = np.zeros(_FEATURES)
    duals = np.zeros(len(examples))
    ridge = 1 / (2 * settings.penalty)
    rng = np.random.default_rng(0)
    for _ in range(settings.max_epochs):
        largest_step = 0.0
        for i in rng.permutation(len(examples)).tolist():
            (indices, values), sign, dual = examples[i], signs[i], duals[i]
            gradient = sign * (weights[indices] @ values) - 1 + ridge * dual
            if step := max(-dual, -gradient / (values @ values + ridge)):
                duals[i] += step
                weights[indices] += step * sign * values
                largest_step = max(largest_step, abs(step))
        if largest_step < settings.tolerance:
            break
    return weights.astype(np.float32)


def group_similar_profiles(profiles: np.ndarray, max_size: int) -> list[list[int]]:
    """Cluster unit vectors, closest pairs first, into lists of at most ``max_size`` indices."""
    left, right = np.triu_indices(len(profiles), 1)
    closest_first = np.argsort(-(profiles @ profiles.T)[left, right], kind="stable")
    group_by_index = {i: [i] for i in range(len(profiles))}
    for pair in closest_first:
        left_group = group_by_index[left[pair]]
        right_group = group_by_index[right[pair]]
        if (
            left_group is not right_group
            and len(left_group) + len(right_group) <= max_size
        ):
            merged = sorted(left_group + right_group)
            group_by_index |= dict.fromkeys(merged, merged)
    return [group for i, group in group_by_index.items() if group[0] == i]


def _check_svm_limit(n_svms: int, settings: LanguageModelSettings) -> None:
    if n_svms > settings.max_machines:
        raise UnusableInputError(
            f"These labels need {n_svms} or more machines: clean them or raise max_machines."
        )


def _group_labels_by_family(
    sample: DataFrame, labels: list[str], settings: LanguageModelSettings
) -> dict[str, list[str]]:
    """Group labels by listed family, then cluster the rest into ``other``, ``other-2``, etc."""
    family_by_code = {
        code: family for family, codes in settings.families.items() for code in codes
    }
    by_family, unlisted = {}, []
    for label in labels:
        code = re.split("[-_]", label.strip().lower())[0]
        family = family_by_code.get(label) or family_by_code.get(code)
        (by_family.setdefault(family, []) if family else unlisted).append(label)
    groups = (
        group_similar_profiles(
            _compute_label_centroids(sample, unlisted), settings.family_size
        )
        if unlisted
        else []
    )
    for group_number, group in enumerate(groups, 1):
        family = (
            _OTHER_FAMILY if group_number == 1 else f"{_OTHER_FAMILY}-{group_number}"
        )
        by_family.setdefault(family, []).extend(unlisted[i] for i in group)
    return by_family


def _compute_label_centroids(sample: DataFrame, labels: list[str]) -> np.ndarray:
    """Return the L2-normalized centroid of each label's feature vectors."""

    def compute_centroid(group: pa.Table) -> pa.Table:
        centroid = np.zeros(_FEATURES, np.float32)
        for text in group.sort_by("place")["text"]:
            indices, values = extract_ngram_features(
                text.as_py().decode(errors="replace")
            )
            centroid[indices] += values
        centroid /= np.linalg.norm(centroid)
        return pa.table({"label": group["label"][:1], "profile": [centroid.tobytes()]})

    ship_package_to_workers(sample.sparkSession)
    filtered = sample.filter(F.col("label").isin(labels))
    by_label = filtered.withColumn("text", F.col("text").cast("binary")).groupBy(
        "label"
    )
    centroids = dict(
        by_label.applyInArrow(
            compute_centroid, "label string, profile binary"
        ).collect()
    )
    return np.stack([np.frombuffer(centroids[label], np.float32) for label in labels])


def _train_pairwise_svms(
    sample: DataFrame,
    class_pairs: list[tuple[list[str], list[str]]],
    settings: LanguageModelSettings,
) -> np.ndarray:
    """Return one row of SVM weights per class pair. Labels in a class share its sample quota."""
    spark = sample.sparkSession
    assignment_rows = (
        dict(
            match=pair_id,
            label=label,
            sign=sign,
            quota=-(-settings.sample_texts // len(labels)),
        )
        for pair_id, pair in enumerate(class_pairs)
        for sign, labels in zip((1, -1), pair)
        for label in labels
    )
    assignments = create_small_dataframe(
        spark, assignment_rows, "match int, label string, sign int, quota int"
    )

    def train_pair(group: pa.Table) -> pa.Table:
        ordered = group.sort_by([("label", "ascending"), ("place", "ascending")])
        examples, signs = [], []
        for text, sign in zip(ordered["text"], ordered["sign"].to_pylist()):
            for variant in _augment_with_excerpts(
                text.as_py().decode(errors="replace")
            ):
                examples.append(extract_ngram_features(variant))
                signs.append(sign)
        weights = train_svm(examples, signs, settings)
        return pa.table({"match": group["match"][:1], "weights": [weights.tobytes()]})

    ship_package_to_workers(spark)
    training_data = sample.join(assignments, "label").filter("place <= quota")
    by_pair = training_data.withColumn("text", F.col("text").cast("binary")).groupBy(
        "match"
    )
    weight_rows = sorted(
        by_pair.applyInArrow(train_pair, "match int, weights binary").collect()
    )
    weight_bytes = b"".join(row.weights for row in weight_rows)
    return np.frombuffer(weight_bytes, np.float32).reshape(len(class_pairs), _FEATURES)


def _augment_with_excerpts(text: str) -> Iterator[str]:
    yield text
    words = text.split()
    start = len(words) // 2
    for size in _EXCERPT_WORDS:
        if excerpt := words[start : start + size]:
            yield " ".join(excerpt)
        start += size
