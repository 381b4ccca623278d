"""One report query per corpus operator, run on the full ``documents`` table in a data directory.

Large outputs, such as texts and token ids, are reported as checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape.llm import (
    bpe,
    line_dedup,
    packing,
    quality_model,
    quality_rules,
    simhash,
    token_counts,
)
from moodtape.llm.languages import LanguageModel
from moodtape.llm.secret_model import SecretModel, generate_labelled_samples
from moodtape.llm.tasks import read_documents

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
MIN_QUALITY_SCORE = 0.3
# The default bands cover any prose, including legal text. In this corpus, all documents labelled
# good are at least 0.05 above the lower bounds, so the bounds can be raised to catch padded text.
QUALITY_RULES = quality_rules.QualityRules(
    bands=[
        (length, low + 0.03, high)
        for length, low, high in quality_rules.PROSE_COMPRESSION_BANDS
    ]
)


def load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``documents`` table from ``data_dir``."""
    return read_documents(spark, f"{data_dir}/documents.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    tokenizer_path = bpe.resolve_tokenizer_path(WORD_VOCABULARY)
    encoded = bpe.encode(
        load_corpus(spark, data_dir), tokenizer_path, with_decoded=True, keep=["doc_id"]
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest doc_id in its near-duplicate group."""
    groups = simhash.find_duplicate_groups(load_corpus(spark, data_dir))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, compression metrics and filter result."""
    return quality_rules.assess_quality(
        load_corpus(spark, data_dir), QUALITY_RULES, keep=["doc_id"]
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    tokenizer_path = bpe.resolve_tokenizer_path(BYTE_VOCABULARY)
    counts = token_counts.count_tokens(
        load_corpus(spark, data_dir), tokenizer_path, keep=["doc_id"]
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one of four folds out of training."""
    docs = load_corpus(spark, data_dir).select(
        "doc_id", "text", "lang", _is_held_out(4, 2)
    )
    model = LanguageModel.fit(docs.filter("doc_id IS NOT NULL AND NOT held_out"))
    return model.identify(docs, keep=["doc_id", "held_out"])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, holding out one of five label folds."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        ~_is_held_out(5, 0)
    )
    train_labels = labels.select("doc_id", F.col("quality").alias("label"))
    scored = quality_model.score_documents(load_corpus(spark, data_dir), train_labels)
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out(5, 0), "score", predicted)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and boilerplate line counts and its cleaned text's checksum."""
    cleaned = line_dedup.drop_common_lines(
        load_corpus(spark, data_dir), keep=["doc_id"]
    )
    checksum = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", checksum)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's token id checksum and position in a training sequence."""
    return packing.pack_pieces(
        checksummed_pieces(load_corpus(spark, data_dir)).drop("token_ids")
    )


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents with ``WORD_VOCABULARY``, split them, and checksum each piece's ids."""
    pieces = packing.tokenize_and_split(
        docs, bpe.resolve_tokenizer_path(WORD_VOCABULARY)
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of doc_id assigns the row to ``fold``; false for a null id."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return assigned_fold.eqNullSafe(fold).alias("held_out")
