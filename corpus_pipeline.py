"""Five-stage pipeline that converts raw documents into packed training sequences.

Quality filtering runs first so that low-quality documents do not affect boilerplate line counts.
Boilerplate is removed before near-duplicate detection so that a shared footer does not make two
pages look similar. Each stage consumes the full output of the previous one. All stages except the
last preserve their input columns, and any stage that modifies the text also recomputes ``n_chars``.

Edge cases follow the conventions in ``moodtape.llm``: the first stage drops null and empty texts,
and the third deduplicates repeated rows. An empty corpus produces an empty result.

Usage: ``spark-submit corpus_pipeline.py --data FOLDER --output FOLDER``.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape.llm import line_dedup, packing, quality_rules, queries, simhash
from moodtape.llm.secret_model import SecretModel, generate_labelled_samples
from moodtape.llm.secret_scan import SecretScanner
from moodtape.llm.tasks import named
from moodtape.session import build_session
from moodtape.sources.outputs import OutputFolder
from moodtape.storage.workspace import frees_scratch, materialize_with_cleanup


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.drop_rejected(docs, queries.QUALITY_RULES)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in many documents. No documents are dropped."""
    return _rewrite_texts(docs, line_dedup.drop_common_lines)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest ID in each group."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials from the text. No documents are dropped."""
    scanner = SecretScanner(SecretModel.fit(generate_labelled_samples(docs)))
    return _rewrite_texts(docs, scanner.redact)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token IDs and assign each a position in a training sequence.

    Use ``packing.assemble_sequences`` to convert the result to one row per sequence.
    """
    packed_df = packing.pack_pieces(queries.checksummed_pieces(docs))
    return packed_df.select(*packed_df.drop("token_ids").columns, "token_ids")


STAGES = [
    ("quality_rules", drop_junk),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet.

    A stage's input and temporary tables are deleted once its output is written, so at most two
    copies of the corpus are stored at a time.
    """

    def run_stages(n_stages: int) -> DataFrame:
        _, stage = STAGES[n_stages - 1]
        if n_stages == 1:
            return stage(spark, queries.load_corpus(spark, sf_dir), sf_dir)
        return stage(
            spark,
            materialize_with_cleanup(spark, lambda: run_stages(n_stages - 1)),
            sf_dir,
        )

    return run_stages(len(STAGES))


@frees_scratch
def write_sequences(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write a corpus to the ``sequences`` table in ``output``, one row per training sequence."""
    with OutputFolder(spark, output).rewriting() as folder:
        return folder.write_table(
            "sequences", packing.assemble_sequences(run(spark, data_dir))
        )


def main() -> None:
    """Run ``write_sequences`` from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="folder to write to")
    args = parser.parse_args()
    sequences_df = write_sequences(build_session(), args.data, args.output)
    print(f"Wrote {sequences_df.count()} sequences to {args.output}.")


def _rewrite_texts(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Transform ``text``, nesting the other columns in a struct to avoid name collisions."""
    passthrough = F.struct(
        *(named(name) for name in docs.columns if name != "text")
    ).alias("others")
    rewritten_df = transform(docs.select("doc_id", "text", passthrough)).select(
        "others.*", "text"
    )
    if "n_chars" in docs.columns:
        rewritten_df = rewritten_df.withColumn(
            "n_chars", F.length("text").cast("bigint")
        )
    return rewritten_df.select(*map(named, docs.columns))


if __name__ == "__main__":
    main()
