"""Tests for the corpus pipeline, using a synthetic corpus that exercises all five stages."""

from pathlib import Path

from tokenizers import Tokenizer

import corpus_pipeline
from moodtape.llm import bpe, queries
from moodtape.storage.workspace import get_shared_folder
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_same_rows,
    session_settings,
    write_parquet,
)
from tests.llm.corpus import prose, read_input_rows
from tests.test_lost_executors import losing_shuffle_output

COLUMNS = {"doc_id": "bigint", "text": "string", "lang": "string", "n_chars": "bigint"}
FOOTER = "Subscribe to our newsletter for more invented words."


def write_documents(data_dir, docs):
    rows = (
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in docs
    )
    write_parquet(data_dir / "documents.parquet", rows, COLUMNS)
    return str(data_dir)


def test_output_sequences_reflect_all_stages(spark, either_method, tmp_path):
    clean_texts = {doc_id: prose(doc_id) for doc_id in range(6)}
    docs = [(doc_id, f"{text}\n{FOOTER}") for doc_id, text in clean_texts.items()]
    # The spam document has the largest ID, so it would retain the footer if stage one did not drop it.
    docs += [(90, None), (91, ""), (99, "spam " * 50_000 + f"\n{FOOTER}")]
    docs += [(20, clean_texts[0].upper()), (21, prose(21)), (21, prose(21))]
    # The password is fake.
    docs += [(30, f"{prose(30)} password=hunter2hunter2 end")]
    expected = clean_texts | {
        5: f"{clean_texts[5]}\n{FOOTER}",
        21: prose(21),
        30: f"{prose(30)} password=[REDACTED] end",
    }
    tokenizer = Tokenizer.from_file(bpe.resolve_tokenizer_path(queries.WORD_VOCABULARY))
    rows = corpus_pipeline.run(spark, write_documents(tmp_path, docs)).collect()
    assert sorted((row.doc_id, row.token_ids) for row in rows) == [
        (doc_id, bpe.pack_ids([*tokenizer.encode(text).ids, 0]))
        for doc_id, text in expected.items()
    ]


def test_lost_shuffle_files_do_not_change_sequences(spark, sample_dir):
    expected = corpus_pipeline.run(spark, sample_dir).collect()
    no_coalesce_conf = LARGE_DATA_CONF | {
        "spark.sql.adaptive.coalescePartitions.enabled": "false"
    }
    with session_settings(spark, no_coalesce_conf), losing_shuffle_output(
        spark, times=14
    ):
        assert_same_rows(corpus_pipeline.run(spark, sample_dir), expected)


def test_scratch_tables_are_cleaned_up_between_stages_and_after_job(
    spark, tmp_path, monkeypatch
):
    def list_scratch_tables():
        return set(Path(get_shared_folder(spark)).glob("moodtape-scratch-*/*"))

    def instrument_stage(stage):
        def wrapper(*args):
            table_counts.append(len(list_scratch_tables() - initial_tables))
            return stage(*args)

        return wrapper

    initial_tables = list_scratch_tables()
    table_counts = []
    stages = [(name, instrument_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    data_dir = write_documents(tmp_path, [(1, prose(1)), (2, prose(2)), (3, prose(1))])
    (sequence,) = corpus_pipeline.write_sequences(
        spark, data_dir, f"{tmp_path}/out"
    ).collect()
    assert sorted(sequence.doc_ids) == [1, 2]
    assert table_counts == [0, 1, 1, 1, 1] and list_scratch_tables() == initial_tables


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []


def test_text_rewriting_stages_preserve_row_count_and_update_n_chars(spark, sample_dir):
    docs = queries.load_corpus(spark, sample_dir)
    input_rows = read_input_rows(sample_dir)
    for stage in (corpus_pipeline.drop_boilerplate, corpus_pipeline.mask_secrets):
        rows = stage(spark, docs, sample_dir).collect()
        assert len(rows) == len(input_rows) and all(
            row.n_chars == len(row.text) for row in rows
        )
        assert sum(row.n_chars for row in rows) < sum(
            doc["n_chars"] for doc in input_rows
        )
