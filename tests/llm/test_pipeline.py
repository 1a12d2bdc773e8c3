"""End-to-end corpus pipeline tests. The insults, benchmark item and credential are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reviewlake.llm import bpe
from reviewlake.llm.corpus import default_tokenizer
from reviewlake.session import materialize
from tests.builders import (
    collect_sorted_rows,
    collect_sorted_values,
    write_parquet_file,
)
from tests.llm.test_toxicity import EXAMPLES, LABELS_SCHEMA
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    block,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture
def folder(tmp_path):
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id % 4 == 0)} for doc_id, _ in EXAMPLES
    ]
    write_parquet_file(tmp_path / "labels.parquet", LABELS_SCHEMA, labels)
    write_parquet_file(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    benchmark = pa.table({"item_id": [1], "text": [generate_text(15, 20)]})
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    return str(tmp_path)


def test_each_stage_affects_only_targeted_rows_and_preserves_schema(spark, folder):
    targeted_rows = [
        (10, f"{generate_text(10, 30)} 1d10t stup1d"),
        (11, generate_text(11, 100)),
        (12, generate_text(11, 99)),
        (13, generate_text(15, 30)),
        (14, "password=Made-up-42 here", None, None, 24),
    ]
    rows = [*EDGE_CASE_ROWS, *targeted_rows, *EXAMPLES]
    docs = with_conflicting_columns(
        documents(spark, rows), "is_toxic", "kept", "contaminated", "length"
    )
    expected_dtypes = docs.dtypes
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        unmatched_ids = collect_sorted_values(docs, "doc_id")
        docs = materialize(stage(spark, docs, folder))
        for doc_id in collect_sorted_values(docs, "doc_id"):
            unmatched_ids.remove(doc_id)
        dropped_by_stage[name] = unmatched_ids
        assert docs.dtypes == expected_dtypes

    assert dropped_by_stage == {
        "toxicity": [10, *range(100, 500, 4)],
        "near_duplicates": [4, 5, 12],
        "decontamination": [13],
        "secrets": [],
    }
    masked_text = "password=[SECRET] here"
    masked_df = docs.filter("doc_id = 14")
    assert collect_sorted_rows(masked_df, "text", "n_chars", "length") == [
        (masked_text, 22, "clash")
    ]
    tokens = dict(
        collect_sorted_rows(
            corpus_pipeline.tokenize(spark, docs, folder), "doc_id", "token_ids"
        )
    )
    assert tokens[1] == tokens[2] == b""
    assert (
        tokens[14]
        == bpe.Encoder(default_tokenizer()).encode(block([masked_text]))[0][0].as_py()
    )


def test_empty_corpus_produces_empty_output(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "n_tokens", "token_ids"],
        [],
    )
