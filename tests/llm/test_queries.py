"""Test built-in corpus queries on sample data against reference SQL, brute force or held-out rows."""

import os
import zlib
from hashlib import sha256
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from reviewlake.llm import queries
from reviewlake.llm.corpus import default_tokenizer, read_table
from tests.builders import collect_sorted_rows
from tests.comparison import assert_matches, run_reference_sql
from tests.llm.test_near_duplicates import cluster_duplicates_brute_force
from tests.llm.test_repeats import remove_repeats_brute_force
from tests.llm.texts import plain_words


def read_column_by_doc_id(data_dir: str, table_name: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by("doc_id")
    return dict(zip(arrow_table["doc_id"].to_pylist(), arrow_table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_doc_id(sample_dir, "documents", "text")


def digest(data: bytes) -> str:
    return sha256(data).hexdigest()


@pytest.mark.parametrize("name", ["benchmark_contamination", "quality_verdicts"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_matches(
        getattr(queries, name)(spark, sample_dir), run_reference_sql(sample_dir, name)
    )


def test_conversation_digests_match_reference_sql_without_python_udfs(
    spark, sample_dir, capsys
):
    digests_df = queries.digest_conversations(
        read_table(spark, sample_dir, "conversations")
    )
    assert_matches(digests_df, run_reference_sql(sample_dir, "conversation_digests"))
    digests_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_repeated_passages_match_brute_force(spark, sample_dir, texts):
    expected = [
        (doc_id, num_bytes, num_bytes - len(kept_bytes), len(spans), digest(kept_bytes))
        for doc_id, spans, kept_bytes in remove_repeats_brute_force(
            list(texts.items()), 50
        )
        for num_bytes in [len(texts[doc_id].encode())]
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, sample_dir)) == expected


def test_near_duplicates_match_brute_force(spark, sample_dir, texts):
    expected = cluster_duplicates_brute_force(list(texts.items()), 4)
    assert collect_sorted_rows(queries.near_duplicates(spark, sample_dir)) == expected


def test_finds_all_license_phrases_and_adds_labels_from_notices(
    spark, sample_dir, texts
):
    label_by_phrase = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    extra_labels = set()
    for row in queries.license_labels(spark, sample_dir).collect():
        words = plain_words(texts[row.doc_id])
        label_by_offset = {
            start: label
            for phrase, label in label_by_phrase.items()
            for phrase_words in [plain_words(phrase)]
            for start in range(len(words))
            if words[start : start + len(phrase_words)] == phrase_words
        }
        offset_bounds = min(label_by_offset, default=None), max(
            label_by_offset, default=None
        )
        assert row[1:6] == (
            len(words),
            len(label_by_offset),
            *offset_bounds,
            ",".join(sorted(set(label_by_offset.values()))),
        )
        assert (
            set(label_by_offset.values()) <= set(row.labels.split(","))
            and 0 <= row.score <= 1
        )
        extra_labels |= set(row.labels.split(",")) - set(label_by_phrase.values())
    assert extra_labels == {"", "apache-2.0", "cc-by-nc-4.0", "gpl-3.0", "mit"}


def test_token_digests_match_reference_tokenizer(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = []
    for doc_id, text in texts.items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        packed = np.array(token_ids, "<u4")
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(token_ids), digest(packed.tobytes()), digest(decoded.encode()))
        )
    assert collect_sorted_rows(queries.token_round_trip(spark, sample_dir)) == expected


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    languages = read_column_by_doc_id(sample_dir, "documents", "lang")
    predictions = queries.predicted_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in languages
    }
    assert (
        fmean(
            row.lang_pred == languages[row.doc_id]
            for row in predictions
            if row.held_out
        )
        >= 0.97
    )


def test_toxicity_recall_and_precision_on_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = read_column_by_doc_id(data_dir, "labels", "toxic")
    predictions = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert all(row.predicted == (row.score >= 0.3) for row in predictions)
    held_out = [row for row in predictions if row.held_out and row.doc_id in labels]
    predictions_and_labels = [(row.predicted, labels[row.doc_id]) for row in held_out]
    assert (
        fmean(predicted for predicted, toxic in predictions_and_labels if toxic) >= 0.85
    )
    assert (
        fmean(toxic for predicted, toxic in predictions_and_labels if predicted) >= 0.9
    )
