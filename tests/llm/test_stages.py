"""Test resuming a multi-stage pipeline after a failure."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reviewlake.llm.stages import run_stages
from tests.builders import list_files, collect_sorted_rows, write_parquet_file
from tests.llm.texts import DOCUMENTS_SCHEMA, documents, with_conflicting_columns


def drop_empty(spark, docs, data_dir):
    return docs.filter("text <> ''")


def shout(spark, docs, data_dir):
    return docs.withColumn("text", F.upper("text"))


def stop(spark, docs, data_dir):
    return docs.withColumn("text", F.raise_error("stopped by the test").cast("string"))


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, [(1, "a"), (2, ""), (3, None)]))
    work_dir = str(tmp_path)
    with pytest.raises(PySparkException, match="stopped by the test"):
        run_stages([("first", drop_empty), ("second", stop)], docs, work_dir, work_dir)
    write_parquet_file(
        tmp_path / "second/attempt-0/part-0.parquet",
        DOCUMENTS_SCHEMA,
        [{"text": "half written"}],
    )
    files_before = list_files(tmp_path)

    result_df = run_stages(
        [("first", stop), ("second", shout)], docs, work_dir, work_dir
    )
    assert (result_df.columns, collect_sorted_rows(result_df, "doc_id", "text")) == (
        docs.columns,
        [(1, "A")],
    )
    assert files_before < list_files(tmp_path)
