import pytest

from reviewlake import cli
from reviewlake.schemas import COLLECTED, RAW, SENTIMENT_LEXICON, STAGED
from reviewlake.session import unique_name
from tests.builders import (
    review,
    collect_sorted_rows,
    table,
    collect_sorted_values,
    write_parquet_file,
)
from tests.comparison import assert_matches, run_reference_sql


def test_builds_marts_from_uploads_step_by_step(spark, tmp_path, capsys):
    def upload(day: int, *rows) -> None:
        path = tmp_path / f"uploads/shopee/2026030{day}_020000/item.parquet"
        write_parquet_file(path, COLLECTED["shopee"], rows)
        assert cli.main(["import-uploads", *lake_args, str(tmp_path / "uploads")]) == 0

    lake_args = ["--root", str(tmp_path / "lake"), "--prefix", f"cli_{unique_name()}_"]
    lexicon_path = tmp_path / "lexicon.parquet"
    write_parquet_file(
        lexicon_path, SENTIMENT_LEXICON, [{"term": "good", "kind": "positive"}]
    )

    upload(1, review(1), review(2, comment="it arrived"))
    process_args = [
        "--step",
        "process",
        "--day",
        "2026-03-01",
        "--lexicon",
        str(lexicon_path),
    ]
    assert cli.main(["run", *lake_args, *process_args]) == 0
    assert cli.main(["run", *lake_args, "--step", "model"]) == 0
    assert cli.main(["archive", *lake_args, "--day", "2026-06-01"]) == 0

    upload(2, review(3, review_time=None))
    assert cli.main(["watch", *lake_args]) == 0
    assert (
        cli.main(["run", *lake_args, "--step", "model"]) == cli.EXIT_ASSERTIONS_FAILED
    )

    query = f"SELECT total_reviews, positive_count FROM {lake_args[-1]}marts.mart_product_summary"
    assert cli.main(["sql", *lake_args, query, "--output", str(tmp_path / "out")]) == 0
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [(3, 1)]

    assert cli.main(["status", *lake_args]) == 0
    stdout = capsys.readouterr().out
    assert "archive" in stdout and "checks_failed" in stdout


def test_adopt_catch_up_compact_and_export_commands(spark, lake, tmp_path, capsys):
    lake_args = ["--root", lake.root]
    write_parquet_file(
        tmp_path / "staged.parquet", STAGED, [review(1), review(2, platform="x" * 300)]
    )
    assert cli.main(["adopt", *lake_args, str(tmp_path / "staged.parquet")]) == 0
    lake.raw.land({"shopee": table(spark, RAW["shopee"], [review(1), review(3)])})
    assert cli.main(["catch-up", *lake_args]) == 0
    assert "2026-03-01" in capsys.readouterr().out
    assert collect_sorted_values(lake.staging.read(), "platform") == [
        "shopee",
        "shopee",
        "x" * 300,
    ]

    assert cli.main(["compact", *lake_args]) == 0
    assert len(lake.processed.current()) == len(lake.staging.hot.current()) == 1
    assert (
        cli.main(["export", *lake_args, str(tmp_path / "copy"), "--format", "orc"]) == 0
    )
    assert collect_sorted_values(
        spark.read.orc(str(tmp_path / "copy")), "ingest_seq"
    ) == [1, 2, 3]


def test_run_with_custom_prompt_matches_backfill(spark, lake, tmp_path):
    # The stub model echoes the prompt, so the prompt's first line becomes the review's label.
    options = ["--root", lake.root, "--model", "builtins:str", "--pause", "0"]
    options += ["--instruction", "negative"]
    lake.raw.land({"shopee": table(spark, RAW["shopee"], [review(1)])})
    assert cli.main(["run", *options, "--step", "process", "--day", "2026-03-01"]) == 0
    assert collect_sorted_values(lake.staging.read(), "sentiment_label") == ["negative"]
    assert (
        cli.main(["compare", *options, "--output", str(tmp_path / "differences")]) == 0
    )
    assert spark.read.parquet(str(tmp_path / "differences")).isEmpty()


def test_lists_queries_and_writes_query_output(spark, sample_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "data_health: " in capsys.readouterr().out
    cli.main(
        [
            "query",
            "data_health",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_matches(
        spark.read.parquet(str(tmp_path / "out")),
        run_reference_sql(sample_dir, "data_health"),
    )


def test_rejects_unknown_query_name():
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", "--data", "anywhere"])
