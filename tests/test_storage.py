from datetime import date, datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reviewlake import schemas, session
from reviewlake.dataset import read_raw
from reviewlake.schemas import BIGINT, COLLECTED, RAW, STAGED, TEXT, build_schema
from reviewlake.sources import files, inventory, tables
from reviewlake.sources.run_folders import (
    import_run_folders,
    read_run_folders,
    summarize_runs,
)
from reviewlake.sources.scans import repartition_small_scan
from reviewlake.sources.tables import LakeTable
from tests.builders import (
    INGEST_TS,
    REVIEW_TIME,
    list_files,
    review,
    collect_sorted_rows,
    table,
    collect_sorted_values,
    write_parquet_file,
)

DAY = timedelta(days=1)
NUMBERS_SCHEMA = build_schema(n=BIGINT, part=TEXT)


@pytest.fixture
def numbers(spark):
    return lambda *rows: table(
        spark, NUMBERS_SCHEMA, [{"n": n, "part": part} for n, part in rows]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return LakeTable(
        spark, str(tmp_path / "a table"), NUMBERS_SCHEMA, partition_by=["part"]
    )


def test_append_is_idempotent_per_batch(stored, numbers):
    assert collect_sorted_rows(stored.read()) == []
    stored.append(numbers((1, "a")), "first")
    stored.append(numbers((2, "a")), "first")
    stored.append(numbers((3, None)), "second")
    assert collect_sorted_rows(stored.read()) == [(1, "a"), (3, None)]
    with pytest.raises(ValueError, match="batch name"):
        stored.append(numbers((4, "a")), "../elsewhere")


def test_failed_replace_leaves_table_unchanged(stored, numbers, tmp_path):
    stored.replace(numbers((1, "a")))
    original_files = list_files(tmp_path)
    snapshot_df = stored.read()
    with pytest.raises(Exception, match="disk full"):
        stored.replace(
            numbers((2, "b")).withColumn("n", F.raise_error("disk full")), "retried"
        )
    assert collect_sorted_rows(stored.read()) == [(1, "a")]

    stored.replace(numbers((2, "b")), "retried")
    assert collect_sorted_rows(stored.read()) == [(2, "b")]
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(stored.read(stored.superseded()))
        == [(1, "a")]
    )
    assert original_files <= list_files(tmp_path)


def test_uncommitted_files_are_ignored(stored, numbers, tmp_path):
    uncommitted_dir = tmp_path / "a table/block=0/load=000001-append-x"
    write_parquet_file(uncommitted_dir / "part=a/f.parquet", NUMBERS_SCHEMA, [{"n": 9}])
    stored.append(numbers((1, "a")), "x")
    assert collect_sorted_rows(stored.read()) == [(1, "a")]


def test_full_block_listing_is_cached(spark, stored, numbers, monkeypatch):
    monkeypatch.setattr(tables, "LOADS_PER_BLOCK", 2)
    for i in range(3):
        stored.append(numbers((i, "a")))
    assert LakeTable(spark, stored.path, NUMBERS_SCHEMA).history() == stored.history()
    listed_globs = []
    original_matching = files.matching
    monkeypatch.setattr(
        files,
        "matching",
        lambda *args: listed_globs.append(args[1]) or original_matching(*args),
    )
    assert collect_sorted_values(stored.read(), "n") == [0, 1, 2]
    assert listed_globs == [f"{stored.path}/block=1/load=*"]


def test_upsert_rewrites_only_affected_partitions(stored, numbers):
    def sum_by_partition(existing_df, incoming_df):
        return (
            existing_df.unionByName(incoming_df)
            .groupBy("part")
            .agg(F.sum("n").alias("n"))
        )

    stored.replace(numbers((1, "a"), (2, "b/*"), (3, None)))
    stored.append(numbers((4, "b/*")))
    for _ in range(2):
        stored.upsert(
            numbers((10, "b/*"), (20, None), (30, "c")), sum_by_partition, "more"
        )
    assert collect_sorted_rows(stored.read()) == [
        (1, "a"),
        (16, "b/*"),
        (23, None),
        (30, "c"),
    ]
    assert collect_sorted_values(stored.read(stored.current()[-1:]), "part") == [
        None,
        "b/*",
        "c",
    ]

    rows_before = collect_sorted_rows(stored.read())
    stored.compact()
    assert collect_sorted_rows(stored.read()) == rows_before
    assert len(stored.current()) == 1 and stored.has("more")


def test_landing_into_existing_partition_adds_only_missing_rows(spark, lake):
    rows = [review(1), review(2), review(3, ingest_ts=INGEST_TS + DAY)]
    lake.raw.land({"shopee": table(spark, RAW["shopee"], rows[1:])})
    next_day_files = list_files(lake.raw.platforms["shopee"].folder(date(2026, 3, 2)))
    lake.raw.land({"shopee": table(spark, RAW["shopee"], rows[:2])})
    assert collect_sorted_values(lake.raw.read(), "ingest_seq") == [1, 2, 3]
    assert (
        list_files(lake.raw.platforms["shopee"].folder(date(2026, 3, 2)))
        == next_day_files
    )
    assert all(
        "2026-03-01" in path for path in lake.raw.read(INGEST_TS.date()).inputFiles()
    )


def test_orphan_files_from_failed_landing_are_not_committed(spark, lake, tmp_path):
    orphan_path = "lake/raw/shopee/_temporary/0/task_1_0001_m_000000/ingest_date=2026-03-01/f.parquet"
    write_parquet_file(tmp_path / orphan_path, RAW["shopee"], [review(1)])
    lake.raw.land({"shopee": table(spark, RAW["shopee"], [review(1)])})
    assert collect_sorted_values(lake.raw.read(), "ingest_seq") == [1]


def test_landing_writes_nothing_on_schema_mismatch_or_empty_input(
    spark, lake, tmp_path
):
    shopee_df = table(spark, RAW["shopee"], [review(1)])
    for invalid_df in (
        shopee_df.drop("price"),
        shopee_df.withColumn("rating", F.lit("5")),
    ):
        with pytest.raises(ValueError, match="declared schema"):
            lake.raw.land({"shopee": invalid_df})
    lake.raw.land({"shopee": shopee_df.limit(0)})
    assert list(tmp_path.iterdir()) == []


def test_read_raw_skips_missing_sources_but_requires_at_least_one(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_raw(spark, str(tmp_path))
    row = review(1, platform="lazada", item_id="012")
    write_parquet_file(tmp_path / "lazada_raw.parquet", RAW["lazada"], [row])
    raw_df = read_raw(spark, str(tmp_path))
    assert raw_df.columns == schemas.RAW_UNION.names
    assert collect_sorted_rows(raw_df, "item_id", "brand") == [(12, None)]


def test_small_scan_is_repartitioned_only_with_fewer_files_than_cores(spark, tmp_path):
    input_dir = tmp_path / "some files"
    num_cores = spark.sparkContext.defaultParallelism
    for i in range(num_cores):
        write_parquet_file(input_dir / f"{i}.parquet", NUMBERS_SCHEMA, [{"n": i}])
        scan_df = spark.read.schema(NUMBERS_SCHEMA).parquet(str(input_dir))
        assert (repartition_small_scan(scan_df) is scan_df) == (i + 1 == num_cores)


def test_ingest_timestamp_is_parsed_from_run_folder_name(spark, tmp_path):
    for run_name, rows in {
        "20260301_101500": [review(1), review(2)],
        "20260302": [review(3)],
    }.items():
        write_parquet_file(
            tmp_path / f"shopee/{run_name}/item.parquet", COLLECTED["shopee"], rows
        )
    (tmp_path / "shopee/20260302/unfinished.parquet.tmp").write_text("half an upload")
    assert collect_sorted_rows(
        summarize_runs(read_run_folders(spark, str(tmp_path)))
    ) == [
        ("shopee", datetime(2026, 3, 1, 10, 15), 2, 1, REVIEW_TIME),
        ("shopee", datetime(2026, 3, 2), 1, 1, REVIEW_TIME),
    ]


def test_read_run_folders_prunes_files_by_date(spark, tmp_path):
    write_parquet_file(
        tmp_path / "shopee/20260302_000000/item.parquet",
        COLLECTED["shopee"],
        [review(1)],
    )
    # Write a deliberately corrupt file so that any scan that opens it fails.
    (tmp_path / "shopee/20260301_000000").mkdir()
    (tmp_path / "shopee/20260301_000000/item.parquet").write_text("not a Parquet file")
    assert (
        read_run_folders(spark, str(tmp_path), date(2026, 3, 2))["shopee"].count() == 1
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_run_folders(spark, str(tmp_path))["shopee"].collect()
    with pytest.raises(FileNotFoundError):
        read_run_folders(spark, str(tmp_path), date(2026, 3, 3))


def test_import_continues_ingest_seq_without_duplicating_rows(spark, lake, tmp_path):
    existing_row = review(40, platform="lazada", item_id="1")
    lake.raw.land({"lazada": table(spark, RAW["lazada"], [existing_row])})
    run_dir = tmp_path / "uploads/shopee/20260301_100000"
    write_parquet_file(
        run_dir / "b.parquet", COLLECTED["shopee"], [review(1), review(2)]
    )
    import_run_folders(lake.raw, str(tmp_path / "uploads"))
    write_parquet_file(run_dir / "a.parquet", COLLECTED["shopee"], [review(3)])
    import_run_folders(lake.raw, str(tmp_path / "uploads"))
    landed_rows = collect_sorted_rows(lake.raw.read(), "ingest_seq", "reviewer_name")
    assert landed_rows == [
        (40, "buyer 40"),
        (41, "buyer 1"),
        (42, "buyer 2"),
        (43, "buyer 3"),
    ]


def test_inventory_lists_local_files_and_sums_bytes_by_zone(spark, tmp_path):
    for key in ("raw/shopee/a b.parquet", "raw/_SUCCESS", "notes.txt"):
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_text("12345")
    zones_df = inventory.summarize_zones(inventory.list_files(spark, str(tmp_path)))
    assert collect_sorted_rows(zones_df, "zone", "total_bytes") == [
        (None, 10),
        ("(root)", 5),
        ("raw", 5),
    ]


def make_reviews_with_ages(spark, *ages_in_days: int):
    return table(
        spark,
        STAGED,
        [review(age, ingest_ts=INGEST_TS - age * DAY) for age in ages_in_days],
    )


def test_interrupted_archiving_does_not_duplicate_or_lose_rows(spark, lake, stops_at):
    staging = lake.staging
    staging.hot.replace(make_reviews_with_ages(spark, 0, 29, 30, 30))
    with stops_at(staging.hot, "patch"):
        staging.archive_old(INGEST_TS.date())
    assert collect_sorted_values(staging.read(), "ingest_seq") == [0, 29, 30, 30]

    staging.hot.append(make_reviews_with_ages(spark, 1, 50))
    staging.archive_old(INGEST_TS.date())
    expected = [
        (0, "hot"),
        (1, "hot"),
        (29, "hot"),
        (30, "cold"),
        (30, "cold"),
        (50, "cold"),
    ]
    assert collect_sorted_rows(staging.read(), "ingest_seq", "tier") == expected

    files_before = list_files(lake.root)
    staging.archive_old(INGEST_TS.date())
    assert list_files(lake.root) == files_before


def test_archiving_does_not_rewrite_retained_partitions(spark, lake):
    lake.staging.hot.replace(make_reviews_with_ages(spark, 0, 40))
    files_before = set(lake.staging.hot.read().inputFiles())
    lake.staging.archive_old(INGEST_TS.date())
    assert set() < set(lake.staging.hot.read().inputFiles()) < files_before


def test_backfill_supersedes_archive(spark, lake):
    lake.staging.hot.replace(make_reviews_with_ages(spark, 0, 40))
    lake.staging.archive_old(INGEST_TS.date())
    lake.staging.hot.replace(make_reviews_with_ages(spark, 0, 40))
    assert collect_sorted_rows(lake.staging.read(), "ingest_seq", "tier") == [
        (0, "hot"),
        (40, "hot"),
    ]


def fake_session(master: str, conf: dict):
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_cluster_requires_shared_checkpoint_dir():
    configured_session = fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert session.shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(fake_session("yarn", {}))
