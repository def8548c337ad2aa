"""Tests that table writes and file exports are atomic."""

import random
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnull, lit, raise_error, when

from storetally import storage
from storetally.storage import (
    AlreadyRunning,
    DatePartitionedTable,
    Folder,
    KeyedTable,
    RunLog,
    StoredTable,
    VersionLog,
    materialize,
    get_shared_dir,
)
from tests.records import day
from tests.support import get_physical_plan, collect_sorted_tuples

KEY_VALUE_SCHEMA = "k: string, v: bigint"
DATE_VALUE_SCHEMA = "d: date, v: bigint"
JAN_1 = day("2024-01-01")
JAN_2 = day("2024-01-02")
FEB_1 = day("2024-02-01")


def test_failed_write_leaves_table_readable(spark, rows, tmp_path):
    table = StoredTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(KEY_VALUE_SCHEMA, ("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(4).select(
                when(col("id") == 3, raise_error("stop")).otherwise(0).alias("v")
            )
        )
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_staged_rows_are_committed_only_if_with_block_succeeds(spark, rows, tmp_path):
    table = StoredTable(spark, tmp_path)
    with table.replacing(rows(KEY_VALUE_SCHEMA, ("a", 1))) as staged_df:
        assert collect_sorted_tuples(staged_df) == [("a", 1)] and not table.exists()
    with pytest.raises(InterruptedError), table.replacing(
        rows(KEY_VALUE_SCHEMA, ("b", 2))
    ):
        raise InterruptedError
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_reader_keeps_its_snapshot_after_overwrite(spark, rows, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(rows(KEY_VALUE_SCHEMA, ("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("v", col("v") + 1))
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(table.read()),
    ) == ([("a", 1)], [("a", 2)])
    (unused_path,) = table.versions.unused_paths()
    assert all(unused_path in path for path in snapshot_df.inputFiles())


def test_conflicting_concurrent_commit_fails(spark, tmp_path):
    version_log = VersionLog(spark, tmp_path)
    base_version = version_log.current()
    version_log.publish(base_version, ["data/first"])
    with pytest.raises(FileExistsError):
        version_log.publish(base_version, ["data/second"])
    assert version_log.current().folders == ["data/first"]


def test_upserts_and_deletes_persist_across_bucket_rewrites(spark, rows, tmp_path):
    table, expected = KeyedTable(spark, tmp_path, ["k"], buckets=3), {}
    for batch in [
        {"a": 1, "b": 1, "x": None},
        {"b": 2, "c": 2},
        {"a": None, "c": 3},
        {"a": 4, "c": None},
        {},
        {"": 5},
    ]:
        table.upsert(rows(KEY_VALUE_SCHEMA, *batch.items()), delete_when=isnull("v"))
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        assert collect_sorted_tuples(table.read()) == sorted(expected.items())
        assert len(table.versions.current().folders) <= 3


def test_single_key_upsert_and_lookup_touch_only_one_bucket(spark, rows, tmp_path):
    initial_df = spark.range(20_000).select(
        col("id").cast("string").alias("k"), col("id").alias("v")
    )
    KeyedTable(spark, tmp_path, ["k"], buckets=8).replace(initial_df)
    table = KeyedTable(spark, tmp_path, ["k"])
    for version, change in enumerate([("1", None), ("2", -2), ("2", -3)], 1):
        table.upsert(rows(KEY_VALUE_SCHEMA, change), delete_when=isnull("v"))
        assert (
            len(table.changed_since(version)) == 1
            and len(table.versions.current().folders) == 8
        )
    assert collect_sorted_tuples(table.read().filter(col("v") < 4)) == [
        ("0", 0),
        ("2", -3),
        ("3", 3),
    ]
    matched_df = table.matching(rows(KEY_VALUE_SCHEMA, ("2", 0)))
    assert (
        collect_sorted_tuples(matched_df) == [("2", -3)]
        and len(matched_df.inputFiles()) == 1
    )
    assert "Join" not in get_physical_plan(table.read())


def test_append_is_idempotent_per_batch_id(spark, rows, tmp_path):
    table = StoredTable(spark, tmp_path)
    for batch_id, records in [
        (0, []),
        (1, [("a", 1)]),
        (1, [("a", 1)]),
        (2, []),
        (3, [("a", 1)]),
    ]:
        table.append(rows(KEY_VALUE_SCHEMA, *records), batch_id, seen=batch_id)
    table.replace(table.read())
    assert (
        collect_sorted_tuples(table.read()) == [("a", 1), ("a", 1)]
        and table.note("seen") == 3
    )
    assert table.has_batch(3) and not table.has_batch(4)


def test_upsert_does_not_overwrite_newer_rows(spark, rows, tmp_path):
    table = KeyedTable(spark, tmp_path, ["k"])
    table.upsert(rows(KEY_VALUE_SCHEMA, ("a", 5), ("b", 5), ("c", None)), newer_by="v")
    table.upsert(
        rows(KEY_VALUE_SCHEMA, ("a", 4), ("b", 6), ("c", 1), ("d", 1)), newer_by="v"
    )
    assert collect_sorted_tuples(table.read()) == [
        ("a", 5),
        ("b", 6),
        ("c", 1),
        ("d", 1),
    ]


def test_upsert_rejects_schema_mismatch(spark, rows, tmp_path):
    table = KeyedTable(spark, tmp_path, ["k"])
    table.upsert(rows(KEY_VALUE_SCHEMA, ("a", 1)))
    with pytest.raises(ValueError):
        table.upsert(rows("k: string, v: string", ("a", "1")))


@pytest.mark.parametrize("grain", ["month", "day"])
def test_replace_days_rewrites_only_affected_partitions(spark, rows, tmp_path, grain):
    DatePartitionedTable(spark, tmp_path, "d", grain).replace(
        rows(DATE_VALUE_SCHEMA, (JAN_1, 1), (JAN_2, 2), (FEB_1, 3), (None, 4))
    )
    table = DatePartitionedTable(spark, tmp_path, "d")
    february_files = table.read_between(FEB_1, FEB_1).inputFiles()

    table.replace_days(
        rows(DATE_VALUE_SCHEMA, (JAN_1, 5), (JAN_1, 5), (FEB_1, 9)),
        rows("d: date", (JAN_1,)),
    )
    assert collect_sorted_tuples(table.read()) == [
        (None, 4),
        (JAN_1, 5),
        (JAN_1, 5),
        (JAN_2, 2),
        (FEB_1, 3),
    ]
    assert (
        len(february_files) == 1
        and table.read_between(FEB_1, FEB_1).inputFiles() == february_files
    )
    rewritten_path = table.versions.path(table.versions.current().folders[-1])
    assert collect_sorted_tuples(spark.read.parquet(rewritten_path), "d", "v") == [
        (JAN_1, 5)
    ] * 2 + [(JAN_2, 2)] * (grain == "month")

    for _ in range(2):
        table.revise(
            rows("d: date", (JAN_2,), (None,)), lambda df: df.withColumn("v", -col("v"))
        )
    assert collect_sorted_tuples(table.read_between(JAN_1, JAN_2)) == [
        (JAN_1, 5),
        (JAN_1, 5),
        (JAN_2, 2),
    ]
    assert len(table.versions.current().folders) == {"month": 3, "day": 4}[grain]

    table.replace_days(rows(DATE_VALUE_SCHEMA), rows("d: date", (JAN_2,), (FEB_1,)))
    assert collect_sorted_tuples(table.read()) == [(None, 4), (JAN_1, 5), (JAN_1, 5)]


def test_revise_rejects_rows_outside_target_dates(spark, rows, tmp_path):
    table = DatePartitionedTable(spark, tmp_path, "d")
    table.replace(rows(DATE_VALUE_SCHEMA, (JAN_1, 1)))
    with pytest.raises(ValueError):
        table.revise(table.read(), lambda df: df.withColumn("d", lit(JAN_2)))
    assert collect_sorted_tuples(table.read()) == [(JAN_1, 1)]


EDGE_CASE_TEXTS = [
    "007",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "b\r",
    " x ",
    "#no",
    "\\",
    '\\"',
    "🔥",
    "",
]


@pytest.mark.parametrize(
    "write, read",
    [(storage.write_csv, storage.read_csv), (storage.write_json, storage.read_json)],
)
def test_exports_round_trip_text_and_overwrite_previous_output(
    spark, rows, tmp_path, write, read
):
    rng = random.Random(0)
    fragments = [*EDGE_CASE_TEXTS, *map(chr, (0, 9, 0x1A, 0x85, 0x2028, 0xFEFF))]
    values = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=3)) for _ in range(2_000)
    ]
    texts_df = rows("a: string, b: string", *((value, value) for value in values))
    export_dir = write(texts_df.limit(1), tmp_path / "out", "texts")
    assert (
        write(texts_df, tmp_path / "out", "texts")
        == export_dir
        == f"{tmp_path}/out/texts"
    )
    assert collect_sorted_tuples(
        read(spark, export_dir, texts_df.schema)
    ) == collect_sorted_tuples(texts_df)


def test_failed_exports_leave_only_last_successful_output(
    spark, rows, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    (output_dir / "notes").mkdir(parents=True)
    (output_dir / "notes" / "mine.txt").write_text("keep")

    def read_part_files(directory: Path) -> str:
        return "".join(path.read_text() for path in directory.rglob("part-*.json"))

    for value in (1, 2):
        storage.write_json(rows(KEY_VALUE_SCHEMA, ("a", value)), output_dir, "pairs")
    with pytest.raises(PySparkException):
        storage.write_json(
            spark.range(1).select(raise_error("stop").cast("int")), output_dir, "pairs"
        )
    with pytest.raises(FileExistsError):
        storage.write_json(rows(KEY_VALUE_SCHEMA), output_dir, "notes")

    def fail_on_staging_move(folder, target, original_move=Folder.move_to):
        if "_draft" in folder.path:
            raise InterruptedError
        original_move(folder, target)

    monkeypatch.setattr(Folder, "move_to", fail_on_staging_move)
    with pytest.raises(InterruptedError):
        storage.write_json(rows(KEY_VALUE_SCHEMA, ("a", 3)), output_dir, "pairs")

    assert (read_part_files(output_dir), read_part_files(tmp_path / "out.retired")) == (
        '{"k":"a","v":2}\n',
        '{"k":"a","v":1}\n',
    )
    assert sorted(path.name for path in output_dir.iterdir()) == ["notes", "pairs"]
    assert (output_dir / "notes" / "mine.txt").read_text() == "keep"


def test_previous_export_is_restored_after_interrupted_swap(spark, rows, tmp_path):
    export_dir = Path(
        storage.write_json(
            rows(KEY_VALUE_SCHEMA, ("a", 1)), tmp_path / "out", "pairs.json"
        )
    )
    (tmp_path / "out.retired").mkdir()
    export_dir.rename(tmp_path / "out.retired" / "pairs.json.20250101T000000.000000")
    with pytest.raises(PySparkException):
        storage.write_json(
            spark.range(1).select(raise_error("stop").cast("int")),
            tmp_path / "out",
            "pairs.json",
        )
    assert collect_sorted_tuples(
        storage.read_json(spark, str(export_dir), "k string, v bigint")
    ) == [("a", 1)]


def test_writes_one_file_per_document(rows, tmp_path):
    documents_df = rows(
        "file_name: string, document: string",
        ("a.html", "첫 줄\n둘째 줄"),
        ("b_2.html", "b"),
    )
    export_dir = Path(
        storage.write_documents(documents_df, tmp_path / "보고서 모음", "pages")
    )
    actual = {path.name: path.read_text("utf-8") for path in export_dir.glob("*.html")}
    assert actual == {"a.html": "첫 줄\n둘째 줄\n", "b_2.html": "b\n"}


def test_run_log_rejects_concurrent_runs_and_records_outcome(spark, tmp_path):
    run_log = RunLog(spark, tmp_path)
    with run_log.exclusive() as result:
        result["rows"] = 3
        with pytest.raises(AlreadyRunning), run_log.exclusive():
            pass
    assert (
        run_log.latest()["result"] == {"rows": 3} and "finished_at" in run_log.latest()
    )

    with pytest.raises(KeyError), run_log.exclusive():
        raise KeyError("lost")
    assert (run_log.latest()["run"], run_log.latest()["error"]) == (
        2,
        "KeyError: 'lost'",
    )


def test_expired_lease_does_not_block_new_run(spark, tmp_path):
    with RunLog(spark, tmp_path).exclusive(), RunLog(
        spark, tmp_path, timedelta(0)
    ).exclusive():
        assert RunLog(spark, tmp_path).latest()["run"] == 2


def test_materialize_writes_to_shared_dir(spark):
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
