"""Tests for table specs and storage: column types, schema conformance, upserts and atomic writes."""

import random
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallydock.folders import Folder
from tallydock.sinks.spec import TableSpec, parse_column_type
from tallydock.sinks.table import DuplicateKeyError, Table
from tallydock.sinks.versioned import BatchId, VersionedTable
from tests.support.compare import assert_same_rows, collect_sorted
from tests.support.landing import create_df

PLAIN_SPEC = TableSpec(
    "things", {"id": "INTEGER", "size": "INTEGER", "note": "VARCHAR(3)"}, key=("id",)
)
ORDERED_SPEC = replace(PLAIN_SPEC, origin=("seen",), hidden={"seen": "BIGINT"})


@pytest.fixture
def batch(spark):
    return lambda *rows: create_df(
        spark, "id int, size int, note string, seen bigint", rows
    )


@pytest.mark.parametrize(
    "declared, expected",
    [
        ("numeric(10, 3)", "decimal(10,3)"),
        ("NUMERIC", "decimal(38,10)"),
        (" VARCHAR (5) ", "string"),
    ],
)
def test_declared_types_are_parsed_to_spark_types(declared, expected):
    assert parse_column_type(declared).spark_type.simpleString() == expected


@pytest.mark.parametrize(
    "declared",
    [
        "",
        " ",
        "MONEY",
        "INTEGER(4)",
        "TEXT()",
        "VARCHAR(1,2)",
        "VARCHAR(0)",
        "NUMERIC(2,3)",
        "NUMERIC(39)",
    ],
)
def test_table_spec_rejects_unsupported_types(declared):
    with pytest.raises(ValueError):
        TableSpec("things", {"value": declared})


@pytest.mark.parametrize(
    "change",
    [{"key": ("other",)}, {"origin": ("other",)}, {"columns": {}}, {"name": "../up"}],
)
def test_table_spec_rejects_invalid_definition(change):
    with pytest.raises(ValueError):
        replace(PLAIN_SPEC, **change)


def test_conform_reorders_casts_adds_and_drops_columns(spark):
    spec = TableSpec(
        "things",
        {
            "at": "TIMESTAMP",
            "price": "NUMERIC(10,2)",
            "note": "VARCHAR(2)",
            "gone": "DATE",
        },
    )
    rows = [("long", 1, 1.005, "2025-09-01 10:00:00"), (None, 2, float("nan"), None)]
    conformed = spec.conform(
        create_df(spark, "note string, extra int, price double, at string", rows)
    )
    assert (conformed.added, conformed.ignored) == (["gone"], ["extra"])
    assert collect_sorted(conformed.rows) == [
        (None,) * 4,
        (datetime(2025, 9, 1, 10), Decimal("1.01"), "long", None),
    ]


def test_upsert_without_origin_keeps_latest_write_and_always_inserts_null_keys(
    spark, out_dir, batch
):
    table = Table(spark, out_dir, PLAIN_SPEC)
    table.upsert(batch((1, 1, "a"), (1, 1, "a"), (2, 2, "b"), (None, 3, "c")))
    table.upsert(batch((2, None, "B"), (4, 4, "d"), (None, 3, "c")))
    assert collect_sorted(table.read()) == [
        (None, 3, "c"),
        (None, 3, "c"),
        (1, 1, "a"),
        (2, None, "B"),
        (4, 4, "d"),
    ]


@pytest.mark.parametrize("missing, note", [("null", None), ("keep", "a")])
def test_upsert_nulls_or_preserves_column_missing_from_batch(
    spark, out_dir, batch, missing, note
):
    table = Table(spark, out_dir, ORDERED_SPEC)
    table.upsert(batch((1, 1, "a", 1), (2, 2, "b", 1)))
    table.upsert(batch((1, None, "x", 2), (3, 3, "x", 2)).drop("note"), missing=missing)
    assert collect_sorted(table.read()) == [(1, None, note), (2, 2, "b"), (3, 3, None)]


@pytest.mark.parametrize(
    "spec, policy, twin",
    [(ORDERED_SPEC, "error", (2, 2, "b")), (PLAIN_SPEC, "last", (2, 9, "b"))],
)
def test_duplicate_key_error_rejects_entire_batch(
    spark, out_dir, batch, spec, policy, twin
):
    table = Table(spark, out_dir, spec)
    table.upsert(
        batch((1, 1, "a", 1), (None, 0, "", 1), (None, 0, "", 2)), on_duplicate=policy
    )
    with pytest.raises(DuplicateKeyError):
        table.upsert(batch((1, 5, "z"), (2, 2, "b"), twin), on_duplicate=policy)
    assert collect_sorted(table.read()) == [(None, 0, ""), (None, 0, ""), (1, 1, "a")]


def test_upsert_with_origin_is_order_independent_and_idempotent(spark, out_dir, batch):
    rng = random.Random(6)
    rows = [
        (rng.choice([None, 0, 0, 0, *range(20)]), rng.randrange(3), None, seen)
        for seen in range(120)
    ]
    expected = {(row[0], row[3] if row[0] is None else None): row[:3] for row in rows}
    rng.shuffle(rows)
    table = Table(spark, out_dir, ORDERED_SPEC)
    for batch_rows in (rows[:50], rows[40:90] * 2, rows[90:], rows[:50], []):
        table.upsert(batch(*batch_rows))
    assert_same_rows(table.read().collect(), expected.values())


def test_create_if_absent_creates_empty_table_and_skips_existing_table(
    spark, out_dir, batch
):
    table = Table(spark, out_dir, PLAIN_SPEC)
    table.create_if_absent()
    table.create_if_absent(batch((1, 1, "a")))
    assert table.read().columns == ["id", "size", "note"] and table.read().isEmpty()


def test_append_keeps_duplicate_rows_but_is_idempotent_per_batch_id(
    spark, out_dir, batch
):
    table = Table(spark, out_dir, replace(PLAIN_SPEC, key=()))
    for batch_id in (
        BatchId("a", 0),
        BatchId("a", 0),
        BatchId("b", 0),
        BatchId("a", 1),
        BatchId("a", 0),
        None,
    ):
        assert table.append(batch((1, 1, "a")).drop("size"), batch_id)[1:] == (
            ["size"],
            ["seen"],
        )
    assert collect_sorted(table.read()) == [(1, None, "a")] * 4
    with pytest.raises(ValueError):
        Table(spark, out_dir, PLAIN_SPEC).append(batch())


def test_failed_write_leaves_table_unchanged(spark, out_dir, batch, monkeypatch):
    table = Table(spark, out_dir, ORDERED_SPEC)
    table.upsert(batch((1, 1, "a", 1)))
    with pytest.raises(Exception, match="broken row"):
        table.upsert(
            batch((1, 2, "b", 2), (2, 2, "b", 2)).withColumn(
                "note", F.raise_error("broken row")
            )
        )

    def raise_storage_error(*_):
        raise OSError("storage is away")

    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(Folder, "publish_json", raise_storage_error)
        table.upsert(batch((1, 3, "c", 3)))
    assert collect_sorted(table.read()) == [(1, 1, "a")]


def test_concurrent_writer_cannot_overwrite_committed_version(spark, out_dir, batch):
    table = VersionedTable(spark, out_dir)
    table.overwrite(batch((1, 1, "a")))

    def merge_with_concurrent_append(existing_df, incoming_df):
        table.append(batch((2, 2, "b")))
        return incoming_df

    with pytest.raises(FileExistsError):
        table.merge(batch((1, 5, "z")), ["id"], merge_with_concurrent_append)
    assert collect_sorted(table.read(), "id", "size") == [(1, 1), (2, 2)]


def test_upsert_rewrites_only_files_with_matching_keys(spark, out_dir, batch):
    table = Table(spark, out_dir, ORDERED_SPEC)
    table.upsert(batch((1, 1, "a", 1), (2, 2, "b", 1)))
    initial_files = set(table.read().inputFiles())
    table.upsert(batch((3, 3, "c", 2), (4, 4, "d", 2)))
    snapshot_df = table.read()
    table.upsert(batch((4, 5, "e", 3)))

    assert initial_files < set(table.read().inputFiles())
    assert collect_sorted(snapshot_df, "size") == [(1,), (2,), (3,), (4,)]
    assert collect_sorted(table.storage.added_between(2, 3), "id", "size") == [(4, 5)]
    assert (
        len(table.storage.unused_paths(oldest_needed=3))
        == len(table.storage.unused_paths(oldest_needed=2)) + 1
    )


@pytest.mark.parametrize("key", [("id",), ("size", "id")])
def test_upsert_of_recent_keys_rewrites_at_most_two_files(
    spark, out_dir, configure, key
):
    def make_batch(start_id, seen):
        return spark.range(start_id, 40_000).selectExpr(
            "id", "id % 7 AS size", f"'{seen}' AS note", f"{seen} AS seen"
        )

    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    table = Table(spark, out_dir, replace(ORDERED_SPEC, key=key, lead="id"))
    table.upsert(make_batch(0, seen=1))
    files_before = table.storage.files()
    table.upsert(make_batch(39_600, seen=2))
    assert len(files_before) == 16 and len(files_before - table.storage.files()) <= 2
    assert collect_sorted(table.read().groupBy("note").count()) == [
        ("1", 39_600),
        ("2", 400),
    ]


def test_compaction_merges_files_and_preserves_rows(spark, out_dir, batch):
    table = VersionedTable(spark, out_dir)
    for batch_number in range(3):
        table.append(batch((batch_number, 0, "a")), BatchId("feed", batch_number))
    table.compact()
    table.append(batch((2, 0, "a")), BatchId("feed", 2))
    assert collect_sorted(table.read(), "id") == [(0,), (1,), (2,)]
    assert len(table.read().inputFiles()) == 1 and table.added_between(3, 4).isEmpty()


def test_append_rejects_schema_mismatch(spark, out_dir, batch):
    table = VersionedTable(spark, out_dir)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(batch((1, 1, "a")))
    with pytest.raises(ValueError):
        table.append(batch((1, 1, "a")).drop("size"))
