"""Tests for relational database reads and upserts, using embedded databases."""

from dataclasses import replace

import duckdb
import pytest

from tallydock.database import embedded_database
from tallydock.plans.status_log.pending import pending_orders_by_vendor
from tallydock.sinks.spec import TableSpec
from tallydock.sinks.table import Table
from tallydock.sources.inputs import SCHEMAS, InputReader
from tests.support.compare import assert_same_rows, collect_sorted
from tests.support.landing import at, create_df

THINGS_SPEC = TableSpec(
    "things", {"id": "TEXT", "size": "INTEGER"}, ("id",), ("seen",), {"seen": "BIGINT"}
)


@pytest.fixture
def database(spark, out_dir):
    with embedded_database(spark, out_dir) as db:
        yield db


def load(spark, out_dir, rows, spec=THINGS_SPEC):
    table = Table(spark, out_dir, spec)
    table.upsert(create_df(spark, "id string, size int, seen bigint", rows))
    return table


def read_database_rows(spark, database, spec=THINGS_SPEC):
    return collect_sorted(database.read(spark, spec.name), *spec.columns)


def test_tables_missing_from_input_dir_fall_back_to_jdbc(
    spark, tmp_path, database, configure
):
    status_log = [(i % 7, "NEW", at(1 + i % 28, micro=i)) for i in range(60)] + [
        (9, None, None)
    ]
    tables = {
        "order_status_log": status_log,
        "assembly_task": [(-4, 1), (1, 1), (2, None)],
        "article": [(1, "a")],
    }
    for name, rows in (tables | {"supplies_data": []}).items():
        database.create_from(create_df(spark, SCHEMAS[name], rows), name)
    configure(
        {
            "spark.tallydock.jdbc.url": database.url,
            "spark.tallydock.jdbc.connections": 4,
        }
    )

    inputs = InputReader(spark, str(tmp_path))
    assert (
        inputs.names() == [*tables, "supplies_data"]
        and inputs.read("supplies_data").isEmpty()
    )
    for name, rows in tables.items():
        assert_same_rows(inputs.read(name).collect(), rows)
    assert len(inputs.read("order_status_log").inputFiles()) == 4
    assert pending_orders_by_vendor(spark, str(tmp_path)).collect() == [("a", 1, 0, 1)]
