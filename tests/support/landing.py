"""Build landing directories of input tables from hand-written test rows."""

import json
import os
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallydock.sources.inputs import SCHEMAS
from tests.support.archives import make_download_body


def create_arrow_table(schema: str, rows) -> pa.Table:
    """Create an Arrow table from tuples in schema order, or from dicts where missing columns become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


class LandingZone:
    """A directory of initially empty input tables. Each ``add`` appends one Parquet file per given table."""

    def __init__(self, base_dir: Path):
        self.path = str(base_dir)
        self._files = 0
        for name in SCHEMAS:
            Path(base_dir, f"{name}.parquet").mkdir(parents=True)

    def add(self, **tables) -> str:
        for name, rows in tables.items():
            self._files += 1
            path = Path(self.path, f"{name}.parquet", f"{self._files:04d}.parquet")
            # The streaming file source ignores hidden files and processes the rest in modification time order.
            temp_path = path.with_name(f"_{path.name}")
            mtime = 1_750_000_000 + self._files
            pq.write_table(
                (
                    rows
                    if isinstance(rows, pa.Table)
                    else create_arrow_table(SCHEMAS[name], rows)
                ),
                temp_path,
            )
            os.utime(temp_path, (mtime, mtime))
            temp_path.rename(path)
        return self.path

    def copy(self, source_dir: str, *names: str) -> str:
        return self.add(**{name: read_table(source_dir, name) for name in names})


def read_table(input_dir: str, name: str) -> pa.Table:
    return pq.read_table(Path(input_dir, f"{name}.parquet"))


def at(
    day: int, hour: int = 0, minute: int = 0, second: int = 0, micro: int = 0
) -> datetime:
    """Return a timestamp in September 2025."""
    return datetime(2025, 9, day, hour, minute, second, micro)


def make_response(
    response_id: int, endpoint: str | None, body=None, status: int = 200, **columns
) -> dict:
    """Build a raw API response row, serializing the body as JSON unless it is a string or None."""
    body_text = (
        body
        if body is None or isinstance(body, str)
        else json.dumps(body, ensure_ascii=False)
    )
    row = {
        "response_id": response_id,
        "endpoint": endpoint,
        "body": body_text,
        "http_status": status,
    }
    return {
        "run_id": "run",
        "account": "shop",
        "fetched_at": at(21, 6),
        **row,
        **columns,
    }


def make_order_page(
    response_id: int, orders: list, next_cursor: int | None = 0, **columns
) -> dict:
    """Build a page of orders. An integer is shorthand for an order with only that id."""
    entries = [{"id": order} if isinstance(order, int) else order for order in orders]
    return make_response(
        response_id, "orders", {"orders": entries, "next": next_cursor}, **columns
    )


def make_status_response(response_id: int, statuses: list[tuple], **columns) -> dict:
    entries = [
        dict(zip(("id", "supplierStatus", "wbStatus"), status)) for status in statuses
    ]
    return make_response(response_id, "statuses", {"orders": entries}, **columns)


def make_supply_page(
    response_id: int, supplies: list, next_cursor: int | None = 0, **columns
) -> dict:
    """Build a page of supplies. A string is shorthand for a supply with only that id."""
    entries = [
        {"id": supply} if isinstance(supply, str) else supply for supply in supplies
    ]
    return make_response(
        response_id, "supplies", {"supplies": entries, "next": next_cursor}, **columns
    )


def make_supply_orders_response(
    response_id: int, supply_id: str | None, orders: list, **columns
) -> dict:
    entries = [{"id": order} if isinstance(order, int) else order for order in orders]
    return make_response(
        response_id,
        "supply_orders",
        {"orders": entries},
        supply_id=supply_id,
        **columns,
    )


def make_document_list_page(
    response_id: int,
    names: list[str],
    kind="act-income-mp",
    day="2025-09-20",
    **columns,
) -> dict:
    entries = [
        {"serviceName": name, "category": kind, "creationTime": f"{day}T12:00:00Z"}
        for name in names
    ]
    return make_response(
        response_id,
        "list",
        {"data": {"documents": entries}},
        **({"category": kind} | columns),
    )


def download(response_id: int, documents: dict[str, bytes], **columns) -> dict:
    return make_response(response_id, None, make_download_body(documents), **columns)
