"""Parse supplies, supply orders and reshipments from API responses."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.numbers import cast_json_number, to_roubles
from tallydock.functions.text import flags_text, list_text, extract_product_code
from tallydock.functions.times import utc_time
from tallydock.operators.page_chains import ChainRules
from tallydock.operators.picking import last_per_key
from tallydock.sources.orders import ORDER_FIELDS
from tallydock.sources.responses import (
    ARRIVAL_ORDER,
    Fields,
    extract_paginated_records,
    trace_endpoint_pagination,
    parse_endpoint_pages,
    entries,
    with_parsed_pages,
)

SUPPLY_FIELDS = Fields(
    {
        "closedAt": "string",
        "scanDt": "string",
        "rejectDt": "string",
        "destinationOfficeId": "int",
        "id": "string",
        "name": "string",
        "createdAt": "string",
        "cargoType": "int",
        "done": "boolean",
    }
)
_SUPPLY_TIMESTAMP_COLUMNS = ("created_at", "closed_at", "scan_dt", "reject_dt")

SUPPLY_ORDER_FIELDS = ORDER_FIELDS.only(
    set(ORDER_FIELDS.columns)
    - {"address", "comment", "delivery_type", "office_id", "supply_id"}
)

# HTTP statuses that the supply endpoints return when they reject an account.
SUPPLY_FATAL_HTTP_STATUSES = (400, 401, 403)

SUPPLY_PAGINATION_RULES = ChainRules(
    keys=("run_id", "account"),
    last_page="coalesce(array_size(page.supplies), 0) = 0 OR page.next = 0",
    refusal=f"http_status IN {SUPPLY_FATAL_HTTP_STATUSES}",
    refusal_voids=True,
    failure="http_status NOT IN (0, 200)",
    recovery="http_status = 200",
    patience=10,
)


def trace_supply_pagination(
    responses: DataFrame, fields: Fields = SUPPLY_FIELDS
) -> DataFrame:
    """Return the deduplicated supply page responses with their pagination state."""
    return trace_endpoint_pagination(
        responses,
        "supplies",
        f"supplies {fields.list_type}, next bigint",
        SUPPLY_PAGINATION_RULES,
    )


def parse_supplies(
    responses: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Return one typed row per supply on accepted pages. If ``columns`` is given, parse only those and ``id``."""
    fields = SUPPLY_FIELDS.only(None if columns is None else ["id", *columns])
    pages = trace_supply_pagination(responses, fields).where("kept")
    supplies = entries(pages, "supplies", fields, ["run_id", "account"], having="id")
    return supplies.withColumns(
        {
            name: utc_time(F.col(name))
            for name in _SUPPLY_TIMESTAMP_COLUMNS
            if name in fields.columns
        }
    )


def extract_supply_records(responses: DataFrame) -> DataFrame:
    """Apply ``extract_paginated_records`` to supply pages and parse the timestamp columns."""
    records = extract_paginated_records(
        responses, "supplies", SUPPLY_FIELDS, SUPPLY_PAGINATION_RULES
    )
    return records.withColumns(
        {name: utc_time(F.col(name)) for name in _SUPPLY_TIMESTAMP_COLUMNS}
    )


def get_current_supplies(
    responses: DataFrame, existing_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``id`` and ``columns`` from each supply's latest fetched record, falling back to its existing row."""
    fetched_df = parse_supplies(responses, columns).select(
        "id", *columns, *ARRIVAL_ORDER
    )
    combined_df = fetched_df.unionByName(
        existing_df.select("id", *columns), allowMissingColumns=True
    )
    return last_per_key(combined_df, ["id"], ARRIVAL_ORDER).drop(*ARRIVAL_ORDER)


def extract_supply_order_entries(
    responses: DataFrame,
    columns: Collection[str] | None = None,
    *,
    distinct: bool = True,
) -> DataFrame:
    """Extract raw supply orders, with the supply and account that they were fetched for."""
    fields = SUPPLY_ORDER_FIELDS.only(None if columns is None else ["id", *columns])
    pages = parse_endpoint_pages(
        responses, "supply_orders", f"orders {fields.list_type}", distinct=distinct
    )
    return entries(pages, "orders", fields, ["supply_id", "account"], having="id")


def clean_supply_orders(orders: DataFrame) -> DataFrame:
    """Clean whichever columns from ``extract_supply_order_entries`` are present."""

    def parse_price(value):
        return to_roubles(cast_json_number(value, "decimal(18,2)"), "decimal(10,2)")

    cleaners = {
        "price": parse_price,
        "converted_price": parse_price,
        "scan_price": lambda value: cast_json_number(value, "decimal(38,10)"),
        "created_at": utc_time,
        "offices": list_text,
        "skus": list_text,
        "options": flags_text,
    }
    input_columns = orders.columns
    cleaned_columns = {
        name: clean(F.col(name))
        for name, clean in cleaners.items()
        if name in input_columns
    }
    if "article" in input_columns:
        cleaned_columns["local_vendor_code"] = extract_product_code("article")
    return orders.withColumns(cleaned_columns)


def get_latest_sent_orders(
    responses: DataFrame, keys: Sequence[str], columns: Collection[str] = ()
) -> DataFrame:
    """Return the latest supply order record per ``keys``, with its columns cleaned."""
    sent_orders = extract_supply_order_entries(responses, columns, distinct=False)
    return clean_supply_orders(last_per_key(sent_orders, keys, ARRIVAL_ORDER)).drop(
        *ARRIVAL_ORDER
    )


def parse_reshipments(responses: DataFrame) -> DataFrame:
    """Parse object or array bodies into one row per order reported for reshipment, without deduplicating.

    ``entry_no`` is continuous across the objects of an array body. Entries are parsed as maps because a struct
    cannot distinguish an empty object, which is skipped, from one whose values are null.
    """
    successful_responses = responses.where(
        "endpoint = 'reshipments' AND http_status = 200"
    )
    return (
        with_parsed_pages(successful_responses, "orders array<map<string,string>>")
        .selectExpr(
            "*",
            "posexplode_outer(flatten(array_compact(pages.orders))) AS (entry_index, entry)",
        )
        .where("size(entry) > 0")
        .selectExpr(
            "response_id",
            "entry_index + 1 AS entry_no",
            "entry['supplyId'] AS supply_id",
            "try_cast(entry['orderId'] AS bigint) AS order_id",
            "cast(fetched_at AS date) AS date",
            "account",
        )
    )
