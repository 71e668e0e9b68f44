"""Parse orders (assembly tasks, in warehouse terms) and their marketplace statuses."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.numbers import cast_json_number, to_roubles
from tallydock.functions.text import (
    flags_text,
    list_text,
    extract_product_code,
    unescape_json_unicode,
)
from tallydock.functions.times import to_moscow_time, utc_time
from tallydock.operators.page_chains import ChainRules
from tallydock.operators.picking import last_per_key
from tallydock.sources.responses import (
    ARRIVAL_ORDER,
    Fields,
    extract_paginated_records,
    trace_endpoint_pagination,
    parse_endpoint_pages,
    entries,
)

# Prices are variants because the API sometimes returns strings instead of numbers. The address stays a JSON string.
ORDER_FIELDS = Fields(
    {
        "id": "bigint",
        "nmId": "bigint",
        "chrtId": "bigint",
        "article": "string",
        "supplyId": "string",
        "address": "string",
        "scanPrice": "variant",
        "price": "variant",
        "convertedPrice": "variant",
        "comment": "string",
        "deliveryType": "string",
        "orderUid": "string",
        "colorCode": "string",
        "rid": "string",
        "createdAt": "string",
        "offices": "array<string>",
        "skus": "array<string>",
        "warehouseId": "int",
        "officeId": "int",
        "currencyCode": "int",
        "convertedCurrencyCode": "int",
        "cargoType": "int",
        "isZeroOrder": "boolean",
        "options": "map<string,boolean>",
    }
)
PRICE_COLUMNS = ("price", "converted_price", "scan_price")
STATUS_FIELDS = Fields(
    {"id": "bigint", "supplierStatus": "string", "wbStatus": "string"}
)

ORDER_PAGINATION_RULES = ChainRules(
    keys=("run_id", "account"),
    last_page="coalesce(page.next, 0) = 0",
    refusal="http_status BETWEEN 400 AND 499 AND http_status != 429",
    failure="page IS NULL",
    recovery="page IS NOT NULL",
    patience=3,
)

# Terminal marketplace order statuses.
SOLD = "sold"
CANCELED_BY_BUYER = ("canceled_by_client", "declined_by_client")
CANCELED = ("canceled", *CANCELED_BY_BUYER)
CLOSED_STATUSES = (SOLD, "defect", *CANCELED)

# Seller-side status of an order canceled by the seller.
CANCELED_BY_SELLER = "cancel"

# A marketplace status of null or the string 'NaN' is treated as missing.
HAS_STATUS = "wb_status != 'NaN'"

TASK_KEY = ["account", "id"]
_TASK_AMOUNT_TYPE = "decimal(10,3)"


def trace_order_pagination(
    responses_df: DataFrame, fields: Fields = ORDER_FIELDS
) -> DataFrame:
    """Return each distinct order page response, annotated with its pagination state."""
    return trace_endpoint_pagination(
        responses_df,
        "orders",
        f"orders {fields.list_type}, next bigint",
        ORDER_PAGINATION_RULES,
    )


def extract_order_entries(
    responses_df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Extract raw orders from accepted pages. If ``columns`` is given, only those and ``id`` are parsed."""
    fields = ORDER_FIELDS.only(None if columns is None else ["id", *columns])
    return entries(
        trace_order_pagination(responses_df, fields).where("kept"),
        "orders",
        fields,
        ["run_id", "account"],
        having="id",
    )


def parse_orders(
    responses_df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Return ``extract_order_entries`` rows with prices as integer kopecks and Unicode unescaped in the address."""
    return _cast_order_columns(extract_order_entries(responses_df, columns))


def extract_task_records(responses_df: DataFrame) -> DataFrame:
    """Union cleaned tasks from ``extract_paginated_records`` with one row per reported status."""
    tasks_df = clean_tasks(
        _cast_order_columns(
            extract_paginated_records(
                responses_df, "orders", ORDER_FIELDS, ORDER_PAGINATION_RULES
            )
        )
    )
    return tasks_df.unionByName(
        parse_statuses(responses_df, distinct=False).drop("fetched_at"),
        allowMissingColumns=True,
    )


def _cast_order_columns(orders_df: DataFrame) -> DataFrame:
    column_exprs = {
        name: cast_json_number(name, "decimal(38,0)").try_cast("bigint")
        for name in PRICE_COLUMNS
    }
    column_exprs["address"] = unescape_json_unicode(F.col("address"))
    return orders_df.withColumns(
        {name: expr for name, expr in column_exprs.items() if name in orders_df.columns}
    )


def clean_tasks(orders_df: DataFrame) -> DataFrame:
    """Convert orders to assembly tasks, cleaning whichever order columns are present."""
    cleaners = {
        "price": lambda kopecks: to_roubles(kopecks, _TASK_AMOUNT_TYPE),
        "converted_price": lambda kopecks: to_roubles(kopecks, _TASK_AMOUNT_TYPE),
        "scan_price": lambda amount: amount.try_cast(_TASK_AMOUNT_TYPE),
        "created_at": utc_time,
        "offices": list_text,
        "skus": list_text,
        "options": flags_text,
    }
    input_cols = orders_df.columns
    tasks_df = orders_df.withColumns(
        {
            name: clean(F.col(name))
            for name, clean in cleaners.items()
            if name in input_cols
        }
    )
    if "article" in input_cols:
        tasks_df = tasks_df.withColumn(
            "local_vendor_code", extract_product_code("article")
        )
    if "created_at" in input_cols:
        created_at_msk = to_moscow_time("created_at")
        tasks_df = tasks_df.withColumns(
            {"created_at_msk": created_at_msk, "date": created_at_msk.cast("date")}
        )
    return tasks_df.withColumnRenamed("article", "vendor_code")


def get_latest_tasks(
    responses_df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Return the latest cleaned record for each account and task."""
    return clean_tasks(
        last_per_key(parse_orders(responses_df, columns), TASK_KEY, ARRIVAL_ORDER)
    )


def parse_statuses(responses_df: DataFrame, *, distinct: bool = True) -> DataFrame:
    """Return one row per reported task status. See ``parse_endpoint_pages`` for ``distinct``."""
    pages_df = parse_endpoint_pages(
        responses_df, "statuses", f"orders {STATUS_FIELDS.list_type}", distinct=distinct
    )
    return entries(
        pages_df,
        "orders",
        STATUS_FIELDS,
        ["run_id", "account", "fetched_at"],
        having="id",
    )


def get_current_statuses(responses_df: DataFrame) -> DataFrame:
    """Return each task's latest valid status, so a later missing status does not override an earlier one."""
    valid_df = parse_statuses(responses_df, distinct=False).where(HAS_STATUS)
    return last_per_key(valid_df, TASK_KEY, ARRIVAL_ORDER).selectExpr(
        *TASK_KEY, "supplier_status", "wb_status", "fetched_at AS seen_at"
    )
