"""Warehouse table definitions: names, columns, SQL types and unique keys matching the seller's database."""

from dataclasses import replace

from tallydock.sinks.spec import TableSpec

_ENTRY_COLUMNS = {"response_id": "BIGINT", "entry_no": "INTEGER"}
_RUN_ENTRY_COLUMNS = _ENTRY_COLUMNS | {"run_id": "TEXT"}
_ACT_LINE_COLUMNS = {
    "response_id": "BIGINT",
    "workbook": "TEXT",
    "sheet_row": "INTEGER",
}
_ACT_LINE_ORIGIN = ("response_id", "document", "workbook", "sheet_row")

SUPPLIES = TableSpec(
    "supplies_data",
    {
        "closed_at": "TIMESTAMP",
        "scan_dt": "TIMESTAMP",
        "reject_dt": "TIMESTAMP",
        "destination_office_id": "INTEGER",
        "id": "VARCHAR(255)",
        "name": "TEXT",
        "created_at": "TIMESTAMP",
        "cargo_type": "INTEGER",
        "done": "BOOLEAN",
        "account": "VARCHAR(255)",
        "created_at_db": "TIMESTAMP",
    },
    key=("id",),
    origin=tuple(_ENTRY_COLUMNS),
    hidden=_RUN_ENTRY_COLUMNS,
)

SUPPLY_ORDERS = TableSpec(
    "supplies_and_orders",
    {
        "supply_id": "VARCHAR(255)",
        "scan_price": "NUMERIC",
        "order_uid": "VARCHAR(255)",
        "local_vendor_code": "VARCHAR(255)",
        "article": "VARCHAR(255)",
        "color_code": "VARCHAR(255)",
        "rid": "VARCHAR(255)",
        "created_at": "TIMESTAMP",
        "offices": "VARCHAR(255)",
        "skus": "VARCHAR(255)",
        "id": "BIGINT",
        "warehouse_id": "INTEGER",
        "nm_id": "BIGINT",
        "chrt_id": "BIGINT",
        "price": "NUMERIC(10,2)",
        "converted_price": "NUMERIC(10,2)",
        "currency_code": "INTEGER",
        "converted_currency_code": "INTEGER",
        "cargo_type": "INTEGER",
        "is_zero_order": "BOOLEAN",
        "options": "VARCHAR(255)",
        "account": "VARCHAR(255)",
    },
    key=("id",),
    origin=tuple(_ENTRY_COLUMNS),
    hidden=_ENTRY_COLUMNS,
)

TASK_STATUSES = TableSpec(
    "assembly_task_status_model",
    {
        "date": "DATE",
        "nm_id": "BIGINT",
        "local_vendor_code": "TEXT",
        "vendor_code": "TEXT",
        "id": "BIGINT",
        "supplier_status": "TEXT",
        "wb_status": "TEXT",
        "supply_id": "TEXT",
        "address": "TEXT",
        "scan_price": "NUMERIC(10,3)",
        "price": "NUMERIC(10,3)",
        "converted_price": "NUMERIC(10,3)",
        "comment": "TEXT",
        "delivery_type": "TEXT",
        "order_uid": "TEXT",
        "color_code": "TEXT",
        "rid": "TEXT",
        "created_at": "TIMESTAMP",
        "created_at_msk": "TIMESTAMP",
        "offices": "TEXT",
        "skus": "TEXT",
        "warehouse_id": "INTEGER",
        "chrt_id": "BIGINT",
        "currency_code": "INTEGER",
        "converted_currency_code": "INTEGER",
        "cargo_type": "INTEGER",
        "is_zero_order": "BOOLEAN",
        "options": "TEXT",
        "office_id": "INTEGER",
        "account": "VARCHAR(50)",
    },
    key=("id", "supplier_status", "wb_status"),
    origin=tuple(_ENTRY_COLUMNS),
    hidden=_RUN_ENTRY_COLUMNS,
)

UNFILTERED_TASK_STATUSES = replace(
    TASK_STATUSES, name="assembly_task_status_model_unfiltered"
)
SCANNED_TASK_STATUSES = replace(
    TASK_STATUSES, name="assembly_task_status_model_scanned"
)

RESHIPMENTS = TableSpec(
    "re_shipments",
    {"supply_id": "TEXT", "order_id": "BIGINT", "date": "DATE", "account": "TEXT"},
    key=("order_id", "account"),
    origin=tuple(_ENTRY_COLUMNS),
    hidden=_ENTRY_COLUMNS,
)

FBS_ACTS = TableSpec(
    "acceptance_fbs_acts_new",
    {
        "num": "INTEGER",
        "order_number": "VARCHAR(255)",
        "unit": "VARCHAR(50)",
        "sticker": "VARCHAR(255)",
        "quantity": "INTEGER",
        "document": "VARCHAR(255)",
        "document_number": "VARCHAR(50)",
        "date": "DATE",
        "account": "VARCHAR(50)",
    },
    key=("order_number", "sticker", "document_number"),
    origin=_ACT_LINE_ORIGIN,
    hidden=_ACT_LINE_COLUMNS,
    lead="document_number",
)

FBO_ACTS = TableSpec(
    "acceptance_fbo_acts_new",
    {
        "num": "INTEGER",
        "product_name": "VARCHAR(255)",
        "unit": "VARCHAR(50)",
        "barcode": "VARCHAR(50)",
        "vendor_code": "VARCHAR(50)",
        "size": "VARCHAR(50)",
        "kiz": "VARCHAR(255)",
        "box_barcode": "VARCHAR(50)",
        "quantity": "INTEGER",
        "document": "VARCHAR(255)",
        "document_number": "VARCHAR(50)",
        "date": "DATE",
        "shk_id": "BIGINT",
        "account": "VARCHAR(100)",
    },
    key=("vendor_code", "box_barcode", "document_number", "shk_id"),
    origin=_ACT_LINE_ORIGIN,
    hidden=_ACT_LINE_COLUMNS,
    lead="document_number",
)

STATUS_HISTORY = TableSpec(
    "task_status_history",
    {
        "id": "BIGINT",
        "account": "TEXT",
        "supplier_status": "TEXT",
        "wb_status": "TEXT",
        "fetched_at": "TIMESTAMP",
        "note": "TEXT",
    },
    hidden={"response_id": "BIGINT"},
)

SUPPLY_ORDER_LINKS = TableSpec(
    "supply_order_links",
    {"supply_id": "TEXT", "order_id": "BIGINT"},
    key=("supply_id", "order_id"),
)

SENT_ORDERS = TableSpec(
    "sent_orders",
    {"id": "BIGINT", "supply_id": "TEXT", "account": "TEXT"},
    key=("id",),
    origin=tuple(_ENTRY_COLUMNS),
    hidden=_ENTRY_COLUMNS,
)

# Tables maintained by the daily loads and copied to the seller's database.
WAREHOUSE_TABLES = (
    SUPPLIES,
    SUPPLY_ORDERS,
    TASK_STATUSES,
    RESHIPMENTS,
    FBS_ACTS,
    FBO_ACTS,
)

_ADDITIONAL_TABLES = (
    UNFILTERED_TASK_STATUSES,
    SCANNED_TASK_STATUSES,
    STATUS_HISTORY,
    SUPPLY_ORDER_LINKS,
    SENT_ORDERS,
)

DECLARED_TABLES = {spec.name: spec for spec in (*WAREHOUSE_TABLES, *_ADDITIONAL_TABLES)}
