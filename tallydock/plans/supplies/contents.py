"""Extraction, grouping and validation of supply orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.numbers import cast_json_number
from tallydock.operators.components import group_connected_members
from tallydock.sinks.catalog import SUPPLY_ORDERS
from tallydock.sinks.outputs import overwrite_output, write_report
from tallydock.sources.inputs import InputReader
from tallydock.sources.orders import PRICE_COLUMNS
from tallydock.sources.responses import ARRIVAL_ORDER
from tallydock.sources.supplies import clean_supply_orders, extract_supply_order_entries
from tallydock.workspace import materialize, resolve_output_folder

# NUMERIC(10,2) overflows at 100 million roubles.
_KOPECKS_OVERFLOW_THRESHOLD = 10_000_000_000


def supply_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per order in the ingested supply contents, with its supply and account."""
    orders = clean_supply_orders(
        extract_supply_order_entries(
            InputReader(spark, data_dir).read("supply_responses")
        )
    )
    return orders.select(*ARRIVAL_ORDER, *SUPPLY_ORDERS.columns)


def linked_supply_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group supplies connected by re-shipped orders, since their acceptance acts must be reconciled together."""
    orders = extract_supply_order_entries(
        InputReader(spark, data_dir).read("supply_responses"), [], distinct=False
    )
    return group_connected_members(orders, "supply_id", "id").toDF(
        "supply_id", "group_id", "group_supplies", "group_orders"
    )


def validate_supply_orders(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate supply orders against the ``supplies_and_orders`` column types and return one row per error.

    Valid entries are written to ``clean_supply_orders``. Invalid entries are written, with their errors
    and the offending values, to ``reports/quarantined_supply_orders``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    raw_orders = extract_supply_order_entries(
        InputReader(spark, data_dir).read("supply_responses")
    )
    cleaned = clean_supply_orders(
        raw_orders.withColumn("raw", F.struct(*PRICE_COLUMNS, "created_at"))
    )
    validated = materialize(
        cleaned.select(
            *ARRIVAL_ORDER,
            *SUPPLY_ORDERS.columns,
            _build_validation_errors().alias("problems"),
        ),
        "checked",
    )

    overwrite_output(
        validated.where("size(problems) = 0").drop("problems"),
        out_dir,
        "clean_supply_orders",
    )
    quarantined = write_report(
        validated.where("size(problems) > 0"), out_dir, "quarantined_supply_orders"
    )
    return quarantined.selectExpr(*ARRIVAL_ORDER, "id", "inline(problems)").select(
        *ARRIVAL_ORDER, "column_name", "id", "problem"
    )


def _build_validation_errors() -> Column:
    """Build an array of (column_name, problem, value) errors from an entry's cleaned and ``raw`` columns."""

    def build_error(
        condition: Column, column_name: str, error_type: str, value_expr: str
    ) -> Column:
        return F.when(
            condition,
            F.expr(
                f"struct('{column_name}' AS column_name, '{error_type}' AS problem, {value_expr} AS value)"
            ),
        )

    errors = [
        build_error(F.expr(f"length({name}) > {max_length}"), name, "too_long", name)
        for name, max_length in SUPPLY_ORDERS.widths.items()
    ]
    for name in PRICE_COLUMNS:
        json_expr = f"to_json(raw.{name})"
        price = cast_json_number(f"raw.{name}", "double")
        errors.append(
            build_error(
                F.expr(f"{json_expr} != 'null'") & price.isNull(),
                name,
                "not_number",
                json_expr,
            )
        )
        if name != "scan_price":
            errors.append(
                build_error(
                    F.abs(price) >= _KOPECKS_OVERFLOW_THRESHOLD,
                    name,
                    "overflow",
                    json_expr,
                )
            )
    has_invalid_timestamp = F.expr("raw.created_at IS NOT NULL AND created_at IS NULL")
    return F.array_compact(
        F.array(
            *errors,
            build_error(
                has_invalid_timestamp, "created_at", "bad_time", "raw.created_at"
            ),
        )
    )
