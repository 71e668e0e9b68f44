"""Physical stock, free stock and reserves per product, and stock allocation to pending orders."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.defaults import AS_OF
from tallydock.functions.times import start_of_day
from tallydock.operators.joins import join_lookup
from tallydock.operators.ordered_groups import OrderedGroups
from tallydock.plans.status_log.pending import pending_by_product
from tallydock.sources.inputs import InputReader
from tallydock.sources.status_log import (
    NEW,
    PENDING_STATUSES,
    PENDING_COUNTS,
    get_orders_by_current_status,
    per_product,
    get_order_placement_times,
    with_product,
)
from tallydock.workspace import materialize

# Stock service codes for the main warehouse and the two reserve types.
MAIN_WAREHOUSE = 1
FBS_RESERVE = "ФБС"
FBO_RESERVE = "ФБО"

MEASURES = ["physical", "free", "reserve_fbs", "reserve_fbo"]

_RATE_WINDOW_DAYS = 28


def build_ledger(
    inputs: InputReader, pending_counts: DataFrame, holding: tuple[str, ...] = (NEW,)
) -> DataFrame:
    """Union balances, reserves and pending orders as signed ledger entries, and sum them per product.

    The stock service does not yet reflect orders in the ``holding`` statuses, so each one moves a unit
    from free stock to the FBS reserve. ``pending_counts`` has the schema returned by ``pending_by_product``.
    """
    reserved_expr = " + ".join(
        name for name, status in PENDING_COUNTS.items() if status in holding
    )
    balances = _read_main_warehouse_balances(inputs).selectExpr(
        "product_id", "physical_quantity AS physical", "available_quantity AS free"
    )
    reserves = (
        inputs.read("stock_reserves")
        .selectExpr("product_id", "inline_outer(delivery_type_data)")
        .selectExpr(
            "product_id",
            f"if(reserve_type = '{FBS_RESERVE}', current_reserve, 0) AS reserve_fbs",
            f"if(reserve_type = '{FBO_RESERVE}', current_reserve, 0) AS reserve_fbo",
        )
    )
    orders = pending_counts.selectExpr(
        "local_vendor_code AS product_id",
        f"-({reserved_expr}) AS free",
        f"{reserved_expr} AS reserve_fbs",
    )
    entries = balances.unionByName(reserves, allowMissingColumns=True).unionByName(
        orders, allowMissingColumns=True
    )
    return entries.groupBy("product_id").agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in MEASURES)
    )


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute physical stock, free stock and FBS/FBO reserves per product, reserving stock for new orders."""
    inputs = InputReader(spark, data_dir)
    return build_ledger(inputs, pending_by_product(inputs))


def stock_ledger_all_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a conservative stock ledger that also reserves stock for orders in a technical supply."""
    inputs = InputReader(spark, data_dir)
    return build_ledger(inputs, pending_by_product(inputs), holding=PENDING_STATUSES)


def stock_days_of_cover(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Estimate how many days each product's free stock will last at the order rate of the last four weeks."""
    inputs = InputReader(spark, data_dir)
    placed_at = F.col("placed_at")
    recent_orders = get_order_placement_times(inputs.read("order_status_log")).where(
        (placed_at >= start_of_day(as_of - timedelta(days=_RATE_WINDOW_DAYS)))
        & (placed_at < start_of_day(as_of))
    )
    demand = per_product(
        recent_orders.withColumn("orders", F.lit(1)), inputs, {"orders": F.sum}
    )
    return (
        stock_ledger(spark, data_dir)
        .where("product_id IS NOT NULL")
        .join(
            demand.withColumnRenamed("local_vendor_code", "product_id"),
            "product_id",
            "left",
        )
        .selectExpr(
            "product_id",
            "free",
            "coalesce(orders, 0) AS orders_28d",
            f"{_RATE_WINDOW_DAYS} * double(greatest(free, 0)) / orders AS days_of_cover",
        )
    )


def allocate_stock_to_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new order's position in its product's FIFO queue and whether available stock covers it."""
    inputs = InputReader(spark, data_dir)
    new_orders = (
        with_product(
            get_orders_by_current_status(inputs.read("order_status_log"), [NEW]), inputs
        )
        .where("local_vendor_code IS NOT NULL")
        .selectExpr(
            "order_id", "local_vendor_code AS product_id", "since AS waiting_since"
        )
    )
    queues = OrderedGroups.of(
        materialize(new_orders, "waiting"),
        ["product_id"],
        ["waiting_since", "order_id"],
    )
    stock = (
        _read_main_warehouse_balances(inputs)
        .groupBy("product_id")
        .agg(F.sum("available_quantity").alias("available"))
    )
    return join_lookup(
        queues.with_position("queue_no").rows(), stock, ["product_id"]
    ).selectExpr(
        "order_id",
        "product_id",
        "waiting_since",
        "queue_no",
        "queue_no <= coalesce(available, 0) AS covered",
    )


def unreserved_pending_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new orders that the ledger cannot match to a stocked product, with the reason the lookup failed."""
    inputs = InputReader(spark, data_dir)
    new_orders = with_product(
        get_orders_by_current_status(inputs.read("order_status_log"), [NEW]),
        inputs,
        "left",
    )
    stocked_products = (
        inputs.read("stock_balances")
        .selectExpr("product_id AS local_vendor_code", "true AS stocked")
        .distinct()
    )
    return (
        join_lookup(new_orders, stocked_products, ["local_vendor_code"])
        .selectExpr(
            "order_id",
            "since AS waiting_since",
            "article_id",
            "local_vendor_code",
            """CASE WHEN task_id IS NULL THEN 'no_task'
                    WHEN nm_id IS NULL THEN 'no_article'
                    WHEN coalesce(local_vendor_code, '') = '' THEN 'no_code'
                    WHEN stocked IS NULL THEN 'unknown_product' END AS reason""",
        )
        .where("reason IS NOT NULL")
    )


def _read_main_warehouse_balances(inputs: InputReader) -> DataFrame:
    return inputs.read("stock_balances").where(f"warehouse_id = {MAIN_WAREHOUSE}")
