"""Run ad hoc SQL queries against the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tallydock.sinks.catalog import DECLARED_TABLES
from tallydock.sinks.outputs import discover_tables
from tallydock.sources.inputs import InputReader
from tallydock.sources.sql import read_query, fill_nulls_with_zero

SUPPLY_OVERVIEW_SQL = "SELECT id, account, name, destination_office_id, cargo_type, closed_at FROM supplies_data"

DAILY_ACTIVITY_SQL = """
WITH placed AS (
    SELECT order_id, CAST(min(created_at) AS DATE) AS day FROM order_status_log GROUP BY order_id
), per_card AS (
    SELECT day, article_id, count(*) AS orders
    FROM placed LEFT JOIN assembly_task ON task_id = order_id
    WHERE day IS NOT NULL
    GROUP BY day, article_id
), ordered AS (
    SELECT day, sum(orders) AS orders_placed, count(DISTINCT local_vendor_code) AS products_ordered
    FROM per_card LEFT JOIN article ON nm_id = article_id
    GROUP BY day
), opened AS (
    SELECT CAST(created_at AS DATE) AS day, count(*) AS supplies_created
    FROM supplies_data
    WHERE created_at IS NOT NULL
    GROUP BY CAST(created_at AS DATE)
)
SELECT day,
       coalesce(orders_placed, 0) AS orders_placed,
       coalesce(products_ordered, 0) AS products_ordered,
       coalesce(supplies_created, 0) AS supplies_created
FROM ordered FULL JOIN opened USING (day)
"""


def run_read_query(
    spark: SparkSession,
    data_dir: str,
    *,
    sql: str = DAILY_ACTIVITY_SQL,
    out_dir: str | None = None
) -> DataFrame:
    """Run a read-only SQL query; the default query counts orders and supplies per day.

    The query can reference the input tables and the output tables in ``out_dir``. An output table takes
    precedence over an input table with the same name.
    """
    inputs = InputReader(spark, data_dir)
    query_text = sql.lower()
    tables = _load_referenced_tables(spark, out_dir, query_text) if out_dir else {}
    tables |= {
        name: inputs.read(name)
        for name in inputs.names()
        if name in query_text and name not in tables
    }
    return read_query(spark, sql, tables)


def read_supplies_zero_filled(
    spark: SparkSession,
    data_dir: str,
    *,
    sql: str = SUPPLY_OVERVIEW_SQL,
    out_dir: str | None = None
) -> DataFrame:
    """Run a read-only SQL query and fill numeric and string nulls with zero; the default query lists supplies."""
    return fill_nulls_with_zero(
        run_read_query(spark, data_dir, sql=sql, out_dir=out_dir)
    )


def _load_referenced_tables(
    spark: SparkSession, out_dir: str, query_text: str
) -> dict[str, DataFrame]:
    """Load the top-level tables in ``out_dir`` whose names appear in ``query_text``, excluding internal columns."""
    return {
        name: (
            table.read().select(*DECLARED_TABLES[name].columns)
            if name in DECLARED_TABLES
            else table.read()
        )
        for name, table in discover_tables(spark, out_dir).items()
        if name.isidentifier() and name in query_text
    }
