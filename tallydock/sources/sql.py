"""Run user-supplied SQL over DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_query(
    spark: SparkSession,
    sql: str,
    tables: Mapping[str, DataFrame],
    parameters: dict | None = None,
) -> DataFrame:
    """Run ``sql`` with ``tables`` available by name and ``parameters`` bound to ``:name`` markers.

    The SQL runs as a subquery, so Spark rejects statements that modify state. The tables are exposed as
    CTEs scoped to this query, so no session views are replaced or left behind.
    """
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_sql = sql.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    query = f"SELECT * FROM (\n{escaped_sql}\n)"
    return spark.sql(
        f"WITH {ctes} {query}" if tables else query.format(), args=parameters, **tables
    )


def fill_nulls_with_zero(df: DataFrame) -> DataFrame:
    """Fill numeric nulls with 0 and string nulls with '0', for tools that cannot handle nulls."""
    return df.fillna(0).fillna("0")
