"""Output directory layout: tables at the top level, alongside ``reports/`` and ``state/``."""

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallydock.folders import Folder
from tallydock.operators.joins import join_lookup
from tallydock.sinks.versioned import VersionedTable

log = logging.getLogger(__name__)

_REPORTS, _STATE = "reports/", "state/"


def overwrite_output(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Overwrite a derived table with ``df`` and return the written data."""
    table = get_output_table(df.sparkSession, out_dir, name)
    table.overwrite(df)
    log.info("wrote %s", table.path)
    return table.read()


def write_report(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write a job's quarantined rows, rejected rows or metrics to ``reports/<name>`` for manual review."""
    return overwrite_output(reduce_output_partitions(df), out_dir, _REPORTS + name)


def append_to_report(
    df: DataFrame, keys: Sequence[str], out_dir: str, name: str
) -> None:
    """Append to a cumulative report, skipping rows whose ``keys`` are already present."""
    table = get_output_table(df.sparkSession, out_dir, _REPORTS + name)
    if table.exists():
        df = join_lookup(
            df,
            table.read().select(*keys).distinct(),
            keys,
            "left_anti",
            nulls_match=True,
        )
    table.append(reduce_output_partitions(df))


def reduce_output_partitions(df: DataFrame) -> DataFrame:
    """Rebalance the small result of a large scan to avoid writing one tiny file per task."""
    return df.hint("rebalance")


def create_summary_df(
    spark: SparkSession, records: list[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a job's summary metrics."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema)))
    )


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read the current version of a table or ``reports/<name>``, including any hidden columns."""
    return get_output_table(spark, out_dir, name).read()


def get_output_table(
    spark: SparkSession, out_dir: str, name: str, sort_columns: Sequence[str] = ()
) -> VersionedTable:
    """Return the table at path ``name`` under ``out_dir``, whether or not it exists yet."""
    return VersionedTable(spark, f"{out_dir}/{name}", sort_columns)


def get_state_table(
    spark: SparkSession, out_dir: str, name: str, sort_columns: Sequence[str] = ()
) -> VersionedTable:
    """Return a table that persists job state between runs."""
    return get_output_table(spark, out_dir, _STATE + name, sort_columns)


def get_state_path(out_dir: str, name: str) -> str:
    """Return the path for job state that is not stored in a table."""
    return f"{out_dir}/{_STATE}{name}"


def discover_tables(spark: SparkSession, out_dir: str) -> dict[str, VersionedTable]:
    """Return all existing tables, including reports and state, keyed by path relative to ``out_dir``."""
    folder = Folder(spark, out_dir)
    names = [
        prefix + name
        for prefix in ("", _REPORTS, _STATE)
        for name in folder.names_in(prefix)
    ]
    return {
        name: table
        for name in names
        if (table := get_output_table(spark, out_dir, name)).exists()
    }
