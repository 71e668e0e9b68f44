"""Table maintenance for an output directory. Run these only while no batch or streaming job is writing to it."""

from pyspark.sql import DataFrame, SparkSession

from tallydock.sinks.outputs import discover_tables, create_summary_df
from tallydock.sinks.versioned import count_uncompacted_writes


def compact_tables(
    spark: SparkSession, out_dir: str, *, min_writes: int = 2
) -> DataFrame:
    """Compact tables with at least ``min_writes`` uncompacted writes, without waiting for auto-compaction.

    Returns the compacted tables with their file counts before and after.
    """
    results = []
    for name, table in discover_tables(spark, out_dir).items():
        if count_uncompacted_writes(table.version().parts) >= min_writes:
            files_before = len(table.files())
            table.compact()
            results.append(
                {
                    "table_name": name,
                    "files_before": files_before,
                    "files_after": len(table.files()),
                }
            )
    return create_summary_df(
        spark, results, "table_name string, files_before bigint, files_after bigint"
    )


def list_unused_files(
    spark: SparkSession, out_dir: str, *, keep_versions: int = 30
) -> DataFrame:
    """List data files not referenced by the latest ``keep_versions`` versions of each table.

    Nothing is deleted; the list is intended for the storage system's retention tooling.
    """
    unused_files = [
        {"table_name": name, "path": path}
        for name, table in discover_tables(spark, out_dir).items()
        for path in table.unused_paths(
            oldest_needed=max(table.version().number - keep_versions + 1, 1)
        )
    ]
    return create_summary_df(spark, unused_files, "table_name string, path string")
