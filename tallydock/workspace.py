"""Manage shared working storage that is accessible to all executors and survives executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallydock.folders import ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_current_scratch: ContextVar[ScratchFolder | None] = ContextVar("scratch", default=None)

# Folders for results materialized outside any scratch space, keyed by application id and workspace root.
_application_scratch_cache: dict[tuple[str, str], ScratchFolder] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may go without the setting. It gets a temporary folder, which is
    removed when the process ends. The session's own settings are never changed.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_temp_folder()


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return the folder for a job's tables: ``out_dir`` if given, otherwise a new unique path."""
    return (
        str(out_dir).rstrip("/")
        if out_dir
        else f"{_get_workspace_root(spark)}/output-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the Parquet copy
    supports column pruning and gives the planner accurate size statistics for choosing join strategies. The
    copy is deleted when the enclosing ``scratch_space`` exits, or otherwise when the application ends.
    """
    spark = rows.sparkSession
    path = (
        _current_scratch.get() or _get_application_scratch(spark)
    ) / f"{label}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate results that this thread materialized inside the block.

    DataFrames created inside the block must not be used after it. Tables in an output folder are not affected.
    """
    scratch = ScratchFolder(spark, _get_workspace_root(spark))
    token = _current_scratch.set(scratch)
    try:
        yield
    finally:
        _current_scratch.reset(token)
        scratch.discard()


def _get_workspace_root(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/tallydock"


def _get_application_scratch(spark: SparkSession) -> ScratchFolder:
    cache_key = (spark.sparkContext.applicationId, _get_workspace_root(spark))
    if cache_key not in _application_scratch_cache:
        _application_scratch_cache[cache_key] = scratch = ScratchFolder(
            spark, _get_workspace_root(spark)
        )
        scratch.discard_at_exit()
    return _application_scratch_cache[cache_key]


@cache
def _get_temp_folder() -> str:
    folder = tempfile.TemporaryDirectory(
        prefix="tallydock-", ignore_cleanup_errors=True
    )
    atexit.register(folder.cleanup)
    return folder.name
