"""Capture the file scans performed by a job's Spark actions."""

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


class CapturedScans:
    """Physical ``plans`` of the captured actions and their file scans, as reported by ``explain``."""

    def __init__(self):
        self.plans = ""

    def note(self, df: DataFrame) -> None:
        with redirect_stdout(io.StringIO()) as plan:
            df.explain("formatted")
        self.plans += plan.getvalue()

    def of(self, path: str) -> list[str]:
        """Return the scans whose location contains ``path``."""
        scans = re.findall(r"\(\d+\) Scan parquet.*?ReadSchema", self.plans, re.DOTALL)
        return [
            scan for scan in scans if re.search(f"Location: .*{re.escape(path)}", scan)
        ]


@contextmanager
def noted_scans(spark: SparkSession) -> Iterator[CapturedScans]:
    """Capture the scans of every Parquet write, count and collect inside the block."""
    scans = CapturedScans()
    df_class = type(spark.range(0))

    def wrap_action(action, get_df=lambda df: df):
        def wrapper(instance, *args, **kwargs):
            scans.note(get_df(instance))
            return action(instance, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(
            DataFrameWriter,
            "parquet",
            wrap_action(DataFrameWriter.parquet, lambda writer: writer._df),
        )
        for name in ("count", "collect"):
            monkeypatch.setattr(df_class, name, wrap_action(getattr(df_class, name)))
        yield scans
