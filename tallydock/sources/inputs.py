"""Input tables and their explicit schemas. Schema inference is never used."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallydock.database import get_configured_database
from tallydock.folders import Folder
from tallydock.functions.times import start_of_day
from tallydock.workspace import materialize

_RESPONSE_SCHEMA = "response_id bigint, run_id string, account string, http_status int, body string, fetched_at timestamp_ntz"

SCHEMAS = {
    "order_responses": f"{_RESPONSE_SCHEMA}, endpoint string, page_cursor bigint",
    "supply_responses": f"{_RESPONSE_SCHEMA}, endpoint string, page_cursor bigint, supply_id string",
    "document_responses": (
        f"{_RESPONSE_SCHEMA}, endpoint string, category string, begin_date date, end_date date, page_offset int"
    ),
    "act_downloads": _RESPONSE_SCHEMA,
    "order_status_log": "order_id bigint, status string, created_at timestamp_ntz",
    "assembly_task": "task_id bigint, article_id bigint",
    "article": "nm_id bigint, local_vendor_code string",
    "stock_balances": "product_id string, warehouse_id int, physical_quantity bigint, available_quantity bigint",
    "stock_reserves": (
        "product_id string, delivery_type_data array<struct<reserve_type string, current_reserve bigint>>"
    ),
    "stock_sheet": "sheet_id bigint, row_idx bigint, cells array<string>",
    "supplies_data": (
        "id string, name string, account string, created_at timestamp_ntz, closed_at timestamp_ntz, "
        "scan_dt timestamp_ntz, reject_dt timestamp_ntz, destination_office_id int, cargo_type int, "
        "done boolean, created_at_db timestamp_ntz"
    ),
    "seller_accounts": "account string, has_token boolean",
}

# Formats in order of preference. JSON files contain one object or array of objects per line, matching
# the fetcher logs and stock service responses. A malformed line fails the read.
_FORMAT_OPTIONS = {"parquet": {}, "orc": {}, "json": {"mode": "FAILFAST"}}

# Tables in the seller's database, mapped to the partition column used for parallel reads.
_DATABASE_TABLES = {
    "order_status_log": "created_at",
    "assembly_task": "task_id",
    "article": "nm_id",
    "supplies_data": "created_at",
}


class InputReader:
    """Reader for input tables stored in ``data_dir`` as ``<name>.<format>``, either a file or a directory.

    Seller database tables missing from ``data_dir`` are read from the database, if one is configured.
    ``fetched_before`` excludes responses fetched on or after that date, so that a past day can be replayed.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, fetched_before: date | None = None
    ):
        self.spark = spark
        self._fetched_before = fetched_before
        self._folder = Folder(spark, data_dir)

    def names(self) -> list[str]:
        """Return the names of the available input tables."""
        return [
            name for name in SCHEMAS if self._format_of(name) or self._in_database(name)
        ]

    def read(self, name: str) -> DataFrame:
        """Read the table's current contents as a batch DataFrame."""
        file_format = self._format_of(name)
        if file_format:
            path = self._folder / f"{name}.{file_format}"
            df = self.spark.read.load(
                path, file_format, SCHEMAS[name], **_FORMAT_OPTIONS[file_format]
            )
            apply_cutoff = self._fetched_before and "fetched_at" in df.columns
            return (
                df.where(df["fetched_at"] < start_of_day(self._fetched_before))
                if apply_cutoff
                else df
            )
        if self._in_database(name):
            return self._snapshot(name)
        raise self._missing(name)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the table as a streaming file source."""
        file_format = self._format_of(name)
        if not file_format:
            raise self._missing(name)
        relative_path = f"{name}.{file_format}"
        if not self._folder.has_folder(relative_path):
            # The file source requires a directory or glob, so use a glob to match a single file.
            relative_path = f"{name}.{{{file_format}}}"
        options = _FORMAT_OPTIONS[file_format] | (
            {"maxFilesPerTrigger": max_files_per_trigger}
            if max_files_per_trigger
            else {}
        )
        return self.spark.readStream.load(
            self._folder / relative_path, file_format, SCHEMAS[name], **options
        )

    def _snapshot(self, name: str) -> DataFrame:
        """Snapshot a live database table so that every scan and task retry sees the same rows."""
        source_df = get_configured_database(self.spark).read(
            self.spark, name, split_by=_DATABASE_TABLES[name]
        )
        casts = [
            source_df[field.name].cast(field.dataType)
            for field in StructType.fromDDL(SCHEMAS[name])
        ]
        return materialize(source_df.select(*casts), name)

    def _format_of(self, name: str) -> str | None:
        return next(
            (fmt for fmt in _FORMAT_OPTIONS if self._folder.has(f"{name}.{fmt}")), None
        )

    def _in_database(self, name: str) -> bool:
        return (
            name in _DATABASE_TABLES and get_configured_database(self.spark) is not None
        )

    def _missing(self, name: str) -> FileNotFoundError:
        return FileNotFoundError(
            f"{self._folder.path} holds no table {name} as {', '.join(_FORMAT_OPTIONS)}"
        )
