"""JDBC access to the seller's relational database."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Spark config prefix for the connection settings: url, user, password and connections.
JDBC_SETTINGS = "spark.tallydock.jdbc"

DEFAULT_CONNECTIONS = 8


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, with helpers to read and write tables.

    Attributes:
        url: a PostgreSQL or Derby JDBC URL.
        properties: connection properties, such as user and password.
        most_connections: maximum number of tasks that may read or write one table concurrently.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    most_connections: int = DEFAULT_CONNECTIONS

    @contextmanager
    def connect(self, spark: SparkSession) -> Iterator[Connection]:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        jdbc_connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            yield Connection(jdbc_connection)
        finally:
            jdbc_connection.close()

    def read(
        self, spark: SparkSession, table_name: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table, in parallel range partitions if ``split_by`` names an integer or timestamp column."""
        table = f'"{table_name}"'
        properties = {
            **self.properties,
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
        }
        predicates = None
        if split_by:
            column = f'"{split_by}"'
            bounds_query = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}) AS ends"
            low, high = spark.read.jdbc(
                self.url, bounds_query, properties=properties
            ).first()
            predicates = _build_partition_predicates(
                column, low, high, self.most_connections
            )
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def create_from(self, df: DataFrame, table_name: str) -> None:
        """Write ``df`` to a new table. Task retries may produce duplicate rows."""
        writer = df.write.option("numPartitions", self.most_connections)
        writer.jdbc(self.url, f'"{table_name}"', properties=dict(self.properties))


class Connection:
    """Thin JDBC connection wrapper for operations outside Spark's reader and writer."""

    def __init__(self, jdbc_connection):
        self._jdbc = jdbc_connection

    def execute(self, sql: str, *parameters) -> int | None:
        """Execute a statement. For a query, return the first column of the first row."""
        statement = self._jdbc.prepareStatement(sql)
        try:
            for index, value in enumerate(parameters, start=1):
                statement.setObject(index, value)
            if statement.execute() and (result_set := statement.getResultSet()).next():
                return result_set.getObject(1)
            return None
        finally:
            statement.close()

    def count_rows(self, table_name: str) -> int:
        return self.execute(f'SELECT COUNT(*) FROM "{table_name}"')

    def has_table(self, name: str) -> bool:
        result_set = self._jdbc.getMetaData().getTables(
            None, self._jdbc.getSchema(), name, None
        )
        try:
            return result_set.next()
        finally:
            result_set.close()

    @contextmanager
    def transaction(self) -> Iterator[None]:
        self._jdbc.setAutoCommit(False)
        try:
            yield
            self._jdbc.commit()
        except BaseException:
            self._jdbc.rollback()
            raise
        finally:
            self._jdbc.setAutoCommit(True)


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database configured in the Spark session, or None if no URL is set."""

    def get_setting(name: str) -> str | None:
        return spark.conf.get(f"{JDBC_SETTINGS}.{name}", None)

    if not get_setting("url"):
        return None
    credentials = {
        name: get_setting(name) for name in ("user", "password") if get_setting(name)
    }
    return Database(
        get_setting("url"),
        credentials,
        int(get_setting("connections") or DEFAULT_CONNECTIONS),
    )


@contextmanager
def embedded_database(spark: SparkSession, folder: str) -> Iterator[Database]:
    """Yield a test Derby database in ``folder``. Derby ships with Spark, but only this process can access it."""
    master = spark.sparkContext.master
    location = urlparse(folder)
    if not (
        master == "local" or master.startswith("local[")
    ) or location.scheme not in ("", "file"):
        raise RuntimeError(
            f"set {JDBC_SETTINGS}.url to a database that the executors can reach"
        )
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{location.path}/database.log"
    )
    url = f"jdbc:derby:{location.path}/database"
    try:
        yield Database(f"{url};create=true")
    finally:
        # Derby signals a clean shutdown by raising an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};shutdown=true")


def _build_partition_predicates(
    column: str,
    low: int | datetime | None,
    high: int | datetime | None,
    num_partitions: int,
) -> list[str] | None:
    """Build disjoint predicates that cover all rows, including nulls and rows inserted outside the measured bounds."""
    if low == high or num_partitions < 2:
        return None
    split_points = sorted(
        {low + (high - low) * i // num_partitions for i in range(1, num_partitions)}
    )
    literals = [
        f"'{point}'" if isinstance(point, datetime) else point for point in split_points
    ]
    inner_predicates = [
        f"{column} >= {start} AND {column} < {stop}"
        for start, stop in pairwise(literals)
    ]
    return [
        f"{column} < {literals[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {literals[-1]}",
    ]
