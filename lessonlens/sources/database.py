"""Relational databases over JDBC: SQL Server, MySQL and Hive.

Reading pushes the caller's query down as a subquery and splits it into parallel range
reads on a numeric column, so a large table is read by many tasks at once instead of
one connection. Writing creates the target table with declared column types, inserts in
parallel batches and commits per partition. Credentials come from the caller, never
from this module; the JDBC driver of the chosen database must be on the classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# URL pattern and driver class of each supported database.
DIALECTS = {
    "sqlserver": ("jdbc:sqlserver://{host}:{port};databaseName={database}",
                  "com.microsoft.sqlserver.jdbc.SQLServerDriver"),
    "mysql": ("jdbc:mysql://{host}:{port}/{database}", "com.mysql.cj.jdbc.Driver"),
    "hive": ("jdbc:hive2://{host}:{port}/{database}", "org.apache.hive.jdbc.HiveDriver"),
}
DEFAULT_PORTS = {"sqlserver": 1433, "mysql": 3306, "hive": 10000}


@dataclass(frozen=True)
class Connection:
    """Where and how to connect. ``url`` may be given directly instead of host and port."""
    dialect: str
    database: str = ""
    host: str = "localhost"
    port: int | None = None
    user: str | None = None
    password: str | None = None
    url: str | None = None
    extra: dict = field(default_factory=dict)

    def jdbc_url(self) -> str:
        if self.url:
            return self.url
        pattern, _ = dialect_info(self.dialect)
        port = self.port or DEFAULT_PORTS[self.dialect.lower()]
        return pattern.format(host=self.host, port=port, database=self.database)

    def properties(self) -> dict:
        props = dict(self.extra)
        if self.dialect.lower() in DIALECTS:
            props.setdefault("driver", DIALECTS[self.dialect.lower()][1])
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        return props


def dialect_info(dialect: str) -> tuple[str, str]:
    """URL pattern and driver of a dialect; unknown names are rejected."""
    key = dialect.lower()
    if key not in DIALECTS:
        raise ValueError(f"unsupported database {dialect!r}; expected one of {sorted(DIALECTS)}")
    return DIALECTS[key]


@dataclass(frozen=True)
class Ranges:
    """Parallel read: ``partitions`` ranges of ``column`` between ``lower`` and ``upper``.

    The bounds only decide the range width; rows outside them are still read, by the
    first and last range.
    """
    column: str
    lower: int
    upper: int
    partitions: int


def read_database(spark: SparkSession, conn: Connection, query: str,
                  ranges: Ranges | None = None, fetch_size: int = 10_000) -> DataFrame:
    """The result of ``query`` as a DataFrame, read in parallel ranges when given."""
    props = conn.properties()
    props["fetchsize"] = str(fetch_size)
    table = f"({query}) q"
    if ranges is None:
        return spark.read.jdbc(conn.jdbc_url(), table, properties=props)
    return spark.read.jdbc(conn.jdbc_url(), table, column=ranges.column, lowerBound=ranges.lower,
                           upperBound=ranges.upper, numPartitions=ranges.partitions,
                           properties=props)


def write_database(df: DataFrame, conn: Connection, table: str, column_types: str | None = None,
                   mode: str = "overwrite", batch_size: int = 10_000,
                   max_connections: int | None = None) -> None:
    """Create (or replace) ``table`` with ``column_types`` and insert every row.

    ``max_connections`` caps the parallel writers so a large DataFrame does not open one
    connection per partition against a database that cannot take them.
    """
    if max_connections is not None and df.rdd.getNumPartitions() > max_connections:
        df = df.coalesce(max_connections)
    writer = df.write.mode(mode).option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(conn.jdbc_url(), table, properties=conn.properties())


def read_table_back(spark: SparkSession, conn: Connection, table: str) -> DataFrame:
    return spark.read.jdbc(conn.jdbc_url(), table, properties=conn.properties())
