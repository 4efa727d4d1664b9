"""Parallel JDBC reads and writes for relational database tables."""

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, percentile, when

from tickerflow.functions.numeric import finite_or_null
from tickerflow.workspace import materialize

DAY_COLUMN = "date_numeric"
MIN_TEXT_WIDTH = 64
WRITE_ATTEMPTS = 3
ROWS_PER_CALL = 10_000

_MYSQL = ("jdbc:mysql:", "jdbc:mariadb:")
_DERBY = "jdbc:derby:"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``connections`` limits how many tasks connect concurrently."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict)

    def table(self, name: str, split_on: str = DAY_COLUMN) -> "DatabaseLocation":
        """Return a table location whose reads are range-partitioned on an integer column."""
        return DatabaseLocation(self, name, split_on)

    def jdbc_options(self) -> dict[str, str]:
        """Return the connection options for Spark's JDBC source."""
        options = {
            "url": self.url,
            "user": self.user,
            "password": self.password,
            **self.options,
        }
        return {name: value for name, value in options.items() if value is not None}

    def quoted(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        quote_char = "`" if self.url.startswith(_MYSQL) else '"'
        return f"{quote_char}{column}{quote_char}"

    def renaming(self, old_name: str, new_name: str) -> str:
        """Build the SQL statement that renames a table within its schema."""
        target = (
            new_name if self.url.startswith(_MYSQL) else new_name.rpartition(".")[2]
        )
        if self.url.startswith(_DERBY):
            return f"RENAME TABLE {old_name} TO {target}"
        return f"ALTER TABLE {old_name} RENAME TO {target}"


@dataclass(frozen=True)
class DatabaseLocation:
    """A database table reference, accepted wherever a job reads or overwrites a whole table."""

    database: Database
    name: str
    split_on: str


def embedded_database(spark: SparkSession, name: str) -> Database:
    """Return an in-memory Derby database. It is process-local, so it requires a local session."""
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "Executors in other processes cannot reach an embedded database."
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return Database(f"{_DERBY}memory:{name};create=true")


class DatabaseTable:
    """Full scans and overwrites of one database table."""

    def __init__(self, spark: SparkSession, location: DatabaseLocation):
        self.spark = spark
        self.database = location.database
        self.name = location.name
        self.split_on = location.split_on

    def read(self) -> DataFrame:
        """Read the table over parallel connections, with predicate and projection pushdown."""
        column = self.database.quoted(self.split_on)
        if self.split_on == DAY_COLUMN:
            options = self.database.jdbc_options() | {"fetchsize": str(ROWS_PER_CALL)}
            predicates = self._day_ranges(column)
            return self.spark.read.jdbc(
                self.database.url, self.name, predicates=predicates, properties=options
            )
        lower, upper = self._single_row(
            f"MIN({column}) AS low, MAX({column}) AS high", self.name
        )
        reader = self._reader().options(dbtable=self.name, fetchsize=ROWS_PER_CALL)
        if lower is not None:
            reader = reader.options(
                partitionColumn=self.split_on,
                lowerBound=lower,
                upperBound=upper,
                numPartitions=self.database.connections,
            )
        return reader.load()

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table, storing NaN and infinities as null, and return its new contents.

        Rows are written to a staging table that is then renamed to the target. The input can
        therefore read from the target, and an interrupted staging write leaves the target intact.
        """
        doubles = {
            name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"
        }
        staging_table = f"{self.name}_incoming"
        self._fill(
            staging_table, materialize(df.withColumns(doubles), "database-stage")
        )
        self._swap_in(staging_table)
        return self.read()

    def row_count(self, table: str) -> int:
        """Return a table's row count, computed in the database."""
        return self._single_row("COUNT(*) AS row_count", table)[0]

    def _day_ranges(self, column: str) -> list[str]:
        """Build balanced partition predicates; gaps between years skew fixed yyyyMMdd strides."""
        query = (
            f"SELECT {column}, COUNT(*) AS row_count FROM {self.name} GROUP BY {column}"
        )
        days = self._reader().load(query=query).toDF("day", "rows")
        num_partitions = self.database.connections
        fractions = [(i + 1) / num_partitions for i in range(num_partitions)]
        quantiles = days.agg(
            percentile("day", fractions, col("rows").cast("long"))
        ).first()[0] or [0]
        end_days = days.agg(
            *(F.max(when(col("day") <= q, col("day"))) for q in quantiles)
        ).first()
        bounds = sorted(set(end_days))[:-1]
        lower_filters = ["1 = 1", *(f"{column} > {b}" for b in bounds)]
        upper_filters = [
            *(f"({column} <= {b} OR {column} IS NULL)" for b in bounds),
            "1 = 1",
        ]
        return [
            f"{lower} AND {upper}" for lower, upper in zip(lower_filters, upper_filters)
        ]

    def _fill(self, table: str, df: DataFrame) -> None:
        """Write and verify the row count, since a task retried after commit inserts duplicates."""
        string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
        width_exprs = [F.max(octet_length(name)) for name in string_columns]
        expected_count, *widths = df.agg(count("*"), *width_exprs).first()
        types = dict(df.dtypes)
        for name, width in zip(string_columns, widths):
            types[name] = f"varchar({max(width or 0, MIN_TEXT_WIDTH)})"
        writer = df.write.format("jdbc").options(
            **self.database.jdbc_options(),
            dbtable=table,
            createTableColumnTypes=", ".join(
                f"`{name}` {dtype}" for name, dtype in types.items()
            ),
            numPartitions=self.database.connections,
            batchsize=ROWS_PER_CALL,
        )
        for _ in range(WRITE_ATTEMPTS):
            writer.mode("overwrite").save()
            if self.row_count(table) == expected_count:
                return
        raise RuntimeError(
            f"{table} does not hold the {expected_count} rows written to it."
        )

    def _swap_in(self, staging_table: str) -> None:
        """Swap in the staging table. Usually atomic, but on MySQL the target is briefly missing."""
        # Not every database supports DROP TABLE IF EXISTS, so ensure the target exists first.
        placeholder = self.spark.range(0).write.format("jdbc").mode("ignore")
        placeholder.save(**self.database.jdbc_options(), dbtable=self.name)
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                statement = connection.createStatement()
                statement.execute(f"DROP TABLE {self.name}")
                statement.execute(self.database.renaming(staging_table, self.name))
                connection.commit()
            finally:
                connection.rollback()

    def _connect(self):
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.database.jdbc_options().items():
            properties.setProperty(name, value)
        return self.spark._jvm.java.sql.DriverManager.getConnection(
            self.database.url, properties
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self.database.jdbc_options())

    def _single_row(self, aggregates: str, table: str) -> tuple:
        return self._reader().load(query=f"SELECT {aggregates} FROM {table}").first()
