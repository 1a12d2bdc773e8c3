"""JDBC database access, with atomic table loads that tolerate Spark task retries."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reviewlake.schemas import DOUBLE, TEXT, conform_to_schema, build_schema
from reviewlake.session import materialize, unique_name

URL_SETTING = "spark.reviewlake.jdbc.url"

UNSUPPORTED_VALUES = build_schema(
    table_name=TEXT, column_name=TEXT, value=TEXT, row=TEXT
)

_SQL_TYPES = {
    "smallint": "SMALLINT",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
    "date": "DATE",
}


@dataclass(frozen=True)
class Database:
    """A database at a JDBC ``url``, accessed over at most ``connections`` connections at once."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession, url: str | None = None) -> "Database":
        """Return the database at ``url`` or ``spark.reviewlake.jdbc.url``, else a new embedded one.

        An embedded database is visible only to this process, so a cluster needs an external one.
        """
        embedded_url = f"jdbc:derby:memory:{unique_name()};create=true"
        return cls(spark, url or spark.conf.get(URL_SETTING, embedded_url))

    @property
    def is_derby(self) -> bool:
        """Whether this is Derby, which has no TEXT, NaN or infinity and uses UTF-16 lengths."""
        return self.url.startswith("jdbc:derby")

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self._reader().format("jdbc").options(url=self.url, query=sql).load()

    def read(self, table: str, predicates: Sequence[str] = ("1 = 1",)) -> DataFrame:
        """Read ``table`` with one partition per predicate; ``predicates`` must be disjoint."""
        return self._reader().jdbc(self.url, table, predicates=list(predicates))

    def has(self, table: str) -> bool:
        """Return whether ``table`` exists."""
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            name = (
                table.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.lower()
            )
            namespace, _, name = name.rpartition(".")
            return metadata.getTables(None, namespace or None, name, None).next()

    def execute(self, *statements: str) -> None:
        """Run ``statements`` in one transaction."""
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(
            preferTimestampNTZ=True, fetchsize=10_000, **self.properties
        )

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


@dataclass(frozen=True)
class DatabaseTable:
    """A database table defined by ``schema``; string columns not in ``lengths`` are unbounded.

    Spark commits JDBC writes per task, so executor loss could duplicate or drop rows. Rows are
    therefore assigned IDs and written to a landing table, then deduplicated and inserted into the
    target in one transaction. Assumes a single writer.
    """

    database: Database
    name: str
    schema: StructType
    lengths: Mapping[str, int] = field(default_factory=dict)

    def create(self) -> None:
        """Create the table and its database schema if they do not exist."""
        if self.database.has(self.name):
            return
        # Derby creates a missing schema automatically.
        if (namespace := self.name.rpartition(".")[0]) and not self.database.is_derby:
            self.database.execute(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
        self.database.execute(
            f"CREATE TABLE {self.name} ({self._definition(self.lengths)})"
        )

    def too_long(self) -> dict[str, Column]:
        """Return an overflow predicate per length-limited column, using this database's units."""

        def db_length(name: str) -> Column:
            surrogate_pairs = F.regexp_count(name, F.lit(r"[\x{10000}-\x{10FFFF}]"))
            return F.length(name) + (surrogate_pairs if self.database.is_derby else 0)

        return {
            name: (db_length(name) > limit).eqNullSafe(True)
            for name, limit in self.lengths.items()
        }

    def unheld_values(self, df: DataFrame) -> DataFrame:
        """Return each value in ``df`` that the database cannot store, with its full row as JSON."""
        violations = [
            F.when(
                is_invalid, F.struct(F.lit(name), F.col(name).cast(TEXT).alias("value"))
            )
            for name, is_invalid in (self.too_long() | self._not_finite()).items()
        ]
        violation_array = F.array_compact(
            F.array(*violations).cast("array<struct<name string, value string>>")
        )
        row_json = F.to_json(F.struct(*df.columns))
        return df.select(F.lit(self.name), F.inline(violation_array), row_json).toDF(
            *UNSUPPORTED_VALUES.names
        )

    def load(self, df: DataFrame, replacing: str | None = None) -> None:
        """Insert ``df``, first deleting rows that match the SQL condition ``replacing``, if given.

        The table keeps its definition, indexes and grants, and a failed load leaves its rows
        unchanged. Numbers that the database cannot store are loaded as null.
        """
        self.create()
        sanitized_cols = {
            name: F.when(~is_invalid, F.col(name))
            for name, is_invalid in self._not_finite().items()
        }
        df = conform_to_schema(df, self.schema).withColumns(sanitized_cols)
        numbered_df = materialize(
            df.withColumn("row_id", F.monotonically_increasing_id())
        )
        database = self.database
        landing_table = f"{self.name}_landing_{unique_name()}"
        database.execute(
            f'CREATE TABLE {landing_table} ({self._definition({})}, "row_id" BIGINT)'
        )
        try:
            writer = numbered_df.write.options(
                numPartitions=database.connections, batchsize=10_000
            )
            writer.options(**database.properties).jdbc(
                database.url, landing_table, mode="append"
            )
            columns = ", ".join(f'"{name}"' for name in self.schema.names)
            insert_sql = f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {landing_table}"
            if (
                database.query(f"SELECT COUNT(*) AS n FROM {landing_table}").first()[0]
                > numbered_df.count()
            ):
                # Add the identity column after the write: in Derby, writers sharing one can fail.
                copy_id_ddl = '"copy_id" BIGINT GENERATED ALWAYS AS IDENTITY'
                database.execute(
                    f"ALTER TABLE {landing_table} ADD COLUMN {copy_id_ddl}"
                )
                dedup_sql = (
                    f'SELECT MIN("copy_id") FROM {landing_table} GROUP BY "row_id"'
                )
                insert_sql += f' WHERE "copy_id" IN ({dedup_sql})'
            delete_statements = (
                [f"DELETE FROM {self.name} WHERE {replacing}"] if replacing else []
            )
            database.execute(*delete_statements, insert_sql)
        finally:
            database.execute(f"DROP TABLE {landing_table}")

    def replace(self, df: DataFrame) -> None:
        """Overwrite all rows in the table with ``df``."""
        self.load(df, replacing="1 = 1")

    def _not_finite(self) -> dict[str, Column]:
        double_cols = [
            column.name for column in self.schema if column.dataType == DOUBLE
        ]
        return {
            name: ~(F.abs(name) < float("inf"))
            for name in double_cols
            if self.database.is_derby
        }

    def _definition(self, lengths: Mapping[str, int]) -> str:
        def sql_type(column: StructField) -> str:
            if column.name in lengths:
                return f"VARCHAR({lengths[column.name]})"
            if column.dataType == TEXT:
                return "CLOB" if self.database.is_derby else "TEXT"
            return _SQL_TYPES[column.dataType.simpleString()]

        return ", ".join(
            f'"{column.name}" {sql_type(column)}' for column in self.schema
        )
