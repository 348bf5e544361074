"""JDBC access to tables in an external SQL database."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from tempfile import TemporaryDirectory

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from drawhouse.sources.scratch import runs_locally
from drawhouse.sources.store import Table

SETTINGS_PREFIX = "spark.drawhouse.jdbc."


@dataclass(frozen=True)
class Database:
    """A SQL database whose JDBC driver is on the classpath.

    Attributes:
        options: Connection properties such as ``user`` and ``password``, and Spark JDBC options.
        connections: Maximum number of tasks writing to one table concurrently.
        text_type: Database type for string columns of arbitrary length.
        key_text_type: Database type for string key columns.
        primary_keys: Whether to declare primary keys. Ticket ids may differ only by a trailing
            space, so disable this if the database ignores trailing spaces and enforces its keys.
        foreign_keys: Whether to declare foreign keys. Facts may reference rejected customers, so
            enable this only if the database doesn't enforce foreign keys.
        attempts: Maximum number of write attempts per table.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    text_type: str = "VARCHAR(65535)"
    key_text_type: str = "VARCHAR(65535)"
    primary_keys: bool = True
    foreign_keys: bool = False
    attempts: int = 3

    def recreate(self, tables: Mapping[str, Table]) -> None:
        """Drop the given tables in reverse order if they exist, then create them in order."""
        existing = self.table_names()
        drops = [
            f"DROP TABLE {name}" for name in reversed(list(tables)) if name in existing
        ]
        self.execute(
            [
                *drops,
                *(self.create_statement(table, tables) for table in tables.values()),
            ]
        )

    def create_statement(self, table: Table, tables: Mapping[str, Table]) -> str:
        """Build a ``CREATE TABLE`` statement, resolving foreign keys against ``tables``."""
        definitions = []
        for name, sql_type in table.columns.items():
            if sql_type == "string":
                is_key = name == table.primary_key or name in table.refers_to
                sql_type = self.key_text_type if is_key else self.text_type
            clauses = [f'"{name}"', sql_type.upper()]
            if name in table.required:
                clauses.append("NOT NULL")
            if self.primary_keys and name == table.primary_key:
                clauses.append("PRIMARY KEY")
            if self.foreign_keys and name in table.refers_to:
                target = tables[table.refers_to[name]]
                clauses.append(f'REFERENCES {target.name} ("{target.primary_key}")')
            definitions.append(" ".join(clauses))
        return f"CREATE TABLE {table.name} ({', '.join(definitions)})"

    def fill(self, name: str, df: DataFrame) -> None:
        """Load a materialized DataFrame into an empty table, inserting each row exactly once.

        Tasks commit independently, so losing an executor just after its commit makes Spark insert
        duplicates or violate the primary key. In both cases the table is cleared and reloaded.
        """
        expected_count = df.count()
        writer = df.write.options(batchsize=10_000, numPartitions=self.connections)
        for retries_left in reversed(range(self.attempts)):
            try:
                writer.jdbc(self.url, name, "append", dict(self.options))
            except Py4JJavaError:
                if not retries_left:
                    raise
            else:
                if (
                    self.query(f'SELECT COUNT(*) AS "n" FROM {name}').first()[0]
                    == expected_count
                ):
                    return
            self.execute([f"DELETE FROM {name}"])
        raise RuntimeError(
            f"{name} never held exactly the {expected_count} rows written to it"
        )

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return the result as a DataFrame."""
        return self.spark.read.format("jdbc").load(
            url=self.url, query=sql, **self.options
        )

    def execute(self, statements: Iterable[str]) -> None:
        """Execute SQL statements that return no rows."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            for sql in statements:
                statement.execute(sql)

    def table_names(self) -> set[str]:
        """Return the lowercase names of the tables in the connection's schema."""
        names = set()
        with self._connect() as connection:
            tables = connection.getMetaData().getTables(
                None, connection.getSchema(), "%", None
            )
            while tables.next():
                names.add(tables.getString("TABLE_NAME").lower())
        return names

    def _connect(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))


@contextmanager
def configured_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by the session's ``spark.drawhouse.jdbc.*`` settings.

    The settings are Spark JDBC options, plus ``textType`` for the type of string columns. If no
    ``url`` is set, a local session falls back to a temporary Derby database for trial runs. Derby
    is embedded in the driver process, so it can't be used on a cluster.
    """
    options = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    if "url" in options:
        url = options.pop("url")
        text_type = options.pop("textType", Database.text_type)
        connections = int(options.pop("numPartitions", Database.connections))
        yield Database(
            spark, url, options, connections, text_type, key_text_type=text_type
        )
    elif runs_locally(spark):
        with embedded_database(spark) as database:
            yield database
    else:
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty embedded Derby database that is deleted when the ``with`` block exits."""
    java = spark._jvm.java
    # Derby runs in-process and only supports local paths, so it can't rely on the shared folder.
    with TemporaryDirectory(prefix="drawhouse-database-") as temp_dir:
        java.lang.System.setProperty("derby.stream.error.file", f"{temp_dir}/derby.log")
        url = f"jdbc:derby:{temp_dir}/database"
        try:
            yield Database(
                spark,
                f"{url};create=true",
                text_type="CLOB",
                key_text_type="VARCHAR(32672)",
                primary_keys=False,
            )
        finally:
            # Derby signals a successful shutdown by raising an exception.
            with suppress(Py4JJavaError):
                java.sql.DriverManager.getConnection(f"{url};shutdown=true")
