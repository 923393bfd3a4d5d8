"""A keyed table in a relational database, written and read by the executors over JDBC."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chartpulse.session import is_local
from chartpulse.sources.workspace import new_workspace

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.chartpulse.database."
APPEND_ATTEMPTS = 4


@dataclass(frozen=True)
class Database:
    """Connection settings. `options` (user, password, etc.) are passed to Spark's JDBC source."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 32
    rows_per_trip: int = 10_000


def configured_database(spark: SparkSession) -> Database | None:
    """The database of the settings `spark.chartpulse.database.url`, `.user`, `.password` etc."""
    options = {
        key.removeprefix(SETTINGS_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(SETTINGS_PREFIX)
    }
    return Database(options.pop("url"), options) if "url" in options else None


def default_database(spark: SparkSession) -> Database:
    """Return the configured database, falling back to a new embedded Derby one in local mode."""
    if database := configured_database(spark):
        return database
    if not is_local(spark):
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url: executors can't reach an embedded database"
        )
    # Hadoop normalizes file:///a to file:/a. Derby would parse a leading // as a server address.
    path = spark._jvm.org.apache.hadoop.fs.Path(new_workspace(spark, "database"))
    db_dir = path.toString().removeprefix("file:")
    spark._jvm.System.setProperty("derby.stream.error.file", f"{db_dir}.log")
    return Database(f"jdbc:derby:{db_dir};create=true", max_connections=4)


@dataclass(frozen=True)
class DatabaseTable:
    """A table read in ranges of a numeric or temporal `key`. Appends need a unique numeric key."""

    spark: SparkSession
    database: Database
    name: str
    key: str

    def create(self, like: DataFrame) -> None:
        """Create the table, with the schema of `like`, and its unique index if they don't exist."""
        self._write(like.limit(0), mode="ignore")
        index_ddl = f'CREATE UNIQUE INDEX {self.name}_key ON {self.name} ("{self.key}")'
        try:
            self._reader().option("sessionInitStatement", index_ddl).load(
                dbtable=self.name
            ).take(1)
        except Py4JJavaError as error:
            if "already exists" not in str(error):
                raise

    def append(self, df: DataFrame) -> None:
        """Insert the rows whose keys are not in the table yet. Keys in `df` must be unique.

        Each task commits independently. If an executor is lost just after committing, the unique
        index rejects the retried task; the next attempt then skips those rows and writes the rest.
        """
        min_key, max_key = df.agg(F.min(self.key), F.max(self.key)).first()
        if min_key is None:
            return
        for attempt in range(1, APPEND_ATTEMPTS + 1):
            existing_df = self._read_in_parallel(min_key, max_key).where(
                col(self.key).between(min_key, max_key)
            )
            new_df = df.join(existing_df.select(self.key), self.key, "left_anti")
            try:
                # The shuffle ensures existing keys are read before the first insert takes a lock.
                self._write(
                    new_df.repartition(self.database.max_connections, self.key),
                    "append",
                )
                return
            except Py4JJavaError:
                if attempt == APPEND_ATTEMPTS:
                    raise
                log.warning(
                    "attempt %d to append to %s failed",
                    attempt,
                    self.name,
                    exc_info=True,
                )

    def read(self) -> DataFrame:
        bounds_sql = f'SELECT MIN("{self.key}") AS low, MAX("{self.key}") AS high FROM {self.name}'
        min_key, max_key = self._reader().load(query=bounds_sql).first()
        if min_key is None:
            return self._reader().load(dbtable=self.name)
        return self._read_in_parallel(min_key, max_key)

    def _options(self) -> dict[str, str]:
        batch_options = dict.fromkeys(
            ["fetchsize", "batchsize"], str(self.database.rows_per_trip)
        )
        return {"url": self.database.url, **batch_options, **self.database.options}

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._options())

    def _read_in_parallel(
        self, min_key: int | datetime, max_key: int | datetime
    ) -> DataFrame:
        return self._reader().load(
            dbtable=self.name,
            partitionColumn=self.key,
            lowerBound=min_key,
            upperBound=max_key,
            numPartitions=self.database.max_connections,
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        df.write.format("jdbc").mode(mode).save(dbtable=self.name, **self._options())
