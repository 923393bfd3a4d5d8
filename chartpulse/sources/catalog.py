"""Atomic publishing of Parquet tables: readers see all of a job's changes or none.

Jobs never overwrite published files. Each write goes to a new directory, and a small versioned
release manifest then lists the directories ("parts") that make up every table:

    <root>/releases/0000000007.json
    <root>/<table>/write=<id>/[<column>=<value>/]part-*.parquet

Creating the manifest is the commit. A job that fails earlier leaves only orphaned directories.
A catalog supports a single writer at a time and any number of readers.
"""

import json
import re
import time
from collections import defaultdict, deque
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit
from pyspark.sql.types import StructType

from chartpulse.session import run_concurrently
from chartpulse.sources.folders import Folder
from chartpulse.sources.workspace import new_workspace

MAX_PARTS = 16

_WRITE_DIR_PATTERN = re.compile(r"[^/]+/write=w[0-9a-f]{32}")


class PublishConflict(RuntimeError):
    """Another job committed first. None of this job's changes are visible; it is safe to retry."""


class MissingTable(LookupError):
    """The requested table has not been published yet."""


@dataclass
class Table:
    """A table's manifest entry: its base files and the directories written since."""

    schema: dict
    base: str | None = None
    divided_by: str | None = None
    parts: list[str] = field(default_factory=list)


def _partition_value(part: str) -> str:
    """Return the partition value in a part's path, or '' for an unpartitioned table."""
    _table, _write, *partition_dirs = part.split("/")
    return partition_dirs[0].partition("=")[2] if partition_dirs else ""


class Release:
    """A point-in-time snapshot of all tables in a catalog."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self.spark = spark
        self.folder = folder
        names = folder.names_in("releases")
        manifest = (
            json.loads(folder.read_text(f"releases/{names[-1]}")) if names else {}
        )
        self.number: int = manifest.get("number", 0)
        self.notes: dict = manifest.get("notes", {})
        self.tables = {
            name: Table(**entry) for name, entry in manifest.get("tables", {}).items()
        }
        self._bases: dict[str, DataFrame] = {}

    def read(self, name: str, divisions: Collection[str] | None = None) -> DataFrame:
        """Read a table. If `divisions` is given, other partitions are pruned before listing."""
        if name not in self.tables:
            raise MissingTable(f"{self.folder.path} has no table {name} yet")
        table = self.tables[name]
        parts = [
            p
            for p in table.parts
            if divisions is None or _partition_value(p) in divisions
        ]
        if not table.base:
            return self._read_parts(name, parts)
        base_df = self._read_base(name)
        return base_df.union(self._read_parts(name, parts)) if parts else base_df

    def read_written(self, name: str, divisions: Collection[str]) -> DataFrame:
        """Like `read`, but exclude the table's base files."""
        parts = [
            part
            for part in self.tables[name].parts
            if _partition_value(part) in divisions
        ]
        return self._read_parts(name, parts)

    def _read_base(self, name: str) -> DataFrame:
        """Read a table's base files, memoizing the DataFrame so they are listed only once."""
        if name not in self._bases:
            schema = StructType.fromJson(self.tables[name].schema)
            base_df = self.spark.read.schema(schema).parquet(self.tables[name].base)
            self._bases[name] = base_df.selectExpr(*schema.names)
        return self._bases[name]

    def _read_parts(self, name: str, parts: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self.tables[name].schema)
        if not parts:
            return (
                self.spark.range(1)
                .select(inline(array(lit(None).cast(schema))))
                .limit(0)
            )
        reader = self.spark.read.schema(schema).option(
            "basePath", self.folder.path_of(name)
        )
        return reader.parquet(*map(self.folder.path_of, parts)).selectExpr(
            *schema.names
        )


class Draft(Release):
    """The next release, not yet committed. Reads include its own staged changes."""

    def __init__(self, spark: SparkSession, folder: Folder):
        super().__init__(spark, folder)
        self.number += 1
        self.written: set[str] = set()

    def create(
        self,
        name: str,
        schema: StructType,
        base: str | None = None,
        divided_by: str | None = None,
    ) -> None:
        """Create a table if missing: empty, or as a shallow clone of the Parquet files at `base`.

        The base files are never copied or modified.
        """
        self.tables.setdefault(name, Table(schema.jsonValue(), base, divided_by))

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append `rows` to a table and return a DataFrame over the written files."""
        parts = self._write(name, rows)
        self.tables[name].parts += parts
        return self._read_parts(name, parts)

    def replace(
        self, name: str, rows: DataFrame, divided_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with `rows` and return a DataFrame over the written files."""
        self.tables[name] = Table(rows.schema.jsonValue(), divided_by=divided_by)
        return self.append(name, rows)

    def drop_column(self, name: str, column: str) -> None:
        """Drop a column from a table's schema without rewriting its files."""
        schema = self.tables[name].schema
        schema["fields"] = [
            entry for entry in schema["fields"] if entry["name"] != column
        ]

    def replace_divisions(self, name: str, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        parts = self._write(name, rows)
        overwritten = set(map(_partition_value, parts))
        table = self.tables[name]
        table.parts = [
            p for p in table.parts if _partition_value(p) not in overwritten
        ] + parts

    def merge_small_parts(
        self, name: str, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Compact small parts so that frequent appends don't accumulate small files.

        A part is rewritten only together with smaller parts totaling at least its own size, so
        large, older parts are rarely rewritten.
        """
        table = self.tables[name]
        parts_by_partition = defaultdict(list)
        for part in table.parts:
            parts_by_partition[_partition_value(part)].append(part)
        for parts in parts_by_partition.values():
            if len(parts) <= MAX_PARTS:
                continue
            sizes, parts = zip(
                *sorted((self.folder.size_of(part), part) for part in parts)
            )
            eligible = [
                i for i, total in enumerate(accumulate(sizes)) if total >= 2 * sizes[i]
            ]
            if eligible:
                small_parts = parts[: eligible[-1] + 1]
                compacted = self._write(
                    name, combine(self._read_parts(name, small_parts)).hint("rebalance")
                )
                table.parts = [
                    part for part in table.parts if part not in small_parts
                ] + compacted

    def _write(self, name: str, rows: DataFrame) -> list[str]:
        table = self.tables[name]
        write_dir = f"{name}/write=w{uuid4().hex}"
        writer = rows.selectExpr(*StructType.fromJson(table.schema).names).write
        writer.parquet(self.folder.path_of(write_dir), partitionBy=table.divided_by)
        if table.divided_by:
            parts = [
                f"{write_dir}/{partition}"
                for partition in self.folder.names_in(write_dir)
            ]
        else:
            parts = [write_dir]
        self.written.update(parts)
        return parts


class Catalog:
    """The published tables under `root`, which defaults to a new workspace directory.

    To limit storage use in long-running jobs, files that this instance wrote and later replaced are
    deleted once readers have had `grace_seconds` to finish. No other files are ever deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        grace_seconds: float = 21_600,
    ):
        self.spark = spark
        self.folder = Folder(spark, root or new_workspace(spark, "tables"))
        self._grace_seconds = grace_seconds
        self._own_files: set[str] = set()
        self._replaced: deque[tuple[float, set[str]]] = deque()

    def current(self) -> Release:
        return Release(self.spark, self.folder)

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    def replace(
        self, name: str, rows: DataFrame, divided_by: str | None = None
    ) -> DataFrame:
        """Atomically overwrite a table and return a DataFrame over the written files."""
        with self.publish() as draft:
            return draft.replace(name, rows, divided_by)

    def unlisted_folders(self) -> list[str]:
        """Return the paths of data directories that the current release doesn't reference.

        They were replaced, or belong to a failed or in-progress job. They can be deleted once no
        job is writing and readers of earlier releases have finished.
        """
        tables = self.current().tables
        referenced = {part for table in tables.values() for part in table.parts}
        partitioned_dirs = {
            part.rpartition("/")[0] for part in referenced if _partition_value(part)
        }

        def list_dir(name: str) -> list[str]:
            return [f"{name}/{entry}" for entry in self.folder.names_in(name)]

        write_dirs = [
            name
            for table in tables
            for name in list_dir(table)
            if _WRITE_DIR_PATTERN.fullmatch(name)
        ]
        parts = [
            p
            for name in write_dirs
            for p in (list_dir(name) if name in partitioned_dirs else [name])
        ]
        return [self.folder.path_of(part) for part in parts if part not in referenced]

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables in one commit and return DataFrames over the written files."""
        with self.publish() as draft:
            writes = [partial(draft.replace, name, df) for name, df in tables.items()]
            return dict(zip(tables, run_concurrently(self.spark, writes)))

    @contextmanager
    def publish(self) -> Iterator[Draft]:
        """Yield a draft and commit its changes atomically if the block exits without an error."""
        draft = Draft(self.spark, self.folder)
        initial_manifest = self._describe(draft)
        yield draft
        manifest = self._describe(draft)
        if manifest == initial_manifest:
            return
        name = f"{draft.number:010d}.json"
        if any(existing >= name for existing in self.folder.names_in("releases")):
            raise PublishConflict(
                f"{self.folder.path} changed while this job was running"
            )
        self.folder.write_new_text(f"releases/{name}", manifest)
        self._tidy(draft, f"releases/{name}")

    @staticmethod
    def _describe(draft: Draft) -> str:
        tables = {name: asdict(table) for name, table in draft.tables.items()}
        return json.dumps(
            {"number": draft.number, "notes": draft.notes, "tables": tables}
        )

    def _tidy(self, published: Draft, manifest_path: str) -> None:
        referenced = {manifest_path}.union(
            *(table.parts for table in published.tables.values())
        )
        own_files = self._own_files | published.written | {manifest_path}
        self._own_files = own_files & referenced
        now = time.monotonic()
        self._replaced.append((now, own_files - referenced))
        while self._replaced and now - self._replaced[0][0] >= self._grace_seconds:
            for name in self._replaced.popleft()[1]:
                self.folder.remove(name)
