"""Parquet tables with atomic writes that are safe to interrupt.

Appending to or overwriting a plain Parquet folder is not atomic. Here every write goes to a
new numbered subfolder, and readers see only the subfolders with Spark's `_SUCCESS` marker,
starting from the latest overwrite. A query can therefore read the table it is about to
overwrite, and a DataFrame is a snapshot of the table at read time. Each table supports one
writer at a time. Writes never delete existing files.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hayloft.concurrency import run_concurrently
from hayloft.operators.frames import row_counts
from hayloft.sources.filesystem import (
    ManagedFolder,
    list_completed_writes,
    literal_path,
    move,
    list_folder,
    read_file,
    write_file,
)
from hayloft.specs import TableSpec

Transform = Callable[[DataFrame], DataFrame]

# A row group is the smallest unit a task can read or a filter can skip, so large files get several.
ROW_GROUP_BYTES = 8 << 20

_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_written_in_this_run: dict[str, ManagedFolder] = {}


class _PartName(NamedTuple):
    """The dash-separated components of a subfolder name."""

    number: str
    mode: str
    tag: str
    attempt: str


class ParquetTable:
    """A table with a declared schema. It reads as empty until the first write."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return bool(self._parts())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch has been committed."""
        return any(part.tag == _format_batch_tag(batch_id) for part in self._parts())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes are not visible in the result."""
        return self.scan(self.live_paths())

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append rows atomically, matching columns by name, and return the written rows.

        Streams pass a `batch_id` to make the write idempotent: a batch that is already
        committed is skipped.
        """
        return self._write(df, "append", batch_id)

    def append_each(self, df: DataFrame, period: Column) -> None:
        """Commit one append per value of `period`, an expression over the table's columns.

        The rows are computed and written once, regardless of the number of periods. The appends
        are then committed one at a time, in lexicographic order of period.
        """
        staging_folder = ManagedFolder(
            self.spark, self.path, f"draft-{uuid.uuid4().hex}"
        )
        with_period = (
            df.select(*self.schema.names).to(self.schema).withColumn("_period", period)
        )
        with_period.write.option(_MARK_SUCCESS, False).partitionBy("_period").parquet(
            staging_folder.path
        )
        for name in list_folder(self.spark, staging_folder.path):
            folder = self._next_folder(self._parts(), "append", _format_batch_tag(None))
            managed_folder = ManagedFolder(self.spark, self.path, _basename(folder))
            move(self.spark, f"{staging_folder.path}/{name}", folder)
            write_file(self.spark, f"{folder}/_SUCCESS", b"")
            _written_in_this_run[folder] = managed_folder
        staging_folder.remove()

    def replace(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Overwrite the table's contents. Otherwise behaves like `append`."""
        return self._write(df, "replace", batch_id)

    def rewrite(
        self, row_filter: Transform, transform: Transform, batch_id: int | None = None
    ) -> DataFrame:
        """Rewrite only the files that contain a row matching `row_filter` (copy-on-write).

        `transform` receives all rows in those files, possibly none, and produces their
        replacements. Returns the written rows.
        """
        with_file = self.read().withColumn("_file", F.input_file_name())
        # Collects at most one row per file.
        affected_files = {
            _basename(file)
            for (file,) in row_filter(with_file).select("_file").distinct().collect()
        }
        replaced = [
            path
            for path in self._files(self.live_paths())
            if _basename(path) in affected_files
        ]
        return self._write(
            transform(self.scan(replaced)), "rewrite", batch_id, replaced=replaced
        )

    def reorganise(
        self, apply_layout: Transform, approve: Callable[[DataFrame, DataFrame], None]
    ) -> None:
        """Rewrite the whole table using `apply_layout`, unless the latest write already reorganised it.

        `approve` receives the old and new rows before the commit and may raise to abort it.
        """
        if self.exists() and self._parts()[-1].mode != "reorganise":
            existing = self.read()
            self._write(
                apply_layout(existing),
                "reorganise",
                None,
                approve=partial(approve, existing),
            )

    def clear(self) -> None:
        """Truncate the table, preserving its schema."""
        self.replace(self.scan([]))

    def highest(self, column: str) -> int:
        """Return the maximum of a key that increases across appends, or 0 for an empty table."""
        parts = self._parts()
        if not parts:
            return 0
        if parts[-1].mode == "append":
            if (
                max_value := self.scan([self._folder(parts[-1])])
                .agg(F.max(column))
                .first()[0]
            ):
                return max_value
        return self.read().agg(F.max(column)).first()[0] or 0

    def live_paths(self) -> list[str]:
        """Return the folders and files of the current snapshot, usable by any Parquet reader."""
        parts = self._parts()
        live_parts = parts[_find_latest_overwrite(parts) :]
        folders = [self._folder(part) for part in live_parts]
        manifests = [
            f"{self._folder(part)}/_replaced"
            for part in live_parts
            if part.mode == "rewrite"
        ]
        replaced = {
            name
            for path in manifests
            for name in read_file(self.spark, path).decode().split()
        }
        if not replaced:
            return folders
        return [
            path for path in self._files(folders) if _basename(path) not in replaced
        ]

    def latest_write(self, *modes: str) -> str:
        """Return the name of the latest write, optionally filtered by `modes`, or "" if there is none."""
        names = [
            "-".join(part) for part in self._parts() if not modes or part.mode in modes
        ]
        return names[-1] if names else ""

    def superseded_folders(self) -> list[str]:
        """Return the folders that a retention job may delete once no running query reads them."""
        parts = self._parts()
        return [self._folder(part) for part in parts[: _find_latest_overwrite(parts)]]

    def discard_superseded(self) -> list[str]:
        """Delete the superseded folders written by this run and return those from earlier runs."""
        for folder in self.superseded_folders():
            if managed_folder := _written_in_this_run.pop(folder, None):
                managed_folder.remove()
        return self.superseded_folders()

    def scan(self, paths: Sequence[str]) -> DataFrame:
        """Read the given folders or files, such as the `live_paths` of an earlier snapshot."""
        if paths:
            return self.spark.read.schema(self.schema).parquet(
                *map(literal_path, paths)
            )
        # limit(0) lets the optimizer eliminate joins against the empty table.
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _write(
        self,
        df: DataFrame,
        mode: str,
        batch_id: int | None,
        replaced: Sequence[str] = (),
        approve: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        parts = self._parts()
        tag = _format_batch_tag(batch_id)
        committed_folders = [self._folder(part) for part in parts if part.tag == tag]
        if batch_id is not None and committed_folders:
            return self.scan(committed_folders)
        folder = self._next_folder(parts, mode, tag)
        managed_folder = ManagedFolder(self.spark, self.path, _basename(folder))
        writer = df.select(*self.schema.names).to(self.schema).write
        if mode == "reorganise":
            writer = writer.option("parquet.block.size", ROW_GROUP_BYTES)
        writer.option(_MARK_SUCCESS, False).parquet(folder)
        written = self.scan([folder])
        if mode == "rewrite":
            write_file(
                self.spark,
                f"{folder}/_replaced",
                "\n".join(map(_basename, replaced)).encode(),
            )
        if approve:
            approve(written)
        write_file(self.spark, f"{folder}/_SUCCESS", b"")
        # Streams run indefinitely, so tracking their batches would grow the registry without bound.
        if batch_id is None:
            _written_in_this_run[folder] = managed_folder
        return written

    def _files(self, paths: Sequence[str]) -> list[str]:
        uris = self.scan(paths).inputFiles()
        return sorted("/".join([self.path, *uri.split("/")[-2:]]) for uri in uris)

    def _parts(self) -> list[_PartName]:
        return [
            _PartName(*name.split("-"))
            for name in list_completed_writes(self.spark, self.path)
        ]

    def _next_folder(self, parts: Sequence[_PartName], mode: str, tag: str) -> str:
        number = int(parts[-1].number) + 1 if parts else 1
        return self._folder(
            _PartName(f"{number:010d}", mode, tag, uuid.uuid4().hex[:8])
        )

    def _folder(self, part: _PartName) -> str:
        return f"{self.path}/{'-'.join(part)}"


def _format_batch_tag(batch_id: int | None) -> str:
    return "run" if batch_id is None else f"batch{batch_id}"


def _find_latest_overwrite(parts: Sequence[_PartName]) -> int:
    overwrite_indices = [
        index
        for index, part in enumerate(parts)
        if part.mode in ("replace", "reorganise")
    ]
    return max(overwrite_indices, default=0)


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


class Layer:
    """A set of related tables under one folder, such as the warehouse."""

    def __init__(self, spark: SparkSession, root: str, specs: Sequence[TableSpec]):
        self.spark = spark
        self.root = root
        self.specs = {spec.name: spec for spec in specs}

    def __getitem__(self, name: str) -> ParquetTable:
        return self.side_table(name, self.specs[name].schema)

    def side_table(self, name: str, schema: StructType | str) -> ParquetTable:
        """Return an auxiliary table under the layer's root, such as an audit or quarantine table."""
        return ParquetTable(self.spark, f"{self.root}/{name}", schema)

    def read(self, *names: str) -> list[DataFrame]:
        """Read the given tables and return them in the order of `names`."""
        return [self[name].read() for name in names]

    def read_all(self) -> dict[str, DataFrame]:
        """Read all of the layer's declared tables, keyed by name."""
        return {name: self[name].read() for name in self.specs}

    def reset(self) -> None:
        """Truncate every table, creating any missing ones with their declared schema."""
        run_concurrently(self.spark, [self[name].clear for name in self.specs])

    def row_counts(self) -> DataFrame:
        """Return the current row count of each table, in columns `tbl` and `rows`."""
        return row_counts(
            {spec.label: self[name].read() for name, spec in self.specs.items()}
        )
