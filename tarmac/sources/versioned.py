"""A versioned Parquet table with atomic commits.

Overwriting Parquet in place deletes before it writes: a job cannot read the table that it is
updating, and a failure mid-write loses data. Instead, each update writes to a new directory and
then commits a small numbered manifest listing the directories that make up the table::

    <table>/data/write_id=<id>/<day column>=<day>/part-....parquet
    <table>/versions/00000007.json

An update rewrites only the affected date partitions or files. When some of a directory's files are
replaced, the manifest lists the remaining ones individually. A table supports a single writer; on
a commit conflict the later commit fails rather than overwriting the earlier one.
"""

import dataclasses
import json
import uuid
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.sources.filesystem import Location, ManagedFolder
from tarmac.sources.tables import read_folders

# After this many appends, the next one compacts their small files into a single write.
MAX_LOOSE_APPENDS = 32

_WRITTEN, _APPENDED = "write_id=w", "write_id=a"


@dataclasses.dataclass(frozen=True)
class _Version:
    number: int
    schema: dict
    folders: list[str]
    batch_id: int | None

    def followed_by(self, folders: list[str], batch_id: int | None) -> "_Version":
        latest_batch_id = self.batch_id if batch_id is None else batch_id
        return _Version(self.number + 1, self.schema, folders, latest_batch_id)


_NO_VERSION = _Version(0, {}, [], None)


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct dates, sorted. Size is bounded by date range, not row count."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.split("/")[1].partition("=")[2])


class VersionedTable:
    """A table at ``path``, optionally partitioned by ``day_column`` (a non-null date).

    Every update accepts an optional streaming batch ID. A restarted stream must check
    ``has_batch`` to avoid applying an already committed batch again.
    """

    def __init__(self, spark: SparkSession, path: str, day_column: str | None = None):
        self._spark = spark
        self._data = Location(spark, f"{path}/data")
        self._versions = Location(spark, f"{path}/versions")
        self._day_column = day_column
        self._known = _NO_VERSION
        self._own_writes: dict[str, ManagedFolder] = {}

    @property
    def version(self) -> int:
        """The latest committed version number, or 0 if the table does not exist."""
        return self._latest().number

    @property
    def last_batch(self) -> int | None:
        """The ID of the last committed streaming batch, if any."""
        return self._latest().batch_id

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this streaming batch has already been committed."""
        last_batch_id = self.last_batch
        return last_batch_id is not None and batch_id <= last_batch_id

    def days(self) -> set[date]:
        """Return the dates of all non-empty partitions."""
        return {_parse_partition_date(folder) for folder in self._current().folders}

    def unused_folders(self) -> list[str]:
        """List the directories that the current version does not reference, for cleanup.

        They are safe to delete once no update is running and no reader is on an older version.
        """
        active_write_ids = {
            _parse_write_id(folder) for folder in self._current().folders
        }
        unused = [
            name
            for name in self._data.partition_names()
            if name not in active_write_ids
        ]
        return [f"{self._data.uri}/{name}" for name in unused]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the current version. If ``days`` is given, list and read only those partitions."""
        current = self._current()
        folders = [
            name
            for name in current.folders
            if days is None or _parse_partition_date(name) in days
        ]
        return self._read(current, folders)

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.version:
            self._commit(_Version(1, schema.jsonValue(), [], None))

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table's data and schema with ``df``."""
        base = dataclasses.replace(self._latest(), schema=df.schema.jsonValue())
        self._commit(base.followed_by(self._write(df), batch_id))

    def replace_days(
        self, df: DataFrame, days: Collection[date], batch_id: int | None = None
    ) -> None:
        """Atomically drop the given date partitions and add ``df``."""
        base = self._current()
        retained = [
            folder
            for folder in base.folders
            if _parse_partition_date(folder) not in days
        ]
        self._commit(base.followed_by(retained + self._write(df), batch_id))

    def files_holding(self, keys: DataFrame, days: Collection[date]) -> list[str]:
        """List the files in these partitions containing any of ``keys``. Reads only key columns."""
        file = F.substring_index(F.input_file_name(), "/", -3).alias("file")
        matched = (
            self.read(days)
            .select(*keys.columns, file)
            .join(keys, keys.columns, "left_semi")
        )
        return sorted(
            row["file"] for row in matched.select("file").distinct().collect()
        )

    def read_files(self, files: list[str]) -> DataFrame:
        """Read all rows from files returned by ``files_holding``."""
        return self._read(self._current(), files)

    def replace_files(
        self, df: DataFrame, files: list[str], batch_id: int | None = None
    ) -> None:
        """Atomically drop the given files from the table and add ``df``."""
        base = self._current()
        affected_dirs = {file.rpartition("/")[0] for file in files}.intersection(
            base.folders
        )
        child_files = {
            f"{name}/{file}"
            for name in affected_dirs
            for file in (self._data / name).child_names()
        }
        retained = child_files.union(base.folders).difference(affected_dirs, files)
        self._commit(base.followed_by(sorted(retained) + self._write(df), batch_id))

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append ``df``, periodically compacting appends. Each row is compacted at most once."""
        base = self._current()
        uncompacted = [
            folder for folder in base.folders if folder.startswith(_APPENDED)
        ]
        if len(set(map(_parse_write_id, uncompacted))) < MAX_LOOSE_APPENDS:
            folders = base.folders + self._write(df, _APPENDED)
        else:
            retained = [
                folder for folder in base.folders if not folder.startswith(_APPENDED)
            ]
            folders = retained + self._write(
                compact(self._read(base, uncompacted).unionByName(df))
            )
        self._commit(base.followed_by(folders, batch_id))

    def _read(self, version: _Version, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        return read_folders(self._spark, self._data.uri, folders, schema)

    def _write(self, df: DataFrame, prefix: str = _WRITTEN) -> list[str]:
        name = prefix + uuid.uuid4().hex
        folder = self._own_writes[name] = ManagedFolder(
            self._spark, f"{self._data.uri}/{name}"
        )
        if self._day_column is None:
            df.write.parquet(folder.uri, mode="append")
            return [name]
        # Rebalance to avoid small files while still splitting skewed partitions across tasks.
        writer = df.hint("rebalance", self._day_column).write.partitionBy(
            self._day_column
        )
        writer.parquet(folder.uri, mode="append")
        return [f"{name}/{partition}" for partition in folder.partition_names()]

    def _commit(self, version: _Version) -> None:
        temp_manifest = self._versions / f"_{uuid.uuid4().hex}"
        temp_manifest.write_text(json.dumps(dataclasses.asdict(version)))
        temp_manifest.move_to(self._note(version.number))
        previous, self._known = self._known, version
        self._remove_own_writes(in_use=previous.folders + version.folders)

    def _remove_own_writes(self, in_use: list[str]) -> None:
        """Delete this run's superseded writes, retaining the previous version for its readers."""
        for name in self._own_writes.keys() - {
            _parse_write_id(folder) for folder in in_use
        }:
            self._own_writes.pop(name).remove()

    def _note(self, version_number: int) -> Location:
        return self._versions / f"{version_number:08d}.json"

    def _latest(self) -> _Version:
        """Return the latest version.

        Version numbers are contiguous, so an exponential search avoids listing every manifest.
        """
        cached_number = number = self._known.number
        stride = 1
        while stride:
            if self._note(number + stride).exists():
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        if number != cached_number:
            self._known = _Version(**json.loads(self._note(number).read_text()))
        return self._known

    def _current(self) -> _Version:
        latest = self._latest()
        if not latest.number:
            raise FileNotFoundError(f"No table version in {self._versions.uri}")
        return latest
