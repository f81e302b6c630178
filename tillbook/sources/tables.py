"""An atomic commit protocol that keeps Parquet tables consistent when a job is interrupted.

Spark cannot delete from a Parquet table, and an overwrite removes the old rows before the new ones
are durable. Writes here therefore never modify existing files. Each creates a new data directory,
followed by a small numbered manifest listing the directories that now make up the table::

    dept_sales/data/<write>/period=202306/part-*.parquet
    dept_sales/versions/00000007.json

Until that manifest exists, readers see the previous version. The manifest also records committed
batches, so retrying a batch after a failure is idempotent.

Concurrency control is optimistic: if another writer commits first, the write is committed on top
of their version, unless they modified the rows it read. Unreferenced directories are deleted only
by the run that wrote them; ``unused_folders`` lists the rest for the deployment's retention policy.
"""

import json
from collections import Counter, deque
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.session import create_small_df
from tillbook.sources.folders import Folder
from tillbook.sources.layouts import PARTITION_COLUMN, Layout

# Retain a replaced directory for this many further commits, as queries may still be reading it.
GRACE_VERSIONS = 10

# A write task sorts its rows by partition value, which takes over ten times their Parquet size.
REWRITE_TASK_BYTES = 16 * 1024**2

# Partition values to select; None selects the whole table.
Periods = Collection[int] | None


class TableMissingError(LookupError):
    """The table was never created, or has been dropped."""


class TableExistsError(ValueError):
    """A table with that name already exists."""


class WriteConflictError(RuntimeError):
    """A concurrent writer modified the rows that this write read. The write was not committed."""


class StreamResetError(RuntimeError):
    """A stream lost its checkpoint, so its batch numbers no longer match the committed ones."""


@dataclass(frozen=True)
class Batch:
    """An idempotency key that ensures a table commits a write only once.

    Batch numbers must increase within each source. Streams also pass their checkpoint ID as ``run``.
    """

    source: str
    number: int = 0
    run: str | None = None


@dataclass(frozen=True)
class _Version:
    """A table snapshot. If ``schema`` is None, the table does not exist."""

    number: int = 0
    generation: int = 0
    schema: StructType | None = None
    layout: Layout = Layout.FLAT
    folders: Sequence[str] = ()
    batches: dict[str, int] = field(default_factory=dict)
    runs: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> "_Version":
        manifest = json.loads(text)
        schema = manifest["schema"] and StructType.fromJson(manifest["schema"])
        return cls(
            **manifest | {"schema": schema, "layout": Layout(manifest["layout"])}
        )

    def to_json(self) -> str:
        return json.dumps(vars(self), default=StructType.jsonValue)

    def anew(
        self, schema: StructType | None, layout: Layout = Layout.FLAT
    ) -> "_Version":
        return _Version(
            self.number, self.number, schema and schema.toNullable(), layout
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(self.schema.names).to(self.schema)

    def includes(self, batch: Batch | None) -> bool:
        if batch and batch.run and self.runs.get(batch.source, batch.run) != batch.run:
            raise StreamResetError(
                f"The stream {batch.source} wrote here from another checkpoint."
                " Restore that checkpoint, or reload the table to start over."
            )
        return batch is not None and self.batches.get(batch.source, -1) >= batch.number

    def folders_of(self, periods: Periods) -> list[str]:
        if periods and self.layout == Layout.FLAT:
            raise ValueError("A flat table has no periods")
        return sorted(
            f
            for f in self.folders
            if periods is None or _parse_partition_value(f) in periods
        )

    def changed(
        self, removed: Sequence[str], added: Sequence[str], batch: Batch | None
    ) -> "_Version":
        return replace(
            self,
            folders=[*sorted(set(self.folders) - set(removed)), *added],
            batches=self.batches | ({batch.source: batch.number} if batch else {}),
            runs=self.runs | ({batch.source: batch.run} if batch and batch.run else {}),
        )


def _parse_partition_value(folder: str) -> int | None:
    _, separator, value = folder.rpartition(f"/{PARTITION_COLUMN}=")
    return int(value) if separator else None


class Table:
    """A versioned Parquet table with a declared schema, stored in its own directory."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        self._known = _Version()
        self._retired: deque[set[str]] = deque()

    def exists(self) -> bool:
        """Return whether the table has been created and not since dropped."""
        return self._latest().schema is not None

    def has_taken(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        return self._latest().includes(batch)

    def last_taken(self, source: str) -> int | None:
        """Return the number of the last batch committed from ``source``."""
        return self._latest().batches.get(source)

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location. Recreating the table resets the checkpoint."""
        return self._folder.path(f"streams/{self._live().generation}/{stream_name}")

    def create(
        self, schema: StructType, layout: Layout = Layout.FLAT, if_absent: bool = False
    ) -> None:
        """Create an empty table with all columns nullable."""
        latest = self._latest()
        with suppress(FileExistsError):
            if latest.schema is None:
                return self._publish(latest, latest.anew(schema, layout))
        if not if_absent:
            raise TableExistsError(
                f"There is already a table at {self._folder.location}"
            )

    def drop(self, if_present: bool = False) -> None:
        """Drop the table, including its rows and its record of committed batches."""
        if self.exists() or not if_present:
            version = self._live()
            self._publish(version, version.anew(None))
            self._remove_retired(keep=0)

    def read(self, periods: Periods = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the partitions in ``periods``."""
        version = self._live()
        return self._rows(version, version.folders_of(periods))

    def periods(self) -> set[int]:
        """Return the values of all non-empty partitions. An unpartitioned table has none."""
        return set(map(_parse_partition_value, self._latest().folders)) - {None}

    def periods_of(self, rows: DataFrame) -> set[int] | None:
        """Return the partition values of ``rows``, or None (all) if they lack the source column."""
        layout = self._live().layout
        if layout.column not in rows.columns:
            return None
        return {
            period for (period,) in rows.select(layout.period()).distinct().collect()
        }

    def changes_since(self, number: int | None, layout: Layout) -> tuple[int, Periods]:
        """Return the current version number and the partitions changed since version ``number``.

        The partitions are None (all) unless both versions use ``layout``.
        """
        current = self._live()
        previous = self._version(number) if number else _Version()
        if not current.layout == previous.layout == layout:
            return current.number, None
        return current.number, set(
            map(_parse_partition_value, set(current.folders) ^ set(previous.folders))
        )

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append rows, matching columns by name. Rows are not deduplicated."""
        version = self._live()
        if not version.includes(batch):
            new_folders = self._write(
                version, version.layout.grouped(version.conform(rows))
            )
            self._commit(version, (), (), new_folders, batch)

    def overwrite(self, rows: DataFrame, layout: Layout = Layout.FLAT) -> None:
        """Atomically create or replace the table with the data and schema of ``rows``."""
        latest = self._latest()
        target = latest.anew(rows.schema, layout)
        self._publish(
            latest, target.changed((), self._write(target, layout.grouped(rows)), None)
        )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        periods: Periods = None,
        batch: Batch | None = None,
        adding: DataFrame | None = None,
        regroup: bool = True,
        verify: Callable[[DataFrame, DataFrame], None] | None = None,
    ) -> None:
        """Atomically apply ``transform`` to the existing rows and append ``adding``.

        If ``periods`` is given, only those partitions are read and rewritten, so the cost scales
        with the affected partitions rather than the full history. A transform that does not shuffle
        leaves the rows clustered by partition and can disable ``regroup``. ``verify`` receives the
        rows read and the rows written before the commit, and can raise an exception to abort it.
        """
        version = self._live()
        if version.includes(batch):
            return
        old_folders = version.folders_of(periods)
        apply_layout = version.layout.grouped if regroup else version.layout.labelled
        existing_df = self._rows_in_slices(version, old_folders)
        output_df = apply_layout(version.conform(transform(existing_df)))
        if adding is not None:
            output_df = output_df.union(version.layout.grouped(version.conform(adding)))
        new_folders = self._write(version, output_df)
        if verify:
            verify(existing_df, self._rows(version, new_folders))
        self._commit(version, periods, old_folders, new_folders, batch)

    def compact(self, layout: Layout | None = None) -> None:
        """Compact small files in partitions that span multiple writes.

        The whole table is rewritten if it is unpartitioned or its layout changes.
        """
        version = self._live()
        target = replace(version, layout=layout or version.layout)
        if target.layout == version.layout != Layout.FLAT:
            write_counts = Counter(map(_parse_partition_value, version.folders))
            if fragmented := {
                period for period, count in write_counts.items() if count > 1
            }:
                self.rewrite(lambda rows: rows, fragmented)
            return
        df = self._rows(version, version.folders)
        is_flat = target.layout is Layout.FLAT
        new_folders = self._write(
            target, df.hint("rebalance") if is_flat else target.layout.grouped(df)
        )
        self._publish(version, target.changed(version.folders, new_folders, None))

    def file_counts(self) -> dict[int | None, int]:
        """Count the data files per partition. An unpartitioned table uses the single key None."""
        counts = Counter()
        for folder in self._live().folders:
            counts[_parse_partition_value(folder)] += len(self._folder.names(folder))
        return dict(counts)

    def unused_folders(self) -> list[str]:
        """List directories orphaned by replaced data or uncommitted writes.

        Call this only when no job is writing to the table.
        """
        referenced = set(self._latest().folders)
        parent_dirs = {folder.rpartition("/")[0] for folder in referenced}
        candidates = []
        for write_dir in (f"data/{name}" for name in self._folder.names("data")):
            candidates += (
                self._periods_in(write_dir) if write_dir in parent_dirs else [write_dir]
            )
        return [
            self._folder.path(folder)
            for folder in candidates
            if folder not in referenced
        ]

    def consume(
        self, process: Callable[[DataFrame], None], periods: Periods = None
    ) -> None:
        """Pass the rows in ``periods`` to ``process``, then delete them. Later appends are kept."""
        version = self._live()
        if folders := version.folders_of(periods):
            process(self._rows(version, folders))
            self._commit(version, (), folders, ())

    def _save(self, rows: DataFrame, layout: Layout, path: str) -> None:
        rows.write.parquet(
            path, partitionBy=None if layout is Layout.FLAT else PARTITION_COLUMN
        )

    def _rows(self, version: _Version, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_small_df(self.spark, [], version.schema)
        return self.spark.read.schema(version.schema).parquet(
            *map(self._folder.path, folders)
        )

    def _rows_in_slices(self, version: _Version, folders: Sequence[str]) -> DataFrame:
        """Read like ``_rows``, in tasks of about ``REWRITE_TASK_BYTES`` to avoid spilling on write.

        Spark splits each scan across all cores, so fewer directories per scan means smaller tasks.
        """
        max_scan_bytes = REWRITE_TASK_BYTES * self.spark.sparkContext.defaultParallelism
        scans, scan_bytes = [[]], 0
        for folder in folders:
            folder_bytes = self._folder.size(folder)
            if scan_bytes and scan_bytes + folder_bytes > max_scan_bytes:
                scans.append([])
                scan_bytes = 0
            scans[-1].append(folder)
            scan_bytes += folder_bytes
        return reduce(DataFrame.union, (self._rows(version, scan) for scan in scans))

    def _write(self, version: _Version, rows: DataFrame) -> list[str]:
        write_dir = self._folder.claim("data")
        self._save(rows, version.layout, self._folder.path(write_dir))
        return (
            [write_dir]
            if version.layout is Layout.FLAT
            else self._periods_in(write_dir)
        )

    def _periods_in(self, write: str) -> list[str]:
        return [f"{write}/{name}" for name in self._folder.names(write)]

    @staticmethod
    def _file_of(number: int) -> str:
        return f"versions/{number:08d}.json"

    def _version(self, number: int) -> _Version:
        return _Version.from_json(self._folder.read_text(self._file_of(number)))

    def _latest(self) -> _Version:
        # Version numbers are contiguous, so an exponential search finds the latest in a few probes.
        number, step = self._known.number, 1
        while step:
            found = self._folder.exists(self._file_of(number + step))
            number, step = (number + step, step * 2) if found else (number, step // 2)
        if number > self._known.number:
            self._known = self._version(number)
        return self._known

    def _live(self) -> _Version:
        version = self._latest()
        if version.schema is None:
            raise TableMissingError(f"There is no table at {self._folder.location}")
        return version

    def _commit(
        self,
        base: _Version,
        read: Periods,
        removed: Sequence[str],
        added: Sequence[str],
        batch: Batch | None = None,
    ) -> None:
        """Commit the ``removed`` and ``added`` directories on top of the latest version.

        Raise ``WriteConflictError`` if the generation, the layout or the partitions in ``read``
        have changed since ``base``.
        """

        def get_read_state(version: _Version) -> tuple:
            return version.generation, version.layout, version.folders_of(read)

        while not (latest := self._live()).includes(batch):
            if get_read_state(latest) != get_read_state(base):
                raise WriteConflictError(
                    f"Another writer has changed {self._folder.location}"
                )
            with suppress(FileExistsError):
                return self._publish(latest, latest.changed(removed, added, batch))

    def _publish(self, latest: _Version, successor: _Version) -> None:
        """Write the version after ``latest``, failing if another writer committed it first."""
        successor = replace(successor, number=latest.number + 1)
        self._folder.create_text(self._file_of(successor.number), successor.to_json())
        self._known = successor
        self._retired.append(set(latest.folders) - set(successor.folders))
        self._remove_retired(keep=GRACE_VERSIONS)

    def _remove_retired(self, keep: int) -> None:
        while len(self._retired) > keep:
            for folder in self._retired.popleft():
                self._folder.remove_if_own(folder)
