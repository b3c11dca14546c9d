"""File-based output tables with atomic commits, so an interrupted job cannot corrupt them.

Each write goes to a new numbered subfolder and is committed once Spark writes its success marker.
Readers therefore see either the old or the new data, never a mix, and no write renames, overwrites
or deletes anything. A table supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmkin.operators.skew import semi_join_on_key
from filmkin.sources import pushdown
from filmkin.workspace import (
    resolve_hadoop_path,
    materialize_counted,
    new_folder,
    task_count,
)

# A "whole" commit is a full snapshot, a "part" is a delta, and "sinceN" compacts the deltas from
# commit N onward. The name of a bucketed commit ends with its bucket count and row count.
_WHOLE, _PART, _SINCE = "whole", "part", "since"
_COMMIT_NAME = re.compile(
    rf"(\d{{10}})-({_PART}|{_SINCE}\d+|{_WHOLE})-\w+(?:-(\d+))?(?:x(\d+))?"
)

# The bucket number is both a partition column and a data column, so that pushed-down filters
# check each id only against its own bucket.
_FOLDER, _BUCKET = "bucket_number", "_bucket"

# Maximum number of ids pushed down to the Parquet reader, per lookup and per scan.
MAX_SOUGHT_IDS = 1 << 16
_IDS_PER_SCAN = 1 << 11

# Use standard quoting, preserve whitespace, and distinguish null from an empty title.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": r"\N",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def list_entry_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    file_system, folder = resolve_hadoop_path(spark, path)
    entries = file_system.listStatus(folder) if file_system.exists(folder) else ()
    return [entry.getPath().getName() for entry in entries]


class _Commit(NamedTuple):
    number: int
    kind: str
    path: str
    buckets: int = 0
    rows: int = 0

    @property
    def first(self) -> int:
        """The earliest commit number that this commit covers."""
        if self.kind.startswith(_SINCE):
            return int(self.kind.removeprefix(_SINCE))
        return 0 if self.kind == _WHOLE else self.number


class _CommitFolder:
    """A folder of numbered commits.

    An ``exclusive`` instance is the only writer for its lifetime, so it caches the commit listing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        exclusive: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self._exclusive = exclusive
        self._options = _CSV_OPTIONS if file_format == "csv" else {}
        self._schemas: dict[str, StructType] = {}
        self._live: list[_Commit] | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.last_number() >= 0

    def last_number(self) -> int:
        """Return the latest completed commit number, or -1 if there is none."""
        commits = (
            reversed(self._live_commits()) if self._exclusive else self._newest_first()
        )
        return next((commit.number for commit in commits), -1)

    def folders(self) -> list[str]:
        """Return the paths of the live commits. Superseded commits are safe to expire."""
        return [commit.path for commit in self._live_commits()]

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table contents with ``rows`` and return them as stored."""
        return self._write(rows, _WHOLE, self.last_number() + 1)

    def read_part(self, commit_number: int) -> DataFrame:
        """Read the rows written by the append or upsert with the given commit number."""
        attempts = [
            c for c in self._attempts() if (c.number, c.kind) == (commit_number, _PART)
        ]
        return self._load([c for c in attempts if self._completed(c)][:1])

    def _add(self, rows: DataFrame, commit_number: int) -> DataFrame:
        if commit_number > self.last_number():
            return self._write(rows, _PART, commit_number)
        return self.read_part(commit_number)

    def _write(self, rows: DataFrame, kind: str, commit_number: int) -> DataFrame:
        path = f"{self.path}/{commit_number:010d}-{kind}-{uuid.uuid4().hex[:12]}"
        commit = self._save(rows, _Commit(commit_number, kind, path))
        self._schemas[commit.path] = rows.schema
        if self._live is not None:
            self._live = [
                *(older for older in self._live if older.number < commit.first),
                commit,
            ]
        return self._load([commit])

    def _save(self, rows: DataFrame, commit: _Commit) -> _Commit:
        self._writer(rows).save(commit.path)
        return commit

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = rows.write.format(self.file_format).options(**self._options)
        return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)

    def _load(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"no completed write in {self.path}")
        return self._scan([commit.path for commit in commits], commits[-1]).drop(
            _BUCKET
        )

    def _scan(self, folders: list[str], commit: _Commit) -> DataFrame:
        """Read the files under ``folders``, which must share the schema of ``commit``."""
        reader = self.spark.read.format(self.file_format).options(**self._options)
        rows = reader.load(
            folders, schema=self._schemas.get(commit.path), recursiveFileLookup=True
        )
        self._schemas[commit.path] = rows.schema
        return rows

    def _live_commits(self) -> list[_Commit]:
        """Return the commits that have not been superseded, oldest first."""
        if self._live is not None:
            return self._live
        live_commits = list(self._newest_first())[::-1]
        self._live = live_commits if self._exclusive else None
        return live_commits

    def _newest_first(self) -> Iterator[_Commit]:
        covered_from = float("inf")
        for commit in sorted(self._attempts(), reverse=True):
            if commit.number < covered_from and self._completed(commit):
                covered_from = commit.first
                yield commit

    def _attempts(self) -> list[_Commit]:
        matches = filter(
            None, map(_COMMIT_NAME.fullmatch, list_entry_names(self.spark, self.path))
        )
        return [
            _Commit(
                int(match[1]),
                match[2],
                f"{self.path}/{match[0]}",
                *map(int, match.groups(0)[2:]),
            )
            for match in matches
        ]

    def _completed(self, commit: _Commit) -> bool:
        file_system, marker = resolve_hadoop_path(self.spark, f"{commit.path}/_SUCCESS")
        return file_system.exists(marker)


class Table(_CommitFolder):
    """A file-based table that supports appends and full replacement."""

    def read(self) -> DataFrame:
        """Read the current contents. Later writes do not affect the returned DataFrame."""
        return self._load(self._live_commits())

    def append(self, rows: DataFrame, commit_number: int | None = None) -> DataFrame:
        """Append ``rows`` and return them as stored.

        Writes are idempotent per ``commit_number``, so a stream that passes its batch id can
        safely replay its last batch after a restart.
        """
        return self._add(
            rows, self.last_number() + 1 if commit_number is None else commit_number
        )


class KeyedTable(_CommitFolder):
    """A merge-on-read table with one row per non-null key. Upserts write only the changed rows.

    Reads apply the deltas to the latest snapshot. Above ``max_parts`` commits, recent deltas are
    compacted; the snapshot is rewritten only once the deltas together are at least as large.

    With ``bucket_by``, which must be a key column, rows are hash-bucketed and sorted by that
    column, so :meth:`read_for` can prune partitions and skip pages. The number of ``buckets``
    defaults to the session's task count and is fixed by the first write.
    Set ``tiny_pages`` for tables with only one or two rows per id.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_parts: int = 32,
        *,
        bucket_by: str | None = None,
        buckets: int | None = None,
        tiny_pages: bool = False,
        exclusive: bool = False,
    ):
        super().__init__(spark, path, exclusive=exclusive)
        if bucket_by not in (None, *key):
            raise ValueError(f"{bucket_by} is not part of the key")
        self.key = list(key)
        self.max_parts = max_parts
        self.bucket_by = bucket_by
        self._first_buckets = buckets or task_count(spark)
        self._page_rows = pushdown.TINY_PAGE_ROWS if tiny_pages else pushdown.PAGE_ROWS

    def read(self) -> DataFrame:
        """Read the current row for each key. Later writes do not affect the returned DataFrame."""
        return self._current(self._load)

    def read_for(self, lookup_df: DataFrame) -> DataFrame:
        """Read the current rows that match the materialized ``lookup_df`` on the bucket column.

        Each id reads one or two pages per commit, regardless of table size. Non-integer keys, or
        more than :data:`MAX_SOUGHT_IDS` keys, fall back to a full scan of their buckets.
        """
        keys = lookup_df.select(self._bucket(), self.bucket_by).dropna()
        ids = sorted(keys.distinct().take(MAX_SOUGHT_IDS + 1))
        buckets = {bucket for bucket, _ in ids}
        if len(ids) > MAX_SOUGHT_IDS:
            buckets, ids = {
                row[0] for row in keys.drop(self.bucket_by).distinct().collect()
            }, []
        integer_ids = [(bucket, key) for bucket, key in ids if isinstance(key, int)]
        rows = self._current(
            lambda commits: self._look_up(commits, buckets, integer_ids)
        )
        return semi_join_on_key(rows, lookup_df, self.bucket_by)

    def upsert(
        self,
        rows: DataFrame,
        commit_number: int | None = None,
        delete: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``rows`` and remove the keys in ``delete`` in a single atomic commit.

        Keys must be unique across both inputs. Returns the upserted rows as stored;
        ``commit_number`` makes the write idempotent, as in :meth:`Table.append`.
        """
        commit_number = (
            self.last_number() + 1 if commit_number is None else commit_number
        )
        changes = rows.withColumn("_deleted", F.lit(False))
        if delete is not None:
            tombstones = delete.select(*self.key, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        versioned_changes = changes.withColumn(
            "_number", F.lit(commit_number).cast("bigint")
        )
        committed_changes = self._add(versioned_changes, commit_number)
        if len(commits := self._live_commits()) > self.max_parts:
            self._merge_recent(commits)
        return _without_tombstones(committed_changes)

    def _current(self, load: Callable[[Sequence[_Commit]], DataFrame]) -> DataFrame:
        commits = self._live_commits()
        deltas = [commit for commit in commits if commit.kind != _WHOLE]
        if not deltas:
            return load(commits)
        changes = load(deltas)
        upserts = _without_tombstones(
            self._latest(changes) if len(deltas) > 1 else changes
        )
        if commits[0].kind != _WHOLE:
            return upserts
        return upserts.unionByName(
            load(commits[:1]).join(changes, self.key, "left_anti")
        )

    def _look_up(
        self,
        commits: Sequence[_Commit],
        buckets: Iterable[int],
        ids: Sequence[tuple[int, int]],
    ) -> DataFrame:
        """Read ``buckets``, filtering by ``(bucket, id)`` in commits with more pages than ids."""
        large_commits = [
            commit for commit in commits if commit.rows > len(ids) * self._page_rows > 0
        ]
        listings = {
            commit: set(list_entry_names(self.spark, commit.path)) for commit in commits
        }

        def scan_buckets(
            source_commits: Iterable[_Commit], bucket_ids: Iterable[int]
        ) -> Iterator[DataFrame]:
            partitions = {f"{_FOLDER}={bucket}" for bucket in bucket_ids}
            if folders := [
                f"{c.path}/{name}"
                for c in source_commits
                for name in partitions & listings[c]
            ]:
                yield self._scan(folders, commits[-1])

        scans = list(
            scan_buckets(
                (commit for commit in commits if commit not in large_commits), buckets
            )
        )
        for chunk in batched(ids if large_commits else (), _IDS_PER_SCAN):
            predicate = self._test_for(chunk)
            scans += (
                rows.filter(predicate)
                for rows in scan_buckets(large_commits, map(itemgetter(0), chunk))
            )
        return reduce(
            DataFrame.union, scans or [self._load(commits[-1:]).limit(0)]
        ).drop(_BUCKET)

    def _test_for(self, ids: Sequence[tuple[int, int]]) -> str:
        chunk_size = int(self.spark.conf.get(pushdown.IN_FILTER_THRESHOLD_SETTING))
        predicates = []
        for bucket, group in groupby(ids, itemgetter(0)):
            id_filter = pushdown.pushdown_in_filter(
                self.bucket_by, map(itemgetter(1), group), chunk_size
            )
            predicates.append((bucket, f"{_BUCKET} = {bucket} AND {id_filter}"))
        return pushdown.binary_search_predicate(_BUCKET, predicates)

    def _latest(self, changes: DataFrame) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_number"))
        )
        return changes.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")

    def _merge_recent(self, commits: list[_Commit]) -> None:
        """Compact commits, starting at the oldest one no larger than all later ones combined."""
        locations = (resolve_hadoop_path(self.spark, commit.path) for commit in commits)
        sizes = [
            file_system.getContentSummary(folder).getLength()
            for file_system, folder in locations
        ]
        candidates = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        start = next(candidates, len(commits) - 2)
        commit_number = commits[-1].number
        if start == 0:
            self._write(self.read(), _WHOLE, commit_number)
        else:
            compacted = self._latest(self._load(commits[start:]))
            self._write(compacted, f"{_SINCE}{commits[start].first}", commit_number)

    def _write(self, rows: DataFrame, kind: str, commit_number: int) -> DataFrame:
        if self.bucket_by is not None:
            rows = rows.withColumn(_BUCKET, self._bucket())
        return super()._write(rows, kind, commit_number)

    def _save(self, rows: DataFrame, commit: _Commit) -> _Commit:
        if self.bucket_by is None:
            return super()._save(rows, commit)
        (rows, row_count), buckets = materialize_counted(rows), self._bucket_count()
        path = f"{commit.path}-{buckets}x{row_count}"
        commit = commit._replace(path=path, buckets=buckets, rows=row_count)
        if not row_count:
            # Write empty data unpartitioned; otherwise no file is created to preserve the schema.
            return super()._save(rows, commit)
        sort_columns = list(dict.fromkeys([_FOLDER, self.bucket_by, *self.key]))
        partitioned_df = rows.withColumn(_FOLDER, F.col(_BUCKET)).repartitionByRange(
            *sort_columns
        )
        writer = self._writer(partitioned_df.sortWithinPartitions(*sort_columns))
        writer.options(**pushdown.small_page_options(self._page_rows)).partitionBy(
            _FOLDER
        ).save(path)
        return commit

    def _bucket_count(self) -> int:
        return next(
            (c.buckets for c in self._live_commits() if c.buckets), self._first_buckets
        )

    def _bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self.bucket_by).cast("string")),
            F.lit(self._bucket_count()),
        )


def _without_tombstones(changes: DataFrame) -> DataFrame:
    return changes.filter("NOT _deleted").drop("_number", "_deleted")


class Output:
    """A job's output folder. If no path is given, a new one is created in the shared folder.

    A long-running job that is the only writer can set ``exclusive`` to cache commit listings.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, exclusive: bool = False
    ):
        self.spark = spark
        self.path = str(path) if path else new_folder(spark)
        self.exclusive = exclusive

    def table(self, name: str, file_format: str = "parquet") -> Table:
        """Return the table ``name`` in this folder."""
        return Table(self.spark, f"{self.path}/{name}", file_format, self.exclusive)

    def keyed_table(
        self,
        name: str,
        *key: str,
        bucket_by: str | None = None,
        buckets: int | None = None,
        tiny_pages: bool = False,
    ) -> KeyedTable:
        """Return the keyed table ``name`` in this folder."""
        layout = {"bucket_by": bucket_by, "buckets": buckets, "tiny_pages": tiny_pages}
        path = f"{self.path}/{name}"
        return KeyedTable(self.spark, path, key, **layout, exclusive=self.exclusive)

    def publish(
        self, name: str, rows: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Replace table ``name`` with ``rows`` and return them as stored."""
        return self.table(name, file_format).replace(rows)
