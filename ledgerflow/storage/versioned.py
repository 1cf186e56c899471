"""A versioned Parquet table that commits each batch of changes exactly once.

    <path>/<version>/           rows inserted or updated by a version, each file sorted by bucket
    <path>/<version>-<level>/   several folders compacted into one, partitioned by bucket if large
    <path>/commits/<n>          the n-th commit: its version and the folders in that table snapshot

A batch writes only its own rows, once and without a shuffle. It reads only the buckets that its keys
hash to, using Spark partition pruning and Parquet page skipping within sorted files. Committed data
is never modified or deleted, so readers never see a partial batch, and a batch that is retried
after a crash can still read the previous snapshot.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, pmod, rank, xxhash64
from pyspark.sql.types import StructType

from ledgerflow.operators.frames import empty_table, union_all
from ledgerflow.operators.joins import Lookup, join_on
from ledgerflow.storage.folders import Folder, escape_glob_path

BUCKET_BYTES_KEY = "spark.ledgerflow.bucketBytes"
_DEFAULT_BUCKET_BYTES = 32 * 1024 * 1024
# Bucket counts are powers of two, so a key's bucket at the highest count determines its bucket in every part.
_BUCKETS_PER_FILE = 256


class _Part(NamedTuple):
    name: str
    level: int = 0
    buckets: int = 1
    has_subfolders: bool = True


class _Commit(NamedTuple):
    version: int
    identity: str | None
    parts: list[_Part]


class _CommitLog(Sequence):
    """An ordered log of commits. They are numbered consecutively, so no directory listing is needed."""

    def __init__(self, folder: Folder):
        self._folder, self._known = folder, 0
        self._read: dict[int, _Commit] = {}

    def __len__(self) -> int:
        step = 1
        while step:
            found = self._folder.exists(str(self._known + step - 1))
            self._known, step = (
                (self._known + step, step * 2) if found else (self._known, step // 2)
            )
        return self._known

    def __getitem__(self, number: int) -> _Commit:
        if number not in self._read:
            version, identity, parts = json.loads(self._folder.read_text(str(number)))
            self._read[number] = _Commit(
                version, identity, [_Part(*part) for part in parts]
            )
        return self._read[number]

    def append(self, commit: _Commit) -> None:
        self._folder.publish(str(len(self)), json.dumps(commit))

    def last(self, before: int | None = None) -> _Commit | None:
        count = (
            len(self)
            if before is None
            else bisect_left(self, before, key=attrgetter("version"))
        )
        return self[count - 1] if count else None


@dataclass(frozen=True)
class VersionedTable:
    """A table where each version replaces all earlier rows with matching `keys`, or appends if it has no keys.

    Folders larger than `spark.ledgerflow.bucketBytes` are bucketed by `lookup_by`, falling back to `keys`.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    lookup_by: Sequence[str] = ()
    combine_every: int = 8

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest committed version (below `before`, if given), or None if there is none."""
        commit = self._commits.last(before)
        return commit and commit.version

    def has(self, version: int) -> bool:
        return self.latest(before=version + 1) == version

    def first_version_for(self, identity: str) -> int:
        """Return a job's starting version: its original one if `identity` committed last, else the next."""
        version = (self.latest() or 0) + 1
        while (
            commit := self._commits.last(before=version)
        ) and commit.identity == identity:
            version = commit.version
        return version

    def commit(
        self, version: int, df: DataFrame, identity: str | None = None
    ) -> DataFrame:
        """Commit `df` as `version` unless that version already exists, and return the stored rows.

        `identity` identifies the input; recommitting a version with a different identity raises an
        error. Columns outside the schema are stored with the version but not returned by `read`.
        """
        previous = self._commits.last()
        if previous is None or version > previous.version:
            parts = self._tidied(
                [
                    *(previous.parts if previous else ()),
                    self._write_version(version, df),
                ],
                version,
            )
            self._commits.append(_Commit(version, identity, parts))
        elif not self.has(version):
            raise ValueError(f"{self.path} has versions after {version}")
        elif self._commits.last(before=version + 1).identity != identity:
            raise ValueError(
                f"version {version} of {self.path} was made from other input"
            )
        return self._scan(str(version), df.schema)

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by a committed version."""
        return self._scan(str(version), self.schema)

    def read(self, before: int | None = None, only: Lookup | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version `before`.

        `only` restricts the result to specific values of the bucketing columns. It prunes
        partitions and filters the scans, so only matching rows are shuffled.
        """
        commit = self._commits.last(before)
        if commit is None:
            return empty_table(self.spark, self.schema)
        if only is None:
            return self._newest([self._rows(part) for part in commit.parts])
        if only.keys != self._bucket_columns:
            raise ValueError(
                f"{self.path} is looked up by {self._bucket_columns}, not by {only.keys}"
            )
        n_buckets = max(part.buckets for part in commit.parts)
        buckets = (
            [
                b
                for (b,) in only.rows.select(self._bucket(n_buckets))
                .distinct()
                .collect()
            ]
            if n_buckets > 1
            else []
        )
        return self._newest(
            [only.restrict(self._rows(part, buckets)) for part in commit.parts]
        )

    @cached_property
    def _commits(self) -> _CommitLog:
        return _CommitLog(Folder(self.spark, f"{self.path}/commits"))

    @property
    def _bucket_columns(self) -> tuple[str, ...]:
        return tuple(self.lookup_by or self.keys)

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(*self._bucket_columns), n_buckets).cast("int")

    def _buckets_for(self, parts: Sequence[_Part]) -> int:
        total_bytes = sum(
            Folder(self.spark, f"{self.path}/{part.name}").size() for part in parts
        )
        bucket_bytes = int(
            self.spark.conf.get(BUCKET_BYTES_KEY, str(_DEFAULT_BUCKET_BYTES))
        )
        return (
            1 << (total_bytes // bucket_bytes).bit_length()
            if self._bucket_columns
            else 1
        )

    def _newest(self, part_dfs: Sequence[DataFrame]) -> DataFrame:
        """Return each key's rows from the latest part that contains the key."""
        if not self.keys or len(part_dfs) == 1:
            return union_all(part_dfs)
        base_df, *delta_dfs = part_dfs
        updates = union_all(
            df.withColumn("_part", lit(i)) for i, df in enumerate(delta_dfs)
        )
        # The oldest part is by far the largest, and an anti join can avoid shuffling it.
        unchanged = join_on(
            base_df, updates.select(*self.keys), self.keys, "anti", null_safe=True
        )
        if len(delta_dfs) > 1:
            recency_rank = rank().over(
                Window.partitionBy(*self.keys).orderBy(desc("_part"))
            )
            updates = updates.withColumn("_age", recency_rank).where(col("_age") == 1)
        return unchanged.unionByName(updates.select(*base_df.columns))

    def _tidied(self, parts: list[_Part], version: int) -> list[_Part]:
        """Compact parts of the same level, so that each row is rewritten only a logarithmic number of times."""
        *remaining, new_part = parts
        to_compact, level, n_peers = [new_part], 0, self.combine_every - 1
        while [part.level for part in remaining[-n_peers:]] == [level] * n_peers:
            remaining, to_compact, level = (
                remaining[:-n_peers],
                remaining[-n_peers:] + to_compact,
                level + 1,
            )
        if level == 0:
            return parts

        part = _Part(f"{version}-{level}", level, self._buckets_for(to_compact))
        self._write_combined(
            part, self._newest([self._rows(source) for source in to_compact])
        )
        return [*remaining, part]

    def _write_version(self, version: int, df: DataFrame) -> _Part:
        part = _Part(str(version), has_subfolders=False)
        if self._bucket_columns:
            df = df.withColumn(
                "_bucket", self._bucket(_BUCKETS_PER_FILE)
            ).sortWithinPartitions("_bucket")
        df.write.parquet(f"{self.path}/{part.name}", mode="overwrite")
        return (
            part._replace(buckets=_BUCKETS_PER_FILE)
            if self._buckets_for([part]) > 1
            else part
        )

    def _write_combined(self, part: _Part, df: DataFrame) -> None:
        writer = df.write
        if part.buckets > 1:
            df = df.withColumn("bucket", self._bucket(part.buckets)).hint(
                "rebalance", "bucket"
            )
            writer = df.sortWithinPartitions(
                "bucket", *self._bucket_columns
            ).write.partitionBy("bucket")
        writer.parquet(f"{self.path}/{part.name}", mode="overwrite")

    def _rows(self, part: _Part, buckets: Sequence[int] | None = None) -> DataFrame:
        if part.buckets == 1:
            return self._scan(part.name, self.schema)
        bucket_column = "bucket" if part.has_subfolders else "_bucket"
        df = self._scan(part.name, f"{self.schema}, {bucket_column} int")
        if (
            buckets is not None
            and len(bucket_ids := {bucket % part.buckets for bucket in buckets})
            < part.buckets
        ):
            df = df.where(
                f"{bucket_column} IN ({', '.join(map(str, sorted(bucket_ids or {-1})))})"
            )
        return df.drop(bucket_column)

    def _scan(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            escape_glob_path(f"{self.path}/{name}")
        )
