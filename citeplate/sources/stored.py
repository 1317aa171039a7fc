"""Versioned, file-based tables with atomic updates for incremental loads and streams.

An update writes its rows to a new folder and then commits a small numbered manifest listing the
table's folders. Readers use the latest manifest, so an interrupted update leaves the table unchanged,
and an update's cost is proportional to the rows it writes. Only one writer at a time is supported.

A run deletes the folders it wrote once no retained version references them. It never deletes folders from
earlier runs; ``superseded`` lists those for external cleanup.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from citeplate.operators.dedupe import last_per_key
from citeplate.sources import filesystem

# Once this many folders have the same update count, the next update compacts them into one.
COMPACTION_FAN_IN = 8

# Hive-style partition naming lets Spark's built-in readers load a single-folder table directly.
PART_PREFIX = "part=p"

# Folders that this run wrote and may delete, keyed by path.
_own_parts: dict[str, filesystem.ManagedFolder] = {}

# Merges a table's parts, oldest first. Must be associative.
MergeRule = Callable[[Sequence[DataFrame]], DataFrame]


def keep_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Union all parts. This is the merge rule for append-only tables."""
    return reduce(DataFrame.unionByName, parts)


def upsert_by(*key_cols: str) -> MergeRule:
    """Return an upsert merge rule: a row replaces older rows with the same key. Keys must be non-null."""

    def upsert(parts: Sequence[DataFrame]) -> DataFrame:
        base, *updates = parts
        all_updates = keep_all(
            [update.withColumn("_age", lit(i)) for i, update in enumerate(updates)]
        )
        latest_updates = (
            last_per_key(all_updates, key_cols, "_age")
            if len(updates) > 1
            else all_updates
        )
        return base.join(all_updates, list(key_cols), "left_anti").unionByName(
            latest_updates.drop("_age")
        )

    return upsert


def aggregate_with(agg_fn: Callable[[DataFrame], DataFrame]) -> MergeRule:
    """Return a merge rule for running aggregates that can be re-aggregated, such as sum and min."""
    return lambda parts: agg_fn(keep_all(parts))


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version.

    ``parts`` maps each folder, oldest first, to the number of updates it contains. ``progress`` records
    the processed offset of each source and is committed atomically with the data.
    """

    version: int = 0
    parts: dict[str, int] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class StoredTable:
    """A versioned table at ``path``. It is empty, at version 0, until its first update.

    Rows within a single update must already be merged. ``history`` is the number of previous
    versions guaranteed to remain readable; by default all versions are retained.
    """

    spark: SparkSession
    path: str
    schema: str
    rule: MergeRule = keep_all
    file_format: str = "parquet"
    history: int | None = None

    def manifest(self, version: int | None = None) -> Manifest:
        version = self._newest_version() if version is None else version
        if version == 0:
            return Manifest()
        return Manifest(
            **json.loads(filesystem.read_text(self.spark, self._manifest_path(version)))
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot at ``version`` (the latest by default). Later updates don't affect the result."""
        return self._merged(list(self.manifest(version).parts))

    def updates_between(self, start_version: int, end_version: int) -> DataFrame:
        """Return the rows written between ``start_version`` (exclusive) and ``end_version`` (inclusive)."""
        return self._merged(
            [
                list(self.manifest(v).parts)[-1]
                for v in range(start_version + 1, end_version + 1)
            ]
        )

    def folders(self) -> list[str]:
        """Return the folder paths of the latest version."""
        return [self._part_path(part) for part in self.manifest().parts]

    def superseded(self) -> list[str]:
        """Return the folder paths not referenced by the latest version: replaced, compacted or uncommitted."""
        existing_parts = filesystem.list_matching_names(
            self.spark, self.path, f"{PART_PREFIX}*"
        )
        return sorted(set(map(self._part_path, existing_parts)) - set(self.folders()))

    def replace(
        self,
        df: DataFrame,
        progress: dict[str, int] | None = None,
        **side_tables: DataFrame,
    ) -> None:
        """Overwrite the table with ``df``. Each side table is written to ``_<name>`` inside the new folder."""
        current = self.manifest()
        part = self._write_part(df)
        for name, side_df in side_tables.items():
            side_df.write.parquet(f"{self._part_path(part)}/_{name}")
        self._publish(current, {part: 0}, progress)

    def merge(self, df: DataFrame, progress: dict[str, int] | None = None) -> None:
        """Merge ``df`` using the table's merge rule. Skip the commit if there are no rows and no progress."""
        current = self.manifest()
        observation = Observation()
        part = self._write_part(df.observe(observation, count("*").alias("n_rows")))
        if progress or observation.get["n_rows"]:
            self._publish(
                current, {**self._compacted(current.parts), part: 1}, progress
            )
        else:
            _remove_if_managed(self._part_path(part))

    def forget_history(self) -> list[str]:
        """Delete the ``superseded`` folders written by this run, and return those left by earlier runs."""
        return [path for path in self.superseded() if not _remove_if_managed(path)]

    def follow(
        self, source: "StoredTable", transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the rows written to ``source`` since the last call, and merge the result."""
        processed_version = self.manifest().progress.get("followed", 0)
        latest_version = source.manifest().version
        if processed_version < latest_version:
            self.merge(
                transform(source.updates_between(processed_version, latest_version)),
                {"followed": latest_version},
            )

    def _compacted(self, parts: dict[str, int]) -> dict[str, int]:
        """Run tiered compaction, keeping part count and write amplification logarithmic in the number of updates."""
        latest_parts = list(parts)[-COMPACTION_FAN_IN:]
        if (
            len(latest_parts) < COMPACTION_FAN_IN
            or len({parts[name] for name in latest_parts}) > 1
        ):
            return parts
        older_parts = {
            name: n_updates
            for name, n_updates in parts.items()
            if name not in latest_parts
        }
        compacted_part = self._write_part(self._merged(latest_parts))
        return self._compacted(
            {**older_parts, compacted_part: sum(parts[name] for name in latest_parts)}
        )

    def _merged(self, parts: Sequence[str]) -> DataFrame:
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        if len(parts) < 2:
            return reader.load([self._part_path(part) for part in parts])
        part_dfs = [reader.load(self._part_path(part)) for part in parts]
        return self.rule(part_dfs).select(*part_dfs[0].columns)

    def _write_part(self, df: DataFrame) -> str:
        folder = filesystem.ManagedFolder(
            self.spark.sparkContext, self.path, PART_PREFIX
        )
        try:
            df.write.format(self.file_format).mode("append").save(folder.path)
        except Exception:
            folder.remove()
            raise
        _own_parts[folder.path] = folder
        return folder.name

    def _publish(
        self, current: Manifest, parts: dict[str, int], progress: dict[str, int] | None
    ) -> None:
        manifest = Manifest(
            current.version + 1, parts, {**current.progress, **(progress or {})}
        )
        filesystem.publish_text(
            self.spark,
            self._manifest_path(manifest.version),
            json.dumps(asdict(manifest)),
        )
        if (
            self.history is not None
            and (oldest_retained := manifest.version - self.history) > 1
        ):
            for part in (
                self.manifest(oldest_retained - 1).parts.keys()
                - self.manifest(oldest_retained).parts.keys()
            ):
                _remove_if_managed(self._part_path(part))

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no full listing is needed."""
        version, step = 0, 1
        while step:
            if filesystem.exists(self.spark, self._manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _part_path(self, part: str) -> str:
        return f"{self.path.rstrip('/')}/{part}"

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010d}.json"


def _remove_if_managed(path: str) -> bool:
    if folder := _own_parts.pop(path, None):
        folder.remove()
    return folder is not None
