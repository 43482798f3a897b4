"""Versioned Parquet target tables with atomic commits.

Spark's overwrite mode clears a path before writing, so a failed job destroys the table. Here each
write is staged in a new folder under ``data/`` and then commits a manifest under ``_versions/``
listing the table's folders and schema. Readers use the latest manifest and never see partial
writes. Writes never delete data, and a target supports only one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowloom.functions.schemas import Schema, as_struct
from rowloom.functions.sql import join_quoted_names, quoted
from rowloom.operators.conform import conform_to_schema
from rowloom.operators.joins import filter_by_keys
from rowloom.sources.folders import Folder, TemporaryFolder
from rowloom.sources.scratch import scratch_path

# Streams produce many small writes. Compact them whenever this many have accumulated.
MERGE_AFTER = 16
_SMALL_FOLDER_BYTES = 2**30


class LoadId(NamedTuple):
    """Idempotency key for a write. Load numbers must increase monotonically per writer."""

    writer: str
    number: int


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    folders: Sequence[str] = ()
    patches: Sequence[str] = ()
    key: Sequence[str] = ()
    loads: dict[str, int] = field(default_factory=dict)
    view: str | None = None
    # Path of a commit marker. If set, the version is visible only once that file exists.
    awaits: str | None = None

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(self.schema) if self.schema else StructType()

    @property
    def same_key(self) -> str:
        return " AND ".join(
            f"old.{name} <=> new.{name}" for name in map(quoted, self.key)
        )

    @property
    def newest_patch(self) -> str:
        return (
            f"max(_patch) OVER (PARTITION BY {join_quoted_names(self.key)}) AS _newest"
        )

    def has(self, load: LoadId | None) -> bool:
        return load is not None and load.number <= self.loads.get(
            load.writer, load.number - 1
        )


def _version_file(number: int) -> str:
    return f"_versions/{number:012d}.json"


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}


class Target:
    """A versioned table at a path. Any write creates it if missing, even with empty input.

    Passing ``name`` publishes it as a catalog view for readers that do not use this library. The
    name is stored in the manifest, and every subsequent write refreshes the view.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._name = name
        self._awaits: str | None = None
        self._staged: dict[str, TemporaryFolder] = {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._current().schema is not None

    def schema(self) -> StructType:
        """Return the stored schema, including nullability and column descriptions."""
        return self._existing().struct

    def last_load(self, writer: str) -> int | None:
        """Return the number of a writer's last committed load, or ``None`` if it has none."""
        return self._current().loads.get(writer)

    def has(self, load: LoadId) -> bool:
        """Return whether a load has already been committed."""
        return self._current().has(load)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        ``only`` is a DataFrame of key values to filter by. The filter is applied directly to each
        scan, so a merge can fetch matching rows without shuffling the table.
        """
        version = self._existing()
        base_df = self._scan(version, version.folders, only)
        if not version.patches:
            return base_df
        patches_df = self._scan(version, version.patches, only).alias("new")
        unchanged_df = base_df.alias("old").join(
            patches_df, F.expr(version.same_key), "left_anti"
        )
        return unchanged_df.union(self._patch_rows(version, only))

    def write(
        self,
        df: DataFrame,
        schema: Schema | None = None,
        *,
        overwrite: bool = True,
        load: LoadId | None = None,
    ) -> DataFrame | None:
        """Overwrite the table's data and schema, or append if ``overwrite`` is false.

        If ``schema`` is given, only its columns are stored and any row that violates it fails the
        write. Otherwise, existing columns keep their nullability and description.
        Return a scan of just the written rows, or ``None`` if ``load`` was already committed.
        """
        current = self._current()
        if current.has(load):
            return None
        write_schema = (
            as_struct(schema) if schema else self._inherited(df.schema, current)
        )
        if overwrite or not current.schema:
            new_folders = [self._stage(df, write_schema)]
            changes = {
                "schema": write_schema.jsonValue(),
                "folders": new_folders,
                "patches": [],
            }
        elif current.patches:
            raise ValueError(f"{self.path} has upserts; compact it before appending")
        else:
            self._require_columns(write_schema, current)
            new_folders = [self._stage(df, current.struct)]
            changes = {"folders": [*current.folders, *new_folders]}
        current = self._commit(current, load, **changes)
        if len(current.folders) % MERGE_AFTER == 0:
            self._merge_small_folders(current)
        return self._scan(current, new_folders)

    def upsert(
        self, df: DataFrame, key: Sequence[str], *, load: LoadId | None = None
    ) -> None:
        """Upsert ``df`` by ``key``, replacing matching rows and inserting the rest.

        ``df`` must have one row per key, and key comparison is null-safe. Only these rows are
        written, as a merge-on-read patch, so the cost scales with the size of the change.
        """
        current = self._current()
        if current.has(load):
            return
        if not current.schema:
            self.write(df, load=load)
            return
        self._require_columns(df.schema, current)
        if current.patches and list(current.key) != list(key):
            raise ValueError(f"{self.path} has upserts by {', '.join(current.key)}")
        patches = [*current.patches, self._stage(df, current.struct)]
        current = self._commit(current, load, patches=patches, key=list(key))
        if len(patches) >= MERGE_AFTER:
            self._fold_patches(current)

    def compact(self) -> None:
        """Rewrite the table into a single folder for the best read performance."""
        self.write(self.read())

    def data_folders(self) -> list[str]:
        """Return the table's Parquet folder paths, for readers that do not use this library."""
        current = self._existing()
        if current.patches:
            raise ValueError(f"{self.path} has upserts; compact it first")
        return [self._folder.child(name) for name in current.folders]

    def clean_up(self) -> None:
        """Delete folders written by this instance that the current version does not reference.

        These hold superseded or failed writes, so call this only when no reader needs an older
        snapshot. It is safe to interrupt and retry. Use :meth:`unused_folders` to find folders
        left by other runs.
        """
        current = self._current()
        self._publish(current)
        for name in self._staged.keys() - {*current.folders, *current.patches}:
            self._staged[name].remove()
            del self._staged[name]

    def unused_folders(self) -> list[str]:
        """List folders of superseded or uncommitted writes, deletable once no job is using them."""
        current = self._current()
        referenced = {*current.folders, *current.patches}
        all_folders = (f"data/{name}" for name in self._folder.names_in("data"))
        return [
            self._folder.child(name) for name in all_folders if name not in referenced
        ]

    def _current(self) -> _Version:
        # Version numbers are contiguous, so exponential search finds the latest without a listing.
        def is_missing(number: int) -> bool:
            return not self._folder.has(_version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        for number in range(latest, 0, -1):
            version = _Version(
                **json.loads(self._folder.read_text(_version_file(number)))
            )
            marker_dir, _, marker_name = (version.awaits or "").rpartition("/")
            if not version.awaits or Folder(self.spark, marker_dir).has(marker_name):
                return replace(version, number=latest, awaits=None)
        return _Version(latest)

    def _existing(self) -> _Version:
        current = self._current()
        if not current.schema:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return current

    def _commit(self, current: _Version, load: LoadId | None, **changes) -> _Version:
        loads = {**current.loads, load.writer: load.number} if load else current.loads
        changes |= {
            "loads": loads,
            "view": self._name or current.view,
            "awaits": self._awaits,
        }
        version = replace(current, number=current.number + 1, **changes)
        self._folder.create_text(
            _version_file(version.number), json.dumps(asdict(version))
        )
        self._publish(version)
        return version

    def _publish(self, version: _Version) -> None:
        """Point the catalog view at a version. ``ALTER VIEW`` switches readers over atomically."""
        if version.view and not version.awaits:
            view = ".".join(map(quoted, version.view.split(".")))
            command = "ALTER" if self.spark.catalog.tableExists(view) else "CREATE"
            self.spark.sql(f"{command} VIEW {view} AS {self._as_sql(version)}")

    def _as_sql(self, version: _Version) -> str:
        def format_source(*names: str) -> str:
            alternatives = ",".join(name.removeprefix("data/") for name in names)
            return "parquet." + quoted(self._folder.child(f"data/{{{alternatives}}}"))

        base_sql = f"SELECT * FROM {format_source(*version.folders)} AS old"
        if not version.patches:
            return base_sql
        patches_sql = " UNION ALL ".join(
            f"SELECT *, {patch_index} AS _patch FROM {format_source(name)}"
            for patch_index, name in enumerate(version.patches)
        )
        return f"""{base_sql} ANTI JOIN {format_source(*version.patches)} AS new ON {version.same_key}
            UNION ALL SELECT {join_quoted_names(version.struct.names)}
            FROM (SELECT *, {version.newest_patch} FROM ({patches_sql})) WHERE _patch = _newest"""

    def _stage(self, df: DataFrame, schema: StructType) -> str:
        df = conform_to_schema(df, schema, strict=True)
        for column in schema:
            if column.metadata:
                df = df.withMetadata(column.name, column.metadata)
        folder = self._folder.temporary("data/write")
        name = f"data/{folder.name}"
        self._staged[name] = folder
        df.write.mode("append").parquet(folder.path)
        return name

    @staticmethod
    def _inherited(given: StructType, current: _Version) -> StructType:
        stored = current.struct
        common = {
            name
            for name, _ in _column_types(given).items() & _column_types(stored).items()
        }
        return StructType(
            [stored[c.name] if c.name in common else c for c in given.toNullable()]
        )

    def _require_columns(self, given: StructType, current: _Version) -> None:
        if _column_types(given) != _column_types(current.struct):
            expected_schema = current.struct.simpleString()
            raise ValueError(
                f"{self.path} holds {expected_schema}, not {given.simpleString()}"
            )

    def _scan(
        self, version: _Version, folders: Sequence[str], only: DataFrame | None = None
    ) -> DataFrame:
        df = self.spark.read.schema(version.struct).parquet(
            *map(self._folder.child, folders)
        )
        return df if only is None else filter_by_keys(df, only)

    def _patch_rows(
        self, version: _Version, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key across all patches. Keys are unique within each patch."""
        if len(version.patches) == 1:
            return self._scan(version, version.patches, only)
        patch_dfs = (
            self._scan(version, [name], only).selectExpr(
                "*", f"{patch_index} AS _patch"
            )
            for patch_index, name in enumerate(version.patches)
        )
        df = reduce(DataFrame.union, patch_dfs).selectExpr("*", version.newest_patch)
        return df.filter("_patch = _newest").drop("_patch", "_newest")

    def _merge_small_folders(self, current: _Version) -> None:
        small_dirs = [
            n for n in current.folders if self._folder.size_of(n) < _SMALL_FOLDER_BYTES
        ]
        if len(small_dirs) > 1:
            merged_dir = self._stage(self._scan(current, small_dirs), current.struct)
            large_dirs = [name for name in current.folders if name not in small_dirs]
            self._commit(current, None, folders=[*large_dirs, merged_dir])

    def _fold_patches(self, current: _Version) -> None:
        """Merge the patches into one, or compact the table once they reach the base data's size."""
        patch_bytes = sum(map(self._folder.size_of, current.patches))
        if patch_bytes >= sum(map(self._folder.size_of, current.folders)):
            self.compact()
        else:
            merged_patch = self._stage(self._patch_rows(current), current.struct)
            self._commit(current, None, patches=[merged_patch])


@contextmanager
def changing_together(*targets: Target) -> Iterator[None]:
    """Commit one write per target as a single atomic transaction.

    Writes in the block stay invisible until a shared commit marker is created on success.
    """
    folder = targets[0]._folder
    commit_marker = f"_versions/joint-{uuid4().hex}"
    try:
        for target in targets:
            target._awaits = folder.child(commit_marker)
        yield
    finally:
        for target in targets:
            target._awaits = None
    folder.create_text(commit_marker, "")
    for target in targets:
        target._commit(target._current(), None)


def named_target(
    spark: SparkSession, name: str, warehouse: str | None = None
) -> Target:
    """Return the target for a catalog name, stored in the session's warehouse by default."""
    warehouse = warehouse or spark.conf.get("spark.sql.warehouse.dir")
    return Target(spark, f"{warehouse}/{name.lower()}.rowloom", name)


def scratch_target(spark: SparkSession, prefix: str) -> Target:
    """Return a new, unwritten target at a unique scratch path."""
    return Target(spark, scratch_path(spark, prefix))
