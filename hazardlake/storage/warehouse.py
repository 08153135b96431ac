"""Read and write the tables that jobs persist between runs."""

from __future__ import annotations

import logging
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hazardlake.errors import ConcurrentWriteError, NoRowsError
from hazardlake.operators.keyed import null_safe_anti_join, null_safe_semi_join
from hazardlake.session import cached, get_checkpoint_dir
from hazardlake.storage.files import FileStore
from hazardlake.storage.layout import (
    Table,
    repartition_for_write,
    filter_partition_paths,
)
from hazardlake.storage.releases import (
    TableManifest,
    Release,
    get_latest_release,
    try_publish,
)

log = logging.getLogger(__name__)

# The Spark config key for the catalog database, and the layers exposed as views in it.
DATABASE_CONF_KEY = "spark.hazardlake.database"
SERVED_LAYERS = ("mart/", "live/")
# Compact a partition once appends have fragmented it into this many directories.
MAX_PIECES = 32
# Staging directory for export files.
STAGING_DIR = "_drafts"

# Every write goes to a new directory under its table, identified by this partition column.
_WRITE_ID_COLUMN = "write_id"


def _partition_from_path(path: str) -> str:
    return path.partition("/")[2]


@dataclass(frozen=True)
class Written:
    """The result of a write: the input row count and a reader for the newly written directories."""

    table: Table
    count: int
    read: Callable[[], DataFrame]

    def required(self) -> Written:
        """Raise ``NoRowsError`` if the input was empty, so the job fails without publishing."""
        if self.count == 0:
            raise NoRowsError(f"nothing to write to {self.table.name}")
        return self


class Warehouse:
    """One job's snapshot of the tables under a root directory.

    As a context manager it acts as the job's transaction. Writes go to new directories and are
    visible to the job immediately; others see all of them when the block exits, or none if it
    fails. No file is ever overwritten or removed, so active readers keep their snapshot.

    Without a ``root``, a new, empty warehouse is created in the cluster's shared directory. If the
    session sets ``spark.hazardlake.database``, marts are also published as views in that database.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self._given_root = root
        self.release = get_latest_release(self.files) if root else Release()
        self._changed: dict[str, TableManifest] = {}
        self._figures: dict[str, dict[str, int]] = {}

    @cached_property
    def files(self) -> FileStore:
        """The warehouse's file store, resolved lazily so that read-only jobs need no directory."""
        root = (
            self._given_root
            or f"{get_checkpoint_dir(self.spark)}/warehouse-{uuid.uuid4().hex}"
        )
        return FileStore(self.spark, root)

    @property
    def root(self) -> str:
        """The root directory that contains the tables."""
        return self.files.root

    def __enter__(self) -> Warehouse:
        log.info("writing to %s", self.root)
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type is None:
            if self._changed:
                self._publish()
            if database := self.spark.conf.get(DATABASE_CONF_KEY, None):
                self._update_catalog(database)
        self._changed, self._figures = {}, {}

    def exists(self, table: Table) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return table.name in self._changed or table.name in self.release.tables

    def paths(self, table: Table) -> list[str]:
        """List the table's leaf directories. A partition's paths change whenever it is written."""
        return self._content(table).paths if self.exists(table) else []

    def read(
        self, table: Table, *, near: DataFrame | None = None, with_folders: bool = False
    ) -> DataFrame:
        """Read a table.

        ``near`` prunes the read to the partitions that its rows map to. ``with_folders`` includes
        the partition columns, so that filters on them enable partition pruning.
        """
        manifest = self._content(table)
        if near is not None:
            manifest = replace(manifest, paths=self._paths_near(table, near))
        return self._load(
            table.name, manifest, manifest.folder_names if with_folders else ()
        )

    def read_or(
        self, table: Table, default: DataFrame, near: DataFrame | None = None
    ) -> DataFrame:
        """Read a table, or return ``default`` if it does not exist yet."""
        return self.read(table, near=near) if self.exists(table) else default

    def unseen(self, table: Table, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not in the table yet, using a null-safe anti join."""
        if not self.exists(table):
            return df
        return null_safe_anti_join(df, self.read(table, near=df.select(*keys)), keys)

    def create_views(self, prefix: str = "") -> list[str]:
        """Register published tables as temp views, e.g. ``mart/name`` as ``mart_name``."""
        return [
            self._create_view(name)
            for name in self.release.tables
            if name.startswith(prefix)
        ]

    def serve(self, table: Table) -> DataFrame:
        """Register a published table as a temp view and return its rows."""
        self._create_view(table.name)
        return self.read(table)

    def as_query(self, table: Table) -> str:
        """Build a Spark SQL query that reads the table's current version in any session."""
        return self._content(table).as_query(f"{self.root}/{table.name}")

    def unused_folders(self) -> list[str]:
        """List the directories this release does not reference, as input to a retention policy.

        These include old versions and output of failed jobs, but also in-progress writes. Only
        directories older than the longest-running job or reader are safe to delete.
        """
        tables = self.release.tables.items()
        in_use = {
            f"{name}/{path.split('/')[0]}"
            for name, table in tables
            for path in table.paths
        }
        all_dirs = self.files.matching(
            f"*/*/{_WRITE_ID_COLUMN}=*"
        ) + self.files.matching(f"{STAGING_DIR}/*")
        return [
            f"{self.root}/{directory}"
            for directory in all_dirs
            if directory not in in_use
        ]

    def report(self, subject: str, **metrics: int) -> None:
        """Log row counts and record them in the release."""
        log.info(
            "%s: %s", subject, ", ".join(f"{name} {n}" for name, n in metrics.items())
        )
        self._figures.setdefault(subject, {}).update(metrics)

    def replace(self, table: Table, df: DataFrame) -> Written:
        """Create or fully overwrite the table."""
        manifest, count = self._write(table, df)
        return self._keep(table, [], manifest, rows_written=count)

    def append(self, table: Table, df: DataFrame) -> Written:
        """Append rows to the table, creating it if it is missing."""
        manifest, count = self._write(table, df)
        return self._keep(table, self._compacted(table), manifest, rows_written=count)

    def replace_folders(
        self, table: Table, df: DataFrame, also: Iterable[str] = ()
    ) -> Written:
        """Replace the partitions that ``rows`` fall in, and ``also`` some like ``month=202408``."""
        manifest, count = self._write(table, df)
        affected = {*map(_partition_from_path, manifest.paths), *also}
        retained = [
            path
            for path in self.paths(table)
            if _partition_from_path(path) not in affected
        ]
        return self._keep(table, retained, manifest, rows_written=count)

    def replace_keys(self, table: Table, df: DataFrame, keys: DataFrame) -> Written:
        """Delete the existing rows that match ``keys`` and append ``df``."""
        manifest, count = self._write(table, df)
        self.delete(table, keys)
        return self._keep(table, self._compacted(table), manifest, rows_written=count)

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Delete the rows that match ``keys`` on all of its columns, using null-safe equality.

        Only directories that contain a matching row are rewritten.
        """
        if not self.paths(table):
            return
        manifest = self._content(table)
        path_cols = [_WRITE_ID_COLUMN, *manifest.folder_names]
        pruned = replace(manifest, paths=self._paths_near(table, keys))
        matched_df = null_safe_semi_join(
            self._load(table.name, pruned, path_cols), keys, keys.columns
        )
        affected_paths = filter_partition_paths(
            matched_df.select(*path_cols), pruned.paths
        )
        if affected_paths:
            existing_df = self._load(
                table.name, replace(manifest, paths=affected_paths)
            )
            rewritten, _ = self._write(
                table, null_safe_anti_join(existing_df, keys, keys.columns)
            )
            paths = sorted(
                set(manifest.paths).difference(affected_paths).union(rewritten.paths)
            )
            self._changed[table.name] = replace(manifest, paths=paths)

    def merge(
        self,
        table: Table,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> Written:
        """Merge rows into a table whose partition values are derived from the merge key.

        ``df`` must already be in merged form, as it is written unchanged to an empty table. The
        affected partitions are rewritten once, as ``merge_fn(existing, incoming)``, and no others
        are read. The returned result reads the affected partitions after the merge.
        """
        if not self.paths(table):
            needs_cache = table.split_by and not table.sources
            with cached(df) if needs_cache else nullcontext():
                manifest, count = self._write(table, df)
            return self._keep(table, [], manifest, rows_merged=count)
        with cached(df):
            count = df.count()
            affected_paths = self._paths_near(table, df) if count else []
            existing_df = self._load(
                table.name, replace(self._content(table), paths=affected_paths)
            )
            merged_df = merge_fn(existing_df, df).select(*df.columns)
            manifest, _ = self._write(table.drawn_from(existing_df, df), merged_df)
        retained = list(set(self.paths(table)).difference(affected_paths))
        return self._keep(table, retained, manifest, rows_merged=count)

    def reduce_into(
        self, table: Table, df: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> Written:
        """Merge by deduplicating or aggregating per key, treating existing and new rows alike."""
        return self.merge(
            table, reduce_fn(df), lambda old, new: reduce_fn(old.unionByName(new))
        )

    def _content(self, table: Table) -> TableManifest:
        return self._changed.get(table.name) or self.release.tables[table.name]

    def _compacted(self, table: Table) -> list[str]:
        """Compact fragmented partitions and return the table's resulting paths."""
        paths = self.paths(table)
        dir_counts = Counter(map(_partition_from_path, paths))
        fragmented = [
            path
            for path in paths
            if dir_counts[_partition_from_path(path)] >= MAX_PIECES
        ]
        if not fragmented:
            return paths
        df = self._load(table.name, replace(self._content(table), paths=fragmented))
        return sorted(
            set(paths).difference(fragmented).union(self._write(table, df)[0].paths)
        )

    def _paths_near(self, table: Table, df: DataFrame) -> list[str]:
        prunable_specs = [spec for spec in table.folders if spec.column in df.columns]
        paths = self.paths(table)
        if not prunable_specs or not paths:
            return paths
        return filter_partition_paths(
            df.select(*(spec.value() for spec in prunable_specs)), paths
        )

    def _load(
        self, name: str, manifest: TableManifest, path_cols: Sequence[str] = ()
    ) -> DataFrame:
        schema = manifest.struct_type()
        columns = list(dict.fromkeys([*schema.names, *path_cols]))
        for partition_col in (_WRITE_ID_COLUMN, *manifest.folder_names):
            if partition_col not in schema.names:
                schema.add(partition_col, "string")
        base_path = f"{self.root}/{name}"
        paths = [f"{base_path}/{path}".replace("}", r"\}") for path in manifest.paths]
        if not paths:
            df = self.spark.createDataFrame([], schema).limit(0)
        else:
            df = (
                self.spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*paths)
            )
        return df.selectExpr(*columns)

    def _write(self, table: Table, df: DataFrame) -> tuple[TableManifest, int]:
        schema = df.schema.json()
        partition_cols = [spec.name for spec in table.folders]
        df = repartition_for_write(df, table.folders, table.split_by, table.sources)
        obs = Observation()
        writer = df.observe(obs, F.count(lit(1)).alias("rows")).write.partitionBy(
            *partition_cols
        )
        # The release marks a directory as complete, so no _SUCCESS file is needed.
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        write_dir = f"{table.name}/{_WRITE_ID_COLUMN}={uuid.uuid4().hex}"
        writer.parquet(f"{self.root}/{write_dir}")
        count = obs.get["rows"]
        partition_glob = "/".join(
            [write_dir, *(f"{name}=*" for name in partition_cols)]
        )
        partition_dirs = self.files.matching(partition_glob) if count else []
        paths = [path.removeprefix(f"{table.name}/") for path in partition_dirs]
        return TableManifest(schema, partition_cols, paths), count

    def _keep(
        self, table: Table, retained: list[str], manifest: TableManifest, **metric: int
    ) -> Written:
        """Stage a table version made of the ``retained`` paths and the new ones in ``manifest``."""
        paths = sorted([*retained, *manifest.paths])
        if not self.exists(table) or paths != self.paths(table):
            self._changed[table.name] = replace(manifest, paths=paths)
        self.report(table.name, **metric)
        return Written(
            table, *metric.values(), lambda: self._load(table.name, manifest)
        )

    def _create_view(self, name: str) -> str:
        manifest = self.release.tables[name]
        view = name.replace("/", "_")
        self._load(name, manifest, manifest.folder_names).createOrReplaceTempView(view)
        return view

    def _update_catalog(self, database: str) -> None:
        """Refresh catalog views, even after no-op writes, in case the last attempt failed here."""
        written_tables = {*self._changed, *self._figures}
        for name, manifest in self.release.tables.items():
            if name in written_tables and name.startswith(SERVED_LAYERS):
                view = name.replace("/", "_")
                query = manifest.as_query(f"{self.root}/{name}")
                self.spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS {query}")

    def _publish(self) -> None:
        """Commit with optimistic concurrency, retrying unless another job changed our tables."""
        latest = self.release
        while True:
            release = Release(
                latest.number + 1, latest.tables | self._changed, self._figures
            )
            if try_publish(self.files, release):
                self.release = release
                return
            latest = get_latest_release(self.files)
            for name in self._changed:
                if latest.tables.get(name) != self.release.tables.get(name):
                    raise ConcurrentWriteError(f"{name} was changed by another job")
