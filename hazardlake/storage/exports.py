"""CSV exports at stable paths for downstream teams and tools."""

from __future__ import annotations

import posixpath
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hazardlake.sources.csv_files import read_csv, write_options
from hazardlake.storage.files import FileStore
from hazardlake.storage.layout import (
    Folder,
    collect_partition_values,
    repartition_for_write,
)
from hazardlake.storage.warehouse import STAGING_DIR, Warehouse


@dataclass(frozen=True)
class Export:
    """A quoted CSV dataset with a header, stored under ``export/<name>`` in a warehouse.

    Reading that directory directly returns exactly the current rows. New files are staged, then
    each is atomically renamed over an existing file; surplus old files are truncated to their
    header. No path is ever removed, and unrelated files in the directory are not touched.
    Exports are written independently of the job's release, so a restarted job rewrites them.
    ``folders`` must produce path-safe partition values, as ``by_time`` and ``by_text`` do.
    For ``split_by`` and a write's ``sources``, see ``repartition_for_write``.
    """

    name: str
    folders: tuple[Folder, ...] = ()
    separator: str = ","
    split_by: tuple[str, ...] = ()

    @property
    def _folder(self) -> str:
        return f"export/{self.name}"

    @property
    def _levels(self) -> list[str]:
        return [spec.name for spec in self.folders]

    def path(self, warehouse: Warehouse) -> str:
        """Return the export directory that consumers read from."""
        return f"{warehouse.root}/{self._folder}"

    def read(self, warehouse: Warehouse, schema: StructType | str) -> DataFrame:
        """Read all files under the export path, adding partition values as string columns."""
        path = self.path(warehouse)
        return read_csv(
            warehouse.spark, path, schema, self.separator, from_path=self._levels
        )

    def replace(
        self,
        warehouse: Warehouse,
        df: DataFrame,
        near: DataFrame | None = None,
        sources: Sequence[DataFrame] = (),
    ) -> None:
        """Overwrite the export or, given ``near``, only the partitions in ``near`` or ``df``."""
        files = warehouse.files
        staging_dir = f"{STAGING_DIR}/{uuid.uuid4().hex}"
        partitioned_df = repartition_for_write(df, self.folders, self.split_by, sources)
        writer = partitioned_df.write.partitionBy(*self._levels)
        writer.options(**write_options(self.separator)).csv(
            f"{files.root}/{staging_dir}"
        )
        if not files.exists(self._folder):
            files.replace(staging_dir, self._folder)
            return
        partition_glob = self._leaf(["*"] * len(self.folders))
        new_files = self._parts(files, staging_dir, [partition_glob])
        target_partitions = {partition_glob}
        if near is not None:
            near_values = collect_partition_values(
                near.select(*map(Folder.value, self.folders))
            )
            target_partitions = {*new_files, *map(self._leaf, near_values)}
        old_files = self._parts(files, self._folder, target_partitions)
        header = self.separator.join(
            f'"{c}"' for c in df.columns if c not in self._levels
        )
        for partition in {*new_files, *old_files}:
            for new, old in zip_longest(new_files[partition], old_files[partition]):
                if new is None:
                    files.write(f"{staging_dir}/{old}", f"{header}\n")
                files.replace(
                    f"{staging_dir}/{new or old}", f"{self._folder}/{old or new}"
                )

    def _leaf(self, values: Iterable[str]) -> str:
        return "/".join(f"{name}={value}" for name, value in zip(self._levels, values))

    @staticmethod
    def _parts(
        files: FileStore, base_dir: str, partitions: Iterable[str]
    ) -> dict[str, list[str]]:
        """List Spark's CSV part files in ``partitions`` under ``base_dir``, keyed by partition."""
        part_files = defaultdict(list)
        for partition in partitions:
            for path in files.matching(
                posixpath.join(base_dir, partition, "part-*.csv")
            ):
                relative_path = path.removeprefix(f"{base_dir}/")
                part_files[posixpath.dirname(relative_path)].append(relative_path)
        return part_files
