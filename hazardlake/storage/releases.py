"""Release manifests that tell readers which directories make up each table.

A release is one small JSON file. Publishing the next one commits all of a job's tables atomically,
which overwriting Parquet in place cannot do.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from dataclasses import asdict, dataclass, field

from pyspark.sql.types import StructType

from hazardlake.storage.files import FileStore


@dataclass(frozen=True)
class TableManifest:
    """A table's metadata in a release. ``paths`` are leaf directories relative to the table."""

    schema: str
    folder_names: list[str]
    paths: list[str]

    def struct_type(self) -> StructType:
        """Return the table's Spark schema."""
        return StructType.fromJson(json.loads(self.schema))

    def as_query(self, table_dir: str) -> str:
        """Build a Spark SQL query that reads this version of the table in any session."""
        dtypes = [
            (column.name, column.dataType.simpleString())
            for column in self.struct_type()
        ]
        if not self.paths:
            null_columns = ", ".join(
                f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in dtypes
            )
            return f"SELECT {null_columns} WHERE false"
        columns = ", ".join(
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in dtypes
        )
        path_glob = f"{table_dir}/{{{','.join(self.paths)}}}"
        return f"SELECT {columns} FROM parquet.`{path_glob}` WITH (basePath = '{table_dir}')"


@dataclass(frozen=True)
class Release:
    """A snapshot of all table manifests, with the metrics reported by the publishing job."""

    number: int = 0
    tables: dict[str, TableManifest] = field(default_factory=dict)
    figures: dict[str, dict[str, int]] = field(default_factory=dict)


def _folder(number: int) -> str:
    return f"_releases/{number:010d}"


def get_latest_release(files: FileStore) -> Release:
    """Return the latest release, or an empty one for a new warehouse.

    Releases are numbered without gaps, so a binary search finds it without listing them.
    """

    def is_unpublished(number: int) -> bool:
        return not files.exists(_folder(number))

    upper_bound = 1
    while not is_unpublished(upper_bound):
        upper_bound *= 2
    latest_number = bisect_left(range(1, upper_bound), True, key=is_unpublished)
    if latest_number == 0:
        return Release()
    payload = json.loads(files.read(f"{_folder(latest_number)}/release.json"))
    tables = {
        name: TableManifest(**manifest) for name, manifest in payload["tables"].items()
    }
    return Release(payload["number"], tables, payload["figures"])


def try_publish(files: FileStore, release: Release) -> bool:
    """Publish ``release`` atomically; return False if another job claimed its number first.

    The file is written to a staging directory, which is then renamed. Unlike renaming a file, this
    never overwrites an existing release.
    """
    release_json = json.dumps(asdict(release), ensure_ascii=False)
    staging_dir = f"_releases/draft-{uuid.uuid4().hex}"
    release_dir = _folder(release.number)
    files.write(f"{staging_dir}/release.json", release_json)
    files.rename(staging_dir, release_dir)
    return files.read(f"{release_dir}/release.json") == release_json
