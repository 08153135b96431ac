"""The landing zone: one file per response, indexed by manifests.

Each body is stored byte for byte in ``bodies/<feed>/<yyyy>/<MM>/<dd>/<response id>.body``. Once it
is fully written, the collector records the other ``feed_responses`` columns as a JSON line in any
new file under ``manifests/month=<yyyyMM>``. This avoids listing the body files, however many there
are, and lets tasks read only the new ones, including zero-byte files.
"""

from __future__ import annotations

import logging
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_format,
    lit,
    make_valid_utf8,
    regexp_replace,
    substring,
)
from pyspark.sql.types import StructType

from hazardlake.operators.keyed import first_per_key
from hazardlake.runs import ALL_RUNS, RunRange
from hazardlake.sources.arrow_files import locate
from hazardlake.sources.tables import SCHEMAS

# Maximum number of bodies in each Arrow batch that a task yields.
BODIES_PER_BATCH = 256

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

Batches = Iterator[pa.RecordBatch]


def _body_file_path() -> Column:
    """Build a body's path with a sanitised feed name. The response ID alone makes it unique."""
    feed = regexp_replace(substring("feed", 1, 100), r"\W|^$", "_")
    file_name = concat(col("response_id").cast("string"), lit(".body"))
    date_path = date_format("run_at", "yyyy/MM/dd")
    return concat_ws("/", lit("bodies"), feed, date_path, file_name).alias("file")


@dataclass(frozen=True)
class LandingZone:
    """Responses stored under ``folder``, an absolute path accessible to every executor."""

    spark: SparkSession
    folder: str

    def land(self, responses: DataFrame) -> None:
        """Write or overwrite each response's body file, then append its manifest entry."""
        fs, root = locate(self.folder)

        def write_bodies(batches: Batches) -> Batches:
            for batch in batches:
                for rel_path, body in zip(batch["file"].to_pylist(), batch["body"]):
                    path = f"{root}/{rel_path}"
                    tmp_path = f"{root}/{rel_path}.{uuid.uuid4().hex}"
                    fs.create_dir(posixpath.dirname(path))
                    with fs.open_output_stream(tmp_path) as sink:
                        sink.write(body.as_buffer())
                    fs.move(tmp_path, path)
                yield batch.drop_columns(["file", "body"])

        bodies_df = responses.fillna({"body": ""}).select("*", _body_file_path())
        manifest_df = bodies_df.mapInArrow(write_bodies, responses.drop("body").schema)
        writer = manifest_df.withColumn("month", date_format("run_at", "yyyyMM")).write
        writer.partitionBy("month").option(
            "timestampNTZFormat", _TIMESTAMP_FORMAT
        ).json(f"{self.folder}/manifests", mode="append")

    def listed(self, runs: RunRange = ALL_RUNS) -> DataFrame:
        """Read deduplicated manifest entries (no bodies) for ``runs``, skipping malformed lines."""
        full_schema = StructType.fromDDL(SCHEMAS["feed_responses"])
        schema = StructType([field for field in full_schema if field.name != "body"])
        fs, root = locate(self.folder)
        if fs.get_file_info(f"{root}/manifests").type == FileType.NotFound:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(f"{schema.toDDL()}, month string")
        df = reader.json(f"{self.folder}/manifests").filter(runs.covers("run_at"))
        if runs.since is not None:
            df = df.filter(col("month") >= f"{runs.since:%Y%m}")
        valid_df = df.drop("month").dropna(
            subset=["response_id", "feed", "office_id", "run_at"]
        )
        return first_per_key(valid_df, ["response_id"], schema.names)

    def with_bodies(self, manifest_df: DataFrame) -> DataFrame:
        """Load each entry's body and return ``feed_responses`` rows clustered by feed and run time.

        Unreadable files are logged and skipped. Invalid UTF-8 bytes are replaced.
        """
        fs, root = locate(self.folder)

        def read_file(rel_path: str) -> bytes | None:
            try:
                with fs.open_input_stream(f"{root}/{rel_path}") as source:
                    return source.read()
            except OSError as error:
                logging.getLogger(__name__).warning(
                    "%s is not taken in: %s", rel_path, error
                )
                return None

        def read_bodies(batches: Batches) -> Batches:
            for batch in batches:
                for offset in range(0, batch.num_rows, BODIES_PER_BATCH):
                    chunk = batch.slice(offset, BODIES_PER_BATCH)
                    bodies = pa.array(
                        map(read_file, chunk["file"].to_pylist()), pa.binary()
                    )
                    yield chunk.drop_columns("file").append_column("body", bodies)

        # Set the partition count explicitly: Spark would otherwise size partitions by the manifest
        # entries, which are far smaller than their bodies.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        sort_keys = ["feed", "run_at", "response_id"]
        sorted_df = manifest_df.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        schema = f"{manifest_df.schema.toDDL()}, body binary"
        bodies_df = sorted_df.select("*", _body_file_path()).mapInArrow(
            read_bodies, schema
        )
        decoded_body = make_valid_utf8(col("body").cast("string"))
        return bodies_df.dropna(subset=["body"]).withColumn("body", decoded_body)
