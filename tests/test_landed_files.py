"""Tests for landing zone ingestion, using synthetic responses and some deliberately corrupt files."""

import hashlib
from pathlib import Path

from hazardlake import jobs
from hazardlake.jobs.intake.validation import QUARANTINE
from hazardlake.runs import RunRange
from hazardlake.sources.landing import LandingZone
from tests.support import at, rows, text_body, values


def test_landing_round_trip_preserves_metadata_and_body_bytes(lake):
    body = "\ufeff" + text_body("2024,1,2,1 태풍 🌀 \0", ending="\r\n") + "\r \n\n"
    subject = "../a b/%41\n" + "긴" * 300
    run_at = "2024-08-14 06:30:15.000001"
    lake.respond("typhoons", body, run_at, subject, office=-3)
    lake.respond("typhoons", None, subject="")
    lake.respond("../?", "", status=None)
    lake.respond("", "x")
    default_run_at = at("2024-08-14 06:00")
    empty_digest = hashlib.sha256(b"").hexdigest()
    digest = hashlib.sha256(body.encode()).hexdigest()
    size = len(body.encode())
    assert rows(lake.run(jobs.landed_files_intake)) == [
        (1, "typhoons", -3, subject, at(run_at), 200, size, digest, "accepted"),
        (2, "typhoons", 1, "", default_run_at, 200, 0, empty_digest, "empty"),
        (3, "../?", 1, None, default_run_at, None, 0, empty_digest, "http_error"),
        (
            4,
            "",
            1,
            None,
            default_run_at,
            200,
            1,
            hashlib.sha256(b"x").hexdigest(),
            "unknown_feed",
        ),
    ]
    bodies_dir = Path(lake.warehouse_dir, "landing_zone/bodies/typhoons/2024/08/14")
    assert {file.name: file.read_bytes() for file in bodies_dir.iterdir()} == {
        "1.body": body.encode(),
        "2.body": b"",
    }


def test_late_and_repaired_files_are_ingested_once_and_readable_downstream(lake):
    zone = LandingZone(lake.spark, f"{lake.source_dir}/zone")

    def land_response(response_id: int) -> Path:
        zone.land(
            lake.source.table("feed_responses").filter(f"response_id = {response_id}")
        )
        return next(Path(zone.folder).rglob(f"{response_id}.body"))

    def ingest(**options) -> list[tuple]:
        result_df = jobs.landing_folder_intake(
            lake.spark, zone.folder, lake.warehouse_dir, **options
        )
        return rows(result_df, "response_id", "verdict")

    land_response(
        lake.respond("typhoons", text_body("2024,1,2,1"), "2024-08-13", "2024")
    )
    land_response(
        lake.respond("typhoons", text_body(), "2024-08-12", "2023")
    ).write_bytes(b"\xff")
    land_response(lake.respond("typhoons", text_body(), "2024-08-14", "2022")).unlink()
    Path(zone.folder, "manifests/month=202408/torn.json").write_text(
        '{"response_id": 9, "fe'
    )
    assert ingest() == [(1, "accepted"), (2, "broken")]

    land_response(
        lake.respond("typhoons", text_body(*["2024,1,2,1"] * 2), "2024-08-13", "2024")
    )
    land_response(1)
    land_response(3)
    recent_runs = RunRange(since=at("2024-08-13"))
    assert ingest(runs=recent_runs) == [
        (1, "superseded"),
        (3, "accepted"),
        (4, "accepted"),
    ]
    assert values(lake.warehouse.read(QUARANTINE), "response_id") == [1, 2]
    inbox_dir = f"{lake.warehouse_dir}/inbox"
    assert lake.spark.read.parquet(f"{inbox_dir}/feed_responses.parquet").count() == 4
    assert rows(jobs.typhoon_count(lake.spark, inbox_dir), "year", "typhoon") == [
        (2022, 0),
        (2024, 2),
    ]
