"""Test validation of landed responses. The malformed bodies are synthetic."""

import pytest

from hazardlake import jobs
from hazardlake.jobs.intake.validation import ACCEPTED, QUARANTINE
from hazardlake.sources.responses import response_rejection_reason
from hazardlake.sources.tables import SCHEMAS
from tests.support import at, rows, text_body, values

VALID_BODIES = {
    "typhoons": ["#START7777\n#7777END"],
    "rain_gauges": ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}'],
    "earthquakes": [
        "<a/>",
        '<a b="1" />\n<!-- end -->',
        '<?xml version="1.0" encoding="UTF-8"?>\n<a><b>1</b><c/></a>\n',
        "﻿<a>text &amp; more</a>",
        "<!DOCTYPE a><a><a><a/></a></a>",
    ],
    "dust_page": ["<p>unclosed</html>"],
}
MALFORMED_BODIES = {
    "typhoons": ["#START7777\n1,2", "1,2\n#7777END", "#start7777 #7777end"],
    "rain_gauges": [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"b": 2}',
        '{"a": 1}, {"b": 2}',
        "{}]",
        '[{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": "line\nbreak"}',
        '{"a": 1,}',
        "null",
    ],
    "earthquakes": [
        "<a><b>1</b>",
        "<a><b/>",
        "<a><b>1</b></a",
        "<a><b>1</c></a>",
        "<a><b>1</b></c>",
        "<a>&</a>",
        "<a></a>x",
        "<a></a><a></a>",
        "<a/><a/>",
        "<a></a></a>",
        "plain text",
    ],
    "dust_page": ["<html><body>", "</HTML>"],
}


def get_rejection_reasons(spark, feed: str, bodies: list[str]) -> dict[str, str | None]:
    responses = [
        (n, feed, 1, None, at("2024-08-14"), 200, body) for n, body in enumerate(bodies)
    ]
    df = spark.createDataFrame(responses, SCHEMAS["feed_responses"])
    return dict(df.select("body", response_rejection_reason()).collect())


@pytest.mark.parametrize("feed", VALID_BODIES)
def test_accepts_valid_bodies_and_rejects_malformed_bodies(spark, feed):
    expected = dict.fromkeys(VALID_BODIES[feed]) | dict.fromkeys(
        MALFORMED_BODIES[feed], "broken"
    )
    assert get_rejection_reasons(spark, feed, list(expected)) == expected


def test_first_matching_validation_rule_takes_precedence(lake):
    valid_body = text_body()
    expected = {
        lake.respond("unheard_of", None, status=None): "http_error",
        lake.respond("unheard_of", " \r\n\t"): "empty",
        lake.respond("Typhoons", valid_body): "unknown_feed",
        lake.respond("short_regions", "cut off", "2024-08-14 07:00"): "broken",
        lake.respond("short_regions", valid_body, "2024-08-14 07:00"): "wrong_hour",
        lake.respond("short_regions", valid_body, "2024-08-14 06:59"): "superseded",
        lake.respond("short_regions", valid_body, "2024-08-14 06:59"): "accepted",
        lake.respond(
            "short_regions", valid_body, "2024-08-14 06:59", status=503
        ): "http_error",
        lake.respond(
            "short_regions", valid_body, "2024-08-14 06:59", subject="other"
        ): "accepted",
        lake.respond(
            "short_regions", valid_body, "2024-08-14 06:59", office=2
        ): "accepted",
    }
    assert (
        dict(rows(lake.run(jobs.response_validation), "response_id", "verdict"))
        == expected
    )


def test_retry_quarantines_superseded_response(lake):
    first_id = lake.respond("typhoons", text_body("first"))
    lake.run(jobs.response_validation)
    retry_id = lake.respond("typhoons", text_body("retry"))
    lake.run(jobs.response_validation)

    accepted_df = lake.warehouse.read(ACCEPTED)
    assert values(accepted_df, "response_id") == [retry_id]
    assert "/feed=typhoons/run_date=2024-08-14/" in accepted_df.inputFiles()[0]
    quarantined = rows(
        lake.warehouse.read(QUARANTINE), "response_id", "verdict", "body"
    )
    assert quarantined == [(first_id, "superseded", text_body("first"))]


def test_latest_response_ignores_late_arriving_older_run(lake):
    lake.respond("typhoons", None, "2024-08-12 05:00")
    latest_id = lake.respond("typhoons", text_body(), "2024-08-12 06:00")
    lake.respond("typhoons", text_body(), "2024-08-11 06:00")
    for failed_run in ("2024-08-12 07:00", "2024-08-13 06:00", "2024-08-13 06:00"):
        lake.respond("typhoons", None, failed_run)
    lake.respond("typhoons", None, office=2)
    assert rows(lake.query(jobs.latest_landed_response).drop("feed", "run_at")) == [
        (1, latest_id, "typhoons/2024/08/12", 2, 2),
        (2, None, None, 0, 1),
    ]
