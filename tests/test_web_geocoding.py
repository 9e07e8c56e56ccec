"""Test the geocoding client against fake services, without opening network connections."""

import io
import json
import time
from functools import partial
from urllib import request
from urllib.error import HTTPError

import pytest

from tests.support.compare import assert_rows_equal, create_df
from tidemark.jobs.enrichment import with_service_points
from tidemark.presets.reports import REPORT_INTAKE
from tidemark.sources.web import HttpGeocoder, RateLimit

FAST_QUOTA = RateLimit(
    requests_per_second=1000,
    connections=2,
    places_per_request=1,
    attempts=2,
    first_backoff_seconds=0,
)


def test_caches_responses_and_retries_only_failed_addresses(spark, store, tmp_path):
    request_log = tmp_path / "asked"

    def fake_geocoder(batch: list) -> list:
        ((_, address),) = batch
        with request_log.open("a") as log:
            log.write(f"{address}\n")
        if address.startswith("3"):
            raise TimeoutError
        return [(-74.0, 40.7) if address.startswith("1") else None]

    addresses = [
        ("1 Elm St", 40.7),
        ("1 ELM STREET, rear", 40.71),
        ("2 Elm St", 40.7),
        ("3 Elm St", 40.7),
        (" ", 40.7),
    ]
    schema = "address string, latitude double, longitude double, city string, zip_code string, bin string"
    reports = create_df(
        spark, [(*row, -74.0, "x", "11201", "1000001") for row in addresses], schema
    )
    pipeline = REPORT_INTAKE.with_hooks(
        before=[
            partial(
                with_service_points,
                store=store,
                geocoder=fake_geocoder,
                quota=FAST_QUOTA,
            )
        ]
    )
    for _ in range(2):
        assert_rows_equal(
            pipeline.judge(reports).select("geocode_status", "mismatch"),
            [
                ("found", False),
                ("found", True),
                ("not_found", None),
                ("unavailable", None),
                ("no_address", None),
            ],
        )
    assert sorted(request_log.read_text().splitlines()) == [
        "1 ELM STREET",
        "2 ELM STREET",
        *["3 ELM STREET"] * 4,
    ]


def test_requests_respect_per_connection_rate_limit():
    timestamps = [
        timestamp
        for _, timestamp in RateLimit(requests_per_second=100, connections=4).paced(
            lambda _: time.monotonic(), range(6)
        )
    ]
    assert timestamps[-1] - timestamps[0] >= 5 * 0.039


def test_retries_http_429_but_not_403():
    status_codes = [429, 200, 403]

    def fake_service(_) -> str:
        if (code := status_codes.pop(0)) != 200:
            raise HTTPError(
                "https://geocoder.invalid", code, "made up", {}, io.BytesIO()
            )
        return "answer"

    responses = FAST_QUOTA.paced(fake_service, "ab")
    assert next(responses) == ("a", "answer")
    with pytest.raises(HTTPError, match="403"):
        next(responses)


def test_http_geocoder_sends_and_parses_json(monkeypatch):
    def fake_urlopen(http_request: request.Request, timeout: float) -> io.StringIO:
        assert json.loads(http_request.data) == [
            {"zip_code": "11201", "address": address} for address in "AB"
        ]
        return io.StringIO('[{"latitude": 40.7, "longitude": -74}, null]')

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    assert HttpGeocoder("https://geocoder.invalid")(
        [("11201", "A"), ("11201", "B")]
    ) == [(-74, 40.7), None]
