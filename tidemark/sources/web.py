"""Call an outside service from tasks, at a bounded rate and with retries. This module travels with those tasks."""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from urllib import request
from urllib.error import HTTPError

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes (ZIP code, address) pairs and gives (longitude, latitude), or None, for each. Raises OSError on failure.
Geocoder = Callable[[list[tuple[str, str]]], list[tuple[float, float] | None]]


@dataclass(frozen=True)
class HttpGeocoder:
    """A :data:`Geocoder` for a batch endpoint that answers a JSON list of addresses with a list of points or nulls."""

    url: str
    headers: tuple[tuple[str, str], ...] = ()
    timeout_seconds: float = 30

    def __call__(
        self, places: list[tuple[str, str]]
    ) -> list[tuple[float, float] | None]:
        body = json.dumps(
            [{"zip_code": zip_code, "address": address} for zip_code, address in places]
        ).encode()
        call = request.Request(
            self.url, body, {"Content-Type": "application/json", **dict(self.headers)}
        )
        with request.urlopen(call, timeout=self.timeout_seconds) as response:
            return [
                point and (point["longitude"], point["latitude"])
                for point in json.load(response)
            ]


@dataclass(frozen=True)
class RateLimit:
    """How hard a service may be used by the whole cluster."""

    requests_per_second: float = 10
    connections: int = 4
    places_per_request: int = 100
    attempts: int = 4
    first_backoff_seconds: float = 0.5

    def paced(self, service: Callable, requests: Iterable) -> Iterator[tuple]:
        """Each request of one connection with its answer, which is ``None`` if every attempt failed.

        Being throttled and server or network trouble are tried again. Any other refusal would recur, so it is raised.
        """
        interval = self.connections / self.requests_per_second
        ready_at = time.monotonic()
        for payload in requests:
            answer = None
            for attempt in range(self.attempts):
                time.sleep(max(ready_at - time.monotonic(), 0))
                ready_at = time.monotonic() + interval
                try:
                    answer = service(payload)
                    break
                except OSError as error:
                    if (
                        isinstance(error, HTTPError)
                        and error.code < 500
                        and error.code != 429
                    ):
                        raise
                    ready_at = max(
                        ready_at,
                        time.monotonic() + self.first_backoff_seconds * 2**attempt,
                    )
            yield payload, answer
