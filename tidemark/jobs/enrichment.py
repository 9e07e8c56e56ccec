"""Geocode reports through an external service, with a persistent cache to avoid repeat lookups."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.analysis.geocoding import (
    MISMATCH_METRES,
    PLACE,
    geocode_offset_metres,
    with_address_key,
)
from tidemark.operators.joins import lookup_join
from tidemark.presets.reports import RULES
from tidemark.runtime import materialize
from tidemark.sources.store import Store
from tidemark.sources.web import Geocoder, RateLimit

GEOCODER_CACHE = "geocoder_cache"

_CACHE_SCHEMA = (
    "zip_code string, address_key string, service_lon double, service_lat double"
)


def with_service_points(
    reports: DataFrame, store: Store, geocoder: Geocoder, quota: RateLimit = RateLimit()
) -> DataFrame:
    """Add each report's geocoded coordinates, their ``offset_m`` from the reported location, and a ``mismatch`` flag.

    Can be used as a pre-validation transform. ``geocode_status`` is ``found``, ``not_found``, ``no_address``, or
    ``unavailable`` when retries were exhausted. Only ``unavailable`` addresses are requested again on the next run.
    """
    keyed_df = materialize(with_address_key(reports))
    is_geocodable = f"address_key IS NOT NULL AND {RULES.rules['zip_code']}"
    cache = store[GEOCODER_CACHE]
    uncached_df = (
        keyed_df.where(is_geocodable)
        .select(PLACE)
        .distinct()
        .join(cache.read_or_empty(_CACHE_SCHEMA), PLACE, "left_anti")
    )
    cache.append(_query_geocoder(uncached_df, geocoder, quota))

    status_expr = f"""CASE WHEN service_lon IS NOT NULL THEN 'found' WHEN was_answered THEN 'not_found'
        WHEN {is_geocodable} THEN 'unavailable' ELSE 'no_address' END"""
    geocoded_df = lookup_join(
        keyed_df, cache.read().selectExpr("*", "true AS was_answered"), PLACE, "left"
    ).selectExpr(
        *reports.columns,
        f"{status_expr} AS geocode_status",
        "service_lon",
        "service_lat",
        f"{geocode_offset_metres('service_lon', 'service_lat')} AS offset_m",
    )
    return geocoded_df.selectExpr("*", f"offset_m > {MISMATCH_METRES} AS mismatch")


def _query_geocoder(
    addresses: DataFrame, geocoder: Geocoder, quota: RateLimit
) -> DataFrame:
    """Geocode addresses with one task per connection, splitting the rate limit across tasks.

    Requests that exhaust their retries yield no rows.
    """

    def geocode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        request_size = quota.places_per_request
        requests = (
            batch.slice(start, request_size)
            for batch in batches
            for start in range(0, len(batch), request_size)
        )
        for request, points in quota.paced(
            lambda rows: geocoder(list(zip(*rows.to_pydict().values()))), requests
        ):
            if points is not None:
                lon, lat = (
                    pa.array([point and point[axis] for point in points], pa.float64())
                    for axis in (0, 1)
                )
                yield request.append_column("service_lon", lon).append_column(
                    "service_lat", lat
                )

    return addresses.repartition(quota.connections, *PLACE).mapInArrow(
        geocode_partition, _CACHE_SCHEMA
    )
