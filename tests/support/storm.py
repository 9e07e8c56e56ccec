"""In-memory dataset with reference results shared across tests, computed row by row in plain Python."""

import csv
import io
import json
import re
import unicodedata
from collections import defaultdict
from functools import cached_property
from pathlib import Path
from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow.parquet as pq

from tests.support.plane import Shape, boxes_intersect
from tidemark.plans import sql
from tidemark.sources.dataset import SCHEMAS

PLACEHOLDER_BIN = "3000000"
DAMAGE_FLAGS = ("no_electricity", "basement_flooded", "roof_damaged")
FIELDS = (
    "address",
    "city",
    "zip_code",
    *DAMAGE_FLAGS,
    "insurance",
    "bin",
    "latitude",
    "longitude",
)
SPACES = "".join(c for c in map(chr, range(0x10000)) if unicodedata.category(c) == "Zs")
BOOLEAN_STRINGS = dict.fromkeys(["true", "t", "yes", "y", "1"], True) | dict.fromkeys(
    ["false", "f", "no", "n", "0"], False
)


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = group_by_key(pair for a, b in edges for pair in ((a, b), (b, a)))
    root_by_node = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in root_by_node:
                root_by_node[node] = root
                stack += neighbours[node]
    return root_by_node


def cleaned(text: str | None) -> str | None:
    def to_upper(char: str) -> str:
        single_char_forms = [
            form for form in (char.upper(), char.title(), char) if len(form) == 1
        ]
        return "ẞ" if char == "ß" else single_char_forms[0]

    return text and "".join(map(to_upper, text)).strip(SPACES)


def outcomes(report) -> dict:
    def check_nullable(value, predicate):
        return None if value is None else bool(predicate(value))

    in_manhattan = [
        check_nullable(report.latitude, lambda y: 40.6 <= y <= 40.9),
        check_nullable(report.longitude, lambda x: -74.1 <= x <= -73.9),
    ]
    return {
        "latitude": check_nullable(report.latitude, lambda y: 40 <= y <= 42),
        "longitude": check_nullable(report.longitude, lambda x: -74.5 <= x <= -72.5),
        "address": check_nullable(report.address, lambda text: text.strip(SPACES)),
        "bin": check_nullable(
            report.bin,
            lambda text: text.isascii() and text.isdigit() and len(text) >= 7,
        ),
        "zip_code": check_nullable(
            report.zip_code,
            lambda text: text.isascii() and text.isdigit() and len(text) == 5,
        ),
        "location": not (
            (report.zip_code or "").startswith("100") and False in in_manhattan
        ),
    }


def verdict(report) -> bool | None:
    results = list(outcomes(report).values())
    return False if False in results else None if None in results else True


def in_region(row) -> bool:
    return 40 <= (row.latitude or 0) <= 42 and -74.5 <= (row.longitude or 0) <= -72.5


def is_damaged(report) -> bool:
    return any(getattr(report, flag) for flag in DAMAGE_FLAGS)


def event_order(report) -> tuple:
    return report.reported_at or report.received_at, report.report_id


def count_reports_and_flags(reports: list) -> tuple:
    return len(reports), *(
        sum(bool(getattr(r, flag)) for r in reports)
        for flag in (*DAMAGE_FLAGS, "insurance")
    )


def parse_csv_rows(text: str) -> list[list[str]]:
    return [
        row
        for row in csv.reader(io.StringIO(text.removeprefix("﻿"), newline=""))
        if row
    ]


def parse_report_record(row: list[str]) -> SimpleNamespace | str:
    """Parse a CSV record into a report, or return an error code if it is malformed."""
    if len(row) != len(FIELDS):
        return "wrong_width"
    if any(value and value.lower() not in BOOLEAN_STRINGS for value in row[3:7]):
        return "bad_value"
    if any(
        value
        and not re.fullmatch(r"(?ai)[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan", value)
        for value in row[8:]
    ):
        return "bad_value"
    parsers = (
        [str] * 3
        + [lambda value: BOOLEAN_STRINGS[value.lower()]] * 4
        + [str, float, float]
    )
    return SimpleNamespace(
        **{
            name: parse(text) if text else None
            for name, parse, text in zip(FIELDS, parsers, row)
        }
    )


def reference_district_counts(
    reports: list, footprints: list, districts: list
) -> list[tuple]:
    """Compute the expected published counts with a brute-force join of reports, footprints and districts."""
    reports_by_bin = group_by_key((r.bin, r) for r in reports)
    reports_by_geom = defaultdict(list)
    for d in districts:
        reports_by_geom[json.dumps(d.geom)] += [
            r
            for f in footprints
            if reports_by_bin[f.bin] and is_within(f, d)
            for r in reports_by_bin[f.bin]
        ]
    ids_by_geom = group_by_key(
        (json.dumps(d.geom), d.district_id)
        for d in districts
        if d.district_id is not None
    )
    return [
        (min(ids_by_geom[geom], default=None), *count_reports_and_flags(matches))
        for geom, matches in reports_by_geom.items()
        if matches
    ]


def is_within(inner, outer) -> bool:
    """Return whether ``inner`` is within ``outer``. Results are cached because many tests check the same pairs."""
    if not (
        inner.shape
        and outer.shape
        and boxes_intersect(inner.shape.box, outer.shape.box)
    ):
        return False
    cache = vars(inner).setdefault("containers", {})
    if outer.shape not in cache:
        cache[outer.shape] = inner.shape.is_within(outer.shape)
    return cache[outer.shape]


class StormDataset:
    def __init__(self, folder: Path):
        self.folder = str(folder)

    def table(self, name: str) -> list[SimpleNamespace]:
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return [
            (
                SimpleNamespace(**row, shape=Shape(row["geom"]))
                if "geom" in row
                else SimpleNamespace(**row)
            )
            for row in rows
        ]

    def query(self, statement: str) -> tuple[list[str], list[tuple]]:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.read_parquet(f"{self.folder}/{name}.parquet").create_view(
                    name
                )
            result = connection.sql(statement)
            return result.columns, result.fetchall()

    @cached_property
    def reports(self) -> list:
        return self.table("damage_reports")

    @cached_property
    def valid(self) -> list:
        return [report for report in self.reports if verdict(report)]

    @cached_property
    def valid_by_bin(self) -> dict:
        return group_by_key((report.bin, report) for report in self.valid)

    @cached_property
    def footprints(self) -> list:
        return self.table("building_footprints")

    @cached_property
    def drawn(self) -> list:
        return [footprint for footprint in self.footprints if footprint.shape]

    @cached_property
    def districts(self) -> list:
        return self.table("community_districts")

    @cached_property
    def extents(self) -> list:
        return self.table("flood_extents")

    @cached_property
    def inspections(self) -> list:
        """Inspections that pass validation during ingestion."""
        columns, rows = self.query(sql.statement("ingest_inspections"))
        return [
            SimpleNamespace(**dict(zip(columns, row)))
            for row in rows
            if row[-1] is None
        ]

    @cached_property
    def placed(self) -> list[tuple]:
        """All (footprint, district) pairs where the footprint is within the district."""
        return [(f, d) for f in self.drawn for d in self.districts if is_within(f, d)]

    @cached_property
    def district_bins(self) -> set[tuple]:
        return {(d.district_id, f.bin) for f, d in self.placed if f.bin is not None}

    @cached_property
    def wetted(self) -> list[tuple]:
        """All (footprint, flood extent) pairs whose geometries intersect."""
        return [
            (f, e)
            for e in self.extents
            if e.shape
            for f in self.near(e.shape.box)
            if f.shape.meets(e.shape)
        ]

    @cached_property
    def flooded_bins(self) -> list[tuple]:
        groups = group_by_key(
            ((e.survey_id, f.bin), (f, e)) for f, e in self.wetted if f.bin is not None
        )
        return [
            (
                *key,
                len({f.footprint_id for f, _ in pairs}),
                len({e.extent_id for _, e in pairs}),
                max(
                    (e.depth_ft for _, e in pairs if e.depth_ft is not None),
                    default=None,
                ),
                min(e.observed_at for _, e in pairs),
            )
            for key, pairs in groups.items()
        ]

    def near(self, bbox: tuple, margin: float = 0.0) -> list:
        """Return the footprints whose bounding box is within ``margin`` degrees of ``bbox``."""
        west, south, east, north = self._boxes.T
        intersects = (
            (west - margin <= bbox[2])
            & (bbox[0] <= east + margin)
            & (south - margin <= bbox[3])
            & (bbox[1] <= north + margin)
        )
        return [self.drawn[i] for i in np.flatnonzero(intersects)]

    @cached_property
    def _boxes(self) -> np.ndarray:
        return np.array([footprint.shape.box for footprint in self.drawn]).reshape(
            -1, 4
        )

    @cached_property
    def deliveries(self) -> list:
        """CSV files with their parsed ``records`` and an ``is_sound`` flag that is true if no record is malformed."""
        files = self.table("report_files")
        for file in files:
            file.records = [
                parse_report_record(row) for row in parse_csv_rows(file.csv_text)[1:]
            ]
            file.is_sound = not any(isinstance(record, str) for record in file.records)
        return files

    def stored_records(self, table_by_verdict: dict) -> list[tuple]:
        """Return (file_id, table, *cleaned fields, load time) for each record expected to be loaded.

        A record is loaded if its file is well-formed and its validation result maps to a target table.
        """
        return [
            (
                f.file_id,
                table_by_verdict[verdict(r)],
                cleaned(r.address),
                cleaned(r.city),
                *list(vars(r).values())[2:],
                f.received_at,
            )
            for f in self.deliveries
            if f.is_sound
            for r in f.records
            if verdict(r) in table_by_verdict
        ]

    @cached_property
    def footprint_features(self) -> list:
        return self._features("footprint_documents", "footprint_id", "bin")

    @cached_property
    def district_features(self) -> list:
        return self._features("district_documents", "district_id", "district_code")

    def _features(self, table_name: str, id_column: str, code_column: str) -> list:
        parsed_features = []
        for page in self.table(table_name):
            try:
                features = json.loads(page.geojson_text)["features"]
            except (ValueError, KeyError, TypeError):
                continue
            for index, feature in enumerate(
                features if isinstance(features, list) else []
            ):
                properties = feature.get("properties") or {}
                geometry = feature.get("geometry") or {}
                geom = {
                    "type": geometry.get("type"),
                    "coordinates": geometry.get("coordinates"),
                }
                if geom["type"] == "Polygon":
                    geom["coordinates"] = geom["coordinates"] and [geom["coordinates"]]
                elif geom["type"] != "MultiPolygon":
                    geom = None
                feature_id = (
                    feature.get("id") if type(feature.get("id")) is int else None
                )
                code = (
                    str(properties[code_column])
                    if type(properties.get(code_column)) in (int, str)
                    else None
                )
                key_fields = {
                    "id": feature_id,
                    id_column: feature_id,
                    "code": code,
                    code_column: code,
                    "page": page.document_id,
                }
                parsed_features.append(
                    SimpleNamespace(
                        **key_fields,
                        place=index,
                        properties=properties,
                        geom=geom,
                        shape=Shape(geom),
                    )
                )
        return parsed_features
