"""Generate a small storm damage dataset with edge cases. All data is synthetic, including addresses and malformed files."""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.plane import Shape, multipolygon, polygon, rectangle
from tests.support.storm import DAMAGE_FLAGS, FIELDS, PLACEHOLDER_BIN
from tidemark.functions.geometry import GEOM_TYPE
from tidemark.sources.dataset import SCHEMAS

START = datetime(2024, 9, 16)

# A district with a cut corner, a narrow slit, a hole, and an island in that hole, in local units of about a metre.
COMPLEX_DISTRICT = multipolygon(
    polygon(
        [
            (0, 0),
            (512, 0),
            (512, 384),
            (384, 512),
            (288, 512),
            (288, 320),
            (280, 320),
            (280, 512),
            (0, 512),
            (0, 0),
        ],
        rectangle(64, 64, 128)[::-1],
    ),
    polygon(rectangle(96, 96, 64)),
)
BOW_TIE = [(0, 0), (12, 10), (12, 0), (0, 9), (0, 0)]

_COORDINATES_TYPE = pa.list_(pa.list_(pa.list_(pa.list_(pa.float64()))))
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "geom": pa.struct({"type": pa.string(), "coordinates": _COORDINATES_TYPE}),
}


def write(folder: Path, **tables: list[dict]) -> Path:
    """Write all input tables as Parquet. Missing columns are null, and omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        columns = (
            column.split() for column in ddl.replace(GEOM_TYPE, "geom").split(",")
        )
        schema = pa.schema(
            {column: _ARROW_TYPES[data_type] for column, data_type in columns}
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return folder


def to_lon_lat(
    geom: dict | None, x_offset: float = 0, y_offset: float = 0
) -> dict | None:
    """Translate a geometry in local units and convert it to longitude/latitude degrees.

    The results are not exactly representable in floating point, so collinear points may not stay collinear.
    """

    def to_degrees(position: list) -> list:
        return [
            -73.95 + (position[0] + x_offset) * 1.1e-5,
            40.7 + (position[1] + y_offset) * 0.9e-5,
        ]

    return geom and geom | {
        "coordinates": [
            [list(map(to_degrees, r)) for r in rings] for rings in geom["coordinates"]
        ]
    }


def random_ring(rng: random.Random, radius: float, n_vertices: int) -> list:
    polar_coords = [
        (2 * math.pi * i / n_vertices, radius * rng.uniform(0.75, 1))
        for i in range(n_vertices)
    ]
    return [
        (r * math.cos(angle), r * math.sin(angle))
        for angle, r in polar_coords + polar_coords[:1]
    ]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    footprints = _generate_footprints(rng)
    districts = _generate_districts(rng)
    addresses = _generate_addresses(rng, footprints)
    reports = _generate_reports(rng, addresses, footprints)
    return {
        "building_footprints": footprints,
        "community_districts": districts,
        "flood_extents": _generate_extents(rng),
        "address_points": addresses,
        "damage_reports": reports,
        "inspections": _generate_inspections(rng, reports),
        "report_files": _files(rng, reports),
        "footprint_documents": _paginate_features(
            rng, _generate_footprint_release(rng, footprints)
        ),
        "district_documents": _paginate_features(
            rng, _generate_district_release(districts)
        ),
    }


def _inject_edge_case(rng: random.Random, default, *edge_cases, share: float = 0.1):
    return rng.choice(edge_cases) if rng.random() < share else default


def _generate_districts(rng: random.Random) -> list[dict]:
    east_district = polygon(rectangle(512, 0, 300, 512)[::-1])
    districts = [
        (101, "North", to_lon_lat(COMPLEX_DISTRICT)),
        (102, "North", to_lon_lat(east_district)),
        (102, "north", to_lon_lat(east_district)),
        (None, None, to_lon_lat(polygon(random_ring(rng, 170, 300)), 520, 200)),
        (201, "South", to_lon_lat(multipolygon(east_district))),
        (202, "South", to_lon_lat(polygon(rectangle(5000, 5000, 100)))),
        (203, "South", None),
        (204, "South", multipolygon()),
    ]
    return [
        dict(district_id=9 - i, district_code=c, borough=b, geom=g)
        for i, (c, b, g) in enumerate(districts)
    ]


def _generate_footprints(rng: random.Random) -> list[dict]:
    boundary_squares = [
        (0, 0, 10),
        (505, 100, 10),
        (512, 30, 10),
        (438, 438, 10),
        (490, 490, 10),
        (275, 400, 20),
        (70, 70, 10),
    ]
    geoms = [
        to_lon_lat(polygon(rectangle(*square)))
        for square in (*boundary_squares, (64, 64, 128), (50, 50, 160), (96, 96, 64))
    ]
    geoms += [
        to_lon_lat(polygon(rectangle(220 + 8 * i, 260, 8, 14))) for i in range(45)
    ]
    geoms += [
        to_lon_lat(
            polygon([(i, i), (i + 7, i + 7), (i, i + 14), (i - 7, i + 7)]), 600, 380
        )
        for i in range(0, 70, 7)
    ]
    templates = [
        polygon(rectangle(0, 0, 9, 13)),
        polygon(rectangle(0, 0, 11, 12)[::-1]),
        polygon(rectangle(0, 0, 20), rectangle(5, 5, 9)),
        multipolygon(polygon(rectangle(0, 0, 9)), polygon(rectangle(14, 2, 4))),
        polygon(BOW_TIE),
        polygon([(0, 0), (9, 0), (9, 0), (5, 11), (0, 0)]),
    ]
    geoms += [
        to_lon_lat(
            rng.choice(templates), rng.randrange(200, 830), rng.randrange(-10, 240)
        )
        for _ in range(130)
    ]
    edge_case_bins = [None, "1000003", "77", "10000031"]
    geoms += [geoms[70]] * 4 + [
        None,
        multipolygon(),
        to_lon_lat(polygon(random_ring(rng, 20, 60)), 100, 300),
    ]
    return [
        dict(
            footprint_id=footprint_id,
            bin=(
                PLACEHOLDER_BIN
                if footprint_id % 90 == 7
                else _inject_edge_case(
                    rng, str(1000000 + footprint_id), *edge_case_bins
                )
            ),
            building_name=_inject_edge_case(rng, None, 'The "Old" Mill', "Café\nAnnex"),
            built_year=_inject_edge_case(rng, rng.randrange(1880, 2024), None, 0, 2090),
            roof_height_ft=_inject_edge_case(
                rng, rng.uniform(10, 90), None, 0.0, 9999.0, math.nan
            ),
            ground_elev_ft=_inject_edge_case(rng, rng.uniform(0, 60), None, math.inf),
            edited_at=_inject_edge_case(
                rng, datetime(2020, 1, 1, microsecond=footprint_id), None
            ),
            geom=geom,
        )
        for footprint_id, geom in zip(rng.sample(range(len(geoms)), len(geoms)), geoms)
    ]


def _generate_extents(rng: random.Random) -> list[dict]:
    def generate_flood_geom() -> dict:
        simple_geom = polygon(random_ring(rng, rng.randrange(20, 70), 17))
        edge_cases = (
            polygon(random_ring(rng, 70, 30), random_ring(rng, 25, 9)),
            multipolygon(simple_geom, polygon(rectangle(10, 10, 70, 12))),
        )
        return to_lon_lat(
            _inject_edge_case(rng, simple_geom, *edge_cases, share=0.4),
            rng.randrange(200, 800),
            rng.randrange(0, 330),
        )

    extents = [(rng.choice([2, 3, 7, 8]), generate_flood_geom()) for _ in range(36)]
    extents += [extents[0]] * 3 + [
        (3, None),
        (5, multipolygon()),
        (8, to_lon_lat(polygon(random_ring(rng, 260, 150)), 450, 150)),
    ]
    extents += [
        (2, to_lon_lat(polygon(rectangle(228, 274, 40)))),
        (7, to_lon_lat(polygon(rectangle(220, 260, 24, 14)))),
    ]
    return [
        dict(
            extent_id=100 - i,
            survey_id=survey_id,
            observed_at=START + timedelta(days=survey_id, hours=rng.randrange(3)),
            depth_ft=_inject_edge_case(rng, rng.uniform(0.1, 6), None, share=0.3),
            geom=geom,
        )
        for i, (survey_id, geom) in enumerate(extents)
    ]


def _generate_addresses(rng: random.Random, footprints: list[dict]) -> list[dict]:
    streets = [
        "Elm St",
        "Elms Street",
        "Alm st.",
        "Große  Ave",
        "Vére Blvd.",
        "Mill ROAD ",
    ]
    addresses = []
    for footprint in footprints + footprints[20:30]:
        west, south, east, north = Shape(footprint["geom"]).box or (
            -73.9,
            40.6,
            -73.9,
            40.6,
        )
        address = dict(
            address_id=len(addresses),
            house_number=_inject_edge_case(
                rng, str(rng.randrange(1, 50)), None, "12A", "12-02", "One"
            ),
            street=_inject_edge_case(rng, rng.choice(streets), None, ""),
            zip_code=_inject_edge_case(
                rng, "10001" if west < -73.945 else "11201", None
            ),
            bin=footprint["bin"],
            latitude=_inject_edge_case(
                rng, (south + north) / 2, None, math.nan, share=0.04
            ),
            longitude=(west + east) / 2,
        )
        addresses.append(address)
    return addresses


def _generate_reports(
    rng: random.Random, addresses: list[dict], footprints: list[dict]
) -> list[dict]:
    vertex_by_bin = {
        f["bin"]: Shape(f["geom"]).points[0] for f in footprints if Shape(f["geom"])
    }
    reporting_addresses = rng.sample(addresses, 150)

    def generate_report(received_at: datetime, share: float) -> dict:
        address = rng.choice(reporting_addresses[: rng.choice([8, 150, 150])])
        address_text = f"{address['house_number']} {address['street']}"
        building_id = address["bin"]
        lon = address["longitude"] + rng.gauss(0, 2e-4)
        lat = (address["latitude"] or 40.7) + rng.gauss(0, 1e-4)
        edge_case_points = [
            (lat, lon),
            (0.0, -0.0),
            (lon, math.nan),
            (None, lat),
            (-72.5, 42.0),
            (-74.1, 40.9),
            (-73.947, 40.7012),
        ]
        lon, lat = _inject_edge_case(
            rng,
            (lon, lat),
            *edge_case_points,
            vertex_by_bin.get(building_id, (lon, 0.0)),
            share=2 * share,
        )
        edge_case_addresses = [
            f"\xa0 {address_text.lower()} \t",
            f"{address_text}, Apt 2",
            f"{address_text}x",
            address_text[:-1],
            f'"{address_text}"\r\nnote',
            "ﬁ ᾳ ŉ",
            " ",
            ". ,",
            None,
        ]
        delay = _inject_edge_case(
            rng,
            timedelta(hours=rng.randrange(9)),
            *(timedelta(hours=h) for h in (48, 48.001, 200, -3, 1e-7)),
        )
        return dict(
            reported_at=_inject_edge_case(rng, received_at - delay, None),
            address=_inject_edge_case(
                rng, address_text, *edge_case_addresses, share=4 * share
            ),
            city=_inject_edge_case(rng, "Made-up Harbor", " weißen ", "", None),
            zip_code=_inject_edge_case(
                rng,
                address["zip_code"] or "11201",
                "11201-1234",
                "1120",
                "11201\n",
                "１１２０１",
                None,
                share=share,
            ),
            **{
                flag: rng.choice([True, False, False, None])
                for flag in (*DAMAGE_FLAGS, "insurance")
            },
            bin=_inject_edge_case(
                rng,
                _inject_edge_case(rng, building_id, PLACEHOLDER_BIN, share=0.33),
                f" {building_id}.0",
                "9999999",
                None,
                share=2 * share,
            ),
            latitude=lat,
            longitude=lon,
        )

    batches = []
    for batch_id in range(30):
        received_at = START + timedelta(
            hours=rng.choice(
                [0, 7 * 24, rng.randrange(20 * 24), rng.randrange(20 * 24)]
            )
        )
        batch_size, share = (
            (400, 0.05)
            if batch_id == 5
            else (30, 0.4) if batch_id % 9 == 0 else (rng.randrange(1, 50), 0.05)
        )
        batches.append(
            (
                received_at,
                [generate_report(received_at, share) for _ in range(batch_size)],
            )
        )
    redelivered_batches = [
        batches[0][1][::-1],
        batches[0][1],
        batches[9][1][1:],
        batches[18][1] + batches[18][1][:1],
    ]
    batches += [
        (START + timedelta(days=13, hours=23), rows) for rows in redelivered_batches
    ]

    reports = [
        row
        | dict(
            batch_id=batch_id,
            channel=f"channel {batch_id % 3}",
            received_at=received_at + timedelta(hours=i % 2),
        )
        for batch_id, (received_at, rows) in enumerate(batches)
        for i, row in enumerate(rows)
    ]
    return [
        row | dict(report_id=report_id)
        for report_id, row in enumerate(rng.sample(reports, len(reports)))
    ]


def _generate_inspections(rng: random.Random, reports: list[dict]) -> list[dict]:
    messages = []
    for inspection_id, report in enumerate(rng.sample(reports, 300)):
        inspected_at = (report["reported_at"] or START) + timedelta(
            hours=rng.choice([0, 5, 30, 72, 72.001])
        )
        findings = {
            flag: _inject_edge_case(rng, rng.random() < 0.5, None, "true", 1)
            for flag in DAMAGE_FLAGS
        }
        payload = json.dumps(
            findings
            | {
                "water_depth_in": _inject_edge_case(
                    rng, rng.choice([0, 8.5, 240]), -1, 240.5, "7", None
                )
            }
        )
        message = dict(
            inspection_id=inspection_id,
            bin=report["bin"],
            inspected_at=_inject_edge_case(rng, inspected_at, None, share=0.03),
            received_at=inspected_at
            + timedelta(
                hours=_inject_edge_case(rng, rng.choice([0, 1, 190]), -1, share=0.03)
            ),
            placard=_inject_edge_case(
                rng,
                rng.choice(["green", "yellow", " Red "]),
                "no access",
                "red\t",
                None,
            ),
            findings=_inject_edge_case(
                rng,
                payload,
                payload[:-3],
                f"{payload} x",
                f"[{payload}]",
                f" {payload}\n",
                "{}",
                "null",
                "",
                None,
            ),
        )
        messages.append(message)
    return messages + rng.choices(messages, k=40)


def _files(rng: random.Random, reports: list[dict]) -> list[dict]:
    def format_value(value):
        boolean_strings = ["true", "T", "Yes", "1"] if value else ["FALSE", "n", "0"]
        return rng.choice(boolean_strings) if isinstance(value, bool) else value

    def generate_csv(header=FIELDS) -> str:
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        )
        non_nan_rows = [
            row
            for row in rng.sample(reports, 40)
            if not math.isnan(row["latitude"] + (row["longitude"] or 0))
        ]
        writer.writerows(
            [
                header,
                *([format_value(row[name]) for name in FIELDS] for row in non_nan_rows),
            ]
        )
        return buffer.getvalue()

    texts = [generate_csv() for _ in range(6)]
    texts += [
        texts[0],
        "",
        "\n\n",
        "Address,City\n",
        f"﻿{generate_csv()}\r\n\n",
        f"\n{generate_csv().rstrip()}",
    ]
    texts += [
        generate_csv(["Address", "ZIP Code", "zip_code", "", 'a "b", c', *FIELDS]),
        generate_csv()[:-60],
    ]
    texts += [
        generate_csv() + record
        for record in (
            "a,b,11201,maybe,,,,1000001,40.7,-74\n",
            "a,b,11201,,,,,1000001,nan,-74",
            "," * 10,
        )
    ]
    return [
        dict(
            file_id=file_id,
            file_name="made_up.csv",
            received_at=START + timedelta(days=file_id, microseconds=7),
            csv_text=text,
        )
        for file_id, text in enumerate(texts)
    ]


def _make_feature(feature_id, properties: dict | None, geom: dict | None) -> dict:
    if geom and geom["type"] == "Polygon":
        geom = geom | {"coordinates": geom["coordinates"][0]}
    return {
        "geometry": geom,
        "properties": properties,
        "id": feature_id,
        "type": "Feature",
    }


def _generate_footprint_release(
    rng: random.Random, footprints: list[dict]
) -> list[dict]:
    features = []
    for footprint in rng.choices(footprints, k=160):
        properties = dict(
            bin=_inject_edge_case(
                rng, footprint["bin"], 1000003, 1000003.5, True, share=0.15
            ),
            built_year=_inject_edge_case(rng, 1999, "1950", "unknown", None, share=0.3),
            roof_height_ft=_inject_edge_case(rng, 30.0, "12.5", 7, share=0.3),
            ground_elev_ft=_inject_edge_case(rng, 5.0, 6),
            edited_at=_inject_edge_case(
                rng,
                f"2024-09-2{rng.randrange(2)}T00:00:00",
                "2019-01-01T00:00:00",
                "soon",
                None,
                share=0.3,
            ),
            status=_inject_edge_case(rng, "standing", "demolished", None, share=0.3),
            **_inject_edge_case(
                rng,
                {},
                {"storeys": 2, "Storeys": 1e2},
                {"geom": True},
                {"a.b `c`": [1]},
                {"note": None},
                share=0.2,
            ),
        )
        feature_id = _inject_edge_case(
            rng,
            footprint["footprint_id"],
            None,
            "7",
            1000 + rng.randrange(9),
            share=0.3,
        )
        geom = _inject_edge_case(
            rng,
            footprint["geom"],
            {"type": "Point", "coordinates": [-73.9, 40.7]},
            polygon(),
            share=0.04,
        )
        features.append(
            _make_feature(
                feature_id, _inject_edge_case(rng, properties, None, share=0.03), geom
            )
        )
    return features


def _generate_district_release(districts: list[dict]) -> list[dict]:
    features = [
        _make_feature(
            d["district_id"], {"district_code": d["district_code"]}, d["geom"]
        )
        for d in districts[1:]
    ]
    updated_geoms = [
        to_lon_lat(polygon(rectangle(west, 0, 256, 512))) for west in (0, 256)
    ]
    return [
        *features,
        _make_feature(None, {"district_code": "103"}, updated_geoms[0]),
        _make_feature(8, {"district_code": 104}, updated_geoms[1]),
    ]


def _paginate_features(rng: random.Random, features: list[dict]) -> list[dict]:
    pages = [
        json.dumps(
            {"features": features[start::4], "type": "FeatureCollection"},
            indent=rng.choice([None, 1]),
        )
        for start in range(4)
    ]
    pages += [
        pages[0],
        pages[1][:-30],
        f"{pages[2]}]",
        '{"features": []}',
        '{"error": true}',
        '{"features": {}}',
        "[]",
        "",
    ]
    return [
        dict(document_id=document_id, fetched_at=START, geojson_text=text)
        for document_id, text in enumerate(pages)
    ]
