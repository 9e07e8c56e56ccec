"""Match reports to buildings by address or coordinates, and cross-check the two."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.functions.addresses import (
    address_key,
    tokenize_address,
    house_number,
    street,
)
from tidemark.functions.geometry import squared_metres
from tidemark.functions.rules import min_digits
from tidemark.functions.values import is_finite
from tidemark.operators.joins import lookup_join
from tidemark.operators.nearest import with_distance_by_key
from tidemark.operators.rollup import aggregate
from tidemark.operators.similarity import edit_distance_join
from tidemark.operators.spatial import nearest_join, with_point
from tidemark.presets.reports import (
    BIN_DIGITS,
    HAS_REAL_BIN,
    IN_REGION,
    PLACEHOLDER_BIN,
)
from tidemark.runtime import evaluate_once, materialize

# Maximum distance from a report's coordinates to its geocoded address and to a matching building, respectively.
MISMATCH_METRES = 100
NEAR_METRES = 30

PLACE = ["zip_code", "address_key"]
_POINT = ["longitude", "latitude"]
_KEY_PARTS = (
    f"{house_number('address_key')} AS house_number",
    f"{street('address_key')} AS street",
)


def with_address_key(df: DataFrame, address_expr: str = "address") -> DataFrame:
    """Add ``address_key``, the address normalized for case, whitespace, units and suffix abbreviations."""
    tokenized = evaluate_once(df, "_words", tokenize_address(address_expr))
    return evaluate_once(tokenized, "address_key", address_key("_words")).drop("_words")


def standard_addresses(reports: DataFrame) -> DataFrame:
    return with_address_key(reports).selectExpr("report_id", "address_key", *_KEY_PARTS)


def build_address_lookup(address_points: DataFrame) -> DataFrame:
    """Build a lookup table with one row per ZIP code and address key.

    ``n_matches`` counts the usable address points, and ``point`` is the one with the lowest ID.
    """
    usable_points = address_points.where(
        f"zip_code IS NOT NULL AND {is_finite('latitude')} AND {is_finite('longitude')}"
    )
    keyed = with_address_key(usable_points, "concat(house_number, ' ', street)").where(
        "address_key IS NOT NULL"
    )
    return aggregate(
        keyed,
        PLACE,
        n_matches="count(*)",
        point="min(struct(address_id, bin, longitude, latitude))",
    )


def geocode_offset_metres(lon: str, lat: str) -> str:
    """Return SQL for the distance in metres from a geocoded point to the report's coordinates.

    The result is null unless the report's coordinates are in the region.
    """
    return f"IF({IN_REGION}, sqrt({squared_metres(f'longitude - {lon}', f'latitude - {lat}')}), NULL)"


def geocode_exact(reports: DataFrame, address_points: DataFrame) -> DataFrame:
    """Geocode reports by exact address match and flag coordinates that are too far from the matched address."""
    keyed = with_address_key(reports).select("report_id", *PLACE, *_POINT)
    matched = lookup_join(
        keyed, build_address_lookup(address_points), PLACE, "left"
    ).selectExpr(
        "report_id",
        "coalesce(n_matches, 0) AS n_matches",
        "point.address_id",
        "point.bin AS geocoded_bin",
        f"{geocode_offset_metres('point.longitude', 'point.latitude')} AS offset_m",
    )
    return matched.selectExpr("*", f"offset_m > {MISMATCH_METRES} AS mismatch")


def geocode_fuzzy(
    reports: DataFrame, address_points: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Geocode reports with no exact match by street edit distance, blocking on ZIP code and house number.

    Misspellings are deduplicated first, so each is matched once regardless of how many reports contain it.
    """
    is_complete = "house_number IS NOT NULL AND street IS NOT NULL"
    address_lookup = materialize(
        build_address_lookup(address_points)
        .selectExpr("*", *_KEY_PARTS)
        .where(is_complete)
    )
    keyed = with_address_key(reports.where("zip_code IS NOT NULL")).selectExpr(
        "report_id", *PLACE, *_KEY_PARTS
    )
    joined = lookup_join(
        keyed.where(is_complete),
        address_lookup.select(*PLACE, "n_matches"),
        PLACE,
        "left",
    )
    unmatched = materialize(
        joined.where("n_matches IS NULL").selectExpr(
            "report_id", "zip_code", "house_number", "street AS written"
        )
    )

    blocking_keys = ["zip_code", "house_number"]
    spellings = unmatched.drop("report_id").distinct()
    pairs = edit_distance_join(
        spellings,
        address_lookup.select(*blocking_keys, "street", "point"),
        blocking_keys,
        ("written", "street"),
        max_edits,
    )
    best_matches = aggregate(
        pairs,
        spellings.columns,
        best="min(struct(edits, point.address_id, point.bin, street))",
    )
    return lookup_join(unmatched, best_matches, spellings.columns).selectExpr(
        "report_id",
        "best.address_id",
        "best.bin AS geocoded_bin",
        "best.street",
        "best.edits",
    )


def find_bins_by_location(
    reports: DataFrame, footprints: DataFrame, radius_m: float = NEAR_METRES
) -> DataFrame:
    """Match in-region reports that have no known BIN to the containing or nearest footprint within ``radius_m``.

    Points are deduplicated before the spatial join, so a geocoder's repeated fallback point does not skew it.
    """
    footprints_with_bin = footprints.where(HAS_REAL_BIN)
    known_bins = aggregate(footprints_with_bin, ["bin"], is_known="true")
    in_region = lookup_join(
        reports.where(IN_REGION).select("report_id", "bin", *_POINT),
        known_bins,
        ["bin"],
        "left",
    )
    unmatched = materialize(
        in_region.where("is_known IS NULL").select("report_id", *_POINT)
    )
    buildings = footprints_with_bin.selectExpr(
        "footprint_id", "bin AS assigned_bin", "geom"
    )
    nearest = nearest_join(
        with_point(unmatched.select(_POINT).distinct()),
        buildings,
        radius_m,
        _POINT,
        "footprint_id",
    )
    return lookup_join(unmatched, nearest, _POINT, "left").select(
        "report_id", "footprint_id", "assigned_bin", "distance_m"
    )


def check_report_coordinates(valid: DataFrame, footprints: DataFrame) -> DataFrame:
    """Compute and classify the distance from each report's coordinates to the nearest footprint with the same BIN."""
    finding_expr = f"""CASE WHEN distance_m IS NULL THEN 'unchecked' WHEN distance_m = 0 THEN 'on_building'
        WHEN distance_m <= {NEAR_METRES} THEN 'near' ELSE 'far' END"""
    distances = with_distance_by_key(
        valid.select("report_id", "bin", *_POINT), footprints, "bin"
    )
    return distances.selectExpr("report_id", "distance_m", f"{finding_expr} AS finding")


def find_replacement_bins(
    reports: DataFrame, footprints: DataFrame, address_points: DataFrame
) -> DataFrame:
    """Find a well-formed ``new_bin`` for each report by address, falling back to location.

    ``method`` records which match was used. Reports with neither are omitted.
    """

    def is_usable_bin(column: str) -> str:
        return f"{min_digits(column, BIN_DIGITS)} AND {column} <> '{PLACEHOLDER_BIN}'"

    by_address = geocode_exact(reports, address_points).where(
        is_usable_bin("geocoded_bin")
    )
    by_location = find_bins_by_location(reports, footprints).where(
        is_usable_bin("assigned_bin")
    )
    return by_address.join(by_location, "report_id", "full").selectExpr(
        "report_id",
        "coalesce(geocoded_bin, assigned_bin) AS new_bin",
        "IF(geocoded_bin IS NULL, 'location', 'address') AS method",
    )
