"""Schemas and validation rules for storm damage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.functions.rules import (
    exact_digits,
    in_range,
    min_digits,
    non_empty,
    ranges_for_prefix,
)
from tidemark.operators.columns import normalize_text, sanitize_columns
from tidemark.operators.validation import ValidationPipeline, RuleSet
from tidemark.sources.csv import CsvFormat

# The source CSV schema, with the senders' column names and order, and the schema of both stored report tables.
REPORT_CSV = CsvFormat(
    """Address string, City string, ZIP_Code string, No_Electricity boolean, Basement_Flooded boolean,
    Roof_Damaged boolean, Insurance boolean, BIN string, Latitude double, Longitude double""",
    allow_nan=True,
)
STORED_SCHEMA = """address string, city string, zip string, no_electricity boolean, basement_flooded boolean,
    roof_damaged boolean, insurance boolean, bin string, latitude double, longitude double,
    time_updated timestamp_ntz"""
STORED_COLUMN_NAMES = {"zip_code": "zip", "received_at": "time_updated"}

DAMAGE_FLAGS = ("no_electricity", "basement_flooded", "roof_damaged")
FLAGS = (*DAMAGE_FLAGS, "insurance")
FIELDS = ("address", "city", "zip_code", *FLAGS, "bin", "latitude", "longitude")

# Maps each published count column to the flag it counts.
DAMAGE_COUNTS = {
    "power_outages": "no_electricity",
    "flooded_basements": "basement_flooded",
    "roof_damage": "roof_damaged",
}
FLAG_COUNTS = DAMAGE_COUNTS | {"with_insurance": "insurance"}
COUNTS = ("total_reports", *FLAG_COUNTS)

# Coordinate bounds for the region, with tighter bounds for Manhattan ZIP codes.
REGION_BOUNDS = {"latitude": (40, 42), "longitude": (-74.5, -72.5)}
MANHATTAN_ZIP_PREFIX = "100"
MANHATTAN_BOUNDS = {"latitude": (40.6, 40.9), "longitude": (-74.1, -73.9)}
BIN_DIGITS = 7
ZIP_DIGITS = 5

# Placeholder that clerks enter when the building identification number (BIN) is unknown.
PLACEHOLDER_BIN = "3000000"

RULES = RuleSet(
    column_rules={
        **{name: in_range(name, bounds) for name, bounds in REGION_BOUNDS.items()},
        "address": non_empty("address"),
        "bin": min_digits("bin", BIN_DIGITS),
        "zip_code": exact_digits("zip_code", ZIP_DIGITS),
    },
    row_rules={
        "location": ranges_for_prefix(
            "zip_code", MANHATTAN_ZIP_PREFIX, MANHATTAN_BOUNDS
        )
    },
)

# Cleaning does not affect rule results, so these predicates work on raw reports and can be pushed down to the scan.
IS_VALID = f"({' AND '.join(RULES.rules.values())})"
IN_REGION = f"({RULES.rules['latitude']} AND {RULES.rules['longitude']})"
HAS_DAMAGE = f"({' OR '.join(DAMAGE_FLAGS)})"
HAS_REAL_BIN = f"(bin <> '{PLACEHOLDER_BIN}')"
EVENT_TIME = "coalesce(reported_at, received_at)"


def clean_reports(reports: DataFrame) -> DataFrame:
    return normalize_text(reports, "address", "city")


REPORT_INTAKE = ValidationPipeline(RULES, before=(sanitize_columns, clean_reports))


def valid_reports(reports: DataFrame) -> DataFrame:
    """Return the cleaned reports that pass all rules. Column pruning skips the cleaning of unused text columns."""
    return clean_reports(reports.where(IS_VALID))


def to_stored_schema(reports: DataFrame) -> DataFrame:
    """Rename and reorder report columns to match the stored schema, with any extra columns last."""
    schema_cols = [name for name in (*FIELDS, "received_at") if name in reports.columns]
    return reports.select(
        *schema_cols, *reports.drop(*schema_cols).columns
    ).withColumnsRenamed(STORED_COLUMN_NAMES)


def from_stored_schema(stored: DataFrame) -> DataFrame:
    """Rename stored report columns back to the names used by the validation rules."""
    return stored.withColumnsRenamed(
        {new: old for old, new in STORED_COLUMN_NAMES.items()}
    )
