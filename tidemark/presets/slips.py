"""Repairs for common data entry errors, applied as hooks in the report validation pipeline.

Each repair records in ``repaired`` whether it changed a value. Reports that are already valid are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.functions.rules import in_range
from tidemark.functions.text import full_match
from tidemark.operators.columns import with_columns
from tidemark.presets.reports import REGION_BOUNDS, REPORT_INTAKE
from tidemark.runtime import evaluate_once


def strip_identifiers(reports: DataFrame) -> DataFrame:
    return _apply_repair(
        reports, **{name: rf"btrim({name}, ' \t\r\n')" for name in ("bin", "zip_code")}
    )


def undo_float_bin(reports: DataFrame) -> DataFrame:
    """Strip the ``.0`` suffix that spreadsheets add when they treat the BIN as a number, e.g. ``3000001.0``."""
    return _apply_repair(
        reports, bin="IF(endswith(bin, '.0'), left(bin, length(bin) - 2), bin)"
    )


def shorten_zip_plus_four(reports: DataFrame) -> DataFrame:
    return _apply_repair(
        reports,
        zip_code=f"IF({full_match('zip_code', '[0-9]{5}-[0-9]{4}')}, left(zip_code, 5), zip_code)",
    )


def unswap_coordinates(reports: DataFrame) -> DataFrame:
    swapped = f"{in_range('latitude', REGION_BOUNDS['longitude'])} AND {in_range('longitude', REGION_BOUNDS['latitude'])}"
    return _apply_repair(
        reports,
        latitude=f"IF({swapped}, longitude, latitude)",
        longitude=f"IF({swapped}, latitude, longitude)",
    )


def mark_rescued(judged: DataFrame) -> DataFrame:
    """Add a ``rescued`` flag that is true for reports made valid by a repair."""
    return with_columns(judged, rescued="is_valid IS TRUE AND repaired").drop(
        "repaired"
    )


REPAIRS = (strip_identifiers, undo_float_bin, shorten_zip_plus_four, unswap_coordinates)
LENIENT_INTAKE = REPORT_INTAKE.with_hooks(before=REPAIRS, after=(mark_rescued,))


def _apply_repair(reports: DataFrame, **repair_exprs: str) -> DataFrame:
    with_new_values = evaluate_once(
        reports,
        "_new",
        f"struct({', '.join(f'{expr} AS {name}' for name, expr in repair_exprs.items())})",
    )
    change_conditions = [
        f"_new.{name} IS DISTINCT FROM {name}" for name in repair_exprs
    ] + ["repaired"] * ("repaired" in reports.columns)
    return with_columns(
        with_new_values,
        repaired=" OR ".join(change_conditions),
        **{name: f"_new.{name}" for name in repair_exprs},
    ).drop("_new")
