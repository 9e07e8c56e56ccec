"""Schema and validation rules for inspection messages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.functions.rules import in_range, min_digits
from tidemark.functions.values import cast_json_value, parse_json_object
from tidemark.operators.validation import ValidationPipeline, RuleSet
from tidemark.presets.reports import BIN_DIGITS, DAMAGE_FLAGS
from tidemark.runtime import evaluate_once

PLACARDS = ("green", "yellow", "red")
WATER_DEPTH_RANGE_INCHES = (0, 240)

# Maps each field of ``findings`` to its column type and expected JSON type.
FINDING_TYPES = {
    **{flag: ("boolean", "boolean") for flag in DAMAGE_FLAGS},
    "water_depth_in": ("double", "number"),
}

RULES = RuleSet(
    row_rules={
        "findings": "findings_are_readable",
        "bin": min_digits("bin", BIN_DIGITS),
        "time": "inspected_at <= time_updated",
        "placard": f"placard IN {PLACARDS}",
        "depth": f"water_depth_in IS NULL OR {in_range('water_depth_in', WATER_DEPTH_RANGE_INCHES)}",
    }
)


def unpack_findings(messages: DataFrame) -> DataFrame:
    """Extract each declared ``findings`` field into a column. Missing fields and type mismatches become null."""
    parsed = evaluate_once(
        messages,
        "parsed",
        parse_json_object(
            "findings", ", ".join(f"{name}: variant" for name in FINDING_TYPES)
        ),
    )
    return parsed.selectExpr(
        "inspection_id",
        "bin",
        "inspected_at",
        "trim(lower(placard)) AS placard",
        *(
            f"{cast_json_value(f'parsed.{name}', *type_spec)} AS {name}"
            for name, type_spec in FINDING_TYPES.items()
        ),
        "received_at AS time_updated",
        "findings",
        "parsed IS NOT NULL AS findings_are_readable",
    )


def _with_rejection_reason(judged: DataFrame) -> DataFrame:
    return judged.withColumn("reason", RULES.first_unmet()).drop(
        "findings_are_readable"
    )


INSPECTION_INTAKE = ValidationPipeline(
    RULES, before=(unpack_findings,), after=(_with_rejection_reason,)
)


def get_accepted_messages(messages: DataFrame) -> DataFrame:
    """Return the parsed messages that pass all rules. Redelivered messages are not deduplicated."""
    return (
        INSPECTION_INTAKE.judge(messages)
        .where("is_valid")
        .drop("is_valid", "reason", "findings")
    )


def get_accepted_inspections(messages: DataFrame) -> DataFrame:
    """Return the accepted inspections, deduplicated. Redelivered messages are identical in every column."""
    return get_accepted_messages(messages).distinct()
