"""Models that predict unreported values, evaluated on holdout labels excluded from both features and training."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.analysis.floods import deduplicate_extents, join_footprints_to_extents
from tidemark.analysis.geocoding import with_address_key
from tidemark.functions.rules import in_range
from tidemark.operators.joins import lookup_join
from tidemark.operators.learning import (
    Predictions,
    held_out_auc,
    fit_dawid_skene,
    with_local_majority,
    with_probability,
)
from tidemark.operators.rollup import aggregate
from tidemark.presets.reports import DAMAGE_FLAGS, HAS_REAL_BIN
from tidemark.runtime import materialize

# Hold out about 20% of buildings or reports for evaluation.
HOLDOUT_BIN_PREDICATE = "right(bin, 1) IN ('0', '1')"
HOLDOUT_REPORT_PREDICATE = "report_id % 5 = 0"

# Footprint attributes outside these ranges are sentinel values for "unknown".
PLAUSIBLE_RANGES = {
    "built_year": (1600, 2024),
    "roof_height_ft": (1, 2000),
    "ground_elev_ft": (-100, 10_000),
}

# Features are scaled so that a typical building is near 0. Missing values are imputed as 0.
_BUILDING_FEATURES = [
    "coalesce((built_year - 1950) / 35, 0)",
    "coalesce(ln(roof_height_ft / 30), 0)",
    "ln((greatest(coalesce(ground_elev_ft, 18), 0) + 2) / 20)",
    "coalesce(int(ground_elev_ft < 10), 0)",
]
_FLOOD_FEATURES = [
    "int(n_wettings IS NOT NULL)",
    "coalesce(ln(n_wettings), 0)",
    "coalesce(ln(1 + depth_ft), 0)",
]


def predict_unsafe_buildings(
    valid: DataFrame, footprints: DataFrame, extents: DataFrame, inspections: DataFrame
) -> Predictions:
    """Predict each building's probability of a red inspection placard from reports, attributes and flood extents."""
    labels = aggregate(
        inspections,
        ["bin"],
        is_red="max_by(placard = 'red', struct(inspected_at, inspection_id))",
    )
    vote_aggs = {
        f"{flag}_{suffix}": f"{agg_func}({flag})"
        for flag in DAMAGE_FLAGS
        for suffix, agg_func in (("yes", "count_if"), ("n", "count"))
    }
    buildings = (
        _prepare_building_inputs(footprints, extents)
        .join(aggregate(valid, ["bin"], **vote_aggs), "bin", "left")
        .join(labels, "bin", "left")
    )
    report_features = [
        feature
        for flag in DAMAGE_FLAGS
        for feature in _vote_count_features(f"{flag}_yes", f"{flag}_n")
    ]
    scored = with_probability(
        materialize(buildings),
        "is_red",
        [*report_features, *_BUILDING_FEATURES, *_FLOOD_FEATURES],
        "p_red",
    )
    return Predictions(
        scored.select("bin", "held_out", "is_red", "p_red"),
        held_out_auc(scored, "is_red", "p_red"),
    )


def flooded_basements(
    valid: DataFrame, footprints: DataFrame, extents: DataFrame
) -> Predictions:
    """Predict each building's probability of basement flooding using only elevation, attributes and flood extents."""
    labels = aggregate(valid, ["bin"], is_flooded="avg(int(basement_flooded)) > 0.5")
    buildings = materialize(
        _prepare_building_inputs(footprints.where(HAS_REAL_BIN), extents).join(
            labels, "bin", "left"
        )
    )
    scored = with_probability(
        buildings, "is_flooded", [*_BUILDING_FEATURES, *_FLOOD_FEATURES], "p_flooded"
    )
    predictions = scored.select("bin", "held_out", "is_flooded", "p_flooded")
    return Predictions(
        predictions, held_out_auc(predictions, "is_flooded", "p_flooded")
    )


def predict_insurance_status(valid: DataFrame, footprints: DataFrame) -> Predictions:
    """Predict the probability that each report's building is insured.

    Features include leave-one-out target encodings by building, address and ZIP code. Excluding a training
    report's own label prevents target leakage.
    """
    group_keys = {
        "building": f"IF({HAS_REAL_BIN}, xxhash64(bin), NULL)",
        "address": "IF(address_key IS NULL, NULL, xxhash64(zip_code, address_key))",
        "area": "xxhash64(zip_code)",
    }
    reports = with_address_key(valid).selectExpr(
        "report_id",
        "bin",
        f"{HOLDOUT_REPORT_PREDICATE} AS held_out",
        "insurance",
        f"IF({HOLDOUT_REPORT_PREDICATE}, NULL, insurance) AS answer",
        *(f"{key_expr} AS {group}" for group, key_expr in group_keys.items()),
    )
    reports = materialize(reports)

    enriched = lookup_join(
        reports,
        _get_building_attributes(footprints.where(HAS_REAL_BIN)),
        ["bin"],
        "left",
    )
    features = list(_BUILDING_FEATURES)
    for group in group_keys:
        label_counts = aggregate(
            reports,
            [group],
            **{f"{group}_yes": "count_if(answer)", f"{group}_n": "count(answer)"},
        )
        enriched = lookup_join(
            enriched, label_counts, [group], "left", keys_as_in=reports
        )
        features += _vote_count_features(
            f"({group}_yes - int(answer IS TRUE))",
            f"({group}_n - int(answer IS NOT NULL))",
        )
    scored = with_probability(
        materialize(enriched.drop("bin", *group_keys)),
        "insurance",
        features,
        "p_insured",
    )

    holdout_filter = "FILTER (WHERE held_out AND insurance IS NOT NULL)"
    holdout_rate = f"avg(int(insurance)) {holdout_filter}"
    train_rate = "avg(int(answer))"
    metrics = scored.selectExpr(
        f"count(*) {holdout_filter} AS n_held_out",
        f"avg(pow(p_insured - int(insurance), 2)) {holdout_filter} AS squared_error",
        f"{holdout_rate} * (1 - 2 * {train_rate}) + pow({train_rate}, 2) AS squared_error_of_constant",
    )
    return Predictions(
        scored.select("report_id", "held_out", "insurance", "p_insured"),
        metrics.first().asDict(),
    )


def predict_zip_codes(valid: DataFrame) -> Predictions:
    """Predict each report's ZIP code by majority vote of nearby reports, and flag mismatches."""
    reports = valid.selectExpr(
        "report_id",
        f"{HOLDOUT_REPORT_PREDICATE} AS held_out",
        "zip_code",
        "longitude",
        "latitude",
    )
    scored = with_local_majority(
        materialize(reports), "zip_code", "predicted_zip", (2048, 512, 128, 32, 4)
    )
    predictions = scored.selectExpr(
        "report_id",
        "held_out",
        "zip_code",
        "predicted_zip",
        "(predicted_zip <> zip_code) IS TRUE AS mismatch",
    )
    predictions = materialize(predictions)
    metrics = predictions.where("held_out").selectExpr(
        "count(*) AS n_held_out", "avg(int(mismatch)) AS mismatch_rate"
    )
    return Predictions(predictions, metrics.first().asDict())


def estimate_roof_damage(
    valid: DataFrame, n_iterations: int = 10, initial_accuracy: float = 0.8
) -> DataFrame:
    """Estimate each roof's damage probability with Dawid-Skene, weighting channels by their agreement with others."""
    votes = valid.where(f"roof_damaged IS NOT NULL AND {HAS_REAL_BIN}")
    posteriors = fit_dawid_skene(
        votes, "bin", "channel", "roof_damaged", n_iterations, initial_accuracy
    )
    return posteriors.selectExpr(
        "bin", "n_votes", "n_true", "least(greatest(p, 0.001D), 0.999D) AS p_damaged"
    )


def _get_building_attributes(footprints: DataFrame) -> DataFrame:
    agg_exprs = {
        name: f"avg(IF({in_range(name, bounds)}, {name}, NULL))"
        for name, bounds in PLAUSIBLE_RANGES.items()
    }
    return aggregate(footprints.where("bin IS NOT NULL"), ["bin"], **agg_exprs)


def _prepare_building_inputs(footprints: DataFrame, extents: DataFrame) -> DataFrame:
    flood_stats = aggregate(
        join_footprints_to_extents(footprints, deduplicate_extents(extents)),
        ["bin"],
        n_wettings="count(*)",
        depth_ft=f"max(IF({in_range('depth_ft', (0, 100))}, depth_ft, NULL))",
    )
    return (
        _get_building_attributes(footprints)
        .join(flood_stats, "bin", "left")
        .selectExpr("*", f"{HOLDOUT_BIN_PREDICATE} AS held_out")
    )


def _vote_count_features(positives: str, total: str) -> list[str]:
    """Return SQL expressions for the smoothed vote margin and log odds. Both are 0 when there are no votes."""
    return [
        f"coalesce((2 * {positives} - {total}) / ({total} + 1), 0)",
        f"coalesce(ln(({positives} + 1) / ({total} - {positives} + 1)), 0)",
    ]
