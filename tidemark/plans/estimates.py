"""Estimates and predictions for missing or conflicting report data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tidemark.analysis import maps, predictions
from tidemark.operators.learning import Predictions
from tidemark.plans.inputs import Inputs
from tidemark.presets.reports import valid_reports
from tidemark.runtime import spread

log = logging.getLogger(__name__)


def estimate_unreported_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate power outages for buildings without reports, based on their neighbours."""
    data = Inputs(spark, data_dir)
    return maps.estimate_outage_rates(data.valid(), data.footprints())


def weigh_conflicting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate roof damage for buildings with conflicting reports."""
    return predictions.estimate_roof_damage(Inputs(spark, data_dir).valid())


def predict_red_placard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each building will be rated unsafe."""
    data = Inputs(spark, data_dir)
    return _attach_model_metrics(
        "red placard",
        predictions.predict_unsafe_buildings(
            data.valid(), data.footprints(), data.extents(), data.inspections()
        ),
    )


def predict_basement_flooding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each building's basement flooded, without using its reports as features."""
    data = Inputs(spark, data_dir)
    return _attach_model_metrics(
        "basement flooding",
        predictions.flooded_basements(data.valid(), data.footprints(), data.extents()),
    )


def impute_insurance_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each valid report's building is insured."""
    data = Inputs(spark, data_dir)
    return _attach_model_metrics(
        "insurance",
        predictions.predict_insurance_status(
            valid_reports(spread(data.reports())), data.footprints()
        ),
    )


def learn_zip_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each valid report's ZIP code from its coordinates and flag mismatches with the reported one."""
    return _attach_model_metrics(
        "ZIP area", predictions.predict_zip_codes(Inputs(spark, data_dir).valid())
    )


def _attach_model_metrics(model_name: str, result: Predictions) -> DataFrame:
    """Log the holdout metrics and attach them as metadata on the ``held_out`` column."""
    log.info("Held-out quality of the %s model: %s", model_name, result.quality)
    return result.rows.withMetadata("held_out", result.quality)
