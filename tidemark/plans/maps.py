"""Plans for spatial damage analysis, independent of district boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.analysis import maps, networks
from tidemark.functions.geometry import position_count
from tidemark.operators.grid import with_box
from tidemark.plans.inputs import Inputs
from tidemark.runtime import scratch_folder
from tidemark.sources import geojson


def map_tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports and damage per web map tile at five zoom levels."""
    return maps.count_by_tile(Inputs(spark, data_dir).valid())


def damage_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid cells whose neighbourhood has a statistically significant concentration of damage."""
    return maps.compute_hot_spots(Inputs(spark, data_dir).valid())


def damage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster damaged buildings by density so that each cluster can be assigned to one crew."""
    inputs = Inputs(spark, data_dir)
    return maps.cluster_damaged_buildings(inputs.valid(), inputs.footprints()).select(
        "footprint_id", "n_neighbours", "kind", "cluster_id"
    )


def outline_damage_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outline of each cluster of damaged buildings as GeoJSON and summarize the exported features."""
    inputs = Inputs(spark, data_dir)
    path = f"{scratch_folder(spark, 'exports')}/damage_areas.geojson"
    outlines = maps.build_damage_outlines(inputs.valid(), inputs.footprints())
    geojson.write_collection(outlines, path)
    attributes = outlines.drop("geom")
    exported = with_box(geojson.read_exported_features(spark, path, attributes.schema))
    return exported.selectExpr(
        *attributes.columns, f"{position_count()} AS n_positions", "box.*"
    )


def attached_building_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks of attached buildings, where one flooded basement puts the others at risk."""
    inputs = Inputs(spark, data_dir)
    return networks.find_attached_blocks(inputs.valid(), inputs.footprints())


def place_relief_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select twelve relief centre sites and assign each damaged building to the nearest one."""
    inputs = Inputs(spark, data_dir)
    return maps.locate_relief_centres(inputs.valid(), inputs.footprints())
