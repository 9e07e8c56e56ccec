"""Plans that load, validate, repair and transform the map layers."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions import geometry as geo
from tidemark.functions.projection import LONG_ISLAND_FEET
from tidemark.jobs import layers
from tidemark.operators.columns import with_columns
from tidemark.operators.grid import with_box
from tidemark.operators.overlay import overlapping_pairs
from tidemark.operators.shapes import audit_shapes, repair_shapes, simplify_shapes
from tidemark.operators.validation import RuleSet
from tidemark.plans.inputs import Inputs
from tidemark.runtime import run_concurrently, materialize, scratch_folder, spread
from tidemark.sources import geojson
from tidemark.sources.store import Store

EXTENTS = "flood_extents"
DOWNLOADS = {
    layers.FOOTPRINTS: "footprint_documents",
    layers.DISTRICTS: "district_documents",
}

FOOTPRINT_RULES = RuleSet(
    column_rules={
        "year": "built_year BETWEEN 1600 AND 2024",
        "height": "roof_height_ft > 0 AND roof_height_ft <= 2000",
    },
    row_rules={
        "identified": "bin IS NOT NULL OR building_name IS NOT NULL",
        "drawn": "geom IS NOT NULL",
    },
)

GEOM_SUMMARY = ("geom.type AS geom_type", f"{geo.position_count()} AS n_positions")


def load_base_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the footprint and district layers from their downloaded pages and summarize each stored feature."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark, "layers")
    layers.load_base_layers(
        store,
        *run_concurrently(
            spark, *(partial(inputs.land_pages, name) for name in DOWNLOADS.values())
        ),
    )
    footprints, districts = (
        store[name]
        .read()
        .selectExpr(
            f"'{name}' AS layer",
            "document_id",
            f"{id_col} AS feature_id",
            f"{code_col} AS code",
            *GEOM_SUMMARY,
            "box.*",
        )
        for name, (id_col, code_col) in layers.ID_COLUMNS.items()
    )
    return footprints.union(districts)


def infer_layer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each property in both downloaded layers from all of its values."""
    inputs = Inputs(spark, data_dir)
    features = (
        inputs.features(table).selectExpr(f"'{name}' AS layer", "properties")
        for name, table in DOWNLOADS.items()
    )
    return geojson.profile_properties(reduce(DataFrame.union, features), "layer")


def load_capped_layer(
    spark: SparkSession, data_dir: str, max_records: int = 150
) -> DataFrame:
    """Load only the ``max_records`` footprints with the lowest IDs, for a trial deployment."""
    store = Store.scratch(spark, "trial")
    layers.load_capped_footprints(
        store, Inputs(spark, data_dir).footprints(), max_records
    )
    stored = store[layers.FOOTPRINTS].read()
    return stored.selectExpr(
        "footprint_id", "bin", f"coalesce({geo.position_count()}, 0) AS n_positions"
    )


def search_footprint_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a spatial index of the footprints and query it with each flood extent's bounding box."""
    inputs = Inputs(spark, data_dir)
    index = layers.index_footprints(Store.scratch(spark, "index"), inputs.footprints())
    return layers.search_windows(index, with_box(inputs.extents()), "extent_id")


def merge_footprint_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the downloaded release into the footprint table and label each row as kept, updated or inserted."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark, "release")
    table = store[layers.FOOTPRINTS]
    release_dir, _ = run_concurrently(
        spark,
        lambda: inputs.land_pages("footprint_documents"),
        lambda: table.replace(inputs.footprints()),
    )
    changes = layers.merge_footprint_release(store, release_dir)
    return (
        table.read()
        .join(changes, "footprint_id", "left")
        .selectExpr(
            "footprint_id",
            "coalesce(outcome, 'kept') AS outcome",
            "bin",
            "built_year",
            "roof_height_ft",
            "edited_at",
            "box.min_lon",
        )
    )


def validate_with_custom_rules(
    spark: SparkSession, data_dir: str, rules: RuleSet = FOOTPRINT_RULES
) -> DataFrame:
    """Validate footprint attributes against ``rules`` and list the failed rules for each footprint."""
    footprints = Inputs(spark, data_dir).footprints()
    return footprints.select(
        "footprint_id",
        rules.verdict().alias("is_valid"),
        rules.names_where(False).alias("failed_rules"),
    )


def audit_layer_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, empty or malformed geometries in the three polygon layers."""
    geometries = _union_layers(
        Inputs(spark, data_dir), layers.FOOTPRINTS, layers.DISTRICTS, EXTENTS
    )
    return audit_shapes(geometries, ["layer", "feature_id"])


def repair_footprint_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair, store and measure the footprint polygons. Footprints with no area go to a separate table."""
    footprints = Inputs(spark, data_dir).footprints()
    store = Store.scratch(spark, "repair")
    store[layers.FOOTPRINTS].replace(
        repair_shapes(spread(footprints)).where("size(geom.coordinates) > 0")
    )
    repaired = store[layers.FOOTPRINTS].read()
    store["footprints_without_area"].replace(
        footprints.join(repaired, "footprint_id", "left_anti")
    )
    area = geo.array_sum(
        f"transform(flatten(geom.coordinates), ring -> {geo.ring_area('ring')})"
    )
    return repaired.selectExpr(
        "footprint_id",
        "size(geom.coordinates) AS n_parts",
        "size(flatten(geom.coordinates)) - size(geom.coordinates) AS n_holes",
        f"{area} * {geo.M2_PER_SQUARE_DEGREE} AS area_m2",
    )


def overlapping_footprints(
    spark: SparkSession, data_dir: str, min_overlap_m2: float = 1
) -> DataFrame:
    """Find footprint pairs that overlap by at least ``min_overlap_m2`` and flag those with the same BIN."""
    footprints = (
        Inputs(spark, data_dir).footprints().select("footprint_id", "bin", "geom")
    )
    return overlapping_pairs(footprints, "footprint_id", min_overlap_m2).selectExpr(
        "a.footprint_id AS footprint_a",
        "b.footprint_id AS footprint_b",
        "overlap_m2",
        "(a.bin = b.bin) IS TRUE AS same_bin",
    )


def project_to_state_plane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the footprints reprojected to State Plane feet and return the bounds, perimeter and area of each."""
    table = Store.scratch(spark, "state-plane")["building_footprints_state_plane"]
    table.replace(
        with_columns(
            spread(Inputs(spark, data_dir).footprints()), geom=LONG_ISLAND_FEET.geom()
        )
    )
    ring_areas = f"transform(rings, (ring, n) -> IF(n = 0, 1, -1) * abs({geo.ring_area('ring')}))"
    ring_lengths = (
        f"transform(flatten(geom.coordinates), ring -> {geo.ring_length('ring')})"
    )
    return with_box(table.read()).selectExpr(
        "footprint_id",
        "box.min_lon AS min_x_ft",
        "box.min_lat AS min_y_ft",
        "box.max_lon AS max_x_ft",
        "box.max_lat AS max_y_ft",
        f"{geo.array_sum(ring_lengths)} AS perimeter_ft",
        f"{geo.array_sum(f'flatten(transform(geom.coordinates, rings -> {ring_areas}))')} AS area_sqft",
    )


def simplify_map_shapes(
    spark: SparkSession, data_dir: str, tolerance_m: float = 5
) -> DataFrame:
    """Publish districts and flood extents simplified to ``tolerance_m`` and list each ring's retained vertices."""
    inputs = Inputs(spark, data_dir)
    output_dir = scratch_folder(spark, "simplified")

    def publish(name: str) -> DataFrame:
        layer = materialize(simplify_shapes(spread(inputs.table(name)), tolerance_m))
        features = layer.drop("geom", "kept").withColumnRenamed("thinned", "geom")
        geojson.write_collection(features, f"{output_dir}/{name}.geojson")
        return layer.selectExpr(
            f"'{name}' AS layer",
            f"{layer.columns[0]} AS feature_id",
            "posexplode(kept) AS (part, rings)",
        )

    parts = reduce(
        DataFrame.union,
        run_concurrently(
            spark, partial(publish, layers.DISTRICTS), partial(publish, EXTENTS)
        ),
    )
    rings = parts.selectExpr("*", "posexplode(rings) AS (ring, indices)").where(
        "size(indices) > 0"
    )
    return rings.selectExpr(
        "layer",
        "feature_id",
        "part + 1 AS part_no",
        "ring + 1 AS ring_no",
        "array_max(indices) + 1 AS n_positions",
        "transform(indices, i -> i + 1) AS kept",
    )


def _union_layers(inputs: Inputs, *layer_names: str) -> DataFrame:
    tables = {name: inputs.table(name) for name in layer_names}
    layer_dfs = (
        table.selectExpr(
            f"'{name}' AS layer", f"{table.columns[0]} AS feature_id", "geom"
        )
        for name, table in tables.items()
    )
    return spread(reduce(DataFrame.union, layer_dfs))
