"""Connected-component analysis of attached buildings, flood zones and shared addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.analysis.floods import deduplicate_extents
from tidemark.analysis.geocoding import with_address_key
from tidemark.functions.geometry import shape_key
from tidemark.operators.components import with_component, with_component_totals
from tidemark.operators.grid import with_box
from tidemark.operators.joins import lookup_join
from tidemark.operators.rollup import aggregate
from tidemark.operators.spatial import distinct_shapes, intersects_join, select_shapes
from tidemark.presets.reports import HAS_REAL_BIN
from tidemark.runtime import materialize


def find_attached_blocks(valid: DataFrame, footprints: DataFrame) -> DataFrame:
    """Assign each footprint to a block of touching buildings, with its size and count of reported flooded basements."""
    flooded = aggregate(valid.where("basement_flooded"), ["bin"], is_flooded="true")
    buildings = materialize(
        lookup_join(
            with_box(select_shapes(footprints, "footprint_id", "bin")),
            flooded,
            ["bin"],
            "left",
        )
    )
    shapes = materialize(
        distinct_shapes(
            buildings,
            node="min(footprint_id)",
            n_copies="count(*)",
            n_wet="count_if(is_flooded)",
        )
    )
    edges = intersects_join(
        select_shapes(shapes, "node AS a"), select_shapes(shapes, "node AS b"), "a < b"
    )
    blocks = with_component_totals(
        shapes.drop("geom"),
        "node",
        edges,
        block_id="min(node)",
        block_size="sum(n_copies)",
        n_flooded="sum(n_wet)",
    )
    footprint_keys = buildings.selectExpr(
        "footprint_id", f"{shape_key()} AS shape_key", "box"
    )
    return lookup_join(footprint_keys, blocks, ["shape_key", "box"]).select(
        "footprint_id", "block_id", "block_size", "n_flooded"
    )


def merge_flood_zones(extents: DataFrame, footprints: DataFrame) -> DataFrame:
    """Merge each survey's extents into connected zones and count the footprints that intersect each zone."""
    shapes = deduplicate_extents(extents).withColumnRenamed("extent_id", "node")
    edges = intersects_join(
        select_shapes(shapes, "node AS a", "survey_id AS survey_a"),
        select_shapes(shapes, "node AS b", "survey_id AS survey_b"),
        "a < b AND survey_a = survey_b",
    )
    members = materialize(
        with_component(shapes.drop("geom", "box"), "node", edges.select("a", "b"))
    )
    zones = aggregate(
        members,
        ["component", "survey_id"],
        zone_id="min(node)",
        n_extents="sum(n_copies)",
        max_depth_ft="max(depth_ft)",
    )
    intersections = intersects_join(
        select_shapes(footprints, "footprint_id"), select_shapes(shapes, "node")
    ).join(members, "node")
    footprint_counts = aggregate(
        intersections, ["component"], n="count(DISTINCT footprint_id)"
    )
    return zones.join(footprint_counts, "component", "left").selectExpr(
        "zone_id",
        "survey_id",
        "n_extents",
        "max_depth_ft",
        "coalesce(n, 0) AS n_footprints",
    )


def resolve_building_identities(valid: DataFrame) -> DataFrame:
    """Assign each BIN to a group of BINs that are transitively linked by shared report addresses."""
    keyed = with_address_key(valid.where(HAS_REAL_BIN)).where("address_key IS NOT NULL")
    bin_addresses = materialize(
        aggregate(
            keyed, ["bin", "concat(zip_code, ' ', address_key) AS place"], n="count(*)"
        )
    )
    # Link each BIN to the lowest BIN at its address. This yields a BIN-only graph and avoids all-pairs edges per address.
    edges = materialize(
        lookup_join(
            bin_addresses,
            aggregate(bin_addresses, ["place"], first_bin="min(bin)"),
            ["place"],
        )
    )
    bins = aggregate(
        edges, ["bin"], own_places="count_if(bin = first_bin)", own_reports="sum(n)"
    )
    groups = with_component_totals(
        bins,
        "bin",
        edges.select("bin", "first_bin"),
        group_bin="min(bin)",
        n_bins="count(*)",
        n_places="sum(own_places)",
        n_reports="sum(own_reports)",
    )
    return groups.drop("own_places", "own_reports")
