"""Load, index and maintain the map layers."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from itertools import starmap

from pyspark.sql import DataFrame

from tidemark.functions import geometry as geo
from tidemark.functions.text import identifier, full_match
from tidemark.functions.values import cast_json_value, parse_text
from tidemark.operators.columns import with_columns
from tidemark.operators.grid import bbox_join, with_box
from tidemark.operators.joins import lookup_join
from tidemark.operators.rollup import aggregate
from tidemark.operators.sequences import first_n_rows
from tidemark.runtime import run_concurrently, evaluate_once, materialize
from tidemark.sources import geojson
from tidemark.sources.landing import Paths
from tidemark.sources.store import Store, Table

log = logging.getLogger(__name__)

FOOTPRINTS = "building_footprints"
DISTRICTS = "community_districts"
FOOTPRINT_INDEX = "building_footprints_index"

# For each base layer, the feature id column and the property that holds the public identifier.
ID_COLUMNS = {
    FOOTPRINTS: ("footprint_id", "bin"),
    DISTRICTS: ("district_id", "district_code"),
}

DEFAULT_MAX_RECORDS = 100_000_000

_ISO_TIME_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ].+)?"


def store_layer(table: Table, layer: DataFrame) -> None:
    """Store a layer with the bounding ``box`` of each geometry, sorted in Z-order.

    Nearby features then share files and row groups, and Parquet's statistics on the box serve as the spatial index.
    """
    attributes = ", ".join(map(identifier, layer.drop("geom").columns)) or "0"
    keyed = evaluate_once(layer, "box", geo.bounding_box()).selectExpr(
        "*",
        f"{geo.z_order_key('box')} AS _place",
        f"xxhash64({attributes}) AS _among_copies",
    )
    sort_keys = ["_place", "_among_copies"]
    table.replace(
        keyed.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop(*sort_keys)
    )


def search_window(
    layer: DataFrame, min_lon: float, min_lat: float, max_lon: float, max_lat: float
) -> DataFrame:
    """Return stored features whose bounding box intersects the window. The filter is pushed down to Parquet."""
    window = geo.make_box(
        *(f"{float(bound)!r}D" for bound in (min_lon, min_lat, max_lon, max_lat))
    )
    return layer.where(geo.boxes_intersect("box", window))


def read_features(store: Store, name: str, paths: Paths) -> DataFrame:
    """Read features from GeoJSON files. Unreadable files are quarantined with their text in ``<name>_unreadable``."""
    pages = geojson.read_pages(store.spark, paths)
    unreadable = pages.where("features IS NULL").select("file_id", "path", "text")
    if n_unreadable := unreadable.count():
        store[f"{name}_unreadable"].append(unreadable.hint("rebalance"))
        log.warning(
            "%d pages of %s are not GeoJSON; they are listed in %s_unreadable",
            n_unreadable,
            name,
            name,
        )
    return geojson.explode_features(pages)


def load_layer(
    store: Store,
    name: str,
    paths: Paths,
    refresh: bool = False,
    max_records: int | None = None,
    property_types: Mapping[str, str] | None = None,
    feature_per_line: bool = False,
) -> int:
    """Store GeoJSON files as a layer and return its row count. An existing layer is kept unless ``refresh`` is set.

    Properties become columns, with types taken from ``property_types`` or inferred from all features.
    Each file holds one FeatureCollection, or newline-delimited features if ``feature_per_line`` is set. If given,
    ``max_records`` limits the load to the features with the lowest ids, and the number skipped is logged.
    """
    table = store[name]
    if refresh or not table.exists():
        id_column, code_property = ID_COLUMNS.get(name, ("feature_id", None))
        if feature_per_line:
            features = geojson.read_feature_lines(store.spark, paths)
        else:
            features = read_features(store, name, paths)
        features = materialize(features.withColumnRenamed("feature_id", id_column))
        layer = geojson.with_property_columns(
            features,
            property_types or geojson.infer_property_types(features),
            code_property,
        )
        if (
            max_records is not None
            and (n_skipped := features.count() - max_records) > 0
        ):
            log.warning(
                "%d features of %s are beyond the limit of %d and are left out",
                n_skipped,
                name,
                max_records,
            )
            layer = first_n_rows(
                layer,
                [f"{id_column} IS NULL", id_column, "document_id", "feature_no"],
                max_records,
            )
        store_layer(table, layer)
    return _report_row_count(store, name)


def load_base_layers(
    store: Store,
    footprint_paths: Paths,
    district_paths: Paths,
    refresh: bool = False,
    max_records: int | None = None,
) -> dict[str, int]:
    """Load the districts and up to ``max_records`` footprints. Returns both row counts."""
    row_counts = run_concurrently(
        store.spark,
        lambda: load_layer(store, FOOTPRINTS, footprint_paths, refresh, max_records),
        lambda: load_layer(store, DISTRICTS, district_paths, refresh),
    )
    return dict(zip((FOOTPRINTS, DISTRICTS), row_counts))


def load_capped_footprints(
    store: Store, footprints: DataFrame, max_records: int = DEFAULT_MAX_RECORDS
) -> int:
    """Store the ``max_records`` footprints with the lowest ids, for a trial deployment. Returns the row count."""
    store_layer(
        store[FOOTPRINTS], first_n_rows(footprints, ["footprint_id"], max_records)
    )
    return _report_row_count(store, FOOTPRINTS)


def index_footprints(store: Store, footprints: DataFrame) -> DataFrame:
    """Return the Z-ordered index of ids and bounding boxes for footprints with a geometry, building it if missing."""
    index = store[FOOTPRINT_INDEX]
    if not index.exists():
        entries = with_box(footprints).selectExpr(
            f"{geo.z_order_key('box')} AS place", "footprint_id", "box"
        )
        index.replace(
            entries.repartitionByRange("place", "footprint_id").sortWithinPartitions(
                "place"
            )
        )
    return index.read()


def search_windows(index: DataFrame, windows: DataFrame, key: str) -> DataFrame:
    """For each window, given by ``key`` and ``box``, count the indexed footprints it intersects and contains."""
    windows = materialize(windows.select(key, "box"))
    match_counts = aggregate(
        bbox_join(
            index.select("footprint_id", "box"), windows.select("box").distinct()
        ),
        ["right_box AS box"],
        meeting="count(*)",
        inside=f"count_if({geo.box_within('left_box', 'right_box')})",
        first_footprint_id="min(footprint_id)",
    )
    return lookup_join(windows, match_counts, ["box"], "left").selectExpr(
        key,
        "coalesce(meeting, 0) AS n_meeting",
        "coalesce(inside, 0) AS n_inside",
        "first_footprint_id",
    )


def merge_footprint_release(store: Store, paths: Paths) -> DataFrame:
    """Apply the inserts, updates and demolitions of a partial GeoJSON release to the stored footprints.

    A stored row is changed only by a feature with a later edit time, so the merge is idempotent.
    Returns the ``outcome`` for each ``footprint_id`` that was changed.
    """
    table = store[FOOTPRINTS]
    target = table.read().drop("box")
    source = _get_latest_versions(read_features(store, FOOTPRINTS, paths))
    existing = aggregate(
        target,
        ["footprint_id"],
        is_stored="true",
        stored_at="max(try_cast(edited_at AS TIMESTAMP_NTZ))",
    )
    is_newer = "edited_at > stored_at OR (stored_at IS NULL AND edited_at IS NOT NULL)"
    outcome = "CASE WHEN status = 'demolished' THEN 'demolished' WHEN is_stored THEN 'updated' ELSE 'inserted' END"
    applicable = source.join(existing, "footprint_id", "left").where(
        f"is_stored IS NULL OR {is_newer}"
    )
    changes = materialize(applicable.selectExpr("*", f"{outcome} AS outcome"))

    def cast_to_target_type(name: str, data_type: str) -> str:
        value = (
            identifier(name)
            if name in source.columns
            else geojson.property_value_expr(name)
        )
        return f"try_cast({value} AS {data_type})"

    upserts = changes.where("outcome <> 'demolished'").selectExpr(
        *starmap(cast_to_target_type, target.dtypes)
    )
    store_layer(
        table,
        target.join(changes, "footprint_id", "left_anti")
        .to(target.schema)
        .union(upserts),
    )
    return changes.select("footprint_id", "outcome")


def _get_latest_versions(features: DataFrame) -> DataFrame:
    """Return the last edited version per feature id, breaking ties by highest page, then last position in the page."""

    def property_as_string(name: str) -> str:
        return cast_json_value(
            geojson.property_value_expr(name), "string", "string", "number"
        )

    numeric_types = {
        "built_year": "int",
        "roof_height_ft": "double",
        "ground_elev_ft": "double",
    }
    extracted = features.where("feature_id IS NOT NULL").selectExpr(
        "*",
        *(
            f"{property_as_string(name)} AS {name}"
            for name in (*numeric_types, "edited_at", "status")
        ),
    )
    typed = with_columns(
        extracted,
        bin=geojson.code_value_expr("bin"),
        edited_at=f"IF({full_match('edited_at', _ISO_TIME_PATTERN)}, try_cast(edited_at AS TIMESTAMP_NTZ), NULL)",
        **{
            name: parse_text(name, data_type)
            for name, data_type in numeric_types.items()
        },
    )
    latest = "max_by(struct(*), struct(edited_at, document_id, feature_no))"
    return aggregate(typed, ["feature_id AS footprint_id"], latest=latest).select(
        "footprint_id", "latest.*"
    )


def _report_row_count(store: Store, name: str) -> int:
    row_count = store[name].read().count()
    log.info("Layer %s holds %d features", name, row_count)
    return row_count
