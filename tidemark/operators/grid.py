"""Bounding box spatial join, implemented as an equi-join on grid cells.

Both sides are profiled in one pass, and the cell size is derived from the sizes of their shapes. Unusually large
shapes are assigned to coarser grid tiers, which bounds the number of cells a row is replicated to. A pair is kept
only in the cell containing the south-west corner of its boxes' intersection, so no deduplication is needed.
Skewed cells are split across several tasks.

In each cell, a right-side shape keeps only the edges at that cell's latitudes. A building next to a boundary with
thousands of vertices is therefore compared with only a few dozen of them.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tidemark.functions import geometry as geo
from tidemark.functions.text import identifier
from tidemark.operators.joins import balanced_join
from tidemark.operators.rollup import aggregate
from tidemark.runtime import evaluate_once

# Broadcast the right side only if its measured size is within the first limit, and its size after replication to
# cells would be within the second even with no edges pruned.
MAX_BROADCAST_BYTES = 16 << 20
MAX_BROADCAST_CELL_BYTES = 512 << 20
# Above this combined row count, skewed cells are detected and salted.
FEW_SHAPES = 50_000

# All sizes here are log2 of a length in degrees. Each tier's cells are 2**3 times the size of the previous tier's.
_TIER_STEP = 3
_MIN_SIZE_CLASS = -20
# A typical right-side shape is split into grid rows of about this many edges, up to a maximum of 2**6 rows.
_EDGES_PER_ROW = 16
_MAX_ROW_HALVINGS = 6

_EDGE_BYTES = 64
_ROW_BYTES = 256
_REPARTITION_EDGE_THRESHOLD = 30_000
# Spark sizes partitions by bytes, so an input below this row count may end up in a single partition.
_UNDERPARTITIONED_ROWS = 2_000_000

_BOX_SIZE_CLASS = f"""CAST(greatest(floor(log2(greatest(box.max_lon - box.min_lon, box.max_lat - box.min_lat)) + 1.0001D),
    {_MIN_SIZE_CLASS}) AS INT)"""
_CELL = ["_left_tier", "_right_tier", "_width", "_height", "_row", "_column"]
_EXPLODE_GRID_ROWS = f"{geo.explode_grid_cells('box', 'lat', '_height')} AS _row"
_EXPLODE_GRID_COLUMNS = f"{geo.explode_grid_cells('box', 'lon', '_width')} AS _column"
_CORNER_CELL = (
    "floor(box.min_lat / _height) AS _row",
    "floor(box.min_lon / _width) AS _column",
)


def with_box(layer: DataFrame) -> DataFrame:
    """Add the bounding ``box`` and drop rows without a shape. Stored layers already have the column."""
    with_bbox = (
        layer
        if "box" in layer.columns
        else evaluate_once(layer, "box", geo.bounding_box())
    )
    return with_bbox.where("box IS NOT NULL")


def bbox_join(left: DataFrame, right: DataFrame, contained: bool = False) -> DataFrame:
    """Join rows whose ``box`` columns intersect or, if ``contained``, whose left box is within the right box.

    The sides must share no column names except ``box`` and the optional ``geom``. These are returned as ``left_box``,
    ``right_box``, ``left_geom`` and ``right_edges``, which includes at least the edges at the left box's latitudes.
    """
    grid = _Grid(*_profile_sides(left, right))
    left_cells = grid.left_cells(corner_only=contained)
    right_cells = grid.right_cells()
    if (
        grid.right.n_bytes <= MAX_BROADCAST_BYTES
        and grid.most_right_bytes() <= MAX_BROADCAST_CELL_BYTES
    ):
        pairs = left_cells.join(broadcast(right_cells), _CELL)
    elif grid.left.n_rows + grid.right.n_rows > FEW_SHAPES:
        pairs = balanced_join(left_cells, right_cells, _CELL)
    else:
        pairs = left_cells.join(right_cells.hint("merge"), _CELL)

    if contained:
        condition = geo.box_within("left_box", "right_box")
    else:
        condition = f"""{geo.boxes_intersect("left_box", "right_box")}
            AND floor(greatest(left_box.min_lon, right_box.min_lon) / _width) = _column
            AND floor(greatest(left_box.min_lat, right_box.min_lat) / _height) = _row"""
    return pairs.where(condition).drop(*_CELL)


class _SizeClass(NamedTuple):
    """Statistics for shapes where ``2**size`` is the smallest power of two that safely exceeds their box extent."""

    size: int
    n_rows: int
    n_edges: int
    carried_bytes: int

    @property
    def n_bytes(self) -> int:
        return (
            self.n_rows * _ROW_BYTES + self.n_edges * _EDGE_BYTES + self.carried_bytes
        )


@dataclass(frozen=True)
class _JoinSide:
    """One side of the join with its size classes, smallest first."""

    rows: DataFrame
    classes: list[_SizeClass]

    @property
    def n_rows(self) -> int:
        return sum(size_class.n_rows for size_class in self.classes)

    @property
    def n_bytes(self) -> int:
        return sum(size_class.n_bytes for size_class in self.classes)

    @property
    def mean_edges(self) -> float:
        return sum(size_class.n_edges for size_class in self.classes) / max(
            self.n_rows, 1
        )

    @property
    def typical_size(self) -> int:
        """The 90th percentile shape size."""
        running_counts = accumulate(size_class.n_rows for size_class in self.classes)
        return next(
            size_class.size
            for size_class, n_rows in zip(self.classes, running_counts)
            if n_rows >= 0.9 * self.n_rows
        )

    def tiers(self, finest_limit: int) -> dict[int, list[_SizeClass]]:
        """Group the size classes by tier, finest first. ``finest_limit`` is the maximum size in the finest tier."""
        by_tier = groupby(
            self.classes,
            lambda size_class: max(
                math.ceil((size_class.size - finest_limit) / _TIER_STEP), 0
            ),
        )
        return {tier: list(classes) for tier, classes in by_tier}

    def spread(self, edges_per_row: float) -> DataFrame:
        """Repartition across all cores if the workload justifies it and the input may be a single partition."""
        if (
            self.n_rows * max(edges_per_row, 1) >= _REPARTITION_EDGE_THRESHOLD
            and self.n_rows < _UNDERPARTITIONED_ROWS
        ):
            return self.rows.repartition(
                self.rows.sparkSession.sparkContext.defaultParallelism
            )
        return self.rows


def _profile_sides(left: DataFrame, right: DataFrame) -> list[_JoinSide]:
    """Collect statistics per size class for both sides in one job. There are at most a few dozen classes."""
    right_edge_count = geo.position_count() if "geom" in right.columns else "0"
    # Each value takes a slot of at most 16 bytes. Variable-length types also take roughly their length as a string.
    payload_bytes = " + ".join(
        (
            f"16 + nvl(octet_length(string({identifier(name)})), 0)"
            if re.search("string|binary|variant|<", dtype)
            else "16"
        )
        for name, dtype in right.drop("geom", "box").dtypes
    )
    shapes = left.selectExpr(
        "0 AS side", f"{_BOX_SIZE_CLASS} AS size", "0 AS edges", "0 AS carried"
    ).union(
        right.selectExpr("1", _BOX_SIZE_CLASS, right_edge_count, payload_bytes or "0")
    )
    measures = {
        "n_rows": "count(*)",
        "n_edges": "sum(edges)",
        "carried_bytes": "sum(carried)",
    }
    class_stats = sorted(aggregate(shapes, ["side", "size"], **measures).collect())
    empty_classes = [_SizeClass(_MIN_SIZE_CLASS, 0, 0, 0)]
    return [
        _JoinSide(
            df,
            [_SizeClass(*stats) for side, *stats in class_stats if side == side_index]
            or empty_classes,
        )
        for side_index, df in enumerate((left, right))
    ]


class _Grid:
    """A grid sized for both join sides. Each left tier is joined to each right tier once, on the coarser tier's cells."""

    def __init__(self, left: _JoinSide, right: _JoinSide):
        self.left, self.right = left, right
        halvings = min(
            round(math.log2(max(right.mean_edges / _EDGES_PER_ROW, 1))),
            _MAX_ROW_HALVINGS,
        )
        self.height = max(left.typical_size + 1, right.typical_size - halvings)
        self.width = max(self.height, right.typical_size)
        self.tiers = {
            "left": left.tiers(self.height + _TIER_STEP),
            "right": right.tiers(
                min(self.width + _TIER_STEP, self.height + _MAX_ROW_HALVINGS)
            ),
        }

    def most_right_bytes(self) -> int:
        """Return an upper bound on the size of :meth:`right_cells` in bytes."""

        def max_cells(size: int, tier: int) -> int:
            spans = (
                2.0 ** (size - cell_size - _TIER_STEP * tier)
                for cell_size in (self.width, self.height)
            )
            return math.prod(math.ceil(span) + 1 for span in spans)

        return sum(
            max_cells(size_class.size, max(left_tier, right_tier)) * size_class.n_bytes
            for left_tier in self.tiers["left"]
            for right_tier, classes in self.tiers["right"].items()
            for size_class in classes
        )

    def left_cells(self, corner_only: bool) -> DataFrame:
        """Assign left rows to grid cells. A containment join needs only the cell of each box's corner."""
        sized = self._with_cell_size(
            self.left.spread(self.right.mean_edges), "left", "right"
        )
        if corner_only:
            cells = sized.selectExpr("*", *_CORNER_CELL)
        else:
            cells = sized.selectExpr("*", _EXPLODE_GRID_ROWS).selectExpr(
                "*", _EXPLODE_GRID_COLUMNS
            )
        return cells.withColumnsRenamed({"box": "left_box", "geom": "left_geom"})

    def right_cells(self) -> DataFrame:
        shapes = self.right.spread(self.right.mean_edges)
        has_geom = "geom" in self.right.rows.columns
        if has_geom:
            shapes = evaluate_once(shapes, "_edges", geo.extract_edges()).drop("geom")
        grid_rows = self._with_cell_size(shapes, "right", "left").selectExpr(
            "*", _EXPLODE_GRID_ROWS
        )
        if has_geom:
            grid_rows = self._with_edges_at_row(grid_rows)
        return grid_rows.selectExpr("*", _EXPLODE_GRID_COLUMNS).withColumnRenamed(
            "box", "right_box"
        )

    def _with_edges_at_row(self, grid_rows: DataFrame) -> DataFrame:
        """Prune edges to the latitudes that a left box could span if its southern edge is in this grid row."""
        height_cases = " ".join(
            f"WHEN {tier} THEN {2.0 ** classes[-1].size!r}D"
            for tier, classes in self.tiers["left"].items()
        )
        lat_band = f"array(_row * _height, (_row + 1) * _height + CASE _left_tier {height_cases} END)"
        band_edges = f"filter(_edges, e -> {geo.edge_overlaps_latitudes('_band[0]', '_band[1]')})"
        return evaluate_once(grid_rows, "_band", lat_band).selectExpr(
            "* EXCEPT (_edges, _band)", f"{band_edges} AS right_edges"
        )

    def _with_cell_size(
        self, shapes: DataFrame, side: str, other_side: str
    ) -> DataFrame:
        """Assign each shape a tier, replicate it per tier of the other side, and add that tier pair's cell size."""
        *finer_tiers, (coarsest_tier, _) = self.tiers[side].items()
        tier_cases = " ".join(
            f"WHEN {_BOX_SIZE_CLASS} <= {classes[-1].size} THEN {tier}"
            for tier, classes in finer_tiers
        )
        own_tier = (
            f"CASE {tier_cases} ELSE {coarsest_tier} END"
            if finer_tiers
            else coarsest_tier
        )
        other_tier_ids = ", ".join(map(str, self.tiers[other_side]))
        other_tier = (
            f"explode(array({other_tier_ids}))"
            if len(self.tiers[other_side]) > 1
            else other_tier_ids
        )
        size_offset = f"{_TIER_STEP} * greatest(_left_tier, _right_tier)"
        return shapes.selectExpr(
            "*", f"{own_tier} AS _{side}_tier", f"{other_tier} AS _{other_side}_tier"
        ).selectExpr(
            "*",
            f"pow(2, {self.width} + {size_offset}) AS _width",
            f"pow(2, {self.height} + {size_offset}) AS _height",
        )
