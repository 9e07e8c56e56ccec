"""Impute missing scores from neighbouring scores.

Each missing score is the mean of its neighbours' scores plus one pseudo-observation of the global mean, which gives
a sparse linear system. Iterative averaging would need hundreds of shuffles to converge, so overlapping spatial
tiles are solved in parallel, and only the residual at tile boundaries needs another iteration (restricted additive
Schwarz; Cai and Sarkis 1999). Each iteration applies the optimal combination of its correction and the previous step.

The system has one row per site, listing the groups within its radius, so dense areas are never expanded into pairs.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame

from tidemark.functions.geometry import METRES_PER_LAT, METRES_PER_LON
from tidemark.kernels.graphs import solve_block
from tidemark.operators.columns import with_columns
from tidemark.operators.joins import lookup_join
from tidemark.operators.neighbourhoods import Neighbourhoods, aggregate_by_site
from tidemark.operators.rollup import aggregate
from tidemark.runtime import materialize, materialize_as_table, compute_num_partitions

# Approximate number of matrix entries that one task solves at a time.
ENTRIES_PER_BLOCK = 1_000_000
# Tile size and overlap width, as multiples of the neighbourhood radius.
TILE_REACHES = 100
OVERLAP_REACHES = 12
MAX_PASSES = 500


def propagate_scores(
    points: DataFrame,
    key: str,
    score_col: str,
    radius_m: float,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Impute nulls in ``score_col`` for rows with ``lon`` and ``lat``, and add ``n_neighbours``.

    Every result is within ``tolerance`` of the exact solution. ``key`` must be a unique integer column.
    """
    points = materialize(points)
    prior = points.selectExpr(f"coalesce(avg({score_col}), 0)").first()[0]
    sites = aggregate_by_site(
        points,
        site=f"CAST(min({key}) AS BIGINT)",
        n_rows="count(*)",
        weight=f"CAST(count_if({score_col} IS NULL) AS DOUBLE)",
        known_sum=f"coalesce(sum({score_col}), 0)",
    )
    neighbourhoods = Neighbourhoods.of(sites, radius_m)
    # A site's unscored rows share one value, and its weight is their count. Summing over all sites within the radius:
    # diagonal * value - sum(weight * value) = target.
    equations = materialize(
        sites.join(
            neighbourhoods.sums(sites, n_in_reach="n_rows", known_in_reach="known_sum"),
            "site",
        ).selectExpr(
            "site",
            "lon",
            "lat",
            "weight",
            "n_in_reach + 1 AS diagonal",
            f"{prior!r}D + known_in_reach AS target",
        )
    )
    solved = equations.join(
        _solve(equations.where("weight > 0"), neighbourhoods, radius_m, tolerance),
        "site",
        "left",
    )
    joined = lookup_join(
        points, solved.select("lon", "lat", "diagonal", "value"), ["lon", "lat"]
    )
    columns = (
        f"coalesce({score_col}, value) AS {score_col}" if name == score_col else name
        for name in points.columns
    )
    return joined.selectExpr(*columns, "CAST(diagonal - 2 AS INT) AS n_neighbours")


def _solve(
    equations: DataFrame,
    neighbourhoods: Neighbourhoods,
    radius_m: float,
    tolerance: float,
) -> DataFrame:
    """Solve for ``value`` per ``site``. The matrix is diagonally dominant by 1, so the residual bounds the error."""
    neighbour_groups = aggregate(
        neighbourhoods.reach, ["site"], reached="collect_list(xxhash64(group))"
    )
    memberships = aggregate(
        neighbourhoods.members(equations),
        ["site"],
        member_of="collect_list(xxhash64(group))",
    )
    block_rows = _assign_blocks(
        materialize(equations.join(neighbour_groups, "site").join(memberships, "site")),
        radius_m,
    )
    state = with_columns(
        equations, residual="target", value="0D", step="0D", by_step="0D"
    ).drop("lon", "lat", "target")
    for _ in range(MAX_PASSES):
        blocks = block_rows.join(state.select("site", "residual"), "site").groupBy(
            "block"
        )
        corrections = materialize(
            state.join(
                blocks.applyInArrow(solve_block, "site bigint, correction double"),
                "site",
            )
        )
        with_sums = corrections.join(
            neighbourhoods.sums(corrections, pull="weight * correction"), "site"
        )
        state = _apply_optimal_step(
            materialize_as_table(
                with_sums.selectExpr(
                    "*", "diagonal * correction - pull AS by_correction"
                )
            )
        )
        if state.where(f"abs(residual) > {tolerance!r}D").isEmpty():
            return state.select("site", "value")
    raise RuntimeError(f"The scores did not settle in {MAX_PASSES} passes.")


def _apply_optimal_step(state: DataFrame) -> DataFrame:
    """Apply the linear combination of ``correction`` and the previous ``step`` that minimises the error.

    ``by_correction`` and ``by_step`` are their matrix-vector products, i.e. what each subtracts from the residual.
    """
    vectors = ("by_correction", "by_step", "residual")
    products = (
        f"coalesce(sum(weight * {direction} * {vector}), 0)"
        for direction in ("correction", "step")
        for vector in vectors
    )
    system = np.reshape(state.selectExpr(*products).first(), (2, 3))
    alpha, beta = (
        f"double({float(coef)!r})"
        for coef in np.linalg.lstsq(system[:, :2], system[:, 2])[0]
    )
    step_exprs = {
        "step": f"{alpha} * correction + {beta} * step",
        "by_step": f"{alpha} * by_correction + {beta} * by_step",
    }
    updated = with_columns(
        with_columns(state, **step_exprs),
        value="value + step",
        residual="residual - by_step",
    )
    return updated.drop("correction", "pull", "by_correction")


def _assign_blocks(equations: DataFrame, radius_m: float) -> DataFrame:
    """Replicate each equation to the ``block`` of every tile that overlaps its site.

    Small tiles share a block, and oversized tiles are split by site. The solver converges for any partitioning.
    """

    def tile_expr(dx: int = 0, dy: int = 0) -> str:
        x = f"floor((lon * {METRES_PER_LON / radius_m!r}D + {dx}) / {TILE_REACHES})"
        return f"xxhash64({x}, floor((lat * {METRES_PER_LAT / radius_m!r}D + {dy}) / {TILE_REACHES}))"

    tile_sizes = aggregate(
        equations, [f"{tile_expr()} AS tile"], n="sum(size(reached))"
    )
    n_entries, oversized_tiles = tile_sizes.selectExpr(
        "coalesce(sum(n), 0)",
        f"collect_list(struct(tile, n)) FILTER (WHERE n > {ENTRIES_PER_BLOCK})",
    ).first()
    n_blocks = compute_num_partitions(equations.sparkSession, n_entries)
    salt_counts = ", ".join(
        f"{row.tile}L, {math.ceil(row.n / ENTRIES_PER_BLOCK)}"
        for row in oversized_tiles
    )

    def block_expr(dx: int = 0, dy: int = 0) -> str:
        salt = (
            f"pmod(xxhash64(site), try_element_at(map({salt_counts}), {tile_expr(dx, dy)}))"
            if oversized_tiles
            else "0"
        )
        return f"pmod(xxhash64({tile_expr(dx, dy)}, {salt}), {n_blocks})"

    offsets = (-OVERLAP_REACHES, OVERLAP_REACHES)
    overlapping_blocks = ", ".join(
        block_expr(dx, dy) for dx in offsets for dy in offsets
    )
    replicated = equations.selectExpr(
        "*", f"explode(array_distinct(array({overlapping_blocks}))) AS block"
    )
    return replicated.selectExpr(
        "* EXCEPT (lon, lat, target)", f"block = {block_expr()} AS is_home"
    )
