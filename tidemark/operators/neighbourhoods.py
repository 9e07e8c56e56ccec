"""Fixed-radius neighbour search that avoids producing a row per pair in dense areas.

Rows with the same coordinates are first aggregated into one *site*. The sites of a dense grid cell are split into
*groups*, sixteen per cell, and dense groups are subdivided recursively. A group entirely within a site's radius is
matched as one row; only partially covered groups are expanded. Neighbourhood sums then reduce to sums over a few groups.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame

from tidemark.functions.geometry import (
    METRES_PER_LAT,
    METRES_PER_LON,
    make_box,
    point_box,
    squared_metres,
)
from tidemark.operators.joins import balanced_join, lookup_join
from tidemark.operators.rollup import aggregate
from tidemark.runtime import materialize, materialize_as_table

# A cell or group with more sites than this is subdivided into groups.
DENSE_CELL_THRESHOLD = 48

_SPLITS_PER_AXIS = 4
_NEIGHBOUR_OFFSETS = ", ".join(
    f"struct({x}, {y})" for x in (-1, 0, 1) for y in (-1, 0, 1)
)
# Replicates a row for its own grid cell and the eight adjacent cells.
EXPLODE_NEIGHBOUR_OFFSETS = f"inline(array({_NEIGHBOUR_OFFSETS})) AS (step_x, step_y)"

_BOUNDS = make_box("min(lon)", "min(lat)", "max(lon)", "max(lat)")


def aggregate_by_site(points: DataFrame, /, **measures: str) -> DataFrame:
    """Aggregate ``measures`` per distinct ``lon`` and ``lat``, and checkpoint the result."""
    return materialize(aggregate(points, ["lon", "lat"], **measures))


@dataclass(frozen=True)
class Neighbourhoods:
    """Neighbour index. ``reach`` maps each ``site`` to groups that cover the site and each neighbour exactly once.

    A ``group`` is either a single site or a set of mutual neighbours whose members are listed in ``crowds``.
    """

    reach: DataFrame
    crowds: DataFrame | None

    @classmethod
    def of(cls, sites: DataFrame, radius_m: float) -> Neighbourhoods:
        """Index neighbours within ``radius_m``, given :func:`aggregate_by_site` output with a unique integer ``site``."""
        cell_size = radius_m + 0.001
        x = f"floor(lon / {cell_size / METRES_PER_LON!r}D)"
        y = f"floor(lat / {cell_size / METRES_PER_LAT!r}D)"
        sites = sites.selectExpr("bigint(site) AS site", "lon", "lat")
        members = sites.selectExpr("*", f"{_composite_id(x, y)} AS parent")
        probes = sites.selectExpr("*", EXPLODE_NEIGHBOUR_OFFSETS).selectExpr(
            *sites.columns,
            f"{_composite_id(f'{x} + step_x', f'{y} + step_y')} AS parent",
        )
        within_radius = f"{_metres_to_box('greatest({axis} - {low}, {high} - {axis})')} <= {radius_m}"
        intersects_radius = f"{_metres_to_box('greatest({low} - {axis}, {axis} - {high}, 0)')} <= {radius_m}"

        matches, memberships = [], []
        for level in count(1):
            children, grouped = _subdivide_groups(members, level)
            if level == 1 and grouped is None:
                pairs = probes.join(children.hint("merge"), "parent")
            else:
                pairs = balanced_join(probes, children, ["parent"])
            if grouped is None:
                all_matches = reduce(
                    DataFrame.union,
                    matches,
                    pairs.where(within_radius).select("site", "group"),
                )
                return cls(
                    materialize(all_matches),
                    reduce(DataFrame.union, memberships) if memberships else None,
                )
            candidates = pairs.where(intersects_radius).selectExpr(
                *sites.columns, "group", f"{within_radius} AS is_whole"
            )
            candidates = materialize_as_table(candidates)
            matches.append(candidates.where("is_whole").select("site", "group"))
            memberships.append(grouped.select("site", "group"))
            probes = candidates.where("NOT is_whole").selectExpr(
                *sites.columns, "group AS parent"
            )
            members = grouped.withColumnRenamed("group", "parent")

    def members(self, values: DataFrame) -> DataFrame:
        """Replicate each row of ``values`` for every ``group`` that its ``site`` belongs to."""
        singletons = values.selectExpr("*", f"{_composite_id('0', 'site')} AS group")
        return (
            singletons
            if self.crowds is None
            else singletons.unionByName(values.join(self.crowds, "site"))
        )

    def around(self, values: DataFrame, /, **measures: str) -> DataFrame:
        """Aggregate ``measures`` over ``values`` per ``group``, and inner join each ``site`` to its neighbouring groups."""
        if self.crowds is None:
            return self.reach.join(
                aggregate(self.members(values), ["group"], **measures), "group"
            )
        return lookup_join(
            self.reach,
            aggregate(self.members(values), ["group"], **measures),
            ["group"],
        )

    def sums(self, values: DataFrame, /, **terms: str) -> DataFrame:
        """Sum ``terms`` over the rows of ``values`` within the radius of each ``site``, omitting sites that have none."""
        by_group = self.around(
            values, **{name: f"sum({term})" for name, term in terms.items()}
        )
        return aggregate(by_group, ["site"], **{name: f"sum({name})" for name in terms})


def _subdivide_groups(
    members: DataFrame, level: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the ``group`` and ``box`` of each child of a ``parent``, and dense parents' sites with their new group."""
    dense_parents = aggregate(members, ["parent"], n="count(*)", box=_BOUNDS).where(
        f"n > {DENSE_CELL_THRESHOLD}"
    )
    singleton_exprs = [
        "parent",
        f"{_composite_id('0', 'site')} AS group",
        f"{point_box('lon', 'lat')} AS box",
    ]
    if not dense_parents.count():
        return members.selectExpr(*singleton_exprs), None

    def bin_expr(axis: str) -> str:
        fraction = (
            f"try_divide({axis} - box.min_{axis}, box.max_{axis} - box.min_{axis})"
        )
        return f"least(floor({_SPLITS_PER_AXIS} * {fraction}), {_SPLITS_PER_AXIS - 1})"

    joined = lookup_join(
        members, materialize_as_table(dense_parents), ["parent"], "left"
    )
    binned = joined.where("n IS NOT NULL").selectExpr(
        *members.columns, f"{_composite_id(bin_expr('lon'), bin_expr('lat'))} AS part"
    )
    group_id = _composite_id(str(level), "min(site)")
    groups = materialize_as_table(
        aggregate(binned, ["parent", "part"], group=group_id, box=_BOUNDS)
    )
    grouped = lookup_join(binned, groups, ["parent", "part"]).select(
        "site", "lon", "lat", "group"
    )
    children = (
        joined.where("n IS NULL")
        .selectExpr(*singleton_exprs)
        .union(groups.drop("part"))
    )
    return children, materialize_as_table(grouped)


def _composite_id(first: str, second: str) -> str:
    """Build a struct ID: (column, row) for a cell, or (level, minimum site) for a group."""
    return f"named_struct('first', bigint({first}), 'second', bigint({second}))"


def _metres_to_box(delta_template: str) -> str:
    deltas = (
        delta_template.format(axis=axis, low=f"box.min_{axis}", high=f"box.max_{axis}")
        for axis in ("lon", "lat")
    )
    return f"sqrt({squared_metres(*deltas)})"
