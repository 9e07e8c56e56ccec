"""Planar geometry on native array and struct columns.

Three representations are used:

* a **geom** holds polygons as rings of ``[longitude, latitude]`` positions, exterior ring first and then holes;
* a **box** is a geom's bounding box, and is null for a null or empty geometry;
* **edges** are a geom's rings flattened into an array of segments, each with its polygon and ring index.

Point-in-polygon tests use ray casting (the even-odd rule): a point is inside a geometry if, for some polygon, a ray
from it crosses the exterior ring an odd number of times and each hole an even number of times. This holds for either
winding order and for self-intersecting rings.
"""

from __future__ import annotations

from tidemark.functions.values import is_finite

COORDINATES_TYPE = "array<array<array<array<double>>>>"
GEOM_TYPE = f"struct<type: string, coordinates: {COORDINATES_TYPE}>"
EDGES_TYPE = "array<struct<part: int, ring: int, x1: double, y1: double, x2: double, y2: double>>"

# Approximate metres per degree at New York's latitude.
METRES_PER_LON = 84_000
METRES_PER_LAT = 111_000
M2_PER_SQUARE_DEGREE = METRES_PER_LON * METRES_PER_LAT


def positions(geom: str = "geom") -> str:
    return f"flatten(flatten({geom}.coordinates))"


def position_count(geom: str = "geom") -> str:
    """Count positions, including those that close a ring. Null for a null geometry."""
    return f"array_size({positions(geom)})"


def has_shape(geom: str = "geom") -> str:
    return f"coalesce({position_count(geom)} > 0, false)"


def shape_key(geom: str = "geom") -> str:
    """Hash a geometry's type, nesting and coordinates into a 64-bit grouping and join key."""
    nesting = f"transform({geom}.coordinates, rings -> struct(size(rings), transform(rings, ring -> size(ring))))"
    return f"xxhash64({geom}, {nesting})"


def make_box(min_lon: str, min_lat: str, max_lon: str, max_lat: str) -> str:
    return f"named_struct('min_lon', {min_lon}, 'min_lat', {min_lat}, 'max_lon', {max_lon}, 'max_lat', {max_lat})"


def bounding_box(geom: str = "geom") -> str:
    """Return the bounding box, or null if the geometry is empty or has a non-finite position."""
    lons, lats = (
        f"array(transform({positions(geom)}, p -> nvl(get(p, {axis}), double('nan'))))"
        for axis in (0, 1)
    )
    bounds = make_box("array_min(x)", "array_min(y)", "array_max(x)", "array_max(y)")
    has_finite_bounds = is_finite("b.max_lon - b.min_lon + b.max_lat - b.min_lat")
    return f"get(filter(zip_with({lons}, {lats}, (x, y) -> {bounds}), b -> {has_finite_bounds}), 0)"


def point_box(lon: str, lat: str) -> str:
    return make_box(lon, lat, lon, lat)


def pad_box(box: str, metres: float) -> str:
    """Expand ``box`` by ``metres`` on every side, plus a 1 mm tolerance for rounding error."""
    lon_padding = (metres + 0.001) / METRES_PER_LON
    lat_padding = (metres + 0.001) / METRES_PER_LAT
    return make_box(
        f"{box}.min_lon - {lon_padding!r}D",
        f"{box}.min_lat - {lat_padding!r}D",
        f"{box}.max_lon + {lon_padding!r}D",
        f"{box}.max_lat + {lat_padding!r}D",
    )


def boxes_intersect(a: str, b: str) -> str:
    return f"""({a}.min_lon <= {b}.max_lon AND {b}.min_lon <= {a}.max_lon
        AND {a}.min_lat <= {b}.max_lat AND {b}.min_lat <= {a}.max_lat)"""


def box_within(inner: str, outer: str) -> str:
    return f"""({outer}.min_lon <= {inner}.min_lon AND {inner}.max_lon <= {outer}.max_lon
        AND {outer}.min_lat <= {inner}.min_lat AND {inner}.max_lat <= {outer}.max_lat)"""


def box_intersection(a: str, b: str) -> str:
    """Return the intersection of two boxes, assuming they intersect."""
    return make_box(
        f"greatest({a}.min_lon, {b}.min_lon)",
        f"greatest({a}.min_lat, {b}.min_lat)",
        f"least({a}.max_lon, {b}.max_lon)",
        f"least({a}.max_lat, {b}.max_lat)",
    )


def explode_grid_cells(box: str, axis: str, cell_size: str) -> str:
    """Explode to one row per grid column (``lon``) or grid row (``lat``) that the box intersects."""
    return f"explode(sequence(floor({box}.min_{axis} / {cell_size}), floor({box}.max_{axis} / {cell_size})))"


def extract_edges(geom: str = "geom") -> str:
    """Return the edges between consecutive vertices, wrapping from last to first to close open rings."""
    next_vertex = "corners[(i + 1) % size(corners)]"
    edge = f"""named_struct('part', part_no, 'ring', ring_no, 'x1', get(corner, 0), 'y1', get(corner, 1),
        'x2', get({next_vertex}, 0), 'y2', get({next_vertex}, 1))"""
    return f"""flatten(flatten(transform({geom}.coordinates, (rings, part_no) ->
        transform(rings, (corners, ring_no) -> transform(corners, (corner, i) -> {edge})))))"""


def ray_candidate_edges(edges: str, box: str) -> str:
    """Keep the edges a westward ray from the box can cross. Point-in-polygon tests in the box need no others."""
    overlaps_latitudes = edge_overlaps_latitudes(f"{box}.min_lat", f"{box}.max_lat")
    return f"filter({edges}, e -> {overlaps_latitudes} AND (e.x1 <= {box}.max_lon OR e.x2 <= {box}.max_lon))"


def edge_overlaps_latitudes(min_lat: str, max_lat: str) -> str:
    """Check whether the edge ``e`` overlaps the latitude range."""
    return f"(e.y1 >= {min_lat} OR e.y2 >= {min_lat}) AND (e.y1 <= {max_lat} OR e.y2 <= {max_lat})"


def box_is_covered(candidate_edges: str, box: str) -> str:
    """Classify a box from its :func:`ray_candidate_edges`: true if inside, false if outside, null if undetermined.

    When every edge is entirely west of the box, ray crossings need only comparisons, so the result is exact and
    holds for the whole box.
    """
    crosses_ray = f"(e.y1 <= {box}.min_lat) <> (e.y2 <= {box}.min_lat)"
    ring_id = "e.part * 4294967296L + e.ring"
    toggle_parity = f"IF(array_contains(odd, {ring_id}), array_remove(odd, {ring_id}), concat(odd, array({ring_id})))"
    inside_polygon = "r % 4294967296L = 0 AND NOT exists(odd, hole -> hole > r AND hole < r + 4294967296L)"
    return f"""CASE WHEN forall({candidate_edges}, e -> e.x1 < {box}.min_lon AND e.x2 < {box}.min_lon) THEN
        aggregate({candidate_edges}, CAST(array() AS array<bigint>), (odd, e) -> IF({crosses_ray}, {toggle_parity}, odd),
            odd -> exists(odd, r -> {inside_polygon})) END"""


def squared_metres(d_lon: str, d_lat: str) -> str:
    """Convert an offset in degrees to a squared distance in metres."""
    dx = f"(({d_lon}) * {METRES_PER_LON})"
    dy = f"(({d_lat}) * {METRES_PER_LAT})"
    return f"({dx} * {dx} + {dy} * {dy})"


def squared_box_distance(a: str, b: str) -> str:
    """Return the squared distance in metres between two boxes, a lower bound for any pair of their points."""
    return squared_metres(
        *(
            f"greatest({a}.min_{axis} - {b}.max_{axis}, {b}.min_{axis} - {a}.max_{axis}, 0)"
            for axis in ("lon", "lat")
        )
    )


def ring_area(ring: str) -> str:
    """Return the signed area by the shoelace formula, positive for counter-clockwise rings.

    Coordinates are taken relative to the first vertex to keep the products small.
    """
    x0, y0 = f"{ring}[0][0]", f"{ring}[0][1]"
    return _sum_over_edges(
        ring, f"((p[0] - {x0}) * (q[1] - {y0}) - (q[0] - {x0}) * (p[1] - {y0})) / 2"
    )


def ring_length(ring: str) -> str:
    return _sum_over_edges(ring, "hypot(q[0] - p[0], q[1] - p[1])")


def array_sum(numbers: str) -> str:
    return f"aggregate({numbers}, 0D, (total, term) -> total + term)"


def _sum_over_edges(ring: str, term: str) -> str:
    next_vertices = f"concat(slice({ring}, 2, size({ring})), slice({ring}, 1, 1))"
    return array_sum(f"zip_with({ring}, {next_vertices}, (p, q) -> {term})")


def z_order_key(box: str, bits: int = 24) -> str:
    """Return the global Z-order (Morton) code of the box's south-west corner. Sorting by it preserves locality."""

    def spread_bits(degrees: str, span: int) -> str:
        cell_index = f"least(greatest(floor(({degrees} / {span} + 0.5D) * {2**bits}), 0), {2**bits - 1})"
        return f"CAST(conv(bin({cell_index}), 4, 10) AS BIGINT)"

    return f"({spread_bits(f'{box}.min_lon', 360)} + 2 * {spread_bits(f'{box}.min_lat', 180)})"
