"""DBSCAN and k-means clustering for points with ``lon`` and ``lat`` columns.

Rows with identical coordinates are first aggregated into one weighted site, so duplicates never generate pairs.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from tidemark.functions.geometry import METRES_PER_LAT, METRES_PER_LON, squared_metres
from tidemark.operators.components import with_component_totals
from tidemark.operators.joins import lookup_join
from tidemark.operators.neighbourhoods import Neighbourhoods, aggregate_by_site
from tidemark.operators.rollup import aggregate
from tidemark.runtime import evaluate_once, materialize

Point = tuple[float, float]


def density_clusters(
    points: DataFrame, key: str, radius_metres: float, min_neighbours: int
) -> DataFrame:
    """Run DBSCAN (Ester et al. 1996), adding ``n_neighbours``, ``kind`` (core, border or noise) and ``cluster_id``.

    A cluster's id is the minimum key of its core points. Border points get the lowest neighbouring cluster id.
    """
    sites = aggregate_by_site(points, site=f"min({key})", weight="count(*)")
    # All core points in a grid cell of this size are neighbours, so connected components can be computed on cells.
    cell_size = 0.7 * radius_metres
    cell_sql = f"floor(lon * {METRES_PER_LON / cell_size!r}D) * {2**32} + floor(lat * {METRES_PER_LAT / cell_size!r}D) AS patch"
    neighbourhoods = Neighbourhoods.of(sites, radius_metres)
    is_core = f"n_neighbours >= {min_neighbours}"
    counts_df = materialize(
        sites.join(
            neighbourhoods.sums(sites, n_neighbours="weight"), "site"
        ).selectExpr("*", cell_sql)
    )

    # All core points in a group are also neighbours, so the one with the lowest key represents the group.
    adjacency_df = neighbourhoods.around(
        counts_df.where(is_core), patch="min_by(patch, site)"
    ).select("site", "patch")
    adjacency_df = materialize(adjacency_df.distinct())
    cells_df = aggregate(counts_df.where(is_core), ["patch"], lowest_core="min(site)")
    edges_df = (
        counts_df.where(is_core)
        .selectExpr("site", "patch AS own_patch")
        .join(adjacency_df, "site")
        .drop("site")
    )
    clusters_df = with_component_totals(
        cells_df, "patch", edges_df, cluster_id="min(lowest_core)"
    )
    assignments_df = aggregate(
        adjacency_df.join(clusters_df, "patch"), ["site"], cluster_id="min(cluster_id)"
    )
    kind_sql = f"IF(n_neighbours >= {min_neighbours}, 'core', IF(cluster_id IS NULL, 'noise', 'border'))"
    labelled_df = counts_df.join(assignments_df, "site", "left").selectExpr(
        "lon",
        "lat",
        "CAST(n_neighbours AS INT) AS n_neighbours",
        f"{kind_sql} AS kind",
        "cluster_id",
    )
    return lookup_join(points, labelled_df, ["lon", "lat"])


def fit_kmeans_centres(
    points: DataFrame, k: int, seed: int = 0, tolerance: float = 0.002
) -> list[Point]:
    """Fit k-means centres until no cluster is empty and the relative cost reduction is at most ``tolerance``.

    Fewer than ``k`` centres are returned only if there are fewer than ``k`` distinct points.
    """
    sites = aggregate_by_site(points, weight="count(*)")
    first_sites = sites.limit(k + 1).collect()
    if len(first_sites) <= k:
        return sorted((site.lon, site.lat) for site in first_sites)

    centres = (
        _initialize_centres(sites, k, seed)
        if k > 1
        else [(first_sites[0].lon, first_sites[0].lat)]
    )
    while True:
        stats = _compute_cluster_stats(sites, centres)
        if len(stats) == k and sum(row.gain for row in stats) <= tolerance * sum(
            row.cost for row in stats
        ):
            return sorted(centres)
        new_centres = [(row.lon, row.lat) for row in stats]
        if len(stats) < k:
            new_centres.append(tuple(max(row.farthest for row in stats)[1:]))
        if set(new_centres) == set(centres):
            return sorted(centres)
        centres = new_centres


def with_nearest_centre(points: DataFrame, centres: list[Point]) -> DataFrame:
    """Add the nearest centre's 1-based ``centre_no``, ``centre_lon``, ``centre_lat`` and ``squared_m`` distance."""
    candidate_exprs = [
        f"""named_struct('squared_m', {squared_metres(f"lon - ({lon!r}D)", f"lat - ({lat!r}D)")},
            'centre_no', {centre_no}, 'centre_lon', {lon!r}D, 'centre_lat', {lat!r}D)"""
        for centre_no, (lon, lat) in enumerate(centres or [(0.0, 0.0)], 1)
    ]
    nearest_df = evaluate_once(
        points, "_centre", f"array_min(array({', '.join(candidate_exprs)}))"
    )
    return nearest_df.select(*points.columns, "_centre.*")


def _compute_cluster_stats(sites: DataFrame, centres: list[Point]) -> list[Row]:
    """Return each non-empty cluster's centroid, cost, cost reduction from recentring and farthest site."""
    stats_df = aggregate(
        with_nearest_centre(sites, centres),
        ["centre_lon", "centre_lat"],
        lon="sum(weight * lon) / sum(weight)",
        lat="sum(weight * lat) / sum(weight)",
        weight="sum(weight)",
        cost="sum(weight * squared_m)",
        farthest="max(struct(squared_m, lon, lat))",
    )
    gain_sql = f"weight * {squared_metres('lon - centre_lon', 'lat - centre_lat')}"
    return stats_df.selectExpr("*", f"{gain_sql} AS gain").collect()


def _initialize_centres(sites: DataFrame, k: int, seed: int) -> list[Point]:
    coords_metres = array_to_vector(
        expr(f"array(lon * {METRES_PER_LON}, lat * {METRES_PER_LAT})")
    )
    model = KMeans(k=k, seed=seed, weightCol="weight", maxIter=15).fit(
        sites.withColumn("features", coords_metres)
    )
    return [
        (float(x) / METRES_PER_LON, float(y) / METRES_PER_LAT)
        for x, y in model.clusterCenters()
    ]
