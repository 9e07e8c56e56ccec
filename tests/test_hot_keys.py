"""Test that the code paths for large or skewed inputs match the default paths and spread hot keys across partitions."""

import random
import statistics
from functools import partial
from itertools import pairwise

import numpy as np
import pytest

from tests.support.compare import (
    assert_rows_equal,
    create_df,
    get_executed_plan,
    rows_of,
)
from tests.support.storm import reference_components, group_by_key
from tidemark.operators import (
    clustering,
    diffusion,
    joins,
    neighbourhoods,
    sequences,
    similarity,
)
from tidemark.operators import components as graphs
from tidemark.operators.rollup import aggregate, top_per_group
from tidemark.plans import geocoding, history, quality, streams
from tidemark.runtime import session_settings


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Treat every table as too large to broadcast or to sort in a single task."""
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(sequences, "FEW_ROWS", 0)
    monkeypatch.setattr(
        sequences.Sequences, "of", partial(sequences.Sequences.sliced, n_slices=8)
    )
    monkeypatch.setattr(similarity, "MAX_BLOCK_TEXTS", 0)
    monkeypatch.setattr(graphs, "MAX_LINKS_IN_TASK", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize(
    "plan",
    [
        history.building_status_periods,
        history.power_restoration_times,
        history.report_accuracy_by_channel,
        streams.stream_damage_alerts,
        quality.find_duplicate_reports,
        geocoding.geocode_misspelt_addresses,
        geocoding.link_building_identities,
    ],
)
@pytest.mark.slow
def test_large_input_path_matches_default_path(spark, storm, result_of, request, plan):
    expected = rows_of(result_of(plan))
    request.getfixturevalue("as_if_huge")
    assert_rows_equal(plan(spark, storm.folder), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_huge, how):
    facts = spark.range(0, 3000, 1, 8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    lookup = create_df(
        spark, [(7, "a"), (7, "b"), (10, "c"), (None, "d")], "key bigint, label string"
    )
    joined = joins.lookup_join(facts, lookup, ["key"], how)
    assert_rows_equal(joined, rows_of(facts.join(lookup, "key", how)))

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_ids = {
            pid
            for key, pid in rows_of(joined.selectExpr("key", "spark_partition_id()"))
            if key == 7
        }
    assert len(partition_ids) >= 4


def test_finds_all_hot_keys_with_many_shuffle_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert (
            len(
                joins._find_hot_keys(
                    spark.range(9000).selectExpr("id % 900 AS key"), ["key"]
                )
            )
            == 900
        )


def test_balanced_join_spreads_high_fanout_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "PAIRS_PER_TILE", 400)
    df = spark.range(0, 8000, 1, 8).selectExpr("IF(id < 100, -1, id) AS cell", "id")
    pairs = joins.balanced_join(df.toDF("cell", "a"), df.toDF("cell", "b"), ["cell"])
    actual = rows_of(pairs.selectExpr("a", "b", "spark_partition_id()"))
    hot_key_pairs = [(a, b) for a in range(100) for b in range(100)]
    assert_rows_equal(
        [row[:2] for row in actual], hot_key_pairs + [(i, i) for i in range(100, 8000)]
    )
    assert (
        max(
            map(len, group_by_key((pid, a) for a, _, pid in actual if a < 100).values())
        )
        < len(hot_key_pairs) / 4
    )


def test_running_values_carry_across_slice_boundaries(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([5, 5, rng.randrange(12)]),
            at,
            rng.randrange(99) if rng.random() < 0.02 else None,
        )
        for at in range(400)
    ]
    scanned = sequences.Sequences.sliced(
        create_df(spark, rows, "key int, at int, value int"), ["key"], ["at"], 8
    ).scan(
        before=sequences.previous("value"),
        after=sequences.following("value"),
        total=sequences.sum_before("value"),
        remaining=sequences.sum_after(),
        peak=sequences.max_before("value"),
    )
    expected = []
    for group in group_by_key((row[0], row) for row in rows).values():
        for i, row in enumerate(group):
            preceding, following = (
                [r[2] for r in frame if r[2] is not None]
                for frame in (group[:i], group[i + 1 :])
            )
            lag_and_lead = [None, *preceding][-1], [*following, None][0]
            expected.append(
                (
                    *row,
                    *lag_and_lead,
                    sum(preceding),
                    len(group) - i - 1,
                    max(preceding, default=None),
                )
            )
    assert_rows_equal(scanned.rows, expected)


@pytest.mark.parametrize(
    ("key", "is_sliced"), [("id % 100", False), ("IF(id % 2 = 0, 0, id)", True)]
)
def test_rows_are_sliced_only_if_a_key_is_hot(spark, key, is_sliced):
    df = spark.range(3 * sequences.FEW_ROWS).selectExpr(f"{key} AS key", "id")
    numbered = sequences.Sequences.of(df, ["key"], ["id"]).scan(
        n_earlier=sequences.sum_before()
    )
    assert ("_slice" in get_executed_plan(numbered.rows)) == is_sliced


def test_exact_median_from_ranks(spark, as_if_huge):
    groups = {
        0: [4],
        1: [1, 2],
        2: [1, 1, 2, 2],
        3: [1, 5, 5, 9],
        4: [3, 3, 3, 8, 9],
        5: [1, 2, 3, 4, 4, 4],
    }
    counts = aggregate(
        create_df(spark, [(k, v) for k in groups for v in groups[k]], "k int, v int"),
        ["k", "v"],
        n="count(*)",
    )
    medians = aggregate(
        sequences.with_median_weight(counts, ["k"], "v", "n"),
        ["k"],
        median="sum(v * median_weight)",
    )
    assert_rows_equal(
        medians,
        [(key, float(statistics.median(values))) for key, values in groups.items()],
    )


def test_large_limit_avoids_single_partition(spark, as_if_huge):
    result = sequences.first_n_rows(
        spark.range(500).selectExpr("499 - id AS id"), ["id"], 321
    )
    assert "Limit" not in get_executed_plan(
        result
    ) and "TakeOrdered" not in get_executed_plan(result)
    assert_rows_equal(result, [(i,) for i in range(321)])


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    assert "Partial" in get_executed_plan(
        top_per_group(
            spark.range(99).selectExpr("id % 2 AS key", "id"), ["key"], "id", 3
        )
    )


@pytest.mark.parametrize("links_in_task", [0, 100])
def test_connected_components_of_path_and_star_graphs(
    spark, monkeypatch, links_in_task
):
    monkeypatch.setattr(graphs, "MAX_LINKS_IN_TASK", links_in_task)
    edges = [
        *pairwise(range(300)),
        *((node, 400) for node in range(400, 600)),
        (700, 701),
        (701, 700),
        (800, 800),
    ]
    result = graphs.with_component_totals(
        spark.range(900),
        "id",
        create_df(spark, edges, "a bigint, b bigint"),
        lowest="min(id)",
    )
    assert_rows_equal(result, reference_components(range(900), edges).items())


def test_edit_distance_join_finds_all_matches_for_short_and_long_strings(
    spark, request
):
    rng = random.Random(2)
    texts = sorted(
        {
            "é" * padding + "".join(rng.choices("ab", k=rng.randrange(1, 6)))
            for padding in (0, 37, 60)
            for _ in range(25)
        }
    )
    left, right = (
        create_df(spark, [(0, text) for text in texts], f"block int, {name} string")
        for name in "ab"
    )
    expected = rows_of(
        left.join(right, "block")
        .selectExpr("*", "levenshtein(a, b) AS edits")
        .where("edits <= 2")
    )
    request.getfixturevalue("as_if_huge")
    assert_rows_equal(
        similarity.edit_distance_join(left, right, ["block"], ("a", "b"), 2), expected
    )


@pytest.mark.parametrize(
    ("tile_reaches", "entries_per_block"), [(8, 10_000), (100, 80)]
)
@pytest.mark.slow
def test_scores_converge_across_tiles_and_split_tiles(
    spark, monkeypatch, tile_reaches, entries_per_block
):
    monkeypatch.setattr(diffusion, "TILE_REACHES", tile_reaches)
    monkeypatch.setattr(diffusion, "OVERLAP_REACHES", 3)
    monkeypatch.setattr(diffusion, "ENTRIES_PER_BLOCK", entries_per_block)
    rows = [
        (i, -74 + i * 20 / 84_000, 40.7, {0: 1.0, 39: 0.0}.get(i)) for i in range(40)
    ]
    points = create_df(spark, rows, "id int, lon double, lat double, score double")
    result = diffusion.propagate_scores(points, "id", "score", 30, tolerance=1e-3)
    interior_scores = np.linalg.solve(
        3 * np.eye(38) - np.eye(38, k=1) - np.eye(38, k=-1), 0.5 + np.eye(38)[0]
    )
    assert_rows_equal(
        result.select("id", "score"),
        enumerate([1.0, *interior_scores, 0.0]),
        tolerance=1e-3,
    )


def test_dense_region_forms_one_cluster_with_exact_neighbour_counts(spark):
    dense_rows = [(i, -74 + i * 1e-8, 40.7) for i in range(600)]
    points = create_df(
        spark, [*dense_rows, (-1, -73.0, 40.7)], "id int, lon double, lat double"
    )
    result = clustering.density_clusters(points, "id", 30, 4).select(
        "id", "n_neighbours", "kind", "cluster_id"
    )
    assert_rows_equal(
        result,
        [
            (-1, 1, "noise", None),
            *((row[0], len(dense_rows), "core", 0) for row in dense_rows),
        ],
    )


@pytest.fixture(scope="module")
def dense_spots():
    """Return points in and around three dense regions, and the adjacency matrix of pairs at most 30 m apart."""
    rng = np.random.default_rng(0)
    regions = [
        rng.uniform(0, side, (n, 2)) + offset
        for n, side, offset in [(700, 10, 60), (500, 45, 85), (200, 3, 230)]
    ]
    coords = np.vstack([*regions, rng.uniform(0, 400, (200, 2)), regions[0][:50]]) / (
        84_000,
        111_000,
    ) + (-74, 40.7)
    return (
        coords.tolist(),
        np.hypot(*((coords[:, None] - coords) * (84_000, 111_000)).T) <= 30,
    )


def test_dense_region_counts_are_exact_without_materialising_all_pairs(
    spark, dense_spots
):
    coords, adjacency = dense_spots
    points = create_df(
        spark,
        [(i, *coord) for i, coord in enumerate(coords)],
        "id int, lon double, lat double",
    )
    neighbours = neighbourhoods.Neighbourhoods.of(
        neighbourhoods.aggregate_by_site(points, site="min(id)"), 30
    )
    assert neighbours.reach.count() < adjacency.sum() / 5

    degrees = adjacency.sum(axis=1)
    cores = np.flatnonzero(degrees >= 4)
    cluster_ids = reference_components(
        cores.tolist(), cores[np.argwhere(adjacency[cores][:, cores])].tolist()
    )
    expected = [
        (
            i,
            int(degree),
            min(
                (cluster_ids[core] for core in cores[adjacency[i, cores]]), default=None
            ),
        )
        for i, degree in enumerate(degrees)
    ]
    assert_rows_equal(
        clustering.density_clusters(points, "id", 30, 4).select(
            "id", "n_neighbours", "cluster_id"
        ),
        expected,
    )


@pytest.mark.parametrize("entries_per_block", [1_000_000, 40_000])
def test_scores_propagate_through_dense_regions_with_sparse_labels(
    spark, dense_spots, monkeypatch, entries_per_block
):
    monkeypatch.setattr(diffusion, "ENTRIES_PER_BLOCK", entries_per_block)
    coords, adjacency = dense_spots
    labels = {800: 1.0, 1450: 0.0, 1500: 0.0, 1550: 0.0}
    rows = [(i, *coord, labels.get(i)) for i, coord in enumerate(coords)]
    points = create_df(spark, rows, "id int, lon double, lat double, s double")
    result = diffusion.propagate_scores(points, "id", "s", 30, tolerance=1e-3)

    matrix = np.diag(adjacency.sum(axis=1) + 1.0) - adjacency
    rhs = np.full(len(rows), 0.25)
    matrix[list(labels)], rhs[list(labels)] = np.eye(len(rows))[list(labels)], list(
        labels.values()
    )
    assert_rows_equal(
        result.select("id", "s"),
        enumerate(np.linalg.solve(matrix, rhs).tolist()),
        tolerance=1e-3,
    )


@pytest.mark.parametrize(("different", "expected"), [(0, 0), (3, 3), (6, 5)])
def test_kmeans_centre_count_is_capped_by_distinct_points(spark, different, expected):
    points = create_df(
        spark,
        [(-74 + i / 100, 40.7) for i in range(different)] * 50,
        "lon double, lat double",
    )
    assignments = clustering.with_nearest_centre(
        points, clustering.fit_kmeans_centres(points, 5)
    )
    assert {row.centre_no for row in assignments.collect()} == set(
        range(1, expected + 1)
    )
