"""Test sketches and samples against exact results, and evaluate models on holdout data."""

import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import numpy as np
import pytest

from tests.support import town
from tests.support.compare import assert_rows_equal, rows_of
from tests.support.storm import (
    DAMAGE_FLAGS,
    FIELDS,
    PLACEHOLDER_BIN,
    event_order,
    group_by_key,
    in_region,
    outcomes,
)
from tidemark.plans import estimates, history, quality, streams


def compute_holdout_auc(rows: list[tuple]) -> float:
    positive_scores, negative_scores = (
        np.array([p for _, held_out, label, p in rows if held_out and label is target])
        for target in (True, False)
    )
    return (1 + np.sign(positive_scores[:, None] - negative_scores).mean()) / 2


def test_approx_building_counts_are_within_tolerance(spark, storm):
    result = {
        row[:2]: row[2:]
        for row in rows_of(history.approx_reported_buildings(spark, storm.folder))
    }
    daily_bins = group_by_key(
        ((r.zip_code, r.received_at.date()), r.bin) for r in storm.valid
    )
    cumulative_bins = defaultdict(set)
    assert result.keys() == daily_bins.keys()
    for (zip_code, day), bins in sorted(daily_bins.items()):
        cumulative_bins[zip_code].update(bins)
        assert result[zip_code, day][0] == len(bins)
        assert result[zip_code, day][1:] == pytest.approx(
            (len(set(bins)), len(cumulative_bins[zip_code])), rel=0.03, abs=1
        )


def test_delay_quantiles_are_within_rank_tolerance(spark, storm):
    delays = group_by_key(
        (r.channel, (r.received_at - r.reported_at).total_seconds())
        for r in storm.reports
        if r.reported_at
    )
    result = rows_of(quality.approx_reporting_delay(spark, storm.folder))
    assert_rows_equal(
        [row[:2] for row in result],
        [(channel, len(values)) for channel, values in delays.items()],
    )
    for channel, _, *quantiles in result:
        values = np.array(delays[channel])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in values
            assert (
                (values < estimate).mean() - 0.005
                <= probability
                <= (values <= estimate).mean() + 0.005
            )


def test_placeholder_values_are_counted_exactly(spark, storm):
    def to_microdegrees(degrees: float) -> int:
        return int(Decimal(degrees * 1e6).quantize(1, ROUND_HALF_UP))

    counts = Counter(
        (name, getattr(r, name))
        for r in storm.reports
        for name in ("bin", "zip_code", "address")
    )
    counts.update(
        ("point", f"{to_microdegrees(r.latitude)},{to_microdegrees(r.longitude)}")
        for r in storm.reports
        if in_region(r)
    )
    expected = [
        (name, value, n)
        for (name, value), n in counts.items()
        if value is not None and n >= 0.004 * len(storm.reports)
    ]
    assert_rows_equal(quality.approx_placeholder_values(spark, storm.folder), expected)


def test_similar_batches_match_exact_jaccard_similarity(spark, storm):
    rows_by_batch = group_by_key(
        (r.batch_id, repr([getattr(r, name) for name in ("reported_at", *FIELDS)]))
        for r in storm.reports
    )
    row_sets = {batch_id: set(rows) for batch_id, rows in rows_by_batch.items()}
    exact_jaccard = {
        (a, b): len(row_sets[a] & row_sets[b]) / len(row_sets[a] | row_sets[b])
        for a, b in combinations(sorted(row_sets), 2)
    }
    expected = [
        (*pair, similarity)
        for pair, similarity in exact_jaccard.items()
        if similarity >= 0.7
    ]
    assert_rows_equal(quality.approx_similar_batches(spark, storm.folder), expected)


def test_review_sample_is_stratified_and_deterministic(spark, storm):
    violations = (
        (r, [name for name, passed in outcomes(r).items() if not passed])
        for r in storm.reports
    )
    strata = group_by_key(
        ((r.channel, rule_names[0]), r.report_id)
        for r, rule_names in violations
        if rule_names
    )
    result = rows_of(quality.sample_quarantine_for_review(spark, storm.folder))
    expected = [
        (*key, n + 1, len(ids), len(ids) / min(len(ids), 20))
        for key, ids in strata.items()
        for n in range(min(len(ids), 20))
    ]
    assert_rows_equal([row[:3] + row[4:] for row in result], expected)
    assert all(row[3] in strata[row[:2]] for row in result) and len(
        {row[3] for row in result}
    ) == len(result)
    assert_rows_equal(quality.sample_quarantine_for_review(spark, storm.folder), result)
    assert set(
        rows_of(quality.sample_quarantine_for_review(spark, storm.folder, seed=1))
    ) != set(result)


def test_weighted_voting_matches_reference(spark, storm):
    votes = [
        r
        for r in storm.valid
        if r.roof_damaged is not None and r.bin != PLACEHOLDER_BIN
    ]
    by_bin = group_by_key((r.bin, r) for r in votes)
    by_channel = group_by_key((r.channel, r) for r in votes)
    accuracy = dict.fromkeys(by_channel, 0.8)
    for _ in range(10):
        weights = {channel: math.log(a / (1 - a)) for channel, a in accuracy.items()}
        log_odds = {
            bin: sum(weights[r.channel] * (1 if r.roof_damaged else -1) for r in rows)
            for bin, rows in by_bin.items()
        }
        p_damaged = {
            bin: (1 + math.tanh(logit / 2)) / 2 for bin, logit in log_odds.items()
        }
        for channel, rows in by_channel.items():
            accuracy[channel] = (
                1
                + sum(
                    p_damaged[r.bin] if r.roof_damaged else 1 - p_damaged[r.bin]
                    for r in rows
                )
            ) / (2 + len(rows))
    expected = [
        (
            bin,
            len(rows),
            sum(r.roof_damaged for r in rows),
            min(max(p_damaged[bin], 0.001), 0.999),
        )
        for bin, rows in by_bin.items()
    ]
    assert_rows_equal(
        estimates.weigh_conflicting_reports(spark, storm.folder), expected
    )


def test_streaming_alerts_match_replay_in_arrival_order(result_of, storm):
    state, expected = {}, []
    for r in sorted(storm.valid, key=lambda r: (r.received_at, r.report_id)):
        for flag in DAMAGE_FLAGS:
            value = getattr(r, flag)
            event_time = event_order(r)[0]
            last_value, last_event_time = state.get((r.bin, flag), (False, event_time))
            if value is not None and event_time >= last_event_time:
                state[r.bin, flag] = value, event_time
                expected += [
                    (
                        r.report_id,
                        flag,
                        r.bin,
                        "onset" if value else "cleared",
                        event_time,
                    )
                ] * (value != last_value)
    assert_rows_equal(result_of(streams.stream_damage_alerts), expected)


def test_red_placard_model_meets_auc_threshold(spark, large_storm):
    result = rows_of(estimates.predict_red_placard(spark, large_storm.folder))
    latest_labels = {
        i.bin: i.placard == "red"
        for i in sorted(
            large_storm.inspections, key=lambda i: (i.inspected_at, i.inspection_id)
        )
    }
    bins = {f.bin for f in large_storm.footprints} - {None}
    assert_rows_equal(
        [row[:3] for row in result],
        [(bin, bin[-1] in "01", latest_labels.get(bin)) for bin in bins],
    )
    assert compute_holdout_auc(result) >= 0.75


def test_basement_flooding_model_meets_auc_threshold(spark, large_storm):
    result = rows_of(estimates.predict_basement_flooding(spark, large_storm.folder))
    votes_by_bin = group_by_key(
        (r.bin, r.basement_flooded)
        for r in large_storm.valid
        if r.basement_flooded is not None
    )
    majority_labels = {
        bin: 2 * sum(votes) > len(votes) for bin, votes in votes_by_bin.items()
    }
    bins = {f.bin for f in large_storm.footprints} - {None, PLACEHOLDER_BIN}
    assert_rows_equal(
        [row[:3] for row in result],
        [(bin, bin[-1] in "01", majority_labels.get(bin)) for bin in bins],
    )
    assert compute_holdout_auc(result) >= 0.68


def test_insurance_imputation_beats_baseline_brier_score(spark, large_storm):
    result = rows_of(estimates.impute_insurance_flag(spark, large_storm.folder))
    assert_rows_equal(
        [row[:3] for row in result],
        [(r.report_id, r.report_id % 5 == 0, r.insurance) for r in large_storm.valid],
    )
    base_rate = np.mean(
        [
            insured
            for _, held_out, insured, _ in result
            if not held_out and insured is not None
        ]
    )
    labels, probabilities = np.array(
        [row[2:] for row in result if row[1] and row[2] is not None]
    ).T
    assert np.mean((probabilities - labels) ** 2) <= 0.7 * np.mean(
        (base_rate - labels) ** 2
    )


def test_zip_area_model_meets_mismatch_rate_threshold(spark, large_storm):
    result = rows_of(estimates.learn_zip_areas(spark, large_storm.folder))
    assert_rows_equal(
        [row[:3] for row in result],
        [(r.report_id, r.report_id % 5 == 0, r.zip_code) for r in large_storm.valid],
    )
    assert {row[3] for row in result} <= {row[2] for row in result if not row[1]}
    assert all(
        mismatch == (reported != predicted)
        for _, _, reported, predicted, mismatch in result
    )
    assert np.mean([row[4] for row in result if row[1]]) <= 0.12


def is_held_out_report(row: dict) -> bool:
    return row["report_id"] % 5 == 0


def is_on_held_out_bin(row: dict) -> bool:
    return (row["bin"] or "").endswith(("0", "1"))


@pytest.mark.parametrize(
    ("plan", "table", "is_held_out", "column", "changes"),
    [
        (
            estimates.predict_red_placard,
            "inspections",
            is_on_held_out_bin,
            "placard",
            {"green": "red"},
        ),
        (
            estimates.predict_basement_flooding,
            "damage_reports",
            is_on_held_out_bin,
            "basement_flooded",
            {False: True},
        ),
        (
            estimates.impute_insurance_flag,
            "damage_reports",
            is_held_out_report,
            "insurance",
            {False: True, True: None},
        ),
        (
            estimates.learn_zip_areas,
            "damage_reports",
            is_held_out_report,
            "zip_code",
            {"11201": "11299"},
        ),
    ],
)
def test_models_score_edge_cases_without_holdout_label_leakage(
    spark, tmp_path_factory, plan, table, is_held_out, column, changes
):
    tables = town.tables()
    before = rows_of(
        plan(spark, str(town.write(tmp_path_factory.mktemp("before"), **tables)))
    )
    tables[table] = [
        (
            row | {column: changes.get(row[column], row[column])}
            if is_held_out(row)
            else row
        )
        for row in tables[table]
    ]
    after = rows_of(
        plan(spark, str(town.write(tmp_path_factory.mktemp("after"), **tables)))
    )
    assert {row[:3] for row in before} != {row[:3] for row in after}
    assert all(isinstance(row[3], str) or 0 <= row[3] <= 1 for row in before)
    assert_rows_equal(
        [(row[0], row[3]) for row in after], [(row[0], row[3]) for row in before]
    )
