"""Test data cleaning, validation rules, hooks and routing."""

import math
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, expr

from tests.support.compare import (
    assert_rows_equal,
    create_df,
    get_executed_plan,
    rows_of,
)
from tests.support.storm import cleaned
from tidemark.analysis.geocoding import standard_addresses
from tidemark.operators.columns import narrow_counts, normalize_text, sanitize_columns
from tidemark.operators.validation import (
    ValidationPipeline,
    RuleSet,
    route_invalid,
    route_valid,
    stamp_load_time,
)
from tidemark.presets.reports import REPORT_INTAKE, valid_reports
from tidemark.sources.dataset import read_table

BASE_REPORT = {
    "address": " 1 Main st ",
    "city": "x",
    "zip_code": "11201",
    "bin": "3000001",
    "latitude": 40.7,
    "longitude": -73.95,
}
VALIDATION_CASES = [
    ({}, True),
    ({"latitude": 42, "longitude": -72.5}, True),
    ({"latitude": 39.99}, False),
    ({"longitude": -74.51}, False),
    ({"latitude": math.nan}, False),
    ({"address": " \xa0　"}, False),
    ({"address": "\t"}, True),
    ({"bin": "300001"}, False),
    ({"bin": "30000011"}, True),
    ({"bin": "3000001.0"}, False),
    ({"zip_code": "00501"}, True),
    ({"zip_code": "11201-1234"}, False),
    ({"zip_code": "11201\n"}, False),
    ({"zip_code": "１１２０１"}, False),
    ({"zip_code": "10001", "latitude": 40.9, "longitude": -74.1}, True),
    ({"zip_code": "10001", "latitude": 41}, False),
    ({"zip_code": "10101", "latitude": 41}, True),
    ({"bin": None}, None),
    ({"address": None}, None),
    ({"zip_code": "10001", "latitude": None}, None),
    ({"zip_code": "10001", "latitude": None, "longitude": -73}, False),
    ({"bin": None, "latitude": 39}, False),
]


@pytest.fixture
def judged(spark):
    rows = [
        (case_id, *(BASE_REPORT | overrides).values())
        for case_id, (overrides, _) in enumerate(VALIDATION_CASES)
    ]
    schema = "Id int, Address string, City string, `ZIP Code` string, BIN string, Latitude double, Longitude double"
    return REPORT_INTAKE.judge(create_df(spark, rows, schema))


def test_validation_results(judged):
    assert_rows_equal(
        judged.select("id", "is_valid"),
        [(case_id, case[1]) for case_id, case in enumerate(VALIDATION_CASES)],
    )


def test_routing_drops_null_results_only_when_requested(judged):
    expected = [case[1] for case in VALIDATION_CASES]
    assert route_valid(judged).count() == expected.count(True)
    assert route_invalid(judged).count() == len(expected) - expected.count(True)
    assert route_invalid(judged, "drop").count() == expected.count(False)
    with pytest.raises(ValueError, match="on_unknown"):
        route_invalid(judged, "ignore")


def test_or_operator_is_scoped_to_its_rule(spark):
    rules = RuleSet({"positive": col("a") > 0}, {"either": "b = 1 OR b = 2"})
    df = create_df(spark, [(0, 2), (1, 2), (None, 3), (None, 1)], "a int, b int")
    result = df.select(
        rules.verdict(),
        rules.names_where(False),
        rules.names_where(None),
        rules.first_unmet(),
    )
    assert rows_of(result) == [
        (False, "positive", "", "positive"),
        (True, "", "", None),
        (False, "either", "positive", "positive"),
        (None, "", "positive", "positive"),
    ]


def test_empty_rule_set_accepts_all_rows(spark):
    assert rows_of(ValidationPipeline(RuleSet()).judge(spark.range(1))) == [(0, True)]


def test_rule_names_must_be_unique():
    with pytest.raises(ValueError, match="share a name"):
        RuleSet({"a": "true"}, {"a": "false"})


def test_hooks_run_in_order_before_and_after_rules(spark):
    def make_append_hook(suffix_expr: str):
        return lambda df: df.withColumn("trail", expr(f"concat(trail, {suffix_expr})"))

    pipeline = ValidationPipeline(
        RuleSet({"ready": "trail = 'abc'"}),
        [make_append_hook("'c'")],
        [make_append_hook("string(is_valid)")],
    )
    extended = pipeline.with_hooks(
        [make_append_hook("'a'"), make_append_hook("'b'")], [make_append_hook("'!'")]
    )
    assert rows_of(extended.judge(create_df(spark, [("",)], "trail string"))) == [
        ("abctrue!", True)
    ]


def test_normalize_text_uppercases_characters_one_to_one(spark):
    texts = [f"\xa0 a{c} ß\t " for c in map(chr, range(0x11000)) if c.upper() != c] + [
        "",
        None,
    ]
    result = normalize_text(
        create_df(spark, enumerate(texts), "id int, text string"), "text"
    )
    assert_rows_equal(result, enumerate(map(cleaned, texts)))


def test_sanitized_names_must_not_collide(spark):
    with pytest.raises(ValueError, match="zip_code"):
        sanitize_columns(create_df(spark, [], "`ZIP Code` int, zip_code int"))


def test_load_timestamp_is_constant_across_rows_and_actions(spark):
    timestamps = stamp_load_time(spark.range(20)).select("time_updated")
    assert len(set(rows_of(timestamps) + rows_of(timestamps))) == 1
    assert rows_of(stamp_load_time(spark.range(1), datetime(2024, 9, 29, 2, 30))) == [
        (0, datetime(2024, 9, 29, 2, 30))
    ]


def test_narrow_counts_raises_on_int32_overflow(spark):
    assert rows_of(narrow_counts(spark.range(2**31 - 1, 2**31), "id")) == [(2**31 - 1,)]
    with pytest.raises(SparkRuntimeException, match="does not fit 32 bits"):
        narrow_counts(spark.range(2**31, 2**31 + 1), "id").collect()


def test_address_standardization_is_idempotent(spark):
    cases = {
        " 12-02\tweiße\xa0 st., Apt 3": ("12-02 WEIẞE STREET", "12-02", "WEIẞE STREET"),
        "St Marks Pl": ("ST MARKS PLACE", None, "ST MARKS PLACE"),
        "12a": ("12A", "12A", None),
        "ave": ("AVENUE", None, "AVENUE"),
        ". , 1 Elm St": (None, None, None),
    }
    cases |= {parts[0]: parts for parts in cases.values()}
    result = standard_addresses(
        create_df(spark, enumerate(cases), "report_id int, address string")
    )
    assert_rows_equal(
        result, [(report_id, *parts) for report_id, parts in enumerate(cases.values())]
    )


def test_valid_reports_pushes_down_filters_and_prunes_unused_columns(spark, storm):
    plan = get_executed_plan(
        valid_reports(read_table(spark, storm.folder, "damage_reports")).select("bin")
    )
    assert "PushedFilters: [IsNotNull(latitude)" in plan
    assert "city" not in plan and "upper(" not in plan
