import pytest

from meterloom.operators import outliers
from meterloom.operators.joins import (
    BROADCAST_THRESHOLD_KEY,
    join_summary,
    semi_join,
    bloom_prefilter,
    bloom_rejected_rows,
)
from meterloom.plans import forecasts
from tests.builders import collect_tuples
from tests.compare import assert_same_rows, physical_plan


@pytest.fixture
def no_room_to_broadcast(spark):
    spark.conf.set(BROADCAST_THRESHOLD_KEY, 0)
    yield
    spark.conf.unset(BROADCAST_THRESHOLD_KEY)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on one key, and a summary missing some keys."""
    key_expr = "string(IF(id % 3 = 0, 0, id % 50)) AS key"
    skewed_df = spark.range(3000).selectExpr(key_expr, "id % 900 AS x")
    return skewed_df, spark.range(40).selectExpr("string(id) AS key", "id * 2 AS y")


def test_small_summary_joins_without_shuffle(skewed):
    assert "hashpartitioning" not in physical_plan(join_summary(*skewed, ["key"]))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_of_large_summary_matches_plain_join(
    skewed, no_room_to_broadcast, how
):
    skewed_df, summary_df = skewed
    joined_df = join_summary(skewed_df, summary_df, ["key"], how)
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert_same_rows(joined_df, skewed_df.join(summary_df, "key", how))


@pytest.mark.parametrize(
    "find_fences", [outliers.exact_fences, outliers.approximate_fences]
)
def test_stuck_meter_readings_are_aggregated_before_first_shuffle(
    spark, no_room_to_broadcast, find_fences
):
    readings_df = spark.range(0, 9000, numPartitions=3).selectExpr(
        "1L AS plant_id",
        "string(IF(id % 3 = 0, 0, 1 + id % 10)) AS equipment",
        "CASE WHEN id % 300 = 0 THEN 1e6 WHEN id % 3 = 0 THEN 5D ELSE id END AS active_power",
    )
    counts_df = outliers.count_outliers(readings_df, find_fences(readings_df))
    plan_lines = physical_plan(counts_df).splitlines()
    scan_index = next(i for i, line in enumerate(plan_lines) if "Range (" in line)
    first_shuffle_index = max(
        i for i in range(scan_index) if "Exchange hashpartitioning" in plan_lines[i]
    )
    assert "partial_count" in plan_lines[first_shuffle_index + 1]
    flagged_df = counts_df.filter("n_outliers > 0")
    assert collect_tuples(flagged_df, "equipment", "n_values", "n_outliers") == [
        ("0", 3000, 30)
    ]


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(-100_000, 100_000)
    filtered_df = bloom_prefilter(
        df, df.filter("id % 10 = 0").selectExpr("int(id)"), ["id"]
    )
    assert filtered_df.filter("id % 10 = 0").count() == 20_000
    assert filtered_df.count() < 20_200


def test_semi_join_applies_bloom_filter_before_shuffle(spark):
    df = spark.range(10**9).selectExpr("id", "-id AS x")
    keys_df = spark.range(5, 10**8)
    plan_lines = physical_plan(semi_join(df, keys_df)).splitlines()
    scan_index = next(i for i, line in enumerate(plan_lines) if "Range (0," in line)
    assert "BroadcastHashJoin" in next(
        line
        for line in plan_lines[scan_index::-1]
        if "Join" in line or "Exchange" in line
    )


def test_bloom_filtered_and_rejected_rows_are_complementary(spark):
    df = spark.range(5000).selectExpr("id", "nullif(id % 1000, 7) AS key")
    for keys_df in (df.filter("key < 300"), df.filter("key IS NULL"), df.limit(0)):
        filtered_df = bloom_prefilter(df, keys_df, ["key"])
        rejected_df = bloom_rejected_rows(df, keys_df, ["key"])
        assert_same_rows(filtered_df.union(rejected_df), df)
