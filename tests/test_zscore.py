import pytest

from meterloom.columns import PLANT_KEYS
from meterloom.operators.zscore import (
    group_alert_episodes,
    attribute_alerts,
    with_zscores,
    zscore_alerts,
)
from tests.builders import at_hour, collect_column, make_df, series, collect_tuples

ALERT_SCHEMA = "plant_id bigint, dt timestamp_ntz, z_score double, direction string"


def test_surges_and_drops_are_flagged_starting_at_ninth_row(spark):
    loads_df = series(
        spark, [10] * 30 + [34], [34] * 30 + [10], [10] * 7 + [34], [10] * 8 + [34]
    )
    alerts_df = zscore_alerts(with_zscores(loads_df, PLANT_KEYS), PLANT_KEYS)
    assert collect_tuples(alerts_df, "plant_id", "direction", "z_score") == [
        (1, "surge", pytest.approx(23 / 24**0.5)),
        (2, "drop", pytest.approx(-23 / 24**0.5)),
        (4, "surge", pytest.approx(8 / 3)),
    ]


def test_constant_and_null_loads_have_null_zscore(spark):
    scored_df = with_zscores(series(spark, [0.1] * 30 + [None]), PLANT_KEYS)
    assert set(collect_tuples(scored_df, "z_score", "zscore_anomaly")) == {
        (None, False)
    }
    assert collect_column(scored_df, "rolling_std") == [None] + [0] * 30


def test_zscore_equal_to_threshold_is_not_flagged(spark):
    scored_df = with_zscores(
        series(spark, [1, 2, 3]), PLANT_KEYS, window_rows=3, threshold=1.0
    )
    assert collect_tuples(scored_df, "z_score", "zscore_anomaly")[-1] == (1.0, False)


def test_episode_ends_at_gap_or_direction_change(spark):
    scores = {0: 3.0, 1: 4.0, 2: -3.5, 3: -2.6, 4: 2.7, 6: 2.8}
    rows = [
        (1, at_hour(hour), z, "surge" if z > 0 else "drop")
        for hour, z in scores.items()
    ]
    episodes_df = group_alert_episodes(make_df(spark, ALERT_SCHEMA, rows), PLANT_KEYS)
    assert collect_tuples(episodes_df, "start_dt", "n_hours", "peak_z") == [
        (at_hour(0), 2, 4.0),
        (at_hour(2), 2, -3.5),
        (at_hour(4), 1, 2.7),
        (at_hour(6), 1, 2.8),
    ]


def test_attribution_ranks_by_alert_direction_and_breaks_near_ties_by_label(spark):
    alerts = [
        (1, at_hour(0), 3.0, "surge"),
        (1, at_hour(1), -3.0, "drop"),
        (1, at_hour(2), -3.0, "drop"),
    ]
    machines_df = make_df(
        spark,
        "plant_id bigint, equipment string, dt timestamp_ntz, hourly_pow double, "
        "rolling_mean double, zscore_anomaly boolean",
        [
            (1, "a", at_hour(0), 5.0, 0.0, True),
            (1, "b", at_hour(0), 5.00000001, 0.0, False),
            (1, "a", at_hour(1), 5.0, 0.0, False),
            (1, "b", at_hour(1), 1.0, 0.0, False),
            (1, "a", at_hour(2), None, 0.0, False),
        ],
    )
    attributed_df = attribute_alerts(make_df(spark, ALERT_SCHEMA, alerts), machines_df)
    assert collect_tuples(
        attributed_df, "dt", "equipment", "n_candidates", "n_flagged"
    ) == [
        (at_hour(0), "a", 2, 1),
        (at_hour(1), "b", 2, 0),
        (at_hour(2), None, 0, 0),
    ]
