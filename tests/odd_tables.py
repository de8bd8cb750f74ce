"""Edge-case test data for a small synthetic fleet. Some files are intentionally malformed."""

from datetime import datetime
from math import inf, nan

import numpy as np

from meterloom.columns import MEASURES
from meterloom.operators.features import DETECTOR_FEATURES, FORECAST_FEATURES
from tests.builders import (
    CSV_HEADER,
    at_hour,
    make_daily_cycle,
    make_forecast_row,
    make_reading,
    make_upload,
)

FIRST_HOUR = datetime(2025, 3, 8)
EQUIPMENT_LABELS = [
    "Kiln",
    "kiln",
    "Kiln ",
    'Pump 6", north',
    "Séchoir",
    "Séchoir",
    "",
    "a\nb",
    "😀",
    "ｚ",
]
INVALID_TIMES = [
    None,
    0,
    -20250310120000,
    202503101200,
    20250230120000,
    20250310240000,
    20250310120060,
]


def make_all_tables() -> dict[str, list[dict]]:
    return {
        "readings": make_readings(),
        "export_files": export_files(),
        "training_runs": training_runs(),
        "issued_forecasts": issued_forecasts(),
        "forecaster_nodes": forecaster_nodes(),
        "forest_nodes": forest_nodes(),
    }


def make_readings() -> list[dict]:
    """Build readings for five plants.

    Plant 1 extends into May, plant 2 has constant power, plant 3 has less than a week of data,
    plant 4 has no finite power values and plant 5 has no valid rows.
    """
    rng = np.random.default_rng(7)

    def make_noisy_reading(hour: float, power: float | None, **overrides) -> dict:
        sensors = {name: round(rng.normal(100, 5), 1) for name in MEASURES}
        del sensors["active_power"]
        sensors["current_r"] = (power or 0) / 100 + rng.normal()
        sensors[rng.choice(list(sensors))] *= rng.choice(
            [1, nan, inf], p=[0.9, 0.05, 0.05]
        )
        delay = rng.choice([0, 400], p=[0.97, 0.03])
        arrival = {"received_at": at_hour(hour // 240 * 240 + 240 + delay, FIRST_HOUR)}
        return make_reading(
            at_hour(hour, FIRST_HOUR), power, **sensors | arrival | overrides
        )

    rows = []
    for i, label in enumerate(EQUIPMENT_LABELS[:2]):
        loads = make_daily_cycle(1350, 1000 * (i + 1), seed=i).round(1)
        loads[rng.choice(1350, 12)] *= 3
        loads[400:402] *= (4, 9)
        loads[rng.choice(1350, 6)] = nan
        hours = [h for h in range(1350) if not (700 <= h < 1000 or h % 97 == i)]
        rows += [make_noisy_reading(h + 0.25, loads[h], equipment=label) for h in hours]
    rows += [
        make_noisy_reading(h / 2, 12.5, plant_id=2, voltage_t=0.0) for h in range(420)
    ]
    for label in EQUIPMENT_LABELS:
        loads = [10.0] * 12 + [50.0, 10.0, None, -3.0, 0.0]
        rows += [
            make_noisy_reading(h, load, plant_id=3, equipment=label)
            for h, load in enumerate(loads)
        ]
    rows += [
        make_noisy_reading(h, power, plant_id=4)
        for h, power in enumerate([None, nan, inf, -inf])
    ]
    rows += [make_reading(time, 5.0, plant_id=5, operation=0) for time in INVALID_TIMES]
    rows += [
        make_noisy_reading(3, 7.0, plant_id=5, equipment=None, operation=code)
        for code in (0, 9, None)
    ]
    rows += [
        make_noisy_reading(30.25, power, equipment="Kiln", operation=0)
        for power in (1.5, inf, None)
    ]
    return rows + rows[::50]


def export_files() -> list[dict]:
    contents = [
        f"{CSV_HEADER}\nkiln,20250309023000,1.5\nkiln,20250309023000,1.5\n\nkiln,20250309030000,-2e1",
        '﻿activePower,"localtime",operation,module(equipment),note\r\n'
        '+.5,20250309023005,1,"Fan 24"", west","a,b"\r\n"7",20250309023010,2147483648,kiln ,\r\n',
        f"{CSV_HEADER},activePower\nkiln,20250310000000,1,2\nkiln,20250310000005, 3,4\n",
        f'{CSV_HEADER}\n"kiln,20250310000000,1\nki"ln,20250310000000,1\n"kiln"x,20250310000000,1\n'
        f'kiln,20250310000000\nkiln,20250310000000,1,2\n,20250310000000,1\n"",20250310000000,1\n'
        f"{CSV_HEADER}\nkiln,20250230000000,1\nkiln,2025031000000,1\n \n",
        "\n".join(
            [
                CSV_HEADER,
                *(f"oven,20250311000000,{x}" for x in ("NaN", "1e999", "1d", "")),
            ]
        ),
        "Module(Equipment),localtime,activePower\nkiln,20250310000000,1\n",
        '"module(equipment),localtime,activePower\nkiln,20250310000000,1\n',
        f"\n{CSV_HEADER}\nkiln,20250310000000,1\n",
        f"{CSV_HEADER}\nki\rln,20250312000000,4\nkiln,20250312000000,5\r",
        CSV_HEADER,
        "",
    ]
    files = [
        make_upload(i, content, plant_id=1 + i % 2)
        for i, content in enumerate(contents, 1)
    ]
    return files + [
        make_upload(
            20, CSV_HEADER, plant_id=2, file_name="1.csv", uploaded_at=at_hour(500)
        ),
        make_upload(
            21, contents[0], plant_id=1, file_name="2.csv", uploaded_at=at_hour(-500)
        ),
        make_upload(
            22, contents[0], plant_id=2, file_name="3.csv", uploaded_at=at_hour(3)
        ),
    ]


def training_runs() -> list[dict]:
    def make_run(
        run_id, parent_run_id, params, val_maes, status="FINISHED", plant_id=1
    ):
        return {
            "run_id": run_id,
            "parent_run_id": parent_run_id,
            "plant_id": plant_id,
            "status": status,
            "started_at": at_hour(100 * run_id),
            "params": params
            and [pair and dict(zip(("name", "value"), pair)) for pair in params],
            "metrics": val_maes
            and [{"name": "val_mae", "value": mae} for mae in val_maes],
        }

    malformed_params = [
        ("n_estimators", "+5"),
        ("num_leaves", "9999999999"),
        ("subsample", " 0.5"),
    ]
    duplicate_params = [
        ("n_estimators", "9"),
        ("n_estimators", "20"),
        ("learning_rate", "2e-1"),
    ]
    return [
        make_run(1, None, None, None),
        make_run(2, 1, [*malformed_params, None, (None, "x")], [1.0, 5.0]),
        make_run(3, 1, [], [5.0]),
        make_run(4, 1, duplicate_params, [0.1], status="KILLED"),
        make_run(5, 1, [("subsample", "0.7"), ("subsample", None)], [2.0, None]),
        make_run(
            7,
            6,
            [*duplicate_params, ("num_leaves", "0"), ("colsample_bytree", "7")],
            [3.0],
        ),
        make_run(9, 8, duplicate_params, [nan], plant_id=2),
        make_run(11, 10, duplicate_params, [-inf, 4.0], plant_id=3),
    ]


def issued_forecasts() -> list[dict]:
    rows = [
        make_forecast_row(
            run_id,
            at_hour(24 * run_id + h, FIRST_HOUR),
            3000.25 + run_id * h,
            issued_at=issued_at,
        )
        for run_id in (1, 2, 3)
        for issued_at in [at_hour(24 * run_id + 5, FIRST_HOUR)]
        for h in range(-2, 700 // run_id)
    ]
    malformed_timestamps = [
        "2025-03-10 1",
        "2025-3-10 01:00:00",
        "2025-02-30 00:00:00",
        "2025-03-10 00:00:00 ",
    ]
    rows += [make_forecast_row(4, timestamp, 1.0) for timestamp in malformed_timestamps]
    rows += [
        make_forecast_row(5, at_hour(80 + h, FIRST_HOUR), x)
        for h, x in enumerate([None, nan, inf])
    ]
    rows += [
        make_forecast_row(6, at_hour(h / 2, FIRST_HOUR), 0.0, plant_id=4)
        for h in range(4)
    ]
    rows += [make_forecast_row(7, FIRST_HOUR, 1234.5, plant_id=9)]
    return rows + rows[::7]


def forecaster_nodes() -> list[dict]:
    rng = np.random.default_rng(11)
    nodes = _make_random_trees(rng, FORECAST_FEATURES)
    for node in nodes:
        is_leaf = node["feature"] == "leaf"
        node["missing_left"] = bool(rng.integers(2))
        node["gain"] = 0.0 if is_leaf else float(rng.integers(3))
        node["leaf_value"] = round(rng.normal(600, 200), 3) if is_leaf else 0.0
    return nodes


def forest_nodes() -> list[dict]:
    rng = np.random.default_rng(13)
    nodes = _make_random_trees(rng, DETECTOR_FEATURES)
    for node in nodes:
        node["n_rows"] = int(rng.integers(1, 9)) if node["node_no"] else 64
    return nodes


def _make_random_trees(
    rng: np.random.Generator, features: tuple[str, ...]
) -> list[dict]:
    """Build trees of depth 0 (a single leaf) to 5, with non-contiguous IDs and unsorted nodes."""

    def build_subtree(tree_keys: dict, node_no: int, depth: int) -> list[dict]:
        node = tree_keys | {"node_no": node_no}
        if not depth:
            return [
                node
                | {
                    "feature": "leaf",
                    "threshold": 0.0,
                    "left_node": -1,
                    "right_node": -1,
                }
            ]
        feature = str(rng.choice(features))
        left = 3 * node_no + 3
        right = 3 * node_no + 1
        scale = {"hour": 23, "hour_sin": 1, "hour_cos": 1}.get(feature, 4500)
        split = {"feature": feature, "threshold": rng.random() * scale}
        descendants = build_subtree(tree_keys, left, depth - 1) + build_subtree(
            tree_keys, right, rng.integers(depth)
        )
        return [*descendants, node | split | {"left_node": left, "right_node": right}]

    return [
        node
        for run_id, plant_id in [(1, 1), (2, 1), (3, 2), (4, 9)]
        for n in range(24)
        for node in build_subtree(
            {"run_id": run_id, "plant_id": plant_id, "tree_no": 2 * n}, 0, n % 6
        )
    ]
