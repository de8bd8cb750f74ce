"""Naive reference implementations of the tree computations, one row and one node at a time."""

from collections.abc import Iterator
from datetime import datetime, timedelta
from math import cos, log, pi, sin
from statistics import fmean, stdev


def traverse_trees(nodes: list[dict], row: dict) -> Iterator[tuple[dict, int]]:
    """Yield the leaf that the row reaches in each tree, along with its depth."""
    nodes_by_key = {(node["tree_no"], node["node_no"]): node for node in nodes}
    for node in (node for node in nodes if node["node_no"] == 0):
        depth = 0
        while node["left_node"] != -1:
            value = row[node["feature"]]
            goes_left = (
                node["missing_left"] if value is None else value <= node["threshold"]
            )
            node = nodes_by_key[
                node["tree_no"], node["left_node" if goes_left else "right_node"]
            ]
            depth += 1
        yield node, depth


def predict(nodes: list[dict], row: dict) -> float:
    return sum(leaf["leaf_value"] for leaf, _ in traverse_trees(nodes, row))


def isolation_score(nodes: list[dict], row: dict) -> float:
    def avg_path(n: int) -> float:
        return (
            n - 1 if n <= 2 else 2 * (log(n - 1) + 0.5772156649015329) - 2 * (n - 1) / n
        )

    length = fmean(
        depth + avg_path(leaf["n_rows"]) for leaf, depth in traverse_trees(nodes, row)
    )
    return 2 ** (-length / avg_path(max(node["n_rows"] for node in nodes)))


def forecast(
    nodes: list[dict], history: dict[datetime, float], start: datetime, n_hours: int
) -> list[float]:
    load_by_time = dict(sorted(history.items()))
    for dt in (start + timedelta(hours=step) for step in range(n_hours)):
        loads = list(load_by_time.values())
        row = {
            f"lag_{h}": load_by_time.get(dt - timedelta(hours=h)) for h in (1, 24, 168)
        } | {
            "hour": dt.hour,
            "hour_sin": sin(2 * pi * dt.hour / 24),
            "hour_cos": cos(2 * pi * dt.hour / 24),
            "rolling_mean_24": fmean(loads[-24:]),
            "rolling_std_24": stdev(loads[-24:]) if len(loads) > 1 else None,
            "rolling_mean_168": fmean(loads[-168:]),
        }
        load_by_time[dt] = predict(nodes, row)
    return list(load_by_time.values())[-n_hours:]
