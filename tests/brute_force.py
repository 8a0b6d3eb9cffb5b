"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import math
from itertools import groupby


def distance_to_segment(point, start, end):
    dx, dy = end[0] - start[0], end[1] - start[1]
    fraction = ((point[0] - start[0]) * dx + (point[1] - start[1]) * dy) / (
        dx * dx + dy * dy or 1
    )
    fraction = min(1, max(0, fraction))
    return math.dist(point, (start[0] + fraction * dx, start[1] + fraction * dy))


def min_simplification_size(path, tolerance):
    """Return the point count of the smallest valid simplification, considering every segment."""
    min_points = [1]
    for end in range(1, len(path)):
        for start in sorted(range(end), key=min_points.__getitem__):
            if all(
                distance_to_segment(p, path[start], path[end]) <= tolerance
                for p in path[start:end]
            ):
                min_points.append(min_points[start] + 1)
                break
    return min_points[-1]


def elo_history(finishers):
    """Compute Elo ratings by pairwise comparison: ``(session_ref, driver_id) -> (before, after)``."""

    def race_key(row):
        return row["series_id"], row["year"], row["round_number"], row["session_ref"]

    ratings, history = {}, {}
    for (series, *_, session), race in groupby(
        sorted(finishers, key=race_key), race_key
    ):
        places = {row["driver_id"]: row["place"] for row in race}
        prev_ratings = {
            driver: ratings.get((series, driver), 1500) for driver in places
        }
        for driver, place in places.items():
            delta = 0
            for opponent in places.keys() - {driver}:
                score = (
                    1
                    if place < places[opponent]
                    else 0.5 if place == places[opponent] else 0
                )
                expected = 1 / (
                    1 + 10 ** ((prev_ratings[opponent] - prev_ratings[driver]) / 400)
                )
                delta += 32 / (len(places) - 1) * (score - expected)
            ratings[series, driver] = prev_ratings[driver] + delta
            history[session, driver] = (
                prev_ratings[driver],
                prev_ratings[driver] + delta,
            )
    return history
