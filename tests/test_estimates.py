"""Tests that estimates and simplified lines stay within their documented error bounds."""

from datetime import date

import numpy as np
import pytest
from tests.rows import feature

TOLERANCE = 0.02


def count_aircraft_exact(dataset, day_filter="true"):
    counts = dataset.sql(
        f"""
        SELECT restricted_zone, created_at::DATE AS day, count(*), count(DISTINCT icao24) FROM {{{{risk_pairs}}}}
        WHERE zone_status != 'APPROACHING' AND {day_filter} GROUP BY restricted_zone, ROLLUP (day)"""
    )
    return {
        (zone, day): (pair_count, aircraft_count)
        for zone, day, pair_count, aircraft_count in counts.fetchall()
    }


def assert_close_counts(estimates, exact):
    assert {(zone, day): pair_count for zone, day, pair_count, _ in estimates} == {
        key: pair_count for key, (pair_count, _) in exact.items()
    }
    for zone, day, _, aircraft_count in estimates:
        assert aircraft_count == pytest.approx(exact[zone, day][1], rel=0.05, abs=2)


def is_segment_within_tolerance(line, seconds, start, end):
    """Return whether all points between `start` and `end` are within TOLERANCE of that segment (points are complex)."""
    segment = line[end] - line[start]
    offsets = line[start + 1 : end] - line[start]
    if seconds is None:
        fractions = ((offsets / segment).real if segment else 0 * offsets.real).clip(
            0, 1
        )
    else:
        fractions = (seconds[start + 1 : end] - seconds[start]) / (
            seconds[end] - seconds[start]
        )
    return (np.abs(offsets - fractions * segment) <= TOLERANCE).all()


def min_points_brute_force(line, seconds):
    """Return the minimum point count by trying every segment. The midpoint prefilter is only an optimization."""
    min_points = np.ones(len(line), int)
    for end in range(1, len(line)):
        starts = np.argsort(min_points[:end], kind="stable")
        segments = line[end] - line[starts]
        mid_offsets = line[(starts + end) // 2] - line[starts]
        starts = starts[
            np.abs((mid_offsets * segments.conj()).imag)
            <= 1.01 * TOLERANCE * np.abs(segments)
        ]
        min_points[end] += next(
            min_points[start]
            for start in starts
            if is_segment_within_tolerance(line, seconds, start, end)
        )
    return min_points[-1]


def assert_valid_simplification(line, seconds, indices):
    assert indices[0] == 0 and indices[-1] == len(line) - 1
    assert all(
        is_segment_within_tolerance(line, seconds, start, end)
        for start, end in zip(indices, indices[1:])
    )


def test_simplified_tracks_stay_within_tolerance(world):
    check_simplified_tracks(world, world.run("track_simplify"))


def check_simplified_tracks(dataset, simplified_df, check_point_count=True):
    retained_fixes = set(simplified_df.collect())
    tracks = dataset.sql("""
        WITH marked AS (
            SELECT *, created_at - lag(created_at) OVER track > INTERVAL 2 MINUTE
                      OR abs(longitude - lag(longitude) OVER track) > 180 AS breaks
            FROM {{fixes}} WINDOW track AS (PARTITION BY icao24 ORDER BY created_at)
        )
        SELECT list((icao24, created_at, latitude, longitude) ORDER BY created_at)
        FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY icao24 ORDER BY created_at) AS track FROM marked)
        GROUP BY icao24, track""")
    matched_count = 0
    for (fixes,) in tracks.fetchall():
        line = np.array(
            [complex(longitude, latitude) for _, _, latitude, longitude in fixes]
        )
        seconds = np.array([(fix[1] - fixes[0][1]).total_seconds() for fix in fixes])
        retained_indices = [i for i, fix in enumerate(fixes) if fix in retained_fixes]
        assert_valid_simplification(line, seconds, retained_indices)
        assert not check_point_count or len(
            retained_indices
        ) <= 2 * min_points_brute_force(line, seconds)
        matched_count += len(retained_indices)
    assert len(retained_fixes) == matched_count
