"""Compare the iterative models against naive reference implementations."""

from math import log
from statistics import fmean, median, pstdev

import numpy as np

from assayline.plans.models.bands import compute_change_bands, clipped_band
from assayline.plans.models.segmentation import find_best_split, segment_panel
from assayline.plans.models.smoothing import smooth_panel
from tests.panels import make_panel_df, period, make_dirty_production
from tests.support import assert_rows_equal

FIGURES = make_dirty_production()


def segment_cost(points):
    log_values = [log(value) for _, value in points]
    mean = fmean(log_values)
    return sum((log_value - mean) ** 2 for log_value in log_values)


def split(points):
    gains = {
        i: segment_cost(points) - segment_cost(points[:i]) - segment_cost(points[i:])
        for i in range(6, len(points) - 5)
    }
    best_split = max(gains, key=gains.get, default=None)
    if best_split is None or gains[best_split] <= 0.25:
        return [points]
    return split(points[:best_split]) + split(points[best_split:])


def test_segments_match_exhaustive_search(spark):
    expected = []
    for country, history in FIGURES.items():
        if positive_points := [
            (month, value)
            for month, value in sorted(history.items())
            if value is not None and value > 0
        ]:
            median_value = median(value for _, value in positive_points)
            for segment in split(
                [
                    point
                    for point in positive_points
                    if median_value / 10 <= point[1] <= median_value * 10
                ]
            ):
                mean = fmean(value for _, value in segment)
                expected.append(
                    (
                        country,
                        period(segment[0][0]),
                        period(segment[-1][0]),
                        len(segment),
                        mean,
                    )
                )
    assert len(expected) > 1.5 * len(FIGURES)
    assert_rows_equal(segment_panel(make_panel_df(spark, FIGURES)), expected)


def test_best_split_breaks_ties_by_earliest_index():
    assert find_best_split(np.log([3.0] * 7 + [11.0] * 9 + [3.0] * 7), 6)[0] == 7


def test_bands_match_iterative_sigma_clipping(spark):
    expected = []
    for country, history in FIGURES.items():
        pairs = [
            (value, history.get(month - 1))
            for month, value in history.items()
            if value is not None
        ]
        changes = inliers = [
            100 * (value - base) / base
            for value, base in pairs
            if base is not None and base > 0
        ]
        for iteration in range(len(changes) if len(changes) >= 12 else 0):
            mean, half_width = fmean(inliers), 3 * pstdev(inliers)
            next_inliers = [
                change for change in inliers if abs(change - mean) <= half_width
            ]
            if next_inliers == inliers:
                expected.append(
                    (
                        country,
                        mean - half_width,
                        mean + half_width,
                        len(inliers),
                        len(changes) - len(inliers),
                        iteration,
                    )
                )
                break
            inliers = next_inliers
    assert max(row[-1] for row in expected) >= 3
    assert_rows_equal(compute_change_bands(make_panel_df(spark, FIGURES)), expected)


def test_change_on_band_boundary_is_not_clipped():
    [(_, _, inlier_count, outlier_count, _)] = clipped_band(
        np.array([0.1] * 18 + [0.7] * 2), deviations=3, min_changes=12
    )
    assert (inlier_count, outlier_count) == (20, 0)


def test_smoothing_matches_holt_recurrence(spark):
    expected = []
    for country, history in FIGURES.items():
        level = trend = None
        for month in range(min(history), max(history) + 1):
            value = history.get(month)
            is_valid = value is not None and 0 <= value <= 20_000_000
            if level is not None:
                level = forecast = level + trend
                if is_valid:
                    level = forecast + 0.3 * (value - forecast)
                    trend = trend + 0.03 * (value - forecast)
                expected.append((country, period(month), forecast, level, is_valid))
            elif is_valid:
                level, trend = value, 0
                expected.append((country, period(month), None, level, True))
    assert_rows_equal(smooth_panel(make_panel_df(spark, FIGURES)), expected)
