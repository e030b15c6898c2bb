"""Test exponential smoothing of synthetic price series against a plain Python reference loop."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

import pytest

from mazorca.reports.prices import smooth_weekly_prices
from tests.comparison import collect_sorted_rows
from tests.inputs import make_price_file, write_inputs


def test_smoothing_matches_reference_for_short_and_long_series(spark, tmp_path):
    rng, files, expected = Random(0), [], []
    for sender, n_weeks in enumerate([1, 2, 100, 101, 102, 201, 10_000], start=1):
        lines, smoothed = [], None
        for week in (date(1901, 1, 7) + timedelta(weeks=n) for n in range(n_weeks)):
            price = rng.randint(1, 500)
            previous = smoothed or price
            smoothed = (
                0.3 * min(max(price, previous / 2), 2 * previous) + 0.7 * previous
            )
            lines.append(f"{week:%G;x;%V};{price}")
            expected.append((sender, 1, week, price, pytest.approx(smoothed, rel=1e-9)))
        files.append(make_price_file(sender, sender, "2025-03-01", *lines))
    result = smooth_weekly_prices(spark, write_inputs(tmp_path, price_files=files))
    assert collect_sorted_rows(result) == expected
