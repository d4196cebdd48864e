"""Single-machine reference implementations shared by several test modules."""

from datetime import date, datetime, time, timedelta

import numpy as np

from quoteloom.queries.shared_sql import PRICE_BARS
from tests.support import run_sql


def compute_day_shapes(folder: str) -> dict[tuple[str, date], np.ndarray]:
    """Return the half-hourly log price path for each instrument and day with at least twelve bars."""
    bars = run_sql(
        folder, f"SELECT *, bar_time::DATE AS day FROM {PRICE_BARS} ORDER BY bar_time"
    ).to_pandas()
    shapes = {}
    for (code, day), day_bars in bars.groupby(["code", "day"]):
        if len(day_bars) >= 12:
            sample_times = [
                datetime.combine(day, time(9, 30)) + timedelta(minutes=30 * n)
                for n in range(13)
            ]
            asof_indices = np.maximum(
                day_bars.bar_time.searchsorted(sample_times, side="right") - 1, 0
            )
            shapes[code, day] = np.log(
                day_bars.value.to_numpy()[asof_indices] / day_bars.value.iloc[0]
            )
    return shapes
