"""Tests for correlation matrices that span multiple tiles."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from quoteloom.analytics import correlation
from quoteloom.queries import analytics_sql
from quoteloom.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    at,
    frame,
    run_sql,
    collect_tuples,
    write_rows,
)


def make_sector_ticks(codes, steps):
    """Generate ticks for six sectors that span midnight and have gaps. Three instruments share each price series."""
    rng = np.random.default_rng(0)
    num_series = codes // 3
    returns = rng.normal(size=(6, steps))[np.arange(num_series) % 6] + 0.8 * rng.normal(
        size=(num_series, steps)
    )
    prices = 100 * np.exp(returns.cumsum(axis=1) / 100)
    has_quote = rng.random((num_series, steps)) > 0.1
    quotes = [
        (
            f"C{code}",
            prices[code % num_series, step],
            at("2024-01-04 22:00") + timedelta(minutes=5 * step),
        )
        for code in range(codes)
        for step in range(steps)
        if has_quote[code % num_series, step]
    ]
    return [(tick_id, *quote) for tick_id, quote in enumerate(quotes)]


def test_tile_size_does_not_grow_with_instrument_count(spark):
    def count_pairs(tiles):
        yield pd.DataFrame({"pairs": [tile.correlation.size for tile in tiles]})

    def get_max_tile_size(codes):
        daily_returns = correlation._collect_daily_returns(
            frame(spark, make_sector_ticks(codes, steps=4))
        )
        return max(
            collect_tuples(
                correlation._reduce_tiles(
                    daily_returns, count_pairs, "pairs long", min_shared=2
                )
            )
        )

    assert get_max_tile_size(6000) == get_max_tile_size(2400)


@pytest.mark.parametrize(
    "codes, returns_each",
    [(1_000, 400), (100_000, 400), (1_000_000, 40), (20_000, 150_000)],
)
def test_layout_fits_in_task_memory(codes, returns_each):
    task_memory = correlation.DEFAULT_TASK_MEMORY
    num_blocks, side = correlation._layout(
        codes, codes * returns_each, task_memory, cores=12
    )
    if side:
        assert (
            2 * codes / num_blocks * returns_each * correlation.BYTES_PER_RETURN
            <= task_memory
        )
    assert (side or codes / num_blocks) ** 2 * correlation.BYTES_PER_PAIR <= task_memory


@pytest.mark.parametrize("side", [4, None])
def test_peers_and_groups_are_independent_of_tile_size(
    spark, monkeypatch, tmp_path, side
):
    monkeypatch.setattr(correlation, "_layout", lambda *_: (2, side))
    write_rows(tmp_path / "tick_log.parquet", make_sector_ticks(codes=90, steps=50))
    ticks = Dataset(spark, str(tmp_path)).ticks
    peers = correlation.find_top_correlated_peers(ticks)
    groups = correlation.find_correlated_groups(ticks)
    assert_same_rows(
        collect_tuples(peers),
        collect_tuples(run_sql(tmp_path, analytics_sql.CORRELATED_PEERS)),
    )
    assert_same_rows(
        collect_tuples(groups),
        collect_tuples(run_sql(tmp_path, analytics_sql.CORRELATION_GROUPS)),
    )
