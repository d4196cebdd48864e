"""DuckDB reference SQL for the `quoteloom.queries.analytics` queries that can be expressed exactly in SQL."""

from quoteloom.queries.shared_sql import (
    BUCKET,
    DISTINCT_QUOTES,
    PRICE_BARS,
    RETURNS,
    LATEST_USABLE_TICKS,
)

OHLC_CANDLES = f"""
SELECT code, {BUCKET} AS bar_time, first(value ORDER BY datetime) AS open_value, max(value) AS high_value,
    min(value) AS low_value, last(value ORDER BY datetime) AS close_value, count(*) AS quote_count
FROM {LATEST_USABLE_TICKS} GROUP BY 1, 2
"""

DAILY_CLOSES = f"""
SELECT *, lag(quote_day) OVER days AS previous_day, lag(close_value) OVER days AS previous_close,
    close_value / previous_close - 1 AS change_rate
FROM (
    SELECT code, datetime::DATE AS quote_day, max(datetime) AS close_time, arg_max(value, datetime) AS close_value
    FROM {LATEST_USABLE_TICKS} GROUP BY 1, 2
)
WINDOW days AS (PARTITION BY code ORDER BY quote_day)
"""

TOP_MOVERS = f"""
WITH moves AS (SELECT quote_day, code, close_value, close_value / previous_close AS ratio FROM ({DAILY_CLOSES}))
SELECT quote_day, direction, place::INT AS place, code, close_value, ratio
FROM (
    SELECT *, 'up' AS direction, row_number() OVER (PARTITION BY quote_day ORDER BY ratio DESC, code) AS place
    FROM moves WHERE ratio > 1
    UNION ALL
    SELECT *, 'down', row_number() OVER (PARTITION BY quote_day ORDER BY ratio, code) FROM moves WHERE ratio < 1
)
WHERE place <= 10
"""

GAP_FILLED_BARS = f"""
WITH bars AS {PRICE_BARS},
grid AS (
    SELECT code, unnest(generate_series(min(bar_time), max(bar_time), INTERVAL 5 MINUTE)) AS step
    FROM bars GROUP BY code, bar_time::DATE
)
SELECT grid.code, step AS bar_time, value, bars.bar_time AS source_time, step <> source_time AS is_filled
FROM grid ASOF JOIN bars ON grid.code = bars.code AND step >= bars.bar_time
"""

PRICE_AS_OF_FETCH = f"""
SELECT fetch_id, f.code, local_time, id AS tick_id, datetime AS tick_time, value
FROM {DISTINCT_QUOTES} f ASOF LEFT JOIN {LATEST_USABLE_TICKS} t ON f.code = t.code AND local_time >= datetime
"""

TIME_WEIGHTED_PRICES = f"""
SELECT code, quote_day, count(*) AS quote_count, coalesce(sum(micros), 0) / 1e6 AS covered_seconds,
    CASE WHEN quote_count = 1 THEN any_value(value) ELSE weighted_avg(value, micros) END AS average_price
FROM (
    SELECT *, datetime::DATE AS quote_day,
        lead(epoch_us(datetime)) OVER (PARTITION BY code, quote_day ORDER BY datetime) - epoch_us(datetime) AS micros
    FROM {LATEST_USABLE_TICKS}
)
GROUP BY 1, 2
"""

MOVING_AVERAGE_BANDS = f"""
SELECT code, bar_time, value,
    CASE WHEN count(*) OVER frame = 20 THEN avg(value) OVER frame END AS average,
    average + 2 * stddev_pop(value) OVER frame AS upper_band,
    average - 2 * stddev_pop(value) OVER frame AS lower_band
FROM {PRICE_BARS}
WINDOW frame AS (PARTITION BY code ORDER BY bar_time ROWS 19 PRECEDING)
"""

SMOOTHED_INDICATORS = f"""
WITH RECURSIVE bars AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY bar_time) AS n FROM {PRICE_BARS}
),
smoothed AS (
    SELECT *, value AS fast, value AS slow, 0::DOUBLE AS line, NULL::DOUBLE AS gain, NULL::DOUBLE AS loss
    FROM bars WHERE n = 1
    UNION ALL
    SELECT b.*, (2 * b.value + 11 * fast) / 13 AS next_fast, (2 * b.value + 25 * slow) / 27 AS next_slow,
        (next_fast - next_slow + 4 * line) / 5,
        coalesce((greatest(b.value - s.value, 0) + 13 * gain) / 14, greatest(b.value - s.value, 0)),
        coalesce((greatest(s.value - b.value, 0) + 13 * loss) / 14, greatest(s.value - b.value, 0))
    FROM smoothed s JOIN bars b ON b.code = s.code AND b.n = s.n + 1
)
SELECT code, bar_time, fast AS ema_fast, slow AS ema_slow, line AS signal_line,
    100 * gain / nullif(gain + loss, 0) AS rsi
FROM smoothed
"""

BREAKOUT_BACKTEST = f"""
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY bar_time) AS number FROM {PRICE_BARS}),
signals AS MATERIALIZED (
    SELECT bar.code, lookback, fill.bar_time, fill.value, bool_and(bar.value > past.value) AS is_buy
    FROM numbered bar, (VALUES (12), (24), (48)) settings(lookback), range(1, lookback + 1) steps(step)
    JOIN numbered past ON past.code = bar.code AND past.number = bar.number - step
    JOIN numbered fill ON fill.code = bar.code AND fill.number = bar.number + 1
    GROUP BY 1, 2, 3, 4 HAVING count(*) = lookback AND (is_buy OR bool_and(bar.value < past.value))
)
SELECT buy.code, buy.lookback, min(buy.bar_time) AS entry_time, arg_min(buy.value, buy.bar_time) AS entry_value,
    sell.bar_time AS exit_time, sell.value AS exit_value, exit_value / entry_value AS ratio
FROM (FROM signals WHERE is_buy) buy ASOF LEFT JOIN (FROM signals WHERE NOT is_buy) sell
    ON sell.code = buy.code AND sell.lookback = buy.lookback AND buy.bar_time < sell.bar_time
GROUP BY buy.code, buy.lookback, sell.bar_time, sell.value
"""

REALIZED_VOLATILITY = f"""
SELECT code, quote_day, count(*) AS return_count, sqrt(sum(log_return ** 2)) AS volatility,
    max(abs(log_return)) AS largest_move
FROM {RETURNS} GROUP BY 1, 2
"""

MAX_DRAWDOWN = f"""
WITH bars AS {PRICE_BARS},
troughs AS (
    SELECT * FROM (SELECT *, max(value) OVER (PARTITION BY code ORDER BY bar_time) AS peak_value FROM bars)
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY value / peak_value, bar_time) = 1
)
SELECT code, (SELECT min(bar_time) FROM bars WHERE code = t.code AND value = peak_value) AS peak_time, peak_value,
    bar_time AS trough_time, value AS trough_value, 1 - value / peak_value AS drawdown
FROM troughs t
"""

MARKET_INDEX = f"""
SELECT bar_time, count(*) FILTER (log_return > 0) AS advancing, count(*) FILTER (log_return < 0) AS declining,
    count(*) FILTER (log_return = 0) AS unchanged,
    100 * exp(sum(median(log_return)) OVER (ORDER BY bar_time)) AS index_level
FROM {RETURNS} GROUP BY bar_time
"""

MARKET_BETA = f"""
SELECT code, count(*) AS return_count,
    CASE WHEN count(DISTINCT market) > 1 THEN covar_pop(log_return, market) / var_pop(market) END AS beta,
    CASE WHEN count(DISTINCT market) > 1 AND count(DISTINCT log_return) > 1
        THEN corr(log_return, market) ** 2 END AS r_squared
FROM (SELECT *, median(log_return) OVER (PARTITION BY bar_time) AS market FROM {RETURNS})
GROUP BY code HAVING return_count >= 30
"""

PAIR_CORRELATIONS = f"""
WITH returns AS {RETURNS}
SELECT a.code, b.code AS peer_code, corr(a.log_return, b.log_return) AS correlation, count(*) AS shared_returns
FROM returns a JOIN returns b ON a.bar_time = b.bar_time AND a.code <> b.code
GROUP BY 1, 2
HAVING shared_returns >= 30 AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
"""

CORRELATED_PEERS = f"""
SELECT code, row_number() OVER (PARTITION BY code ORDER BY round(correlation, 9) DESC, peer_code)::INT AS place,
    peer_code, correlation, shared_returns
FROM ({PAIR_CORRELATIONS}) QUALIFY place <= 5
"""

CORRELATION_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT code, peer_code FROM ({PAIR_CORRELATIONS}) WHERE correlation >= 0.6),
reachable AS (
    SELECT DISTINCT code, code AS member FROM {RETURNS}
    UNION
    SELECT r.code, peer_code FROM reachable r JOIN links ON links.code = r.member
)
SELECT code, min(member) AS group_code, count(*) AS group_size FROM reachable GROUP BY code
"""
