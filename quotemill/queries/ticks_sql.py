"""DuckDB reference SQL for the tick queries."""

from quotemill.queries.inputs_sql import PRICES, TICKS

DAILY_LAST_TICK = """
SELECT asset_symbol, epoch_ms(timestamp_ms)::DATE AS date, max(tick_seq) AS tick_seq,
    arg_max(price, tick_seq) AS price, count(DISTINCT tick_seq) AS ticks
FROM price_ticks WHERE asset_symbol IS NOT NULL AND timestamp_ms IS NOT NULL AND isfinite(price)
GROUP BY ALL"""

RECONCILE_TICKS_WITH_DAILY = f"""
WITH {PRICES}, {TICKS}, closes AS (
    SELECT asset_symbol, date, last(price ORDER BY timestamp_ms, tick_seq) AS tick_close
    FROM ticks GROUP BY ALL
)
SELECT closes.*, price AS daily_price, tick_close / price - 1 AS difference,
    CASE WHEN price IS NULL THEN 'no_daily'
        WHEN abs(difference) > 0.005 THEN 'mismatch' ELSE 'match' END AS status
FROM closes LEFT JOIN prices USING (asset_symbol, date)"""

TICKS_IN_BENCHMARK_UNITS = f"""
WITH {TICKS}, btc AS (
    SELECT * FROM ticks WHERE asset_symbol = 'BTC'
    QUALIFY row_number() OVER (PARTITION BY timestamp_ms ORDER BY tick_seq DESC) = 1
)
SELECT own.tick_seq, own.asset_symbol,
    CASE WHEN own.timestamp_ms - btc.timestamp_ms <= 3600000 THEN btc.tick_seq END AS btc_tick_seq,
    CASE WHEN btc_tick_seq IS NOT NULL THEN btc.price END AS btc_price,
    own.price / btc_price AS price_in_btc
FROM ticks own ASOF LEFT JOIN btc ON own.timestamp_ms >= btc.timestamp_ms
WHERE own.asset_symbol <> 'BTC'"""

REALISED_VOLATILITY = f"""
WITH {TICKS}, closes AS (
    SELECT asset_symbol, date, floor(timestamp_ms / 300000) AS slot,
        last(price ORDER BY timestamp_ms, tick_seq) AS close
    FROM ticks GROUP BY ALL
), moves AS (
    SELECT *, ln(close / lag(close) OVER (PARTITION BY asset_symbol, date ORDER BY slot)) AS move
    FROM closes
)
SELECT asset_symbol, date, count(*) AS slots, sqrt(sum(move * move)) AS realised_vol
FROM moves GROUP BY ALL"""
