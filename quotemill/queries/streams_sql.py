"""DuckDB reference SQL that computes each streaming job's final output as a batch query."""

from quotemill.queries.ingestion_sql import PRICE_POINTS
from quotemill.queries.inputs_sql import METRICS, TICKS
from quotemill.queries.quality_sql import QUALITY_COUNTS

CANDLES = f"""{TICKS}, candles AS (
    SELECT asset_symbol, date_trunc('hour', epoch_ms(timestamp_ms)) AS hour_start,
        first(price ORDER BY timestamp_ms, tick_seq) AS open, max(price) AS high, min(price) AS low,
        last(price ORDER BY timestamp_ms, tick_seq) AS close, count(*) AS ticks
    FROM ticks GROUP BY ALL
)"""

STREAM_PAYLOADS_TO_PRICES = f"""
WITH {PRICE_POINTS}
SELECT feed, provider_symbol, date, arg_max(price, payload_seq) AS price,
    max(payload_seq) AS payload_seq
FROM last_of_day WHERE price > 0 GROUP BY ALL"""

STREAM_LATEST_METRICS = f"""
WITH {METRICS}
SELECT asset_symbol, date, price, daily_return, r7d, r30d, vol_30d
FROM metrics QUALIFY row_number() OVER (PARTITION BY asset_symbol ORDER BY date DESC) = 1"""

STREAM_QUALITY_COUNTERS = f"""
SELECT run_id, count(*) AS total_rows, {QUALITY_COUNTS}
FROM (SELECT *, count(*) OVER (PARTITION BY run_id, date, asset_symbol) AS copies FROM raw_prices)
GROUP BY run_id"""

STREAM_DAILY_CLOSE = f"""
WITH {TICKS}, marked AS (SELECT *, received_at > date + INTERVAL 25 HOUR AS late FROM ticks)
SELECT asset_symbol, date, last(price ORDER BY timestamp_ms, tick_seq) FILTER (NOT late) AS close,
    count(*) FILTER (NOT late) AS on_time_ticks, count(*) FILTER (late) AS late_ticks,
    last(late ORDER BY timestamp_ms, tick_seq) AS needs_backfill
FROM marked GROUP BY ALL"""

STREAM_HOURLY_CANDLES = f"WITH {CANDLES} SELECT * FROM candles"

STREAM_HOURLY_VS_BENCHMARK = f"""
WITH {CANDLES}, hours AS (
    SELECT asset_symbol, hour_start, close / open - 1 AS hour_return FROM candles WHERE ticks >= 2
)
SELECT own.*, btc.hour_return AS btc_return, own.hour_return - btc.hour_return AS rel_return
FROM hours own LEFT JOIN hours btc ON btc.asset_symbol = 'BTC' AND btc.hour_start = own.hour_start
WHERE own.asset_symbol <> 'BTC'"""

STREAM_PRICE_JUMP_ALERTS = f"""
WITH {TICKS}, accepted AS (
    SELECT * FROM ticks
    QUALIFY timestamp_ms = max(timestamp_ms) OVER (PARTITION BY asset_symbol ORDER BY tick_seq)
)
SELECT tick_seq, asset_symbol, timestamp_ms,
    lag(price) OVER (PARTITION BY asset_symbol ORDER BY tick_seq) AS previous_price,
    price, price / previous_price - 1 AS change
FROM accepted QUALIFY price > 1.05 * previous_price OR price < 0.95 * previous_price"""

STREAM_FEED_SESSIONS = f"""
WITH {TICKS}, gaps AS (
    SELECT *, timestamp_ms - lag(timestamp_ms) OVER timeline > 3600000 AS after_gap FROM ticks
    WINDOW timeline AS (PARTITION BY asset_symbol ORDER BY timestamp_ms)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER timeline AS session FROM gaps
    WINDOW timeline AS (PARTITION BY asset_symbol ORDER BY timestamp_ms)
)
SELECT asset_symbol, min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms, count(*) AS ticks
FROM numbered GROUP BY asset_symbol, session"""
