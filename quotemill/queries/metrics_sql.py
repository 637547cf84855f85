"""DuckDB reference SQL for the metrics queries."""

from quotemill.queries.inputs_sql import (
    CONFIGURED,
    HORIZONS,
    MEASURES,
    METRICS,
    PRICES,
    RETURNS,
    clean_prices,
    metrics,
)

HORIZON_RETURNS = "r7d, r30d, r90d, r180d, r365d"
RELATIVE_RETURNS = "rel_r7d, rel_r30d, rel_r90d, rel_r180d, rel_r365d"
VOLATILITIES = "vol_30d, vol_90d, vol_365d"
CORRELATIONS = "btc_return, corr_btc_30d, corr_btc_90d, corr_btc_365d"


def _build_metrics_query(*columns: str) -> str:
    return f"WITH {METRICS} SELECT date, asset_symbol, price, {', '.join(columns)} FROM metrics"


BUILD_METRICS = _build_metrics_query(
    "daily_return", HORIZON_RETURNS, VOLATILITIES, CORRELATIONS, RELATIVE_RETURNS
)
DAILY_RETURNS = _build_metrics_query("daily_return")
ROLLING_RETURNS = _build_metrics_query(HORIZON_RETURNS)
ROLLING_VOLATILITY = _build_metrics_query("daily_return", VOLATILITIES)
ALIGN_BENCHMARK = _build_metrics_query("daily_return", "btc_return")
ROLLING_CORRELATION = _build_metrics_query("daily_return", CORRELATIONS)
RELATIVE_PERFORMANCE = _build_metrics_query(HORIZON_RETURNS, RELATIVE_RETURNS)

METRICS_VS_OTHER_BENCHMARK = f"""
WITH {PRICES}
SELECT asset_symbol, date, daily_return, eur_return, r21d, rel_r21d, vol_63d, corr_eur_63d
FROM ({metrics(benchmark="EUR", horizons=(21,), frames={63: 10})})"""

REFRESH_METRICS_INCREMENTALLY = f"""
WITH {METRICS}, early AS (
    SELECT * FROM raw_prices JOIN load_runs USING (run_id) WHERE started_at < '2025-01-01'
), earlier AS ({clean_prices("early")})
SELECT asset_symbol, date, metrics.price,
    CASE WHEN earlier.price IS NULL THEN 'added'
        WHEN earlier.price <> metrics.price THEN 'repriced' ELSE 'kept' END AS change, {MEASURES}
FROM metrics LEFT JOIN earlier USING (asset_symbol, date)"""

_FILLED_RETURNS = ", ".join(
    f"filled_price / nullif(lag(filled_price, {n}) OVER history, 0) - 1 AS {name}"
    for n, name in [(1, "daily_return"), *[(n, f"r{n}d") for n in HORIZONS]]
)

STORED_PRICE_RETURNS = f"""
WITH filled AS (
    SELECT facts.asset_key, facts.date_key, known.price AS filled_price
    FROM stored_prices facts
    ASOF LEFT JOIN (SELECT * FROM stored_prices WHERE isfinite(price)) known
        ON facts.asset_key = known.asset_key AND facts.date_key >= known.date_key
)
SELECT *, {_FILLED_RETURNS} FROM filled
WINDOW history AS (PARTITION BY asset_key ORDER BY date_key)"""

_PIVOTED_RETURNS = ", ".join(
    f"max({expr}) FILTER (days = {n}) AS {prefix}{n}d"
    for expr, prefix in [("own", "r"), ("own - theirs", "rel_r")]
    for n in HORIZONS
)

CALENDAR_RELATIVE_RETURNS = f"""
WITH {PRICES}, btc AS (SELECT * FROM prices WHERE asset_symbol = 'BTC'), spans AS (
    SELECT *, date - days AS since FROM (SELECT *, unnest({list(HORIZONS)}) AS days FROM prices)
), compared AS (
    SELECT spans.asset_symbol, spans.date, days,
        spans.price / past.price - 1 AS own, btc_now.price / btc_past.price - 1 AS theirs
    FROM spans
    ASOF LEFT JOIN prices past ON spans.asset_symbol = past.asset_symbol AND since >= past.date
    ASOF LEFT JOIN btc btc_now ON spans.date >= btc_now.date
    ASOF LEFT JOIN btc btc_past ON since >= btc_past.date
)
SELECT asset_symbol, date, {_PIVOTED_RETURNS} FROM compared GROUP BY asset_symbol, date"""

PERIOD_RETURNS = f"""
WITH {PRICES}, closes AS (
    SELECT asset_symbol, grain, date_trunc(grain, date)::DATE AS period_start,
        arg_max(price, date) AS close
    FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM prices) GROUP BY ALL
), changes AS (
    SELECT now.*, now.close / before.close - 1 AS period_return
    FROM closes now LEFT JOIN closes before
        ON before.asset_symbol = now.asset_symbol AND before.grain = now.grain
        AND before.period_start = date_trunc(now.grain, now.period_start - 1)::DATE
)
SELECT own.*, own.period_return - btc.period_return AS rel_return
FROM changes own LEFT JOIN changes btc
    ON btc.asset_symbol = 'BTC' AND btc.grain = own.grain AND btc.period_start = own.period_start"""

EWMA_VOLATILITY = f"""
WITH RECURSIVE {RETURNS}, numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY asset_symbol ORDER BY date) AS n FROM returns
), weighted AS (
    SELECT *, daily_return * daily_return AS variance FROM numbered WHERE n = 1
    UNION ALL
    SELECT today.*, 0.94 * variance + 0.06 * today.daily_return * today.daily_return
    FROM weighted JOIN numbered today
        ON today.asset_symbol = weighted.asset_symbol AND today.n = weighted.n + 1
)
SELECT asset_symbol, date, daily_return, sqrt(variance) AS ewma_vol FROM weighted"""

FILL_CALENDAR_PRICES = f"""
WITH {PRICES}, days AS (
    SELECT asset_symbol, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM prices GROUP BY asset_symbol
)
SELECT days.*, price, prices.date AS price_date, prices.date < days.date AS is_filled
FROM days ASOF JOIN prices
    ON days.asset_symbol = prices.asset_symbol AND days.date >= prices.date"""

PRICES_IN_BASE_CURRENCY = f"""
WITH {PRICES}, {CONFIGURED}, quoted AS (SELECT * FROM prices JOIN configured USING (asset_symbol))
SELECT own.asset_symbol, own.date, own.currency, own.price,
    CASE WHEN own.currency = 'USD' THEN 1
        WHEN own.date - rates.date <= 7 THEN rates.price END AS rate,
    own.price * rate AS price_usd
FROM quoted own ASOF LEFT JOIN (SELECT * FROM quoted WHERE currency = 'USD') rates
    ON own.currency = rates.asset_symbol AND own.date >= rates.date"""

RESOLVE_QUOTE_CHAINS = f"""
WITH RECURSIVE {PRICES}, {CONFIGURED}, links AS MATERIALIZED (
    SELECT asset_symbol, currency, arg_max(price, date) AS price
    FROM configured LEFT JOIN prices USING (asset_symbol) GROUP BY ALL
), walks AS (
    SELECT asset_symbol, asset_symbol AS reached, []::VARCHAR[] AS passed, 1::DOUBLE AS value
    FROM links
    UNION ALL
    SELECT walks.asset_symbol, currency, list_append(passed, reached), value * price
    FROM walks JOIN links ON links.asset_symbol = reached
    WHERE reached <> 'USD' AND NOT list_contains(passed, reached)
)
SELECT asset_symbol,
    CASE WHEN reached = 'USD' THEN 'resolved'
        WHEN list_contains(passed, reached) THEN 'cycle' ELSE 'unknown' END AS status,
    CASE WHEN reached = 'USD' THEN len(passed)::INTEGER END AS hops,
    CASE WHEN reached = 'USD' THEN value END AS usd_price
FROM walks QUALIFY row_number() OVER (PARTITION BY asset_symbol ORDER BY len(passed) DESC) = 1"""

TRADED = """traded AS (
    SELECT asset_symbol, date, arg_max_null(price, seq) AS price FROM unadjusted_prices
    WHERE asset_symbol IS NOT NULL AND date IS NOT NULL GROUP BY ALL
), prices AS (
    SELECT *, lag(date) OVER (PARTITION BY asset_symbol ORDER BY date) AS previous_date,
        max(date) OVER (PARTITION BY asset_symbol) AS last_date
    FROM traded WHERE isfinite(price) AND price > 0
), actions AS (
    SELECT asset_symbol AS symbol, ex_date,
        if(isfinite(split_ratio) AND split_ratio > 0, split_ratio, 1) AS ratio,
        if(isfinite(cash_dividend) AND cash_dividend > 0, cash_dividend, 0) AS dividend
    FROM corporate_actions
    QUALIFY row_number() OVER (PARTITION BY asset_symbol, ex_date ORDER BY action_id DESC) = 1
)"""

SPLIT_ADJUSTED_PRICES = f"""
WITH {TRADED}, adjusted AS (
    SELECT asset_symbol, date, price, coalesce(product(ratio), 1) AS split_factor,
        price / split_factor AS adjusted_price
    FROM prices
    LEFT JOIN actions ON symbol = asset_symbol AND ex_date > date AND ex_date <= last_date
    GROUP BY asset_symbol, date, price
)
SELECT *, adjusted_price / lag(adjusted_price) OVER (PARTITION BY asset_symbol ORDER BY date) - 1
    AS adjusted_return
FROM adjusted"""

TOTAL_RETURNS = f"""
WITH {TRADED}, taken AS (
    SELECT *, product(ratio) OVER (PARTITION BY asset_symbol, date ORDER BY ex_date) AS held
    FROM prices
    LEFT JOIN actions ON symbol = asset_symbol AND ex_date > previous_date AND ex_date <= date
), steps AS (
    SELECT asset_symbol, date, price, coalesce(product(ratio), 1) AS ratio,
        coalesce(sum(held * dividend), 0) AS paid
    FROM taken GROUP BY ALL
), holdings AS (
    SELECT *, 1000 / first(price) OVER history * product(ratio + paid / price) OVER history AS units
    FROM steps WINDOW history AS (PARTITION BY asset_symbol ORDER BY date)
), valued AS (
    SELECT asset_symbol, date, price, coalesce(paid * lag(units) OVER history, 0) AS dividend_cash,
        units, units * price AS value, value / lag(units * price) OVER history - 1 AS total_return
    FROM holdings WINDOW history AS (PARTITION BY asset_symbol ORDER BY date)
)
SELECT own.*, own.total_return - btc.total_return AS rel_total_return
FROM valued own LEFT JOIN valued btc ON btc.asset_symbol = 'BTC' AND btc.date = own.date"""
