"""DuckDB reference SQL for the performance queries."""

from quotemill.queries.inputs_sql import CONFIGURED, METRICS, PRICES, RETURNS
from quotemill.queries.metrics_sql import EWMA_VOLATILITY

WINDOWS = {"1Y": 365, "6M": 180, "3M": 90, "1M": 30, "7D": 7}

COMPARISON_ASSETS = f"{METRICS}, rivals AS (SELECT * FROM metrics WHERE asset_symbol NOT IN ('BTC', 'USD'))"
LATEST = f"{METRICS}, latest AS (SELECT * FROM metrics WHERE date = (SELECT max(date) FROM prices))"

_LATEST_VALID = "\nUNION ALL".join(
    f"""
    SELECT '{label}' AS "window", asset_symbol, date, r{n}d AS asset_return, rel_r{n}d AS rel_return
    FROM rivals WHERE rel_r{n}d IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset_symbol ORDER BY date DESC) = 1"""
    for label, n in WINDOWS.items()
)

LATEST_VALID_METRICS = f"WITH {COMPARISON_ASSETS} {_LATEST_VALID}"

BEST_WORST_VS_BENCHMARK = f"""
WITH {COMPARISON_ASSETS}
SELECT "window",
    first(asset_symbol ORDER BY rel_return DESC, asset_symbol) AS best_asset,
    max(rel_return) AS best_rel_vs_btc,
    first(asset_symbol ORDER BY rel_return, asset_symbol) AS worst_asset,
    min(rel_return) AS worst_rel_vs_btc
FROM ({_LATEST_VALID}) GROUP BY ALL"""

LATEST_SNAPSHOT = f"""
WITH {METRICS}
SELECT asset_symbol, date, date = max(date) OVER () AS on_latest_date,
    price, daily_return, r30d, rel_r30d, vol_30d
FROM metrics QUALIFY row_number() OVER (PARTITION BY asset_symbol ORDER BY date DESC) = 1"""

VOLATILITY_RANKING = f"""
WITH {LATEST}
SELECT row_number() OVER (ORDER BY vol_30d DESC NULLS LAST, asset_symbol) AS rank_no,
    asset_symbol, vol_30d, vol_90d, vol_365d
FROM latest"""

CORRELATION_RANKING = f"""
WITH {LATEST}
SELECT row_number() OVER (ORDER BY corr_btc_30d DESC NULLS LAST, asset_symbol) AS rank_no,
    asset_symbol, corr_btc_30d, corr_btc_90d, corr_btc_365d
FROM latest WHERE asset_symbol <> 'USD'"""

VOLATILITY_VERDICT = f"""
WITH {LATEST}
SELECT max(date) AS date, max(vol_30d) FILTER (asset_symbol = 'BTC') AS btc_vol_30d,
    avg(vol_30d) FILTER (asset_symbol IN ('USD', 'EUR', 'GBP')) AS fiat_vol_30d,
    CASE WHEN btc_vol_30d > fiat_vol_30d THEN 'Bitcoin' ELSE 'Fiat currencies (avg)' END AS verdict
FROM latest"""

DAILY_LEADERBOARD = f"WITH {COMPARISON_ASSETS}" + "\nUNION ALL".join(
    f"""
SELECT date, '{side}' AS side,
    (row_number() OVER (PARTITION BY date ORDER BY r30d {order}, asset_symbol))::INTEGER AS rank_no,
    asset_symbol, rel_r30d
FROM rivals WHERE rel_r30d IS NOT NULL QUALIFY rank_no <= 10"""
    for side, order in [("best", "DESC"), ("worst", "ASC")]
)

OUTPERFORMANCE_STREAKS = f"""
WITH {COMPARISON_ASSETS}, compared AS (
    SELECT asset_symbol, date, rel_r30d > 0 AS won,
        count(*) FILTER (rel_r30d <= 0) OVER (PARTITION BY asset_symbol ORDER BY date) AS losses
    FROM rivals WHERE rel_r30d IS NOT NULL
), streaks AS (
    SELECT asset_symbol, losses, count(*) AS days,
        count(*) FILTER (won) AS wins, min(date) FILTER (won) AS since
    FROM compared GROUP BY ALL
)
SELECT asset_symbol, sum(days)::BIGINT AS compared_days, sum(wins)::BIGINT AS won_days,
    max(wins) AS longest_streak, first(since ORDER BY wins DESC, losses) AS streak_start,
    arg_max(wins, losses) AS current_streak
FROM streaks GROUP BY asset_symbol"""

MAX_DRAWDOWN = f"""
WITH {PRICES}, falls AS (
    SELECT *, max(price) OVER (PARTITION BY asset_symbol ORDER BY date) AS high FROM prices
), troughs AS (
    SELECT asset_symbol, price / high - 1 AS depth, date AS trough, high FROM falls
    QUALIFY row_number() OVER (PARTITION BY asset_symbol ORDER BY depth, date) = 1
)
SELECT asset_symbol, depth AS max_drawdown,
    min(date) FILTER (depth < 0 AND price = high) AS peak_date,
    min(trough) FILTER (depth < 0) AS trough_date,
    min(date) FILTER (depth < 0 AND price >= high AND date > trough) AS recovery_date
FROM troughs JOIN prices USING (asset_symbol) GROUP BY ALL"""

PAIRED_RETURNS = f"""{RETURNS}, paired AS (
    SELECT own.asset_symbol, own.daily_return AS y, btc.daily_return AS x
    FROM returns own JOIN returns btc ON btc.date = own.date AND btc.asset_symbol = 'BTC'
)"""

BENCHMARK_BETA = f"""
WITH {PAIRED_RETURNS}
SELECT asset_symbol, count(*) AS pairs, regr_intercept(y, x) AS alpha, regr_slope(y, x) AS beta,
    CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM paired GROUP BY asset_symbol HAVING count(*) >= 60 AND min(x) < max(x)"""

RISK_ADJUSTED_RETURNS = f"""
WITH {PAIRED_RETURNS}
SELECT asset_symbol, count(*) AS pairs, avg(y) / nullif(stddev_samp(y), 0) AS sharpe,
    avg(y) / nullif(sqrt(avg(least(y, 0) ** 2)), 0) AS sortino,
    avg(y - x) / nullif(stddev_samp(y - x), 0) AS information_ratio,
    sum(y) FILTER (x > 0) / sum(x) FILTER (x > 0) AS up_capture,
    sum(y) FILTER (x < 0) / sum(x) FILTER (x < 0) AS down_capture
FROM paired GROUP BY asset_symbol HAVING count(*) >= 60"""

# The constants are the standard normal 1% quantile and the chi-squared(1) 95% quantile.
VALUE_AT_RISK_BACKTEST = f"""
WITH tested AS (
    SELECT asset_symbol, daily_return < -2.3263478740408408 * lag(ewma_vol) OVER history AS breach
    FROM ({EWMA_VOLATILITY})
    WINDOW history AS (PARTITION BY asset_symbol ORDER BY date)
    QUALIFY row_number() OVER history > 30
)
SELECT asset_symbol, count(*) AS days, count(*) FILTER (breach) AS breaches,
    2 * breaches * ln(greatest(breaches, 1) / (0.01 * days))
        + 2 * (days - breaches) * ln(greatest(days - breaches, 1) / (0.99 * days))
        AS likelihood_ratio,
    likelihood_ratio <= 3.841458820694124 AS is_calibrated
FROM tested GROUP BY asset_symbol"""

ASSET_CLASS_ROLLUP = f"""
WITH {RETURNS}, {CONFIGURED}, labelled AS (
    SELECT asset_symbol, daily_return,
        coalesce(kind, 'unknown') AS k, year(date)::INTEGER AS y, quarter(date)::INTEGER AS q
    FROM returns LEFT JOIN configured USING (asset_symbol)
)
SELECT (3 - grouping(k) - grouping(y) - grouping(q))::INTEGER AS level,
    coalesce(k, 'all') AS kind, coalesce(y, 0) AS year, coalesce(q, 0) AS quarter,
    count(DISTINCT asset_symbol) AS assets, count(*) AS returns,
    avg(daily_return) AS mean_return, stddev_samp(daily_return) AS volatility
FROM labelled GROUP BY ROLLUP (k, y, q) HAVING count(*) > 0"""

ASSET_CLASS_INDEX = f"""
WITH {RETURNS}, {CONFIGURED}, days AS (
    SELECT kind, date, count(*) AS members, avg(daily_return) AS index_return
    FROM returns JOIN configured USING (asset_symbol) WHERE asset_symbol <> 'USD' GROUP BY ALL
)
SELECT *, 100 * product(1 + index_return) OVER (PARTITION BY kind ORDER BY date) AS index_level
FROM days"""

WINNER_ROTATION_BACKTEST = f"""
WITH {PRICES}, closes AS (
    SELECT asset_symbol, date_trunc('month', date)::DATE AS month, arg_max(price, date) AS close
    FROM prices GROUP BY ALL
), held AS (
    SELECT formed.*, (formed.month + INTERVAL 1 MONTH)::DATE AS holding_month,
        sold.close / formed.close - 1 AS earned
    FROM closes formed LEFT JOIN closes sold
        ON sold.asset_symbol = formed.asset_symbol AND sold.month = formed.month + INTERVAL 1 MONTH
    WHERE formed.month < (SELECT max(month) FROM closes)
), ranked AS (
    SELECT lookback, holding_month, earned,
        row_number() OVER (contest ORDER BY held.close / past.close DESC, asset_symbol) AS place,
        5 * (place - 1) // count(*) OVER contest + 1 AS quintile
    FROM held JOIN closes past USING (asset_symbol)
    JOIN (VALUES (1), (3), (6), (12)) spans(lookback)
        ON lookback = date_diff('month', past.month, held.month)
    WHERE held.asset_symbol NOT IN ('BTC', 'USD')
    WINDOW contest AS (PARTITION BY lookback, holding_month)
), quintiles AS (
    SELECT lookback, holding_month, quintile::INTEGER AS quintile, count(*) AS members,
        avg(coalesce(earned, 0)) AS mean_return
    FROM ranked GROUP BY ALL
)
SELECT lookback, holding_month AS month, quintile, members, mean_return,
    mean_return - earned AS rel_return,
    1000 * product(1 + mean_return) OVER (PARTITION BY lookback, quintile ORDER BY holding_month)
        AS value
FROM quintiles LEFT JOIN (FROM held WHERE asset_symbol = 'BTC') USING (holding_month)"""
