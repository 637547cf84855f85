"""DuckDB reference SQL for the investing queries."""

from quotemill.queries.inputs_sql import PRICES, RETURNS

MONTHLY_PRICES = f"""{PRICES}, months AS (
    SELECT asset_symbol, date_trunc('month', date)::DATE AS month, min(date) AS date,
        arg_min(price, date) AS price, arg_max(price, date) AS close
    FROM prices GROUP BY ALL
)"""

PURCHASES = f"""{PRICES}, plans AS (
    SELECT * FROM investment_plans WHERE isfinite(amount) AND amount > 0
), purchases AS (
    SELECT plans.*, date, price, arg_max(price, date) OVER (PARTITION BY plan_id) AS last_price,
        max(date) OVER (PARTITION BY plan_id) AS value_date
    FROM plans JOIN prices USING (asset_symbol)
    WHERE date BETWEEN coalesce(start_date, date) AND coalesce(end_date, date)
    QUALIFY date = CASE style
        WHEN 'lump' THEN min(date) OVER (PARTITION BY plan_id)
        WHEN 'monthly' THEN min(date) OVER (PARTITION BY plan_id, date_trunc('month', date)) END
)"""

TRAILING_YEAR_VALUE = f"""
WITH {PRICES}, marked AS (SELECT *, date >= max(date) OVER () - 365 AS in_year FROM prices)
SELECT asset_symbol,
    min(date) FILTER (in_year) AS buy_date, arg_min(price, date) FILTER (in_year) AS buy_price,
    max(date) AS sell_date, arg_max(price, date) AS sell_price,
    1000 * sell_price / buy_price AS final_value
FROM marked GROUP BY asset_symbol"""

MONTHLY_FIRST_PRICE = (
    f"WITH {MONTHLY_PRICES} SELECT asset_symbol, month, date, price FROM months"
)

DCA_VS_LUMP_SUM = f"""
WITH {MONTHLY_PRICES}
SELECT asset_symbol, count(*) AS months, 100::DOUBLE * count(*) AS invested,
    sum(100 / price) AS units, units * arg_max(close, month) AS dca_value,
    1200 * arg_max(close, month) / arg_min(price, month) AS lump_value
FROM months GROUP BY asset_symbol"""

DCA_VS_LUMP_BACKTEST = f"""
WITH {MONTHLY_PRICES}, trials AS (
    SELECT opening.asset_symbol,
        sum(100 / held.price) * arg_max(held.close, held.month) AS dca,
        1200 * arg_max(held.close, held.month) / opening.price AS lump
    FROM months opening JOIN months held ON held.asset_symbol = opening.asset_symbol
        AND held.month BETWEEN opening.month AND opening.month + INTERVAL 11 MONTH
    GROUP BY opening.asset_symbol, opening.month, opening.price HAVING count(*) = 12
)
SELECT asset_symbol, count(*) AS trials, count(*) FILTER (lump - dca > 0.000001) AS lump_wins,
    avg(dca) AS mean_dca_value, avg(lump) AS mean_lump_value,
    min(dca) AS worst_dca_value, min(lump) AS worst_lump_value
FROM trials GROUP BY asset_symbol"""

ONE_YEAR_HOLDING_OUTCOMES = f"""
WITH {PRICES}, bought AS (
    SELECT *, date + 365 AS due FROM prices
    QUALIFY due <= max(date) OVER (PARTITION BY asset_symbol)
), outcomes AS (
    SELECT bought.asset_symbol, sold.price < bought.price AS lost,
        1000 * sold.price / bought.price AS value
    FROM bought ASOF JOIN prices sold
        ON bought.asset_symbol = sold.asset_symbol AND due >= sold.date
)
SELECT asset_symbol, count(*) AS holdings, count(*) FILTER (lost) AS losses,
    min(value) AS worst_value, median(value) AS median_value, max(value) AS best_value
FROM outcomes GROUP BY asset_symbol"""

INVESTMENT_VALUE = f"""
WITH {PRICES}, candidates AS (
    SELECT *, date >= coalesce(start_date, date) AS may_buy,
        date <= coalesce(end_date, date) AS may_sell
    FROM investment_plans LEFT JOIN prices USING (asset_symbol) WHERE style = 'lump'
)
SELECT plan_id,
    min(date) FILTER (may_buy) AS buy_date, arg_min(price, date) FILTER (may_buy) AS buy_price,
    max(date) FILTER (may_sell) AS sell_date, arg_max(price, date) FILTER (may_sell) AS sell_price,
    CASE WHEN isfinite(amount) THEN amount * sell_price / buy_price END AS final_value
FROM candidates GROUP BY plan_id, amount"""

DOLLAR_COST_AVERAGE = f"""
WITH {PURCHASES}
SELECT plan_id, count(price) AS months, plans.amount * count(price) AS invested,
    sum(plans.amount / price) AS units, units * max(last_price) AS final_value
FROM plans LEFT JOIN purchases USING (plan_id)
WHERE plans.style = 'monthly' GROUP BY plan_id, plans.amount"""

PLANS_VS_BENCHMARK = f"""
WITH {PURCHASES}, btc AS (SELECT * FROM prices WHERE asset_symbol = 'BTC')
SELECT plan_id, sum(amount) AS invested, sum(amount * last_price / purchases.price) AS final_value,
    CASE WHEN count(bought.price) = count(*)
        THEN sum(amount * sold.price / bought.price) END AS benchmark_value,
    final_value / benchmark_value - 1 AS lead
FROM purchases
ASOF LEFT JOIN btc bought ON purchases.date >= bought.date
ASOF LEFT JOIN btc sold ON value_date >= sold.date
GROUP BY plan_id"""

PORTFOLIO_MONTH_END_VALUE = f"""
WITH {PURCHASES}, held AS (
    SELECT *, unnest(generate_series(
        date_trunc('month', date), (SELECT max(date) FROM prices), INTERVAL 1 MONTH
    ))::DATE AS month
    FROM purchases WHERE portfolio_id IS NOT NULL
)
SELECT portfolio_id, month, sum(amount) AS invested,
    sum(amount / held.price * prices.price) AS market_value
FROM held ASOF JOIN prices
    ON held.asset_symbol = prices.asset_symbol AND last_day(month) >= prices.date
GROUP BY ALL"""

HOLDINGS_CORRELATION = f"""
WITH {RETURNS}, pairs AS (
    SELECT a.asset_symbol AS asset_a, b.asset_symbol AS asset_b,
        count(DISTINCT portfolio_id) AS portfolios
    FROM investment_plans a JOIN investment_plans b USING (portfolio_id)
    WHERE a.asset_symbol < b.asset_symbol GROUP BY ALL
), days AS (
    SELECT asset_a, asset_b, a.daily_return AS x, b.daily_return AS y
    FROM pairs JOIN returns a ON a.asset_symbol = asset_a
    JOIN returns b ON b.asset_symbol = asset_b AND b.date = a.date
)
SELECT asset_a, asset_b, portfolios, count(x) AS common_days,
    CASE WHEN count(x) >= 60 AND min(x) < max(x) AND min(y) < max(y)
        THEN corr(x, y) END AS correlation
FROM pairs LEFT JOIN days USING (asset_a, asset_b) GROUP BY asset_a, asset_b, portfolios"""
