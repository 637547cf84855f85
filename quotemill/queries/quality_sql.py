"""DuckDB reference SQL for the data quality queries."""

from quotemill.queries.inputs_sql import CONFIGURED, PRICES, clean_prices
from quotemill.schemas import DOUBLE, INPUT_TABLES

QUALITY_COUNTS = """
    count(*) FILTER (date IS NULL) AS null_date,
    count(*) FILTER (asset_symbol IS NULL) AS null_asset_symbol,
    count(*) FILTER (price IS NULL OR isnan(price)) AS null_price,
    count(*) FILTER (copies > 1) AS duplicate_rows,
    count(*) FILTER (price <= 0) AS non_positive_prices"""

QUALITY_REPORT = f"""
WITH counts AS (
    SELECT {QUALITY_COUNTS}
    FROM (SELECT *, count(*) OVER (PARTITION BY date, asset_symbol) AS copies FROM raw_prices)
)
SELECT * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME metric VALUE value)"""

MISSING_DAYS = """
SELECT asset_symbol, max(date) - min(date) + 1 - count(DISTINCT date) AS missing_days
FROM raw_prices WHERE asset_symbol IS NOT NULL AND date IS NOT NULL GROUP BY asset_symbol"""

NULL_COUNTS = "\nUNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS total_rows,
    count(*) FILTER (
        {field.name} IS NULL {f"OR isnan({field.name})" if field.dataType == DOUBLE else ""}
    ) AS null_rows
FROM {table}"""
    for table in ("raw_prices", "price_ticks", "stored_prices")
    for field in INPUT_TABLES[table]
)

DUPLICATE_ROWS = """
SELECT date, asset_symbol, CASE WHEN NOT isnan(price) THEN price END AS price, source, seq,
    count(*) OVER (PARTITION BY date, asset_symbol) AS copies
FROM raw_prices QUALIFY copies > 1"""

NON_POSITIVE_PRICES = """
SELECT seq, date, asset_symbol, price, source,
    date IS NOT NULL AND asset_symbol IS NOT NULL
        AND seq = max(seq) OVER (PARTITION BY date, asset_symbol) AS loses_day
FROM raw_prices QUALIFY price <= 0"""

LAST_DELIVERIES = """
SELECT date, asset_symbol, CASE WHEN NOT isnan(price) THEN price END AS price, source, seq
FROM raw_prices WHERE date IS NOT NULL AND asset_symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset_symbol, date ORDER BY seq DESC) = 1"""

CLEAN_PRICES = clean_prices()

TRAILING_RANGE = f"""
WITH {PRICES}
SELECT date, asset_symbol, price FROM prices WHERE date BETWEEN '2024-03-16' AND '2025-03-14'"""

SUSPECT_PRICES = f"""
WITH {PRICES}, placed AS (
    SELECT *, lag(price) OVER history AS before, lead(price) OVER history AS after,
        row_number() OVER history
            - row_number() OVER (PARTITION BY asset_symbol, price ORDER BY date) AS run
    FROM prices WHERE asset_symbol <> 'USD'
    WINDOW history AS (PARTITION BY asset_symbol ORDER BY date)
)
SELECT asset_symbol, min(date) AS first_date, max(date) AS last_date, 'frozen' AS problem,
    count(*) AS price_rows, price
FROM placed GROUP BY asset_symbol, price, run HAVING count(*) >= 5
UNION ALL
SELECT asset_symbol, date, date, 'spike', 1, price FROM placed
WHERE (price > 2 * before AND price > 2 * after) OR (price < before / 2 AND price < after / 2)"""

PRICE_REVISIONS = """
WITH steps AS (
    SELECT *, lag(price) OVER (PARTITION BY asset_symbol, date ORDER BY seq) AS old_price
    FROM raw_prices
    WHERE asset_symbol IS NOT NULL AND date IS NOT NULL AND isfinite(price) AND price > 0
)
SELECT asset_symbol, date,
    row_number() OVER (PARTITION BY asset_symbol, date ORDER BY seq) AS revision_no,
    seq, run_id, old_price, price AS new_price
FROM steps WHERE price <> old_price"""

PRICES_AS_KNOWN_AT = f"""
WITH {PRICES}, early AS (
    SELECT * FROM raw_prices JOIN load_runs USING (run_id) WHERE started_at < '2024-07-01'
), known AS ({clean_prices("early")})
SELECT asset_symbol, date, known.price AS known_price, prices.price AS current_price,
    CASE WHEN known.price IS NULL THEN 'late' WHEN prices.price IS NULL THEN 'withdrawn'
        WHEN known.price <> prices.price THEN 'revised' ELSE 'same' END AS status
FROM known FULL JOIN prices USING (asset_symbol, date) WHERE date < '2024-07-01'"""

MISSING_TRADING_DAYS = f"""
WITH {PRICES}, {CONFIGURED}, expected AS (
    SELECT asset_symbol, date
    FROM (SELECT asset_symbol, min(date) AS since, max(date) AS until FROM prices GROUP BY ALL)
    JOIN configured USING (asset_symbol) JOIN trading_calendar USING (kind)
    WHERE date BETWEEN since AND until
), marked AS (
    SELECT asset_symbol, date, price,
        count(price) OVER (PARTITION BY asset_symbol ORDER BY date) AS gap
    FROM expected LEFT JOIN prices USING (asset_symbol, date)
)
SELECT asset_symbol, min(date) AS gap_start, max(date) AS gap_end,
    count(DISTINCT date) AS missing_days
FROM marked WHERE price IS NULL GROUP BY asset_symbol, gap"""

STALE_ASSETS = f"""
WITH {PRICES}, {CONFIGURED}, assets AS (
    SELECT asset_symbol, kind, max(date) AS last_date
    FROM configured LEFT JOIN prices USING (asset_symbol) GROUP BY ALL
)
SELECT asset_symbol, kind, last_date, count(DISTINCT date) AS days_behind
FROM assets JOIN trading_calendar USING (kind)
WHERE date > last_date AND date <= (SELECT max(date) FROM prices) GROUP BY ALL
UNION ALL
SELECT *, NULL FROM assets WHERE last_date IS NULL"""

RUN_RANGES = """parsed AS (
    SELECT *, TRY_CAST(start_arg AS DATE) AS given_start, TRY_CAST(end_arg AS DATE) AS given_end,
        CASE WHEN coalesce(start_arg, '') = '' OR coalesce(end_arg, '') = '' THEN 'trailing'
            WHEN given_start::VARCHAR = start_arg AND given_end::VARCHAR = end_arg THEN 'explicit'
            ELSE 'invalid' END AS mode
    FROM load_runs
), ranges AS (
    SELECT run_id, started_at, mode,
        CASE mode WHEN 'explicit' THEN given_start
            WHEN 'trailing' THEN started_at::DATE - (coalesce(n_days, 365) - 1) END AS start_date,
        CASE mode WHEN 'explicit' THEN given_end
            WHEN 'trailing' THEN started_at::DATE END AS end_date
    FROM parsed
)"""

RUN_RANGE_COVERAGE = f"""
WITH {PRICES}, {RUN_RANGES}
SELECT run_id, mode, start_date, end_date,
    count(price) AS price_rows, count(DISTINCT asset_symbol) AS assets
FROM ranges LEFT JOIN prices ON date BETWEEN start_date AND end_date GROUP BY ALL"""
