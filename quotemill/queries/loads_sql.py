"""DuckDB reference SQL for the warehouse queries."""

from string import ascii_lowercase, ascii_uppercase

from quotemill.queries.ingestion_sql import LANDED
from quotemill.queries.inputs_sql import MEASURES, METRICS, PRICES, metrics
from quotemill.queries.quality_sql import RUN_RANGES

DATE_KEY = "strftime(date, '%Y%m%d')::INTEGER AS date_key"

DATE_ATTRIBUTES = f"""{DATE_KEY}, date, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
    day(date)::INTEGER AS day, week(date)::INTEGER AS iso_week, quarter(date)::INTEGER AS quarter"""

DATED_FACTS = """dated_facts AS (
    SELECT *, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS date FROM stored_prices
)"""

LISTED = """listed AS (
    SELECT asset_symbol, row_number() OVER (ORDER BY asset_symbol) AS asset_key
    FROM asset_listings GROUP BY asset_symbol
)"""

ALL_ASSETS = """unseen AS (
    SELECT * FROM asset_listings ANTI JOIN stored_assets USING (asset_symbol)
    QUALIFY row_number() OVER (PARTITION BY asset_symbol ORDER BY listing_id) = 1
), all_assets AS (
    SELECT *, false AS is_new FROM stored_assets
    UNION ALL
    SELECT (SELECT coalesce(max(asset_key), 0) FROM stored_assets)
            + row_number() OVER (ORDER BY asset_symbol),
        asset_symbol, asset_name, asset_type, currency, true
    FROM unseen
)"""

FULL_DAILY_RUN = f"""
WITH {LANDED}, {LISTED}, last_rows AS (
    SELECT asset_symbol, date, price, source FROM landed
    QUALIFY row_number() OVER (
        PARTITION BY asset_symbol, date ORDER BY source = 'bars' DESC, payload_seq DESC, pos DESC
    ) = 1
), loaded AS (
    SELECT * FROM last_rows JOIN listed USING (asset_symbol)
    WHERE price > 0 AND date BETWEEN '2024-03-16' AND '2025-03-14'
)
SELECT asset_symbol, date, asset_key, price, source, {MEASURES} FROM ({metrics("loaded")})"""

LOAD_RUNS_IN_TURN = f"""
WITH {LANDED}, {RUN_RANGES}, runs AS (
    FROM ranges SEMI JOIN feed_payloads USING (run_id) WHERE start_date <= end_date
), offered AS (
    SELECT run_id, landed.* FROM landed JOIN feed_payloads USING (payload_seq)
    UNION ALL
    SELECT run_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE,
        'USD', 1.0, 'synthetic', NULL, NULL
    FROM runs
), loads AS (
    SELECT run_id, asset_symbol, date, price, source, started_at AS ingested_at
    FROM offered JOIN runs USING (run_id) SEMI JOIN asset_listings USING (asset_symbol)
    WHERE date IS NOT NULL
    QUALIFY price > 0 AND row_number() OVER (
        PARTITION BY run_id, asset_symbol, date
        ORDER BY source = 'bars' DESC, payload_seq DESC, pos DESC
    ) = 1
), seen_by_run AS (
    SELECT runs.run_id, asset_symbol, date, arg_max(price, loads.run_id) AS price
    FROM runs JOIN loads ON loads.run_id <= runs.run_id AND date BETWEEN start_date AND end_date
    GROUP BY ALL
), price_facts AS (
    FROM loads QUALIFY run_id = max(run_id) OVER (PARTITION BY asset_symbol, date)
), metric_facts AS (
    FROM ({metrics("seen_by_run", apart_by="run_id")})
    QUALIFY run_id = max(run_id) OVER (PARTITION BY asset_symbol, date)
)
SELECT asset_symbol, date, price_facts.price, source, ingested_at, {MEASURES}
FROM price_facts LEFT JOIN metric_facts USING (asset_symbol, date)"""

BACKFILL_RANGE_RUN = f"""
WITH {PRICES}, {ALL_ASSETS}, {DATED_FACTS}, merged AS (
    SELECT * FROM (
        SELECT asset_symbol, date, price, true AS reloaded
        FROM prices JOIN all_assets USING (asset_symbol)
        UNION ALL
        SELECT asset_symbol, date, price, false FROM dated_facts JOIN all_assets USING (asset_key)
        WHERE NOT is_new
    ) QUALIFY row_number() OVER (PARTITION BY asset_symbol, date ORDER BY reloaded DESC) = 1
), used AS (
    SELECT * FROM merged
    WHERE isfinite(price) AND price > 0 AND date BETWEEN '2022-09-01' AND '2024-04-30'
)
SELECT asset_symbol, date, price, reloaded, {MEASURES} FROM ({metrics("used")})"""

RESUME_STOPPED_RUN = f"""
WITH {METRICS}, {LISTED}
SELECT asset_symbol, asset_key, count(price) AS price_rows, count(price) AS metric_rows,
    min(date) AS first_date, max(date) AS last_date, arg_max(price, date) AS last_price,
    arg_max_null(daily_return, date) AS last_return
FROM listed LEFT JOIN metrics USING (asset_symbol) GROUP BY ALL"""

REPLAY_PRICE_LOADS = """
WITH last_of_run AS (
    SELECT * FROM raw_prices WHERE asset_symbol IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, asset_symbol, date ORDER BY seq DESC) = 1
)
SELECT asset_symbol, date, arg_max(price, run_id) AS price, arg_max_null(source, run_id) AS source,
    min(run_id) AS first_run_id, max(run_id) AS last_run_id, count(*) AS loads
FROM last_of_run WHERE isfinite(price) AND price > 0 GROUP BY ALL"""

UPSERT_PRICES = f"""
WITH {PRICES}, {ALL_ASSETS}, facts AS (
    SELECT {DATE_KEY}, asset_key, price, source, TIMESTAMP '2025-03-15' AS ingested_at
    FROM prices JOIN all_assets USING (asset_symbol)
)
SELECT * FROM facts
UNION ALL
SELECT * FROM stored_prices ANTI JOIN facts USING (date_key, asset_key)"""

UPSERT_METRICS = f"""
WITH {PRICES}, known AS (
    SELECT * FROM prices JOIN stored_assets USING (asset_symbol)
), rerun AS (
    SELECT * FROM known WHERE date BETWEEN '2025-01-01' AND '2025-02-28'
)
SELECT {DATE_KEY}, asset_key, {MEASURES} FROM ({metrics("rerun")})
UNION ALL
SELECT {DATE_KEY}, asset_key, {MEASURES} FROM ({metrics("known")})
WHERE date NOT BETWEEN '2025-01-01' AND '2025-02-28'"""

INIT_STAR_SCHEMA = """
SELECT row_number() OVER (ORDER BY asset_symbol) AS asset_key,
    asset_symbol, asset_name, asset_type, currency
FROM asset_listings
WHERE listing_id IN (SELECT min(listing_id) FROM asset_listings GROUP BY asset_symbol)"""

UPSERT_ASSETS = f"WITH {ALL_ASSETS} SELECT * FROM all_assets"

UPSERT_DATES = f"""
WITH {DATED_FACTS}, seen AS (
    SELECT date, false AS is_new FROM dated_facts UNION SELECT date, true FROM raw_prices
)
SELECT {DATE_ATTRIBUTES}, bool_and(is_new) AS is_new
FROM seen WHERE date IS NOT NULL GROUP BY date"""

DATE_DIMENSION = (
    f"SELECT DISTINCT {DATE_ATTRIBUTES} FROM raw_prices WHERE date IS NOT NULL"
)

PRICE_FACTS = f"""
WITH {PRICES}
SELECT {DATE_KEY}, asset_key, price, source, TIMESTAMP '2025-03-15' AS ingested_at
FROM prices JOIN stored_assets USING (asset_symbol)"""

METRIC_FACTS = f"""
WITH {METRICS}
SELECT {DATE_KEY}, asset_key, {MEASURES} FROM metrics JOIN stored_assets USING (asset_symbol)"""

READ_STAR_PRICES = f"""
WITH {DATED_FACTS}
SELECT date, asset_symbol, CASE WHEN NOT isnan(price) THEN price END AS price
FROM dated_facts JOIN stored_assets USING (asset_key)
WHERE date BETWEEN '2022-10-01' AND '2024-03-31'"""

_NORMALISED_SYMBOL = (
    f"translate(trim(asset_symbol, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"
)

DROPPED_SYMBOLS = f"""
WITH {PRICES}, known AS (
    SELECT asset_symbol FROM stored_assets UNION SELECT asset_symbol FROM asset_listings
), likely AS (
    SELECT {_NORMALISED_SYMBOL} AS folded, min(asset_symbol) AS likely_symbol FROM known GROUP BY ALL
)
SELECT asset_symbol, count(*) AS price_rows, min(date) AS first_date, max(date) AS last_date,
    likely_symbol
FROM prices ANTI JOIN known USING (asset_symbol) LEFT JOIN likely ON folded = {_NORMALISED_SYMBOL}
GROUP BY ALL"""

AUDIT_WAREHOUSE = f"""
WITH {PRICES}, {DATED_FACTS}, judged AS (
    SELECT asset_key, asset_symbol, CASE
        WHEN date_key IS NULL THEN NULL
        WHEN NOT coalesce(isfinite(facts.price) AND facts.price > 0, false) THEN 'bad'
        WHEN prices.price IS NULL THEN 'unbacked'
        WHEN prices.price <> facts.price THEN 'differing' ELSE 'matching' END AS class
    FROM dated_facts facts FULL JOIN stored_assets USING (asset_key)
    LEFT JOIN prices USING (asset_symbol, date)
)
SELECT asset_key, asset_symbol, count(class) AS facts,
    count(*) FILTER (class = 'bad') AS bad, count(*) FILTER (class = 'unbacked') AS unbacked,
    count(*) FILTER (class = 'differing') AS differing,
    count(*) FILTER (class = 'matching') AS matching
FROM judged GROUP BY ALL"""
