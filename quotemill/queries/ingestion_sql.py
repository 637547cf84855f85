"""DuckDB reference SQL for the ingestion queries."""

VALIDATED_RESPONSES = """documents AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM feed_payloads
), lists AS MATERIALIZED (
    SELECT *, CASE feed WHEN 'bars' THEN json_extract(body, '$.results[*]')
        ELSE json_extract(body, '$.prices[*]') END AS items
    FROM documents
), judged AS (
    SELECT *, CASE
        WHEN feed NOT IN ('bars', 'ticks') THEN 'unknown_feed'
        WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN coalesce(len(items), 0) = 0 THEN 'empty'
        WHEN feed = 'bars' AND NOT (
            list_bool_or([json_exists(item, '$.t') FOR item IN items])
            AND list_bool_or([json_exists(item, '$.c') FOR item IN items])
        ) THEN 'missing_field'
        ELSE 'ok' END AS status
    FROM lists
)"""

PRICE_POINTS = f"""{VALIDATED_RESPONSES}, items AS (
    SELECT payload_seq, feed, provider_symbol, http_status, status,
        unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INTEGER AS pos
    FROM judged
), fields AS (
    SELECT *, CASE feed WHEN 'bars' THEN item -> '$.t' ELSE item -> '$[0]' END AS t,
        TRY_CAST(CASE feed WHEN 'bars' THEN item ->> '$.c' ELSE item ->> '$[1]' END AS DOUBLE) AS c
    FROM items
), points AS (
    SELECT *, CASE WHEN isfinite(c) THEN c END AS price,
        epoch_ms(CASE WHEN json_type(t) IN ('BIGINT', 'UBIGINT') THEN t::BIGINT END) AS moment,
        moment::DATE AS date
    FROM fields
), usable AS (
    SELECT * FROM points WHERE status = 'ok' AND price IS NOT NULL
), last_of_day AS (
    SELECT *, count(*) OVER (PARTITION BY payload_seq, date) AS pairs
    FROM usable WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payload_seq, date ORDER BY pos DESC) = 1
)"""

REQUESTS = """requests AS (
    SELECT entry_id, asset_symbol,
        CASE WHEN asset_symbol = 'USD' THEN 'synthetic'
            WHEN kind = 'crypto' THEN 'ticks' ELSE 'bars' END AS feed,
        CASE WHEN asset_symbol = 'USD' THEN NULL
            WHEN kind = 'crypto' OR (kind = 'fx' AND provider_id LIKE 'C:%') THEN provider_id
            WHEN kind = 'fx' THEN 'C:' || provider_id ELSE asset_symbol END AS provider_symbol
    FROM asset_universe
)"""

LANDED = f"""{PRICE_POINTS}, {REQUESTS}, landed AS (
    SELECT date, asset_symbol, price, feed AS source, payload_seq, pos
    FROM (
        SELECT * FROM usable WHERE feed = 'bars'
        UNION ALL BY NAME SELECT * FROM last_of_day WHERE feed = 'ticks'
    ) JOIN (SELECT DISTINCT asset_symbol, feed, provider_symbol FROM requests)
        USING (feed, provider_symbol)
    UNION ALL
    SELECT day::DATE, 'USD', 1.0, 'synthetic', NULL, NULL
    FROM generate_series(DATE '2024-03-16', DATE '2025-03-14', INTERVAL 1 DAY) days(day)
)"""

VALIDATE_PAYLOADS = f"""
WITH {VALIDATED_RESPONSES}
SELECT payload_seq, feed, provider_symbol, status,
    CASE WHEN status IN ('ok', 'missing_field') THEN len(items)::INTEGER END AS elements
FROM judged"""

STRICT_RUN_GATE = f"""
WITH {VALIDATED_RESPONSES}, marked AS (
    SELECT *, payload_seq = max(payload_seq) OVER request AS is_last,
        is_last AND status <> 'ok' AS failed
    FROM judged WINDOW request AS (PARTITION BY run_id, feed, provider_symbol)
)
SELECT run_id, count(*) AS responses, count(*) FILTER (status <> 'ok') AS rejected_responses,
    count(*) FILTER (is_last) AS requests, count(*) FILTER (failed) AS failed_requests,
    min(payload_seq) FILTER (failed) AS first_failed_seq, NOT bool_or(failed) AS accepted
FROM marked GROUP BY run_id"""

MAP_PROVIDER_SYMBOLS = f"""
WITH {REQUESTS}
SELECT entry_id, asset_symbol, feed, provider_symbol, count(payload_seq) AS responses
FROM requests LEFT JOIN feed_payloads USING (feed, provider_symbol) GROUP BY ALL"""

REFETCH_REQUESTS = f"""
WITH {VALIDATED_RESPONSES}, {REQUESTS}
SELECT feed, provider_symbol, coalesce(arg_max(status, payload_seq), 'never_landed') AS reason,
    max(fetched_at) FILTER (status = 'ok') AS last_good_at
FROM requests LEFT JOIN judged USING (feed, provider_symbol)
WHERE provider_symbol IS NOT NULL GROUP BY feed, provider_symbol HAVING reason <> 'ok'"""

INGEST_BARS = f"""
WITH {PRICE_POINTS}
SELECT payload_seq, pos, provider_symbol, date, price FROM usable WHERE feed = 'bars'"""

INGEST_TICKS = f"""
WITH {PRICE_POINTS}
SELECT payload_seq, date, provider_symbol, price, pairs FROM last_of_day WHERE feed = 'ticks'"""

INGEST_CLOSE_BARS = f"""
WITH {PRICE_POINTS}
SELECT payload_seq, pos, moment AS date, provider_symbol AS asset, price AS close_price
FROM points WHERE feed = 'bars' AND http_status = 200"""

LAND_RAW_PRICES = f"WITH {LANDED} SELECT * FROM landed"
UNION_SOURCES = LAND_RAW_PRICES

CONSTANT_SERIES = """
SELECT unnest(generate_series(
        coalesce(min(date), '2025-03-14'), coalesce(max(date), '2025-03-14'), INTERVAL 1 DAY
    ))::DATE AS date, 'USD' AS asset_symbol, 1::DOUBLE AS price, 'synthetic' AS source
FROM raw_prices"""

PARQUET_SNAPSHOT = "SELECT * FROM raw_prices"
