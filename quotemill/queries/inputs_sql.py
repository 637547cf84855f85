"""Common table expressions shared by this package's DuckDB reference SQL."""

HORIZONS = (7, 30, 90, 180, 365)
MIN_VALUES_BY_FRAME = {30: 5, 90: 15, 365: 60}

MEASURES = """
    daily_return, vol_30d, vol_90d, vol_365d, corr_btc_30d, corr_btc_90d, corr_btc_365d,
    r7d, r30d, r90d, r180d, r365d, rel_r7d, rel_r30d, rel_r90d, rel_r180d, rel_r365d"""


def clean_prices(source_table: str = "raw_prices") -> str:
    return f"""
    SELECT * FROM (
        SELECT date, asset_symbol, price, source, seq FROM {source_table}
        WHERE date IS NOT NULL AND asset_symbol IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY asset_symbol, date ORDER BY seq DESC) = 1
    ) WHERE isfinite(price) AND price > 0"""


def metrics(
    prices_table: str = "prices",
    benchmark: str = "BTC",
    horizons: tuple[int, ...] = HORIZONS,
    frames: dict[int, int] = MIN_VALUES_BY_FRAME,
    apart_by: str | None = None,
) -> str:
    """Build SQL that computes all measures per row of ``prices_table`` using sliding windows.

    If set, the ``apart_by`` column partitions the rows into groups that are computed independently.
    """
    benchmark_label = benchmark.lower()
    partition_cols = (
        f"own.{apart_by}, own.asset_symbol" if apart_by else "own.asset_symbol"
    )
    group_condition = f"theirs.{apart_by} = own.{apart_by}" if apart_by else "true"
    window_spec = f"PARTITION BY {partition_cols} ORDER BY own.date"
    return_exprs = [
        f"price / lag(price, {n}) OVER ({window_spec}) - 1 AS r{n}d" for n in horizons
    ]
    measure_exprs = [f"own.r{n}d - theirs.r{n}d AS rel_r{n}d" for n in horizons]
    for n, min_periods in frames.items():
        frame = f"OVER ({window_spec} ROWS {n - 1} PRECEDING)"
        return_cols = "own.daily_return, theirs.daily_return"
        measure_exprs.append(
            f"""
        CASE WHEN count(own.daily_return) {frame} >= {min_periods}
            THEN stddev_samp(own.daily_return) {frame} END AS vol_{n}d,
        CASE WHEN regr_count({return_cols}) {frame} >= {min_periods}
            THEN nullif(corr({return_cols}) {frame}, 'NaN'::DOUBLE) END AS corr_{benchmark_label}_{n}d"""
        )
    return f"""
    WITH lagged AS (
        SELECT *, price / lag(price) OVER ({window_spec}) - 1 AS daily_return, {", ".join(return_exprs)}
        FROM {prices_table} own
    )
    SELECT own.*, theirs.daily_return AS {benchmark_label}_return, {", ".join(measure_exprs)}
    FROM lagged own LEFT JOIN lagged theirs
        ON theirs.date = own.date AND theirs.asset_symbol = '{benchmark}' AND {group_condition}"""


PRICES = f"prices AS ({clean_prices()})"
METRICS = f"{PRICES}, metrics AS ({metrics()})"

RETURNS = f"""{PRICES}, returns AS (
    SELECT asset_symbol, date,
        price / lag(price) OVER (PARTITION BY asset_symbol ORDER BY date) - 1 AS daily_return
    FROM prices QUALIFY daily_return IS NOT NULL
)"""

CONFIGURED = """configured AS (
    SELECT asset_symbol, kind, coalesce(currency, 'USD') AS currency FROM asset_universe
    QUALIFY row_number() OVER (PARTITION BY asset_symbol ORDER BY entry_id) = 1
)"""

TICKS = """ticks AS (
    SELECT DISTINCT *, epoch_ms(timestamp_ms)::DATE AS date FROM price_ticks
    WHERE asset_symbol IS NOT NULL AND timestamp_ms IS NOT NULL AND isfinite(price) AND price > 0
)"""
