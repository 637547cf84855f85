"""Small input tables covering edge cases. All symbols, prices and responses are synthetic."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta

START, END = date(2023, 9, 20), date(2025, 3, 7)
DAYS = [START + timedelta(days=n) for n in range((END - START).days + 1)]
INVALID_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -3.5]
HOUR_MS = 3_600_000

# In UTF-16 the emoji sorts before the full-width letter; by code point it sorts after.
EDGE_CASE_SYMBOLS = ["btc", " EUR ", "", 'A,"B"', "ß", "Ｚ", "😀"]

# Symbol, asset type, provider id and quote currency.
UNIVERSE = [
    ("BTC", "crypto", "bitcoin", "USD"),
    ("USD", "fx", "USDUSD", "EUR"),
    ("EUR", "fx", "EURUSD", None),
    ("GBP", "fx", "C:GBPUSD", "USD"),
    ("STOCK", "stock", None, "EUR"),
    ("STOCK", "crypto", "stock-coin", "USD"),
    ("TWIN", "crypto", "bitcoin", "BTC"),
    ("COUSIN", "crypto", None, "TWIN"),
    ("PEG", "crypto", "peg", "COUSIN"),
    ("SPIKY", "index", None, "PEG"),
    ("THIN", "stock", None, "USD"),
    ("HALTED", "stock", None, "THIN"),
    ("LOOP1", "fx", None, "LOOP2"),
    ("LOOP2", "bond", None, "LOOP1"),
    ("SINGLE", "bond", None, "LOOP1"),
    ("ß", "stock", None, "usd"),
    ("😀", "crypto", "smile", "😀"),
]


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    series = _generate_series(rng)
    return {
        "raw_prices": _generate_raw_prices(rng, series),
        "feed_payloads": _generate_payloads(series),
        "price_ticks": _generate_ticks(rng),
        "asset_universe": [(i, *entry) for i, entry in enumerate(UNIVERSE)][::-1],
        "asset_listings": _generate_listings(series),
        "stored_assets": [
            (key, symbol, None, "stock", "USD")
            for key, symbol in [
                (2, "BTC"),
                (5, "STOCK"),
                (9, "RETIRED"),
                (4, "ß"),
                (7, "USD"),
            ]
        ],
        "stored_prices": _generate_stored_prices(rng, series),
        "investment_plans": _generate_plans(rng, series),
        "load_runs": _generate_runs(),
        "trading_calendar": [
            (day, asset_type)
            for day in DAYS[20:-3]
            for asset_type, closed_weekdays in [
                ("crypto", ()),
                ("fx", (5,)),
                ("stock", (5, 6)),
                ("index", (5, 6)),
            ]
            if day.weekday() not in closed_weekdays
        ],
        "unadjusted_prices": [row[:4] for row in _generate_raw_prices(rng, series)],
        "corporate_actions": _generate_corporate_actions(rng, series),
    }


def _generate_series(rng: random.Random) -> dict[str, dict[date, float]]:
    market_returns = {day: rng.gauss(0, 0.03) for day in DAYS}

    def random_walk(
        days: list[date], beta: float, noise_std: float
    ) -> dict[date, float]:
        log_price = rng.uniform(0, 5)
        return {
            d: math.exp(
                log_price := log_price
                + beta * market_returns[d]
                + rng.gauss(0, noise_std)
            )
            for d in days
        }

    weekdays = [day for day in DAYS if day.weekday() < 5]
    series = {
        "BTC": random_walk(DAYS[3:200] + DAYS[212:], 1, 0),
        "USD": dict.fromkeys(DAYS, 1.0),
        "EUR": random_walk([day for day in DAYS if day.weekday() != 5], 0, 0.004),
        "GBP": random_walk(DAYS[:-2], 0.05, 0.004),
        "STOCK": random_walk(weekdays, 0.3, 0.01),
        "TWIN": random_walk(DAYS, 1, 0.008),
        "COUSIN": random_walk(DAYS, 1, 0.009),
        "PEG": random_walk(DAYS[:100], 2, 0.2)
        | {d: 1 + rng.gauss(0, 1e-6) for d in DAYS[100:]},
        "SPIKY": random_walk(weekdays, -0.5, 0.01)
        | dict.fromkeys(weekdays[200:260], 7.25),
        "THIN": random_walk(DAYS[::17], 1, 0.05),
        "HALTED": random_walk(DAYS[3:90] + DAYS[170:300], 0.5, 0.02),
        "DOUBLING": {day: 2.0**n for n, day in enumerate(DAYS[-70:])},
        "SINGLE": {DAYS[5]: 3.0},
    }
    series["SPIKY"][weekdays[50]] *= 1e5
    return series | {
        symbol: random_walk(DAYS[-40:], 0, 0.02) for symbol in EDGE_CASE_SYMBOLS
    }


def _generate_raw_prices(
    rng: random.Random, series: dict[str, dict[date, float]]
) -> list[tuple]:
    rows = []
    for symbol, prices in series.items():
        for day, price in prices.items():
            run_id = (day - START).days // 30
            rows.append(
                (day, symbol, price, rng.choice(["bars", "ticks", None]), run_id)
            )
            while symbol != "DOUBLING" and rng.random() < 0.08:
                resent_price = rng.choice([price, price, price * 1.01, *INVALID_PRICES])
                resent_price = price if symbol in ("USD", "PEG") else resent_price
                rows.append(
                    (
                        day,
                        symbol,
                        resent_price,
                        "bars",
                        rng.choice([run_id, run_id + 3, 99]),
                    )
                )
    null_key_rows = [(None, "BTC", -1.0), (DAYS[3], None, 2.0), (None, None, None)]
    rows += [(*row, None, 1) for row in null_key_rows] * 2
    rows += [
        (END + timedelta(days=3), "GONE", 0.0, "bars", 3),
        (DAYS[9], "GONE", None, "bars", 3),
    ]
    rng.shuffle(rows)
    numbered_rows = [(seq * 1_000_003, *row) for seq, row in enumerate(rows, start=-5)]
    return rng.sample(numbered_rows, len(numbered_rows)) + rng.sample(
        numbered_rows, 200
    )


def _ms(day: date, hours: float = 0) -> int:
    midnight = datetime(day.year, day.month, day.day, tzinfo=UTC)
    return int(midnight.timestamp() * 1000 + hours * HOUR_MS)


def _generate_payloads(series: dict[str, dict[date, float]]) -> list[tuple]:
    def make_bars_json(symbol: str) -> str:
        bars = [
            {"c": price, "t": _ms(day, 5), "v": 1}
            for day, price in series[symbol].items()
        ]
        return json.dumps({"ticker": symbol, "results": bars}, indent=1)

    def make_ticks_json(symbol: str) -> str:
        prices = series[symbol].items()
        return json.dumps(
            {"prices": [[_ms(d, h), p * h] for d, p in prices for h in (23.9, 1)]}
        )

    t = _ms(END)
    responses = [
        ("ticks", "bitcoin", 200, make_ticks_json("BTC")),
        ("bars", "STOCK", 203, make_bars_json("STOCK")),
        ("ticks", "stock-coin", 200, make_ticks_json("TWIN")),
        ("bars", "C:EURUSD", 500, make_bars_json("GBP")),
        ("bars", "C:EURUSD", 200, make_bars_json("EUR")),
        ("bars", "NOBODY", 200, make_bars_json("THIN")),
        ("bars", "THIN", None, make_bars_json("THIN")),
        ("Bars", "THIN", 200, make_bars_json("THIN")),
        (
            "bars",
            "ß",
            200,
            f'{{"results":[{{"t":{t},"c":"1.5e1"}},{{"t":{t},"c":2}},{{"c":3}}]}}',
        ),
        (
            "bars",
            "STOCK",
            200,
            f'{{"results":[7,null,[1],{{"t":{t},"c":0}},{{"t":"x","c":4}}]}}',
        ),
        (
            "bars",
            "HALTED",
            200,
            '{"results":[{"t":-1,"c":5},{"t":1.5,"c":6},{"t":1,"c":"NaN"}]}',
        ),
        ("bars", "HALTED", 200, '{"results":[{"t":null},{"c":null}],"prices":7}'),
        ("bars", "HALTED", 200, f'{{"results":[{{"T":{t},"c":1}}]}}'),
        ("bars", "HALTED", 200, f'{{"results":[{{"t":{t},"C":1}}]}}'),
        (
            "ticks",
            "peg",
            200,
            f'{{"prices":[[{t},1],[{t}],[],{{"a":1}},[null,2],[{t},"n/a"]]}}',
        ),
        ("ticks", "peg", 200, f'{{"prices":[[{t},"2",9],[{t},-1],[{t},true]]}}'),
    ]
    invalid_bodies = [
        None,
        "",
        " ",
        "null",
        "[]",
        "{}",
        "<html>",
        '{"results":[{"t":1,"c":2}',
        "{}{}",
    ]
    invalid_bodies += [
        '{"results":[],"prices":[]}',
        '{"results":"[1]","prices":{"a":1}}',
        "{'prices':[1]}",
    ]
    invalid_bodies += [
        '{"results":[{"t":1,"c":2}],"prices":[[1,2]]} x',
        '[{"prices":[[1,2]]}]',
    ]
    responses += [
        (feed, "smile", 200, body)
        for body in invalid_bodies
        for feed in ("bars", "ticks")
    ]
    return [
        (seq, *response, min(seq // 5, 3), datetime(2025, 3, 14))
        for seq, response in enumerate(responses)
    ]


def _generate_ticks(rng: random.Random) -> list[tuple]:
    """Generate ticks on a coarse time grid to produce timestamp ties and exact hour gaps."""
    rows = []
    for seq in range(900):
        symbol = rng.choice(["BTC", "BTC", "EUR", "TWIN", "btc", "😀", None])
        event_ms = _ms(
            END, hours=(seq // 12 + rng.choice([0, 0, 0, 0.25, 0.5, -1, -30]))
        )
        event_ms += rng.choice([0, 0, 1, -1])
        price = rng.choice(
            INVALID_PRICES if rng.random() < 0.1 else [95.0, 100.0, 105.0, 107.5]
        )
        received_at = datetime(2025, 3, 7, microsecond=rng.choice([0, 1, 1999]))
        received_at += timedelta(hours=seq // 12)
        rows.append(
            (
                seq * 50_021,
                symbol,
                None if seq % 97 == 0 else event_ms,
                price,
                received_at,
            )
        )
    rows.append((-1, "EUR", -1, 1.0, datetime(1970, 1, 1)))
    return rows + rng.sample(rows, 60)


def _generate_listings(series: dict[str, dict[date, float]]) -> list[tuple]:
    symbols = [s for s in series if s not in ("btc", " EUR ", "THIN", "ß")] + [
        "UNPRICED",
        "eur",
    ]
    initial_listings = [
        (i, symbol, None, "stock", None) for i, symbol in enumerate(symbols)
    ]
    return [(100, "EUR", "Renamed", "fx", "USD"), *initial_listings]


def _generate_stored_prices(
    rng: random.Random, series: dict[str, dict[date, float]]
) -> list[tuple]:
    loaded_at = datetime(2024, 3, 10, 2, 30)
    rows = [
        (date_key, 2, 1.0, None, loaded_at)
        for date_key in (20230230, 20231301, 20240100, 0, -5)
    ]
    for asset_key, symbol in [
        (2, "BTC"),
        (5, "STOCK"),
        (9, "THIN"),
        (3, "EUR"),
        (12, "GBP"),
    ]:
        for day in (START + timedelta(days=n) for n in range(-40, 250)):
            price = series[symbol].get(day, 11.0)
            price = (
                rng.choice([*INVALID_PRICES, price * 2])
                if rng.random() < 0.1
                else price
            )
            rows.append((int(f"{day:%Y%m%d}"), asset_key, price, "bars", loaded_at))
    return rows


def _generate_plans(
    rng: random.Random, series: dict[str, dict[date, float]]
) -> list[tuple]:
    def sample_date_bound() -> date | None:
        return (
            None
            if rng.random() < 0.3
            else START + timedelta(days=rng.randint(-60, 600))
        )

    symbols = [*series, "BTC", "BTC", "HALTED", "THIN", "UNPRICED", None]
    return [
        (
            plan_id,
            rng.choice([None, 1, 1, 1, *range(2, 30)]),
            rng.choice(symbols),
            rng.choice(["lump", "lump", "monthly", "monthly", "monthly", "Monthly"]),
            (
                rng.choice(INVALID_PRICES)
                if rng.random() < 0.15
                else rng.choice([50.0, 1234.5])
            ),
            sample_date_bound(),
            sample_date_bound(),
        )
        for plan_id in range(300)
    ]


def _generate_corporate_actions(
    rng: random.Random, series: dict[str, dict[date, float]]
) -> list[tuple]:
    def sample_value(*valid_values: float) -> float | None:
        return rng.choice(INVALID_PRICES if rng.random() < 0.5 else valid_values)

    symbols = [*series, *["THIN", "HALTED"] * 5, "UNPRICED", None]
    days = [None, *(START + timedelta(days=n) for n in range(-30, 570, 3))]
    actions = [
        (
            action_id,
            rng.choice(symbols),
            rng.choice(days),
            sample_value(2.0, 0.5, 1.1),
            sample_value(0.01, 0.2),
        )
        for action_id in range(900)
    ]
    return rng.sample(actions, len(actions))


def _generate_runs() -> list[tuple]:
    arguments = [
        ("2024-01-01", "2024-02-29", 5),
        ("2024-03-01", "2024-01-01", 5),
        ("2023-02-29", "2024-01-01", 5),
        ("2024-1-1", "2024-02-01", 5),
        ("2024-01-01 ", "2024-02-01", 5),
        ("2024-01-01", "2024-02-01\n", 5),
        ("0001-01-01", "9999-12-31", 5),
        ("2024-01-01", None, None),
        ("", "2024-01-01", 1),
        (None, None, 0),
        (None, None, -4),
    ]
    return [
        (
            run_id,
            datetime(2023, 10, 20, 23, 30) + timedelta(days=30 * run_id),
            *run_args,
        )
        for run_id, run_args in enumerate(arguments * 2)
    ]
