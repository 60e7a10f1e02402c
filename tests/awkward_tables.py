"""Small input tables that cover many edge cases. All companies and malformed response bodies are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from itertools import accumulate

from candlehouse import layouts
from tests.support import NOON, SERIES_KEY, date_id, make_response

# By code point the emoji sorts after the full-width letter; in UTF-16 it would sort before.
SYMBOLS = [
    "AAA",
    "aaa",
    " AAA",
    "",
    "BBB",
    "CCC",
    "DDD",
    "EEE",
    "FFF",
    "GGG",
    "HHH",
    "Ａ",
    "\U0001f4c8",
    "ZZZ",
]
STOCK_IDS = [-3, 0, 1, 2, 5, 8, 9, 10, 11, 40, 41, 42, 2**31 + 7, 2**40]
UNKNOWN_SYMBOLS = ["NEW", "NEWER", "AAA "]
FIRST_DAY = date(2024, 10, 1)
NUM_DAYS = 150

# The hour that New York skips when daylight saving time starts.
_DST_GAP_OFFSET_SECONDS = (datetime(2025, 3, 9, 2) - NOON).total_seconds()
_MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html>",
    '{"Symbol": "AA',
    "{} x",
    "{}{}",
    "{'Symbol': 'AAA'}",
    "1, 2",
    "[{}]]",
]
_EDGE_CASE_JSON = [
    "{}",
    "[]",
    "null",
    "7",
    '"text"',
    "[null, {}]",
    '[["x"]]',
    '{"Information": "limit"}',
    '{"Symbol": 7}',
]
_INVALID_DATES = ["2025-02-30", "n/a", "", "2025-1-5", " 2025-01-06", "2025-01-07T00"]
_EDGE_CASE_DATES = [*_INVALID_DATES, "1970-01-01", "2009-12-31", "2031-01-01"]
_EDGE_CASE_PRICE_STRINGS = [
    "n/a",
    "12,50",
    "1e2",
    " 7.1000 ",
    "",
    "-",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "+.5",
    "5.",
    "0",
]
_EDGE_CASE_PRICES = [*_EDGE_CASE_PRICE_STRINGS, 12.5, None]
_EDGE_CASE_VOLUMES = [
    "12.7",
    "1e3",
    " 9 ",
    "-1",
    "+5",
    "3000000000",
    "9223372036854775808",
    "1,000",
    77,
    12345678.5,
    True,
]


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[dict]]:
    """Generate the rows of all nine tables, keyed by table name."""
    rng = random.Random(seed)
    facts = _generate_facts(rng)
    companies = _companies()
    return {
        layouts.OVERVIEW_RESPONSES.name: _generate_responses(
            rng, [_generate_overview(rng) for _ in range(150)]
        ),
        layouts.LISTING_RESPONSES.name: _generate_responses(
            rng, [_generate_listing(rng) for _ in range(150)]
        ),
        layouts.SERIES_RESPONSES.name: _generate_responses(
            rng, 2 * [_generate_series(rng) for _ in range(25)]
        ),
        layouts.PAYLOADS.name: _generate_payloads(rng),
        layouts.STAGED_COMPANIES.name: [
            *companies[2:],
            {**companies[0], "stock_id": 77},
            {**companies[1], "stock_id": 78, "symbol": "NEWER"},
        ],
        layouts.COMPANIES.name: companies,
        layouts.BAR_ARCHIVE.name: _generate_archive(rng),
        layouts.LANDING.name: _generate_landing(rng, facts),
        layouts.FACTS.name: facts,
    }


def _companies() -> list[dict]:
    ipo_dates = [
        "2001-02-03",
        "2001-12-31",
        None,
        "",
        "2001-02-30",
        "0000-00-00",
        " 2001-02-03",
        "1999-01-01",
    ]
    return [
        {
            "stock_id": stock_id,
            "symbol": symbol,
            "name": [f"Café {symbol} ", None, ""][index % 3],
            "sector": ["TECH", None, "tech", "TECH", ""][index % 5],
            "exchange": ["XMAIN", None][index % 2],
            "industry": None if index == 3 else "CHIPS",
            "ipo_date": ipo_dates[index % len(ipo_dates)],
            "is_active": [True, None, False][index % 3],
            "ingestion_timestamp": NOON,
        }
        for index, (stock_id, symbol) in enumerate(zip(STOCK_IDS, SYMBOLS))
    ]


def _generate_facts(rng: random.Random) -> list[dict]:
    """Generate price facts from seven market-correlated random walks with dirty data, plus edge-case series.

    The edge cases are two identical series, a constant one, one that doubles daily, an all-null one and a
    single-day one.
    """
    market_returns = [rng.gauss(0, 0.02) for _ in range(NUM_DAYS)]

    def generate_random_walk(
        noise_stddev: float, split_factors: dict[int, float]
    ) -> list[float]:
        growth_factors = (
            (1 + market_return + rng.gauss(0, noise_stddev)) * split_factors.get(day, 1)
            for day, market_return in enumerate(market_returns)
        )
        return [
            round(price, 2)
            for price in accumulate(
                growth_factors, lambda price, factor: price * factor, initial=50.0
            )
        ]

    duplicated_series = generate_random_walk(0.01, {})
    dirty_series = [
        generate_random_walk(0.006 * scale, {}) for scale in range(1, 7)
    ] + [generate_random_walk(0, {30: 1 / 2, 60: 3, 90: 1 / 10})]
    clean_series = [
        duplicated_series,
        duplicated_series,
        [5.0] * 90,
        [2.0**day for day in range(-45, 25)],
        [None] * 9,
        [3.0],
    ]
    rows = []
    for stock_id, closes in zip(STOCK_IDS, dirty_series + clean_series):
        is_dirty = closes in dirty_series
        for day_offset, close in enumerate(closes):
            values = _generate_bar_values(rng, close, spoil=0.08 * is_dirty)
            if not is_dirty or rng.random() > 0.06:
                rows.append(
                    {
                        "stock_id": stock_id,
                        "date_id": date_id(FIRST_DAY + timedelta(day_offset)),
                        **values,
                    }
                )
    for day in (
        date(2010, 1, 1),
        FIRST_DAY - timedelta(365),
        FIRST_DAY - timedelta(364),
        date(2030, 12, 31),
    ):
        rows.append(
            {
                "stock_id": STOCK_IDS[0],
                "date_id": date_id(day),
                **_generate_bar_values(rng, 90.0 - day.day, 0),
            }
        )
    rng.shuffle(rows)
    return [{"stock_price_id": 3 * index, **row} for index, row in enumerate(rows)]


def _generate_bar_values(rng: random.Random, close: float | None, spoil: float) -> dict:
    if close is None:
        return dict.fromkeys(layouts.OHLCV_COLUMNS)
    values = {
        "open_price": close * rng.choice([0.99, 0.995, 1, 1.005, 1.01]),
        "high_price": close * rng.choice([1.01, 1.02, 1.04]),
        "low_price": close * 0.98,
        "close_price": close,
        "trade_volume": rng.choice([1000, 1000, 1001, 1500, 3000, 2**33]),
    }
    if rng.random() < spoil:
        values[rng.choice(list(values))] = rng.choice([None, None, 0, -1])
    return values


def _generate_landing(rng: random.Random, facts: list[dict]) -> list[dict]:
    rows = rng.choices(facts[:150], k=250)
    for _ in range(400):
        valid_date_id = date_id(FIRST_DAY + timedelta(rng.randrange(-5, NUM_DAYS + 5)))
        invalid_date_id = rng.choice(
            [None, 0, -1, 20250230, 20241301, 20091231, 20310101]
        )
        stock_id = rng.choice([*STOCK_IDS[:4], None, 77, 78, 999])
        key = {
            "stock_id": stock_id,
            "date_id": rng.choice([valid_date_id] * 9 + [invalid_date_id]),
        }
        rows.append({**key, **_generate_bar_values(rng, 40.0, spoil=0.3)})
    rng.shuffle(rows)
    return [
        {**row, "stock_price_id": (index - 5) * 2**35} for index, row in enumerate(rows)
    ]


def _generate_archive(rng: random.Random) -> list[dict]:
    versions = [
        _generate_bar_values(rng, close, spoil=0.6)
        for close in (10.0, 10.0, 11.0, 12.0, 0.0, None)
    ]
    edge_case_dates = [
        None,
        date(1970, 1, 1),
        date(2009, 12, 31),
        date(2030, 12, 31),
        date(2031, 1, 1),
    ]
    rows = []
    for bar_id in rng.sample(range(-50, 10**6), 900):
        trade_date = FIRST_DAY + timedelta(rng.randrange(75, 105))
        rows.append(
            {
                "bar_id": bar_id,
                "symbol": rng.choice(
                    ["AAA"] * 6 + SYMBOLS[:8] + UNKNOWN_SYMBOLS + [None]
                ),
                "trade_date": rng.choice(
                    [trade_date] * 20 + [rng.choice(edge_case_dates)]
                ),
                "ingestion_timestamp": datetime(2025, 1, 1)
                + timedelta(hours=12 * rng.randrange(30)),
                **rng.choice(versions),
            }
        )
    return rows + rows[:60]


def _generate_payloads(rng: random.Random) -> list[dict]:
    bodies = [
        *(json.dumps(_generate_series(rng)) for _ in range(30)),
        *_EDGE_CASE_JSON,
        json.dumps({SERIES_KEY: [1]}),
        None,
    ]
    rng.shuffle(bodies)
    return [
        {
            "id": 7 * index - 3,
            "raw_json": body,
            "data_hash": f"{index:064x}",
            "ingestion_timestamp": NOON,
        }
        for index, body in enumerate(bodies)
    ]


def _generate_responses(rng: random.Random, documents: list) -> list[dict]:
    bodies = [
        json.dumps(body, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5)
        for body in documents
    ]
    bodies += _MALFORMED_BODIES + _EDGE_CASE_JSON
    rows = [
        make_response(
            response_id,
            body,
            symbol=rng.choice(["AAA"] * 5 + SYMBOLS + UNKNOWN_SYMBOLS),
            status=rng.choice([200] * 8 + [503, None]),
            seconds=_DST_GAP_OFFSET_SECONDS
            + 600 * rng.randrange(-8, 12)
            + rng.choice([0, 0, 30, 60, 60.000001]),
        )
        for response_id, body in zip(rng.sample(range(-9, 10**5), len(bodies)), bodies)
    ]
    return rows + rows[::9]


def _generate_overview(rng: random.Random) -> dict:
    fields = {
        "Symbol": rng.choice(["AAA"] * 3 + SYMBOLS[:6] + UNKNOWN_SYMBOLS),
        "Name": rng.choice(
            ['Made-up "Ö" Corp'] * 12 + [None, "\U0001f4c8" * 255, "x" * 256]
        ),
        "Sector": rng.choice(["TECH"] * 9 + [" tech ", "None", "FOOD"]),
        "Industry": rng.choice(["CHIPS"] * 12 + ["i" * 50, "i" * 50 + " "]),
        "Exchange": "XMAIN",
        "Description": rng.choice(["It makes chips.", "It bakes bread.", "", "..."]),
        "symbol": "ignored",
    }
    return {name: value for name, value in fields.items() if rng.random() > 0.03}


def _generate_listing(rng: random.Random) -> object:
    listing = {
        "ipoDate": rng.choice(["2012-05-18", "2012-05-18", "soon", None, "d" * 51]),
        "isActivelyTrading": rng.choice([True, False, None, "true", 1, {}]),
    }
    return rng.choice(
        [[listing]] * 6
        + [[listing, {"ipoDate": "later"}], [{}], listing, [json.dumps(listing)]]
    )


def _generate_series(rng: random.Random) -> dict:
    def generate_bar() -> object:
        fields = {
            name: f"{rng.uniform(5, 9):.4f}"
            for name in ("1. open", "2. high", "3. low", "4. close")
        }
        fields[rng.choice(list(fields) + ["6. note"] * 4)] = rng.choice(
            _EDGE_CASE_PRICES
        )
        fields["5. volume"] = rng.choice(["500"] * 9 + _EDGE_CASE_VOLUMES)
        return rng.choice([fields] * 80 + [None, {}, "n/a", [1]])

    trade_dates = [
        str(FIRST_DAY + timedelta(day_offset))
        for day_offset in rng.sample(range(NUM_DAYS - 10, NUM_DAYS + 20), 12)
    ]
    symbol = rng.choice(
        ["AAA"] * 4 + SYMBOLS[:4] + SYMBOLS[-3:] + UNKNOWN_SYMBOLS + [None]
    )
    bars_by_date = {
        trade_date: generate_bar()
        for trade_date in trade_dates + rng.sample(_EDGE_CASE_DATES, 2)
    }
    metadata = {"2. Symbol": symbol, "5. Time Zone": "US/Eastern"}
    return {"Meta Data": metadata, SERIES_KEY: rng.choice([bars_by_date] * 9 + [{}])}
