"""A small dataset of edge cases that still satisfy the tables' data contracts.

All data, including the malformed response bodies, is synthetic.
"""

import json
import math
import random
from datetime import date

from tests.builders import at, closing_time, jan, listing, quote, refined_row, response

# Includes case and whitespace variants, an empty ticker, and two that sort differently in UTF-16.
COINS = (
    *(
        "BTC",
        "ETH",
        "USDT",
        "DOGE",
        "btc",
        "ETH ",
        " eth",
        "",
        "A.B",
        "Ä",
        "ä",
        "Ａ",
        "🚀",
    ),
    *(f"C{index}" for index in range(7)),
)
MISSING_DAYS = {jan(-20), jan(2), jan(3)}


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "refined_rates": _generate_refined_rows(rng),
        "raw_rates": _generate_quotes(rng),
        "raw_coins": _snapshots(rng),
        "rate_responses": _responses(rng, "rates"),
        "coin_responses": _responses(rng, "crypto"),
    }


def _maybe_corrupt(rng: random.Random, value: float) -> float | None:
    return (
        rng.choice([None, 0.0, -1.0, value * 10, value / 10])
        if rng.random() < 0.06
        else value
    )


def _generate_refined_rows(rng: random.Random) -> list[dict]:
    days = [
        jan(day_number)
        for day_number in range(-55, 14)
        if jan(day_number) not in MISSING_DAYS
    ]
    market_returns = {day: rng.gauss(0, 0.05) for day in days}
    rows = []
    for index, coin in enumerate(COINS):
        start, end = (
            (0, len(days)) if index % 3 else sorted(rng.sample(range(len(days) + 1), 2))
        )
        rate = 10.0 ** rng.randint(-4, 4)
        for day in days if coin == "BTC" else days[start:end]:
            is_constant = coin == "USDT" or (coin == "C1" and day > jan(-10))
            rate *= (
                1
                if is_constant
                else math.exp(
                    market_returns[day] + rng.gauss(0, 0.01 * (index % 5 + 1))
                )
            )
            cap = rng.choice(
                [1e7, 1e9, 5e8, 3e3, 1e12 * rng.random(), 1e9 * rng.random()]
            )
            measures = {
                "high": rate * 1.1,
                "low": rate * 0.95,
                "vol": cap * rng.random(),
            }
            measures |= {"cap": cap, "sup": float(rng.randint(1, 4))}
            dirty_measures = {
                name: _maybe_corrupt(rng, value) for name, value in measures.items()
            }
            if day == jan(5) or (day == jan(7) and index > 3):
                dirty_measures["cap"] = None
            if rng.random() > 0.04:
                reported_rate = rate if index % 2 == 0 else _maybe_corrupt(rng, rate)
                rows.append(refined_row(coin, day, reported_rate, **dirty_measures))
    rows.append(refined_row("LONELY", jan(11), None))
    depeg_rates = {
        days[0]: 0.9,
        days[9]: 1.05,
        days[10]: None,
        days[11]: 0.95,
        days[-1]: 1.2,
    }
    rows.extend(refined_row("PEGGED", day, depeg_rates.get(day, 1.001)) for day in days)
    return rows


def _generate_quotes(rng: random.Random) -> list[dict]:
    """Generate quotes on a coarse time grid, so many are tied, 30 minutes apart or a day apart."""
    days = [jan(-3), jan(9), jan(10), jan(11), jan(12), jan(15)]
    jitter_seconds = [0, 0, 0, 1e-6, -1e-6, 0.5, 899]
    rows = []
    for quote_id in rng.sample(range(-2_000_000, 6_000_000), 1_500):
        coin = "BTC" if rng.random() < 0.35 else rng.choice([*COINS[1:], "UNLISTED"])
        day = rng.choice(days[1:4] if coin == "BTC" else days)
        timestamp = at(
            day,
            rng.choice([0, 0.5, 1, 6, 6.5, 7.25, 12, 23.5]),
            rng.choice(jitter_seconds),
        )
        if rng.random() < 0.1:
            timestamp = closing_time(day)
        rate = rng.choice([1.0, 1.1, 0.9, 1 + rng.random() / 4])
        measures = {"rate": rate, "high": 1.2, "low": 0.9, "vol": 5.0, "sup": 100.0}
        measures["cap"] = rng.choice([100.0, rate * 100])
        row = quote(
            quote_id,
            coin,
            timestamp,
            **{k: _maybe_corrupt(rng, v) for k, v in measures.items()},
        )
        row["loaded_at"] = at(
            timestamp.date(), rng.choice([1, 1.5, 25, 200]), rng.choice(jitter_seconds)
        )
        for column in ("timestamp", "date", "dt_partition", "target", "rates"):
            if rng.random() < 0.02:
                row[column] = None
        rows.extend([row] * rng.choice([1, 1, 1, 1, 2, 3]))

    # With a null timestamp, a row's partition is not guaranteed to match its date.
    mismatched_row = quote(7_000_000, "ETH", at(jan(12), 3))
    mismatched_row |= {"timestamp": None, "dt_partition": jan(11)}
    rows.extend([mismatched_row, *[quote(7_000_001, "DOGE", at(jan(10), 5))] * 700])
    for rate, boundary_id in enumerate(
        (-(2**63), -(2**63) + 1, 2**63 - 2, 2**63 - 1), start=1
    ):
        rows.append(quote(boundary_id, COINS[rate % 2], at(jan(10), 6), rate))
    rng.shuffle(rows)
    return rows


def _snapshots(rng: random.Random) -> list[dict]:
    rows = []
    for day in (jan(-40), jan(-30), jan(-20), jan(1), jan(4), jan(8), jan(11)):
        for index, coin in enumerate([*COINS[:-2], "ONLY LISTED", "doge"]):
            if rng.random() < 0.25:
                continue
            icons = [f"icon{index}"] * 12 + [f"icon{index + 1}", "", None]
            names = ["Coin"] * 8 + ["coin", "Coin ", "", None, 'Line\nbreak "é"']
            row = listing(coin, day, name=rng.choice(names), icon_url=rng.choice(icons))
            if rng.random() < 0.05:
                row["crypto_info"] = None
            rows.extend([row] * rng.choice([1, 1, 2]))
    return rows


def _responses(rng: random.Random, map_field: str) -> list[dict]:
    rows = []
    for response_id in rng.sample(range(10_000), 160):
        day = jan(rng.randint(12, 17))
        status = rng.choice([200] * 6 + [None, 429, 503])
        row = response(
            response_id,
            day,
            _generate_body(rng, day, map_field),
            rng.randint(0, 3),
            status,
        )
        rows.append(row | {"fetched_at": at(day, rng.choice([24, 24.5, 25, 30]))})
    return rows


def _generate_body(rng: random.Random, day: date, map_field: str) -> str | None:
    def generate_entry() -> str:
        if map_field == "crypto":
            name = rng.choice(["", " é🚀", None, 'a"b'])
            fields = {"symbol": "S", "name": name, "decimals": 8}
        else:
            rate = rng.choice(
                [1, 2.5, 1e-7, -0.0, 10**20] * 4 + ["1.5", "NaN", "", True, [1], {}]
            )
            fields = {
                "rate": rate,
                "high": None,
                "vol": 12,
                rng.choice(["cap", "Cap"]): 3,
            }
        return json.dumps(rng.choice([fields] * 20 + [None, None, {}, 3, "{}", []]))

    tickers = rng.choices(COINS[:13], k=rng.choice([0, 1, 3, 3, 5]))
    pairs = (
        f"{json.dumps(coin, ensure_ascii=rng.random() < 0.5)}: {generate_entry()}"
        for coin in tickers
    )
    epoch_seconds = int(closing_time(day).timestamp()) + rng.choice(
        [0, 0, 0, 1, -86_400]
    )
    fields = {
        "success": rng.choice(["true"] * 12 + ["false", '"true"', "1", "null"]),
        "timestamp": rng.choice(
            [str(epoch_seconds)] * 12
            + [f"{epoch_seconds}.0", f'"{epoch_seconds}"', "null"]
        ),
        "target": '"USD"',
        map_field: rng.choice(
            ["{" + ",\n".join(pairs) + "}"] * 12 + ["null", "[]", '""', "7"]
        ),
        rng.choice(["archived", "Success", "error"]): rng.choice(
            ["null", '{"deep": {"er": 1}}']
        ),
    }
    body = (
        "{"
        + ", ".join(f'"{k}": {v}' for k, v in fields.items() if rng.random() > 0.05)
        + "}"
    )
    malformed_bodies = [
        None,
        "",
        " ",
        "<html>",
        "null",
        body[:-1],
        body + "}",
        body * 2,
        f"[{body}]",
    ]
    return rng.choice(malformed_bodies) if rng.random() < 0.15 else body
