"""Generate a small dataset that covers many edge cases.

All data is synthetic, including the deliberately malformed lines and JSON.
"""

import json
import math
import random
from pathlib import Path

from quotelytics.schema import VALUE_FIELDS
from tests.builders import (
    DAY_S,
    OPEN_S,
    line,
    make_page,
    quote,
    record,
    make_snapshot,
    write_tables,
)

_NAMES_BY_CODE = {
    "SH1": "busy",
    "SH2": "comma, inc",
    "SH3": '"quoted" name',
    "SZ1": " padded ",
    "SZ2": "Ｂusy",
    "SZ3": "shared",
    "BJ1": "shared",
    "SZ～": "back\\slash",
    "SZ\U00020000": "\U00020000 beyond the basic plane",
    "X": "halted",
}
_OPEN_TO_MIDNIGHT_S = 52_200
_MALFORMED_LINES = (
    "",
    "\r\n",
    "name,code,price,chg,pct_chg,ytd_pct,volume,amount,rate,pe,yield,cap,epoch_s",
    "a,b,12,1705023000",
    '"never closed,SH9,1,1,1,1,1,1,1,1,1,1,1705023000',
    'in"side,SH9,1e1,+1,1.,.5,12.9,--,0.5,NaN,1e999, 1,1705023000',
    '"closed"early,SH9,10,1,1,1,1,1,1,1,1,1,1705023001',
    "a,SH9,,1,1,1,1,1,1,1,1,1,1705023000",
    "a,SH9,10,1,1,1,1,1,1,1,1,1,17050230000",
    "a,SH9,10,1,1,1,1,1,1,1,1,1,1705023000,",
    'a,"",10,1,1,1,1,1,1,1,1,1,000',
    "bro\nken,SH9,1\r0,1,1,1,n/a,1,1,1,1,--,1705023002\r\n",
)
_MALFORMED_JSON = (
    None,
    "",
    "null",
    "[]",
    '"text"',
    '{"value": 5, "data": "none"}',
    '{"value": null, "data": {"list": {}}}',
    '{"value": [1,2,3,4,5,6,7,8,9,10,11,12,13], "data": {"list": [1, null, "x", {}]}}',
    '{"topic": "ticks", "partition": "0", "offset": 7, "data": {"list": []}}',
    '{"topic": "ticks", "partition": 0, "offset": 7.0}',
    '{"topic": "TICKS", "partition": 0, "offset": -3}',
    '{"topic": "TICKS", "partition": 0, "offset": 7}',
    '{"value": "cut',
    '{"value": ""} trailing',
    '{"value": ""}, 5]',
    "{'value': ''}",
)


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write all six tables with their rows in random order."""
    rng = random.Random(seed)
    tables = {
        "quotes": _generate_history(rng),
        "quote_messages": _generate_messages(rng),
        "quote_pages": _generate_pages(rng),
        "watchlist": [
            {"name": n} for n in ("busy", "busy", "shared", "padded", "", None, "none")
        ],
        **_generate_archive_and_raw_topic(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_tables(folder, **tables)


def _generate_quotes(
    rng: random.Random, start_times: list[int], num_rounds: int
) -> list[dict]:
    """Generate quotes in arrival order. One hot key has a third; some are late or lack fields."""
    price_cents = dict.fromkeys(_NAMES_BY_CODE, 1000)
    volume = dict.fromkeys(_NAMES_BY_CODE, 0)
    direction = dict.fromkeys(_NAMES_BY_CODE, 1)
    quotes = []
    for start_s in start_times:
        elapsed_s = start_s
        for _ in range(num_rounds):
            elapsed_s += rng.choice((0, 1, 3, 4, 5, 5, 6, 30, 60, 61))
            for code in rng.sample([*_NAMES_BY_CODE, *["SH1"] * 4], 12):
                if code != "X":
                    direction[code] *= rng.choices((1, -1), (8, 1))[0]
                    price_cents[code] += direction[code] * rng.choice((0, 1, 1, 2))
                    volume[code] += rng.choice(
                        (0, 100, 2000, 2000, 5000, 10_000, -3000)
                    )
                fields = quote(
                    price_cents[code] / 100, elapsed_s, code, name=_NAMES_BY_CODE[code]
                )
                fields.update(
                    volume=volume[code], turnover_rate=round(volume[code] / 1e4, 2)
                )
                quotes.append({**fields, **_random_field_defects(rng, fields)})
    return quotes


def _random_field_defects(rng: random.Random, fields: dict) -> dict:
    defects = (
        {rng.choice(VALUE_FIELDS): None},
        {rng.choice(("name", "code")): ""},
        {
            "name": (
                rng.choice(("renamed", "Busy"))
                if fields["code"] < "SZ"
                else fields["name"]
            )
        },
        {"price": rng.choice((0.0, 0.0, -1.0))},
        {"volume": 0},
        {"epoch_s": 0},
        {"epoch_s": fields["epoch_s"] - rng.choice((2, 3, 7, 27, 32, 33, DAY_S))},
    )
    return rng.choice(defects) if rng.random() < 0.1 else {}


def _generate_history(rng: random.Random) -> list[dict]:
    start_times = [day * DAY_S for day in range(10)] + [
        10 * DAY_S + _OPEN_TO_MIDNIGHT_S - 40
    ]
    quotes = _generate_quotes(rng, start_times, 12)
    quotes += [quote(20 + n / 100, 3 * DAY_S + n // 9, "SH4") for n in range(600)]
    quotes += [quote(10.5, 4 * DAY_S + 20, "SH1", name="busy")] * 700
    for fields in rng.sample(quotes[:1500], 40):
        column = rng.choice(
            ("price", "amount", "turnover_rate", "pe_ttm", "market_cap")
        )
        fields[column] = rng.choice((math.nan, math.inf, -math.inf))
    quotes += [quote(math.nan, 0, "SH5")] * 2
    # Sequence numbers range from negative to larger than a double can represent exactly.
    return [
        {**fields, "seq": (n - 99) * (2**44 + 1)} for n, fields in enumerate(quotes)
    ]


def _generate_lines(rng: random.Random, quotes: list[dict]) -> list[tuple[int, str]]:
    """Return a (timestamp, line) pair per quote, with malformed lines inserted at random."""
    lines = [(max(fields["epoch_s"], OPEN_S), line(fields)) for fields in quotes]
    for text in _MALFORMED_LINES:
        lines.insert(rng.randrange(len(lines)), (OPEN_S, text))
    return lines


def _generate_messages(rng: random.Random) -> list[dict]:
    start_times = [12 * DAY_S, 12 * DAY_S + _OPEN_TO_MIDNIGHT_S - 90, 14 * DAY_S]
    messages = []
    for n, (epoch_s, text) in enumerate(
        _generate_lines(rng, _generate_quotes(rng, start_times, 25))
    ):
        origin = {"topic": "ticks", "partition": n % 2, "offset": 2**60 - 200 + n // 2}
        envelope = (
            {**origin, "value": text} if rng.random() < 0.8 else {"value": text + "\n"}
        )
        messages.append((epoch_s + rng.random() * 3, json.dumps(envelope)))
        if rng.random() < 0.03:
            messages.append((epoch_s, rng.choice(messages)[1]))
    for text in _MALFORMED_JSON:
        messages.insert(rng.randrange(len(messages)), (OPEN_S, text))
    messages.append((OPEN_S, "the last message is no envelope"))
    return [
        record(2**55 + 3 * n, text, epoch_s)
        for n, (epoch_s, text) in enumerate(messages)
    ]


def _generate_archive_and_raw_topic(rng: random.Random) -> dict[str, list[dict]]:
    snapshot_rows, payloads = [], [None, b"", b"\xff\xfe", b"\xed\xa0\x80", b"\xc0\xaf"]
    for start_s, day in ((0, "2024-01-12"), (DAY_S, "2024-01-13")):
        lines = [
            text
            for _, text in _generate_lines(rng, _generate_quotes(rng, [start_s], 20))
        ]
        payloads += [text.encode() for text in lines if rng.random() < 0.95]
        round_sizes = {
            1: 12,
            2: 3,
            3: 120,
            9: 12,
            10: 5,
            11: 40,
            10**17: 12,
            10**17 + 1: 40,
        }
        for round_no, size in round_sizes.items():
            snapshot_rows += make_snapshot(lines[:size], round_no, day)
            lines = lines[size:]
        snapshot_rows += make_snapshot(["<html>busy</html>"], 5, day)
    for path in (
        "2024-01-12/stock_2024-01-12_01th.txt",
        "2024-01-12/stock_2024-01-13_1th.txt",
        "2024-02-30/stock_2024-02-30_1th.txt",
        "2024-01-12/stock_2024-01-12_1th.txt\n",
        "notes.txt",
    ):
        snapshot_rows.append({"file_path": path, "line_no": 1, "line": line(quote())})
    records = [
        record(4000 + n // 3, payload, OPEN_S + n, partition_id=n % 3)
        for n, payload in enumerate(payloads)
    ]
    return {
        "snapshot_lines": snapshot_rows,
        "raw_messages": records + rng.sample(records, 20),
    }


def _generate_pages(rng: random.Random) -> list[dict]:
    pages = []
    for round_no, elapsed_s in (
        (1, 0),
        (2, 5),
        (10, 9),
        (11, _OPEN_TO_MIDNIGHT_S - 1),
        (1, DAY_S),
    ):
        quotes = _generate_quotes(rng, [elapsed_s], 2)
        string_valued_quote = {
            **quotes[0],
            "price": "10.50",
            "volume": "1200.7",
            "amount": "--",
            "chg": "",
        }
        pages.append(
            make_page([*quotes[:15], string_valued_quote], round_no, 0, elapsed_s)
        )
        equivalent_quote = {
            **string_valued_quote,
            "price": 10.5,
            "volume": 1200,
            "amount": True,
            "chg": None,
        }
        pages.append(
            make_page([equivalent_quote, *quotes[10:]], round_no, 1, elapsed_s + 1)
        )
    for n, body in enumerate(_MALFORMED_JSON):
        pages.append(
            {"round_no": n % 4, "page": 2 + n, "epoch_s": OPEN_S + n, "body": body}
        )
    return pages + rng.sample(pages, 6)
