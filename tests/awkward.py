"""Small input tables covering edge cases: ties, nulls, duplicates and unusual text.

All data is synthetic, and the malformed lines and numbers are intentional.
"""

import json
import random
from datetime import date, timedelta
from pathlib import Path

from tests.builders import (
    LEMMAS,
    LEXICON,
    NOW,
    STOP_WORDS,
    make_price_response,
    parse_datetime,
    entry,
    make_raw_post,
    scored,
    write_tables,
)
from tickertone.sources.dumps import PRICE_LABELS

TICKERS = ["ZORV", "ACME", "QRS.B", "QRS", "Y", "SOON", "ÉCO"]

_TEXT_FRAGMENTS = [
    *TICKERS,
    *"ZORV ZORV $zorv Zorv's ZORVX ZOZORVRV qrs.b QRS.BX QRS.B_ $QRS.B$Y soon éco $NEW $new.a $40 $TOOLONG".split(),
    *"good GOOD good! (great) love gains :) bad BAD terrible hate very really slightly not never but BUT".split(),
    *"isn't ISN'T shouldn't've it’s we'll_ bought Shares theirs monday leaves".split(),
    *"the a I Q2 2x ?? ! !!!!! ???? ...".split(),
    *"https://example.com/ZORV seehttp://example.com HTTP://LOUD http:// café café акции 주식 🚀 🚀🚀 𝐀𝐁1".split(),
    "Acme Tools",
    "acme",
    "tools",
]
_SEPARATORS = [" "] * 8 + [
    "  ",
    "\t",
    "\n",
    "\n\n",
    "\r\n",
    " ",
    "\x0b",
    ". ",
    "! ",
    ",",
]

# Post ages relative to the run time, at and around the search range boundaries and inside a DST gap.
_POST_AGES_SECONDS = [
    -1,
    0,
    3599,
    3600,
    86_400,
    604_799,
    604_800,
    1_891_800,
    2_592_000,
    31_535_999,
    31_536_000,
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    return write_tables(
        data_dir,
        raw_posts=_generate_raw_posts(rng),
        scored_posts=_generate_scored_posts(rng),
        raw_prices=_generate_raw_prices(rng),
        watchlist=_generate_watchlist(),
        search_requests=_generate_search_requests(rng),
        post_dumps=_generate_dump_rows(rng, _generate_post_lines(rng)),
        price_dumps=_generate_dump_rows(rng, _generate_price_lines(rng)),
        post_labels=_generate_post_labels(rng),
        lexicon=[
            *LEXICON,
            *LEXICON[:3],
            {"kind": "valence", "word": "good", "weight": 1.0},
            {"kind": "valence", "word": "Tools", "weight": 1.0},
            {"kind": "valence", "word": "slightly", "weight": 0.5},
            {"kind": "valence", "word": "🚀🚀", "weight": 2.5},
            {"kind": "valence", "word": "never", "weight": 0.0},
            {"kind": "negator", "word": "really", "weight": -0.5},
        ],
        stop_words=[*STOP_WORDS, *STOP_WORDS[:2], {"word": "Tools"}],
        lemmas=[
            *LEMMAS,
            *({"word": "leaves", "lemma": lemma} for lemma in ("leave", "leaf")),
            {"word": "theirs", "lemma": "they"},
        ],
    )


def _random_text(rng: random.Random, max_fragments: int) -> str:
    return "".join(
        rng.choice(_TEXT_FRAGMENTS) + rng.choice(_SEPARATORS)
        for _ in range(rng.randint(0, max_fragments))
    )[:-1]


def _sample_with_outliers(
    rng: random.Random, default: object, *outliers: object
) -> object:
    return default if rng.random() < 0.92 else rng.choice(outliers)


def _generate_raw_posts(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(450):
        age_seconds = rng.choice(_POST_AGES_SECONDS)
        for hour in rng.sample(range(0, 24 * 5, 6), rng.choice([1, 1, 2, 4])):
            row = make_raw_post(
                f"p{i}",
                _sample_with_outliers(rng, _random_text(rng, 9), None, " "),
                created=str(
                    NOW
                    - timedelta(
                        seconds=_sample_with_outliers(
                            rng, age_seconds, *_POST_AGES_SECONDS
                        )
                    )
                ),
                fetched=str(
                    parse_datetime("2024-02-28")
                    + timedelta(hours=hour, microseconds=rng.choice([0, 0, 120_000]))
                ),
                selftext=_sample_with_outliers(
                    rng, _random_text(rng, 25), None, "[removed]", "[deleted]"
                ),
                **{
                    name: _sample_with_outliers(
                        rng, rng.randint(0, 3), None, -4, 2**31, 2**31 - 1, -(2**31) - 1
                    )
                    for name in ("ups", "downs", "num_comments")
                },
                subreddit=_sample_with_outliers(
                    rng, {"display_name": "stocks"}, None, {"display_name": None}
                ),
                author=_sample_with_outliers(
                    rng, {"name": rng.choice("abc")}, None, {"name": None}
                ),
                stickied=_sample_with_outliers(rng, False, True, None),
                is_self=_sample_with_outliers(rng, True, False, None),
            )
            rows += [row] * _sample_with_outliers(rng, 1, 3)
    return rows


def _generate_scored_posts(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(700):
        day = parse_datetime("2023-10-25") + timedelta(
            days=rng.choice([rng.randrange(66), rng.randrange(66), 11, 40])
        )
        created = day + timedelta(
            minutes=rng.choice([0, 30, 60, 90, 91, 150, 1439]),
            microseconds=_sample_with_outliers(rng, 0, 1),
        )
        title = rng.choice([_random_text(rng, 8), "Buy  NOW", " buy\tnow ", " "])
        for stock in rng.sample(
            [*TICKERS, "ZORV", " zorv", "acme", ""], rng.choice([1, 1, 2])
        ):
            for _ in range(rng.choice([1, 2, 4])):
                row = scored(
                    f"s{i}",
                    stock,
                    created=str(
                        created - timedelta(days=_sample_with_outliers(rng, 0, 1, 40))
                    ),
                    saved=str(day + timedelta(days=rng.choice([1, 2, 2, 3, 30]))),
                    title=_sample_with_outliers(rng, title, _random_text(rng, 5)),
                    text=_sample_with_outliers(
                        rng, _random_text(rng, 5), None, ' "a",\\b\r\n '
                    ),
                    upvote=_sample_with_outliers(
                        rng, rng.randint(0, 3), -2, 2**31 - 1, -(2**31)
                    ),
                    comments=rng.randint(0, 2),
                    subreddit=rng.choice(["stocks", "Stocks", None]),
                    author_name=rng.choice(["ann", "Ann", "bo", "cy", "", None]),
                    compound=rng.choice(
                        [0.0, 0.05, -0.05, 0.0499, round(rng.uniform(-1, 1), 4)]
                    ),
                )
                rows += [row] * _sample_with_outliers(rng, 1, 2)
    return rows


def _generate_price_series(rng: random.Random) -> list[dict]:
    days = (date(2023, 10, 20) + timedelta(days=offset) for offset in range(80))
    holiday_start = rng.randrange(1, 22)
    entries = []
    for day in (
        day
        for day in days
        if day.weekday() < 5 and not holiday_start <= day.day < holiday_start + 6
    ):
        overrides = {
            name: rng.choice(
                [
                    "None",
                    "NaN",
                    "1,204.50",
                    None,
                    " 1",
                    "1\n",
                    "1.",
                    "0",
                    "-0.5",
                    "3000000000.9",
                ]
            )
            for name in rng.sample(list(PRICE_LABELS), _sample_with_outliers(rng, 0, 1))
        }
        raw_date = _sample_with_outliers(
            rng, str(day), None, "2023-02-30", f"{day} 16:00", "2023-1-05", "2023-11-01"
        )
        entries.append(
            entry(
                raw_date,
                rng.choice(["10", "10.00", f"{rng.uniform(9, 11):.2f}"]),
                **overrides,
            )
        )
    return entries[::-1]


def _generate_raw_prices(rng: random.Random) -> list[dict]:
    series = [
        (symbol, [*_generate_price_series(rng), None])
        for symbol in [*TICKERS, *TICKERS[:4], " zorv", "OFFL", "OFFL"]
    ]
    series += [("ACME", []), ("ACME", None), ("NONE", []), ("none", None)]
    rng.shuffle(series)
    fetch_dates = ["2024-03-17", "2024-03-24", "2024-03-31"]
    return [
        make_price_response(response_id, entries, symbol, rng.choice(fetch_dates))
        for response_id, (symbol, entries) in enumerate(series)
    ]


def _generate_watchlist() -> list[dict]:
    edge_cases = [
        (" acme ", "Acme Tools"),
        ("ACME", "acme"),
        ("Y", "ACME, tools"),
        ("NONE", "?!"),
        ("MUTE", ""),
        ("  ", "Tools"),
        (None, "Tools"),
    ]
    return [
        {"ticker": ticker, "name": name}
        for ticker, name in [*((ticker, None) for ticker in TICKERS), *edge_cases]
    ]


def _generate_search_requests(rng: random.Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "requested_at": NOW,
            "ticker": _sample_with_outliers(
                rng,
                rng.choice(["ZORV", " zorv", "QRS.B", "good"]),
                None,
                " ",
                "UNHEARD",
                "$ZORV",
            ),
            "post_limit": _sample_with_outliers(
                rng, rng.choice([1, 5, 1000]), None, 0, 1001
            ),
            "sort_method": _sample_with_outliers(
                rng,
                rng.choice([None, "new", "top", "hot", "comments", "relevance"]),
                "NEW",
                "",
            ),
            "time_range": _sample_with_outliers(
                rng,
                rng.choice([None, "all", "hour", "day", "week", "month", "year"]),
                "decade",
            ),
        }
        for request_id in range(150)
    ]


def _generate_post_lines(rng: random.Random) -> list[str]:
    invalid_overrides = [
        {"id": 5},
        {"id": None},
        {"created_utc": "1"},
        {"title": 1},
        {"ups": 1.5},
        {"ups": "1"},
        {"stickied": 0},
        {"author": "x"},
        {"subreddit": []},
    ]
    lines = []
    for i in range(150):
        record = make_raw_post(
            f"d{i % 60}",
            rng.choice([None, "", _random_text(rng, 3)]),
            flair={"tags": [1]},
        )
        record = dict(rng.sample(list(record.items()), len(record))) | rng.choice(
            [{}, {}, {}, rng.choice(invalid_overrides)]
        )
        dropped_fields = ("fetched_at", _sample_with_outliers(rng, None, *record))
        lines.append(
            json.dumps(
                {
                    name: value
                    for name, value in record.items()
                    if name not in dropped_fields
                },
                ensure_ascii=i % 2 == 0,
            )
        )
    return lines


def _generate_price_lines(rng: random.Random) -> list[str]:
    def generate_daily_prices() -> dict:
        return {
            day["trade_date"]
            or "": {label: day[name] for name, label in PRICE_LABELS.items()}
            for day in _generate_price_series(rng)[:12]
        }

    records = [
        {"symbol": symbol, "series": generate_daily_prices()}
        for symbol in ("ACME", " acme", "ZORV", 5, None)
    ]
    return [
        json.dumps(record)
        for record in [
            *records,
            {"symbol": "A", "series": {}},
            {"symbol": "B", "series": []},
            {"symbol": "C"},
        ]
    ]


def _generate_dump_rows(rng: random.Random, lines: list[str]) -> list[dict]:
    valid_json = lines[0]
    malformed_lines = [
        None,
        "",
        " \t",
        "[]",
        "null",
        "<html>",
        "{}",
        valid_json[:-1],
        f"[{valid_json}]",
        f"{valid_json} x",
        f"{valid_json},{valid_json}",
        f"{valid_json}]}}",
    ]
    file_names = ["a.jsonl", "007", "b c+d%20=.jsonl", "_late.jsonl"]
    rows = []
    for line_id, line in enumerate(
        [*lines, *lines[:3], f" {valid_json} ", *malformed_lines]
    ):
        file_index = rng.randrange(len(file_names))
        rows.append(
            {
                "line_id": line_id,
                "file_name": file_names[file_index],
                "landed_at": NOW - timedelta(days=file_index),
                "line": line,
            }
        )
    return rows


def _generate_post_labels(rng: random.Random) -> list[dict]:
    labels = ["negative", "neutral", "positive", "positive", "unsure", "Positive", None]
    return [
        {
            "label_id": label_id,
            "post_id": f"p{rng.randrange(500)}",
            "label": rng.choice(labels),
            "labelled_at": NOW + timedelta(days=rng.randrange(2)),
        }
        for label_id in range(600)
    ]
