"""All input lines in these tests are synthetic, and the malformed ones are intentional."""

import json
import os

import pytest

from tests.builders import (
    LEXICON,
    parse_datetime,
    column,
    entry,
    make_df,
    make_watchlist_df,
)
from tickertone.jobs.dumps import load_post_dumps, load_price_dumps, score_post_dumps
from tickertone.sources.dumps import (
    PRICE_LABELS,
    land_lines,
    parse_post_lines,
    read_lines,
)

GOOD = '{"id": "a", "created_utc": 1}'

EXPECTED_STATUSES = {
    GOOD: "good",
    '{"created_utc": 1.5e9, "id": "", "author": {}, "ups": null, "extra": [1, {"id": 2}]}': "good",
    '{"id": "a", "created_utc": 1, "ups": 9223372036854775807}': "good",
    '{"id": "a", "created_utc": 1, "_seal": "text", "records": 1, "corrupt": []}': "good",
    '{"id": "a", "created_utc": 1, "author": {"name": "ann", "flair": 1, "flair": 2}}': "good",
    '{"id": "a", "created_utc": 1, "ups": 9223372036854775808}': "invalid",
    '{"id": "a", "created_utc": 1, "ups": 1.0}': "invalid",
    '{"id": "a", "created_utc": 1, "title": {"text": "x"}}': "invalid",
    '{"id": "a", "created_utc": "1"}': "invalid",
    '{"id": 1, "created_utc": 1}': "invalid",
    '{"ID": "a", "created_utc": 1}': "invalid",
    "{}": "invalid",
    '{"id": "a", "created_utc": NaN}': "malformed",
    "{'id': 'a', 'created_utc': 1}": "malformed",
    '{"id": "a", "created_utc": 1,}': "malformed",
    '{"id": "a", "created_utc": 1, "extra": nope}': "malformed",
    f"{GOOD}{GOOD}": "malformed",
    f"{GOOD},{GOOD}": "malformed",
    f"{GOOD}]}} trailing": "malformed",
    f"[{GOOD}]": "malformed",
    '"text"': "malformed",
    "null": "malformed",
    " \t": "blank",
    None: "blank",
}


def test_line_statuses(spark):
    expected = EXPECTED_STATUSES | {
        GOOD[:end]: "malformed" for end in range(1, len(GOOD))
    }
    lines_df = make_df(spark, "post_dumps", [{"line": line} for line in expected])
    assert (
        dict(parse_post_lines(lines_df).select("line", "status").collect()) == expected
    )


def test_landed_lines_preserve_file_name(spark, tmp_path):
    file_names = ["plain.jsonl", "007", "a b+c%20=é#.jsonl", "_hidden"]
    rows = [
        {"line_id": line_id, "file_name": name, "line": name}
        for line_id, name in enumerate(file_names)
    ]
    land_lines(make_df(spark, "post_dumps", rows), str(tmp_path))
    assert dict(read_lines(spark.read, str(tmp_path)).collect()) == dict(
        zip(file_names, file_names)
    )


def test_bad_post_lines_are_quarantined_with_file_name_and_raw_text(
    tmp_path, warehouse
):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "day 1.jsonl").write_text(f"{GOOD}\n\n<html>\n{GOOD}\n{{}}\n")
    assert column(load_post_dumps(str(tmp_path / "inbox"), warehouse), "id") == [
        "a",
        "a",
    ]
    quarantined = warehouse.quarantine("post_lines").read().collect()
    assert sorted(quarantined) == [
        ("day 1.jsonl", "<html>", "malformed"),
        ("day 1.jsonl", "{}", "invalid"),
    ]


def test_price_loads_are_idempotent_and_quarantine_invalid_lines_and_entries(
    tmp_path, warehouse
):
    bar = {label: entry(None)[name] for name, label in PRICE_LABELS.items()}
    series = {
        "2024-01-02": bar,
        "2024-02-30": bar,
        "2024-01-03": bar | {"1. open": 10},
        "2024-01-04": None,
    }
    (tmp_path / "inbox").mkdir()
    lines = json.dumps({"symbol": "ACME", "series": series}) + '\n{"notice": 1}'
    for name, expected_count in (("first", 1), ("first", 1), ("second", 2)):
        (tmp_path / "inbox" / f"{name}.jsonl").write_text(lines)
        assert (
            load_price_dumps(str(tmp_path / "inbox"), warehouse).count()
            == expected_count
        )
    assert warehouse.prices.read().count() == 2
    assert (
        column(warehouse.quarantine("price_lines").read(), "line")
        == ['{"notice": 1}'] * 2
    )
    quarantined_df = (
        warehouse.quarantine("dumped_price_entries")
        .read()
        .filter("file_name = 'first.jsonl'")
    )
    assert sorted(column(quarantined_df, "problem")) == [
        "bad_date",
        "bad_number",
        "bad_number",
    ]


def make_post_line(post_id: str, **overrides) -> str:
    counters = dict.fromkeys(("ups", "downs", "num_comments"), 1)
    return json.dumps(
        {"id": post_id, "created_utc": 1, "title": "ACME is good", "is_self": True}
        | counters
        | overrides
    )


def test_landed_files_are_loaded_into_history_regardless_of_age(
    spark, tmp_path, words, warehouse
):
    files = {
        "2024-03-01": [
            make_post_line("a", created_utc=1.0000006),
            make_post_line("ancient", created_utc=-1e300),
            "{",
        ],
        "2020-01-01": [
            make_post_line("b"),
            make_post_line("b"),
            make_post_line("uncounted", ups=None),
            make_post_line("c", stickied=True),
        ],
    }
    (tmp_path / "inbox").mkdir()
    for day, lines in files.items():
        (tmp_path / "inbox" / day).write_text("\n".join(lines))
        os.utime(
            tmp_path / "inbox" / day, (0, parse_datetime(f"{day}T00:00Z").timestamp())
        )
        score_post_dumps(
            str(tmp_path / "inbox"), make_watchlist_df(spark, "ACME"), words, warehouse
        )
    assert sorted(
        warehouse.history.read()
        .select("post_id", "created_utc", "saved_dt_utc")
        .collect()
    ) == [
        (
            "a",
            parse_datetime("1970-01-01T00:00:01.000001"),
            parse_datetime("2024-03-01"),
        ),
        *[("b", parse_datetime("1970-01-01T00:00:01"), parse_datetime("2020-01-01"))]
        * 2,
    ]
    assert sorted(
        column(warehouse.quarantine("unusable_dumped_posts").read(), "id")
    ) == ["ancient", "uncounted"]
    assert column(warehouse.quarantine("scored_post_lines").read(), "line") == ["{"]
