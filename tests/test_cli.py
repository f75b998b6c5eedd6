from datetime import UTC, datetime, timedelta

import pytest

from tickertone.cli import build_parser, main
from tickertone.sources.warehouse import Warehouse


def test_ticker_sentiment_runs_from_cli(spark, sample_dir, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = str(tmp_path / "result")
    options = "--ticker zorv --limit 5 --sort-method top --time-range week --run-time 2024-03-01T02:00+02:00".split()
    main(
        [
            "ticker_sentiment",
            sample_dir,
            "--warehouse-dir",
            warehouse_dir,
            "--output",
            output_dir,
            *options,
        ]
    )
    rows = spark.read.parquet(output_dir).collect()
    assert (
        0 < len(rows) <= 5
        and len(rows) == Warehouse(spark, warehouse_dir).history.read().count()
    )
    assert all(
        row.saved_dt_utc == datetime(2024, 3, 1)
        and row.created_utc > datetime(2024, 2, 23)
        for row in rows
    )


def test_run_time_defaults_to_now():
    run_time = build_parser().parse_args(["monitor_watchlist", "inputs"]).run_time
    assert datetime.now(UTC) - run_time < timedelta(minutes=1)


def test_invalid_limit_exits_with_usage_error(spark, sample_dir, capsys):
    with pytest.raises(SystemExit):
        main(["ticker_sentiment", sample_dir, "--ticker", "ACME", "--limit", "5000"])
    assert "limit must be" in capsys.readouterr().err


def test_ticker_sentiment_requires_ticker(capsys):
    with pytest.raises(SystemExit):
        main(["ticker_sentiment", "inputs"])
    assert "--ticker" in capsys.readouterr().err
