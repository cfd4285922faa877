"""End-to-end CLI tests, from warehouse initialization to report generation."""

import uuid

import pytest

from feedhouse import cli
from feedhouse.warehouse.tables import RAW_PAGES
from tests.support import page, create_table_df


@pytest.fixture
def command(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args):
        # Use a unique prefix so each invocation starts with an empty catalog, as a new process would.
        prefix = f"cli_{uuid.uuid4().hex}_"
        options = ["--warehouse", str(tmp_path / "warehouse"), "--prefix", prefix]
        cli.main([*options, *(arg.replace("$", prefix) for arg in args)])
        return capsys.readouterr().out

    return run_cli


def test_builds_report_from_raw_pages(spark, tmp_path, command):
    coin = {"id": "acoin", "symbol": "ac", "name": "A Coin"}
    quote = {
        **coin,
        "current_price": 2.5,
        "market_cap_rank": 1,
        "last_updated": "2026-01-01T12:00:00Z",
    }
    pages = [
        page(1, "/coins/list", [coin], "2026-01-01"),
        page(2, "/coins/markets", [quote], "2026-01-01"),
    ]
    pages += [page(3, "/hot", {"coins": [coin]}, "2026-01-01")]
    create_table_df(spark, RAW_PAGES, pages).write.parquet(
        str(tmp_path / "data" / "raw_pages.parquet")
    )
    assert "2191" in command("init", "--data", str(tmp_path / "data"))
    command("ingest", "trending_coins", "--set", "endpoint=/hot")
    assert command("refresh", "--since", "2999-01-01") == "added 0 facts\n"
    assert command("refresh") == "added 1 facts\n"
    query = (
        "SELECT name, avg_price FROM $analytics.v_weekly_performance WHERE year = :year"
    )
    assert "|A Coin|2.5 " in command("sql", query, "--param", "year=2026")
    summary = command("report", "market", str(tmp_path / "report")).split()
    assert summary[summary.index("trending_rows") + 2] == "1" and summary[-1] == "acoin"
    assert len(list((tmp_path / "report").iterdir())) == 12


@pytest.mark.parametrize(
    "setting", ["nonsense", "colour=red", "target=nowhere", "pagination_type=keyset"]
)
def test_invalid_setting_exits_with_usage_error(command, setting):
    with pytest.raises(SystemExit):
        command("ingest", "coin_list", "--set", setting)
