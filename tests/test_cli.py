from __future__ import annotations

from datetime import date

import pytest

from clickpath import cli
from clickpath.jobs import JOBS
from clickpath.sources.tables import Table
from tests.made_up import event


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_report_is_written_to_table_named_after_job(
    spark, inputs, tmp_path, out, capsys
):
    config_path = tmp_path / "shop.json"
    config_path.write_text('{"page_rules": [["/a", "article"]]}')
    dir_args = ["--data-dir", inputs(ga4_events=[event()]), "--out-dir", out]
    cli.main(
        ["page_type_traffic", *dir_args, "--shop", str(config_path), "--show", "1"]
    )
    report_df = Table(spark, f"{out}/page_type_traffic").read()
    assert report_df.select("page_type", "events").collect() == [("article", 1)]
    assert "article" in capsys.readouterr().out


def test_options_are_passed_to_job(spark, inputs, out):
    dir_args = ["--data-dir", inputs(ga4_events=[event()]), "--out-dir", out]
    cli.main(["sessions_daily_upsert", *dir_args, "--run-date", "2025-03-05"])
    table = Table(spark, f"{out}/sessions")
    assert table.notes["last_run_date"] == "2025-03-05"
    assert table.read().select("date_ist").collect() == [(date(2025, 3, 4),)]


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert JOBS[name].__doc__.split()[0] in capsys.readouterr().out
