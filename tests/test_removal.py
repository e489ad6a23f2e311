"""Retention and erasure: which rows are removed or retained, and which files may be deleted."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pytest

from clickpath.functions.times import DAY
from clickpath.plans import upkeep
from clickpath.plans.upkeep.erasure import PERSONAL_DATA_TABLES
from clickpath.sources import files
from clickpath.sources.tables import Table
from tests.compare import assert_same_rows
from tests.made_up import NOON, event, make_stored_session
from tests.stops import stopping_at_commit

OLD, KEPT = date(2025, 3, 4), date(2025, 3, 5)
ONE_DAY_RETENTION = {"run_date": date(2025, 3, 6), "days_kept": 1}


def test_retention_expires_old_days_and_deletes_only_owned_files_after_grace_period(
    spark, inputs, tmp_path, out
):
    rows = [
        event(),
        event(NOON + DAY),
        event(NOON + DAY, user=None, shard_date=date(2025, 3, 6)),
    ]
    data = inputs(ga4_events=rows)
    with stopping_at_commit(2):
        upkeep.events_incremental_load(spark, data, out, publish_after=[KEPT])
    upkeep.events_incremental_load(spark, data, out)
    soft_delete_stats = [(OLD, 1, 0, 0, 1), (KEPT, 2, 2, 1, 5)]
    assert_same_rows(
        upkeep.table_retention(spark, out, **ONE_DAY_RETENTION).collect(),
        soft_delete_stats,
    )

    unowned_dir = shutil.copytree(out, str(tmp_path / "of_another_run"))
    with pytest.warns(UserWarning, match="removable"):
        assert (
            upkeep.table_retention(spark, unowned_dir, grace_hours=0).collect()
            == soft_delete_stats[1:]
        )
    (listing_file,) = Path(unowned_dir, "events", "removable").glob("*.txt")
    assert len(listing_file.read_text().splitlines()) == 2

    upkeep.events_incremental_load(spark, data, out)
    for _ in range(2):
        stats_df = upkeep.table_retention(
            spark, out, grace_hours=0, **ONE_DAY_RETENTION
        )
        assert stats_df.collect() == [(KEPT, 2, 2, 1, 2)]
    assert Table.open(spark, f"{out}/events").read_all_files().count() == 2


def test_table_without_date_column_supports_vacuum_but_not_expiry(spark, out):
    Table(spark, f"{out}/plain").overwrite(spark.range(5)).overwrite(spark.range(3))
    stats_df = upkeep.table_retention(spark, out, table="plain", grace_hours=0)
    assert stats_df.collect() == [(None, 3, 3, 0, 3)]
    with pytest.raises(ValueError, match="date_ist"):
        upkeep.table_retention(spark, out, table="plain", days_kept=1)
    assert (
        not files.remove_owned_folder(spark, f"{out}/plain")
        and Path(out, "plain").exists()
    )


def test_erasure_preserves_shared_devices_and_resumes_after_interruption(
    spark, inputs, out
):
    tables = {
        "ga4_events": [
            *(event(user=user, login_id="leaver") for user in ("own", "shared", None)),
            *(
                event(user=user, login_id="")
                for user in ("own", "shared", None, "guest")
            ),
        ],
        "ga4_intraday": [event(user="own"), event(user="shared", login_id="stayer")],
        "stored_sessions": [make_stored_session("own"), make_stored_session("shared")],
        "stored_users": [{"user_id": "own"}, {"user_id": "guest"}],
    }
    upkeep.visitor_erasure(spark, inputs(**tables), out)
    logins = ["leaver", "leaver", "", None]
    requests = inputs(erasure_requests=[{"login_id": login} for login in logins])
    with stopping_at_commit(3):
        upkeep.visitor_erasure(spark, requests, out)
    upkeep.visitor_erasure(spark, requests, out)

    expected_cookies = [["shared", None, "guest"], ["shared"], ["shared"], ["guest"]]
    for (name, (cookie_col, _)), cookies in zip(
        PERSONAL_DATA_TABLES.items(), expected_cookies
    ):
        on_disk_df = Table.open(spark, f"{out}/erased/{name}").read_all_files()
        assert_same_rows(on_disk_df.select(cookie_col).collect(), zip(cookies))
    assert not list(Path(out, "erased", "pending_cookies").rglob("*.parquet"))
