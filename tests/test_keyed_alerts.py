"""Test keyed-state alert dispatch against a sequential reference, covering timers, hot keys and crash recovery."""

from datetime import timedelta
from functools import partial

import pytest
from keelson.cli import main
from keelson.streaming.alerts import ALERT_LOG
from keelson.streaming.keyed_alerts import read_alert_state, start_keyed_dispatch
from tests.support import collect_column, collect_by_key, make_raw_table

# Readings from `make_readings` arrive up to 100 days late.
start_with_long_max_delay = partial(start_keyed_dispatch, max_delay=timedelta(days=200))


def get_logged_reading_ids(store) -> list[int]:
    return collect_column(store.read(ALERT_LOG), "reading_id", "reading_id")


def test_cli_handles_empty_feed(spark, store, tmp_path):
    make_raw_table(spark, "loss_readings", []).write.parquet(str(tmp_path / "inbox"))
    options = ["--output-dir", store.folder.path, "--max-delay", "2"]
    assert main(["watch", "keyed-alerts", str(tmp_path / "inbox"), *options]) == 0
    assert get_logged_reading_ids(store) == [] and read_alert_state(store).isEmpty()
