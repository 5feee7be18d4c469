"""Where jobs write: the configured store folder, fresh per run."""

from __future__ import annotations

import tempfile

from recordgate.session import STORE_CONF, ensure_store_dir, run_folder


def test_store_folder_setting_wins_and_runs_get_fresh_folders(spark):
    before = spark.conf.get(STORE_CONF)
    chosen = tempfile.mkdtemp(prefix="store-")
    spark.conf.set(STORE_CONF, chosen)
    try:
        assert ensure_store_dir(spark) == chosen
        first, second = run_folder(spark, "job"), run_folder(spark, "job")
        assert first.startswith(chosen + "/job/") and first != second
    finally:
        spark.conf.set(STORE_CONF, before)
    assert ensure_store_dir(spark) == before.rstrip("/")
