"""Check that session defaults never override a caller's config and are scoped to their job."""

from __future__ import annotations

import pyarrow.parquet as pq

from tapeline.session import WRITE_DEFAULTS, applied_defaults


def test_defaults_apply_only_to_unset_keys_and_are_reverted_on_exit(spark):
    session = spark.newSession()
    session.conf.set("test.chosen", "mine")

    def get_conf_values() -> list[str | None]:
        return [session.conf.get(key, None) for key in ("test.chosen", "test.open")]

    with applied_defaults(session, {"test.chosen": "default", "test.open": "default"}):
        assert get_conf_values() == ["mine", "default"]
    assert get_conf_values() == ["mine", None]


def test_timestamps_are_written_with_min_max_statistics_in_unconfigured_session(
    spark, folder, tmp_path
):
    session = spark.newSession()
    for key in WRITE_DEFAULTS:
        session.conf.unset(key)
    folder.write(session.sql("SELECT current_timestamp() AS time"))
    (file,) = tmp_path.glob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).statistics.has_min_max
