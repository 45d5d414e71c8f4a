"""Tests for overriding Spark settings without modifying the caller's session."""

from __future__ import annotations

from checklake.session import (
    CASE_SENSITIVE_SETTINGS,
    persisted,
    clone_session,
    under_settings,
)


def test_dataframe_stays_persisted_after_settings_override(spark):
    with persisted(spark.range(5).selectExpr("id * 3 AS n")) as df:
        with under_settings(df, CASE_SENSITIVE_SETTINGS) as case_sensitive_df:
            assert (
                case_sensitive_df.sparkSession.conf.get("spark.sql.caseSensitive")
                == "true"
            )
        assert df.storageLevel.useMemory and case_sensitive_df.collect() == df.collect()
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_cloned_session_is_reused_until_a_setting_changes(spark):
    caller_session = clone_session(spark, {})
    tz_key = "spark.sql.session.timeZone"

    def get_cloned_session():
        with under_settings(
            caller_session.range(1), CASE_SENSITIVE_SETTINGS
        ) as case_sensitive_df:
            return case_sensitive_df.sparkSession

    first_clone = get_cloned_session()
    assert get_cloned_session() is first_clone
    caller_session.conf.set(tz_key, "Asia/Tokyo")
    assert (
        get_cloned_session().conf.get(tz_key)
        == "Asia/Tokyo"
        != first_clone.conf.get(tz_key)
    )
    get_cloned_session().conf.set("spark.sql.caseSensitive", "false")
    assert get_cloned_session().conf.get("spark.sql.caseSensitive") == "true"
