import pytest

from factloom.session import (
    DEFAULT_SETTINGS,
    apply_defaults,
    create_non_adaptive_session,
    run_concurrently,
    start_session,
)


def test_defaults_do_not_override_user_config(spark, set_conf):
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    assert DEFAULT_SETTINGS[key] == "true"
    set_conf(key, "false")
    assert apply_defaults(spark).conf.get(key) == "false"


def test_non_adaptive_session_inherits_config_without_modifying_parent(spark, set_conf):
    start_session({"spark.executor.memory": "2g"})
    set_conf("spark.sql.files.maxPartitionBytes", "4096")
    non_adaptive_session = create_non_adaptive_session(spark, 7)
    assert non_adaptive_session.conf.get("spark.sql.files.maxPartitionBytes") == "4096"
    assert [
        session.conf.get("spark.sql.adaptive.enabled")
        for session in (spark, non_adaptive_session)
    ] == ["true", "false"]


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
