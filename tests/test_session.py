from tallymill.session import session_settings


def test_defaults_do_not_override_explicit_settings(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_session_settings_are_restored_on_exit(spark):
    overrides = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    original_values = [spark.conf.get(key, None) for key in overrides]
    with session_settings(spark, overrides):
        assert {key: spark.conf.get(key) for key in overrides} == overrides
    assert [spark.conf.get(key, None) for key in overrides] == original_values
