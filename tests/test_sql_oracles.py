from conftest import assert_same_rows, duck
from voltaplan.operators import alerts, prices, solar


def test_apply_tariffs_matches_sql(spark, base):
    assert_same_rows(prices.run_apply_tariffs(spark, base), duck(base), prices.APPLY_TARIFFS_SQL,
                     ["site_id", "ts", "local_date", "local_hour", "rate"])


def test_decode_inverter_matches_sql(spark, base):
    assert_same_rows(solar.run_decode_inverter(spark, base), duck(base), solar.DECODE_INVERTER_SQL,
                     ["reading_id", "site_id", "fetched_at", "slot_ts", "acpower", "energy_kwh"])


def test_latest_plan_state_matches_sql(spark, base):
    assert_same_rows(alerts.run_latest_plan_state(spark, base), duck(base),
                     alerts.LATEST_PLAN_STATE_SQL,
                     ["vehicle_id", "state_as_of", "last_amp", "target_soc"])


def test_notify_plan_changes_matches_sql(spark, base):
    assert_same_rows(alerts.run_notify_plan_changes(spark, base), duck(base),
                     alerts.NOTIFY_PLAN_CHANGES_SQL,
                     ["vehicle_id", "as_of", "kind", "amp", "previous_amp"])


def test_odd_tables_match_sql(spark):
    # The odd copy holds nulls, replayed rows and repeated keys.
    from conftest import data_dir
    import os
    odd = os.path.join(os.path.dirname(data_dir()), "odd")
    assert_same_rows(alerts.run_notify_plan_changes(spark, odd), duck(odd),
                     alerts.NOTIFY_PLAN_CHANGES_SQL,
                     ["vehicle_id", "as_of", "kind", "amp", "previous_amp"])
    assert_same_rows(solar.run_decode_inverter(spark, odd), duck(odd), solar.DECODE_INVERTER_SQL,
                     ["reading_id", "site_id", "fetched_at", "slot_ts", "acpower", "energy_kwh"])
