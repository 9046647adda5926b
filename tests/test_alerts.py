from datetime import datetime

from voltaplan.operators import alerts as al
from voltaplan.session import lasting_table, read_if_written

NOTES = "vehicle_id long, as_of timestamp, kind string, amp int, previous_amp int"


def test_outbox_takes_each_alert_once_and_keeps_earlier_ones(spark):
    folder = "made-up-input-folder"
    first = [(1, datetime(2024, 4, 10, 10), "started", 16, 0), (2, datetime(2024, 4, 10, 10), "stopped", 0, 8)]
    later = [(1, datetime(2024, 4, 10, 11), "changed", 8, 16)]
    assert read_if_written(spark, lasting_table(spark, folder, "alert_outbox")) is None
    for rows in (first, first + later, first + first):
        al.send_alerts(spark, folder, al.outbox_rows(spark.createDataFrame(rows, NOTES)))
    sent = read_if_written(spark, lasting_table(spark, folder + "/", "alert_outbox")).collect()
    assert sorted((r.vehicle_id, r.kind) for r in sent) == [(1, "changed"), (1, "started"), (2, "stopped")]
    assert all(r.kind in r.subject and f"vehicle {r.vehicle_id}" in r.body for r in sent)


def test_another_input_folder_has_its_own_outbox(spark):
    assert lasting_table(spark, "a", "alert_outbox") != lasting_table(spark, "b", "alert_outbox")
