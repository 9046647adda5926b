import os
import tempfile
from datetime import datetime, timedelta

from voltaplan.sources.tables import SCHEMAS
from voltaplan.streaming import jobs

T0 = datetime(2024, 4, 10, 6, 0)


def at(q):
    return T0 + timedelta(minutes=15 * q)


def write_part(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS["plan_state"]).coalesce(1).write.parquet(
        os.path.join(folder, name))


def changes(spark, src, out):
    stream = spark.readStream.schema(SCHEMAS["plan_state"]).parquet(f"{src}/*")
    jobs.start_setpoint_changes(stream, out).awaitTermination()
    rows = jobs.setpoint_events(spark, out).collect()
    return sorted((r.vehicle_id, r.as_of, r.kind, r.amp, r.previous_amp) for r in rows)


def test_setpoint_changes_survive_a_restart_and_ignore_late_rows(spark):
    root = tempfile.mkdtemp(prefix="voltaplan-stream-test-")
    src, out = f"{root}/in", f"{root}/out"
    write_part(spark, src, "a", [(1, at(0), 0, 0.5), (1, at(1), 16, 0.8), (1, at(2), 16, 0.8),
                                 (2, at(0), 10, 0.6), (2, at(1), 10, 0.6)])
    first = changes(spark, src, out)
    assert first == [(1, at(1), "started", 16, 0), (2, at(0), "started", 10, 0)]

    # Second batch after a restart: a replayed row, a late row older than the state, new plans.
    write_part(spark, src, "b", [(1, at(2), 16, 0.8), (1, at(1), 0, 0.8), (1, at(3), 8, 0.8),
                                 (1, at(4), 0, 0.8), (2, at(2), 10, 0.6), (3, at(4), 6, None)])
    second = changes(spark, src, out)
    assert second == sorted(first + [(1, at(3), "changed", 8, 16),
                                     (1, at(4), "stopped", 0, 8), (3, at(4), "started", 6, 0)])
