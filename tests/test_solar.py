import json
from datetime import datetime

from voltaplan.functions.columns import ts_lit
from voltaplan.sources.solar_feeds import decode_irradiance, newest_usable_payloads, payloads_reaching

AS_OF = datetime(2024, 4, 10, 10, 0)


def hourly(values, start="2024-04-10T00:00"):
    day, hour = start.split("T")
    times = [f"{day}T{h:02d}:00" for h in range(int(hour[:2]), int(hour[:2]) + len(values))]
    return json.dumps({"hourly": {"time": times, "global_tilted_irradiance": values}})


def test_newest_usable_payload_skips_broken_and_future_ones(spark):
    # Made-up forecast payloads for one site: good, then empty, truncated and a future fetch.
    rows = [(1, 5, "hourly", datetime(2024, 4, 10, 6, 0), hourly([0.0, 10.0, 20.0])),
            (2, 5, "hourly", datetime(2024, 4, 10, 7, 0), hourly([1.0, 11.0])),
            (3, 5, "hourly", datetime(2024, 4, 10, 8, 0), json.dumps({"hourly": {"time": [],
                                                           "global_tilted_irradiance": []}})),
            (4, 5, "hourly", datetime(2024, 4, 10, 9, 0), '{"hourly": {"time": ["2024-04-1'),
            (5, 5, "hourly", datetime(2024, 4, 10, 11, 0), hourly([9.0]))]
    feeds = spark.createDataFrame(rows, "payload_id long, site_id long, resolution string, "
                                        "fetched_at timestamp, body string")
    picked = newest_usable_payloads(feeds, ts_lit(AS_OF)).collect()
    assert [r.payload_id for r in picked] == [2]
    sites = spark.createDataFrame([(5, "Europe/Copenhagen")], "site_id long, tz string")
    dec = decode_irradiance(feeds, sites)
    errors = {r.payload_id: r.error for r in dec.filter("error IS NOT NULL").collect()}
    assert set(errors) == {3, 4}
    # Local midnight in Copenhagen (CEST) is 22:00 UTC the day before.
    two = sorted((r.ts, r.irradiance) for r in dec.filter("payload_id = 2").collect())
    assert two == [(datetime(2024, 4, 9, 22, 0), 1.0), (datetime(2024, 4, 9, 23, 0), 11.0)]


def test_forecasts_that_can_reach_an_instant_are_kept_in_every_time_zone(spark):
    # Made-up forecasts: 23:00 in Pago Pago is 10:00 UTC on the next day; the second one ended a day earlier.
    rows = [(1, "hourly", hourly([5.0], "2024-04-09T23:00")), (2, "hourly", hourly([5.0], "2024-04-08T23:00")),
            (3, "hourly", hourly([5.0], "2024-04-11T00:00")), (4, "hourly", "{}")]
    feeds = spark.createDataFrame(rows, "payload_id long, resolution string, body string")
    assert {r.payload_id for r in payloads_reaching(feeds, ts_lit(AS_OF)).collect()} == {1, 3}
