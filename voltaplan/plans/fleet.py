"""The optimiser's input for a whole fleet, at one instant or at every 15 minutes of a period.

The planning instant is a column, ``as_of``, of every input:

    price feeds -> hourly curve -> numbered slots        per zone and instant
    solar feeds -> newest usable forecasts               per site and instant
    telemetry, sessions, drives -> vehicles at home      per vehicle and instant
    trip lists  -> trips, shifted for presence, matched  per vehicle and instant

Checks that need no slots come first. Prices and solar energy meet once per site and slot. A vehicle at home joins the slots of its
site, and its trips, which travel in its row, give each slot its bounds. So a period takes the
same passes over the tables as a single instant.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaplan import config
from voltaplan.functions.columns import distance_m, floor_slot, fraction, in_range_or, minute_of_day, \
    to_local, ts_lit, weekday_lower
from voltaplan.functions.frames import broadcast_if_small, spread
from voltaplan.functions.instants import Instants
from voltaplan.operators import telemetry as tm
from voltaplan.operators.prices import flat_adders, tariffs_for, with_tariff_rate, zone_slots
from voltaplan.operators.solar import solar_yield
from voltaplan.operators.trips import adjust_for_presence, availability, debit, first_departure, \
    first_slot_lookup, floor_expr, match_departures, trip_arrays, trip_ceiling, with_previous_return
from voltaplan.session import ensure_checkpoint_dir
from voltaplan.sources import price_feeds as pf
from voltaplan.sources.solar_feeds import decode_inverter, decode_irradiance, payloads_reaching, usable_payloads
from voltaplan.sources.tables import Tables
from voltaplan.sources.trip_lists import decode_trip_lists

PLAN_KEY = ["vehicle_id", "as_of"]

SLOT_COLUMNS = ["vehicle_id", "as_of", "slot_idx", "slot_ts", "price", "available", "solar_cap",
                "irradiance", "trip_kwh", "supercharge_kwh", "floor_kwh", "ceiling_kwh", "soc0",
                "charge_eff", "min_kwh", "max_kwh", "solar_refund", "battery_kwh",
                "charger_volt", "phases"]


# ---------------------------------------------------------------- prices per zone

def decoded_prices(price_feeds: DataFrame) -> DataFrame:
    """The readable hourly prices of all sources, with their local date ``day``."""
    rows = [pf.DECODERS[source](price_feeds).withColumn("source", F.lit(source)) for source in pf.DECODERS]
    return reduce(DataFrame.unionByName, rows).filter(F.col("error").isNull()).select(
        "source", "zone", "fetched_at", "payload_id", "ts", "price",
        F.to_date(to_local("ts", config.PLANNER_TZ)).alias("day"))


def price_curves(prices: DataFrame, instants: Instants) -> DataFrame:
    """``as_of``, ``zone``, ``ts``, ``price``: the hourly curve known at each instant.

    Published spot prices of today, and of tomorrow from 12:45, then the map forecast and last
    the record forecast, each strictly after the source before it.
    """
    spot = F.col("source") == "spot"
    no_day = F.lit("1970-01-01").cast("date")  # a forecast counts as a whole, spot prices by day
    prices = prices.withColumn("part", F.when(spot, F.col("day")).otherwise(no_day))
    keys = ["source", "zone", "part"]
    chosen = instants.newest(prices.select(*keys, "fetched_at", "payload_id").distinct(), keys, "fetched_at",
                             F.struct("fetched_at", "payload_id"), ["payload_id"])
    now = to_local("as_of", config.PLANNER_TZ)
    published = F.when(minute_of_day(now) >= config.SPOT_PUBLISH_MINUTE, 1).otherwise(0)
    chosen = chosen.filter(~spot | F.col("part").between(F.to_date(now), F.date_add(F.to_date(now), published)))
    rows = prices.drop("source", "zone").join(chosen, ["payload_id", "part"])

    def last(source: str) -> F.Column:
        return F.max(F.when(F.col("source") == source, F.col("ts"))).over(Window.partitionBy("as_of", "zone"))

    rows = rows.withColumn("last_spot", last("spot")).withColumn("last_map", last("forecast_map"))
    beyond_map = (F.col("source") == "forecast_map") | F.col("last_map").isNull() | (F.col("ts") > F.col("last_map"))
    oldest = F.unix_seconds(floor_slot("as_of")) - config.PRICE_LOOKBACK_HOURS * 3600
    return rows.filter((spot | ((F.col("ts") > F.col("last_spot")) & beyond_map)) & (F.unix_seconds("ts") >= oldest)) \
        .select("as_of", "zone", "ts", "price")


# ---------------------------------------------------------------- vehicles

def charge_efficiencies(sessions: DataFrame, instants: Instants) -> DataFrame:
    """``vehicle_id``, ``as_of``, ``charge_eff`` from the sessions begun by each instant."""
    merged = instants.known(tm.merge_sessions(instants.known(sessions, "start_date").drop("seen_from")), "start_date")
    added = F.col("charge_energy_added")
    drawn = F.greatest(added, F.coalesce(F.col("charge_energy_used"), added))
    sums = merged.filter(added > config.MIN_SESSION_KWH).groupBy("vehicle_id", "seen_from").agg(
        F.sum(added).alias("added"), F.sum(drawn).alias("drawn"))
    so_far = Window.partitionBy("vehicle_id").orderBy("seen_from")
    ratio = F.try_divide(F.sum("added").over(so_far), F.sum("drawn").over(so_far))
    sums = sums.withColumn("ratio", ratio)
    held = F.struct(in_range_or("ratio", *config.CHARGE_EFF_RANGE, config.FALLBACK_CHARGE_EFF).alias("charge_eff"))
    return instants.hold(sums.select("vehicle_id", "seen_from", held.alias("held")), ["vehicle_id"])


def drive_efficiencies(drives: DataFrame, vehicles: DataFrame, instants: Instants) -> DataFrame:
    """``vehicle_id``, ``as_of``, ``drive_eff`` from the ten newest drives begun by each instant."""
    newest = Window.partitionBy("vehicle_id", "seen_from").orderBy(F.desc("start_date"), F.desc("drive_id"))
    d = instants.known(tm.qualifying_drives(drives), "start_date").withColumn("place", F.row_number().over(newest)) \
        .filter(F.col("place") <= config.RECENT_DRIVES).join(vehicles.select("vehicle_id", "efficiency"), "vehicle_id")
    used = (F.col("start_rated_range_km") - F.col("end_rated_range_km")) * F.col("efficiency") / F.col("distance")
    recent = Window.partitionBy("vehicle_id").orderBy("start_date", "drive_id") \
        .rowsBetween(1 - config.RECENT_DRIVES, Window.currentRow)
    d = d.withColumn("mean", F.avg(used).over(recent)).filter(F.col("place") == 1)
    held = F.struct(in_range_or("mean", *config.KWH_PER_KM_RANGE, config.FALLBACK_KWH_PER_KM).alias("drive_eff"))
    return instants.hold(d.select("vehicle_id", "seen_from", held.alias("held")), ["vehicle_id"])


class FleetPlanner:
    """The planner's inputs, derived from the landed tables for all instants at once.

    ``trip_lists`` replaces the landed trip lists where a newer table of them is kept.
    """

    def __init__(self, t: Tables, first: datetime, last: datetime | None = None,
                 trip_lists: DataFrame | None = None):
        self.t, self.instants = t, Instants(first, last)
        self.trip_lists = t.trip_lists if trip_lists is None else trip_lists
        self._kept: dict[str, DataFrame] = {}

    def _keep(self, name: str, build) -> DataFrame:
        """A table that several steps read, computed once and kept in the shared folder."""
        if name not in self._kept:
            ensure_checkpoint_dir(self.t.spark)
            self._kept[name] = build().checkpoint(eager=True)
        return self._kept[name]

    # ------------------------------------------------------------ shared inputs
    def slots(self) -> DataFrame:
        """Each zone's remaining slots at every instant, with local weekday and minute."""
        def build():
            local = to_local("slot_ts", config.PLANNER_TZ)
            prices = self._keep("prices", lambda: decoded_prices(self.t.price_feeds))
            return zone_slots(price_curves(prices, self.instants), F.col("as_of"), ("as_of", "zone")) \
                .withColumn("weekday", weekday_lower(local)).withColumn("minute", minute_of_day(local))
        return self._keep("slots", build)

    def home(self) -> DataFrame:
        """Vehicles at home at every instant, with charge, efficiencies, limits and site attributes."""
        def build():
            t = self.t
            place = self.instants.newest(t.positions, ["vehicle_id"], "ts", F.struct("ts", "position_id"),
                                         ["latitude", "longitude", "battery_level"])
            v = t.vehicles.select("vehicle_id", "site_id", "battery_kwh", "charger_volt", "phases") \
                .join(tm.vehicle_limits(t.vehicles), "vehicle_id")
            near = distance_m("latitude", "longitude", "lat", "lon") <= config.HOME_RADIUS_M
            home = place.join(v, "vehicle_id").join(t.sites, "site_id").filter(near)
            home = home.join(charge_efficiencies(t.charging_processes, self.instants), PLAN_KEY, "left") \
                .join(drive_efficiencies(t.drives, t.vehicles, self.instants), PLAN_KEY, "left")
            return home.select(
                *PLAN_KEY, "site_id", "zone", fraction(F.col("battery_level").cast("double")).alias("soc"),
                F.coalesce("charge_eff", F.lit(config.FALLBACK_CHARGE_EFF)).alias("charge_eff"),
                F.coalesce("drive_eff", F.lit(config.FALLBACK_KWH_PER_KM)).alias("drive_eff"),
                "battery_kwh", "charger_volt", "phases", "soc_min_kwh", "soc_max_kwh", "min_kwh", "max_kwh",
                F.coalesce("solar_refund", F.lit(0.0)).alias("solar_refund"))
        return self._keep("home", build)

    def trips(self) -> DataFrame:
        """Trips of vehicles at home at every instant: shifted for presence, energy, matched slots."""
        def build():
            home = self.home().filter(F.col("soc").isNotNull())
            lists = self.instants.newest(self.trip_lists, ["vehicle_id"], "written_at",
                                         F.struct("written_at", "list_id"), ["list_id"])
            lists = lists.join(home.select(*PLAN_KEY, "zone", "drive_eff"), PLAN_KEY)
            bodies = self.trip_lists.join(lists.select("vehicle_id", "list_id").distinct(),
                                          ["vehicle_id", "list_id"], "left_semi")
            read = decode_trip_lists(spread(bodies, "vehicle_id", "list_id"))
            t = lists.join(read.filter(F.col("error").isNull()).drop("error", "written_at"), ["vehicle_id", "list_id"])
            t = adjust_for_presence(t, home.select(*PLAN_KEY, F.lit(True).alias("at_home")), F.col("as_of"), PLAN_KEY)
            need = (F.coalesce(F.col("trip_kwh"), F.col("distance_km") * F.col("drive_eff"))
                    - F.coalesce(F.col("supercharge_kwh"), F.lit(0.0)))
            t = t.withColumn("need_kwh", need)
            keys = ["as_of", "zone"]
            matched = self._keep("matched", lambda: match_departures(t, first_slot_lookup(self.slots(), keys), keys))
            return with_previous_return(matched, PLAN_KEY)
        return self._keep("trips", build)

    def solar(self) -> tuple[DataFrame, DataFrame]:
        """The forecasts to use at every instant for occupied sites, and their irradiance by slot.

        Only slots that a horizon can hold are kept: the newest forecast of a site can be weeks old.
        """
        def newest():
            return self.instants.newest(usable_payloads(self.t.solar_feeds), ["site_id", "resolution"], "fetched_at",
                                        F.struct("fetched_at", "payload_id"), ["payload_id"]) \
                .join(self.home().select("site_id", "as_of").distinct(), ["site_id", "as_of"], "left_semi")

        chosen = self._keep("forecasts", newest)
        hourly = F.col("resolution") == "hourly"
        by_site = chosen.groupBy("site_id", "as_of").agg(F.max(F.when(~hourly, F.col("payload_id"))).alias("fine"),
                                                         F.max(F.when(hourly, F.col("payload_id"))).alias("coarse"))

        def by_slot():
            first = floor_slot(ts_lit(self.instants.first))
            feeds = payloads_reaching(self.t.solar_feeds, first) \
                .join(chosen.select("payload_id").distinct(), "payload_id", "left_semi")
            read = decode_irradiance(spread(feeds, "site_id"), self.t.sites)  # each becomes hundreds of rows
            offsets = F.when(hourly, F.array(*[F.lit(s) for s in (0, 900, 1800, 2700)])).otherwise(F.array(F.lit(0)))
            slot_ts = F.timestamp_seconds(F.unix_seconds("ts") + F.col("later"))
            return read.select("payload_id", "irradiance", "ts", F.explode(offsets).alias("later")) \
                .select("payload_id", "irradiance", slot_ts.alias("slot_ts")) \
                .filter(F.col("slot_ts") >= first) \
                .groupBy("payload_id", "slot_ts").agg(F.max("irradiance").alias("irradiance"))
        return by_site, self._keep("irradiance", by_slot)

    def inverter_energy(self) -> DataFrame:
        """The newest good reading of each site within the slot that an instant falls in."""
        good = self.instants.known(decode_inverter(self.t.inverter_feeds).filter(F.col("error").isNull()), "fetched_at")
        good = good.withColumn("as_of", self.instants.at(F.col("seen_from"))) \
            .filter(F.col("slot_ts") == floor_slot("as_of"))
        return good.groupBy("site_id", "as_of", "slot_ts").agg(
            F.max_by("energy_kwh", F.struct("fetched_at", "reading_id")).alias("inverter_kwh"))

    def occupied_sites(self, home: DataFrame | None = None) -> DataFrame:
        """The sites of the vehicles ``home``, by default all at home, dealt out to all executors.

        Each becomes hundreds of slots. The dealing comes before ``distinct``, which keeps to it.
        """
        keys = ["site_id", "as_of"]
        rows = self.home() if home is None else home
        return spread(rows.select(*keys), *keys).distinct().join(self.t.sites, "site_id")

    def sunny_sites(self) -> DataFrame:
        """The occupied sites with a solar forecast for any slot, at every instant."""
        chosen, values = self.solar()
        sites = self.home().select("site_id", "as_of", "zone").distinct().join(chosen, ["site_id", "as_of"])
        slots = broadcast_if_small(self.slots().select("as_of", "zone", "slot_ts"))
        return sites.withColumn("payload_id", F.explode(F.array("fine", "coarse"))) \
            .join(values.filter(F.col("irradiance").isNotNull()), "payload_id") \
            .join(slots, ["as_of", "zone", "slot_ts"], "left_semi").select("site_id", "as_of").distinct()

    def site_slots(self, home: DataFrame) -> DataFrame:
        """All-in price and expected solar energy of every slot of the sites of the vehicles ``home``."""
        slots = broadcast_if_small(self.slots().withColumnRenamed("price", "spot"))
        x = self.occupied_sites(home).join(slots, ["as_of", "zone"])
        x = with_tariff_rate(x, tariffs_for(self.slots(), self.t.tariffs, "hour_ts"), ts="hour_ts")
        chosen, values = self.solar()

        def forecast(name: str) -> DataFrame:
            return values.select(F.col("payload_id").alias(name), "slot_ts", F.col("irradiance").alias(f"{name}_w"),
                                 F.lit(True).alias(f"{name}_known"))

        x = x.join(chosen, ["site_id", "as_of"], "left").join(forecast("fine"), ["fine", "slot_ts"], "left") \
            .join(forecast("coarse"), ["coarse", "slot_ts"], "left") \
            .join(self.inverter_energy(), ["site_id", "as_of", "slot_ts"], "left") \
            .withColumn("irradiance", F.coalesce("fine_w", "coarse_w"))
        known = F.coalesce("fine_known", "coarse_known")
        return x.select(
            "site_id", "as_of", "slot_idx", "slot_ts", "weekday", "minute", "irradiance",
            (F.col("spot") / 100.0 + flat_adders() + F.col("rate")).alias("price"),
            F.when(known, F.coalesce("inverter_kwh", solar_yield("irradiance"), F.lit(0.0)))
            .otherwise(F.lit(0.0)).alias("solar_cap"))

    # ------------------------------------------------------------ optimiser input
    def charging_slots(self, plans: DataFrame | None = None) -> DataFrame:
        """One row per at-home vehicle with a known charge, instant and slot of its horizon.

        ``plans`` holds the keys of the plans to build, by default all.
        """
        start = F.col("soc") * F.col("battery_kwh")
        rows = self.home().filter(F.col("soc").isNotNull())
        if plans is not None:  # before each plan becomes hundreds of rows
            rows = rows.join(plans, PLAN_KEY, "left_semi")
        slots = self.site_slots(rows)
        rows = rows.join(trip_arrays(self.trips(), PLAN_KEY), PLAN_KEY, "left") \
            .withColumn("trips", F.coalesce(F.col("trips"), F.array())).withColumn("first_trip", first_departure())
        x = rows.join(slots, ["site_id", "as_of"])
        following = debit("trips", "need_kwh", F.col("slot_idx") + 1)
        return x.select(
            *PLAN_KEY, F.col("slot_idx").cast("int"), "slot_ts", "price", availability().alias("available"),
            "solar_cap", "irradiance", debit("trips", "need_kwh").alias("trip_kwh"),
            debit("trips", "supercharge_kwh").alias("supercharge_kwh"),
            floor_expr(start, F.col("soc_min_kwh"), None, F.col("first_trip"), following).alias("floor_kwh"),
            F.coalesce(trip_ceiling() * F.col("battery_kwh"), F.col("soc_max_kwh")).alias("ceiling_kwh"),
            start.alias("soc0"), "charge_eff", "min_kwh", "max_kwh", "solar_refund", "battery_kwh",
            "charger_volt", "phases").select(*SLOT_COLUMNS)

    # ------------------------------------------------------------ statuses
    def prechecks(self) -> DataFrame:
        """Status of each vehicle at home before solving (NULL when it may be solved), and the reason's trip."""
        def build():
            horizon = self.slots().groupBy("as_of", "zone").agg(F.count("*").alias("n_slots"))
            sunny = self.sunny_sites().withColumn("sunny", F.lit(True))
            stuck = self.infeasible_trips().groupBy(*PLAN_KEY).agg(
                F.min_by(F.struct("day", "start_min"), "trip_seq").alias("stuck_trip"))
            j = self.home().join(broadcast_if_small(horizon), ["as_of", "zone"], "left") \
                .join(sunny, ["site_id", "as_of"], "left").join(stuck, PLAN_KEY, "left")
            status = (F.when(F.col("soc").isNull(), F.lit("invalid_input"))
                      .when(F.col("n_slots").isNull(), F.lit("no_prices"))
                      .when(F.col("sunny").isNull(), F.lit("no_irradiance"))
                      .when(F.col("stuck_trip").isNotNull(), F.lit("trip_infeasible")))
            return j.select(*PLAN_KEY, status.alias("status"), F.coalesce("n_slots", F.lit(0)).alias("n_slots"),
                            "stuck_trip")
        return self._keep("prechecks", build)

    def solvable_slots(self) -> DataFrame:
        """The slots of the plans that pass all checks before solving."""
        return self.charging_slots(self.prechecks().filter(F.col("status").isNull()).select(*PLAN_KEY))

    def infeasible_trips(self) -> DataFrame:
        """Matched trips whose need plus reserve exceeds the ceiling at departure."""
        t = self.trips().filter(F.col("dep_idx").isNotNull()).join(trip_arrays(self.trips(), PLAN_KEY), PLAN_KEY) \
            .join(self.home().select(*PLAN_KEY, "battery_kwh", "soc_min_kwh", "soc_max_kwh"), PLAN_KEY) \
            .withColumn("slot_idx", F.col("dep_idx"))
        ceiling = F.coalesce(trip_ceiling() * F.col("battery_kwh"), F.col("soc_max_kwh"))
        return t.filter(F.col("soc_min_kwh") + F.col("need_kwh") > ceiling)
