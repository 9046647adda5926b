"""Planner constants and defaults."""

from datetime import datetime, timezone

# Default planning instant used by every job that takes an ``as_of``.
DEFAULT_AS_OF = datetime(2024, 4, 10, 10, 0, tzinfo=timezone.utc)

# Time zone of the planner's wall clock: trip days, quiet hours, daily reports.
PLANNER_TZ = "Europe/Copenhagen"

SLOT_SECONDS = 900
SLOT_HOURS = 0.25

# Home detection: great-circle distance on this sphere, inclusive radius.
EARTH_RADIUS_M = 6378168.0
HOME_RADIUS_M = 2000.0

# Fallbacks used when measured efficiencies are missing or implausible.
FALLBACK_KWH_PER_KM = 0.128
FALLBACK_CHARGE_EFF = 0.95
CHARGE_EFF_RANGE = (0.7, 1.0)
KWH_PER_KM_RANGE = (0.0, 1.0)

# Sessions with no more stored energy than this do not count for efficiency.
MIN_SESSION_KWH = 0.01

# Drives used for driving efficiency: longer than this, newest N.
MIN_DRIVE_KM = 10.0
RECENT_DRIVES = 10

# Published spot price is per MWh; retail ore/kWh including 25 % VAT.
VAT_FACTOR = 1.25

# Actual prices for tomorrow are published from this local minute of day (12:45).
SPOT_PUBLISH_MINUTE = 12 * 60 + 45

# Prices are kept from the current slot minus this many hours.
PRICE_LOOKBACK_HOURS = 2

# Optimiser objective: a tiny cost per charging session start.
START_PENALTY = 0.001

# Notifications: quiet between these local slot times (inclusive), digest at 21:00.
QUIET_FROM_MINUTE = 0
QUIET_TO_MINUTE = 6 * 60 + 45
DIGEST_MINUTE = 21 * 60

# Rows of the next-events table in a notification.
NEXT_EVENTS = 24

# Calendar window: today plus this many local days.
CALENDAR_DAYS_AHEAD = 6
