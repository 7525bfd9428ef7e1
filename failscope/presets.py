"""Column lists and calendar of the disk-fleet telemetry.

These values name SMART attributes and fix the windows used by the feature
jobs; they are configuration, not logic.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# SMART attribute columns, in the order the daily log stores them.
ATTRIBUTES = [
    "smart_1_normalized", "smart_1raw", "smart_2raw", "smart_2_normalized",
    "smart_3_normalized", "smart_3raw", "smart_4raw", "smart_4_normalized",
    "smart_5_normalized", "smart_5raw", "smart_7_normalized", "smart_7raw",
    "smart_8raw", "smart_8_normalized", "smart_9_normalized", "smart_9raw",
    "smart_10_normalized", "smart_10raw", "smart_11raw", "smart_11_normalized",
    "smart_12_normalized", "smart_12raw", "smart_13raw", "smart_13_normalized",
    "smart_183raw", "smart_184_normalized", "smart_184raw",
    "smart_187_normalized", "smart_187raw", "smart_188_normalized", "smart_188raw",
    "smart_189_normalized", "smart_189raw", "smart_190_normalized", "smart_190raw",
    "smart_191raw", "smart_192_normalized", "smart_192raw",
    "smart_193_normalized", "smart_193raw", "smart_194_normalized", "smart_194raw",
    "smart_195_normalized", "smart_195raw", "smart_197_normalized", "smart_197raw",
    "smart_198_normalized", "smart_198raw", "smart_199_normalized", "smart_199raw",
    "smart_200raw", "smart_240_normalized", "smart_240raw",
    "smart_241_normalized", "smart_241raw", "smart_242_normalized", "smart_242raw",
]

# Attributes the fleet never reports (entirely null in every export).
ALWAYS_NULL = [
    "smart_2raw", "smart_2_normalized", "smart_8raw", "smart_8_normalized",
    "smart_11raw", "smart_11_normalized", "smart_13raw", "smart_13_normalized",
    "smart_183raw", "smart_200raw",
]

# Attributes removed before modelling.
DROPPED = [
    "smart_3raw", "smart_10raw", "smart_240_normalized",
    "smart_241_normalized", "smart_242_normalized",
]

# Reported attributes that are no inputs of the trailing-window classifier themselves.
NOT_INPUTS = ["smart_1_normalized", "smart_1raw", *DROPPED]

# Attributes used by the change-feature jobs: reported and not dropped.
USABLE = [c for c in ATTRIBUTES if c not in ALWAYS_NULL and c not in DROPPED]

# Cumulative counters that should never decrease.
COUNTERS = ["smart_9raw", "smart_12raw", "smart_193raw", "smart_241raw", "smart_242raw"]

# Trailing-window statistics per metric, in the order the table is built.
TRAILING_AGGS = [
    ("smart_1_normalized", ["mean"]),
    ("smart_1raw", ["mean"]),
    ("smart_3_normalized", ["max", "mean"]),
    ("smart_5_normalized", ["mean"]),
    ("smart_5raw", ["mean"]),
    ("smart_7raw", ["mean"]),
    ("smart_7_normalized", ["mean"]),
    ("smart_10_normalized", ["mean"]),
    ("smart_187raw", ["mean"]),
    ("smart_193raw", ["mean"]),
    ("smart_192_normalized", ["mean"]),
    ("smart_194_normalized", ["max", "mean"]),
    ("smart_195_normalized", ["max", "mean"]),
    ("smart_197_normalized", ["max", "mean"]),
    ("smart_197raw", ["max", "mean"]),
    ("smart_198_normalized", ["mean"]),
    ("smart_199raw", ["max", "mean"]),
    ("smart_240raw", ["mean"]),
    ("smart_242raw", ["mean"]),
]

# Metrics whose deviation from their own history is a feature.
DEVIATION_METRICS = [
    "smart_1_normalized", "smart_5_normalized", "smart_7raw", "smart_187raw",
    "smart_192_normalized", "smart_194_normalized", "smart_195_normalized",
    "smart_197_normalized",
]

# Trailing windows in days (the widest one is the "recent month").
TRAILING_WINDOWS = [3, 5, 7, 15]
MONTH_WINDOW = 30

# Deviations that the optional absolute variant turns into magnitudes.
ABSOLUTE_DEVIATIONS = ["_1_days_diff", "_5_days_diff", "_15_days_diff", "_recent_month_diff"]

# Fault types a model can learn, per drive model (-1 = no fault).
LEARNABLE_TAGS = {1: [-1, 0, 1, 2, 3, 4, 5], 2: [-1, 0, 3, 4]}

# Serial sent by collectors that could not read the disk serial.
PLACEHOLDER_SERIAL = "0000000000"

# Manufacturer written into every alert file line.
ALERT_MANUFACTURER = "A"


def day(text: str) -> _dt.date:
    return _dt.date.fromisoformat(text)


@dataclass(frozen=True)
class FleetCalendar:
    """Dates that the fleet jobs run over."""

    train_start: _dt.date = day("2025-03-01")
    train_end: _dt.date = day("2025-05-31")
    valid_start: _dt.date = day("2025-06-01")
    valid_end: _dt.date = day("2025-07-31")
    history_start: _dt.date = day("2025-06-01")
    history_end: _dt.date = day("2025-06-30")
    score_start: _dt.date = day("2025-09-01")
    score_end: _dt.date = day("2025-09-30")
    seed_start: _dt.date = day("2025-08-10")
    seed_end: _dt.date = day("2025-08-31")
    snapshot_day: _dt.date = day("2025-08-31")


CALENDAR = FleetCalendar()

# Change-rate scoring parameters.
HORIZON_DAYS = 30
LOOKBACK_DAYS = 21
TOP_K = 19
GAP_ROWS = 30
