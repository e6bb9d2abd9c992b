"""Run parameters: windows, timeframes and thresholds with their defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The usual run instant (naive, meaning UTC).
AS_OF = dt.datetime(2024, 1, 31, 0, 0, 0)

# Trailing precision windows: name and length in days, narrowest first.
PRECISION_WINDOWS = (("1d", 1), ("3d", 3), ("1w", 7), ("2w", 14), ("1m", 30))

# Incremental timeframes: name, days before midnight of the run date that the
# timeframe starts, days before midnight that it ends (None: no upper bound),
# and the number of days used to scale figures to a month.
TIMEFRAMES = (("last_2w", 14, None, 14), ("mature_90_30", 90, 30, 60))

# Sheet rows are in scope when added within this many days before the run.
SCOPE_DAYS = 30

# Precision (percent, two decimals) an alert needs in some window to qualify.
MIN_PRECISION_PCT = 10.0

# Escalation thresholds on incremental value.
BAD_RATE_PCT = 8.0
BAD_RATE_PCT_WITH_VALUE = 6.0
MONTHLY_FRAUD_TPV = 14000
MONTHLY_LOAD_CAP = 600

# Review-status spellings that mark a sheet row as fraud (after trimming).
FRAUD_STATUSES = ("Bad Payment", "bad payment")

# Tokens a spreadsheet/CSV reader treats as missing, so a "reviewed" cell
# holding one of them counts as not reviewed.
MISSING_TOKENS = ("N/A", "NA", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None", "<NA>")

# Marker the query catalogue stores when an alert's SQL could not be fetched.
FAIL_TO_FETCH = "Fail to fetch"

# Organization decision labels that count as bad for routing-number risk.
BAD_ORG_LABELS = ("fraud", "ato", "abuse")

# Defaults written into candidate rules.
RULE_PRIORITY = 10
RULE_DECISION = "pending"
RULE_SUBCATEGORY = "fraud"

# The grouped alert that keeps one high-score payment per organization.
ORG_GROUPED_ALERT = "Org Max Score Daily"
ORG_GROUPED_MIN_SCORE = 0.8


@dataclass(frozen=True)
class RunParams:
    """Parameters shared by every stage of one run."""

    as_of: dt.datetime = AS_OF
    scope_days: int = SCOPE_DAYS
    windows: tuple = PRECISION_WINDOWS
    timeframes: tuple = TIMEFRAMES
    min_pct: float = MIN_PRECISION_PCT
    skip: tuple = field(default_factory=tuple)

    @property
    def run_date(self) -> dt.date:
        return self.as_of.date()

    @property
    def midnight(self) -> dt.datetime:
        return dt.datetime.combine(self.as_of.date(), dt.time())
