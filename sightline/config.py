"""Default parameters of the detection and reporting jobs.

The values the detection rules and reports depend on (thresholds, weights,
ASN lists, durations) are stated here once, in natural order, so that callers
can pass their own.
"""

from __future__ import annotations

import datetime as _dt

# The natural "now" of the shipped tables; every lookback is relative to it.
DEFAULT_AS_OF = _dt.datetime(2027, 1, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)

# Requests before this instant are clock errors (1970 timestamps and the like).
MIN_VALID_TS = _dt.datetime(2000, 1, 1, tzinfo=_dt.timezone.utc)

# ASNs of large hosting and cloud providers: a session on one is "hosting".
HOSTING_ASNS = (16509, 13335, 15169, 8075, 14061)

# Score thresholds of the actions, highest first: (action, minimum score).
DEFAULT_THRESHOLDS = (("block", 0.8), ("challenge", 0.5), ("suppress", 0.3))
# The operations runbook raises challenge to 0.7 and block to 0.9.
RUNBOOK_THRESHOLDS = (("block", 0.9), ("challenge", 0.7), ("suppress", 0.3))

ACTIONS = ("count", "suppress", "challenge", "block")

# Share of challenged viewers assumed to pass the challenge.
CHALLENGE_PASS_RATE = 0.7

# Enforcement durations in seconds per action.
DEFAULT_DURATIONS = {"challenge": 300, "suppress": 900, "block": 3600}

# A cached decision lives one hour; live viewer counts look back 300 seconds.
DECISION_TTL_SECONDS = 3600
LIVE_WINDOW_SECONDS = 300

# Segment files of HLS / DASH playback.
SEGMENT_SUFFIXES = (".ts", ".m4s")
