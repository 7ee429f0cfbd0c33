"""Column expressions used across the jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation (or, for the higher-order array functions, at least inside the
JVM).  ANSI mode is on in Spark 4, so parsing goes through ``try_*`` functions
and regular-expression guards rather than plain casts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from sightline import config

# A decimal number as text: optional sign, digits with an optional fraction,
# optional exponent.  Rejects NaN, Infinity, Java type suffixes and empty text.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# A whole number as text.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# Dotted-quad IPv4 address with nothing around it.
IPV4_TEXT = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: _dt.datetime | str | None = None) -> Column:
    """A timestamp literal; naive datetimes and text are read as UTC."""
    if value is None:
        value = config.DEFAULT_AS_OF
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def seconds_before(as_of: Column, seconds: float) -> Column:
    """``as_of`` minus a number of seconds, as a timestamp."""
    return F.timestamp_micros(F.unix_micros(as_of) - F.lit(int(round(seconds * 1_000_000))))


def add_seconds(ts: Column, seconds: Column) -> Column:
    """``ts`` plus a (possibly null or negative) number of whole seconds."""
    return F.timestamp_micros(F.unix_micros(ts) + seconds.cast("long") * F.lit(1_000_000))


def trimmed(c: Column | str) -> Column:
    """Text without surrounding white space: spaces, tabs and line breaks."""
    return F.trim(col_of(c), F.lit(" \t\n\v\f\r"))


def present(c: Column | str) -> Column:
    """Non-null and non-empty, compared as stored (a single space counts)."""
    c = col_of(c)
    return c.isNotNull() & (F.length(c) > 0)


def valid_request(ts: str = "ts", channel: str = "channel_id", session: str = "session_id") -> Column:
    """A request the feature jobs use: sane timestamp and both ids present."""
    return (
        F.col(ts).isNotNull()
        & (F.col(ts) >= ts_literal(config.MIN_VALID_TS))
        & present(channel)
        & present(session)
    )


def is_segment(path: Column | str) -> Column:
    """Media segment request (case-sensitive suffix match)."""
    p = col_of(path)
    cond = None
    for suffix in config.SEGMENT_SUFFIXES:
        c = p.endswith(suffix)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def finite_decimal(text: Column | str) -> Column:
    """Text that is a finite decimal number, as a double; else null."""
    t = col_of(text)
    return F.when(t.rlike(DECIMAL_TEXT), F.trim(t).try_cast("double"))


def whole_number(text: Column | str) -> Column:
    """Text that is a whole number, as a long; else null."""
    t = col_of(text)
    return F.when(t.rlike(INTEGER_TEXT), F.trim(t).try_cast("long"))


def asn_type(asn: Column | str, hosting_asns=config.HOSTING_ASNS, mobile_asns=()) -> Column:
    """hosting / mobile / unknown / residential from an ASN number.

    ``mobile_asns`` is an allow-list of carrier networks (empty by default),
    whose many users behind shared addresses should not look like a farm.
    """
    a = col_of(asn)
    out = F.when(a.isin(*hosting_asns), F.lit("hosting"))
    if mobile_asns:
        out = out.when(a.isin(*mobile_asns), F.lit("mobile"))
    return out.when(a.isNull() | (a == 0), F.lit("unknown")).otherwise(F.lit("residential"))


def ja4_rarity(ja4: Column | str) -> Column:
    """Heuristic rarity of a JA4 fingerprint from its text alone."""
    j = col_of(ja4)
    return (
        F.when(j.isNull() | (F.length(j) == 0), F.lit(0.0))
        .when(F.lower(j).contains("bot") | (F.length(j) < 20), F.lit(0.9))
        .when(j.startswith("ja4h_"), F.lit(0.3))
        .otherwise(F.lit(0.6))
    )


def ipv4_to_long(ip: Column | str) -> Column:
    """Dotted-quad IPv4 text as an unsigned number; null unless well formed."""
    s = col_of(ip)
    parts = [F.regexp_extract(s, IPV4_TEXT, i).try_cast("long") for i in range(1, 5)]
    ok = s.rlike(IPV4_TEXT)
    for p in parts:
        ok = ok & (p <= 255)
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(F.coalesce(ok, F.lit(False)), value)


def epoch_text(ts: Column | str) -> Column:
    """Epoch seconds with the microsecond fraction, no trailing zeros ('1.5', '2.0')."""
    micros = F.unix_micros(col_of(ts))
    secs = F.floor(micros / F.lit(1_000_000)).cast("long")
    frac = micros - secs * F.lit(1_000_000)
    digits = F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", "")
    return F.concat(secs.cast("string"), F.lit("."), F.when(digits == "", F.lit("0")).otherwise(digits))


def js_round(x: Column) -> Column:
    """JavaScript ``Math.round``: floor(x + 0.5)."""
    return F.floor(x + F.lit(0.5))


def action_from_score(score: Column, thresholds=config.DEFAULT_THRESHOLDS) -> Column:
    """Action of a score: the first threshold (highest first) it reaches, else count."""
    expr = None
    for action, minimum in thresholds:
        expr = F.when(score >= F.lit(minimum), F.lit(action)) if expr is None else expr.when(
            score >= F.lit(minimum), F.lit(action)
        )
    return expr.otherwise(F.lit("count"))


def trunc_adjusted(counted: Column, challenged: Column, rate: float = config.CHALLENGE_PASS_RATE) -> Column:
    """counted + trunc(challenged * rate), computed in doubles (90 challenged add 62)."""
    return (counted + F.floor(challenged.cast("double") * F.lit(rate))).cast("long")


def json_get(value: Column, field: str) -> Column:
    """A top-level JSON field as text (numbers and strings alike)."""
    return F.get_json_object(value, f"$.{field}")
