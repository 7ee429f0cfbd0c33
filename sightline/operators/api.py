"""Scoring posted feature vectors: validation, defaults, API rule set.

Bodies are parsed once into a VARIANT, whose per-row type information tells a
JSON string from a number, so the validation matches a typed request model:
ids must be strings, rates numbers (numeric strings accepted), segment counts
integers.  Every failing field is listed in ``errors`` (sorted); valid rows are
scored with the nine API rules.  A pure projection: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.operators import scoring

REQUIRED_STRINGS = ("channel_id", "session_id")
REQUIRED_NUMBERS = ("reqs_per_min", "avg_ttfb_ms", "cadence_std_ms", "non200_rate")
REQUIRED_INTEGERS = ("unique_segments",)
# Optional fields and their defaults.
OPTIONAL_NUMBERS = {"cmcd_bl_avg": None, "ja4_rarity_score": 0.0, "referrer_entropy": 0.0}
OPTIONAL_INTEGERS = {"cmcd_br_changes": 0}
OPTIONAL_STRINGS = {"asn_type": "unknown"}

_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _field(v: Column, name: str) -> tuple[Column, Column]:
    """(variant value, its type name or null when missing / JSON null)."""
    val = F.try_variant_get(v, f"$.{name}", "variant")
    typ = F.when(val.isNotNull() & ~F.is_variant_null(val), F.schema_of_variant(val))
    return val, typ


def _is_numeric(typ: Column) -> Column:
    cond = F.lit(False)
    for t in _NUMERIC_TYPES:
        cond = cond | typ.startswith(t)
    return cond


def _number(val: Column, typ: Column) -> tuple[Column, Column]:
    """(value as double, ok) for a number or numeric string."""
    text = F.try_variant_get(val, "$", "string")
    as_num = F.when(_is_numeric(typ), F.try_variant_get(val, "$", "double"))
    as_text = F.when((typ == "STRING") & text.rlike(_NUMBER_TEXT), F.trim(text).try_cast("double"))
    out = F.coalesce(as_num, as_text)
    return out, out.isNotNull()


def _integer(val: Column, typ: Column) -> tuple[Column, Column]:
    """(value as long, ok) for an integer, an integral decimal or integer text."""
    d = F.try_variant_get(val, "$", "double")
    text = F.try_variant_get(val, "$", "string")
    from_num = F.when(_is_numeric(typ) & (d == F.floor(d)), F.try_variant_get(val, "$", "bigint"))
    from_text = F.when((typ == "STRING") & text.rlike(_INTEGER_TEXT), F.trim(text).try_cast("long"))
    out = F.coalesce(from_num, from_text)
    return out, out.isNotNull()


def validate_features(requests: DataFrame, body: str = "body") -> DataFrame:
    """Typed feature columns, ``valid`` and sorted ``errors`` for each posted body."""
    v = F.try_parse_json(F.col(body))
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    cols, errs = {}, []
    for name in REQUIRED_STRINGS:
        val, typ = _field(v, name)
        ok = typ == "STRING"
        cols[name] = F.when(ok, F.try_variant_get(val, "$", "string"))
        errs.append(F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)))
    for name in REQUIRED_NUMBERS:
        val, typ = _field(v, name)
        out, ok = _number(val, typ)
        cols[name] = out
        errs.append(F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)))
    for name in REQUIRED_INTEGERS:
        val, typ = _field(v, name)
        out, ok = _integer(val, typ)
        cols[name] = out
        errs.append(F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)))
    for name, default in OPTIONAL_NUMBERS.items():
        val, typ = _field(v, name)
        out, ok = _number(val, typ)
        cols[name] = F.when(typ.isNull(), F.lit(default).cast("double")).otherwise(out)
        errs.append(F.when(typ.isNotNull() & ~ok, F.lit(name)))
    for name, default in OPTIONAL_INTEGERS.items():
        val, typ = _field(v, name)
        out, ok = _integer(val, typ)
        cols[name] = F.when(typ.isNull(), F.lit(default).cast("long")).otherwise(out)
        errs.append(F.when(typ.isNotNull() & ~ok, F.lit(name)))
    for name, default in OPTIONAL_STRINGS.items():
        val, typ = _field(v, name)
        cols[name] = F.when(typ.isNull(), F.lit(default)).otherwise(F.when(typ == "STRING", F.try_variant_get(val, "$", "string")))
        errs.append(F.when(typ.isNotNull() & (typ != "STRING"), F.lit(name)))
    errors = F.when(~is_obj, F.array(F.lit("body"))).otherwise(F.array_sort(F.array_compact(F.array(*errs))))
    out = requests.select("*", *[c.alias(n) for n, c in cols.items()], errors.alias("errors"))
    return out.withColumn("valid", F.size("errors") == 0)


def api_scoring(requests: DataFrame) -> DataFrame:
    """Validated, defaulted and scored posted feature vectors (invalid rows keep null scores)."""
    checked = validate_features(requests)
    scored = scoring.score_rules(checked, scoring.api_rules())
    ok = F.col("valid")
    return scored.select(
        "request_id",
        F.col("received_at").alias("ts"),
        "session_id",
        "channel_id",
        "valid",
        F.col("errors").cast("array<string>").alias("errors"),
        F.when(ok, F.round("raw_score", 3)).alias("score"),
        F.when(ok, F.lit(0.8)).alias("confidence"),
        F.when(ok, F.col("reasons")).alias("reasons"),
        F.when(ok, F.col("action")).alias("action"),
        F.when(ok, F.lit("v2.0_api")).alias("model_version"),
    )


def run_api_scoring(requests: DataFrame, decisions_path: str, rejects_path: str) -> None:
    """Write valid decisions to the decisions table and rejected bodies with their errors."""
    scored = api_scoring(requests)
    scored.where("valid").drop("valid", "errors").write.mode("append").parquet(decisions_path)
    requests.join(scored.where(~F.col("valid")).select("request_id", "errors"), "request_id").write.mode(
        "append"
    ).parquet(rejects_path)


# Reference SQL (DuckDB): the same validation with DuckDB's JSON types.
def _api_sql() -> str:
    from sightline.operators.scoring import rule_sql

    num_text = r"'^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"
    int_text = r"'^\s*[+-]?[0-9]+\s*$'"

    def t(f):
        return f"json_type(b, '$.{f}')"

    def num(f):
        return (
            f"CASE WHEN {t(f)} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(b->>'{f}' AS DOUBLE) "
            f"WHEN {t(f)} = 'VARCHAR' AND regexp_matches(b->>'{f}', {num_text}) THEN CAST(trim(b->>'{f}') AS DOUBLE) END"
        )

    def integer(f):
        return (
            f"CASE WHEN {t(f)} IN ('BIGINT', 'UBIGINT') THEN CAST(b->>'{f}' AS BIGINT) "
            f"WHEN {t(f)} = 'DOUBLE' AND CAST(b->>'{f}' AS DOUBLE) = floor(CAST(b->>'{f}' AS DOUBLE)) "
            f"THEN CAST(CAST(b->>'{f}' AS DOUBLE) AS BIGINT) "
            f"WHEN {t(f)} = 'VARCHAR' AND regexp_matches(b->>'{f}', {int_text}) THEN CAST(trim(b->>'{f}') AS BIGINT) END"
        )

    def present(f):
        return f"({t(f)} IS NOT NULL AND {t(f)} != 'NULL')"

    cols = {
        "session_id": f"CASE WHEN {t('session_id')} = 'VARCHAR' THEN b->>'session_id' END",
        "channel_id": f"CASE WHEN {t('channel_id')} = 'VARCHAR' THEN b->>'channel_id' END",
        "reqs_per_min": num("reqs_per_min"),
        "avg_ttfb_ms": num("avg_ttfb_ms"),
        "cadence_std_ms": num("cadence_std_ms"),
        "non200_rate": num("non200_rate"),
        "unique_segments": integer("unique_segments"),
        "cmcd_bl_avg": num("cmcd_bl_avg"),
        "cmcd_br_changes": f"CASE WHEN {present('cmcd_br_changes')} THEN {integer('cmcd_br_changes')} ELSE 0 END",
        "ja4_rarity_score": f"CASE WHEN {present('ja4_rarity_score')} THEN {num('ja4_rarity_score')} ELSE 0.0 END",
        "referrer_entropy": f"CASE WHEN {present('referrer_entropy')} THEN {num('referrer_entropy')} ELSE 0.0 END",
        "asn_type": f"CASE WHEN NOT {present('asn_type')} THEN 'unknown' WHEN {t('asn_type')} = 'VARCHAR' "
        f"THEN b->>'asn_type' END",
    }
    required = ["channel_id", "session_id", "reqs_per_min", "avg_ttfb_ms", "cadence_std_ms", "non200_rate", "unique_segments"]
    optional = ["cmcd_bl_avg", "cmcd_br_changes", "ja4_rarity_score", "referrer_entropy", "asn_type"]
    errs = [f"CASE WHEN {cols[f]} IS NULL THEN '{f}' END" for f in required]
    errs += [f"CASE WHEN {present(f)} AND ({cols[f]}) IS NULL THEN '{f}' END" for f in optional]
    rules = [
        ("datacenter_asn", 0.4, "asn_type = 'hosting'"),
        ("lockstep_cadence", 0.3, "cadence_std_ms < 20"),
        ("high_error_rate", 0.2, "non200_rate > 0.1"),
        ("unusual_request_rate", 0.15, "(reqs_per_min > 25 OR reqs_per_min < 3)"),
        ("uncommon_ja4", 0.25, "ja4_rarity_score > 0.7"),
        ("cmcd_inconsistent", 0.2, "cmcd_bl_avg IS NOT NULL AND cmcd_bl_avg > 0 AND cmcd_bl_avg > 10000 AND cmcd_br_changes > 10"),
        ("low_referrer_entropy", 0.1, "referrer_entropy < 0.5"),
        ("impossible_segment_ratio", 0.3, "unique_segments > 3 * greatest(1, CAST(trunc(reqs_per_min / 10) AS BIGINT))"),
        ("perfect_timing_pattern", 0.4, "cadence_std_ms = 0 AND reqs_per_min > 10"),
    ]
    score, reasons = rule_sql(rules)
    select = ",\n    ".join(f"{c} AS {n}" for n, c in cols.items())
    ladder = (
        "CASE WHEN raw >= 0.8 THEN 'block' WHEN raw >= 0.5 THEN 'challenge' WHEN raw >= 0.3 THEN 'suppress' "
        "ELSE 'count' END"
    )
    return f"""
WITH r AS (
  SELECT request_id, received_at, CASE WHEN obj THEN body END AS b, obj FROM (
    SELECT *, coalesce(json_valid(body), false)
              AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' AS obj
    FROM score_requests)
), f AS (
  SELECT request_id, received_at, obj,
    {select},
    CASE WHEN obj THEN list_sort(list_filter([{", ".join(errs)}], lambda x: x IS NOT NULL)) ELSE ['body'] END AS errors
  FROM r
), s AS (SELECT *, len(errors) = 0 AS valid, {score} AS raw, {reasons} AS fired FROM f)
SELECT request_id, received_at AS ts, session_id, channel_id, valid, errors,
  CASE WHEN valid THEN round(raw, 3) END AS score, CASE WHEN valid THEN 0.8 END AS confidence,
  CASE WHEN valid THEN fired END AS reasons, CASE WHEN valid THEN {ladder} END AS action,
  CASE WHEN valid THEN 'v2.0_api' END AS model_version
FROM s
"""


API_SCORING_SQL = _api_sql()
