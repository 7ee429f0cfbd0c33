"""Weekly retraining of the bot classifier, each model tested on the week after its training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.operators import ml, scoring
from sightline.session import staged


def area_under_roc(scored: DataFrame, by: str, score: str) -> DataFrame:
    """Per ``by``: the share of (label 1, label 0) pairs that ``score`` puts in order, ties counting half.

    The result column is named ``auc``; it is null where a class is missing.
    Rows without a score are left out.
    """
    per_score = (
        scored.where(F.col(score).isNotNull())
        .groupBy(by, score)
        .agg(F.sum("label").alias("bots"), F.sum(1 - F.col("label")).alias("people"))
    )
    lower = Window.partitionBy(by).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    in_order = F.col("bots") * (F.coalesce(F.sum("people").over(lower), F.lit(0)) + F.col("people") / 2)
    return (
        per_score.withColumn("in_order", in_order)
        .groupBy(by)
        .agg(F.try_divide(F.sum("in_order"), F.sum("bots") * F.sum("people")).alias("auc"))
    )


def _weekly_sums(features: DataFrame) -> DataFrame:
    """Per session and week of activity: sums of the model's inputs, and the greatest rule score.

    What was known of a session at any week's start is the sum over its earlier weeks.
    """
    numeric = [F.sum(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in ml.NUMERIC_FEATURES]
    asn = [F.sum((F.col("asn_type") == t).cast("double")).alias(f"asn_{t}") for t in ml.ASN_TYPES]
    rules = F.round(scoring.rule_score(scoring.stream_rules()), 3)
    return features.groupBy("session_id", F.to_date(F.date_trunc("week", "window_start")).alias("week")).agg(
        F.count(F.lit(1)).alias("windows"), *numeric, *asn, F.max(rules).alias("rules_score")
    )


def _sessions(weekly: DataFrame, inputs: list[str]) -> DataFrame:
    """Each session's first week, greatest rule score and mean inputs over the given weeks."""
    return weekly.groupBy("session_id").agg(
        F.min("week").alias("week_start"),
        F.max("rules_score").alias("rules_score"),
        *[(F.sum(c) / F.sum("windows")).alias(c) for c in inputs],
    )


def weekly_model_retraining(features: DataFrame, reviews: DataFrame, out_dir: str) -> DataFrame:
    """Per week with labelled sessions: sizes, the AUC of the week's model and of the rules, and which one wins.

    A week's model learns from the sessions, requests and reviews before the
    week began and is tested on the sessions that began in it.  Weeks whose
    training sessions hold one class have no model.  Models go to
    ``out_dir/models/<week>``, the comparison to ``out_dir/promotions``.
    """
    from pyspark.ml.functions import vector_to_array

    spark = features.sparkSession
    inputs = [*ml.NUMERIC_FEATURES, *[f"asn_{t}" for t in ml.ASN_TYPES]]
    weekly = staged(_weekly_sums(features), "weekly-sessions")
    tests = staged(_sessions(weekly, inputs).join(ml.session_labels(reviews), "session_id"), "weekly-tests")

    results = None
    # One pass per week of history; the sessions themselves stay in the cluster.
    for (week,) in tests.select("week_start").distinct().orderBy("week_start").collect():
        known = ml.session_labels(reviews.where(F.col("review_date") < F.lit(week).cast("timestamp")))
        train = _sessions(weekly.where(F.col("week") < F.lit(week)), inputs).join(known, "session_id")
        train = staged(train, "weekly-training")
        classes = {label: n for label, n in train.groupBy("label").count().collect()}
        test = tests.where(F.col("week_start") == F.lit(week))
        if len(classes) == 2:
            model = ml.bot_classifier(inputs).fit(train)
            model.write().save(f"{out_dir}/models/{week}")
            test = model.transform(test).withColumn("model_score", vector_to_array("probability")[1])
        else:
            test = test.withColumn("model_score", F.lit(None).cast("double"))
        test = test.select("week_start", "label", "rules_score", "model_score", F.lit(sum(classes.values())).cast("long").alias("train_sessions"))
        test.write.mode("append").parquet(f"{out_dir}/tests")
        results = spark.read.schema(test.schema).parquet(f"{out_dir}/tests")

    if results is None:
        results = tests.select("week_start", "label", "rules_score", F.lit(0.0).alias("model_score"), F.lit(0).cast("long").alias("train_sessions"))
    sizes = results.groupBy("week_start").agg(F.max("train_sessions").alias("train_sessions"), F.count(F.lit(1)).alias("test_sessions"))
    compared = (
        sizes.join(area_under_roc(results, "week_start", "model_score").withColumnRenamed("auc", "model_auc"), "week_start", "left")
        .join(area_under_roc(results, "week_start", "rules_score").withColumnRenamed("auc", "rules_auc"), "week_start", "left")
        .withColumn("promoted", F.coalesce(F.col("model_auc") > F.col("rules_auc"), F.lit(False)))
    )
    compared.write.parquet(f"{out_dir}/promotions")
    return spark.read.schema(compared.schema).parquet(f"{out_dir}/promotions")
