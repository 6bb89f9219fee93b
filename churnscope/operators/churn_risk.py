"""How likely each active account is to churn this month, learned from earlier months."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions import months as mo
from churnscope.operators.activity import is_true_churn, live_month_range

#: Ages in months at which a new band of ages begins.
AGE_BANDS = (2, 3, 4, 6, 8, 10, 12, 15, 18, 24, 36, 48)
TRAITS = ["newest", "oldest", "seats", "annual_seats", "renewing_seats"]


def account_months(clean: DataFrame, as_of=mo.DEFAULT_AS_OF, months: int = 13) -> DataFrame:
    """Accounts active at each window month's start, what was known of them then, and whether they churned in the month.

    ``clean`` must hold exact copies once and have ``billing_cycle``, NULL for an unknown plan.
    Only starts before the month, the current ``paused`` status and ends in or after the month
    (which make a row active) are used. ``churned`` is NULL in the last month, whose events
    aren't looked at. All months of an account are columns of one row until the end.
    """
    win = mo.window(as_of, months)
    first, last, live = live_month_range(win)
    begun = mo.month_index(F.col("started_at")).alias("begun")
    seats = clean.where(win.may_be_live()).where(live).select("account_id", (F.col("billing_cycle") == "annual").alias("annual"), begun, first.alias("first"), last.alias("last"))
    churned = clean.where(is_true_churn() & win.contains(F.col("ended_at"))).select("account_id", mo.month_index(F.col("ended_at")).alias("lost"))

    def traits(m: int) -> dict[str, Column]:
        held = F.lit(m).between(F.col("first"), F.col("last"))
        return {
            "latest": F.max(F.when(held, F.col("begun"))),
            "earliest": F.min(F.when(held, F.col("begun"))),
            "seats": F.count_if(held),
            "annual_seats": F.count_if(held & F.col("annual")),
            "renewing_seats": F.count_if(held & F.col("annual") & ((m - F.col("begun")) % 12 == 0)),
            "lost": F.count_if(F.col("lost") == m),
        }

    months_of_window = range(win.first, win.last + 1)
    wide = seats.unionByName(churned, allowMissingColumns=True).groupBy("account_id").agg(*[value.alias(f"{name}_{m}") for m in months_of_window for name, value in traits(m).items()])
    by_month = F.array(*[F.struct(F.lit(m).alias("month"), *[F.col(f"{name}_{m}").alias(name) for name in traits(m)]) for m in months_of_window])
    return wide.select("account_id", F.inline(by_month)).where("seats > 0").select(
        "month",
        "account_id",
        _band(F.col("month") - F.col("latest")).alias("newest"),
        _band(F.col("month") - F.col("earliest")).alias("oldest"),
        "seats",
        "annual_seats",
        "renewing_seats",
        F.when(F.col("month") < win.last, (F.col("lost") > 0).cast("double")).alias("churned"),
    )


def _band(age: Column) -> Column:
    return sum((age >= at).cast("int") for at in AGE_BANDS)


def _with_features(rows: DataFrame) -> DataFrame:
    bands = [(F.col(c) == k).cast("double") for c in ("newest", "oldest") for k in range(1, len(AGE_BANDS) + 1)]
    counts = [F.log1p(F.col(c).cast("double")) for c in ("seats", "annual_seats", "renewing_seats")]
    return rows.withColumn("features", array_to_vector(F.array(*bands, *counts)))


def learn_churn_risk(labelled: DataFrame) -> LogisticRegressionModel | None:
    """A logistic regression over all rows of :func:`account_months` that have a label; None if there are none.

    Accounts with the same traits are counted together first, so the rows that it goes over
    again and again are few, however many accounts there are.
    """
    alike = labelled.where("churned is not null").groupBy(*TRAITS, "churned").agg(F.count("*").cast("double").alias("weight"))
    if alike.isEmpty():
        return None
    return LogisticRegression(labelCol="churned", weightCol="weight", regParam=1e-5, maxIter=60).fit(_with_features(alike))


def churn_risk_scores(rows: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """``rows`` with ``churn_probability``; 0 where no earlier month could be learned from."""
    if model is None:
        return rows.withColumn("churn_probability", F.lit(0.0))
    return model.transform(_with_features(rows)).select(*rows.columns, vector_to_array("probability")[1].alias("churn_probability"))


def risk_quality(scored: DataFrame) -> DataFrame:
    """How well scores rank and add up on labelled rows: share of pairs in the right order, expected and actual churn."""
    alike = scored.groupBy("churned", "churn_probability").agg(F.count("*").cast("double").alias("weight"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="churned", weightCol="weight", numBins=0)
    ranked = None if alike.select("churned").distinct().count() < 2 else evaluator.evaluate(alike)
    return alike.agg(
        F.sum("weight").cast("long").alias("accounts"),
        F.sum(F.col("weight") * F.col("churned")).cast("long").alias("churned"),
        F.sum(F.col("weight") * F.col("churn_probability")).alias("expected"),
        F.lit(ranked).cast("double").alias("ranked_right"),
    )
