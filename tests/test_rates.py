from decimal import Decimal

from pyspark.sql import functions as F

from churnscope.functions import rates


def _eval(spark, col):
    return spark.range(1).select(col.alias("v")).first().v


def test_tie_rounds_away_from_zero(spark):
    assert _eval(spark, rates.percent(F.lit(23), F.lit(160))) == Decimal("14.38")
    assert _eval(spark, rates.percent(F.lit(1), F.lit(8), 1)) == Decimal("12.5")
    assert _eval(spark, rates.round_ratio(F.lit(-1040), F.lit(9), 0)) == -116
    assert _eval(spark, rates.round_ratio(F.lit(-5), F.lit(2), 0)) == -3


def test_zero_denominator_is_null(spark):
    assert _eval(spark, rates.percent(F.lit(3), F.lit(0))) is None


def test_exact_mean_of_ratios(spark):
    terms = [(F.lit(1), F.lit(3)), (F.lit(2), F.lit(3)), (F.lit(0), F.lit(0))]
    # (33.333... + 66.666...) / 2 = 50 exactly; the empty term is skipped.
    assert _eval(spark, rates.mean_of_ratios(terms)) == Decimal("50.00")
    none = [(F.lit(1), F.lit(0))]
    assert _eval(spark, rates.mean_of_ratios(none)) is None


def test_large_denominators_stay_exact(spark):
    # 1234499999 * 100 / 10**10 = 12.34499999: just below a tie, so it must round down.
    # Rounding first to six places (as wide decimal division does) would give 12.35.
    assert _eval(spark, rates.percent(F.lit(1234499999), F.lit(10**10))) == Decimal("12.34")
    assert _eval(spark, rates.percent(F.lit(1234500000), F.lit(10**10))) == Decimal("12.35")
