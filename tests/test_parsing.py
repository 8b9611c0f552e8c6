from pyspark.sql import functions as F

from netgauge.functions.parsing import (
    decimal_text_to_int,
    decimal_text_to_long,
    epoch_text_to_ns,
    epoch_time_problem,
    ns_to_epoch_text,
)
from netgauge.functions.timebins import floor_div, window_start


def _one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_epoch_text_is_exact_to_the_nanosecond(spark):
    assert _one(spark, epoch_text_to_ns, "1700000000.5") == 1_700_000_000_500_000_000
    assert _one(spark, epoch_text_to_ns, "1772409651.144475867") == 1_772_409_651_144_475_867
    assert _one(spark, epoch_text_to_ns, "1772409651.144475") == 1_772_409_651_144_475_000
    assert _one(spark, epoch_text_to_ns, "1772409600") == 1_772_409_600_000_000_000


def test_unusable_epoch_text_is_null_without_error(spark):
    for bad in ["x", "NaN", "", "  ", "17724O9600.5", "9999999999.5", "-", "1.2.3", "1e9", None]:
        assert _one(spark, epoch_text_to_ns, bad) is None, bad
    assert _one(spark, epoch_time_problem, None) == "time_epoch missing"
    assert _one(spark, epoch_time_problem, "x") == "time_epoch is not a plain decimal number"
    assert _one(spark, epoch_time_problem, "9999999999.5") == "time_epoch beyond BIGINT nanoseconds"
    assert _one(spark, epoch_time_problem, "1700000000.5") is None


def test_decimal_integers(spark):
    assert _one(spark, decimal_text_to_long, "3442221483") == 3442221483
    assert _one(spark, decimal_text_to_long, "12.0") is None
    assert _one(spark, decimal_text_to_long, "99999999999999999999") is None
    assert _one(spark, decimal_text_to_int, "5") == 5
    assert _one(spark, decimal_text_to_int, "x") is None


def test_nanoseconds_render_with_nine_decimals(spark):
    assert _one(spark, ns_to_epoch_text, 1_772_409_600_500_000_000, "bigint") == "1772409600.500000000"
    assert _one(spark, ns_to_epoch_text, 1_700_000_000_000_000_001, "bigint") == "1700000000.000000001"


def test_bins_are_exact_on_large_values(spark):
    # Dividing as a double would land in the wrong second here.
    v = 1_700_000_000_999_999_999
    assert _one(spark, lambda c: floor_div(c, 1_000_000_000), v, "bigint") == 1_700_000_000
    assert _one(spark, lambda c: window_start(c, 500_000_000), v, "bigint") == 1_700_000_000_500_000_000
