"""Generated inputs: native column expressions against plain-Python statements of the same rules."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewatch.functions.scoring import repair_vessel_delayed, weather_fault_probability

LEVELS = ["low", "medium", "high", "critical"]


def py_probability(wind, gust, wave, rain):
    def clip(x):
        return max(0.0, min(1.0, x))

    wind, gust, wave, rain = (0.0 if v is None else v for v in (wind, gust, wave, rain))
    p = 0.30 * clip(wave / 4.0) + 0.30 * clip(gust / 80.0) + 0.20 * clip(wind / 60.0) + (0.20 if rain > 5.0 else 0.0)
    return math.floor(clip(p) * 1000.0 + 0.5) / 1000.0


measure = st.one_of(st.none(), st.floats(min_value=0, max_value=200, allow_nan=False),
                    st.sampled_from([0.0, 2.5, 5.0, 60.0, 80.0, 4.0]))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(measure, measure, measure, measure), min_size=1, max_size=60))
def test_weather_rules(spark, rows):
    df = spark.createDataFrame(rows, "wind double, gust double, wave double, rain double")
    got = df.select(
        weather_fault_probability(F.col("wind"), F.col("gust"), F.col("wave"), F.col("rain")).alias("p"),
        repair_vessel_delayed(F.col("wave"), F.col("gust")).alias("d"),
    ).collect()
    for (wind, gust, wave, rain), r in zip(rows, got):
        assert r["p"] == py_probability(wind, gust, wave, rain)
        assert r["d"] == ((wave or 0.0) > 2.5 or (gust or 0.0) > 60.0)
baselines = st.sampled_from(LEVELS + ["urgent", "", "Medium"])
