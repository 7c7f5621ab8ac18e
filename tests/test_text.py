from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from riskflow.functions.text import decimal_text


def test_decimal_text_is_the_shortest_that_reads_back(spark):
    rng = np.random.default_rng(6)
    values = [0.0, 1.0, -2.5, 1e7, 1e-5, 0.1, 0.3, 1 / 3, 123456.789, 2.0 ** -44, 5e-324, 1.7976931348623157e308, 1e23, 2e-3]
    values += (rng.normal(size=300) * 10.0 ** rng.integers(-30, 30, 300)).tolist()
    rows = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double").select("v", decimal_text(F.col("v")).alias("text")).collect()
    for v, text in rows:
        if v is None:
            assert text is None
            continue
        plain = format(Decimal(repr(v)), "f")
        assert text == (plain if "." in plain else plain + ".0")
