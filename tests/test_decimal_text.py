"""Alert and profile values are written as the shortest decimal that reads
back as the same double; checked against Python's shortest repr."""

from __future__ import annotations

import math
import random
import struct
from decimal import Decimal

from aerowatch.functions.columns import with_decimal_text


def _expected(x):
    if x is None or math.isnan(x):
        return None
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    text = format(Decimal(repr(x)), "f")
    return text if "." in text else text + ".0"


def test_examples(spark):
    values = [0.0, -0.0, 105.0, 11.5, 9.5, 1e7, 1e-5, 55.00000000000001, 0.1 + 0.2, -3.25,
              5e-324, 2.0 ** 60, None, float("nan"), float("inf")]
    rows = with_decimal_text(spark.createDataFrame([(v,) for v in values], "v DOUBLE"),
                             "v", "t").collect()
    assert [r["t"] for r in rows] == [_expected(v) for v in values]
    assert rows[5]["t"] == "10000000.0" and rows[6]["t"] == "0.00001"


def test_random_doubles_below_two_to_the_63(spark):
    rng = random.Random(3)
    values = []
    while len(values) < 20_000:
        x = struct.unpack("<d", struct.pack("<Q", rng.getrandbits(64)))[0]
        if math.isfinite(x) and abs(x) < 2.0 ** 63:
            values.append(x)
    values += [round(rng.uniform(-1e5, 1e5), rng.randrange(0, 7)) for _ in range(20_000)]
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randrange(-20, 19) for _ in range(20_000)]
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE")
    got = with_decimal_text(df, "v", "t").collect()
    wrong = [(r["v"], r["t"]) for r in got if r["t"] != _expected(r["v"])]
    assert wrong == []
