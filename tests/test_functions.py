"""Column expressions: keys, cell parsing, bands, JSON readings, addresses, hours."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandscore.functions import (
    city_key,
    clean_label,
    fill_template,
    has_city_key,
    hour_value,
    parse_grouped_int,
    percent_encode,
    rain_marks,
    temperature_marks,
)
from demandscore.functions import weather_json as wj


def _values(spark, rows, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in rows], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_city_key_trims_only_spaces(spark):
    rows = ["Agra", " agra ", "AGRA", "agra\t", " agra", "", None, "  "]
    assert _values(spark, rows, city_key) == ["agra", "agra", "agra", "agra\t", " agra", "", None, ""]
    assert _values(spark, rows, has_city_key) == [True, True, True, True, True, False, False, False]


def test_clean_label(spark):
    rows = [" Alder (Old Town) ", "Birch[2]", "\n Kalezosouru \n", "Mazamiyinagar (Municipal Corporation)", "(x)", None]
    assert _values(spark, rows, clean_label) == ["alder", "birch[2]", "kalezosouru", "mazamiyinagar", "", None]


def test_parse_grouped_int(spark):
    rows = ["1,23,456", "1.5", "900[2]", "-5", "", "312.127", "202,142[3]", "—", "n/a", " 59627 ", None]
    assert _values(spark, rows, parse_grouped_int) == [123456, 15, None, None, None, 312127, None, None, None, 59627, None]


def test_temperature_bands(spark):
    rows = [19.99, 20.0, 30.0, 30.01, -5.0, None]
    assert _values(spark, rows, temperature_marks, "double") == [25, 50, 50, 10, 25, None]


def test_rain_bands(spark):
    rows = [0.0, 0.01, 2.0, 2.01, 5.0, 5.01, 10.0, 10.01, -1.0, None]
    assert _values(spark, rows, rain_marks, "double") == [50, 40, 40, 25, 25, 10, 10, 0, 40, None]


def test_hour_values_total_120(spark):
    values = _values(spark, list(range(24)), hour_value, "bigint")
    assert values[5] == 0 and values[9] == 10 and values[14] == 10 and values[15] == 4 and values[22] == 2
    assert sum(values) == 120


def test_percent_encoding(spark):
    rows = ["vashara nagar", "a\tb", "x~y-z_.", "a+b*c", "é", "a&b=c"]
    expected = ["vashara%20nagar", "a%09b", "x~y-z_.", "a%2Bb%2Ac", "%C3%A9", "a%26b%3Dc"]
    assert _values(spark, rows, percent_encode) == expected
    url = _values(spark, ["thessapur kalan  "], lambda c: fill_template("https://w.example/q={city}&units=metric", c))
    assert url == ["https://w.example/q=thessapur%20kalan%20%20&units=metric"]
    with pytest.raises(ValueError):
        fill_template("no placeholder", F.col("v"))


# Bodies are made up for the test: valid, wrong-typed and truncated responses.
BODIES = [
    ('{"main":{"temp":25},"rain":{"1h":2.5}}', None, 25.0, 2.5),
    ('{"main":{"temp":20.10},"rain":{"3h":1}}', None, 20.1, 0.0),
    ('{"main":{"temp":-3}}', None, -3.0, 0.0),
    ('{"main":{"temp":1.5e1},"rain":{"1h":"x"}}', None, 15.0, 0.0),
    ('{"main":{"temp":"25"}}', "no_temp", None, None),
    ('{"main":{"temp":null}}', "no_temp", None, None),
    ('{"main":{}}', "no_temp", None, None),
    ('{"main":[1]}', "no_main", None, None),
    ('{"cod":401,"message":"Invalid key"}', "no_main", None, None),
    ('[{"main":{"temp":1}}]', "not_json", None, None),
    ('{"main":{"temp":25}', "not_json", None, None),
    ("<html><body>Bad Gateway</body></html>", "not_json", None, None),
    ("", "not_json", None, None),
    ('{"main":{"temp":20}}<html>', "not_json", None, None),
    ('{"main":{"temp":20}} {"main":{"temp":21}}', "not_json", None, None),
    (' {"main":{"temp":20}}\n', None, 20.0, 0.0),
    ('{"main":{"temp":20,"temp":21},"cod":1,"cod":2}', None, 21.0, 0.0),
    (None, "no_body", None, None),
]


def test_weather_body_reading(spark):
    df = spark.createDataFrame([(b,) for b, *_ in BODIES], "body string")
    doc = wj.parse_body("body")
    out = df.select(
        wj.reject_reason(F.col("body"), doc).alias("reason"),
        F.when(wj.reject_reason(F.col("body"), doc).isNull(), wj.temperature(doc)).alias("t"),
        F.when(wj.reject_reason(F.col("body"), doc).isNull(), wj.rainfall_mm(doc)).alias("r"),
    ).collect()
    assert [tuple(r) for r in out] == [(reason, t, r) for _, reason, t, r in BODIES]


def test_latest_per_key_matches_brute_force_and_hashes(spark):
    import random

    from demandscore.operators.keyed import latest_per_key

    rng = random.Random(7)
    times = [dt.datetime(1969, 12, 31, 23, 59, 59), dt.datetime(1970, 1, 1), dt.datetime(2026, 7, 1, 9, 30)]
    ids = [-(2**63), -5, 0, 3, 2**63 - 1]
    rows = []
    for n in range(300):
        key = rng.choice(["a", "b", "c", "hot"] + ["hot"] * 6)
        t, i = rng.choice(times), rng.choice(ids)
        # Rows with equal time and id carry equal values, as copies do.
        rows.append((key, t, i, float((t.toordinal() * 31 + i) % 1000)))
    rows += rows[:20]  # exact copies
    df = spark.createDataFrame(rows, "key string, t timestamp, i long, v double")
    result = latest_per_key(df, ["key"], "t", "i", ["t", "i", "v"])
    got = {r.key: (r.t, r.i, r.v) for r in result.collect()}
    want = {}
    for key, t, i, v in rows:
        if key not in want or (t, i) > want[key][:2]:
            want[key] = (t, i, v)
    assert got == want
    assert "HashAggregate" in result._jdf.queryExecution().executedPlan().toString()
