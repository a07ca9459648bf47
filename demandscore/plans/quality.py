"""Checks and reports on the raw inputs and on the scores.

A missing signal silently scores zero and a dirty key silently splits a city,
so these reports make both visible before anyone reads a ranking.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandscore.functions.keys import city_key, has_city_key
from demandscore.operators.keyed import split_rejects
from demandscore.operators.shares import exact_sum
from demandscore.schemas import SIGNAL_TABLES


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def validation_reason(numeric: tuple[str, ...]):
    """First reason a signal row cannot be scored as it stands, or NULL."""
    any_null = F.lit(False)
    any_negative = F.lit(False)
    for c in numeric:
        any_null = any_null | F.col(c).isNull()
        any_negative = any_negative | F.coalesce(F.col(c) < 0, F.lit(False))
    return (
        F.when(~has_city_key("city"), F.lit("no_key"))
        .when(any_null, F.lit("null_value"))
        .when(any_negative, F.lit("negative_value"))
    )


def validate_signals(tables: Mapping[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """(passed rows per table, unchanged; failing rows with table_name and reason)."""
    passed, failed = {}, []
    for name, numeric in SIGNAL_TABLES.items():
        checked = tables[name].withColumn("_reason", validation_reason(numeric))
        kept, rejected = split_rejects(checked, F.col("_reason").isNull())
        passed[name] = kept.drop("_reason")
        failed.append(
            rejected.select(F.lit(name).alias("table_name"), "city", "loaded_at", F.col("_reason").alias("reason"))
        )
    return passed, _stack(failed)


def key_variant_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per city key: raw spellings, rows, and how many signal files carry it.

    Two aggregates: first per (key, spelling, file) with map-side combining,
    then per key over those few rows.
    """
    rows = _stack(
        [
            tables[name].where(has_city_key("city")).select(city_key("city").alias("key"), "city", F.lit(name).alias("t"))
            for name in SIGNAL_TABLES
        ]
    )
    per_spelling = rows.groupBy("key", "city", "t").agg(F.count(F.lit(1)).alias("n"))
    return per_spelling.groupBy("key").agg(
        F.count_distinct("city").alias("spellings"),
        F.sum("n").alias("rows"),
        F.count_distinct("t").cast("int").alias("tables_with_key"),
    ).withColumnRenamed("key", "city").select("city", "spellings", "rows", "tables_with_key")


def duplicate_key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Keys occurring more than once in a file: rows, distinct whole rows, distinct values.

    Distinct counts are built by grouping (which treats NULLs as equal) in
    three aggregates of shrinking size, never by collecting a group's rows.
    """
    parts = []
    for name, numeric in SIGNAL_TABLES.items():
        df = tables[name]
        cols = list(df.columns)
        keyed = df.select(F.lit(name).alias("table_name"), city_key("city").alias("key"), *cols)
        whole = keyed.groupBy("table_name", "key", *cols).agg(F.count(F.lit(1)).alias("n"))
        values = whole.groupBy("table_name", "key", *numeric).agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("whole_rows")
        )
        per_key = values.groupBy("table_name", "key").agg(
            F.sum("n").alias("rows"),
            F.sum("whole_rows").alias("distinct_rows"),
            F.count(F.lit(1)).alias("distinct_values"),
        )
        parts.append(per_key.where(F.col("rows") > 1))
    out = _stack(parts)
    return out.select("table_name", F.col("key").alias("city"), "rows", "distinct_rows", "distinct_values")


def signal_coverage(
    spine: DataFrame,
    tables: Mapping[str, DataFrame],
    population_rows: DataFrame,
    observations: DataFrame,
) -> DataFrame:
    """Per known city key, which signals have at least one row with that key.

    All presence marks are stacked and pivoted with one keyed aggregate.
    """
    flags = {
        "has_tourism": tables["tourism_cities"],
        "has_movements": tables["movements"],
        "has_poi": tables["poi_counts"],
        "has_revenue": tables["third_parties"],
        "has_safety": tables["city_safety"],
        "has_population": population_rows,
        "has_weather": observations,
    }
    marks = _stack(
        [spine.select(F.col("city").alias("key"), F.lit("spine").alias("flag"))]
        + [df.select(city_key("city").alias("key"), F.lit(flag).alias("flag")).distinct() for flag, df in flags.items()]
    )
    pivot = marks.groupBy("key").agg(
        *[F.max(F.col("flag") == F.lit(flag)).alias(flag) for flag in ["spine", *flags]]
    )
    return pivot.where(F.col("spine")).select(F.col("key").alias("city"), *[F.col(f) for f in flags])


def share_totals_check(scores: Mapping[str, DataFrame]) -> DataFrame:
    """Per score set: rows, NULL scores and the total of the rounded scores (exact sum)."""
    parts = []
    for name, df in scores.items():
        score_col = [c for c in df.columns if c.endswith("_score")][0]
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                (F.count(F.lit(1)) - F.count(score_col)).alias("null_scores"),
                exact_sum(score_col).alias("total"),
            ).select(F.lit(name).alias("score"), "rows", "null_scores", "total")
        )
    return _stack(parts)


def approx_distinct_cities(tables: Mapping[str, DataFrame], rsd: float = 0.015) -> DataFrame:
    """Per table: exact rows and a HyperLogLog++ estimate of distinct city keys.

    All tables' keys are stacked and aggregated per table in one job; each
    task sends one small sketch per table (2**13 registers at rsd 0.015, a
    typical error of 1.5 %), whatever the number of rows or keys.
    """
    stacked = _stack(
        [df.select(F.lit(name).alias("table_name"), city_key("city").alias("key")) for name, df in tables.items()]
    )
    return stacked.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("key", rsd).alias("distinct_cities"),
    )


def approx_hot_cities(weather_responses: DataFrame, min_share: float = 0.01) -> DataFrame:
    """City keys drawing at least ``min_share`` of all requests, with their counts.

    Counting per key combines map-side, so the shuffle carries one row per key
    per task however skewed the keys are; the counts are exact, which is
    within any error bound asked for.
    """
    keyed = weather_responses.select(city_key("city").alias("city"))
    total = keyed.agg(F.count(F.lit(1))).scalar()
    counts = keyed.groupBy("city").agg(F.count(F.lit(1)).alias("requests"))
    return counts.where(F.col("requests") >= F.lit(min_share) * total).select(
        "city", "requests", (F.col("requests") / total).alias("share")
    )


# DuckDB reference SQL. key(s) = trim(lower(s), ' ') removes only U+0020.
def _signal_union(columns: str) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{t}' AS t, {columns} FROM {t}" for t in SIGNAL_TABLES)


KEY_VARIANT_REPORT_SQL = f"""
WITH s AS ({_signal_union("city")}),
     k AS (SELECT trim(lower(city), ' ') AS key, city, t FROM s
           WHERE city IS NOT NULL AND trim(lower(city), ' ') <> '')
SELECT key AS city, count(DISTINCT city) AS spellings, count(*) AS rows,
       CAST(count(DISTINCT t) AS INTEGER) AS tables_with_key
FROM k GROUP BY key
"""


def _duplicates_sql(table: str, numeric: tuple[str, ...]) -> str:
    values = ", ".join(numeric)
    return f"""
SELECT '{table}' AS table_name, w.key AS city, w.rows, w.distinct_rows, v.distinct_values
FROM (SELECT key, sum(n) AS rows, count(*) AS distinct_rows
      FROM (SELECT trim(lower(city), ' ') AS key, count(*) AS n FROM {table}
            GROUP BY city, {values}, loaded_at) GROUP BY key) w
JOIN (SELECT key, count(*) AS distinct_values
      FROM (SELECT DISTINCT trim(lower(city), ' ') AS key, {values} FROM {table}) GROUP BY key) v
  ON w.key IS NOT DISTINCT FROM v.key
WHERE w.rows > 1"""


DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(_duplicates_sql(t, cols) for t, cols in SIGNAL_TABLES.items())


def _validation_sql(table: str, numeric: tuple[str, ...]) -> str:
    any_null = " OR ".join(f"{c} IS NULL" for c in numeric)
    any_negative = " OR ".join(f"{c} < 0" for c in numeric)
    return f"""
SELECT * FROM (
  SELECT '{table}' AS table_name, city, loaded_at,
         CASE WHEN city IS NULL OR trim(lower(city), ' ') = '' THEN 'no_key'
              WHEN {any_null} THEN 'null_value'
              WHEN {any_negative} THEN 'negative_value' END AS reason
  FROM {table}) WHERE reason IS NOT NULL"""


SIGNAL_VALIDATION_SQL = "\nUNION ALL\n".join(_validation_sql(t, cols) for t, cols in SIGNAL_TABLES.items())

APPROX_HOT_CITIES_SQL = """
WITH k AS (SELECT trim(lower(city), ' ') AS city FROM weather_responses),
     n AS (SELECT count(*) AS n FROM k)
SELECT city, count(*) AS requests, count(*) / any_value(n.n) AS share
FROM k, n GROUP BY city HAVING count(*) >= 0.01 * any_value(n.n)
"""

SIGNAL_CSV_ROUNDTRIP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written, count(*) AS rows_read, 0::BIGINT AS rows_differing FROM {t}"
    for t in SIGNAL_TABLES
)
