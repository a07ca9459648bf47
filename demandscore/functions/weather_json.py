"""Reading weather responses.

A stored body is usable when it parses as a JSON object whose ``main`` is an
object holding a numeric ``temp``. Parsing uses Spark's VARIANT type, so it
stays inside the JVM and each body is parsed once per row; the type of a
value is read from the variant, which tells the number 25 from the string
"25" and from a JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandscore.functions.keys import _col

_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def parse_body(body: Column | str) -> Column:
    """VARIANT of a list with the body in it, NULL when that is not valid JSON (truncated, HTML, empty).

    A parser ignores what follows the first value of a text, but not what
    follows a value in a list.
    """
    return F.try_parse_json(F.concat(F.lit("["), _col(body), F.lit("]")))


def _type_at(doc: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))


def is_one_object(body: Column | str, doc: Column) -> Column:
    """The text is an object, not an array or scalar, and no second value follows it."""
    trimmed = F.btrim(_col(body), F.lit(" \t\n\r"))
    alone = F.try_variant_get(doc, "$[1]", "variant").isNull()
    return F.coalesce(trimmed.startswith("{") & trimmed.endswith("}") & alone, F.lit(False))


def main_is_object(doc: Column) -> Column:
    return F.coalesce(_type_at(doc, "$[0].main").startswith("OBJECT"), F.lit(False))


def temp_is_numeric(doc: Column) -> Column:
    return F.coalesce(_type_at(doc, "$[0].main.temp").rlike(_NUMERIC_TYPE), F.lit(False))


def temperature(doc: Column) -> Column:
    """main.temp as a double (whole numbers included)."""
    return F.try_variant_get(doc, "$[0].main.temp", "double")


def rainfall_mm(doc: Column) -> Column:
    """rain.1h when it is a number, else 0 (no rain key, only 3h, or a non-number)."""
    path = "$[0].rain['1h']"
    numeric = F.coalesce(_type_at(doc, path).rlike(_NUMERIC_TYPE), F.lit(False))
    return F.when(numeric, F.try_variant_get(doc, path, "double")).otherwise(F.lit(0.0))


# Reasons a response cannot be used, in the order they are checked.
REJECT_REASONS = ("no_body", "not_json", "no_main", "no_temp")


def reject_code(body: Column | str, doc: Column) -> Column:
    """0 when the response is usable, else the 1-based index of the first failing check."""
    body = _col(body)
    return (
        F.when(body.isNull(), F.lit(1))
        .when(doc.isNull() | ~is_one_object(body, doc), F.lit(2))
        .when(~main_is_object(doc), F.lit(3))
        .when(~temp_is_numeric(doc), F.lit(4))
        .otherwise(F.lit(0))
    )


def reason_of(code: Column | str) -> Column:
    """The reject reason of a code from ``reject_code``; NULL for usable (0)."""
    code = _col(code)
    expr = F.when(code == 0, F.lit(None).cast("string"))
    for i, name in enumerate(REJECT_REASONS, start=1):
        expr = expr.when(code == i, F.lit(name))
    return expr


def reject_reason(body: Column | str, doc: Column) -> Column:
    """First reason a response cannot be used, or NULL when it can."""
    return reason_of(reject_code(body, doc))
