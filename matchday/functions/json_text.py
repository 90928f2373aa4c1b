"""JSON body parsing and value-to-text rules, as Spark column expressions.

Feed bodies arrive as JSON text. They are parsed once into Spark's VARIANT type
and every field is read from the variant, so all of the work stays inside the
JVM and whole-stage code generation.

The text rules follow what a Python loader writes with ``str(obj.get(key, ""))``:

========================  ==================
JSON value                text
========================  ==================
key absent                ``''``
``null``                  ``'None'``
``true`` / ``false``      ``'True'`` / ``'False'``
string                    unchanged
integer                   its digits
other number              shortest float form with a point (``1888.0``, ``1e+20``)
object / array            compact JSON text
========================  ==================

A key repeated inside one object keeps its last value; this needs the session
setting ``spark.sql.variant.allowDuplicateKeys`` (see :func:`enable_duplicate_keys`).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def enable_duplicate_keys(spark: SparkSession) -> None:
    """Let the JSON parser accept repeated keys, the last one winning."""
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")


def parse_lenient(body: Column) -> Column:
    """Parse JSON text to VARIANT; text that is not JSON gives SQL NULL.

    Spark's parser stops after the first value. Here the body is parsed as the first
    element of an array, so text after it shows as a further element or as an error.
    """
    return _alone(F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"end"]'))))


def _alone(whole: Column) -> Column:
    """The first element of an array if only the closing string follows it."""
    alone = (F.try_variant_get(whole, "$[1]", "string") == "end") & F.try_variant_get(whole, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(whole, "$[0]", "variant"))


def variant_type(v: Column) -> Column:
    """Spark's type name of a variant value (``STRING``, ``BIGINT``, ``OBJECT<...>``...)."""
    return F.schema_of_variant(v)


def as_array(v: Column) -> Column:
    """The variant as ``array<variant>``, or NULL when it is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def get_field(v: Column, path: str) -> Column:
    """A nested value as VARIANT; SQL NULL only when the path is absent."""
    return F.try_variant_get(v, path, "variant")


def as_object(v: Column, fields: Iterable[str]) -> Column:
    """Pick top-level keys of a JSON object in one pass.

    Gives a struct of VARIANT fields (SQL NULL for an absent key, a variant null
    for a JSON null), or NULL when the value is not an object. Only the named keys
    are read, however large the object is.
    """
    ddl = ", ".join(f"`{name}`: variant" for name in fields)
    return F.try_variant_get(v, "$", f"struct<{ddl}>")


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object (reads no keys)."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull() & ~F.is_variant_null(v)


# The text rules are built as SQL text and parsed once, which keeps the Python
# side of building a plan cheap however many fields a job flattens. Each stage
# of :func:`with_texts` is a separate projection over named columns, so no stage
# repeats another's work and the generated code stays small.

# Shortest round-trip digits: the first candidate with 15, 16 or 17 significant
# digits that reads back as the same double. format_string rounds the JVM's own
# digit string, which can round twice, so each length is also tried truncated
# from the 17-digit string.
_SHORTEST_SQL = """CASE WHEN {d} IS NULL OR isnan({d}) OR abs({d}) = CAST('Infinity' AS DOUBLE) THEN NULL
    WHEN CAST(format_string('%.14e', {d}) AS DOUBLE) = {d} THEN format_string('%.14e', {d})
    WHEN CAST({t15} AS DOUBLE) = {d} THEN {t15}
    WHEN CAST(format_string('%.15e', {d}) AS DOUBLE) = {d} THEN format_string('%.15e', {d})
    WHEN CAST({t16} AS DOUBLE) = {d} THEN {t16}
    ELSE format_string('%.16e', {d})
END"""

_PARTS_SQL = """named_struct(
    'sign', regexp_extract({s}, '^(-?)([0-9])\\\\.([0-9]+)e([+-][0-9]+)$', 1),
    'digits', concat(
        regexp_extract({s}, '^(-?)([0-9])\\\\.([0-9]+)e([+-][0-9]+)$', 2),
        regexp_replace(regexp_extract({s}, '^(-?)([0-9])\\\\.([0-9]+)e([+-][0-9]+)$', 3), '0+$', '')),
    'exp', CAST(regexp_extract({s}, '^(-?)([0-9])\\\\.([0-9]+)e([+-][0-9]+)$', 4) AS INT))"""

# Sign, significant digits (no trailing zeros) and the decimal exponent of the
# first digit, laid out as Python prints a float: plain notation for exponents
# -4..15, else d.ddde+XX.
_FLOAT_LAYOUT_SQL = """CASE
    WHEN isnan({d}) THEN 'nan'
    WHEN {d} = CAST('Infinity' AS DOUBLE) THEN 'inf'
    WHEN {d} = CAST('-Infinity' AS DOUBLE) THEN '-inf'
    WHEN {p}.exp >= 16 OR {p}.exp < -4 THEN concat(
        {p}.sign, substr({p}.digits, 1, 1),
        CASE WHEN length({p}.digits) > 1 THEN concat('.', substr({p}.digits, 2)) ELSE '' END,
        'e', CASE WHEN {p}.exp < 0 THEN '-' ELSE '+' END, format_string('%02d', abs({p}.exp)))
    WHEN {p}.exp >= 0 THEN concat(
        {p}.sign, substr(rpad({p}.digits, {p}.exp + 1, '0'), 1, {p}.exp + 1), '.',
        CASE WHEN length({p}.digits) > {p}.exp + 1 THEN substr({p}.digits, {p}.exp + 2) ELSE '0' END)
    ELSE concat({p}.sign, '0.', repeat('0', -{p}.exp - 1), {p}.digits)
END"""

_PY_TEXT_SQL = """CASE
    WHEN {v} IS NULL THEN {absent}
    WHEN is_variant_null({v}) THEN {null}
    WHEN {t} = 'STRING' THEN variant_get({v}, '$', 'string')
    WHEN {t} = 'BOOLEAN' THEN CASE WHEN variant_get({v}, '$', 'boolean') THEN 'True' ELSE 'False' END
    WHEN {t} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT')
        OR ({t} RLIKE '^DECIMAL\\\\([0-9]+,0\\\\)$'
            AND CAST(regexp_extract({t}, '^DECIMAL\\\\(([0-9]+),', 1) AS INT) >= 19) THEN to_json({v})
    WHEN {t} LIKE 'DECIMAL%' OR {t} IN ('DOUBLE', 'FLOAT') THEN {float_text}
    ELSE to_json({v})
END"""

_IS_FLOAT_SQL = "CASE WHEN {t} LIKE 'DECIMAL%' OR {t} IN ('DOUBLE', 'FLOAT') THEN try_variant_get({v}, '$', 'double') END"


def _truncated(d: str, drop: int) -> str:
    """The 17-digit ``%e`` text of ``d`` with its last ``drop`` mantissa digits removed."""
    return f"regexp_replace(format_string('%.16e', {d}), '[0-9]{{{drop}}}(e[+-][0-9]+)$', '$1')"


def with_texts(df: DataFrame, keep: list[str], fields: dict[str, Column], real_nulls: bool = False) -> DataFrame:
    """Add text columns for VARIANT fields under the rules in the module docstring.

    ``fields`` maps output names to VARIANT expressions over ``df`` (SQL NULL when
    the key was absent). Floats print as Python prints them: plain notation for
    exponents -4 to 15 (``1888.0``), scientific outside (``1e+20``, ``1e-05``),
    with the shortest digits that read back as the same double. With ``real_nulls``,
    absent keys and JSON nulls give SQL NULL instead of ``''`` and ``'None'``.
    """
    absent, null = ("NULL", "NULL") if real_nulls else ("''", "'None'")
    names = list(fields)

    def q(prefix: str, name: str) -> str:
        return f"`{prefix}{name}`"

    def stage(df: DataFrame, new: dict[str, Column]) -> DataFrame:
        return df.select(*df.columns, *[c.alias(n) for n, c in new.items()])

    out = df.select(*keep, *[v.alias(f"_v_{n}") for n, v in fields.items()])
    out = stage(out, {f"_t_{n}": variant_type(F.col(q("_v_", n))) for n in names})
    out = stage(out, {f"_d_{n}": F.expr(_IS_FLOAT_SQL.format(t=q("_t_", n), v=q("_v_", n))) for n in names})
    out = stage(
        out,
        {
            f"_s_{n}": F.expr(
                _SHORTEST_SQL.format(d=q("_d_", n), t15=_truncated(q("_d_", n), 2), t16=_truncated(q("_d_", n), 1))
            )
            for n in names
        },
    )
    out = stage(out, {f"_p_{n}": F.expr(_PARTS_SQL.format(s=q("_s_", n))) for n in names})
    out = stage(out, {f"_f_{n}": F.expr(_FLOAT_LAYOUT_SQL.format(d=q("_d_", n), p=q("_p_", n))) for n in names})
    texts = [
        F.expr(_PY_TEXT_SQL.format(v=q("_v_", n), t=q("_t_", n), float_text=q("_f_", n), absent=absent, null=null)).alias(n)
        for n in names
    ]
    return out.select(*keep, *texts)


def json_text(v: Column) -> Column:
    """Strings unchanged, anything else as compact JSON text; NULL stays NULL."""
    return F.when(variant_type(v) == "STRING", F.variant_get(v, "$", "string")).otherwise(F.to_json(v))


def int_value(v: Column, dtype: str = "bigint") -> Column:
    """A JSON integer, or a string of digits with an optional minus, as a number.

    Anything else (decimals, booleans, JSON null, absent keys, overflow) is NULL.
    """
    t = variant_type(v)
    s = F.try_variant_get(v, "$", "string")
    return (
        F.when(t.isin(*_INTEGER_TYPES), F.try_variant_get(v, "$", dtype))
        .when((t == "STRING") & s.rlike(r"^-?[0-9]+\z"), s.try_cast(dtype))
        .otherwise(F.lit(None).cast(dtype))
    )


def integer_only(v: Column, dtype: str = "bigint") -> Column:
    """A JSON integer as a number; strings, decimals and everything else are NULL."""
    return F.when(variant_type(v).isin(*_INTEGER_TYPES), F.try_variant_get(v, "$", dtype))


def string_only(v: Column) -> Column:
    """A JSON string as text; NULL when absent, null or of another type."""
    return F.when(variant_type(v) == "STRING", F.variant_get(v, "$", "string"))


def with_parsed(df: DataFrame, name: str = "parsed") -> DataFrame:
    """Add the VARIANT of ``body`` (NULL if it is not JSON) as a column, parsed once.

    Further columns should be derived from that column: an expression that holds the parse
    in several branches would repeat it in each.
    """
    whole = df.withColumn("_whole", F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(',"end"]'))))
    return whole.withColumn(name, _alone(F.col("_whole"))).drop("_whole")


def parsed_kind(parsed: Column, body: Column) -> Column:
    """Classify a response body by its parsed value.

    ``no_body`` (SQL NULL), ``invalid_json``, ``json_null``, ``array``, ``object``
    or ``scalar``. The shape is read from the first non-blank character, which is enough
    once the text is known to be JSON.
    """
    first = F.substring(F.ltrim(body, F.lit(" \t\n\r")), 1, 1)
    return (
        F.when(body.isNull(), "no_body")
        .when(parsed.isNull(), "invalid_json")
        .when(F.is_variant_null(parsed), "json_null")
        .when(first == "[", "array")
        .when(first == "{", "object")
        .otherwise("scalar")
    )


def body_kind(body: Column) -> Column:
    """:func:`parsed_kind` in one expression. It may parse a body more than once."""
    return parsed_kind(parse_lenient(body), body)


def is_empty(v: Column) -> Column:
    """True for an absent value, JSON null, and an empty string, array or object."""
    return v.isNull() | F.to_json(v).isin("null", '""', "[]", "{}")
