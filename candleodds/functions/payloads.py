"""Strict parsing of JSON payloads. Malformed input yields null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candleodds.functions.expressions import add_columns
from candleodds.session import ALLOW_DUPLICATE_JSON_KEYS

_DECIMAL_TEXT = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_json(df: DataFrame, /, **exprs: str) -> DataFrame:
    """Parse each named JSON string expression into a variant column for :func:`field`, or null if malformed.

    Spark's parsers ignore trailing content after the first value. To detect it, the payload is parsed as
    the first element of an array, with its MD5 digest appended as a sentinel that must be the second
    element. A payload cannot contain its own digest, so it cannot forge the sentinel.

    Duplicate keys are valid, and the last value is used. Spark supports this only through a session
    config, which this function enables as a side effect.
    """
    df.sparkSession.conf.set(*ALLOW_DUPLICATE_JSON_KEYS)
    sentinel_df = add_columns(
        df, **{f"_{name}_end": f"md5({text})" for name, text in exprs.items()}
    )
    parsed = {
        name: f"""try_parse_json(concat('[', {text}, ',"', _{name}_end, '"]'))"""
        for name, text in exprs.items()
    }
    validated = {
        name: f"IF(try_variant_get({name}, '$[1]', 'string') = _{name}_end, {name}, NULL)"
        for name in exprs
    }
    return add_columns(add_columns(sentinel_df, **parsed), **validated).drop(
        *(f"_{name}_end" for name in exprs)
    )


def field(document: str, path: str = "", sql_type: str = "string") -> str:
    """Extract the value at ``path`` (e.g. ``.data[0].last``), or null if missing or not castable to ``sql_type``."""
    return f"try_variant_get({document}, '$[0]{path}', '{sql_type}')"


def text_field(document: str, path: str) -> str:
    """Extract the JSON string at ``path``, or null if the value has any other type."""
    return f"IF(schema_of_variant({field(document, path, 'variant')}) = 'STRING', {field(document, path)}, NULL)"


def boolean_field(document: str, path: str) -> str:
    """Extract the JSON boolean at ``path``. Non-boolean values such as ``"true"`` and ``1`` yield null."""
    return f"CASE to_json({field(document, path, 'variant')}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def finite_number(text: str) -> str:
    """Cast a decimal string to a finite double. Anything else yields null, including ``NaN`` and ``Infinity``."""
    number = f"try_cast({text} AS double)"
    return f"IF({text} RLIKE r'{_DECIMAL_TEXT}' AND abs({number}) < double('inf'), {number}, NULL)"
