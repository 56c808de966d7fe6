"""JSON parsing that rejects malformed documents but tolerates type mismatches in individual fields."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    decode,
    expr,
    from_json,
    get,
    is_valid_utf8,
    lit,
    octet_length,
    when,
)

from sluicebox.operators.frames import with_pushdown_barrier

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "problem",
}
# The field name is random so that input data cannot forge the sentinel.
_SENTINEL_FIELD = f"s{secrets.token_hex(6)}"
_IS_WELL_FORMED_SQL = (
    f"_frame.problem IS NULL AND get(_frame.{_SENTINEL_FIELD}, 1).{_SENTINEL_FIELD}"
)
_IS_SINGLE_OBJECT_SQL = f"""named_struct(
    '{_SENTINEL_FIELD}', array(named_struct('{_SENTINEL_FIELD}', boolean(NULL)), named_struct('{_SENTINEL_FIELD}', true)), 'problem', string(NULL))"""


def with_json_object(
    df: DataFrame, output_col: str, raw: Column, fields: str
) -> DataFrame:
    """Parse the bytes ``raw`` into a struct of ``fields``, or null unless they are one complete UTF-8 JSON object.

    A field of the wrong type is read as null without affecting the other fields.

    ``from_json`` ignores anything after the first value, so the input is wrapped in an array that
    must contain exactly the input and a sentinel. Input that closes the array early loses the sentinel.
    The parser also reports syntax errors and type mismatches the same way, so the few records it
    flags as corrupt are parsed again, without any fields, to distinguish the two.
    """
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['),
        raw.cast("string"),
        lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    is_well_formed = expr(_IS_WELL_FORMED_SQL) | (
        _parse_wrapped_json(col("_frame.problem")) == expr(_IS_SINGLE_OBJECT_SQL)
    )
    parsed_object = get(col("_frame")[_SENTINEL_FIELD], 0).dropFields(_SENTINEL_FIELD)
    return (
        df.withColumn("_framed", when(_is_utf8(raw), wrapped_json))
        .withColumn(
            "_frame", with_pushdown_barrier(_parse_wrapped_json(col("_framed"), fields))
        )
        .withColumn(
            output_col, with_pushdown_barrier(when(is_well_formed, parsed_object))
        )
        .drop("_framed", "_frame")
    )


def _is_utf8(raw: Column) -> Column:
    """Check for valid UTF-8, with a fast path for ASCII because Spark validates byte by byte.

    Input is ASCII if decoding it as Latin-1 does not increase its byte length.
    """
    is_ascii = octet_length(decode(raw, "ISO-8859-1")) == octet_length(raw)
    return is_ascii | is_valid_utf8(raw.cast("string"))


def _parse_wrapped_json(wrapped_json: Column, *fields: str) -> Column:
    element_ddl = ", ".join([*fields, f"{_SENTINEL_FIELD} boolean"])
    return from_json(
        wrapped_json,
        f"{_SENTINEL_FIELD} array<struct<{element_ddl}>>, problem string",
        _JSON_OPTIONS,
    )
