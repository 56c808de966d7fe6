"""Encoding and decoding of the wire format: JSON CDC envelopes without an embedded schema.

An envelope is ``{"before": row, "after": row, "source": {"lsn": ..., "ts_ms": ...}, "op": ...}``.
Inside a row, timestamps are epoch microseconds and money is a decimal string. All functions are
stateless and work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json, unix_micros

from sluicebox.functions.money import decode_money
from sluicebox.functions.times import micros_to_timestamp
from sluicebox.operators.strict_json import with_json_object
from sluicebox.schemas import MONEY, TIME, Table, to_ddl

# A variant preserves a JSON number's precision and distinguishes a null field from a missing one.
_WIRE_TYPES = {TIME: "bigint", MONEY: "variant"}
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def wire_type(fields: Mapping[str, str]) -> str:
    """Return the DDL struct type used to parse a row image with these fields."""
    return f"struct<{to_ddl({name: _WIRE_TYPES.get(dtype, dtype) for name, dtype in fields.items()})}>"


def from_wire(value: Column, dtype: str) -> Column:
    """Convert a field of a parsed row image to its declared type."""
    if dtype == TIME:
        return micros_to_timestamp(value)
    return decode_money(value.try_cast("string")) if dtype == MONEY else value


def to_wire(value: Column, dtype: str) -> Column:
    if dtype == TIME:
        return unix_micros(value)
    return value.cast("string") if dtype == MONEY else value


def is_table_topic(*tables: Table) -> Column:
    return col("topic").isin([table.topic for table in tables])


def filter_by_topics(messages: DataFrame, *tables: Table) -> DataFrame:
    return messages.where(is_table_topic(*tables))


def decode_envelope(
    messages: DataFrame,
    after: str | None = None,
    before: str | None = None,
    source: bool = False,
) -> DataFrame:
    """Parse each message, adding ``kind``, ``op`` and each row image for which a wire type is given.

    If ``source`` is set, ``lsn`` and ``commit_ms`` are added too. ``kind`` is ``tombstone`` for a
    null value, ``envelope`` for a JSON object and otherwise ``corrupt``. Every message is kept and
    parsed once, skipping the fields that are not requested.
    """
    fields = {
        name: dtype
        for name, dtype in {"op": "string", "before": before, "after": after}.items()
        if dtype
    }
    select_exprs = [f"envelope.{name}" for name in fields]
    if source:
        fields["source"] = "struct<lsn bigint, ts_ms bigint>"
        select_exprs += ["envelope.source.lsn", "envelope.source.ts_ms AS commit_ms"]
    return with_json_object(
        messages, "envelope", col("msg_value"), to_ddl(fields)
    ).selectExpr(
        "* EXCEPT (envelope)",
        "CASE WHEN msg_value IS NULL THEN 'tombstone' WHEN envelope IS NULL THEN 'corrupt' ELSE 'envelope' END AS kind",
        *select_exprs,
    )


def image_columns(
    image: str, fields: Mapping[str, str], prefix: str = ""
) -> list[Column]:
    """Return the fields of a parsed row image as typed columns."""
    return [
        from_wire(col(f"{image}.{name}"), dtype).alias(prefix + name)
        for name, dtype in fields.items()
    ]


def image_struct(image: str, fields: Mapping[str, str]) -> Column:
    """Return a parsed row image as a typed struct. A missing image yields a struct of nulls."""
    return struct(*image_columns(image, fields))


def flatten_after_image(envelopes: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Flatten fields of the after image into typed top-level columns."""
    return envelopes.select("*", *image_columns("after", fields))


def decode_after_images(
    messages: DataFrame, table: Table, columns: Iterable[str]
) -> DataFrame:
    """Decode ``columns`` from every message on the table's topic that has an after image, regardless of op."""
    fields = table.fields(columns)
    envelopes = decode_envelope(
        filter_by_topics(messages, table), after=wire_type(fields)
    )
    return flatten_after_image(envelopes.where("after IS NOT NULL"), fields)


def encode_envelope(df: DataFrame, table: Table) -> DataFrame:
    """Encode each row as a snapshot read event for the broker, adding ``topic``, ``msg_key`` and ``msg_value``.

    The messages have LSN 0, so any real change to the same row takes precedence.
    """
    fields = table.fields(
        [*table.columns, *(name for name in table.extras if name in df.columns)]
    )
    envelope = struct(
        lit(None).cast("string").alias("before"),
        struct(
            *(to_wire(col(name), dtype).alias(name) for name, dtype in fields.items())
        ).alias("after"),
        struct(lit(0).alias("lsn")).alias("source"),
        lit("r").alias("op"),
    )
    return df.select(
        "*",
        lit(table.topic).alias("topic"),
        to_json(struct(table.key), _KEEP_NULLS_OPTIONS).cast("binary").alias("msg_key"),
        to_json(envelope, _KEEP_NULLS_OPTIONS).cast("binary").alias("msg_value"),
    )
