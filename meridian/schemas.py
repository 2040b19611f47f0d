"""Flat table schemas written as 'name type, ...' text, built without a running session."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "smallint": ShortType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def flat_schema(text: str) -> StructType:
    """``flat_schema("id bigint, name string")``: nullable columns of simple types."""
    fields = []
    for item in text.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name.lower()], True))
    return StructType(fields)
