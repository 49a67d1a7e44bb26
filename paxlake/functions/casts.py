"""Safe casting of strings from untrusted files, shared by all readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StructType

_DECIMAL_PATTERN = r"\A\s*+[-+]?(\d++\.?\d*+|\.\d++)([eE][-+]?\d++)?\s*+\z"


def cast_text(text: Column, data_type: DataType) -> Column:
    """Cast a string, or structs and arrays of strings, to ``data_type``. Invalid values become null."""
    return (
        _nullify_invalid_floats(text, data_type)
        if _contains_float_type(data_type)
        else text
    ).try_cast(data_type)


def _contains_float_type(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_contains_float_type(field.dataType) for field in data_type)
    return (
        _contains_float_type(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else isinstance(data_type, (DoubleType, FloatType))
    )


def _nullify_invalid_floats(value: Column, data_type: DataType) -> Column:
    """Null out strings that Spark's cast would wrongly accept as numbers, such as ``12f``, ``0x1p3``, ``inf`` or ``nan``."""
    if isinstance(data_type, ArrayType):
        return F.transform(
            value,
            lambda element: _nullify_invalid_floats(element, data_type.elementType),
        )
    if not isinstance(data_type, StructType):
        return F.when(value.rlike(_DECIMAL_PATTERN), value)
    sanitized = value
    for field in (field for field in data_type if _contains_float_type(field.dataType)):
        quoted_name = "`" + field.name.replace("`", "``") + "`"
        sanitized = sanitized.withField(
            quoted_name, _nullify_invalid_floats(value[field.name], field.dataType)
        )
    return sanitized
