"""Column expressions for working with nested values and flattening them to strings."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    lit,
    map_values,
    nullif,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, MapType, StructType


def column_named(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def let_binding(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once no matter how often it is referenced."""
    return transform(array(expr), func)[0]


def stringify(value: Column, data_type: DataType, separator: str = ", ") -> Column:
    """Concatenate the non-null leaf values in depth-first order, without field names or map keys.

    Booleans become TRUE or FALSE. Returns null if there are no non-null leaves.
    """
    if not isinstance(data_type, ArrayType | MapType | StructType):
        return _leaf_text(value, data_type)
    leaves = nullif(_prefixed_leaves(value, data_type, separator), lit(""))
    return substr(leaves, lit(len(separator) + 1))


def _leaf_text(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, BooleanType):
        return when(value, "TRUE").when(~value, "FALSE")
    return value.cast("string")


def _prefixed_leaves(value: Column, data_type: DataType, separator: str) -> Column:
    """Concatenate separator-prefixed leaves, so an empty leaf is distinct from no leaves."""
    if isinstance(data_type, MapType):
        return _prefixed_leaves(
            map_values(value), ArrayType(data_type.valueType), separator
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        elements = transform(
            value, lambda item: _prefixed_leaves(item, element_type, separator)
        )
        return concat_ws("", elements)
    if isinstance(data_type, StructType):
        fields = (
            _prefixed_leaves(value[f.name], f.dataType, separator) for f in data_type
        )
        return concat_ws("", *fields)
    return concat(lit(separator), _leaf_text(value, data_type))
