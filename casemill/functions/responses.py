"""Classify HTTP responses and extract the opinion text from their JSON bodies."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from casemill.functions.nested import let_binding
from casemill.functions.text import empty_to_null, is_non_empty

# Response fields that may contain the opinion text, in priority order.
TEXT_FIELDS = (
    "plain_text",
    "html",
    "html_lawbox",
    "html_columbia",
    "html_anon_2020",
    "xml_harvard",
)

HTTP_OK = 200
HTTP_NOT_FOUND = 404
HTTP_BAD_GATEWAY = 502

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
    "columnNameOfCorruptRecord": "malformed",
}


def fetch_succeeded(
    status_col: str = "status", body_col: str = "response_data"
) -> Column:
    """Return whether a response has status 200 and a non-empty body. Never null."""
    return col(status_col).eqNullSafe(HTTP_OK) & is_non_empty(body_col)


def fetch_outcome(
    status_col: str = "status", body_col: str = "response_data"
) -> Column:
    """Classify a response as ``ok``, ``not_found``, ``retryable`` or ``error``."""
    return (
        when(fetch_succeeded(status_col, body_col), "ok")
        .when(col(status_col) == HTTP_NOT_FOUND, "not_found")
        .when(col(status_col) == HTTP_BAD_GATEWAY, "retryable")
        .otherwise("error")
    )


def record_url(base_url: str, case_id: Column | str) -> Column:
    """Build the request URL for a case."""
    return concat(lit(base_url), case_id)


def parse_response(body: Column | str, fields: Sequence[str] = TEXT_FIELDS) -> Column:
    """Parse top-level ``fields`` into a struct, or null unless the body is one valid JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the body is wrapped
    in an array and followed by a sentinel containing the body's hash. The sentinel is the second
    element only if the body is exactly one complete value.
    """
    sentinel = xxhash64(body).cast("string")
    wrapped_json = concat(
        lit('{"items":['), body, lit(',{"_seal":"'), sentinel, lit('"}]}')
    )
    item_schema = StructType(
        [StructField(name, StringType()) for name in (*fields, "_seal")]
    )
    schema = (
        StructType().add("items", ArrayType(item_schema)).add("malformed", StringType())
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = parsed["malformed"].isNull() & (get(items, 1)["_seal"] == sentinel)
        return when(is_valid, get(items, 0).dropFields("_seal"))

    return let_binding(from_json(wrapped_json, schema, _STRICT_JSON), unwrap_if_valid)


def first_non_empty_field(
    parsed: Column, fields: Sequence[str] = TEXT_FIELDS
) -> Column:
    """Return the name of the first field of a parsed body that is neither null nor empty."""
    return coalesce(*(when(parsed[name] != "", name) for name in fields))


def first_non_empty_text(parsed: Column, fields: Sequence[str] = TEXT_FIELDS) -> Column:
    """Return the value of the field selected by ``first_non_empty_field``, including markup."""
    return coalesce(*(empty_to_null(parsed[name]) for name in fields))
