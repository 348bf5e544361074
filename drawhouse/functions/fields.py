"""Split delimited lines and parse the JSON that one feed embeds in a field."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    md5,
    regexp_extract_all,
    schema_of_variant,
    split,
    when,
)

SEPARATOR = ";"

# Matches one field and its separator. A field is quoted only if the next quote after the opening
# one ends the field; all other quotes are literal, which keeps embedded JSON intact.
_FIELD = r'(?:"(?=[^"]*";))?((?<=")[^"]*|[^;]*)"?;'

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MAX_DISCOUNT_CENTS = 999_999_999


def split_fields(line: Column) -> Column:
    """Split a semicolon-separated line into fields, stripping any enclosing quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(SEPARATOR)), lit(_FIELD), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(
        split(line, SEPARATOR)
    )


def with_discount(df: DataFrame) -> DataFrame:
    """Add ``discount_type`` and ``discount_cents``, parsed from the JSON string in ``discount``.

    Both are null unless the input is exactly one strict JSON object with a string ``type`` and an
    integer ``discountInMinor`` of at most nine digits.
    """
    # Spark's JSON parser stops after the first value. To detect trailing content, wrap the input
    # in an array whose second element must be a sentinel holding the input's checksum.
    checksum = md5("discount")
    wrapped_json = concat(lit("["), "discount", lit(',{"seal":"'), checksum, lit('"}]'))
    schema = "array<struct<type: variant, discountInMinor: variant, seal: string>>"
    payload = get("_parsed", 0)
    sentinel = get("_parsed", 1)
    cents = payload["discountInMinor"].try_cast("bigint")
    is_valid = (
        (sentinel["seal"] == checksum)
        & (schema_of_variant(payload["type"]) == "STRING")
        & (schema_of_variant(payload["discountInMinor"]) == "BIGINT")
        & cents.between(-_MAX_DISCOUNT_CENTS, _MAX_DISCOUNT_CENTS)
    )
    return (
        df.withColumn("_parsed", from_json(wrapped_json, schema, _STRICT_JSON))
        .withColumn("_readable", is_valid)
        .withColumn(
            "discount_type", when(col("_readable"), payload["type"].cast("string"))
        )
        .withColumn("discount_cents", when(col("_readable"), cents))
        .drop("_parsed", "_readable")
    )
