"""String helpers for splitting CSV quote lines and strict JSON parsing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelytics.functions.evaluation import with_columns_evaluated_once

# Matches a comma and the following field. A field starting with a double quote is quoted up to the
# closing quote or the end of the line. Group 1 is the quoted text and group 2 the unquoted text.
_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"?)?([^,]*)'

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def market(code: Column) -> Column:
    """Extract the market prefix from a stock code, such as ``SH`` or ``SZ``."""
    return F.substring(code, 1, 2)


def non_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def remove_line_breaks(line: Column) -> Column:
    """Remove all carriage returns and line feeds."""
    return F.replace(F.replace(line, F.lit("\r")), F.lit("\n"))


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, removing enclosing double quotes.

    Unlike ``from_csv``, this preserves the field count and never trims whitespace.
    """
    cleaned = remove_line_breaks(line)
    # With line breaks removed, reuse them as delimiters: LF before a field, CR after its quoted text.
    delimited = F.regexp_replace(
        F.concat(F.lit(","), cleaned), _FIELD_PATTERN, "\n$1\r$2"
    )
    unquoted = F.regexp_replace(delimited, r'\A\n|"(")|\r([^\n]*)', "$1$2")
    return F.when(line.contains('"'), F.split(unquoted, "\n")).otherwise(
        F.split(cleaned, ",")
    )


def is_utf8(payload: Column) -> Column:
    """Check whether the payload is valid UTF-8. Null counts as valid."""
    return payload.isNull() | F.is_valid_utf8(payload.cast("string"))


def with_parsed_json(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Parse ``text`` into a variant column; null unless it is exactly one complete JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed
    as the first element of an array whose second element must match the text's checksum.

    For duplicate keys, the last value is kept. Spark only supports this through a session config,
    which is enabled here unless it has been set explicitly.
    """
    conf = df.sparkSession.conf
    conf.set(_ALLOW_DUPLICATE_KEYS_CONF, conf.get(_ALLOW_DUPLICATE_KEYS_CONF, "true"))
    checksum = F.crc32(text.cast("binary")).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]"))
    )
    checksum_matches = F.try_variant_get("_sealed", "$[1]", "string") == checksum
    value = F.when(checksum_matches, F.try_variant_get("_sealed", "$[0]", "variant"))
    return (
        with_columns_evaluated_once(df, _sealed=wrapped)
        .withColumn(output_col, value)
        .drop("_sealed")
    )


def get_json_field(document: Column, field_name: str, data_type: str) -> Column:
    """Extract a JSON field if its type is ``data_type`` (``string`` or ``bigint``), else null."""
    value = F.try_variant_get(document, f"$.{field_name}", "variant")
    return F.when(
        F.schema_of_variant(value) == data_type.upper(), value.try_cast(data_type)
    )


def to_json_object(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
