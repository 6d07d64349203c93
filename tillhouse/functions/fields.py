"""Strict validation and parsing of CSV fields against their declared types.

A plain cast is more lenient than the file format: it trims spaces, reads ``yes`` as true and
accepts partial timestamps. Ingestion and auditing share these patterns, so the audit reports
exactly the fields that ingestion converts to null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, split, substring, trim, when
from pyspark.sql.types import StructType

# Expected format for each type; the cast validates numeric ranges and calendar dates.
FIELD_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)",
    "boolean": r"(?i:true|false)",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}",
}

# Stricter patterns that guarantee in-range numbers and valid dates. Nearly all real fields match.
_FAST_PATH_DAY = (
    r"(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30))"
)
_FAST_PATH_TIME = r"(?:[01][0-9]|2[0-3])(?::[0-5][0-9]){2}\.[0-9]{3}"
FAST_PATH_PATTERNS = {
    "int": r"-?[0-9]{1,9}",
    "bigint": r"-?[0-9]{1,18}",
    "boolean": r"true|false",
    "timestamp_ntz": rf"2[0-9]{{3}}-{_FAST_PATH_DAY} {_FAST_PATH_TIME}",
    "string": r"[^,]+",
}


def matches_type_pattern(raw_value: Column, type_name: str) -> Column:
    """Check whether the field matches the expected format for its type."""
    return raw_value.rlike(rf"\A{FIELD_PATTERNS[type_name]}\z")


def parse_field(raw_value: Column, type_name: str) -> Column:
    """Parse a field as the given type, returning null if it is empty, missing or invalid."""
    if type_name == "string":
        return when(raw_value != "", raw_value)
    if type_name in ("int", "bigint"):
        # Integer casts are lenient only about padding, so a cheap check of both ends is enough.
        is_well_formed = raw_value.between("+", ":") & substring(
            raw_value, -1, 1
        ).between("0", "9")
    else:
        is_well_formed = matches_type_pattern(raw_value, type_name)
    return when(is_well_formed, raw_value.try_cast(type_name))


def split_fields(line: Column) -> Column:
    """Split an unquoted CSV line into an array; must be a standalone ``select`` expression.

    The single-row generator blocks predicate pushdown below the split, which would otherwise
    re-evaluate the split for each filter condition.
    """
    return explode(array(split(line, ",")))


def matches_schema_fast(line: Column, schema: StructType) -> Column:
    """Run a fast-path schema check that accepts only valid unquoted lines but may miss some."""
    patterns = (
        f"(?:{FAST_PATH_PATTERNS[field.dataType.simpleString()]})?+" for field in schema
    )
    return line.rlike(rf"\A{','.join(patterns)}\z")


def is_data_line(line: Column, schema: StructType) -> Column:
    """Check that the line is neither the CSV header nor blank."""
    return (line != ",".join(schema.names)) & (trim(line) != "")
