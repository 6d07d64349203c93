"""Audits of raw till files for errors that permissive parsing hides. Inputs need ``line_text``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    posexplode,
    replace,
    size,
    split,
    when,
    zeroifnull,
)

from tillhouse.functions.fields import (
    is_data_line,
    matches_type_pattern,
    parse_field,
    split_fields,
    matches_schema_fast,
)
from tillhouse.schemas import TILL_FILE

# Candidate types in inference order, each mapped to the value types that it can represent.
COMPATIBLE_TYPES = {
    "int": ["int"],
    "bigint": ["int", "bigint"],
    "double": ["int", "bigint", "double"],
    "timestamp_ntz": ["timestamp_ntz"],
    "boolean": ["boolean"],
    "string": ["int", "bigint", "double", "timestamp_ntz", "boolean", "string"],
}

_DECLARED_TYPES = [column.dataType.simpleString() for column in TILL_FILE]


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return data lines that violate the declared schema, with ``field_count`` and ``reason``.

    The reason is ``field_count``, or else the name of the first column that fails to parse.
    """
    field_count = size("fields")
    reason = when(field_count != len(TILL_FILE), "field_count")
    for position, (name, type_name) in enumerate(zip(TILL_FILE.names, _DECLARED_TYPES)):
        text = get("fields", position)
        reason = reason.when((text != "") & parse_field(text, type_name).isNull(), name)
    return (
        _filter_data_lines(lines)
        .filter(~matches_schema_fast(col("line_text"), TILL_FILE))
        .withColumn("fields", split_fields(col("line_text")))
        .select(
            *lines.columns, field_count.alias("field_count"), reason.alias("reason")
        )
        .filter(col("reason").isNotNull())
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column and compare it with the declared type.

    Each value is classified once; the results are derived from counts by position and type.
    """
    fields = F.slice(split("line_text", ","), 1, len(TILL_FILE))
    text = col("text")
    type_counts = (
        _filter_data_lines(lines)
        .select(posexplode(fields).alias("index", "text"))
        .filter(text != "")
        .withColumn(
            "number",
            when(matches_type_pattern(text, "bigint"), text.try_cast("bigint")),
        )
        .groupBy("index", _narrowest_type(text, col("number")).alias("narrowest"))
        .count()
    )
    mismatches = {
        type_name: zeroifnull(
            F.sum(when(~col("narrowest").isin(compatible), col("count")))
        )
        for type_name, compatible in COMPATIBLE_TYPES.items()
    }
    declared = get(lit(_DECLARED_TYPES), "index")
    value_count = zeroifnull(F.sum("count"))
    first_match = coalesce(
        *(when(count == 0, name) for name, count in mismatches.items())
    )
    inferred = when(value_count > 0, first_match).otherwise("string")
    mismatch_count = coalesce(
        *(when(declared == name, n) for name, n in mismatches.items())
    )
    positions = lines.sparkSession.range(len(TILL_FILE), numPartitions=1)
    return (
        positions.select(col("id").cast("int").alias("index"))
        .unionByName(type_counts, allowMissingColumns=True)
        .groupBy("index")
        .agg(
            (col("index") + 1).alias("position"),
            get(lit(TILL_FILE.names), "index").alias("column_name"),
            _display_type_name(declared).alias("declared_type"),
            _display_type_name(inferred).alias("inferred_type"),
            value_count.alias("value_count"),
            mismatch_count.alias("misfits"),
            (declared == inferred).alias("same_type"),
        )
        .drop("index")
    )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(is_data_line(col("line_text"), TILL_FILE))


def _narrowest_type(text: Column, number: Column) -> Column:
    narrowest = when(number.between(-(2**31), 2**31 - 1), "int")
    narrowest = narrowest.when(number.isNotNull(), "bigint")
    for name in ("double", "timestamp_ntz", "boolean"):
        narrowest = narrowest.when(parse_field(text, name).isNotNull(), name)
    return narrowest.otherwise("string")


def _display_type_name(type_name: Column) -> Column:
    return replace(type_name, lit("timestamp_ntz"), lit("timestamp"))
