"""Discovery and parsing of landing folder CSV files: hourly till files and dimension exports.

Files arrive in the root of the landing folder. A corrected file keeps the original name, so it
either overwrites the original or goes in a subfolder ``delivery=2``, ``delivery=3`` and so on. A
file too large for one writer may arrive as a ``source_file=<name>`` folder of parts, in name order.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    get,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    substring_index,
)
from pyspark.sql.types import StructType

from tillhouse.functions.clock import hour_label
from tillhouse.functions.fields import is_data_line, parse_field, split_fields
from tillhouse.schemas import LINE_POSITION, TILL_FILE
from tillhouse.sources.storage import Folder

FIRST_DELIVERY = 1

# Hourly file naming convention, and the till CSV dialect as Spark CSV options.
HOUR_FORMAT = "%Y-%m-%dT%H"
TILL_FILE_NAME = r"sales_([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2})\.csv"
TILL_CSV_OPTIONS = {
    "header": "true",
    "quote": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_DELIVERY_FOLDER = r"delivery=(-?[0-9]+)"
_PARTS_PREFIX = "source_file="


@dataclass(frozen=True, order=True)
class LandedFile:
    """A single delivery of a file. Instances sort by delivery number, then name."""

    delivery: int
    name: str
    path: str

    @property
    def hour(self) -> datetime | None:
        """The hour parsed from the file name, or ``None`` if it is not a valid till file name."""
        match = re.fullmatch(TILL_FILE_NAME, self.name)
        try:
            return datetime.strptime(match[1], HOUR_FORMAT) if match else None
        except ValueError:
            return None


def list_landing(spark: SparkSession, landing_path: str) -> list[LandedFile]:
    """List all deliveries of all files in the landing folder."""
    folder = Folder(spark, landing_path)
    if not folder.exists():
        raise FileNotFoundError(f"there is no landing folder {landing_path}")
    files = []
    for entry in folder.names():
        if redelivery := re.fullmatch(_DELIVERY_FOLDER, entry):
            delivery, parent, names = (
                int(redelivery[1]),
                f"{entry}/",
                folder.names(entry),
            )
        else:
            delivery, parent, names = FIRST_DELIVERY, "", [entry]
        files += [
            LandedFile(
                delivery, name.removeprefix(_PARTS_PREFIX), folder.path(parent + name)
            )
            for name in names
        ]
    return sorted(files)


def parse_landed_file(uri: str) -> LandedFile:
    """Parse the URI of a scanned file or part file into the delivery it belongs to."""
    path = unquote(uri)
    match = re.search(
        rf"/(?:{_DELIVERY_FOLDER}/)?(?:{_PARTS_PREFIX}([^/]+)/)?([^/]+)\Z", path
    )
    source_path = path[: match.end(2)] if match[2] else path
    return LandedFile(
        int(match[1] or FIRST_DELIVERY), match[2] or match[3], source_path
    )


def latest_by_hour(files: Iterable[LandedFile]) -> dict[datetime, LandedFile]:
    """Return the latest till file delivery per hour, ignoring other files such as ``.tmp``."""
    return {file.hour: file for file in sorted(files) if file.hour}


def earliest_by_hour(files: Iterable[LandedFile]) -> dict[datetime, LandedFile]:
    """Return the earliest till file delivery per hour."""
    return {file.hour: file for file in sorted(files, reverse=True) if file.hour}


def till_file_name(hour_col: str) -> Column:
    """Build the till file name for the hour in a timestamp column."""
    return concat(lit("sales_"), hour_label(hour_col), lit(".csv"))


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add each line's source file and block offset to a batch or streaming text scan."""
    return text_df.select(
        col("value").alias("line_text"),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_name").alias("part"),
        col("_metadata.file_block_start").alias("block"),
    )


def line_position(part: Column, block: Column) -> Column:
    """Build a sort key that preserves the row order of the source file."""
    return struct(part, block, monotonically_increasing_id()).cast(LINE_POSITION)


def parse_till_lines(lines_df: DataFrame) -> DataFrame:
    """Parse till lines with file metadata into source and lineage columns, one row per data line.

    No line is rejected. Empty, missing or unparsable fields become null; extra fields are dropped.
    """
    hour_str = substring(substring_index("path", "sales_", -1), 1, len("YYYY-MM-DDTHH"))
    split_df = _extract_data_lines(lines_df, TILL_FILE).select(
        split_fields(col("line_text")).alias("fields"),
        hour_str.alias("label"),
        "line_position",
    )
    fields = [get("fields", position) for position in range(len(TILL_FILE))]
    return split_df.select(
        *_cast_fields(fields, TILL_FILE),
        concat("label", lit(":00:00")).try_cast("timestamp_ntz").alias("file_hour"),
        concat(lit("sales_"), "label", lit(".csv")).alias("source_file"),
        "line_position",
    )


def read_till_files(spark: SparkSession, files: Iterable[LandedFile]) -> DataFrame:
    """Read till files into a single DataFrame. Large files are split across tasks."""
    return parse_till_lines(
        with_file_metadata(spark.read.text([file.path for file in files]))
    )


def read_dimension_file(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a dimension export. Quoted fields may contain commas and doubled quotes."""
    string_schema = ", ".join(f"{name} string" for name in schema.names)
    split_df = _extract_data_lines(
        with_file_metadata(spark.read.text(path)), schema
    ).select(
        from_csv("line_text", string_schema, {"escape": '"'}).alias("fields"),
        "line_position",
    )
    fields = [col("fields")[name] for name in schema.names]
    return split_df.select(*_cast_fields(fields, schema), "line_position")


def _extract_data_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    data_lines_df = lines_df.filter(is_data_line(col("line_text"), schema))
    return data_lines_df.withColumn(
        "line_position", line_position(col("part"), col("block"))
    )


def _cast_fields(fields: Sequence[Column], schema: StructType) -> list[Column]:
    return [
        parse_field(raw_value, schema_field.dataType.simpleString()).alias(
            schema_field.name
        )
        for raw_value, schema_field in zip(fields, schema, strict=True)
    ]
