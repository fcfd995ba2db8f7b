"""Read a directory of CSV files whose headers differ from file to file.

Spark's CSV source applies one header to all files. This module instead reads text lines tagged
with their source file, so that a job can map columns per file. Large files are split across tasks
as usual; multiline records are not supported.
"""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropledger.errors import MissingInputError
from cropledger.operators.parallel import estimate_size_bytes
from cropledger.sources.filesystem import HadoopPath

# Relative file path, the line's sort key in that file (valid within one scan), and file modification time.
SOURCE_COLUMNS = ("file_path", "position", "received_at")

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_FIELD_AFTER_COMMA = r',((?:"[^"]*+")*+[^,]*+)'
_QUOTED_FIELD = r'(?s)\A"(.*)"\z'


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all lines as ``SOURCE_COLUMNS`` and ``line_text``, except from ``list_skipped_files``."""
    is_readable = ~F.col("_metadata.file_name").contains(":")
    lines_df = _scan(spark, input_dir).filter(is_readable)
    return lines_df.select(*_source_columns(spark, input_dir), "line_text")


def list_skipped_files(spark: SparkSession, input_dir: str) -> list[str]:
    """Return the relative paths of non-empty files that Spark cannot read.

    Spark ignores files and subdirectories whose name starts with '_' or '.', and Hadoop does not
    allow ':' in a name. The directory is listed recursively only if a file name contains ':' or
    its total size differs from the scan size.
    """
    scan_df = _scan(spark, input_dir)
    location = HadoopPath(spark, input_dir)
    input_files = {unquote(urlsplit(uri).path) for uri in scan_df.inputFiles()}
    readable_files = {
        path for path in input_files if ":" not in path.rpartition("/")[2]
    }
    if readable_files == input_files and location.total_bytes() == estimate_size_bytes(
        scan_df
    ):
        return []
    root = location.absolute_path().rstrip("/") + "/"
    return sorted(
        path.removeprefix(root)
        for path in set(location.filled_files()) - readable_files
    )


def split_line(line: Column) -> Column:
    """Split a CSV line into a variable-length array of unquoted fields."""

    def unquote_field(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(_QUOTED_FIELD), unescaped).otherwise(field)

    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA))
    return F.when(line.contains('"'), F.transform(fields, unquote_field)).otherwise(
        F.split(line, ",")
    )


def split_header(line: Column) -> Column:
    """Split a header line into column names, stripping any byte order mark."""
    return split_line(F.regexp_replace(line, _BYTE_ORDER_MARK, ""))


def _scan(spark: SparkSession, input_dir: str) -> DataFrame:
    if not HadoopPath(spark, input_dir).is_folder():
        raise MissingInputError(f"there is no folder {input_dir}")
    return spark.read.schema("line_text string").text(
        str(input_dir), recursiveFileLookup=True
    )


def _source_columns(spark: SparkSession, input_dir: str) -> list[Column]:
    encoded_path = F.regexp_replace("_metadata.file_path", r"\A[^/]*:(//[^/]*)?", "")
    absolute_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    root = HadoopPath(spark, input_dir).absolute_path().rstrip("/") + "/"
    exprs = (
        F.substr(absolute_path, F.lit(len(root) + 1)),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz"),
    )
    return [expr.alias(name) for name, expr in zip(SOURCE_COLUMNS, exprs)]
