"""Validate, preview and read the CSV files in a landing folder."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropledger.errors import MissingColumnsError, MissingInputError
from cropledger.functions.parsing import DECIMAL, INTEGER, matches_pattern
from cropledger.functions.text import null_to_empty, strip
from cropledger.operators.columns import explode_range, with_columns_evaluated_once
from cropledger.operators.lookup import LookupTable, estimate_row_bytes
from cropledger.operators.ordering import with_row_number
from cropledger.schemas import ESCAPED_SPACE, REPORT_FIELDS
from cropledger.sources import csv_folder
from cropledger.sources.scratch import materialize_with_metrics
from cropledger.sources.tables import has_table, read_table, create_small_table

log = logging.getLogger(__name__)

# Columns required in every input file, spelled as in the source feed.
REQUIRED_HEADERS = (
    "State",
    "District",
    "Market",
    "Commodity",
    "Variety",
    "Grade",
    "Arrival_Date",
    "Min_Price",
    "Max_Price",
    "Modal_Price",
    "Commodity_Code",
)

# The cleaning job's own output, which must never be re-ingested as input.
CLEAN_FILE_NAME = "clean_market_prices.csv"

HEADER_REPORT_COLUMNS = ("file_path", "status", "missing_columns", "data_lines")

_MAX_FILES_IN_ERROR = 100


@dataclass(frozen=True)
class LandingFolder:
    """Input files as ``lines`` with the SOURCE_COLUMNS, plus unreadable paths in ``unread``."""

    name: str
    lines: DataFrame
    unread: Sequence[str] = ()

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> LandingFolder:
        """Load lines from the folder's price_file_lines table if present, else from its files."""
        if not has_table(spark, folder, "price_file_lines"):
            skipped_paths = csv_folder.list_skipped_files(spark, folder)
            if skipped_paths:
                log.warning(
                    "rename these files in %s, or they stay unread: %s",
                    folder,
                    skipped_paths,
                )
            return cls(folder, csv_folder.read_lines(spark, folder), skipped_paths)
        source_cols = {"position": F.col("line_no"), "received_at": F.localtimestamp()}
        return cls(
            folder,
            read_table(spark, folder, "price_file_lines").withColumns(source_cols),
        )

    def check(self) -> DataFrame:
        """Run ``check_headers`` on all files, reporting unreadable ones with status 'unread'."""
        unread_rows = [{"file_path": path, "status": "unread"} for path in self.unread]
        unread_df = create_small_table(
            self.lines.sparkSession, unread_rows, "file_path string, status string"
        )
        return check_headers(self.lines).unionByName(
            unread_df, allowMissingColumns=True
        )

    def read(self, numbered: bool = False) -> tuple[DataFrame, DataFrame]:
        """Return the raw reports from accepted files and the header report for all files.

        All files are read together, regardless of how many column layouts there are. Reports
        include ``file_path`` and, if ``numbered`` is set, ``line_no`` and ``received_at``.
        """
        is_accepted = F.col("status") == "accepted"
        checked_df = self.check()
        files_df, metrics = materialize_with_metrics(
            checked_df,
            accepted=F.count_if(is_accepted),
            refused=F.count("missing_columns"),
            size=F.sum(estimate_row_bytes(checked_df)),
        )
        if not metrics["accepted"] + metrics["refused"]:
            raise MissingInputError(f"there is no CSV file to read in {self.name}")
        if metrics["refused"]:
            log.warning(
                "%d file(s) in %s lack required columns", metrics["refused"], self.name
            )

        lines_df = self.lines
        layout_lookup = LookupTable.measured(
            files_df.filter(is_accepted), metrics["size"]
        )
        if numbered and "line_no" not in lines_df.columns:
            lines_df = with_row_number(lines_df, ["file_path"], ["position"], "line_no")
        non_empty_df = lines_df.filter(F.col("line_text") != "")
        joined_df = layout_lookup.join(
            non_empty_df, ["file_path"], identity=["line_text"]
        )
        if "line_no" in lines_df.columns:
            records_df = joined_df.filter("line_no > 1")
        else:
            records_df = _drop_header_rows(joined_df)
        parsed_df = with_columns_evaluated_once(
            records_df, {"fields": csv_folder.split_line(F.col("line_text"))}
        )
        field_values = {
            name: F.try_element_at("fields", f"{name}_at") for name in REPORT_FIELDS
        }
        field_cols = (
            F.nullif(value, F.lit("")).alias(name)
            for name, value in field_values.items()
        )
        lineage_cols = (
            ["file_path", "line_no", "received_at"] if numbered else ["file_path"]
        )
        return parsed_df.select(*lineage_cols, *field_cols), files_df.select(
            *HEADER_REPORT_COLUMNS
        )


def check_headers(lines_df: DataFrame) -> DataFrame:
    """Validate each file's header and return its HEADER_REPORT_COLUMNS, ``header`` and layout.

    The layout is one ``<field>_at`` column per required field, holding its 1-based position.
    """
    line_text = F.col("line_text")
    files_df = lines_df.groupBy("file_path").agg(
        F.min_by(line_text, "position").alias("header"),
        F.count_if(line_text != "").alias("lines"),
    )
    header_names = csv_folder.split_header(
        F.replace("header", F.lit(ESCAPED_SPACE), F.lit("_"))
    )
    positions = {
        name: F.array_position("names", name).cast("int") for name in REQUIRED_HEADERS
    }
    missing_cols = F.concat_ws(
        ",", *(F.when(pos == 0, name) for name, pos in positions.items())
    )
    is_input_file = _is_csv() & (
        F.substring_index("file_path", "/", -1) != CLEAN_FILE_NAME
    )
    status = (
        F.when(~is_input_file, "skipped")
        .when(missing_cols != "", "refused")
        .otherwise("accepted")
    )
    return files_df.withColumn("names", header_names).select(
        "file_path",
        status.alias("status"),
        F.when(status == "refused", missing_cols).alias("missing_columns"),
        (F.col("lines") - (F.col("header") != "").cast("int")).alias("data_lines"),
        "header",
        *(pos.alias(f"{name.lower()}_at") for name, pos in positions.items()),
    )


def raise_if_rejected(files_df: DataFrame) -> None:
    """Raise MissingColumnsError listing the first rejected or unreadable files and the reasons."""
    rejected_df = files_df.filter(F.col("status").isin("refused", "unread"))
    rejected_df = rejected_df.fillna({"missing_columns": "a name that Spark can read"})
    sample_rows = rejected_df.orderBy("file_path").take(_MAX_FILES_IN_ERROR)
    if sample_rows:
        details = "; ".join(
            f"{row.file_path} lacks {row.missing_columns}" for row in sample_rows
        )
        raise MissingColumnsError(f"{rejected_df.count()} file(s) refused: {details}")


def preview_columns(lines_df: DataFrame, num_records: int = 5) -> DataFrame:
    """Return the name, first values and inferred type of each column in each CSV file."""
    lines_df = lines_df.filter(_is_csv()).withColumn(
        "is_empty", F.col("line_text") == ""
    )
    # Rank empty lines separately: they are not records, but one of them may be the header.
    window = Window.partitionBy("file_path", "is_empty").orderBy("position")
    first_lines_df = (
        lines_df.withColumn("rank", F.row_number().over(window))
        .filter(F.col("rank") <= num_records + 1)
        .groupBy("file_path")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "line_text"))).alias(
                "opening"
            )
        )
    )
    line_texts = F.col("opening.line_text")
    data_lines = F.slice(
        F.array_remove(F.slice(line_texts, 2, F.size(line_texts)), ""), 1, num_records
    )
    columns_df = first_lines_df.select(
        "file_path",
        F.transform(data_lines, csv_folder.split_line).alias("records"),
        F.posexplode(csv_folder.split_header(line_texts[0])).alias(
            "index", "column_name"
        ),
    ).withColumn(
        "values", F.transform("records", lambda row: null_to_empty(F.get(row, "index")))
    )
    return columns_df.select(
        "file_path",
        (F.col("index") + 1).alias("column_no"),
        "column_name",
        _infer_type(F.col("values")).alias("inferred_type"),
        F.when(F.size("values") > 0, F.array_join("values", "|")).alias("preview"),
    )


def _drop_header_rows(df: DataFrame) -> DataFrame:
    """Drop one header line per file, keeping any other lines identical to it as records."""
    lines_df = df.drop("position")
    is_header = F.col("line_text") == F.col("header")
    header_counts_df = (
        lines_df.filter(is_header)
        .groupBy(*lines_df.columns)
        .count()
        .filter("count > 1")
    )
    extra_headers_df = explode_range(
        header_counts_df, F.lit(2), F.col("count"), "copy"
    ).select(*lines_df.columns)
    return lines_df.filter(~is_header).union(extra_headers_df)


def _is_csv() -> Column:
    return F.col("file_path").endswith(".csv")


def _infer_type(values: Column) -> Column:
    non_blank = F.array_remove(F.transform(values, strip), "")
    return (
        F.when(F.size(non_blank) == 0, "empty")
        .when(
            F.forall(non_blank, lambda value: matches_pattern(value, INTEGER)),
            "integer",
        )
        .when(
            F.forall(non_blank, lambda value: matches_pattern(value, DECIMAL)),
            "decimal",
        )
        .otherwise("text")
    )
