"""Jobs that ingest and clean raw price reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cropledger.cleaning import archive, deliveries, rules
from cropledger.cleaning.deliveries import REQUIRED_HEADERS, LandingFolder
from cropledger.errors import InputError
from cropledger.profiling import summaries
from cropledger.schemas import REPORT_FIELDS
from cropledger.sources.filesystem import HadoopPath
from cropledger.sources.scratch import materialize_with_metrics
from cropledger.sources.store import Store
from cropledger.sources.tables import read_raw_reports, read_table


def check_file_headers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Check each input file for the required columns before loading, and write a status report.

    With ``strict``, the job fails after writing the report if any file is rejected or unreadable.
    """
    checked_df = (
        LandingFolder.at(spark, data_dir)
        .check()
        .select(*deliveries.HEADER_REPORT_COLUMNS)
    )
    file_report_df = Store(spark, out_dir).replace("file_report", checked_df)
    if strict:
        deliveries.raise_if_rejected(file_report_df)
    return file_report_df


def inspect_price_files(
    spark: SparkSession, data_dir: str, *, records: int = 5
) -> DataFrame:
    """Preview the columns, first values and inferred types of each input CSV file."""
    return deliveries.preview_columns(LandingFolder.at(spark, data_dir).lines, records)


def read_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a landing folder's CSV files, in any column order, into one table of raw strings."""
    reports_df, _ = LandingFolder.at(spark, data_dir).read()
    return reports_df


def import_price_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest a landing folder of CSV files into the raw_prices and price_records tables.

    ``out_dir`` can then be used as input to the cleaning, profiling, feature and model jobs.
    Later imports append only new reports, so record ids are stable.
    """
    store = _create_output_store(spark, data_dir, out_dir)
    reports_df, file_report_df = LandingFolder.at(spark, data_dir).read(numbered=True)
    with store.commit():
        raw_df = reports_df.withColumnRenamed("file_path", "source_file")
        store.replace_all(raw_prices=raw_df, file_report=file_report_df)
        archive_df = store.read("price_records") if "price_records" in store else None
        store.append(
            "price_records", archive.new_records(store.read("raw_prices"), archive_df)
        )
    return store.read("price_records").select("record_id", *REPORT_FIELDS)


def clean_price_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean a landing folder of CSV files into one CSV table with the source feed's header.

    Also writes each file's status and reports how many rows each rule removed.
    """
    store = _create_output_store(spark, data_dir, out_dir)
    reports_df, file_report_df = LandingFolder.at(spark, data_dir).read()
    observation = Observation()
    observed_df = rules.tally(reports_df).observe(
        observation, *rules.cleaning_counters()
    )
    with store.commit():
        clean_df = observed_df.filter(F.col("fault").isNull()).select(*REPORT_FIELDS)
        written_df = store.replace(
            "clean_market_prices", clean_df.toDF(*REQUIRED_HEADERS), "csv"
        )
        store.replace("file_report", file_report_df)
        store.report("cleaning_counters", observation.get)
    return written_df.toDF(*REPORT_FIELDS)


def clean_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse, validate and deduplicate raw reports into a typed table."""
    clean_df = rules.clean(read_raw_reports(spark, data_dir))
    return Store(spark, out_dir).replace("clean_prices", clean_df)


def clean_prices_strict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write complete reports as CSV, deduplicating only on exact matches of the raw text.

    Also reports counts of the removed rows and profiles the remaining ones.
    """
    raw_df = read_raw_reports(spark, data_dir)
    candidates_df, metrics = materialize_with_metrics(
        rules.strict_candidates(raw_df), **rules.strict_counters()
    )
    valid_df = rules.strict_survivors(candidates_df)
    store = Store(spark, out_dir)
    with store.commit():
        store.replace("strict_clean_prices", valid_df, "csv")
        store.replace_all(
            strict_price_summary=summaries.describe_prices(valid_df),
            strict_coverage=summaries.coverage(valid_df),
        )
        duplicate_count = raw_df.count() - metrics["distinct_rows"]
        store.report("strict_counters", {"duplicate_rows": duplicate_count, **metrics})
    return valid_df


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many raw rows each cleaning rule removes."""
    return rules.tally(read_raw_reports(spark, data_dir)).agg(
        *rules.cleaning_counters()
    )


def rejected_price_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every row dropped by cleaning, with its raw values and rejection reason."""
    rejected_df = rules.rejected(read_raw_reports(spark, data_dir))
    return Store(spark, out_dir).replace("quarantine", rejected_df).drop(*REPORT_FIELDS)


def raw_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw field's null, blank, unparseable and usable values."""
    return rules.missing_value_counts(read_raw_reports(spark, data_dir))


def merge_price_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean incoming reports and upsert them into the current reports table.

    The first run initializes the table from the archive. Only the affected month partitions are
    read and rewritten, and merging the same batch again leaves report values unchanged.
    """
    current_table = archive.CurrentReportsTable(Store(spark, out_dir))
    if not current_table.exists():
        current_table.start(read_table(spark, data_dir, "price_records"))
    current_table.merge(read_raw_reports(spark, data_dir, "received_at"))
    return current_table.read()


def _create_output_store(
    spark: SparkSession, drop_folder: str, out_dir: str | None
) -> Store:
    store = Store(spark, out_dir)
    if HadoopPath(spark, store.folder).is_within(HadoopPath(spark, drop_folder)):
        raise InputError(
            "write outside the drop folder, or the next run would read this output"
        )
    return store
