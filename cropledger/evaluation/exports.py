"""Export tables as CSV, with control totals for downstream reconciliation."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StructField

from cropledger.operators.parallel import run_concurrently
from cropledger.sources.store import Store


def export_csv(tables: Mapping[str, DataFrame], store: Store) -> DataFrame:
    """Write each table as ``<name>_csv`` and return the ``control_totals`` of the written data."""
    with store.commit():
        write_tasks = (
            partial(store.replace, f"{name}_csv", tables[name], "csv")
            for name in tables
        )
        totals = map(
            control_totals, tables, run_concurrently(store.spark, *write_tasks)
        )
        return store.replace("control_totals", reduce(DataFrame.union, totals))


def control_totals(name: str, table: DataFrame) -> DataFrame:
    """Return each column's row count, null or empty count, and control total.

    The control total sums absolute values for numbers, days since the Unix epoch for dates, and
    string lengths for all other types.
    """

    def build_column_stats(column_no: int, field: StructField) -> Column:
        control_value = _control_value(field).cast("double")
        return F.struct(
            F.lit(name).alias("export_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(column_no).alias("column_no"),
            F.count("*").alias("records"),
            F.count_if(control_value.isNull()).alias("empty_values"),
            F.coalesce(F.sum(control_value), F.lit(0.0)).alias("control_total"),
        )

    column_stats = F.array(
        *(
            build_column_stats(*indexed_field)
            for indexed_field in enumerate(table.schema, 1)
        )
    )
    return table.agg(column_stats.alias("lines")).select(F.inline("lines"))


def _control_value(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, NumericType):
        return F.abs(value.cast("double"))
    if isinstance(field.dataType, DateType):
        return F.unix_date(value)
    return F.nullif(F.length(value.cast("string")), F.lit(0))
