"""Sources that are read incrementally using a high watermark on ``date_id``."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.schema import INITIAL_WATERMARK, SALE_SCHEMA, SOURCE_TABLE
from starload.sources.tables import VersionedTable


@dataclass(frozen=True)
class PendingIncrement:
    """The sales above a watermark, up to and including ``bound``, the maximum date id at lookup time."""

    rows: DataFrame
    bound: str


class WatermarkedSource(Protocol):
    """The interface that bronze ingestion and its monitoring require of a Parquet or database source."""

    def watermark(self) -> str:
        """Return the date id up to which the source has been ingested."""

    def pending(self, watermark: str) -> PendingIncrement | None:
        """Return the sales above the watermark, or ``None`` if there are none."""

    def store_watermark(self, watermark: str) -> None:
        """Record that the source has been ingested up to this date id."""

    def sales_per_day(self) -> DataFrame:
        """Return the ``sales`` count per ``date_id``, including the null date id."""


def get_watermark(control_df: DataFrame, table_name: str = SOURCE_TABLE) -> str:
    """Return a table's watermark from the control table, or the initial watermark if none is set."""
    row = control_df.filter(
        (F.col("table_name") == table_name) & F.col("last_load").isNotNull()
    ).first()
    return row["last_load"] if row else INITIAL_WATERMARK


def count_sales_per_day(sales_df: DataFrame) -> DataFrame:
    """Return the ``sales`` count per ``date_id``, including the null date id."""
    return sales_df.groupBy("date_id").agg(F.count("*").alias("sales"))


@dataclass(frozen=True)
class TableSource:
    """A sales source backed by any DataFrame, with its watermark stored in the warehouse's control table."""

    sales: DataFrame
    control: VersionedTable
    table_name: str = SOURCE_TABLE

    def watermark(self) -> str:
        return get_watermark(self.control.read(), self.table_name)

    def pending(self, watermark: str) -> PendingIncrement | None:
        pending_df = self.sales.filter(F.col("date_id") > watermark)
        latest_row = pending_df.select("date_id").orderBy(F.desc("date_id")).first()
        if latest_row is None:
            return None
        upper_bound = latest_row["date_id"]
        return PendingIncrement(
            pending_df.filter(F.col("date_id") <= upper_bound).select(*SALE_SCHEMA),
            upper_bound,
        )

    def store_watermark(self, watermark: str) -> None:
        other_tables_df = self.control.read().filter(
            F.col("table_name") != self.table_name
        )
        watermark_df = self.control.spark.sql(
            "SELECT ? AS table_name, ? AS last_load", args=[self.table_name, watermark]
        )
        self.control.publish(
            other_tables_df.unionByName(watermark_df, allowMissingColumns=True)
        )

    def sales_per_day(self) -> DataFrame:
        return count_sales_per_day(self.sales)
