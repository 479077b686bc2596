"""Readers and writers configured so that data round-trips losslessly in every format."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.types import StructType

from keelson.operators.packing import apply_with_packed_columns

FORMATS = ("parquet", "json", "csv")

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"csv": _CSV_DIALECT, "json": {"ignoreNullFields": False}}

# Use a null sentinel that never occurs in the data, so only unquoted empty fields are null and quoted ones stay "".
_READ_OPTIONS = {"csv": {**_CSV_DIALECT, "multiLine": True, "nullValue": "\0"}}

# Parquet stores min/max statistics per page. In sorted files, small pages let predicate pushdown skip other keys.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 512}

# Text output built from more rows than this is compressed.
MAX_PLAIN_TEXT_ROWS = 500_000


@dataclass(frozen=True)
class Layout:
    """A table's storage layout: file format, partition columns and sort order within each partition directory.

    `file_order` sorts within each file, which is cheaper than the global sort of `order` and enough for fast key
    lookups. `gathered` means the rows are already suitably partitioned, so they are written without a rebalance.
    """

    file_format: str = "parquet"
    folder_by: Sequence[str] = ()
    order: Sequence[Column | str] = ()
    file_order: Sequence[str] = ()
    gathered: bool = False
    compression: str | None = None

    def for_size(self, row_count: int) -> "Layout":
        """Return this JSON or CSV layout, with gzip enabled if `row_count` exceeds `MAX_PLAIN_TEXT_ROWS`."""
        return (
            replace(self, compression="gzip")
            if row_count > MAX_PLAIN_TEXT_ROWS
            else self
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a writer that coalesces each small partition into one file and splits large ones across tasks."""
        if self.file_order and not self.order:
            df = apply_with_packed_columns(
                df, [*self.folder_by, *self.file_order], self._arranged
            )
        else:
            df = self._arranged(df)
        options = _WRITE_OPTIONS.get(self.file_format, {}) | (
            SMALL_PAGE_OPTIONS if self.file_order else {}
        )
        options |= {"compression": self.compression} if self.compression else {}
        return (
            df.write.format(self.file_format)
            .options(**options)
            .partitionBy(*self.folder_by)
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        if self.order:
            df = df.orderBy(*self.folder_by, *self.order)
        elif self.folder_by and not self.gathered:
            df = df.hint("rebalance", *self.folder_by)
        return (
            df.sortWithinPartitions(*self.folder_by, *self.file_order)
            if self.file_order
            else df
        )


PARQUET, JSON, CSV = map(Layout, FORMATS)


def build_reader(
    spark: SparkSession, schema: StructType | str, file_format: str
) -> DataFrameReader:
    """Build a reader for files written with a `Layout`."""
    return (
        spark.read.schema(schema)
        .format(file_format)
        .options(**_READ_OPTIONS.get(file_format, {}))
    )
