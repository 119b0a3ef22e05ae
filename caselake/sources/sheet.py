"""Read worksheets represented as a grid: one row per sheet row, with its index ``row_no`` and a ``cells`` array."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from caselake.operators.conform import deduplicate_column_names
from caselake.sources.blocks import read_whole_files
from caselake.sources.csv_files import split_fields_sql, split_records_sql
from caselake.sources.listing import StoredFile
from caselake.storage.location import Location


def grid_to_table(
    grid_df: DataFrame, min_columns: int = 0, reserved: Collection[str] = ()
) -> DataFrame:
    """Convert a grid to string columns, using its first row as the header.

    Blank and missing cells become empty strings, never null. Column names are preserved, except that blank,
    duplicate and ``reserved`` names have their position appended.
    """
    header_row, max_columns = grid_df.selectExpr(
        "min(struct(row_no, cells))", "max(array_size(cells))"
    ).collect()[0]
    header = header_row.cells if header_row else []
    header += [""] * (max(max_columns or 0, min_columns) - len(header))
    records_df = (
        grid_df.filter(f"row_no > {header_row.row_no}") if header_row else grid_df
    )
    cell_exprs = [
        f"coalesce(get(cells, {position}), '')" for position in range(len(header))
    ]
    return records_df.selectExpr(*cell_exprs).toDF(
        *deduplicate_column_names(header, reserved)
    )


def read_sheet_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a worksheet exported as a single CSV file into a grid, preserving all cells and blank rows."""
    text_df = read_whole_files(
        spark, [StoredFile("sheet", 0, Location(spark, path).url)]
    )
    records_df = text_df.selectExpr(
        f"posexplode({split_records_sql('value', keep_empty=True)}) AS (row_no, record)"
    )
    return records_df.selectExpr(
        "bigint(row_no) AS row_no", f"{split_fields_sql('record')} AS cells"
    )
