"""Per-file type inference and value ranges for the columns of uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.cell_types import (
    DAY_TYPES,
    NUMERIC_TYPES,
    parse_timestamp_date,
    compatible_type_mask,
    narrowest_type,
)
from lendlake.functions.parsing import lenient_float
from lendlake.functions.text import empty_to_null
from lendlake.uploads.parsing import data_lines


def infer_upload_types(uploads: DataFrame) -> DataFrame:
    """Return one row per column of each parseable header, with its inferred type and range.

    Malformed lines are ignored. Cells are partially aggregated in the task that parses the file.
    """
    padded = F.expr(
        "slice(concat(fields, array_repeat('', size(header))), 1, size(header))"
    )
    cells = data_lines(uploads).select("*", F.posexplode(padded).alias("at", "cell"))
    cell = empty_to_null(F.col("cell"))
    is_data = F.col("is_data")
    value = F.when(is_data, cell)
    column_stats = (
        cells.withColumns(
            {"number": lenient_float(value), "day": parse_timestamp_date(value)}
        )
        .groupBy("file_id", (F.col("at") + 1).alias("position"))
        .agg(
            F.get(F.collect_list(F.when(~is_data, cell)), 0).alias("column_name"),
            narrowest_type(F.bit_and(compatible_type_mask(value))).alias(
                "inferred_type"
            ),
            F.count_if(is_data).alias("row_count"),
            F.count_if(is_data & cell.isNull()).alias("null_cells"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )
    ranges = {
        NUMERIC_TYPES: ("min_number", "max_number"),
        DAY_TYPES: ("first_date", "last_date"),
    }
    return column_stats.withColumns(
        {
            name: F.when(F.col("inferred_type").isin(*types), F.col(name))
            for types, names in ranges.items()
            for name in names
        }
    )
