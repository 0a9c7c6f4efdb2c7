"""Validity checks that flag suspect values in raw customer profiles without dropping rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.flags import pattern_flag, range_flag
from lendlake.functions.parsing import lenient_float, parse_date
from lendlake.functions.text import truncate_at
from lendlake.operators.rows import quoted
from lendlake.plans.silver import OLDEST_AGE, YOUNGEST_AGE
from lendlake.profiling.columns import blank_to_null
from lendlake.sources.feeds import SNAPSHOT_DATE
from lendlake.uploads.parsing import data_lines

# Social security number format: NNN-NN-NNNN.
SSN_PATTERN = r"\d{3}-\d{2}-\d{4}"

_VALIDITY_CHECKS = {
    "age": lambda age: range_flag(age, YOUNGEST_AGE, OLDEST_AGE),
    "ssn": lambda ssn: pattern_flag(ssn, SSN_PATTERN),
}


def with_validity_flags(df: DataFrame) -> DataFrame:
    """Convert blanks to nulls, then add ``is_age_valid`` and ``is_ssn_valid``.

    Accepts any schema and matches names case-insensitively; a flag is null if its column is missing.
    The age check is intentionally stricter than silver's. It truncates at an underscore and keeps
    fractions, so ``2_5``, ``_25`` and ``99.5`` are flagged although silver accepts them.
    """
    exprs = {c: blank_to_null(F.col(quoted(c)).cast("string")) for c in df.columns}
    original_names = {name.lower(): name for name in df.columns}
    for name, parse in (("age", _parse_age), (SNAPSHOT_DATE, parse_date)):
        if name in original_names:
            exprs[original_names[name]] = parse(F.col(name))
    flags = {
        f"is_{name}_valid": (
            check(F.col(name))
            if name in original_names
            else F.lit(None).cast("boolean")
        )
        for name, check in _VALIDITY_CHECKS.items()
    }
    return df.withColumns(exprs).withColumns(flags)


def summarise_validity(flagged_df: DataFrame) -> DataFrame:
    """Return one row of validity counts.

    A blank SSN is neither valid nor invalid, and counts as two null cells: the value and its flag.
    """
    checked_cols = {name.lower() for name in flagged_df.columns} & set(_VALIDITY_CHECKS)
    unused_flags = [
        f"is_{name}_valid" for name in _VALIDITY_CHECKS if name not in checked_cols
    ]
    non_null_counts = [
        f"count({quoted(name)})"
        for name in flagged_df.columns
        if name not in unused_flags
    ]
    return flagged_df.select(
        F.count("*").alias("row_count"),
        *[
            F.when(F.lit(name in checked_cols), count).alias(alias)
            for name in _VALIDITY_CHECKS
            for alias, count in _build_validity_counts(
                name, F.col(f"is_{name}_valid")
            ).items()
        ],
        F.expr(
            f"count(*) * {len(non_null_counts)} - ({' + '.join(non_null_counts) or 0}) AS null_cells"
        ),
    )


def summarise_upload_validity(uploads_df: DataFrame) -> DataFrame:
    """Compute the :func:`summarise_validity` counts per uploaded file, using its own columns."""

    def column_position(name: str) -> Column:
        return F.array_position("header", name).cast("int")

    def get_field(name: str) -> Column:
        return blank_to_null(F.get("fields", column_position(name) - 1))

    def flag_parse_failure(name: str, parse: Callable[[Column], Column]) -> Column:
        return (get_field(name).isNotNull() & parse(get_field(name)).isNull()).cast(
            "int"
        )

    named_fields = F.slice("fields", 1, F.size("header"))
    non_null_count = F.size(
        F.filter(named_fields, lambda text: blank_to_null(text).isNotNull())
    )
    null_ssn_flag = ((column_position("ssn") > 0) & get_field("ssn").isNull()).cast(
        "int"
    )
    null_count = (
        F.size("header")
        - non_null_count
        + flag_parse_failure("age", _parse_age)
        + flag_parse_failure(SNAPSHOT_DATE, parse_date)
        + null_ssn_flag
    )
    is_record = F.col("is_data") & F.col("fields").isNotNull()
    flags = {
        "age": _VALIDITY_CHECKS["age"](_parse_age(get_field("age"))),
        "ssn": _VALIDITY_CHECKS["ssn"](get_field("ssn")),
    }
    return (
        data_lines(uploads_df)
        .groupBy("file_id")
        .agg(
            F.count_if(is_record).alias("row_count"),
            F.count_if(F.col("fields").isNull()).alias("broken_lines"),
            F.max(F.size("header")).alias("column_count"),
            *[
                F.when(F.max(column_position(name)) > 0, count).alias(alias)
                for name, flag in flags.items()
                for alias, count in _build_validity_counts(
                    name, F.when(is_record, flag)
                ).items()
            ],
            F.sum(F.when(is_record, null_count).otherwise(0)).alias("null_cells"),
        )
    )


def _parse_age(text: Column) -> Column:
    return lenient_float(truncate_at(text, "_"))


def _build_validity_counts(name: str, flag: Column) -> dict[str, Column]:
    return {f"{name}_valid": F.count_if(flag), f"{name}_invalid": F.count_if(~flag)}
