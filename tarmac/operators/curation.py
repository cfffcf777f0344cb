"""Parse raw text into the eleven typed columns of the curated table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import (
    empty_to_null,
    has_min_commas,
    has_min_csv_fields,
    is_blank,
    join_with_commas,
    parse_decimal,
    parse_integer,
    split_at_commas,
)
from tarmac.schema import CURATED_COLUMNS, CURATED_POSITIONS, MEASURES
from tarmac.sources.raw_files import RAW_LINE

# Column holding the raw text of a line with too few fields; null for all other rows.
SHORT_LINE = "short_line"

_PARSERS = {"month": parse_integer, **dict.fromkeys(MEASURES, parse_decimal)}


def project_by_name(
    records: DataFrame, columns: Sequence[str] = CURATED_COLUMNS
) -> DataFrame:
    """Select ``file_name`` and ``columns``, raising an error if the header lacks any of them."""
    missing = [name for name in columns if name not in records.columns]
    if missing:
        raise ValueError(f"The header lacks {', '.join(missing)}")
    return records.select("file_name", *columns)


def project_by_position(
    records: DataFrame, positions: Mapping[str, int] = CURATED_POSITIONS
) -> DataFrame:
    """Select ``file_name`` and the fields at the given zero-based positions, ignoring header names.

    Records with too few fields are flagged in ``SHORT_LINE``.
    """
    n_fields = len(records.drop("file_name", RAW_LINE).columns)
    n_required = max(positions.values()) + 1
    if n_fields < n_required:
        raise ValueError(
            f"The header has {n_fields} fields, but {n_required} are needed"
        )
    renamed = records.toDF(
        "file_name", RAW_LINE, *[f"field_{i}" for i in range(n_fields)]
    )
    return renamed.select(
        "file_name",
        *[
            F.col(f"field_{position}").alias(name)
            for name, position in positions.items()
        ],
        F.when(~has_min_csv_fields(F.col(RAW_LINE), n_required), F.col(RAW_LINE)).alias(
            SHORT_LINE
        ),
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``n_fields`` and ``fields`` by splitting ``line`` on every comma, even inside quotes."""
    fields = split_at_commas(F.col("line"))
    return lines.withColumns({"n_fields": F.array_size(fields), "fields": fields})


def parse_curated_lines(lines: DataFrame) -> DataFrame:
    """Parse each unquoted ``line`` into the curated columns, as strings, and ``SHORT_LINE``."""
    passthrough_cols = [name for name in lines.columns if name != "line"]
    is_short = ~has_min_commas(F.col("line"), len(CURATED_COLUMNS) - 1)
    return split_lines(lines).select(
        *passthrough_cols,
        *[
            empty_to_null(F.get("fields", i)).alias(name)
            for i, name in enumerate(CURATED_COLUMNS)
        ],
        F.when(is_short, F.col("line")).alias(SHORT_LINE),
    )


def format_curated_lines(df: DataFrame) -> DataFrame:
    """Concatenate the curated columns into a comma-separated ``line``, with no quoting or escaping."""
    return df.select(join_with_commas(map(F.col, CURATED_COLUMNS)).alias("line"))


def cast_measures(df: DataFrame, strict: bool = False) -> DataFrame:
    """Cast ``month`` and the nine measures to numeric types if they are still strings.

    Malformed values become null, or fail the job if ``strict`` is set.
    """

    def cast_column(name: str) -> Column:
        parsed = _PARSERS[name](F.col(name))
        return F.coalesce(parsed, _assert_blank(name)) if strict else parsed

    string_cols = {
        name.lower() for name, data_type in df.dtypes if data_type == "string"
    }
    return df.withColumns(
        {name: cast_column(name) for name in _PARSERS if name in string_cols}
    )


def _assert_blank(name: str) -> Column:
    def raise_if_not_blank(text: Column) -> Column:
        return F.when(
            ~is_blank(text), F.raise_error(F.concat(F.lit(f"Malformed {name}: "), text))
        )

    # Inlining ten of these checks makes the generated method too large for the JVM to compile.
    # Wrapping them in ``transform`` keeps them out of that method.
    return F.when(F.col(name) != "", F.transform(F.array(name), raise_if_not_blank)[0])


def cast_and_list_malformed(df: DataFrame) -> DataFrame:
    """Apply ``cast_measures`` and list columns that failed to parse in ``malformed_columns``."""
    typed = cast_measures(df.withColumn("as_text", F.struct(*_PARSERS)))
    malformed = [
        F.when(is_malformed(name, F.col("as_text")), name) for name in _PARSERS
    ]
    return typed.withColumn(
        "malformed_columns", F.array_compact(F.array(*malformed))
    ).drop("as_text")


def is_malformed(name: str, raw_values: Column) -> Column:
    """Check whether a cast column is null while its field in ``raw_values`` is not blank."""
    return F.col(name).isNull() & ~is_blank(raw_values[name])


def fail_on_short_lines(df: DataFrame) -> DataFrame:
    """Pass rows through, failing the job when a non-null ``SHORT_LINE`` is evaluated."""
    short_line = F.col(SHORT_LINE)
    error = F.raise_error(F.concat(F.lit("Short line: "), short_line))
    return df.withColumn(
        SHORT_LINE, F.when(short_line.isNotNull(), error).cast("string")
    )


def drop_short_lines(df: DataFrame) -> DataFrame:
    """Drop rows flagged in ``SHORT_LINE``, along with that column."""
    return df.filter(F.col(SHORT_LINE).isNull()).drop(SHORT_LINE)


def count_short_lines(df: DataFrame) -> DataFrame:
    """Count occurrences (``n_copies``) of each distinct ``line`` flagged in ``SHORT_LINE``."""
    short_lines = df.filter(F.col(SHORT_LINE).isNotNull())
    return short_lines.groupBy(F.col(SHORT_LINE).alias("line")).agg(
        F.count("*").alias("n_copies")
    )
