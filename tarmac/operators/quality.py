"""Data quality checks for raw lines before loading and for flight records after loading."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.arithmetic import any_of, alias_columns, percent, sum_of
from tarmac.functions.status import is_flag_set, is_cancelled, is_completed, is_late
from tarmac.functions.text import (
    csv_fields,
    has_min_csv_fields,
    is_blank,
    parse_decimal,
    unquote,
)
from tarmac.operators.curation import cast_measures, is_malformed
from tarmac.schema import (
    CARRIER,
    CARRIER_MONTH,
    CAUSES,
    CURATED_COLUMNS,
    FLAGS,
    FLIGHT_KEY,
    MEASURES,
    RAW_COLUMNS,
    ROUTE,
)
from tarmac.sources.raw_files import split_records
from tarmac.sources.scratch import materialize


def with_validation_columns(record_lines: DataFrame) -> DataFrame:
    """Add the typed curated columns and the first validation error, if any, to each raw ``line``.

    ``reason`` is the first match among ``short_line``, ``missing_value``,
    ``malformed_number`` and ``out_of_range``, or null for a valid line. ``column_name`` is the
    leftmost column with that error.
    """
    # The generator blocks predicate pushdown, which would re-split the line for each field.
    record = F.explode(F.array(F.struct(*CURATED_COLUMNS))).alias("record")
    parsed = split_records(record_lines, "line", RAW_COLUMNS).select(
        *record_lines.columns, record
    )
    typed = cast_measures(parsed.select("*", "record.*"))
    checks = list(_validation_checks())
    errors = [
        F.when(condition, F.array(F.lit(reason), F.lit(column)))
        for reason, column, condition in checks
    ]
    is_invalid = any_of(condition for _, _, condition in checks)
    return typed.withColumn(
        "fault", F.when(is_invalid, F.array_compact(F.array(*errors))[0])
    ).select(
        *record_lines.columns,
        *CURATED_COLUMNS,
        F.col("fault")[0].alias("reason"),
        F.col("fault")[1].alias("column_name"),
    )


def _validation_checks() -> Iterator[tuple[str, str | None, Column]]:
    """Yield the reason, column and failure condition of each check, in order of precedence."""
    raw_record = F.col("record")
    yield "short_line", None, ~has_min_csv_fields(F.col("line"), len(RAW_COLUMNS))
    for name in ("month", CARRIER, *FLAGS):
        yield "missing_value", name, is_blank(raw_record[name])
    for name in ("month", *MEASURES):
        yield "malformed_number", name, is_malformed(name, raw_record)
    yield "out_of_range", "month", ~F.col("month").between(1, 12)
    for flag in FLAGS:
        yield "out_of_range", flag, (F.col(flag) != 0) & (F.col(flag) != 1)


def profile_columns(record_lines: DataFrame) -> DataFrame:
    """Profile the completeness, cardinality and numeric values of each raw column.

    Value counts are aggregated map-side and then shuffled by value, so each distinct value is
    measured and parsed only once.
    """
    n_columns = len(RAW_COLUMNS)
    fields = record_lines.select(
        F.posexplode(csv_fields(F.col("line"))).alias("field_no", "field"),
        F.lit(1).alias("n"),
    ).filter(F.col("field_no") < n_columns)
    # Zero-count rows ensure that a column appears in the profile even if no line contains it.
    placeholders = record_lines.sparkSession.range(n_columns, numPartitions=1).select(
        F.col("id").cast("int").alias("field_no"),
        F.lit("").alias("field"),
        F.lit(0).alias("n"),
    )
    value_counts = (
        fields.unionByName(placeholders)
        .groupBy("field_no", unquote(F.col("field")).alias("value"))
        .agg(F.sum("n").alias("n"))
        .withColumn("number", parse_decimal(F.col("value")))
    )
    column_stats = value_counts.groupBy("field_no").agg(
        F.sum("n").alias("n_present"),
        F.sum(F.nvl2("value", "n", F.lit(0))).alias("n_filled"),
        F.count("value").alias("n_distinct"),
        F.max(F.length("value")).alias("max_length"),
        F.sum(F.nvl2("number", "n", F.lit(0))).alias("n_numeric"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
    )
    # Every line has a first field, so the maximum of the 27 counts is the number of records.
    n_records = F.max("n_present").over(Window.partitionBy())
    return column_stats.select(
        "field_no",
        F.get(F.lit(list(RAW_COLUMNS)), F.col("field_no")).alias("column_name"),
        "n_filled",
        (n_records - F.col("n_filled")).alias("n_empty"),
        "n_distinct",
        "max_length",
        "n_numeric",
        "min_number",
        "max_number",
    )


def flight_rules() -> dict[str, Column]:
    """Map each data quality rule that the delay metrics rely on to its violation condition."""
    has_dep_delay = F.col("dep_delay").isNotNull()
    has_arr_delay = F.col("arr_delay").isNotNull()
    n_causes = sum_of(F.col(cause).isNotNull().cast("int") for cause in CAUSES)
    is_invalid_flag = {
        flag: ~is_flag_set(flag) & ~F.col(flag).eqNullSafe(0.0) for flag in FLAGS
    }
    return {
        "both_flags": is_flag_set("cancelled") & is_flag_set("diverted"),
        "odd_flag": is_invalid_flag["cancelled"] | is_invalid_flag["diverted"],
        "cancelled_with_dep_delay": is_cancelled() & has_dep_delay,
        "missing_dep_delay": ~is_cancelled() & ~has_dep_delay,
        "unexpected_arr_delay": ~is_completed() & has_arr_delay,
        "missing_arr_delay": is_completed() & ~has_arr_delay,
        "incomplete_causes": n_causes.between(1, len(CAUSES) - 1),
        "causes_mismatch": sum_of(CAUSES) != F.col("arr_delay"),
        "late_without_causes": is_completed() & is_late("arr_delay") & (n_causes == 0),
    }


def audit_rules(flights: DataFrame) -> DataFrame:
    """Count violations of each of the ``flight_rules`` per month and carrier in a single scan."""
    violation_counts = {
        rule: F.count_if(condition) for rule, condition in flight_rules().items()
    }
    return (
        flights.groupBy(*CARRIER_MONTH)
        .agg(F.count("*").alias("n_rows"), *alias_columns(violation_counts))
        .unpivot([*CARRIER_MONTH, "n_rows"], list(violation_counts), "rule", "n_broken")
        .filter(F.col("n_broken") > 0)
        .withColumn("broken_pct", percent("n_broken", "n_rows"))
        .drop("n_rows")
    )


def find_unmatched_codes(
    flights: DataFrame, carriers: DataFrame, airports: DataFrame
) -> DataFrame:
    """Find carrier and airport codes that are ``unlisted`` in their lookup table, or ``unused``.

    ``n_uses`` counts a code's occurrences in the flights, as both origin and destination.
    """

    def code_struct(kind: str, column: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(column).alias("code"))

    flight_codes = F.array(
        code_struct("carrier", CARRIER),
        *[code_struct("airport", endpoint) for endpoint in ROUTE],
    )
    usage_counts = (
        flights.select(F.explode(flight_codes).alias("entry")).groupBy("entry").count()
    )
    lookup_codes = carriers.select(
        code_struct("carrier", CARRIER).alias("entry")
    ).union(airports.select(code_struct("airport", "airport_code")))
    return (
        usage_counts.join(
            lookup_codes.withColumn("is_listed", F.lit(True)), "entry", "full"
        )
        .filter(F.col("count").isNull() | F.col("is_listed").isNull())
        .select(
            "entry.*",
            F.when(F.col("is_listed"), "unused").otherwise("unlisted").alias("problem"),
            F.zeroifnull("count").alias("n_uses"),
        )
    )


def deduplicate(flights: DataFrame) -> DataFrame:
    """Keep the most complete record per flight key, breaking ties by the highest column values.

    ``n_copies`` is the key's row count and ``n_versions`` is its distinct row count.

    Nearly all flight keys are unique. A first pass over the key hashes finds duplicate candidates,
    and only those are compared column by column. A hash collision only triggers that slower path.
    """
    hashed = flights.withColumn("key_hash", F.xxhash64(*FLIGHT_KEY))
    hash_counts = hashed.groupBy("key_hash").count()
    duplicate_hashes = materialize(
        hash_counts.filter(F.col("count") > 1).select("key_hash")
    )
    unique_flights = hashed.join(duplicate_hashes, "key_hash", "left_anti").drop(
        "key_hash"
    )
    candidates = hashed.join(duplicate_hashes, "key_hash", "left_semi").drop("key_hash")
    default_counts = dict.fromkeys(("n_copies", "n_versions"), F.lit(1).cast("bigint"))
    return unique_flights.withColumns(default_counts).unionByName(
        _select_most_complete_records(candidates)
    )


def _select_most_complete_records(flights: DataFrame) -> DataFrame:
    """Select the record with the most non-null values for each flight key.

    Both aggregations combine map-side, so any number of copies shuffles as one row per task.
    """
    columns = flights.columns
    value_columns = [name for name in columns if name not in FLIGHT_KEY]
    n_non_null = sum_of(F.col(name).isNotNull().cast("int") for name in value_columns)
    versions = flights.groupBy(*columns).agg(F.count("*").alias("n_copies"))
    per_flight = versions.groupBy(*FLIGHT_KEY).agg(
        F.max(F.struct(n_non_null.alias("n_filled"), *value_columns)).alias("kept"),
        F.sum("n_copies").alias("n_copies"),
        F.count("*").alias("n_versions"),
    )
    return per_flight.select("*", "kept.*").select(*columns, "n_copies", "n_versions")
