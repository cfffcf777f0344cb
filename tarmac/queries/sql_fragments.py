"""DuckDB SQL fragments shared by the SQL equivalents of the queries."""

from collections.abc import Iterable

from tarmac.schema import (
    CAUSES,
    CURATED_COLUMNS,
    FLIGHT_KEY,
    FLIGHTS_SCHEMA,
    MEASURES,
    RAW_COLUMNS,
)


def expand_template(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Repeat the template per column, with ``{c}`` as its name and ``{i}`` as its 1-based index."""
    return separator.join(
        template.format(c=name, i=i) for i, name in enumerate(columns, start=1)
    )


def try_cast_integer(expr: str) -> str:
    """Return SQL that casts a string expression to an integer, or null if it is invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') "
        f"THEN TRY_CAST({expr} AS INTEGER) END"
    )


def try_cast_double(expr: str) -> str:
    """Return SQL that casts a string expression to a finite double, or null if it is invalid."""
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


KEY_COLUMNS_SQL = ", ".join(FLIGHT_KEY)
CURATED_COLUMNS_SQL = ", ".join(CURATED_COLUMNS)
FLIGHT_COLUMNS_SQL = ", ".join(FLIGHTS_SCHEMA.names)
TYPED_COLUMNS_SQL = f"""
    {try_cast_integer("month")} AS month, op_unique_carrier, {expand_template(try_cast_double("{c}") + " AS {c}", MEASURES)}
"""

CANCELLED = "(cancelled IS NOT DISTINCT FROM 1)"
COMPLETED = "(cancelled IS DISTINCT FROM 1 AND diverted IS DISTINCT FROM 1)"
ATTRIBUTED = f"({COMPLETED} AND weather_delay IS NOT NULL)"
ARRIVALS = f"(SELECT * FROM flights WHERE {COMPLETED} AND arr_delay IS NOT NULL)"

EVENT_DATE = "make_timestamp(epoch_us(event_time))::DATE"
LAG_SECONDS = "floor((epoch_us(sent_at) - epoch_us(event_time)) / 1e6)::BIGINT"
SENT_LATE = "(sent_at > event_time + INTERVAL 2 HOUR)"

DEPARTURE_METRICS = """
    avg(dep_delay) AS dep_delay_mean, min(dep_delay) AS dep_delay_min,
    max(dep_delay) AS dep_delay_max, 100 * sum(cancelled) / count(*) AS cancellation_rate
"""
FILLED_CAUSE_MEANS = expand_template(
    "if(bool_or(given), sum({c}) FILTER (given) / count_if(given), 0) AS {c}_mean",
    CAUSES,
)


def parse_csv_line(line: str) -> str:
    """Return SQL that parses a CSV line into a list of values, with null for empty fields."""
    return f"""[
        nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ]"""


def record_lines(table: str) -> str:
    """Return a subquery that drops blank and header lines and adds ``header`` and ``fields``."""
    return f"""(
        SELECT *, {parse_csv_line("line")} AS fields
        FROM (SELECT *, first(line) OVER (PARTITION BY file_name ORDER BY line_no) AS header
              FROM {table})
        WHERE trim(line, ' ') <> '' AND line <> header
    )"""


RAW_RECORDS = f"""(
    SELECT file_name, line_no, line, fields, {expand_template("fields[{i}] AS {c}", RAW_COLUMNS)}
    FROM {record_lines("ontime_lines")} WHERE ends_with(file_name, '.csv')
)"""
FLIGHTS_BY_NAME = f"(SELECT {TYPED_COLUMNS_SQL} FROM {RAW_RECORDS})"
FLIGHTS_BY_POSITION = (
    f"(SELECT {TYPED_COLUMNS_SQL} FROM {RAW_RECORDS} WHERE len(fields) >= 27)"
)
FLIGHTS_FROM_TEXT_STORE = f"""(
    SELECT {TYPED_COLUMNS_SQL}
    FROM (SELECT {expand_template("nullif(fields[{i}], '') AS {c}", CURATED_COLUMNS)}
          FROM (SELECT string_split(line, ',') AS fields FROM curated_lines)
          WHERE len(fields) >= 11)
)"""

CORRECTED_FLIGHTS = f"""(
    WITH standing AS (
        SELECT * FROM flight_corrections WHERE change_type IN ('upsert', 'delete')
        QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS_SQL}
                                   ORDER BY filed_at DESC, correction_id DESC) = 1
    )
    SELECT {FLIGHT_COLUMNS_SQL}, NULL::BIGINT AS correction_id FROM flights ANTI JOIN standing USING ({KEY_COLUMNS_SQL})
    UNION ALL
    SELECT {FLIGHT_COLUMNS_SQL}, correction_id FROM standing WHERE change_type = 'upsert'
)"""


def monthly_reported(flights: str) -> str:
    """Return SQL for monthly AA and DL departure metrics over all reported delays."""
    return f"""
    SELECT month, op_unique_carrier, {DEPARTURE_METRICS}
    FROM {flights} WHERE op_unique_carrier IN ('AA', 'DL') GROUP BY ALL
    """


def monthly_operated(flights: str) -> str:
    """Return SQL for monthly AA and DL departure metrics, excluding delays of cancelled flights."""
    return f"""
    SELECT month, op_unique_carrier,
           coalesce(avg(dep_delay) FILTER (NOT {CANCELLED}), 0) AS dep_delay_mean,
           coalesce(min(dep_delay) FILTER (NOT {CANCELLED}), 'inf'::DOUBLE) AS dep_delay_min,
           coalesce(max(dep_delay) FILTER (NOT {CANCELLED}), '-inf'::DOUBLE) AS dep_delay_max,
           100 * count(*) FILTER ({CANCELLED}) / count(*) AS cancellation_rate
    FROM {flights} WHERE op_unique_carrier IN ('AA', 'DL') GROUP BY ALL
    """


def carriers_reported(flights: str) -> str:
    """Return SQL for each carrier's ranking metrics over all reported values."""
    return f"""
    SELECT op_unique_carrier,
           trunc(count(*) - sum(cancelled) - sum(diverted))::BIGINT AS n_flights,
           sum(arr_delay) / nullif(n_flights, 0) AS arr_delay_mean,
           {expand_template("sum({c}) / nullif(count(late_aircraft_delay), 0) AS {c}_mean", CAUSES)}
    FROM {flights} GROUP BY op_unique_carrier
    """


def carriers_operated(flights: str) -> str:
    """Return SQL for the ranking metrics of carriers with over 500 completed flights."""
    return f"""
    SELECT op_unique_carrier, count(*) AS n_flights,
           if(bool_or(given), sum(arr_delay) / count(*), 0) AS arr_delay_mean,
           {FILLED_CAUSE_MEANS}
    FROM (SELECT *, weather_delay IS NOT NULL AS given FROM {flights} WHERE {COMPLETED})
    GROUP BY op_unique_carrier HAVING count(*) > 500
    """


RANKING_ORDER = "ORDER BY arr_delay_mean DESC NULLS LAST, op_unique_carrier NULLS LAST"


def top_ten(carriers_sql: str) -> str:
    """Return SQL for the ten carriers with the highest mean arrival delay."""
    return f"SELECT * FROM ({carriers_sql}) {RANKING_ORDER} LIMIT 10"


def with_rank(ranking_sql: str) -> str:
    """Return SQL that prepends a ``rank`` column to a ranking query."""
    return f"SELECT (row_number() OVER ({RANKING_ORDER}))::INTEGER AS rank, * FROM ({ranking_sql})"
