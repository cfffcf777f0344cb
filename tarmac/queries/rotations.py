"""Queries for delay propagation across the legs of an aircraft's rotation."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import rotations
from tarmac.queries import sql_fragments as sql
from tarmac.schema import CARRIER, CAUSES
from tarmac.sources.tables import read_flights

_LEGS = f"""(
    SELECT tail_num, fl_date, crs_dep_time, max(crs_elapsed_time) AS duration,
           crs_dep_time // 100 * 60 + crs_dep_time % 100 AS minute,
           row_number() OVER (PARTITION BY tail_num, fl_date ORDER BY crs_dep_time) AS leg_no,
           {sql.expand_template("max({c}) AS {c}", [CARRIER, "origin", "dest", "dep_delay", "arr_delay"])},
           {sql.expand_template("greatest(coalesce(max({c}), 0), 0) AS {c}", CAUSES)}
    FROM flights WHERE tail_num IS NOT NULL AND crs_dep_time IS NOT NULL AND {sql.COMPLETED}
    GROUP BY tail_num, fl_date, crs_dep_time
)"""
_FOLLOWS = """
    leg.tail_num = before.tail_num AND leg.fl_date = before.fl_date
    AND leg.leg_no = before.leg_no + 1
"""

INBOUND_DELAY_EFFECT_SQL = f"""
WITH legs AS {_LEGS}
SELECT leg.op_unique_carrier,
       least(greatest(floor(before.arr_delay / 15) * 15, 0), 180)::INTEGER AS inbound_band,
       count(*) AS n_legs, avg(before.arr_delay) AS inbound_delay_mean,
       avg(leg.dep_delay) AS dep_delay_mean,
       100 * count(*) FILTER (leg.dep_delay >= 15) / count(*) AS late_pct
FROM legs leg JOIN legs before ON {_FOLLOWS}
WHERE leg.dep_delay IS NOT NULL AND before.arr_delay IS NOT NULL GROUP BY ALL
"""


def inbound_delay_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how an aircraft's arrival delay propagates to its next departure, per carrier."""
    return rotations.inbound_delay_effect(read_flights(spark, data_dir))


TURNAROUND_SLACK_SQL = f"""
WITH legs AS {_LEGS}
SELECT leg.op_unique_carrier,
       least(greatest(floor((leg.minute - before.minute - before.duration) / 15) * 15, 0), 180)
           ::INTEGER AS ground_band,
       count(*) AS n_turns, avg(leg.dep_delay) AS dep_delay_mean,
       count(*) FILTER (before.arr_delay >= 15) AS n_inbound_late,
       avg(if(leg.dep_delay < 15, 100, 0)) FILTER (before.arr_delay >= 15) AS absorbed_pct
FROM legs leg JOIN legs before ON {_FOLLOWS}
WHERE before.dest = leg.origin AND before.duration IS NOT NULL AND leg.dep_delay IS NOT NULL
GROUP BY ALL
"""


def turnaround_slack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often turnarounds absorb inbound delay, by carrier and scheduled ground time."""
    return rotations.turnaround_slack(read_flights(spark, data_dir))


DELAY_CHAINS_SQL = f"""
WITH legs AS (SELECT *, leg_no > 1 AND late_aircraft_delay > 0 AS inherits FROM {_LEGS})
SELECT root.tail_num, root.fl_date, root.crs_dep_time, root.origin, root.arr_delay,
       count(*)::INTEGER AS n_followers, sum(leg.late_aircraft_delay) AS inherited_minutes,
       arg_max(leg.dest, leg.leg_no) AS last_dest
FROM (SELECT * FROM legs WHERE inherits) leg
ASOF JOIN (SELECT * FROM legs WHERE NOT inherits) root
    ON leg.tail_num = root.tail_num AND leg.fl_date = root.fl_date AND leg.leg_no > root.leg_no
GROUP BY ALL
"""


def delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace late-aircraft delay back to its root flight within each aircraft's daily rotation."""
    return rotations.delay_chains(read_flights(spark, data_dir))


_OWN = ["carrier", "weather", "nas", "security"]
_TAKEN_ON = (
    "coalesce(leg.late_aircraft_delay * before.{c} / nullif(before.total, 0), 0)"
)
ROOT_CAUSE_MINUTES_SQL = f"""
WITH RECURSIVE legs AS (SELECT *, {" + ".join(CAUSES)} AS total FROM {_LEGS}),
traced AS (
    SELECT tail_num, fl_date, leg_no, op_unique_carrier, total,
           {sql.expand_template("{c}_delay AS {c}", _OWN)}, late_aircraft_delay AS untraced
    FROM legs WHERE leg_no = 1
    UNION ALL
    SELECT leg.tail_num, leg.fl_date, leg.leg_no, leg.op_unique_carrier, leg.total,
           {sql.expand_template("leg.{c}_delay + " + _TAKEN_ON, _OWN)},
           leg.late_aircraft_delay * if(before.total = 0, 1, before.untraced / before.total)
    FROM legs leg JOIN traced before ON {_FOLLOWS}
)
SELECT op_unique_carrier, {sql.expand_template("sum({c}) AS {c}_minutes", [*_OWN, "untraced"])}
FROM traced GROUP BY ALL
"""


def root_cause_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum delay minutes per carrier, reattributing late-aircraft delay to its root causes."""
    return rotations.root_cause_minutes(read_flights(spark, data_dir))
