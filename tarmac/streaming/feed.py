"""Streaming jobs for the live status feed: archive, flight records, windows and sessions."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.clock import utc_date
from tarmac.operators import messages as feed
from tarmac.sources.scratch import materialized
from tarmac.sources.versioned import VersionedTable, collect_distinct_dates
from tarmac.streaming.running import open_table, start_foreach_batch

_SEEN_FOLDER = "seen_messages"
# Broadcast a batch's IDs when joining to the stored IDs, up to this size (about 8 million IDs).
_BATCH_IDS_BROADCAST_BYTES = 64 * 2**20


def start_archive(
    messages: DataFrame,
    archive_dir: str,
    trigger_interval: str | None = None,
    late_after: timedelta = feed.LATENESS_THRESHOLD,
) -> StreamingQuery:
    """Archive deduplicated messages in full, partitioned by ``event_date``, flagging late ones."""
    enriched = _with_event_date(feed.with_lag_columns(messages, late_after))
    archive = open_table(
        messages.sparkSession, archive_dir, enriched.schema, "event_date"
    )

    def archive_batch(batch: DataFrame, batch_id: int) -> None:
        if not archive.has_batch(batch_id):
            with _deduplicate_batch(batch, archive) as new_messages:
                archive.append(new_messages, batch_id)

    return start_foreach_batch(enriched, archive_batch, archive_dir, trigger_interval)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archived messages, including ``lag_seconds``, ``is_late`` and ``event_date``."""
    return VersionedTable(spark, archive_dir).read()


def start_flight_records(
    messages: DataFrame, table_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each flight's provisional record as its messages arrive.

    Merging takes the maximum report, so no deduplication is needed. A batch appends one row per
    affected flight without reading the existing partition, however large it is. A flight's rows are
    merged during compaction, and on read by ``read_flight_records``.
    """
    events = feed.pivot_flight_events(messages)
    table = open_table(messages.sparkSession, table_dir, events.schema, "fl_date")

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.has_batch(batch_id):
            table.append(
                feed.merge_flight_events(batch), batch_id, feed.merge_flight_events
            )

    return start_foreach_batch(events, upsert_batch, table_dir, trigger_interval)


def read_flight_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read each flight's status, times and delays as of the last committed batch."""
    states = VersionedTable(spark, table_dir).read()
    return feed.build_provisional_flights(feed.merge_flight_events(states))


def start_delay_windows(
    messages: DataFrame,
    table_dir: str,
    trigger_interval: str | None = None,
    late_after: timedelta = feed.LATENESS_THRESHOLD,
) -> StreamingQuery:
    """Aggregate departure delay per airport over one-hour windows sliding every 15 minutes."""
    departures = feed.filter_live_departures(messages, late_after)
    schema = feed.aggregate_window_totals(departures).schema
    table = open_table(messages.sparkSession, table_dir, schema, "window_date")

    def update_windows(new_messages: DataFrame) -> tuple[DataFrame, list[date]]:
        totals = feed.aggregate_window_totals(new_messages)
        days = collect_distinct_dates(totals, "window_date")
        return feed.merge_window_totals(table.read(days).unionByName(totals)), days

    return _start_exactly_once_aggregation(
        departures, table, update_windows, table_dir, trigger_interval
    )


def read_delay_windows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the metrics for all windows, including those still open."""
    return feed.compute_window_metrics(VersionedTable(spark, table_dir).read())


def start_disruption_sessions(
    messages: DataFrame,
    table_dir: str,
    trigger_interval: str | None = None,
    gap: timedelta = feed.SESSION_GAP,
) -> StreamingQuery:
    """Incrementally sessionize cancellations and delayed departures per airport.

    A late-arriving incident can extend a session or merge two into one that replaces both.
    Sessions are partitioned by end date, and those that ended more than ``gap`` before a batch's
    earliest date are left unchanged.
    """
    incidents = feed.filter_incidents(messages)
    schema = _with_end_date(feed.build_partial_sessions(incidents, gap)).schema
    table = open_table(messages.sparkSession, table_dir, schema, "end_date")

    def update_sessions(new_messages: DataFrame) -> tuple[DataFrame, list[date]]:
        lookback = timedelta(days=gap.days + 1)
        min_date = min(
            collect_distinct_dates(new_messages, "event_date"), default=date.max
        )
        days = [day for day in table.days() if min_date - day <= lookback]
        partial_sessions = (
            table.read(days)
            .drop("end_date")
            .unionByName(feed.build_partial_sessions(new_messages, gap))
        )
        return _with_end_date(feed.merge_sessions(partial_sessions, gap)), days

    return _start_exactly_once_aggregation(
        incidents, table, update_sessions, table_dir, trigger_interval
    )


def read_disruption_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read all sessions, including those still open."""
    return VersionedTable(spark, table_dir).read().drop("end_date")


def _with_event_date(messages: DataFrame) -> DataFrame:
    return messages.withColumn("event_date", utc_date("event_time"))


def _with_end_date(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("end_date", utc_date("last_event"))


@contextmanager
def _deduplicate_batch(batch: DataFrame, seen: VersionedTable) -> Iterator[DataFrame]:
    """Yield the deduplicated messages not in ``seen``, valid only inside the ``with`` block.

    Duplicates are identical and share an event date, so however far apart they arrive, only the IDs
    in the batch's date partitions need to be read. A semi join filters those to the batch's IDs
    during the scan, so the shuffle scales with the batch size rather than the partition size.
    """
    messages = batch.dropDuplicates(["message_id"])
    days = seen.days().intersection(collect_distinct_dates(batch, "event_date"))
    if not days:
        yield messages
        return
    with materialized(batch.select("message_id"), _BATCH_IDS_BROADCAST_BYTES) as ids:
        duplicate_ids = (
            seen.read(days).select("message_id").join(ids, "message_id", "left_semi")
        )
        yield messages.join(duplicate_ids, "message_id", "left_anti")


def _start_exactly_once_aggregation(
    messages: DataFrame,
    table: VersionedTable,
    update_fn: Callable[[DataFrame], tuple[DataFrame, list[date]]],
    table_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that applies each message to an aggregate table exactly once.

    ``update_fn`` takes new messages and returns the updated rows and the date partitions that they
    replace. The table is committed before the message IDs are recorded as seen. If the job fails
    between the two, the replayed batch finds the same new messages, skips the table update because
    its batch ID is already committed, and records the message IDs.
    """
    required_cols = [
        "message_id",
        "event_time",
        "event_type",
        "origin",
        "delay_minutes",
    ]
    events = _with_event_date(messages.select(*required_cols))
    seen = VersionedTable(
        messages.sparkSession, f"{table_dir}/{_SEEN_FOLDER}", "event_date"
    )
    seen.create_if_missing(events.select("message_id", "event_date").schema)

    def aggregate_batch(batch: DataFrame, batch_id: int) -> None:
        if seen.has_batch(batch_id):
            return
        with _deduplicate_batch(batch, seen) as deduped, materialized(
            deduped
        ) as new_messages:
            if not table.has_batch(batch_id):
                aggregates, days = update_fn(new_messages)
                table.replace_days(aggregates, days, batch_id)
            seen.append(new_messages.select("message_id", "event_date"), batch_id)

    return start_foreach_batch(events, aggregate_batch, table_dir, trigger_interval)
