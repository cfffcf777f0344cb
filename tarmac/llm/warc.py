"""Reading and writing indexed WARC archives.

Readers filter the index instead of scanning the archives. The selected records are sorted by offset,
and nearby byte ranges are coalesced into one read. Tasks access the archives through ``pyarrow.fs``,
so the folder may be on any Arrow-supported file system shared by all executors.
"""

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import tasks
from tarmac.llm.warc_records import decode_record, encode_record
from tarmac.llm.workspace import Workspace, persistent_lookup
from tarmac.sources.filesystem import Location, require_absent
from tarmac.sources.scratch import materialize

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)
# Characters that do not need percent-encoding in a URI.
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


@dataclass(frozen=True)
class Settings:
    """Archive I/O settings, with sizes in bytes.

    Reads are coalesced across gaps of up to ``max_gap``, within chunks of ``read_bytes``.
    """

    min_revisit_bytes: int = 100
    archive_bytes: int = 1 << 30
    compression_level: int = 3
    max_gap: int = 64 << 10
    read_bytes: int = 2 << 20


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path, escaping it and mapping s3a to s3."""
    return fs.FileSystem.from_uri(quote(folder, "/:@").replace("s3a://", "s3://", 1))


def _record_id() -> Column:
    """Build a deterministic UUID so a revisit can reference a response written by another task."""
    digest = F.md5(F.to_json(F.struct("page_id", "url", "payload_digest")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _write_partition(
    folder: str, date: str, settings: Settings, batches: tasks.Batches
) -> Iterator[tuple]:
    """Write a partition to archive files and yield one index row per record.

    Each task attempt uses new file names. Only rows from successful attempts are indexed, so
    files orphaned by a lost executor are never read.
    """
    filesystem, path = _resolve_filesystem(folder)
    pages = (
        page
        for batch in tasks.slice_batches(batches, "html")
        for page in batch.to_pylist()
    )
    for first_page in pages:
        archive, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with filesystem.open_output_stream(
            f"{path}/{archive}", None, 1 << 20
        ) as stream:
            for page in chain([first_page], pages):
                headers = {
                    "WARC-Record-ID": page["record_id"],
                    "WARC-Date": date,
                    "WARC-Target-URI": quote(
                        page["url"] or "about:blank", _URI_SAFE_CHARS
                    ),
                    "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
                }
                refers_to = page["refers_to"]
                record = encode_record(
                    headers, page["html"], refers_to, settings.compression_level
                )
                stream.write(record)
                record_type = "revisit" if refers_to else "response"
                position = archive, offset, len(record)
                yield page["page_id"], page["url"], record_type, page[
                    "payload_digest"
                ], *position
                offset += len(record)
                if offset >= settings.archive_bytes:
                    break


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write one record per ``page_id``, ``url``, ``html`` row to a new folder and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id (nulls
    last) becomes a response and the others become revisits of it. Rows tied on that id are all
    responses. A null ``html`` is written as an empty payload and a null ``url`` as about:blank.
    Other columns are ignored, and empty input produces an empty index. Records are timestamped
    with ``captured_at``, which defaults to the current time.
    """
    spark = pages.sparkSession
    require_absent(spark, folder)
    archive_dir = Location(spark, folder) / "archives"
    archive_dir.make_folder()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(_write_partition, archive_dir.uri, date, settings)

    def write_and_index(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        entries = write(batches)
        while entry_batch := list(islice(entries, 10_000)):
            yield list(zip(*entry_batch))

    hashed_pages = (
        pages.select(F.col("page_id").cast("long"), "url", tasks.utf8("html"))
        .withColumn("payload_digest", F.sha2("html", 256))
        .withColumn("record_id", _record_id())
    )
    first_record = F.min(
        F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "record_id")
    )
    by_digest = hashed_pages.filter(
        F.length("html") >= settings.min_revisit_bytes
    ).groupBy("payload_digest")
    duplicates = by_digest.agg(
        first_record.alias("first"), F.count("*").alias("n")
    ).filter(F.col("n") > 1)
    with Workspace() as workspace:
        records = hashed_pages.join(
            workspace.lookup(duplicates), "payload_digest", "left"
        )
        is_not_first = ~F.col("page_id").eqNullSafe(F.col("first.page_id"))
        records = records.withColumn(
            "refers_to", F.when(is_not_first, F.col("first.record_id"))
        )
        index = tasks.map_partitions(
            records.drop("first", "n"), write_and_index, _INDEX_SCHEMA
        )
        index.write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each record's page id, URL, type, payload digest, archive and byte range."""
    return spark.read.parquet(f"{folder}/index")


def coalesce_ranges(
    starts: Sequence[int], ends: Sequence[int], max_gap: int
) -> Iterator[range]:
    """Yield index ranges of sorted records at most ``max_gap`` bytes apart, one range per read."""
    group_start = 0
    for i in range(1, len(starts) + 1):
        if i == len(starts) or starts[i] - ends[i - 1] > max_gap:
            yield range(group_start, i)
            group_start = i


def _read_archive_chunk(
    folder: str, max_gap: int, entries: pa.RecordBatch
) -> Iterator[tasks.Columns]:
    entries = entries.sort_by("offset")
    filesystem, path = _resolve_filesystem(folder)
    starts = entries["offset"].to_pylist()
    digests = entries["payload_digest"].to_pylist()
    ends = [
        start + length for start, length in zip(starts, entries["length"].to_pylist())
    ]
    with filesystem.open_input_file(f"{path}/{entries['archive'][0]}") as archive:
        for group in coalesce_ranges(starts, ends, max_gap):
            base = starts[group[0]]
            data = memoryview(archive.read_at(ends[group[-1]] - base, base))
            records = []
            for i in group:
                headers, payload = decode_record(
                    data[starts[i] - base : ends[i] - base]
                )
                record_type, refers_to = headers["WARC-Type"], headers.get(
                    "WARC-Refers-To"
                )
                header_digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                if digests[i] != (
                    header_digest if refers_to else hashlib.sha256(payload).hexdigest()
                ):
                    raise ValueError(
                        f"{headers['WARC-Record-ID']} does not match its index entry"
                    )
                payload = None if refers_to else payload
                records.append(
                    (record_type, headers["WARC-Record-ID"], refers_to, payload)
                )
            group_entries = entries.slice(group[0], len(group))
            yield group_entries["page_id"], group_entries["url"], *zip(*records)


def read_records(
    index_rows: DataFrame, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Read the records for the given index rows, validating each against its digest.

    Returns ``page_id``, ``url``, ``record_type``, ``record_id``, and either ``payload`` or, for a
    revisit, ``refers_to_record``. Only index rows are shuffled, never the records.
    """
    chunk_key = F.xxhash64("archive", F.floor(F.col("offset") / settings.read_bytes))
    entries = index_rows.select(*_INDEX_SCHEMA.names, chunk_key.alias("stretch"))
    archive_dir = Location(index_rows.sparkSession, folder) / "archives"
    read = partial(_read_archive_chunk, archive_dir.uri, settings.max_gap)
    return tasks.map_groups(entries, ["stretch"], read, _RECORDS_SCHEMA)


def read_pages(
    index_rows: DataFrame, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for the index rows, fetching each payload once."""
    response_index = read_index(index_rows.sparkSession, folder).filter(
        F.col("record_type") == "response"
    )
    entries = response_index.join(
        index_rows.select("payload_digest").distinct(), "payload_digest", "semi"
    )
    records = read_records(entries.dropDuplicates(["payload_digest"]), folder, settings)
    html = F.col("payload").cast("string").alias("html")
    payloads = persistent_lookup(
        records.select(F.sha2("payload", 256).alias("payload_digest"), html)
    )
    pages = index_rows.select("page_id", "url", "payload_digest")
    return pages.join(payloads, "payload_digest").drop("payload_digest")


def payload_manifest(records: DataFrame) -> DataFrame:
    """Return each record's payload size and SHA-256, computed from the archived bytes.

    A revisit inherits both from its response, and ``refers_to`` holds that response's ``page_id``.
    These columns are null if the response is not in ``records``.
    """
    size = F.length("payload").cast("long")
    digest = F.sha2("payload", 256)
    payload_stats = F.struct(
        size.alias("payload_bytes"), digest.alias("payload_digest")
    )
    stats_df = materialize(records.drop("url").withColumn("payload", payload_stats))
    is_revisit = F.col("record_type") == "revisit"
    responses = stats_df.filter(~is_revisit)
    revisits = stats_df.filter(is_revisit).drop("payload")
    targets = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        "payload",
    )
    referenced = targets.join(
        revisits.select("refers_to_record").distinct(), "refers_to_record", "semi"
    )
    resolved = revisits.join(
        persistent_lookup(referenced.distinct()), "refers_to_record", "left"
    )
    manifest = responses.unionByName(resolved, allowMissingColumns=True)
    return manifest.select("page_id", "payload.*", "record_type", "refers_to")
