"""Write web pages to WARC archives and read them back, recovering records from corrupt archives.

Reads and writes use Spark's built-in file sources, so they work on any Hadoop-compatible file
system, and a partial archive from a lost executor is never committed.
"""

from __future__ import annotations

import datetime
import logging
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rimelake.llm.batches import MAX_BATCH_BYTES, make_arrow_udf, limit_arrow_batch_size
from rimelake.llm.columns import text_digest, text_or_empty
from rimelake.llm.warc_records import (
    compress_record,
    build_page_record,
    recover_records,
)
from rimelake.operators.joins import lookup_join
from rimelake.shipping import pickle_module_by_value
from rimelake.sources import storage
from rimelake.sources.scratch import materialize, release

pickle_module_by_value(__name__)
log = logging.getLogger(__name__)

ENTRY_SCHEMA = (
    "archive string, offset bigint, length bigint, problem string, record_type string,"
    " record_id string, page_id bigint, url string, refers_to bigint, payload_digest string,"
    " payload_bytes bigint, payload binary"
)
MAX_MEMBER_BYTES = 1 << 30
ENTRY_OVERHEAD_BYTES = 512


class WarcReadResult(NamedTuple):
    """The valid ``records`` and the skipped byte ranges (``gaps``) from a WARC read."""

    records: DataFrame
    gaps: DataFrame

    def pages(self) -> DataFrame:
        """Return ``page_id``, ``url`` and ``html`` (null if a revisit's response is missing)."""
        responses = self.records.where("record_type = 'response'")
        revisits = self.records.where("record_type = 'revisit'").drop("payload")
        payloads = responses.select("payload_digest", "payload").dropDuplicates(
            ["payload_digest"]
        )
        resolved = lookup_join(
            revisits, payloads, ["payload_digest"], may_broadcast=False
        )
        html = col("payload").cast("string").alias("html")
        return responses.unionByName(resolved).select("page_id", "url", html)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime.datetime | None = None,
) -> str:
    """Write one record per page to ``.warc.gz`` files in a new subdirectory and return its path.

    Each record is a separate gzip member, and each task writes one archive. The payload is the
    UTF-8 encoded HTML, of any length; null is written as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` becomes a response
    record, and the rest become revisit records with no payload. Rows tied on that ID are all
    responses, and null IDs rank lowest. Null URLs are written as ``about:blank``, and spaces and
    control characters in URLs are percent-encoded. Other columns are ignored, and empty input
    produces an empty archive.
    """
    spark = pages.sparkSession
    captured_at = (captured_at or datetime.datetime.now()).astimezone(
        datetime.timezone.utc
    )
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string").cast("binary"),
        text_or_empty("html").cast("binary").alias("payload"),
        text_digest(text_or_empty("html")).alias("digest"),
    )
    digest_groups = (
        pages.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"), count("*").alias("pages")
        )
    )
    originals = materialize(digest_groups.where("pages > 1").drop("pages"), "originals")
    refers_to = when(
        ~col("original.page_id").eqNullSafe(col("page_id")), col("original")
    )

    def build_gzip_members(*columns: pa.Array) -> list[bytes]:
        rows = zip(*(column.to_pylist() for column in columns))
        # Strip each member's trailing zero byte; the text writer restores it as the line separator.
        return [
            compress_record(build_page_record(*row, warc_date))[:-1] for row in rows
        ]

    member_udf = make_arrow_udf(spark, lambda: build_gzip_members, "binary")
    record_cols = [col("page_id"), col("url"), col("payload"), refers_to]
    members = lookup_join(pages, originals, ["digest"]).select(
        member_udf(*record_cols).cast("string")
    )
    location = storage.reserve_location(output_dir, "crawl")
    members.toDF("member").write.text(location, lineSep="\0")
    release(originals)
    for name in storage.list_names(spark, location):
        if name.endswith(".txt"):
            part_path = storage.join(location, name)
            storage.move_owned(
                spark, part_path, f"{part_path.removesuffix('.txt')}.warc.gz"
            )
    return location


def read_warc(
    spark: SparkSession,
    location: str,
    keep_payloads: bool = True,
    max_member_bytes: int = MAX_MEMBER_BYTES,
) -> WarcReadResult:
    """Read the uncompressed or gzipped WARC archives at ``location``, skipping corrupt data.

    A valid record passes the gzip checksum, has well-formed headers, and matches its declared
    length and digest. After a failure, the reader scans for the next gzip member or version line
    that starts a valid record. Each skipped byte range becomes a row in ``gaps`` (``archive``,
    ``offset``, ``length``, ``problem``), and the total is logged. Members that decompress to more
    than ``max_member_bytes`` are also reported as gaps. Empty archives produce no rows.

    ``records`` has each record's position, ``record_type``, ``record_id``, ``page_id``, ``url``,
    ``payload_digest`` (Base32 SHA-1), ``payload_bytes`` and, if ``keep_payloads``, ``payload``.
    Revisits report the original payload's digest and size, and its page ID in ``refers_to``.

    Each task loads one archive at a time in its stored form; Spark limits such files to 2 GB.
    """
    limit_arrow_batch_size(spark)
    schema = to_arrow_schema(StructType.fromDDL(ENTRY_SCHEMA))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for path, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            overrides = {"archive": path.as_py()} | (
                {} if keep_payloads else {"payload": None}
            )
            for entry in recover_records(
                memoryview(content.as_buffer()).cast("B"), max_member_bytes
            ):
                buffer.append(entry | overrides)
                buffered_bytes += (
                    len(buffer[-1].get("payload") or b"") + ENTRY_OVERHEAD_BYTES
                )
                if buffered_bytes >= MAX_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    files = spark.read.format("binaryFile").load(location).select("path", "content")
    entries = materialize(files.mapInArrow(parse_archives, ENTRY_SCHEMA), "records")
    gaps = entries.where("problem IS NOT NULL").select(
        "archive", "offset", "length", "problem"
    )
    n_gaps, skipped_bytes = gaps.agg(count("*"), F.sum("length")).first()
    if n_gaps:
        log.warning(
            "set aside %d bytes in %d gaps of %s", skipped_bytes, n_gaps, location
        )
    return WarcReadResult(entries.where("problem IS NULL").drop("problem"), gaps)
