"""WARC archives: a deterministic, sharded writer and the matching reader.

Pages are dealt to shards by ranges of their id, sorted inside each shard and
written one gzip member a record; a file is closed once its compressed size
reaches the limit. Headers and digests are made anew from the payload. A
payload that occurs more than once is stored with its largest page id, and the
other records revisit it. Every file is written under a temporary name and
renamed when complete, and the manifest lists the files that count, so a task
that is repeated replaces equal files and a broken run leaves no partial one.

Defined results for unusual rows: a null payload is empty, a null URL is left
out, rows without a page id form records without one; rows that repeat both
page id and payload are all responses when they hold the largest id; extra
columns are ignored; an empty table gives an empty manifest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph import session
from thermograph.llm.text import saved, table

BINS = 4096
MANIFEST = "shard int, path string, records long, bytes long"
RECORDS = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
           "refers_to long, payload_ok boolean")
WARC_DATE = "1970-01-01T00:00:00Z"  # fixed, so equal input gives equal files


def digest(payload: bytes) -> str:
    """Bare base32 SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(page_id) -> str:
    return f"<urn:page:{page_id}>"


def record(page_id, url, payload: bytes, size: int, sha: str, refers_to) -> bytes:
    """One WARC record; a revisit (``refers_to`` set) keeps only the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {WARC_DATE}"]
    if page_id is not None:
        head.append(f"WARC-Record-ID: {_urn(page_id)}")
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=~.-_')}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {_urn(refers_to)}"]
    head += [f"WARC-Payload-Digest: sha1:{sha}", f"WARC-Block-Digest: sha1:{digest(block)}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def pack(data: bytes) -> bytes:
    """One gzip member without a time stamp."""
    return gzip.compress(data, 6, mtime=0)


def plan_records(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Rows (page_id, url, size, sha, response, refers_to): which page each revisit refers to.

    ``response`` is the page's packed response record; packing comes first, so
    that joining and sorting move compressed payloads.

    The largest page id of every payload is found on (digest, id) pairs reduced
    before the shuffle, so a payload shared by most pages is one small row a task.
    """
    @F.pandas_udf("string")
    def sha_of(html: pd.Series) -> pd.Series:
        return html.map(lambda x: digest((x or "").encode("utf-8", "surrogatepass")))

    @F.pandas_udf("binary")
    def packed(page_id: pd.Series, url: pd.Series, html: pd.Series, size: pd.Series, sha: pd.Series) -> pd.Series:
        return pd.Series([pack(record(p, u, h.encode("utf-8", "surrogatepass"), n, s, None))
                          for p, u, h, n, s in zip(page_id, url, html, size, sha)], dtype=object)

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")) \
        .withColumn("size", F.octet_length("html").cast("long")).withColumn("sha", sha_of("html"))
    responses = rows.select("page_id", "url", "size", "sha", packed(
        F.col("page_id").cast("string"), "url", "html", "size", "sha").alias("response"))
    first = rows.where(F.col("size") >= min_bytes).groupBy("sha").agg(F.max("page_id").alias("owner"),
                                                                     F.count("*").alias("copies")) \
        .where("copies > 1").select("sha", "owner")
    revisit = F.col("owner").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("owner"))
    return responses.join(first, "sha", "left").withColumn("refers_to", F.when(revisit, F.col("owner"))).drop("owner")


def _shards(rows: DataFrame, shard_bytes: int | None) -> tuple[DataFrame, int]:
    """Add the shard of each row: consecutive page-id ranges of about equal payload.

    At most ``BINS`` range totals reach the driver and return as a broadcast, whatever the input's size.
    """
    low, high = rows.agg(F.coalesce(F.min("page_id"), F.lit(0)), F.coalesce(F.max("page_id"), F.lit(0))).first()
    width = (high - low) // BINS + 1
    binned = rows.withColumn("bin", F.coalesce(F.floor((F.col("page_id") - low) / width), F.lit(0)).cast("long"))
    totals = sorted(binned.groupBy("bin").agg(F.sum(F.col("size") + 500)).collect())
    limit = shard_bytes or max(8 << 20, sum(t[1] for t in totals) // BINS)
    shards, shard, held = [], 0, 0
    for k, size in totals:
        if held and held + size > limit:
            shard, held = shard + 1, 0
        held += size
        shards.append((k, shard))
    placed = rows.sparkSession.createDataFrame(shards, "bin long, shard int")
    return binned.join(F.broadcast(placed), "bin").drop("bin"), shard + 1


def write_archives(records: DataFrame, folder: str, file_bytes: int = 1 << 30,
                   shard_bytes: int | None = None) -> DataFrame:
    """Write planned records below ``folder``; returns the manifest (shard, path, records, bytes).

    ``folder`` is a URI that every executor can write to. Without ``shard_bytes``
    a shard holds 8 MB of payload, or more once there are ``BINS`` shards.
    """
    dealt, n = _shards(records, shard_bytes)

    def write(batches):
        store, root = arrow_fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, shard, part, count, size = None, None, 0, 0, 0

        def finish():
            out.close()
            name = f"part-{shard:06d}-{part:05d}.warc.gz"
            store.move(temporary, f"{root}/{name}")
            return pd.DataFrame([(shard, name, count, size)], columns=["shard", "path", "records", "bytes"])

        for batch in batches:
            for r in batch.itertuples(index=False):
                if out is not None and (r.shard != shard or size >= file_bytes):
                    yield finish()
                    out, part = None, part + 1 if r.shard == shard else 0
                if out is None:
                    shard, count, size = r.shard, 0, 0
                    temporary = f"{root}/.{uuid.uuid4().hex}.tmp"
                    out = store.open_output_stream(temporary, compression=None)
                data = r.response if r.refers_to is None else \
                    pack(record(r.page_id, r.url, b"", r.size, r.sha, r.refers_to))
                out.write(data)
                count, size = count + 1, size + len(data)
        if out is not None:
            yield finish()

    # nullable ids travel as text: a float column would round large ones
    dealt = dealt.select("shard", F.col("page_id").cast("string").alias("page_id"), "url", "size", "sha", "response",
                         F.col("refers_to").cast("string").alias("refers_to"), F.col("page_id").alias("place"))
    ordered = dealt.repartitionById(n, F.col("shard")).sortWithinPartitions("shard", "place", "sha", "url").drop("place")
    return saved(ordered.mapInPandas(write, MANIFEST), "manifest")


def _parse(stream) -> tuple | None:
    """The next record of an open archive as a row of ``RECORDS``, or None at the end."""
    head = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        key, _, value = line.decode().rstrip("\r\n").partition(": ")
        head[key] = value
    if not head:
        return None
    block = stream.read(int(head["Content-Length"]))
    stream.read(4)
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    number = lambda name: int(head[name].removeprefix("<urn:page:").removesuffix(">")) if name in head else None
    sha, url = head["WARC-Payload-Digest"].removeprefix("sha1:"), head.get("WARC-Target-URI")
    kind = head["WARC-Type"]
    whole = kind == "revisit" or (len(payload) == size and digest(payload) == sha)
    return (number("WARC-Record-ID"), url if url is None else unquote(url), kind, size, sha,
            number("WARC-Refers-To"), whole)


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Every record of the listed files; ``payload_ok`` tells whether payload and digest agree."""
    columns = [c.split()[0] for c in RECORDS.split(", ")]

    def parse(batches):
        store, root = arrow_fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch["path"]:
                with store.open_input_stream(f"{root}/{path}", compression=None) as raw, \
                        gzip.GzipFile(fileobj=raw) as packed:
                    rows, stream = [], io.BufferedReader(packed, 1 << 20)
                    while (row := _parse(stream)) is not None:
                        rows.append(row)
                        if len(rows) == 5000:
                            yield pd.DataFrame(rows, columns=columns, dtype=object)
                            rows = []
                    yield pd.DataFrame(rows, columns=columns, dtype=object)

    return manifest.select("path").repartition(max(1, manifest.count())).mapInPandas(parse, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page below the shared folder and report what the archives hold."""
    folder = session.scratch_path(spark, "archives")
    folder = folder if "://" in folder else f"file://{folder}"
    manifest = write_archives(plan_records(table(spark, data_dir, "pages")), folder)
    return read_archives(manifest, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload_ok")
