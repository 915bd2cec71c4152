"""Write web pages to WARC archives and assemble captures from archives.

A page becomes a request, a response (or, for a payload that another page has
too, a revisit) and a metadata record that name each other through
WARC-Concurrent-To. Archives are written and read by Spark's text source with
the record boundary as line separator, so they can lie wherever Spark reads
and writes, and no archive is held in memory whole.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.operators.graph import connected_components

END = "\r\n"
NEXT = "\r\n\r\nWARC/1."
RECORDS = (
    "record_id string, record_type string, concurrent_to array<string>, refers_to string, target_uri string, "
    "header_digest string, http_bytes long, block binary, payload binary"
)
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32: five hexadecimal digits are four base32 ones."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _record(headers: list[Column | str], block: Column) -> Column:
    lines = [h if isinstance(h, Column) else F.lit(h) for h in headers]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws(END, F.lit("WARC/1.1"), *lines, length), F.lit(END * 2), block)


def _header(name: str, value: Column) -> Column:
    """Null, and so left out, where the value is null."""
    return F.concat(F.lit(f"{name}: "), value)


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    least_revisit_bytes: int = 0, captured: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write gzipped archives to ``path``, one or more for each task.

    A null page is an empty payload. Among equal payloads of at least
    ``least_revisit_bytes`` bytes the one of the greatest id is stored, and
    the others refer to it. White space and control characters are dropped
    from URLs, and a null URL has no target header. A page without an id is a
    capture of its own with an empty ``capture-id``.
    """
    rows = pages.select(
        F.coalesce(F.col(id_col).cast("string"), F.concat(F.lit("unnamed-"), F.uuid())).alias("_key"), F.col(id_col).alias("_id"),
        F.regexp_replace(F.col(url_col).cast("string"), r"[\x00-\x20\x7f]", "").alias("_url"),
        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("_html"),
    ).withColumn("_digest", base32_sha1(F.col("_html").cast("binary")))
    large = F.octet_length("_html") >= least_revisit_bytes
    stored = rows.where(large).groupBy("_digest").agg(F.max("_id").cast("string").alias("_stored"))
    name = lambda kind, key: F.concat(F.lit(f"<urn:capture:{kind}:"), key, F.lit(">"))
    revisit = F.coalesce(large & (F.col("_stored") != F.col("_key")), F.lit(False))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
        F.octet_length("_html").cast("string"), F.lit(END * 2),
    )
    own = F.when(revisit, name("revisit", F.col("_key"))).otherwise(name("response", F.col("_key")))
    about = [_header("WARC-Target-URI", F.col("_url")), f"WARC-Date: {captured}"]
    request = _record(
        ["WARC-Type: request", _header("WARC-Record-ID", name("request", F.col("_key"))), _header("WARC-Concurrent-To", own),
         *about, "Content-Type: application/http;msgtype=request"],
        F.concat(F.lit("GET "), F.coalesce("_url", F.lit("/")), F.lit(f" HTTP/1.1{END * 2}")),
    )
    answer = _record(
        [F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"), _header("WARC-Record-ID", own), *about,
         F.when(revisit, _header("WARC-Refers-To", name("response", F.col("_stored")))),
         F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
         _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("_digest"))),
         "Content-Type: application/http;msgtype=response"],
        F.when(revisit, http).otherwise(F.concat(http, F.col("_html"))),
    )
    metadata = _record(
        ["WARC-Type: metadata", _header("WARC-Record-ID", name("metadata", F.col("_key"))), _header("WARC-Concurrent-To", own),
         *about, "Content-Type: application/warc-fields"],
        F.concat(F.lit("capture-id: "), F.coalesce(F.col("_id").cast("string"), F.lit("")), F.lit(END)),
    )
    (
        rows.join(stored, "_digest", "left")
        .select(F.concat_ws(END * 2, request, answer, metadata).alias("value"))
        .write.option("lineSep", END * 2).option("compression", "gzip").text(path)
    )


def _parse(head: bytes, block: bytes) -> tuple:
    """One row of RECORDS from a record's header lines and its block."""
    fields, others = {}, []
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        name, value = name.strip().lower(), value.strip().decode("utf-8", "replace")
        fields.setdefault(name, value)
        if name == b"warc-concurrent-to":
            others.append(value)
    kind, payload, http_bytes = fields.get(b"warc-type"), None, None
    if fields.get(b"content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        sizes = [x.partition(b":")[2].strip() for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
        http_bytes = int(sizes[0]) if sizes and sizes[0].isdigit() else None
    keep = block if kind == "metadata" else None
    digest = fields.get(b"warc-payload-digest")
    return (
        fields.get(b"warc-record-id"), kind, others, fields.get(b"warc-refers-to"),
        fields.get(b"warc-target-uri"), digest and digest.removeprefix("sha1:"), http_bytes, keep,
        payload if kind == "response" else None,
    )


def _length(head: bytes) -> int:
    for line in head.split(b"\r\n"):
        if line.lower().startswith(b"content-length:"):
            size = line.partition(b":")[2].strip()
            return int(size) if size.isdigit() else 0
    return 0


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzipped archives, as RECORDS.

    Content-Length decides where a block ends: if a payload itself holds what
    looks like the start of a record, its parts are joined again. That needs
    all parts in one task, which gzip grants. A record cut short at the end
    of an archive keeps what is there.
    """
    names = [part.strip().split()[0] for part in RECORDS.split(",")]
    kinds = [pa.string()] * 2 + [pa.list_(pa.string())] + [pa.string()] * 3 + [pa.int64(), pa.binary(), pa.binary()]

    def run(batches):
        file, held, missing = None, [], 0

        def whole():
            head, _, block = b"".join(held).partition(b"\r\n\r\n")
            return _parse(head, block[:_length(head)])

        for batch in batches:
            rows = []
            for name, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if held and name == file and missing > 0:
                    held += [NEXT.encode(), part]
                    missing -= len(NEXT) + len(part)
                    continue
                if held:
                    rows.append(whole())
                head, _, block = part.partition(b"\r\n\r\n")
                file, held, missing = name, [part], _length(head) - len(block)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(whole(), kinds)], names)

    parts = spark.read.option("lineSep", NEXT).text(path)
    return parts.select(F.col("_metadata.file_path"), F.col("value").cast("binary")).mapInArrow(run, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row for each capture: its request, its answer and its metadata.

    Records belong together that name each other or a common record in
    concurrent_to, in any direction and over any number of steps. A record
    that comes twice counts once, and a missing record leaves a null.
    """
    own = F.xxhash64(F.coalesce("record_id", F.get("concurrent_to", F.lit(0))))
    links = records.select(own.alias("own"), F.explode("concurrent_to").alias("other")).select("own", F.xxhash64("other").alias("other"))
    captures = connected_components(links, "own", "other")
    answer = F.struct(
        "record_id", "record_type", "refers_to", "target_uri", "payload_bytes", "payload_digest",
        *(["payload"] if "payload" in records.columns else []),
    )
    kind = F.col("record_type")
    joined = records.withColumn("node", own).join(captures, "node", "left")
    return joined.groupBy(F.coalesce("component", "node").alias("capture")).agg(
        F.max(F.when(kind == "request", F.struct("record_id", "target_uri"))).alias("request"),
        F.max(F.when(kind.isin("response", "revisit"), answer)).alias("answer"),
        F.max(F.when(kind == "metadata", F.struct("record_id", F.col("block").cast("string").alias("fields")))).alias("metadata"),
    )


def read_captures(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Captures of archives. Size and digest of a response are taken from the
    payload itself; those of a revisit from its headers."""
    response = F.col("record_type") == "response"
    records = read_records(spark, path).withColumns({
        "payload_bytes": F.when(response, F.octet_length("payload")).otherwise(F.col("http_bytes")).cast("long"),
        "payload_digest": F.when(response, base32_sha1(F.col("payload"))).otherwise(F.col("header_digest")),
    })
    return assemble_captures(records if with_payload else records.drop("payload"))
