"""Web pages in WARC archives that are read back through an index.

Each task appends its pages to one archive, every record a gzip member of its
own, and reports where each record lies.  That index comes first in reading:
records are selected in it, sorted by place, and neighbouring byte ranges are
fetched in one read.  Payloads seen before are stored as revisits of their
first copy.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm.tables import new_folder, read_table, written

#: Smaller payloads are stored again rather than referred to.
LEAST_REVISIT = 100
#: Ranges this close are read together, up to so many bytes at once; a task reads one segment of an archive.
GAP, AT_ONCE, SEGMENT = 64 << 10, 8 << 20, 64 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = ("archive string, offset long, length long, url string, page_id {0}, payload_digest string, "
         "record_type string, refers_to {0}")


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) as a record; returns the index.

    ``folder`` is a path or URI that all executors reach.  Null html is an
    empty payload and a null url an empty one.  Of equal payloads from 100
    bytes on, the record of the smallest ``page_id`` is the response and the
    others revisit it; rows without ``page_id`` are never referred to.
    Repeated rows get a record each.  A task that runs again writes a new
    archive, and only the index rows of the finished attempt count.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    first = written(rows.where(F.length("payload") >= LEAST_REVISIT).groupBy("digest")
                    .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "payloads")
    rows = rows.join(first, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))
    kind = pages.schema["page_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = FileSystem.from_uri(folder)
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                system.create_dir(path)
                out = system.open_output_stream(f"{path}/{name}", compression=None)
            places = []
            for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                record = gzip.compress(_record(*(x.as_py() for x in row), stamp), 6, mtime=0)
                out.write(record)
                places.append((offset, len(record)))
                offset += len(record)
            types = ["response" if x is None else "revisit" for x in batch["refers_to"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(places), pa.string()), *(pa.array(x, pa.int64()) for x in zip(*places)),
                 batch["url"], batch["page_id"], batch["digest"], pa.array(types, pa.string()), batch["refers_to"]],
                ["archive", "offset", "length", "url", "page_id", "payload_digest", "record_type", "refers_to"])
        if out is not None:
            out.close()

    return written(rows.mapInArrow(write, INDEX.format(kind)), "archive-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, read from the archives in ``folder``.

    Returns ``page_id``, ``url``, ``record_type``, ``payload`` (null for
    revisits), ``payload_bytes``, ``payload_digest`` and ``refers_to``.  A
    response whose payload does not have its recorded digest is an error.
    """
    kind = index.schema["page_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = FileSystem.from_uri(folder)
        for batch in batches:
            rows = batch.to_pylist()
            out = []
            for some in _together(rows):
                with system.open_input_file(f"{path}/{some[0]['archive']}") as file:
                    start = some[0]["offset"]
                    data = file.read_at(some[-1]["offset"] + some[-1]["length"] - start, start)
                for row in some:
                    at = row["offset"] - start
                    out.append({**row, **_parse(gzip.decompress(data[at : at + row["length"]]))})
                if sum(len(x["payload"] or b"") for x in out) > AT_ONCE:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out = []
            yield pa.RecordBatch.from_pylist(out, schema)

    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    schema = pa.schema([("page_id", id_type), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", id_type)])
    ordered = (index.withColumn("segment", F.floor(F.col("offset") / SEGMENT)).repartition("archive", "segment")
               .sortWithinPartitions("archive", "offset").drop("segment"))
    return ordered.mapInArrow(read, f"page_id {kind}, url string, record_type string, payload binary, payload_bytes long, "
                                    f"payload_digest string, refers_to {kind}")


def archived_pages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write all ``pages`` to archives, read them back and report each page's record."""
    folder = new_folder(spark, "warc")
    index = write_archives(read_table(spark, data_folder, "pages"), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def _together(rows: list[dict]) -> Iterator[list[dict]]:
    """Runs of records near enough to be fetched in one read."""
    some: list[dict] = []
    for row in rows:
        if some and (row["archive"] != some[0]["archive"] or row["offset"] - some[-1]["offset"] - some[-1]["length"] > GAP
                     or row["offset"] + row["length"] - some[0]["offset"] > AT_ONCE):
            yield some
            some = []
        some.append(row)
    if some:
        yield some


def _record_id(page_id) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def _record(page_id, url: str | None, payload: bytes, digest: str, refers_to, stamp: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": stamp,
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _parse(record: bytes) -> dict:
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = _fields(head)
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    response = fields["WARC-Type"] == "response"
    if response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return {"record_type": fields["WARC-Type"], "payload": payload if response else None, "payload_digest": digest,
            "payload_bytes": int(_fields(http)["Content-Length"])}
