"""Web archives in WARC format and a globally ordered index of their captures.

Tasks write pages as WARC records, each a gzip member of its own. Reading an
archive back gives a locally sorted run of captures. Runs are dealt to ranges of
URL key and time, and each range merges its runs with a loser tree, so the
ranges together hold every URL's capture history in order.

A payload is stored once: the capture with the smallest page id is the response,
later ones are revisits that refer to it.

Defined cases: a NULL html is an empty payload; a NULL or odd URL is archived
with unsafe characters escaped; rows that share an id and a payload are each
written as that id's response; an empty table gives an empty index; other
columns are not carried along. Archive files of lost task attempts are never
listed, so they are never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CAPTURE = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
           "url string, url_key string, captured_at string, archive string, offset long, length long")
RUN = CAPTURE + ", run string, place long"
CHUNK = 1 << 20
GZIP = 31


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder on storage that all executors share."""
    return fs.FileSystem.from_uri(arrow_address(folder))


def arrow_address(folder: str) -> str:
    """A folder's address as Arrow writes it: Hadoop has names of its own for S3 and local files."""
    return re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "/", folder))


def url_key(url: str) -> str:
    """The sort key of a URL: host labels reversed, then path and query, in lower case."""
    try:
        parts = urlsplit(url.strip().lower())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url.strip().lower()
    labels = ",".join(reversed(host.removeprefix("www.").split(".")))
    where = f":{port}" if port not in (None, 80, 443) else ""
    return f"{labels}{where}){parts.path.rstrip('/') or '/'}" + (f"?{parts.query}" if parts.query else "")


def write_record(page_id: int | None, url: str | None, payload: bytes, captured_at: str, refers_to: int | None) -> bytes:
    """One gzip member with a response, or with a revisit of an earlier one."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    name = lambda number: f"<urn:page:{'' if number is None else number}>"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id), "WARC-Date": captured_at,
        "WARC-Target-URI": quote(url or "urn:unknown", safe="!#$%&'()*+,/:;=?@[]~|"),
        "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        block += payload
    else:
        headers |= {"WARC-Refers-To": name(refers_to),
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    record = f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, GZIP)
    return packer.compress(record) + packer.flush()


def read_members(stream) -> Iterator[tuple[int, int, bytes]]:
    """(offset, length, content) of every gzip member of a file, one at a time."""
    offset, waiting = 0, b""
    while waiting := waiting or stream.read(CHUNK):
        unpacker, parts, fed = zlib.decompressobj(GZIP), [], 0
        while not unpacker.eof:
            waiting = waiting or stream.read(CHUNK)
            if not waiting:
                raise EOFError("the archive ends inside a record")
            fed += len(waiting)
            parts.append(unpacker.decompress(waiting))
            waiting = b""
        waiting = unpacker.unused_data
        yield offset, fed - len(waiting), b"".join(parts)
        offset += fed - len(waiting)


def _headers(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])


def parse_capture(record: bytes) -> dict:
    """What the index holds of a record. A response's payload is digested anew."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(name[10:-1]) if name and name != "<urn:page:>" else None
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    if warc["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {warc['WARC-Record-ID']} does not match its digest")
    return {"page_id": number(warc["WARC-Record-ID"]), "payload_bytes": int(_headers(http)["Content-Length"]),
            "payload_digest": digest, "record_type": warc["WARC-Type"], "refers_to": number(warc.get("WARC-Refers-To")),
            "url": warc["WARC-Target-URI"], "url_key": url_key(warc["WARC-Target-URI"]), "captured_at": warc["WARC-Date"]}


def order_of(capture: dict) -> tuple:
    return capture["url_key"], capture["captured_at"], capture["page_id"] or 0


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, the root the winner."""

    def __init__(self, runs: list[list[tuple]]):
        self.runs, self.at = runs, [0] * len(runs)
        self.nodes: list[int | None] = [None] * max(len(runs), 1)
        for run in range(len(runs)):
            self._play(run)

    def _key(self, run: int) -> tuple:
        done = self.at[run] == len(self.runs[run])
        return (done, () if done else self.runs[run][self.at[run]], run)

    def _play(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node:
            if self.nodes[node] is None:
                self.nodes[node] = run
                return
            if self._key(self.nodes[node]) < self._key(run):
                self.nodes[node], run = run, self.nodes[node]
            node //= 2
        self.nodes[0] = run

    def __iter__(self) -> Iterator[tuple[int, int]]:
        """(run, place in the run) in the order of all keys."""
        for _ in range(sum(map(len, self.runs))):
            run = self.nodes[0]
            yield run, self.at[run]
            self.at[run] += 1
            self._play(run)


def write_archives(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html",
                   captured_at: str = "1970-01-01T00:00:00Z", min_bytes: int = 0, archive_bytes: int = 128 << 20) -> DataFrame:
    """Write every page to WARC files in ``folder`` and return the list of files.

    Equal payloads of at least ``min_bytes`` bytes are stored once.
    """
    rows = pages.select(F.col(id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(F.col(html), F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    firsts = rows.where(F.octet_length("html") >= min_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(firsts, "digest", "left").select("page_id", "url", "html", F.when(
        ~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        out, name, size, names = None, None, 0, []
        for batch in batches:
            for page_id, address, payload, refers_to in zip(*batch.columns):
                if out is None or size >= archive_bytes:
                    if out:
                        out.close()
                    name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                    names.append(name)
                record = write_record(page_id.as_py(), address.as_py(), payload.as_buffer().to_pybytes(), captured_at, refers_to.as_py())
                out.write(record)
                size += len(record)
        if out:
            out.close()
        yield pa.RecordBatch.from_pydict({"archive": pa.array(names, pa.string())})

    open_folder(folder)[0].create_dir(open_folder(folder)[1], recursive=True)
    rows.mapInArrow(run, "archive string").write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.schema("archive string").parquet(f"{folder}/archives")


def index_archives(spark: SparkSession, archives: DataFrame, folder: str, range_rows: int = 50_000) -> DataFrame:
    """Every capture in the archives, ordered by URL key, time and page id over all partitions."""
    names = [field.split()[0] for field in RUN.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        for name in (name.as_py() for batch in batches for name in batch.column(0)):
            with system.open_input_stream(f"{root}/{name}", compression=None) as stream:
                captures = [parse_capture(record) | {"archive": name, "offset": offset, "length": length, "run": name}
                            for offset, length, record in read_members(stream)]
            captures.sort(key=order_of)
            yield pa.RecordBatch.from_pylist([c | {"place": k} for k, c in enumerate(captures)], schema=pa.schema(
                [(n, pa.string() if f.endswith("string") else pa.int64()) for n, f in zip(names, RUN.split(", "))]))

    files = max(archives.count(), 1)
    archives.repartition(files).mapInArrow(read, RUN).write.parquet(f"{folder}/runs")
    runs = spark.read.schema(RUN).parquet(f"{folder}/runs")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        keys = list(zip(*(table[c].to_pylist() for c in ("url_key", "captured_at")), [p or 0 for p in table["page_id"].to_pylist()]))
        run = table["run"].to_pylist()
        starts = [k for k in range(len(run)) if not k or run[k] != run[k - 1]]
        slices = [keys[a:b] for a, b in zip(starts, starts[1:] + [len(run)])]
        order = [starts[r] + place for r, place in LoserTree(slices)]
        yield from table.take(order).drop_columns(["run", "place"]).combine_chunks().to_batches()

    ranges = runs.count() // range_rows + 1
    dealt = runs.repartitionByRange(ranges, "url_key", "captured_at", F.coalesce("page_id", F.lit(0)))
    return dealt.sortWithinPartitions("run", "place").mapInArrow(merge, CAPTURE)
