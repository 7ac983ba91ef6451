"""WARC archives of fetched pages with a two-level capture index.

Tasks write one archive each. The index lists every capture by its URL with the host
reversed ("com,example)/path"), sorted, in compressed blocks; each index file ends with a
sparse directory of its blocks. To find a capture, a task picks the index file by its first
key, binary-searches that file's directory, reads one block, binary-searches it, and then
reads the record's byte range from the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.shared_files import new_file, read_range, store

SMALLEST_REVISIT = 1000
BLOCK_LINES = 500
PLACES = "url_key string, page_id long, file string, offset long, length long"
CAPTURES = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
            "refers_to long, url string")
DATE = "1970-01-01T00:00:00Z"


def url_key(url: str | None) -> str:
    """A URL with its host reversed, without scheme, port, leading www and fragment."""
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:  # a malformed host, such as an unclosed bracket
        return url.strip().lower()
    query = f"?{parts.query}" if parts.query else ""
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + query


def record_id(page_id: int) -> str:
    """The WARC record id of a page: a UUID that holds the page's id."""
    return f"<urn:uuid:{uuid.UUID(int=page_id % 2**64)}>"


def page_of(record: str) -> int:
    """The page id in a WARC record id."""
    number = uuid.UUID(record[10:-1]).int
    return number - 2**64 if number >= 2**63 else number


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record: a response with its payload, or a revisit of another record."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    # Line breaks would end a header early; an address has none once it is percent-encoded.
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {DATE}", f"WARC-Target-URI: {target}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {record_id(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def read_record(raw: bytes) -> dict:
    """The fields of a record; a response's digest is taken from its payload."""
    head, _, rest = gzip.decompress(raw).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    if fields["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha1(payload).digest() != digest):
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    refers_to = fields.get("WARC-Refers-To")
    return {"page_id": page_of(fields["WARC-Record-ID"]), "payload_bytes": size, "payload_digest": digest.hex(),
            "record_type": fields["WARC-Type"], "refers_to": page_of(refers_to) if refers_to else None,
            "url": fields["WARC-Target-URI"]}


def revisits(pages: DataFrame) -> DataFrame:
    """page_id and refers_to of pages whose payload another page with a larger id also has."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    sized = pages.select("page_id", F.octet_length("html").alias("size"), F.sha1(payload).alias("digest")).filter(
        F.col("size") >= SMALLEST_REVISIT)
    repeated = sized.groupBy("size", "digest").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    return (sized.join(repeated, ["size", "digest"]).filter("page_id < refers_to")
            .select("page_id", "refers_to").distinct())


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files and return the place of each record."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, offset = None, 0
        for batch in batches:
            places: dict[str, list] = {n: [] for n in ("url_key", "page_id", "file", "offset", "length")}
            for row in range(batch.num_rows):
                page_id, url, html, refers_to = (c[row].as_py() for c in batch.columns)
                if out is None:
                    out, uri = new_file(f"{folder}/archives", "pages", ".warc.gz")
                raw = warc_record(page_id, url, (html or "").encode(), refers_to)
                out.write(raw)
                for name, value in zip(places, (url_key(url), page_id, uri, offset, len(raw))):
                    places[name].append(value)
                offset += len(raw)
            yield pa.RecordBatch.from_pydict(places)
        if out is not None:
            out.close()

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    linked = pages.join(revisits(pages), "page_id", "left").select("page_id", "url", "html", "refers_to")
    linked.mapInArrow(write, PLACES).write.parquet(f"{folder}/places")
    return pages.sparkSession.read.schema(PLACES).parquet(f"{folder}/places")


def write_index(places: DataFrame, folder: str) -> list[tuple[str, int, str, int]]:
    """Write the sorted index and return its top level: first key and id, file and size of each.

    There is one entry for each index file, so no more than the sort has partitions.
    """
    entries = "url_key string, page_id long, file string, size long"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, lines, directory, offset = None, [], [], 0

        def flush() -> None:
            nonlocal offset
            raw = gzip.compress(json.dumps(lines).encode(), 6, mtime=0)
            out.write(raw)
            directory.append([lines[0][0], lines[0][1], offset, len(raw)])
            offset += len(raw)
            lines.clear()

        for batch in batches:
            for line in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    out, uri = new_file(f"{folder}/index", "captures", ".idx")
                lines.append(line)
                if len(lines) == BLOCK_LINES:
                    flush()
        if out is None:
            return
        if lines:
            flush()
        raw = gzip.compress(json.dumps(directory).encode(), 6, mtime=0)
        out.write(raw + len(raw).to_bytes(8, "little"))
        out.close()
        yield pa.RecordBatch.from_pydict({
            "url_key": [directory[0][0]], "page_id": [directory[0][1]], "file": [uri],
            "size": [offset + len(raw) + 8]})

    written = (places.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
               .mapInArrow(write, entries).collect())
    return sorted((r["url_key"], r["page_id"], r["file"], r["size"]) for r in written)


@lru_cache(maxsize=8)
def _directory(uri: str, size: int) -> list[list]:
    length = int.from_bytes(read_range(uri, size - 8, 8), "little")
    return json.loads(gzip.decompress(read_range(uri, size - 8 - length, length)))


@lru_cache(maxsize=8)
def _block(uri: str, offset: int, length: int) -> list[list]:
    return json.loads(gzip.decompress(read_range(uri, offset, length)))


def find_capture(top: list[tuple[str, int, str, int]], key: str, page_id: int) -> tuple[str, int, int] | None:
    """File, offset and length of a page's record, by binary search at every level."""
    wanted = (key, page_id)
    at = bisect_right(top, wanted, key=lambda entry: entry[:2]) - 1
    if at < 0:
        return None
    directory = _directory(*top[at][2:])
    at_block = bisect_right(directory, wanted, key=lambda entry: (entry[0], entry[1])) - 1
    if at_block < 0:
        return None
    lines = _block(top[at][2], *directory[at_block][2:])
    line = lines[bisect_right(lines, wanted, key=lambda entry: (entry[0], entry[1])) - 1]
    return (line[2], line[3], line[4]) if (line[0], line[1]) == wanted else None


def read_captures(wanted: DataFrame, top: list[tuple[str, int, str, int]]) -> DataFrame:
    """The archived record of every row of ``wanted`` (url, page_id); unknown pages give no row."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keyed = sorted((url_key(u), p) for p, u in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            found = [place for key, page in keyed if (place := find_capture(top, key, page))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(zip(*found) if found else ([], [], []),
                                                     (pa.string(), pa.int64(), pa.int64()))],
                ["file", "offset", "length"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in CAPTURES.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
        uri, file = None, None
        for batch in batches:
            records = []
            for row in batch.to_pylist():
                if row["file"] != uri:
                    uri = row["file"]
                    system, path = store(uri)
                    file = system.open_input_file(path)
                records.append(read_record(file.read_at(row["length"], row["offset"])))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[n] for r in records], k) for n, k in zip(names, kinds)], names)

    # Neighbouring addresses share index blocks, so the lookups are sorted by host and path.
    asked = wanted.select(F.col("page_id").cast("long").alias("page_id"), "url")
    host = F.reverse(F.split(F.regexp_extract("url", r"^\w+://(?:www\.)?([^/:?#]*)", 1), r"\."))
    asked = asked.repartitionByRange(F.coalesce(F.array_join(host, ","), F.lit("")), "url", "page_id")
    places = asked.mapInArrow(locate, "file string, offset long, length long")
    return places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(
        fetch, CAPTURES)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` (page_id, url, html), index them and read every capture back.

    The payload is the html in UTF-8 (null: empty). Of pages with equal payloads of at
    least 1000 bytes, the one with the largest id is stored and the others refer to it.
    Ids must be given and unique; a null URL is an empty one; other columns are ignored.
    ``folder`` is a new shared folder. Returns page_id, payload_bytes, payload_digest
    (SHA-1 in hex), record_type (response or revisit), refers_to and url.
    """
    return read_captures(pages, write_index(write_archives(pages, folder), folder))
