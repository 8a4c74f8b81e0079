"""WARC derivatives: metadata and plain-text records made from the responses of a crawl.

Both refer to the response by its record id and carry its target, date and digest, so that
they can be joined again. Record ids follow from the response's id: a repeated run gives the
same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import unused_name, written_once
from strata.llm.storage import open_folder

DERIVED_SCHEMA = ("array<struct<warc_type:string,record_id:string,refers_to:string,target_uri:string,date:string,"
                  "source_digest:string,block_digest:string,record:binary>>")

# What is never closed is hidden to the end of the page, as in browsers.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
TITLE, TITLE_END = re.compile(r"<title\b[^>]*>", re.I), re.compile(r"</title\s*>", re.I)
LINK = re.compile(r"""<(?:a|link|img)\b[^>]*?\b(?:href|src)\s*=\s*["']?([^"'\s>]+)""", re.I)
BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|section|article|nav|header|footer|title|head|body|blockquote|pre)\b[^>]*>", re.I)
TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
SPACES = re.compile(r"[^\S\n]+")
LINES = re.compile(r"\s*\n\s*")


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def parse_headers(head: bytes) -> tuple[str, dict[str, str | list[str]]]:
    """The first line and the named fields after it; a field that is repeated, in any letter case, has a list of values."""
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    found: dict[str, tuple[str, list[str]]] = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if colon:
            found.setdefault(name.strip().lower(), (name.strip(), []))[1].append(value.strip())
    return first, {name: values if len(values) > 1 else values[0] for name, values in found.values()}


def values_of(fields: dict[str, str | list[str]], name: str) -> list[str]:
    """All values of a field, whatever the letter case of its name."""
    found = next((value for own, value in fields.items() if own.lower() == name.lower()), [])
    return [found] if isinstance(found, str) else found


def value_of(fields: dict[str, str | list[str]], name: str) -> str:
    """A field's value, the last if it is repeated; empty if there is none."""
    return (values_of(fields, name) or [""])[-1]


def split_record(record: bytes) -> tuple[dict[str, str | list[str]], bytes]:
    """A record's headers and its block, as long as Content-Length says."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = parse_headers(head)[1]
    length = value_of(headers, "Content-Length")
    return headers, rest[:int(length)] if length.isdigit() else rest


def build_record(headers: dict[str, str], block: bytes) -> bytes:
    fields = {**headers, "WARC-Block-Digest": digest(block), "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.0\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The data of a body sent in chunks; what is not in chunks stays as it is."""
    data, at = [], 0
    while size := re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n").match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(data)
        data.append(body[size.end():size.end() + length])
        at = size.end() + length + 2
    return b"".join(data) + body[at:]


def inflated(body: bytes, bits: int) -> bytes:
    """All members of a compressed body, the last as far as it goes."""
    stream = zlib.decompressobj(bits)
    data = [stream.decompress(body)]
    while stream.unused_data.startswith(b"\x1f\x8b"):
        rest, stream = stream.unused_data, zlib.decompressobj(bits)
        data.append(stream.decompress(rest))
    return b"".join(data)


def without_codings(body: bytes, codings: str) -> bytes:
    """``body`` before the listed codings were applied.

    Crawlers may undo a coding and still keep its header, so a body that does not have the form stays as it is.
    """
    for coding in reversed([c.strip().lower() for c in codings.split(",")]):
        try:
            if coding == "chunked":
                body = unchunked(body)
            elif coding in ("gzip", "x-gzip"):
                body = inflated(body, 16 + zlib.MAX_WBITS)
            elif coding == "deflate":  # some servers leave out the zlib header
                zlib_header = len(body) > 1 and body[0] & 15 == 8 and int.from_bytes(body[:2]) % 31 == 0
                body = inflated(body, zlib.MAX_WBITS if zlib_header else -zlib.MAX_WBITS)
            elif coding in ("br", "zstd"):
                with pa.CompressedInputStream(pa.BufferReader(body), "brotli" if coding == "br" else coding) as stream:
                    body = stream.read()
        except (zlib.error, OSError):
            continue
    return body


def with_whole_tags(page: str) -> tuple[str, str]:
    """The page up to its last ``>``, and the rest, which holds no whole tag: each search for a tag's end then finds one."""
    end = page.rfind(">") + 1
    return page[:end], page[end:]


def title_of(page: str) -> str | None:
    start = TITLE.search(with_whole_tags(page)[0])
    end = start and TITLE_END.search(page, start.end())
    return html.unescape(page[start.end():end.start()]).strip() if end else None


def links_in(page: str) -> list[str]:
    """Where the page's links and images lead, each once, in order."""
    found = (LINK.match(tag[0]) for tag in TAG.finditer(with_whole_tags(page)[0]))
    return list(dict.fromkeys(link[1] for link in found if link))


def page_text(page: str) -> str:
    """What a reader sees, one line per block element, without markup."""
    tagged, rest = with_whole_tags(HIDDEN.sub(" ", page))
    text = TAG.sub(lambda tag: "\n" if BREAK.match(tag[0]) else "", tagged) + rest
    return LINES.sub("\n", SPACES.sub(" ", html.unescape(text))).strip()


def derived_records(record: bytes | None) -> list[dict]:
    """The metadata and the conversion record of one response; none for anything else."""
    headers, block = split_record(record or b"")
    if value_of(headers, "WARC-Type") != "response":
        return []
    head, _, body = block.partition(b"\r\n\r\n")
    status, fields = parse_headers(head)
    body = without_codings(body, ",".join(values_of(fields, "Transfer-Encoding")))
    content = without_codings(body, ",".join(values_of(fields, "Content-Encoding")))
    charset = re.search(r"charset=[\"']?([\w.-]+)", value_of(fields, "Content-Type"), re.I)
    try:
        page = content.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = content.decode("utf-8", "replace")
    source, payload = value_of(headers, "WARC-Record-ID"), value_of(headers, "WARC-Payload-Digest") or digest(body)
    about = {"WARC-Header": headers, "HTTP-Status": status, "HTTP-Header": fields, "Payload-Digest": payload,
             "Title": title_of(page), "Links": links_in(page)}
    blocks = (("metadata", "application/json", json.dumps(about, ensure_ascii=False).encode("utf-8", "replace")),
              ("conversion", "text/plain", page_text(page).encode("utf-8", "replace")))
    made = []
    for kind, content_type, content in blocks:
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, kind + source + payload)}>"
        own = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": source,
               "WARC-Target-URI": value_of(headers, "WARC-Target-URI"), "WARC-Date": value_of(headers, "WARC-Date"),
               "WARC-Source-Payload-Digest": payload, "Content-Type": content_type}
        made.append({"warc_type": kind, "record_id": record_id, "refers_to": source, "target_uri": own["WARC-Target-URI"],
                     "date": own["WARC-Date"], "source_digest": payload, "block_digest": digest(content),
                     "record": build_record(own, content)})
    return made


def derivatives(responses: DataFrame, record: str = "record") -> DataFrame:
    """Two rows for each response record of ``responses``: its metadata and its text.

    ``record`` names the column of whole WARC records. Other columns are repeated on both rows,
    except where a derived column takes their name. Records of other types, nulls and damaged
    headers give no rows; repeated records are derived again with the same ids.
    """
    def made(column: str) -> Column:
        @F.arrow_udf(DERIVED_SCHEMA)
        def derive(records: pa.Array) -> pa.Array:
            names = ["warc_type", "record_id", "refers_to", "target_uri", "date", "source_digest", "block_digest"]
            kind = pa.struct([(n, pa.string()) for n in names] + [("record", pa.binary())])
            return pa.array([derived_records(r.as_py()) for r in records], pa.list_(kind))

        return derive(F.col(column))

    new = unused_name(responses, "derived")
    derived = {"warc_type", "record_id", "refers_to", "target_uri", "date", "source_digest", "block_digest", "record"}
    kept = [c for c in responses.columns if c != record and c.lower() not in derived]
    return (responses.select(*kept, made(record).alias(new)).select(*kept, F.inline_outer(new))
            .where(F.col("warc_type").isNotNull()))


def write_warc(records: DataFrame, folder: str) -> DataFrame:
    """Write the column ``record`` as ``.warc.gz`` files, a compressed member for each record; list the files."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        task, out, count = TaskContext.get(), None, 0
        name = f"part-{task.partitionId():06d}.warc.gz"
        part = f"{root}/{name}.{task.taskAttemptId()}.part"
        for batch in batches:
            for record in batch.column("record").drop_null():
                out = out or files.open_output_stream(part, compression=None)
                out.write(gzip.compress(record.as_py(), mtime=0))
                count += 1
        if out:
            out.close()
            files.move(part, f"{root}/{name}")
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [count]})

    files, root = open_folder(folder)
    files.create_dir(root, recursive=True)
    return written_once(records.select("record").mapInArrow(write, "file string, records long"))


def read_warc(spark: SparkSession, folder: str, listing: DataFrame) -> DataFrame:
    """The records of the listed ``.warc.gz`` files as ``(file, record)``, one file at a time in each task."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        for name in (n.as_py() for batch in batches for n in batch.column("file")):
            with files.open_input_file(f"{root}/{name}") as raw, gzip.open(raw) as stream:
                while head := stream.readline():
                    while not head.endswith(b"\r\n\r\n"):
                        head += stream.readline()
                    length = int(value_of(parse_headers(head)[1], "Content-Length"))
                    yield pa.RecordBatch.from_pydict({"file": [name], "record": [head + stream.read(length + 4)]})

    return listing.select("file").repartition(max(1, listing.count())).mapInArrow(read, "file string, record binary")
