"""Web archives: writing pages as WARC records, and a reader that salvages damaged archives.

Archives hold one gzip member a record. The reader checks every record: its member, version
line, length, closing line ends and digest. After a failed check it searches for the next gzip
member or version line that starts a sound record and goes on there. The bytes in between are
quarantined: ``gaps`` lists them. Since reading can start anywhere, a large compressed archive is
read by many tasks.
"""

from __future__ import annotations

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import short_batches
from tidemark.session import materialize

#: Payloads of fewer bytes are stored again rather than referred to.
MIN_REVISIT_BYTES = 1000
FILE_BYTES = 64 << 20
SPLIT_BYTES = 32 << 20
CHUNK = 1 << 18
MEMBER, VERSION, END = b"\x1f\x8b\x08", b"WARC/", b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = ("path string, start long, stored_bytes long, record_type string, record_id string, refers_to string, "
           "uri string, payload_bytes long, payload_sha1 string, payload binary")


def digest(data: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record. A revisit has the full payload's length and digest, but not its bytes."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload))
    block = http if refers_to else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: {digest(payload)}", f"WARC-Block-Digest: {digest(block)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if uri is not None:
        head.append("WARC-Target-URI: " + quote(uri, safe=":/?#[]@!$&'()*+,;=%"))
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(head).encode() + END + block + END


def revisits(pages: DataFrame, key: str, body: str, least: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``(id, sha1, refers_to)`` of every page whose payload a page with a larger id has too, once each."""
    data = F.encode(F.coalesce(body, F.lit("")), "UTF-8")
    seen = pages.select(F.col(key).alias("id"), F.sha1(data).alias("sha1"), F.octet_length(data).alias("n"))
    seen = seen.where(F.col("n") >= least).drop("n")
    last = seen.groupBy("sha1").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return seen.join(last, "sha1").where("id < refers_to").select("id", "sha1", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, prefix: str, date: str, key: str = "page_id", url: str = "url",
                   body: str = "html") -> DataFrame:
    """Write each page as a record and return ``(path, length)`` of the archives.

    Record ids are ``prefix`` and the page's key, or ``prefix`` alone if it is null. Every row becomes one
    record, so keys should be unique. Of pages with equal payloads of at least ``MIN_REVISIT_BYTES``, that
    with the largest key is stored and the others refer to it. A null body is empty; a null address
    leaves the header out. The files of an attempt that failed stay
    behind, but only those of completed tasks are listed in the result.
    """
    target = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(target)
        task = TaskContext.get()
        done: list[tuple[str, int]] = []
        out = None
        for batch in batches:
            for page, uri, text, first in zip(batch.id, batch.url, batch.body, batch.refers_to):
                if out is None:
                    name = f"part-{task.partitionId():05}-{task.taskAttemptId()}-{len(done)}.warc.gz"
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                data = record(f"{prefix}{page or ''}", uri, text.encode(), first and f"{prefix}{first}", date)
                out.write(packer.compress(data) + packer.flush())
                if out.tell() >= FILE_BYTES:
                    done.append((f"{target}/{name}", out.tell()))
                    out = out.close()
        if out is not None:
            done.append((f"{target}/{name}", out.tell()))
            out.close()
        yield pd.DataFrame(done, columns=["path", "length"])

    short_batches(pages)
    store, path = fs.FileSystem.from_uri(target)
    store.create_dir(path, recursive=True)
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.coalesce(body, F.lit("")).alias("body"))
    rows = rows.withColumn("sha1", F.sha1(F.encode("body", "UTF-8"))).join(revisits(pages, key, body), ["id", "sha1"], "left")
    # Keys go to Python as text: pandas would round long numbers with a null among them.
    rows = rows.select(*[F.col(c).cast("string").alias(c) for c in ("id", "refers_to")], "url", "body")
    return materialize(rows.mapInPandas(write, "path string, length long"), f"{folder}/written")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, length)`` of all files named ``*.warc`` or ``*.warc.gz`` in a folder and those below."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.where(F.col("path").rlike(r"\.warc(\.gz)?$")).select("path", "length")


def whole_path(path: Column) -> Column:
    """One form of an archive's path: Spark lists local files as ``file:/...``, which other readers don't take."""
    return F.when(path.rlike("^file:/[^/]"), F.regexp_replace(path, "^file:", "file://")).otherwise(path)


class Source:
    """An archive's bytes, read in chunks from any offset."""

    def __init__(self, file):
        self.file, self.size = file, file.size()

    def read(self, at: int, n: int) -> bytes:
        self.file.seek(at)
        return self.file.read(n)

    def find(self, at: int) -> int:
        """Where the next gzip member or version line might start; the file's size if nowhere."""
        while at < self.size:
            data = self.read(at, CHUNK)
            hits = [i for i in (data.find(MEMBER), data.find(VERSION)) if i >= 0]
            if hits:
                return at + min(hits)
            at += max(1, len(data) - len(VERSION) + 1)
        return self.size

    def member(self, at: int) -> tuple[bytes, int] | None:
        """The content and end of the gzip member at an offset, if it is whole and holds a record."""
        unpacker, parts, pos = zlib.decompressobj(31), [], at
        try:
            while not unpacker.eof and pos < self.size:
                data = self.read(pos, CHUNK)
                parts.append(unpacker.decompress(data))
                pos += len(data)
                if len(parts) == 1 and parts[0] and not parts[0].startswith(VERSION[:len(parts[0])]):
                    return None
        except zlib.error:
            return None
        return (b"".join(parts), pos - len(unpacker.unused_data)) if unpacker.eof else None

    def plain(self, at: int) -> tuple[bytes, int] | None:
        """The bytes of the uncompressed record at an offset."""
        head = b""
        while END not in head:
            more = self.read(at + len(head), CHUNK)
            if not more or len(head) > 4 * CHUNK:
                return None
            head += more
        fields = headers(head[:head.index(END)])
        length = fields.get("content-length", "")
        if not (length.isascii() and length.isdigit()):
            return None
        end = at + head.index(END) + len(END) + int(length) + len(END)
        return (self.read(at, end - at), end) if end <= self.size else None


def headers(head: bytes) -> dict[str, str]:
    lines = (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in lines if colon}


def parse(data: bytes) -> tuple | None:
    """The columns of ``RECORDS`` from ``record_type`` on, or None if a check fails."""
    head, found, rest = data.partition(END)
    fields = headers(head)
    length = fields.get("content-length", "")
    if not (found and head.startswith(VERSION) and length.isascii() and length.isdigit()):
        return None
    block = rest[:int(length)]
    told = fields.get("warc-block-digest")
    if rest[int(length):] != END or len(block) != int(length):
        return None
    if told and told.startswith("sha1:") and told != digest(block):
        return None
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(END)
        size = len(payload)
    kind = fields.get("warc-type")
    sha1 = hashlib.sha1(payload).hexdigest()
    if kind == "revisit":
        stated = headers(http).get("content-length", "") if payload is not block else ""
        size = int(stated) if stated.isascii() and stated.isdigit() else None
        sha1 = sha1_hex(fields.get("warc-payload-digest"))
    return (kind, bare(fields.get("warc-record-id")), bare(fields.get("warc-refers-to")),
            fields.get("warc-target-uri"), size, sha1, payload)


def bare(uri: str | None) -> str | None:
    return uri and uri.removeprefix("<").removesuffix(">")


def sha1_hex(told: str | None) -> str | None:
    from base64 import b32decode

    try:
        return b32decode(told.removeprefix("sha1:")).hex() if told and told.startswith("sha1:") else None
    except ValueError:
        return None


def salvage(source: Source, start: int, end: int) -> Iterator[tuple]:
    """Every sound record that starts from ``start`` up to ``end``: its offset, stored bytes and columns."""
    at = start
    while at < end:
        is_member = source.read(at, len(MEMBER)) == MEMBER
        found = source.member(at) if is_member else source.plain(at) if source.read(at, 5) == VERSION else None
        columns = parse(found[0]) if found else None
        if columns:
            yield at, found[1] - at, *columns
            at = found[1]
        else:
            at = source.find(at + 1)


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All sound records of the archives ``(path, length)``, as the columns of ``RECORDS``.

    Payload size and digest of a revisit are those of the payload it refers to. Compressed archives are
    split into ranges of ``split_bytes``. Uncompressed ones are read from the start by one task,
    as a page may quote a record.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for path, start, end in zip(batch.path, batch.start, batch.end):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    rows, held = [], 0
                    for row in salvage(Source(file), start, end):
                        rows.append((path, *row))
                        held += len(row[-1])
                        if held > 8 << 20:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=names)

    step = F.when(F.col("path").endswith(".gz"), F.lit(split_bytes)).otherwise(F.greatest("length", F.lit(1)))
    ranges = (archives.where("length > 0").select(whole_path(F.col("path")).alias("path"), "length", step.cast("long").alias("step"))
              .select("path", "length", "step", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, "step")).alias("start"))
              .select("path", "start", F.least("length", F.col("start") + F.col("step")).alias("end")))
    return ranges.repartition("path", "start").mapInPandas(read, RECORDS)


def gaps(records: DataFrame, archives: DataFrame) -> DataFrame:
    """``(path, start, end)`` of all bytes of the archives that are in no sound record."""
    files = archives.select(whole_path(F.col("path")).alias("file"), "path", "length")
    ends = files.select("file", F.col("length").alias("start"), F.col("length").alias("end"))
    known = records.select(whole_path(F.col("path")).alias("file"), "start", (F.col("start") + F.col("stored_bytes")).alias("end")).union(ends)
    before = F.coalesce(F.max("end").over(Window.partitionBy("file").orderBy("start", "end")
                                          .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    lost = known.withColumn("from", before).where(F.col("from") < F.col("start"))
    return lost.join(files, "file").select("path", F.col("from").alias("start"), F.col("start").alias("end"))
