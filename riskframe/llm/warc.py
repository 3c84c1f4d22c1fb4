"""Web archives compressed record by record with a dictionary of their own.

Each archive is one file: a skippable Zstandard frame that holds the dictionary,
then one frame per WARC record. Any record can be read on its own, and the dictionary
makes up for the context that small frames lack. Records whose payload another record
already holds are written as revisits.

Spark writes the files. Its text writer puts bytes out as they are and ends each row
with a separator, for which an empty skippable frame serves: readers skip it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import new_output_dir

DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
EMPTY_FRAME = (0x184D2A50).to_bytes(4, "little") + bytes(4)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
URN = "urn:x-record:"
ROWS_AT_ONCE = 256
CHUNK = 16 << 10
RECORD = ("id string, url string, record_type string, refers_to string, payload_bytes long, "
          "payload_digest string, payload binary")


def with_revisits(pages: DataFrame, id_col: str, url_col: str, payload_col: str,
                  least_bytes: int) -> DataFrame:
    """Pages with payload, digest and the id of the record that holds an equal payload."""
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary")
    rows = (pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                         payload.alias("payload"))
            .withColumn("digest", F.sha2("payload", 256)))
    repeated = (rows.filter(F.octet_length("payload") >= least_bytes).groupBy("digest")
                .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
                .filter("copies > 1").select(F.col("digest").alias("of"), "first_id"))
    return (rows.join(repeated, rows["digest"] == repeated["of"], "left")
            .withColumn("refers_to", F.when(~F.col("id").eqNullSafe(F.col("first_id")),
                                            F.col("first_id")))
            .select(F.col("id").cast("string"), "url", "payload", "digest",
                    F.col("refers_to").cast("string")))


def _record(row: dict, date: str) -> bytes:
    """One WARC/1.1 record; a revisit has a head but no payload."""
    revisit = row["refers_to"] is not None
    body = HTTP_HEAD if revisit else HTTP_HEAD + row["payload"]
    fields = {"WARC-Type": "revisit" if revisit else "response",
              "WARC-Record-ID": f"<{URN}{'' if row['id'] is None else row['id']}>",
              "WARC-Date": date,
              "WARC-Target-URI": None if row["url"] is None else " ".join(row["url"].split()),
              "WARC-Payload-Digest": f"sha256:{row['digest']}",
              "X-Payload-Length": len(row["payload"]),
              "WARC-Refers-To": f"<{URN}{row['refers_to']}>" if revisit else None,
              "WARC-Profile": REVISIT_PROFILE if revisit else None,
              "Content-Type": "application/http; msgtype=response",
              "Content-Length": len(body)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def _archive(records: list[bytes], dictionary_bytes: int, sample_bytes: int, level: int) -> bytes:
    """Compress records one by one with a dictionary trained on evenly spaced ones."""
    step = max(1, sum(map(len, records)) // sample_bytes)
    try:
        trained = zstandard.train_dictionary(dictionary_bytes, records[::step]).as_bytes()
    except zstandard.ZstdError:  # too few records to find anything common
        trained = b"".join(records[::step])[:dictionary_bytes]
    dictionary = zstandard.ZstdCompressionDict(trained)
    dictionary.precompute_compress(level=level)
    packer = zstandard.ZstdCompressor(level=level, dict_data=dictionary)
    return b"".join([DICTIONARY_MAGIC, len(trained).to_bytes(4, "little"), trained,
                     *map(packer.compress, records)])


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", date: str = "1970-01-01T00:00:00Z",
                   least_revisit_bytes: int = 100, archive_bytes: int = 16 << 20,
                   dictionary_bytes: int = 64 << 10, sample_bytes: int = 4 << 20,
                   level: int = 3) -> str:
    """Write one WARC record per row; return the folder of the archives.

    Of rows with equal payloads of ``least_revisit_bytes`` or more, the one with the
    smallest id holds the payload and the others refer to it. Rows that repeat that id hold it
    too. A null payload is empty, a null id is written as an empty one and a null address is
    left out. An archive takes records until they exceed ``archive_bytes``; its dictionary is
    trained on evenly spaced records of about ``sample_bytes`` in all.
    """
    rows = with_revisits(pages, id_col, url_col, payload_col, least_revisit_bytes)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0

        def flush() -> pa.RecordBatch:
            archive = _archive(records, dictionary_bytes, sample_bytes, level)
            return pa.RecordBatch.from_arrays([pa.array([archive], pa.binary())], names=["value"])

        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                for row in batch.slice(at, ROWS_AT_ONCE).to_pylist():
                    records.append(_record(row, date))
                    size += len(records[-1])
                    if size >= archive_bytes:
                        yield flush()
                        records, size = [], 0
        if records:
            yield flush()

    path = new_output_dir(pages.sparkSession, "archives")
    (rows.mapInArrow(pack, "value binary").select(F.col("value").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("lineSep", EMPTY_FRAME.decode()).text(path))
    return path


def records_of(archive: bytes) -> Iterator[dict]:
    """Parse the records of one archive, checking every payload against its digest."""
    if archive[:4] != DICTIONARY_MAGIC:
        raise ValueError("the archive doesn't begin with a dictionary frame")
    at = 8 + int.from_bytes(archive[4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(archive[8:at])
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    view = memoryview(archive)
    while at < len(archive):
        if archive[at:at + 4] == EMPTY_FRAME[:4]:
            at += 8 + int.from_bytes(archive[at + 4:at + 8], "little")
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            chunk = view[at:at + CHUNK]
            parts.append(frame.decompress(chunk))
            at += len(chunk)
        at -= len(frame.unused_data)
        record = b"".join(parts)
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        revisit = fields["WARC-Type"] == "revisit"
        if not revisit and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"{fields['WARC-Record-ID']}: the payload doesn't match its digest")
        name = fields["WARC-Record-ID"].strip("<>").removeprefix(URN)
        refers_to = fields.get("WARC-Refers-To")
        yield {"id": name or None, "url": fields.get("WARC-Target-URI"),
               "record_type": fields["WARC-Type"],
               "refers_to": refers_to and refers_to.strip("<>").removeprefix(URN),
               "payload_bytes": int(fields["X-Payload-Length"]) if revisit else len(payload),
               "payload_digest": digest, "payload": None if revisit else payload}


def read_archives(spark, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives under ``path``.

    Revisits have the length and digest of the payload they refer to, and no payload.
    """
    names = [field.split()[0] for field in RECORD.split(", ")]
    kinds = pa.schema([(name, pa.int64() if name == "payload_bytes" else
                        pa.binary() if name == "payload" else pa.string()) for name in names])

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows = []
                for record in records_of(archive.as_py()):
                    rows.append(record if with_payload else record | {"payload": None})
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInArrow(parse, RECORD))
