import glob
import hashlib
import random

import zstandard

from riskframe.llm.warc import DICTIONARY_MAGIC, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, digest string, payload int"


def test_round_trip_with_revisits(spark):
    pick = random.Random(6)
    long, short = "<p>é" + "same " * 40, "<p>short"
    pages = {i: "<html>" + " ".join(f"w{pick.randrange(50)}" for _ in range(60)) for i in range(300)}
    pages |= {1000: long, 400: long, 900: long, 1001: short, 401: short, 402: None, 403: "",
              404: "a\r\n\r\nb", 405: "x" * 3_000_000}
    rows = [(i, None if i == 404 else f"http://example.org/{i}?q=é \r\n x", html, "x", 1)
            for i, html in pages.items()]
    path = write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), archive_bytes=20_000)
    found = {int(r.id): r for r in read_archives(spark, path).collect()}
    assert found.keys() == pages.keys()
    for page_id, html in pages.items():
        row, payload = found[page_id], (html or "").encode()
        refers = {900: "400", 1000: "400"}.get(page_id)
        assert (row.record_type, row.refers_to) == ("revisit" if refers else "response", refers)
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == hashlib.sha256(payload).hexdigest()
        assert row.payload == (None if refers else payload)
    assert found[404].url is None and found[405].url == "http://example.org/405?q=é x"


def test_archives_are_plain_zstandard_files(spark):
    """A reader that knows nothing of Spark opens them with the leading dictionary."""
    rows = [(i, "u", f"<html><body>page number {i} of the site</body>", "x", 1) for i in range(500)]
    path = write_archives(spark.createDataFrame(rows, SCHEMA).coalesce(1))
    (file,) = glob.glob(path.removeprefix("file:") + "/part-*")
    data = open(file, "rb").read()
    assert data[:4] == DICTIONARY_MAGIC
    size = int.from_bytes(data[4:8], "little")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size]))
    text = reader.stream_reader(data[8 + size:], read_across_frames=True).read()
    assert text.count(b"WARC/1.1\r\n") == 500
    plain = sum(len(zstandard.compress(b"WARC/1.1" + part)) for part in text.split(b"WARC/1.1")[1:])
    assert len(data) - size < plain / 2


def test_repeated_rows_null_ids_and_empty_table(spark):
    page = "<p>" + "text " * 50
    rows = [(5, "u", page, "x", 1), (5, "u", page, "x", 1), (None, "u", page, "x", 1)]
    pages = spark.createDataFrame(rows, SCHEMA)
    found = sorted((str(r.id), r.record_type, r.refers_to)
                   for r in read_archives(spark, write_archives(pages)).collect())
    assert found == [("5", "response", None), ("5", "response", None), ("None", "revisit", "5")]
    assert read_archives(spark, write_archives(pages.limit(0))).count() == 0
