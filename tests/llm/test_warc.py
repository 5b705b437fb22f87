import base64
import hashlib
import io
import struct
from collections import defaultdict

import pytest
import zstandard

from lakeshore.llm.warc import DICTIONARY_FRAME, archive_pages, read_archive, record_bytes, write_archive
from tests.llm.conftest import by_id

DATE = "2024-01-01T00:00:00Z"

# Made-up pages.
PAGES = {
    1: "<p>one</p>", 2: "<p>one</p>", 3: "", 4: None, 5: "<p>größe\r\n\r\nWARC/1.1\r\n</p>", 6: "<p>long</p>" * 300000, 7: "<p>long</p>" * 300000, 8: "<p>one</p>",
    9: "Content-Length: 5\r\n\r\nabcde",
}


@pytest.fixture(scope="module")
def pages(spark):
    return lambda rows: spark.createDataFrame([(i, f"http://a.example/{i}\r\nX: 1", h, "x") for i, h in rows], "page_id long, url string, html string, content string")


def expected(rows, least):
    first = defaultdict(list)
    for i, html in rows:
        if len((html or "").encode()) >= least:
            first[html or ""].append(i)
    out = {}
    for i, html in rows:
        raw = (html or "").encode()
        keeper = min(first.get(html or "", [i]))
        out[i] = (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(), "response" if keeper == i else "revisit", None if keeper == i else keeper)
    return out


@pytest.mark.parametrize("least", [0, 11])
def test_records_read_back_as_written(pages, least):
    found = by_id(archive_pages(pages(PAGES.items()), DATE, least), "page_id")
    assert {i: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for i, r in found.items()} == expected(PAGES.items(), least)
    assert all(r["html"] == (PAGES[i] or "") for i, r in found.items() if r["record_type"] == "response")
    assert found[1]["url"] == "http://a.example/1 X: 1"


def test_missing_ids_repeated_rows_and_no_rows(pages):
    rows = archive_pages(pages([(None, "a"), (1, "b"), (1, "b"), (2, "a")]), DATE).collect()
    assert sorted((str(r.page_id), r.record_type, r.refers_to) for r in rows) == [("1", "response", None), ("1", "response", None), ("2", "response", None), ("None", "revisit", 2)]
    assert archive_pages(pages([]), DATE).count() == 0


def test_dictionary_leads_the_file_and_serves_every_frame():
    records = [record_bytes(i, f"http://a.example/{i}", (f"<html><body class='page'>{i * 7919}" * 5).encode(), None, DATE) for i in range(2000)]
    out = io.BytesIO()
    write_archive(out, iter(records))
    raw = out.getvalue()
    magic, size = struct.unpack("<II", raw[:8])
    assert magic == DICTIONARY_FRAME and size > 0
    # Any record opens by itself, given the dictionary.
    frames = raw[8 + size:]
    opener = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw[8:8 + size]))
    assert opener.decompress(frames) == records[0]
    assert len(frames) < sum(len(zstandard.compress(r)) for r in records) / 2
    assert [h["WARC-Record-ID"] for h, _ in read_archive(io.BytesIO(raw))] == [f"<urn:page:{i}>" for i in range(2000)]


def test_a_cut_archive_is_an_error():
    out = io.BytesIO()
    write_archive(out, iter([record_bytes(1, None, b"abc" * 1000, None, DATE)] * 3))
    raw = out.getvalue()
    with pytest.raises(ValueError):
        list(read_archive(io.BytesIO(b"\0" * 8 + raw)))
