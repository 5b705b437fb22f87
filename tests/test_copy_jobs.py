"""Copies of web files, read back. The host and its files are made up for the test."""

import io

import pytest
from lakeshore.sources import web
from lakeshore.sources.fs import write_file

FILES = {
    "http://host.test/a.csv": b'id,note\n1,"two\nlines"\n2,""\n3,\n',
    "http://host.test/b.tsv": b"id\tnote\n4\tx,y\n",
}


def fetch(url):
    return FILES[url]


class LongFile(io.RawIOBase):
    """A made-up file of many lines that is never held as a whole; it may break off."""

    def __init__(self, lines, breaks=False):
        self.left, self.breaks, self.most = lines, breaks, 0

    def readable(self):
        return True

    def readinto(self, buffer):
        self.most = max(self.most, len(buffer))
        if not self.left:
            if self.breaks:
                raise ConnectionResetError
            return 0
        line = f"{self.left},x\n".encode()
        self.left -= 1
        buffer[:len(line)] = line
        return len(line)


def test_files_pass_through_record_by_record(tmp_path):
    source = LongFile(200_000)
    lines = web.QuotedCsv(source, "long.csv")
    write_file(str(tmp_path / "out.csv"), lines)
    assert lines.rows == 199_999 and source.most < 1 << 20
    assert (tmp_path / "out.csv").read_text().count("\n") == 200_000
