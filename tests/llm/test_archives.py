"""Archives give back what was written, in frames that stand alone."""

import base64
import glob
import hashlib

import pytest
import zstandard

from tablewright.llm.archives import parse_archive, read_archives, write_archives
from tablewright.session import work_dir

SCHEMA = "page_id long, url string, html string, digest int, first string"


def archived(spark, rows, **options):
    path = work_dir(spark, "tests/archives", fresh=True)
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), path, **options)
    return path, {r.page_id: r for r in read_archives(spark, path).collect()}


def test_round_trip_with_revisits(spark):
    texts = {1: "a\r\n\r\nWARC/1.1\r\n", 2: "é\x00\n" * 1000, 3: None, 4: "", 5: "same", 6: "same", 7: "same", 8: "x" * 3_000_000}
    path, got = archived(spark, [(k, f"http://e.org/ {k}", v, 0, None) for k, v in texts.items()])
    assert len(got) == len(texts)
    for key, text in texts.items():
        payload = (text or "").encode()
        r = got[str(key)]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = {3: "4", 5: "7", 6: "7"}.get(key)
        assert (r.record_type, r.refers_to) == (("revisit", first) if first else ("response", None))
        assert r.payload == (None if first else payload)
        assert r.url == f"http://e.org/%20{key}"


def test_short_payloads_can_be_kept_out_of_revisits(spark):
    _, got = archived(spark, [(1, "u", "ab", 0, ""), (2, "u", "ab", 0, ""), (3, "u", "abc", 0, ""), (4, "u", "abc", 0, "")], least_revisit_bytes=3)
    assert {k: r.refers_to for k, r in got.items()} == {"1": None, "2": None, "3": "4", "4": None}


def test_null_and_repeated_keys(spark):
    path, _ = archived(spark, [(None, None, "t", 0, ""), (2, None, "t", 0, ""), (2, None, "t", 0, ""), (None, "u", "v", 0, "")])
    rows = sorted((r.page_id, r.url or "", r.record_type, r.refers_to or "") for r in read_archives(spark, path).collect())
    assert rows == [("", "", "revisit", "2"), ("", "u", "response", ""), ("2", "", "response", ""), ("2", "", "response", "")]


def test_no_pages(spark):
    assert archived(spark, [])[1] == {}


def test_archives_start_with_the_dictionary_and_show_damage(spark):
    rows = [(k, f"http://e.org/{k}", f"<html><body><p>Page {k} says {k * 7919} words</p></body></html>" * 5, 0, "") for k in range(900)]
    path, got = archived(spark, rows)
    assert len(got) == 900
    for file in glob.glob(path.removeprefix("file://") + "/part-*"):
        with open(file, "rb") as f:
            content = f.read()
        assert content[:4] == (0x184D2A5D).to_bytes(4, "little")
        size = int.from_bytes(content[4:8], "little")
        dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + size])
        assert dictionary.dict_id()
        # The first record is a frame of its own.
        record = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj().decompress(content[8 + size :])
        assert record.startswith(b"WARC/1.1\r\n") and record.count(b"WARC/1.1") == 1
    damaged = bytearray(content)
    damaged[-12] ^= 1  # in the last record's checksum
    with pytest.raises((zstandard.ZstdError, ValueError)):
        list(parse_archive(bytes(damaged)))
