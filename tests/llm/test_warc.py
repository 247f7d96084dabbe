"""Archives written, damaged and read back."""

import hashlib

from tidemark.llm import warc

DATE = "2026-01-01T00:00:00Z"


def archive(spark, folder, rows):
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, path string")
    return warc.write_archives(pages, str(folder), "urn:test:", DATE)


def test_round_trip_with_revisits(spark, tmp_path):
    same, big = "é" * 600, "WARC/1.1\r\n\r\n" + "x" * 3_000_000
    rows = [(1, "http://a/", same, "p"), (2, None, same, None), (3, "http://b/é \r\nX: y", same, ""), (4, "", "short", ""),
            (5, "u", "short", ""), (6, "u", None, ""), (7, "u", "", ""), (8, "u", big, "")]
    read = {r.record_id: r for r in warc.read_archives(archive(spark, tmp_path, rows)).collect()}
    assert len(read) == len(rows)
    for page, _, html, _ in rows:
        r, data = read[f"urn:test:{page}"], (html or "").encode()
        assert (r.payload_bytes, r.payload_sha1) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "urn:test:3") if page in (1, 2) else ("response", None))
        assert r.record_type == "revisit" or bytes(r.payload) == data


def test_long_ids_stay_exact_beside_a_null_and_repeated_rows(spark, tmp_path):
    big, page = (1 << 53) + 1, "z" * 1500
    rows = [(None, "u", page, ""), *[(big, "u", page, "")] * 3, (big + 1, "u", page, ""), (big, "u", "other " * 300, "")]
    read = warc.read_archives(archive(spark, tmp_path, rows)).collect()
    assert sorted((r.record_id, r.record_type, r.refers_to or "") for r in read) == sorted(
        [("urn:test:", "response", ""), *[(f"urn:test:{big}", "revisit", f"urn:test:{big + 1}")] * 3,
         (f"urn:test:{big + 1}", "response", ""), (f"urn:test:{big}", "response", "")])


def test_later_records_are_salvaged_and_gaps_logged(spark, tmp_path):
    # The damage below is made up for the test.
    parts = [warc.record(f"r{i}", "http://a/", f"page {i} ".encode() * 40, None, DATE) for i in range(6)]
    packed = [warc.zlib.compressobj(6, 8, 31) for _ in parts]
    packed = [c.compress(p) + c.flush() for c, p in zip(packed, parts)]
    broken = packed[2][:60] + b"\0\0\0" + packed[2][63:]
    (tmp_path / "a.warc.gz").write_bytes(b"".join([b"junk", *packed[:2], broken, packed[3], packed[4][:50], packed[5]]))
    plain = parts[1].replace(b"page 1", b"page X", 1)
    (tmp_path / "b.warc").write_bytes(b"".join([parts[0], plain, parts[2], b"rest"]))
    archives = warc.list_archives(spark, str(tmp_path))
    for split in (64, 1 << 20):
        read = warc.read_archives(archives, split)
        found = sorted((r.path[-1], r.record_id) for r in read.collect())
        assert found == [("c", "r0"), ("c", "r2"), ("z", "r0"), ("z", "r1"), ("z", "r3"), ("z", "r5")]
    lost = sorted((r.path[-1], r.end - r.start) for r in warc.gaps(read, archives).collect())
    assert lost == sorted([("c", 4), ("c", len(plain)), ("z", 4), ("z", len(broken)), ("z", 50)])


def test_gaps_of_archives_with_one_name(spark, tmp_path):
    # The damage below is made up for the test.
    sound = warc.record("r", "http://a/", b"page " * 40, None, DATE)
    for folder, data in (("a", sound), ("b", sound.replace(b"page", b"pale", 1))):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "part.warc").write_bytes(data)
    archives = warc.list_archives(spark, str(tmp_path))
    lost = [(r.path.split("/")[-2], r.start, r.end) for r in warc.gaps(warc.read_archives(archives), archives).collect()]
    assert lost == [("b", 0, len(sound))]


def test_no_pages(spark, tmp_path):
    assert warc.read_archives(archive(spark, tmp_path, [])).collect() == []
