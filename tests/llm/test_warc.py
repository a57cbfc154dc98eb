import glob
import gzip
import hashlib
from collections import defaultdict

from augur.llm.warc import archived_pages, read_archives, read_records, write_archives
from augur.tables import load


def brute_force(pages, least=1000):
    groups = defaultdict(list)
    for page_id, html in pages:
        groups[html or ""].append(page_id)
    out = set()
    for page_id, html in pages:
        data, last = (html or "").encode(), max(groups[html or ""])
        revisit = len(data) >= least and page_id != last
        out.add((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response",
                 last if revisit else None))
    return out


def test_whole_table_round_trip(spark, medium):
    pages = [(r.page_id, r.html) for r in load(spark, medium, "pages").collect()]
    rows = archived_pages(spark, medium).collect()
    assert len(rows) == len(pages) and {tuple(r)[:5] for r in rows} == brute_force(pages)


def test_odd_pages(spark, tmp_path):
    pages = [(1, "x" * 1000), (2, "x" * 1000), (3, "x" * 1000), (4, "y" * 999), (5, "y" * 999), (6, None), (7, ""),
             (8, "é\r\n\r\nWARC/1.1\r\n" * 3), (9, "z" * (17 << 20))]
    df = spark.createDataFrame([(n, "http://a b/é\n" if n % 2 else None, html, n) for n, html in pages],
                               "page_id long, url string, html string, page int")
    write_archives(df, str(tmp_path / "a"), records_per_file=2)
    rows = read_archives(spark, str(tmp_path / "a")).collect()
    assert {(r.page, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == brute_force(pages)
    assert {r.page: bytes(r.payload).decode() for r in rows if r.record_type == "response"} == \
        {n: html or "" for n, html in pages if n not in (1, 2)}
    assert {r.url for r in rows} == {"http://a b/é\n", ""}
    for path in glob.glob(str(tmp_path / "a" / "part-*")):
        with gzip.open(path) as file:
            assert file.read().startswith(b"WARC/1.1\r\n")
    write_archives(df.limit(0), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


def test_damaged_records_do_not_stop_the_reader(spark, tmp_path):
    df = spark.createDataFrame([(n, None, f"page {n} " * 50) for n in range(3)], "page_id long, url string, html string")
    write_archives(df.coalesce(1), str(tmp_path / "a"))
    with open(glob.glob(str(tmp_path / "a" / "part-*"))[0], "rb") as file:
        data = bytearray(file.read())
    second = data.find(b"\x1f\x8b\x08", 1)
    data[second + 40] ^= 0xFF  # corrupted on purpose
    found = list(read_records(bytes(data)))
    assert [r["page"] for r in found if "page" in r] == [0, 2] and any("problem" in r for r in found)
    assert "ends within" in list(read_records(bytes(data[:second - 5])))[0]["problem"]
