from pyspark.sql import functions as F

from roomledger.llm import archive


def test_records_fill_files_without_gaps(spark):
    rows = [(i, f"http://h/{i} x", "é" * (i % 7) * 50) for i in range(200)] + [(None, None, None), (3, None, ""), (3, None, "")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, offset string")
    records = archive.warc_records(pages, file_records=50).orderBy("file", "offset").collect()
    assert len(records) == len(rows) and len({r.file for r in records}) > 2
    for a, b in zip(records, records[1:]):
        assert b.offset == (a.offset + a.length if a.file == b.file else 0)
    head, _, body = bytes(next(r.record for r in records if r.page_id == 5)).partition(b"\r\n\r\n")
    assert head.startswith(b"WARC/1.1\r\n") and int(head.rpartition(b"Content-Length: ")[2]) == len(body) - 4


def test_audit_finds_exactly_the_damage(spark):
    # Records and their damage are made up for this test.
    data = {(f, o * 5000): f"record {f} {o}" for f in range(3) for o in range(600)}
    other = dict(data)
    other[1, 5000] = "altered"
    del other[2, 599 * 5000]
    other[0, 600 * 5000] = "added"
    frame = lambda d: archive.record_digests(spark.createDataFrame([(*k, 5000, v.encode()) for k, v in d.items()], "file long, offset long, length long, record binary"))
    got = {(r.file, r.offset): r.status for r in archive.audit(frame(data), frame(other)).collect()}
    assert got == {(1, 5000): "changed", (2, 599 * 5000): "missing", (0, 600 * 5000): "extra"}
    assert archive.audit(frame(data), frame(data)).count() == 0
    assert archive.audit(frame(data).where(F.lit(False)), frame(data).where(F.lit(False))).count() == 0
    assert archive.audit(frame(data).where(F.lit(False)), frame(data)).where("status = 'extra'").count() == len(data)
