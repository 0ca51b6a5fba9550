"""Reading archives that other tools wrote (the record is made up for the test)."""

from __future__ import annotations

import gzip

from stockroom.llm import warc


def test_a_revisit_may_leave_figures_out(spark, tmp_path):
    http = b"HTTP/1.1 304 Not Modified\r\n\r\n"
    head = "WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: %d\r\n\r\n" % len(http)
    with gzip.open(tmp_path / "a.warc.gz", "wb") as archive:
        archive.write(head.encode() + http + b"\r\n\r\n")
    row = warc.read_archives(spark, str(tmp_path)).first()
    assert (row["record_id"], row["record_type"], row["refers_to"], row["payload_bytes"], row["payload_digest"], row["last"]) == ("urn:x:1", "revisit", None, None, None, True)
