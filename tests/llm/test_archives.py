from spendlens.llm import archives


def test_reads_both_versions_of_arc():
    body = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n<p>one</p>\n"
    one = b"1 0 Org\nURL IP-address Archive-date Content-type Archive-length\n\n"
    two = b"2 0 Org\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n\n"
    for about, more in ((one, b""), (two, b"200 abc - 12 f.arc ")):
        data = b"filedesc://f.arc 0.0.0.0 19970101000000 text/plain %d\n%s\n" % (len(about), about)
        data += b"http://a.example/x y 192.0.2.7 19970102030405 text/html %s%d\n%s\n" % (more, len(body), body)
        data += b"dns:a.example 192.0.2.7 19970102 text/dns %s%d\n%s\n" % (more, 3, b"a\nb")
        page, dns = archives.arc_records("f.arc", data)
        assert page[:6] == ("http://a.example/x y", "192.0.2.7", "1997-01-02T03:04:05Z", "text/html",
                            b"HTTP/1.0 200 OK\r\nServer: x", b"<p>one</p>\n")
        assert dns[2] == "1997-01-02T00:00:00Z" and dns[5] == b"a\nb" and page[7] != dns[7]


def test_converts_and_reads_back(spark, tmp_path):
    (tmp_path / "in").mkdir()
    bodies = [b"same", b"", b"same", b"\xff\xfe not text \r\n\r\nWARC/1.0", b"same"]
    records = b"".join(b"http://a.example/%d 192.0.2.7 1997010203040%d text/html %d\n%s\n" % (i, i, len(b), b) for i, b in enumerate(bodies))
    (tmp_path / "in/a.arc").write_bytes(records)
    (tmp_path / "in/empty.arc").write_bytes(b"")
    archives.convert_arc(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    found = {int(r.target[-1]): r for r in archives.read_warc(spark, str(tmp_path / "out")).collect()}
    assert {i: r.record_type for i, r in found.items()} == {0: "revisit", 1: "response", 2: "revisit", 3: "response", 4: "response"}
    assert found[0].refers_to == found[2].refers_to == "http://a.example/4" and found[4].refers_to is None
    assert all(found[i].payload_bytes == len(b) and found[i].digest == archives.digest_of(b) for i, b in enumerate(bodies))
