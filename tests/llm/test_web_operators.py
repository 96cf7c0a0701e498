"""The page archive, URL filter and licence scan on small made-up rows."""

import collections
import hashlib
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from cropcost.llm import licenses, url_filter, web_archive


def test_archive_round_trip(spark, tmp_path):
    long = "é" * 600
    rows = [(1, "http://a", long), (2, "http://b\r\nX: y", long), (3, None, "short"), (4, "c", "short"), (5, "d", None), (5, "d", None)]
    pages, folder = spark.createDataFrame(rows, "page_id bigint, url string, html string"), str(tmp_path / "archive")
    web_archive.write_archive(pages, folder)
    got = collections.Counter(tuple(r) for r in web_archive.read_index(spark, folder).collect())
    want = collections.Counter()
    for i, _, html in rows:
        body = (html or "").encode()
        want[(i, len(body), hashlib.sha1(body).hexdigest(), "revisit" if i == 1 else "response", 2 if i == 1 else None)] += 1
    assert got == want
    for r in web_archive.read_records(spark, folder).collect():
        html = next(h or "" for i, _, h in rows if i == r.page_id).encode()
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        size = int(dict(x.split(b": ", 1) for x in head.split(b"\r\n")[1:] if b": " in x)[b"Content-Length"])
        assert r.payload == html and len(block) == size + 4 and block.endswith(b"\r\n\r\n")
        assert block[:-4].endswith(html if r.page_id != 1 else b"\r\n\r\n")


def test_damaged_archive_fails(spark, tmp_path):
    folder = str(tmp_path / "archive")
    web_archive.write_archive(spark.createDataFrame([(1, "u", "text")], "page_id bigint, url string, html string"), folder)
    spark.createDataFrame([("00", bytearray(b"other"), 1)], "digest string, payload binary, holder bigint").write.mode("append").parquet(f"{folder}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        web_archive._verified(spark, folder).collect()


def test_urls_and_links(spark):
    def links(*hosts):
        return "".join(f'<a class="x" href="https://{h}/">x</a>' for h in hosts)

    rules = [url_filter.Rule("block", "net"), url_filter.Rule("allow", "ok.net", "/en/"), url_filter.Rule("allow", "org", "/fr/")]
    rows = [
        (1, "http://Bad.NET/x?q", None), (2, "http://farm.com/a#b", links("bad.net")), (3, "http://good.org/fr/", links("fine.com", "farm.com")),
        (4, "http://fine.com", ""), (5, "http://www.ok.net/en/1", ""), (6, "http://spam.com/", links("farm.com", "farm.com")),
        (7, None, links("bad.net")), (8, "no scheme", ""), (9, "http://sonnet/", ""),
    ]
    got = url_filter.judge_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string"), rules).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {
        1: ("bad.net", "/x", "net/", "block"), 2: ("farm.com", "/a", None, "block"), 3: ("good.org", "/fr/", "org/fr/", "allow"),
        4: ("fine.com", "", None, "allow"), 5: ("www.ok.net", "/en/1", "ok.net/en/", "allow"), 6: ("spam.com", "/", None, "block"),
        7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("sonnet", "/", None, "allow"),
    }


def test_licenses(spark):
    whole = "MIT License\n\nCopyright (c) 2020 A Made-up Name\n\n" + licenses.LICENSES["MIT"].upper().replace(",", " ")
    rows = [(1, whole), (2, "x\nAll Rights  reserved\nReleased under the MIT licence!"), (3, None), (4, ""), (5, whole + " more")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    known = (licenses.known_texts(spark, t) for t in (licenses.LICENSES, licenses.NOTICES))
    got = {r.doc_id: (r.license, r.notices) for r in licenses.scan_licenses(docs, *known).collect()}
    assert got == {1: ("MIT", []), 2: (None, ["MIT", "all-rights-reserved"]), 3: (None, []), 4: (None, []), 5: (None, [])}


def test_license_texts_in_any_line_breaks(spark):
    def wrapped(paragraph, width):
        return paragraph if re.search(r"(?i)copyright \(c\)|copyright \[", paragraph) else textwrap.fill(paragraph, width)

    rows = [
        (f"{name}/{width}", "Copyright 2020 A Made-up Name\n" + "\n\n".join(wrapped(p, width) for p in re.split(r"\n\s*\n", text)))
        for name, text in licenses.LICENSES.items() for width in (*range(60, 90), 10**6)
    ]
    known = (licenses.known_texts(spark, t) for t in (licenses.LICENSES, licenses.NOTICES))
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string").repartition(8), *known).collect()
    assert {"MIT", "Apache-2.0", "BSD-3-Clause", "ISC", "MPL-2.0", "GPL-3.0"} <= {r.license for r in got}
    assert collections.Counter(r.doc_id.split("/")[0] for r in got if r.license != r.doc_id.split("/")[0]) == {}


def test_distrust_reaches_far_hosts(spark):
    # Made-up hosts, each linking to the next; the last one is blocked.
    rows = [(i, f"http://h{i}.com/", f'<a href="http://h{i + 1}.com/">x</a>') for i in range(12)] + [(12, "http://h12.com/", "")]
    judged = spark.createDataFrame([(f"h{i}.com", "block" if i == 12 else None) for i in range(13)], "host string, verdict string")
    links = url_filter.host_links(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    scores = url_filter.host_scores(judged, links, tolerance=0.5, max_steps=3).collect()
    assert {r.host for r in scores if r.distrust > 0} == {f"h{i}.com" for i in range(12)}


def test_damaged_header_fails(spark, tmp_path):
    folder, other = str(tmp_path / "archive"), str(tmp_path / "other")
    web_archive.write_archive(spark.createDataFrame([(1, "u", "text")], "page_id bigint, url string, html string"), folder)
    headers = spark.read.parquet(f"{folder}/headers")
    headers.withColumn("header", F.lit(b"WARC/1.1 damaged")).write.parquet(other)
    spark.read.parquet(other).write.mode("append").parquet(f"{folder}/headers")
    with pytest.raises(Exception, match="damaged header"):
        web_archive.read_index(spark, folder).collect()
