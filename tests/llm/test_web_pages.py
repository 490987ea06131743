"""URL rules against plain Python, and archives that were left behind or written by others."""

from __future__ import annotations

import gzip
import random
import shutil
from pathlib import Path

from varcove.llm import url_rules, warc
from varcove.workspace import new_run_folder


def judged(url: str | None) -> tuple[str, str, str | None, str]:
    rest = (url or "").partition("://")[2]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].partition("?")[0].partition("#")[0]
    fits = [r for r in url_rules.DEFAULT_RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    if not fits:
        return host, path, None, "allow"
    best = max(fits, key=lambda r: len(r[0] + r[1]))
    return host, path, best[0] + best[1], best[2]


def test_random_urls_equal_plain_python(spark):
    pick = random.Random(9)
    parts = ["http", "://", "://", "/", "/", "?", "#", "example.org", "Example.ORG", "www.", "x.com", "com", "org", "de/", "fr/", "/de/", "/fr/1", "/es/", "/en/", "en/1", "1", ".", "u=", "\n", "É"]
    urls = ["".join(pick.choices(parts, k=pick.randrange(1, 12))) for _ in range(2000)]
    urls += ["http://" + "".join(pick.choices(parts[7:], k=pick.randrange(1, 8))) for _ in range(2000)]
    urls += ["http://a.com?u=http://b.com/de/1", "http://a.com#http://b.com/de/1", "", None, None, "http://x.com/de/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.DEFAULT_RULES, "host string, path string, verdict string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules).collect()}
    assert len(got) == len(urls)
    assert {i: judged(u) for i, u in enumerate(urls)} == got
    no_rules = url_rules.judge_urls(pages.limit(3), rules.limit(0), otherwise="block").collect()
    assert [(r["rule"], r["verdict"]) for r in no_rules] == [(None, "block")] * 3
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_files_of_failed_tasks_are_not_read(spark):
    folder = new_run_folder(spark, "warc-test")
    pages = spark.createDataFrame([(i, "http://a.org", f"text {i % 3}") for i in range(40)] + [(None, None, None)], "page_id long, url string, html string")
    warc.write_warc(pages, folder)
    local = Path(folder.removeprefix("file:"))
    for left_behind in list(local.glob("*.warc.gz")):
        shutil.copy(left_behind, left_behind.with_name("x" + left_behind.name))
    assert warc.read_warc(spark, folder).count() == 41
    empty = new_run_folder(spark, "warc-test")
    warc.write_warc(pages.limit(0), empty)
    assert warc.read_warc(spark, empty).count() == 0


def test_archives_of_other_writers(spark, scratch):
    # Made up for the test, in the forms that crawlers write.
    page = b"<html>hello</html>"
    answer = b"HTTP/1.1 200 OK\r\ncontent-type: text/html\r\n\r\n" + page
    ask = b"GET / HTTP/1.1\r\nHost: a.org\r\n\r\n"
    records = [
        ("warcinfo", "application/warc-fields", b"software: none\r\n", "info"), ("request", "application/http; msgtype=request", ask, "ask"),
        ("response", "application/http; msgtype=response", answer, "page"), ("metadata", "application/warc-fields", b"", "about"),
        ("resource", "text/plain", b"plain text", "file"),
    ]
    with open(scratch / "other.warc.gz", "wb") as file:
        for kind, content, block, name in records:
            head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{name}>\r\nContent-Type: {content}\r\nContent-Length: {len(block)}\r\n\r\n"
            file.write(gzip.compress(head.encode() + block + b"\r\n\r\n"))
    rows = {r["record_type"]: r for r in warc.read_warc(spark, str(scratch)).collect()}
    assert {k: bytes(r["payload"]) for k, r in rows.items()} == {
        "warcinfo": b"software: none\r\n", "request": b"", "response": page, "metadata": b"", "resource": b"plain text",
    }
    assert rows["response"]["record_id"] == "<urn:uuid:page>" and rows["response"]["page_id"] is None
    assert warc.read_warc(spark, str(scratch), payload=False).where("record_type = 'response'").first()["payload_bytes"] == len(page)
