"""Asset links of stored pages over time, compared with a reading of the same pages by Python's HTML parser."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from html.parser import HTMLParser
from urllib.parse import urljoin

from sigaudit.operators import crawl
from sigaudit.plans import crawl_jobs
from sigaudit.sources.tables import read_table

PAGES = "page_id long, psre_name string, base_url string, captured_at timestamp, html string"
BASE = "https://ca.example/docs/"


class Anchors(HTMLParser):
    def __init__(self, page):
        super().__init__()
        self.hrefs = []
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.hrefs += [value for name, value in attrs[:] if name == "href" and value]


def links_of(base: str, page: str) -> set[str]:
    return {urljoin(base, h.strip()) for h in Anchors(page).hrefs if any(m in h for m in crawl.ASSET_MARKERS)}


def brute_force_periods(rows) -> set[tuple]:
    captures = defaultdict(lambda: defaultdict(set))
    for r in rows:
        if r["html"] is not None:
            captures[r["psre_name"], r["base_url"]][r["captured_at"]] |= links_of(r["base_url"], r["html"])
    periods = set()
    for page, by_time in captures.items():
        open_since = {}
        for at in sorted(by_time):
            for url in [u for u in open_since if u not in by_time[at]]:
                periods.add((*page, url, open_since.pop(url), at))
            for url in by_time[at]:
                open_since.setdefault(url, at)
        periods |= {(*page, url, since, None) for url, since in open_since.items()}
    return periods


def at(hour: int) -> dt.datetime:
    return dt.datetime(2024, 5, 1, hour)


def test_periods_of_a_link_that_goes_and_comes_back(spark):
    link, other = '<a href="root.crt">', "<A HREF='/x/crl.crl?a=1&#38;b=2'>"
    pages = spark.createDataFrame([
        (1, "A", BASE, at(1), link), (2, "A", BASE, at(2), link + link + other), (3, "A", BASE, at(3), None),
        (4, "A", BASE, at(4), other), (5, "A", BASE, at(5), "<p>no links</p>"), (6, "A", BASE, at(6), link),
        (7, "A", BASE, at(6), other), (8, "B", BASE, at(2), link), (9, "B", BASE, at(2), link), (10, "C", BASE, at(1), None),
    ], PAGES)
    crt, crl = BASE + "root.crt", "https://ca.example/x/crl.crl?a=1&b=2"
    assert {tuple(r) for r in crawl.published_periods(pages).collect()} == {
        ("A", BASE, crt, at(1), at(4)), ("A", BASE, crl, at(2), at(5)),
        ("A", BASE, crt, at(6), None), ("A", BASE, crl, at(6), None), ("B", BASE, crt, at(2), None)}


def test_periods_equal_brute_force_on_stored_pages(spark, sf001):
    pages = read_table(spark, sf001, "stored_pages")
    found = [tuple(r) for r in crawl_jobs.published_periods_report(spark, sf001).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force_periods(pages.collect())


def test_gaps_count_rows_once_and_ignore_case_of_held_names(spark):
    pages = spark.createDataFrame([
        (1, "Big CA", BASE, at(1), '<a href="Root.crt"><a href="Root.crt"><a href="b.pdf#p"><!-- <a href="c.pdf"> -->'),
        (2, "Big CA", BASE, at(2), '<a data-href="d.pdf" href="Root.crt"><a href="page.html">'),
        (3, "Big CA", BASE, at(3), None)], PAGES)
    manifest = spark.createDataFrame([("bigca_ROOT.crt", False), ("BigCA_b.pdfp", True), ("bigca_root.crt", False)],
                                     "file_name string, is_dir boolean")
    assert {tuple(r) for r in crawl.provider_asset_gaps(pages, manifest, 0).collect()} == {
        ("Big CA", BASE + "Root.crt", "BigCA_Root.crt", True, 2), ("Big CA", BASE + "b.pdf#p", "BigCA_b.pdfp", False, 1)}


def test_gaps_list_every_link_of_the_stored_pages(spark, sf001):
    expected = defaultdict(int)
    for r in read_table(spark, sf001, "stored_pages").collect():
        for url in links_of(r["base_url"], r["html"]) if r["html"] is not None else ():
            expected[r["psre_name"], url] += 1
    found = crawl_jobs.provider_asset_gaps_report(spark, sf001).collect()
    assert {(r["psre_name"], r["url"]): r["pages"] for r in found} == expected and len(found) == len(expected)
