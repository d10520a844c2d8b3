"""Page extraction: rendered directory pages round-trip to their records, and cut-off or odd pages follow the
closed-element, empty-cell and last-key rules. All pages here are made up for the tests."""

from __future__ import annotations

import html
import os

from permit_analytics.operators import extract
from permit_analytics.sources.tables import CRAWL_PAGES, Tables
from tests.builders import frame
from tests.conftest import data_root

LISTING_URL = "https://directory.example/search/x/general-contractors?page={}"
PROFILE_URL = "https://directory.example/contractor/{}"
PERMIT_URL = "https://permits.example/PermitReport/PcisPermitDetail?id1={}&id2={}&id3={}"


def pages(spark, items: list[tuple[int, str, str]]):
    import datetime as dt
    return frame(spark, CRAWL_PAGES, [dict(page_id=i, url=u, fetched_at=dt.datetime(2020, 5, 1), html=h)
                                      for i, u, h in items])


def card(name: str, score: int, labels: list[str], link: str) -> str:
    label = f"Score: {score}" if score >= 0 else "Unrated"
    stats = "".join(f'<div class="project-stat-item-label">{html.escape(x)}</div>' for x in labels)
    return (f'<div class="contractor-details"><a class="contractor-name-link" href="{html.escape(link)}">'
            f'<div itemprop="name"> {html.escape(name)} </div></a><div class="bz-score-label">{label}</div>'
            f'<div class="project-stats">{stats}</div></div>')


def test_listings_round_trip(spark):
    source = Tables(spark, os.path.join(data_root(), "odd")).listings.orderBy("listing_no").collect()
    cards = [card(r["name"].strip(), r["bz_score"], [x for x in r["projects"].split(" & ") if x], r["link"])
             for r in source]
    page = "<html><body>" + "".join(cards) + "</body></html>"
    got = extract.extract_listings(pages(spark, [(1, LISTING_URL.format(1), page)])).orderBy("position").collect()
    assert [(r["name"], r["bz_score"], r["projects"], r["link"]) for r in got] == [
        (r["name"].strip(), r["bz_score"] if r["bz_score"] >= 0 else -1, r["projects"], r["link"]) for r in source]


def test_cut_off_listing_page_keeps_closed_cards(spark):
    page = ('<div class="contractor-details-header">Results</div>' + card("A & B, Inc", 12, [], "l1")
            + card("C", -1, ["1 New homes"], "l2") + '<div class="contractor-details"><div itemprop="name">D</div>')
    got = extract.extract_listings(pages(spark, [(5, LISTING_URL.format(2), page)])).orderBy("position").collect()
    assert [(r["position"], r["name"], r["bz_score"], r["projects"], r["link"]) for r in got] == [
        (0, "A & B, Inc", 12, "", "l1"), (1, "C", -1, "1 New homes & ", "l2")]


def profile_page() -> str:
    return ('<table class="bz-info-table"><tr><td> License # </td><td> 123456 </td></tr>'
            '<tr><td>Status</td><td>Inactive</td></tr><tr><td>Only one cell</td></tr></table>'
            '<table class="bz-info-table"><tr><td>Status</td><td> Active </td></tr>'
            '<tr><td>Unknown key</td><td>x</td></tr></table>'
            '<span class="badge-text-value">1</span><span class="badge-text-value">1.2K</span>'
            '<span class="contractor-rating-review-count"> 14 </span>'
            '<table class="bar-graph-set"><tr><td><span class="bar-graph-fill-text">3 projects</span></td>'
            '<td><span class="bar-graph-right-text">2019</span></td></tr>'
            '<tr><td><span class="bar-graph-fill-text">1 project</span></td>'
            '<td><span class="bar-graph-right-text">2019</span></td></tr>'
            '<tr><td></td><td><span class="bar-graph-right-text">&lt; $5k</span></td></tr></table>')


def test_profile_rules(spark):
    df = pages(spark, [(7, PROFILE_URL.format("a-1"), profile_page())])
    parsed = extract.parse_profile_pages(df)
    attrs = {r["key"]: r["value"] for r in extract.extract_profile_attributes(parsed).collect()}
    assert attrs == {"License #": "123456", "Status": "Active", "Unknown key": "x"}
    rating = extract.extract_profile_rating(parsed).collect()[0]
    assert (rating["numb_permits"], rating["numb_revs"], rating["rate"]) == ("1.2K", 0, -1.0)
    bars = [(r["position"], r["label"], r["value"]) for r in
            extract.extract_profile_activity(parsed).orderBy("position").collect()]
    assert bars == [(0, "2019", "3 projects"), (1, "2019", "1 project"), (2, "< $5k", None)]
    profile = extract.extract_profiles(parsed).collect()[0]
    assert (profile["license_no"], profile["status"], profile["projects_2019"], profile["cost_under_5k"],
            profile["link"]) == (123456, "Active", "1 project", None, PROFILE_URL.format("a-1"))


def permit_page(tables: int, cut: bool = False) -> str:
    items = "".join(f"<dt>f{i}</dt><dd> item {i} </dd>" for i in range(1, 8))
    status = ('<table class="table table-details"><thead><tr><th>Action</th></tr></thead><tbody>'
              '<tr><td> Submitted </td><td>1/2/2019</td><td>Someone</td></tr>'
              '<tr><td>Issued</td><td> </td><td>Other</td></tr></tbody></table>')
    checks = ('<table class="table table-details"><tbody><tr><td>Framing</td><td></td><td>Approved</td>'
              '<td>Inspector A</td></tr></tbody></table>')
    body = f'<dl class="dl-horizontal xs-datalist">{items}</dl>' + (status if tables >= 1 else "") + (
        checks if tables >= 2 else "")
    if cut:
        body = body[: body.rindex("</table>")]
    return f"<html><body>{body}</body></html>"


def test_permit_page_rules(spark):
    df = pages(spark, [(1, PERMIT_URL.format("19016", "10000", "0000001"), permit_page(2)),
                       (2, PERMIT_URL.format("19016", "10000", "0000002"), permit_page(2, cut=True)),
                       (3, PERMIT_URL.format("19016", "10000", "0000003"), permit_page(0))])
    parsed = extract.parse_permit_pages(df)
    status = [tuple(r) for r in extract.extract_status_history(parsed).filter("page_id = 1")
              .orderBy("position").select("permit_id", "position", "action", "date", "person").collect()]
    assert status == [("19016-10000-0000001", 0, "Submitted", "1/2/2019", "Someone"),
                      ("19016-10000-0000001", 1, "Issued", "Other", None)]
    checks = [tuple(r) for r in extract.extract_inspection_history(parsed).orderBy("page_id", "position")
              .select("page_id", "section", "date", "status", "inspector").collect()]
    assert checks == [(1, "Framing", "Approved", "Inspector A", None),
                      (2, "Submitted", "1/2/2019", "Someone", None), (2, "Issued", "Other", None, None)]
    outcomes = {r["page_id"]: (r["status_rows"], r["inspection_rows"], r["has_description"], r["error"])
                for r in extract.permit_page_outcomes(parsed).collect()}
    assert outcomes == {1: (2, 1, True, None), 2: (2, 2, True, None), 3: (0, 0, True, "no_table")}
    desc = {r["page_id"]: r["full_description"] for r in extract.extract_full_descriptions(parsed).collect()}
    assert desc == {1: "item 7", 2: "item 7", 3: "item 7"}
