"""Reports over small hand-built captures (all pages, hosts and texts are made up for the tests)."""

from datetime import datetime

import pytest

from callboard.plans import listings as L
from callboard.plans import springer as S

SPR = "https://link.sprhub.example"
SNAP = "page_id bigint, url string, html string, status int, error string, fetched_at timestamp"
LIST = SNAP + ", search_id bigint, page_no int"


def t(day):
    return datetime(2026, 3, day)


def snapshots(spark, rows):
    return spark.createDataFrame([(i + 1, u, h, s, None, f) for i, (u, h, s, f) in enumerate(rows)], SNAP)


HOME = (
    '<h1 class="app-journal-masthead__title"> Journal A </h1>'
    '<ul data-test="updates">'
    '<li class="c-list-bullets"><a class="app-card-highlight__heading-link" href="/u/1">Special Issue: Graphs</a>'
    '<div class="app-card-highlight__text">Submission deadline: 31 March 2025 Guest Editors: X</div></li>'
    '<li class="c-list-bullets"><a class="app-card-highlight__heading-link" href="/u/2">News</a></li>'
    '<li class="c-list-bullets"><a class="app-card-highlight__heading-link">CFP without link</a></li>'
    '<li class="c-list-bullets"><a class="app-card-highlight__heading-link" href="https://o.example/3">xCFPx</a>'
    '<div class="app-card-highlight__text">SUBMISSION DEADLINE: 1 May</div></li>'
    "</ul>"
    '<ul data-test="updates"><li class="c-list-bullets"><a class="app-card-highlight__heading-link" href="/u/9">'
    "Call for papers second section</a></li></ul>"
)


def test_seed_report_uses_current_capture_repeats_and_quarantine(spark):
    j1, j2 = SPR + "/journal/1", SPR + "/journal/2"
    snap = snapshots(
        spark,
        [
            (j1, "<p>old</p>", 200, t(1)),
            (j1, HOME, 200, t(2)),
            (j2, HOME, 200, t(1)),
            (j2, None, 503, t(3)),
        ],
    )
    wl = spark.createDataFrame([(0, j1), (1, "  "), (2, j1 + " "), (3, j2)], "line_no bigint, url string")
    rows = S.springer_seed_cfps(wl, snap).orderBy("line_no", "card_pos").collect()
    assert [(r.line_no, r.card_pos) for r in rows] == [(0, 1), (0, 4), (2, 1), (2, 4)]
    first = rows[0]
    assert (first.journal, first.title, first.link) == ("Journal A", "Special Issue: Graphs", SPR + "/u/1")
    assert (first.deadline, first.deadline_status) == ("31 March 2025", "ok")
    assert rows[1].link == "https://o.example/3"
    assert rows[1].deadline_status == "no_marker"
    q = S.seed_quarantine(wl, snap).collect()
    assert [(r.page_url, r.card_pos) for r in q] == [(j1, 3)]


def listing(cards):
    return "".join(
        f'<li class="app-card-open"><h3 class="app-card-open__heading"><a href="{h}">{n}</a></h3></li>' for n, h in cards
    )


def test_search_report_follows_cut_dedups_and_summarises(spark):
    search = spark.createDataFrame(
        [(7, SPR + "/search", [("q", "a b")], 4, t(1))],
        "search_id bigint, base_url string, facets array<struct<name:string,value:string>>, max_pages int, created_at timestamp",
    )
    base = SPR + "/search?q=a+b&page="
    lst = spark.createDataFrame(
        [
            (1, base + "1", listing([("Journal A", "/journal/1"), ("Journal B", "/journal/2")]), 200, None, t(1), 7, 1),
            (2, base + "2", listing([("Journal B", "/journal/2")]), 200, None, t(1), 7, 2),
            (3, base + "3", "<p>no cards</p>", 200, None, t(1), 7, 3),
            (4, base + "4", listing([("Journal C", "/journal/3")]), 200, None, t(1), 7, 4),
        ],
        LIST,
    )
    button = '<a data-test="view-all-updates-button" href="{}">All</a>'
    upd1 = (
        '<article class="app-card-highlight"><a class="app-card-highlight__heading-link" href="/u/2">CFP: Streams</a></article>'
        '<article class="app-card-highlight"><a class="app-card-highlight__heading-link" href="/u/5">News</a>'
        '<div class="app-card-highlight__text">Submissions due: 2 June 2025</div></article>'
    )
    upd2 = (
        '<article class="app-card-highlight"><a class="app-card-highlight__heading-link" href="/u/5">Special issue: Y</a>'
        '<div class="app-card-highlight__text">Read more</div></article>'
        '<article class="app-card-highlight"><a class="app-card-highlight__heading-link" href="/u/2">CFP again</a></article>'
    )
    detail = (
        '<div class="app-page-content">Submission system closes: 1 May 2025</div><ul class="c-list-bullets"></ul>'
        '<div class="c-list-bullets app-content-page app-coremedia-content-page"><p>Scope.</p><p>Topics.</p></div>'
    )
    snap = snapshots(
        spark,
        [
            (SPR + "/journal/1", button.format("/journal/1/updates"), 200, t(1)),
            (SPR + "/journal/2", button.format("/journal/2/updates"), 200, t(1)),
            (SPR + "/journal/3", button.format("/journal/3/updates"), 200, t(1)),
            (SPR + "/journal/1/updates", upd1, 200, t(1)),
            (SPR + "/journal/2/updates", upd2, 200, t(1)),
            (SPR + "/u/2", detail, 200, t(1)),
        ],
    )
    cut = S.pagination_cutoff(search, lst).first()
    assert (cut.kept_pages, cut.stop_page, cut.stop_reason, cut.ignored_with_cards) == (2, 3, "empty", 1)
    rows = {r.link: r for r in S.springer_search_cfps(search, lst, snap).collect()}
    assert set(rows) == {SPR + "/u/2", SPR + "/u/5"}
    a = rows[SPR + "/u/2"]
    assert (a.page_no, a.journal_pos, a.card_pos, a.journal) == (1, 1, 1, "Journal A")
    assert (a.deadline, a.deadline_status) == ("1 May 2025", "ok")
    assert (a.summary, a.summary_status) == ("Scope. Topics.", "ok")
    b = rows[SPR + "/u/5"]
    assert (b.journal, b.title) == ("Journal B", "Special issue: Y")
    assert b.deadline_status == "no_marker"
    assert (b.summary, b.summary_status) == ("Resumo não disponível", "fetch_error")
    visits = {r.link: r.visits for r in S.first_seen_updates(search, lst, snap).collect()}
    assert visits == {SPR + "/u/2": 3, SPR + "/u/5": 2}


SCI = "https://www.scidirect.example"


def test_scidirect_report_keeps_cards_without_detail(spark):
    card = (
        '<li class="publication"><a class="anchor" href="/special-issue/3/x"><span class="anchor-text">Edge AI</span></a>'
        '<p class="publication-text">Journal B • Impact Factor 3.1</p>'
        '<div class="text-s">Submission deadline: <strong>30 June 2025</strong></div></li>'
        '<li class="publication"><span class="anchor-text"></span></li>'
    )
    lst = spark.createDataFrame([(1, SCI + "/browse?x=1&page=1", card, 200, None, t(1), 1, 1)], LIST)
    snap = snapshots(
        spark, [(SCI + "/special-issue/3/x", '<div class="cfp-item"><p>Guest editors: X</p><p>Scope.</p></div>', 200, t(1))]
    )
    rows = L.elsevier_cfps(lst, snap).orderBy("card_pos").collect()
    assert (rows[0].title, rows[0].journal, rows[0].deadline) == ("Edge AI", "Journal B", "30 June 2025")
    assert (rows[0].summary, rows[0].summary_status) == ("Scope.", "ok")
    assert (rows[1].title, rows[1].link, rows[1].summary) == ("", "Link não encontrado", "Resumo não encontrado")
    snap2 = snapshots(spark, [(SCI + "/special-issue/3/x", None, 404, t(1))])
    assert L.elsevier_cfps(lst, snap2).orderBy("card_pos").first().summary_status == "fetch_error"


def test_compsoc_onlinelib_and_bdpress_reports(spark):
    ieee = (
        '<div class="callForPaperPostContainer" data-callforpaper-type="journal">'
        '<div class="callForPaperPostTitle"><a href="https://example.org/4">Vision</a></div>'
        '<div class="callForPaperPostSummary">A <b>new</b> topic</div>'
        '<span class="callForPaperPostNominationDeadline">Due: 2 July 2025</span></div>'
        '<div class="callForPaperPostContainer"><div class="callForPaperPostTitle"><a>No href</a></div></div>'
        '<div class="callForPaperPostContainer"><div class="callForPaperPostSummary"></div></div>'
    )
    wiley = (
        '<li class="search__item"><h3 class="meta__title"><a href="/toc/5">Robotics</a></h3>'
        '<a href="/journal/c">Journal C</a><p class="volume-issue">Volume 4, Issue 2</p></li>'
        '<li class="search__item"><a href="/x">only one</a></li>'
    )
    lst = spark.createDataFrame(
        [
            (1, "https://www.compsoc.example/cfp?page=1", ieee, 200, None, t(1), 2, 1),
            (2, "https://onlinelib.example/action/doSearch?startPage={}&page=1", wiley, 200, None, t(1), 3, 1),
        ],
        LIST,
    )
    rows = L.ieee_cfps(lst).orderBy("card_pos").collect()
    assert [(r.card_pos, r.call_type, r.title, r.link, r.summary, r.deadline) for r in rows] == [
        (1, "journal", "Vision", "https://example.org/4", "Anewtopic", "Due: 2 July 2025"),
        (3, "No type", "No title", "No link", "", "No deadline"),
    ]
    assert [r.card_pos for r in L.ieee_quarantine(lst).collect()] == [2]
    w = L.wiley_issues(lst).orderBy("card_pos").collect()
    assert (w[0].journal, w[0].title, w[0].link, w[0].details) == (
        "Journal C",
        "Robotics",
        "https://onlinelib.example/toc/5",
        "Volume 4, Issue 2",
    )
    assert (w[1].journal, w[1].title, w[1].link) == ("Revista não encontrada", "Título não encontrado", "Link não encontrado")
    bd = (
        '<div id="open+special+issues"><p>Intro.</p>'
        '<p><a class="is-external" href="https://example.org/6">Lakes</a> <em>Deadline: 3 August 2025</em></p>'
        '<p><a class="is-external">No href</a></p><p><a class="is-external" href="https://example.org/7">Rivers</a></p></div>'
    )
    snap = snapshots(spark, [("https://www.bdpress.example/journals/big-data", bd, 200, t(1))])
    items = L.bigdata_special_issues(snap).orderBy("item_pos").collect()
    assert [(r.item_pos, r.title, r.deadline) for r in items] == [
        (1, "Lakes", "Deadline: 3 August 2025"),
        (3, "Rivers", "No deadline"),
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_reports_do_not_depend_on_partitioning(spark, partitions):
    j1 = SPR + "/journal/1"
    rows = [(j1, HOME, 200, t(d)) for d in range(1, 6)]
    snap = snapshots(spark, rows).repartition(partitions)
    wl = spark.createDataFrame([(0, j1)], "line_no bigint, url string")
    assert S.springer_seed_cfps(wl, snap).count() == 2
