from pyspark.sql import functions as F

from callboard.functions.deadlines import deadline_after_marker, deadline_date, deadline_from_blocks
from callboard.functions.summaries import budget_count, budget_summary, scidirect_summary, skip_headings, sprhub_summary
from callboard.functions.text import absolute_link, clean_text, form_encode, is_cfp_title, truncate_text
from callboard.profiles import CARD_DEADLINE_MARKERS, SEED_DEADLINE_GATE, SEED_DEADLINE_MARKERS, SPRHUB_SUMMARY_TERMS


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


def test_clean_text_strips_unicode_whitespace_only_at_ends(spark):
    assert one(spark, clean_text("v"), "  a\tb  \n") == "a\tb"


def test_keyword_filter_is_a_lowercase_substring_test(spark):
    df = spark.createDataFrame([("SPECIAL ISSUE",), ("xCFPx",), ("Call for Paper",), (None,)], "v string")
    assert [r[0] for r in df.select(is_cfp_title("v")).collect()] == [True, True, False, False]


def test_absolute_links_pass_through(spark):
    assert one(spark, absolute_link("v", "https://h.example"), "/x") == "https://h.example/x"
    assert one(spark, absolute_link("v", "https://h.example"), "https://o.example/x") == "https://o.example/x"
    assert one(spark, absolute_link("v", "https://h.example"), None) is None


def test_form_encoding(spark):
    assert one(spark, form_encode("v"), 'a b~*-_."Ü') == "a+b~%2A-_.%22%C3%9C"


def _dl(spark, text, markers, gate=None):
    r = one(spark, deadline_after_marker(F.col("v"), markers, gate), text)
    return r["deadline"], r["status"]


def test_seed_gate_rejects_upper_case_marker(spark):
    assert _dl(spark, "SUBMISSION DEADLINE: 1 May", SEED_DEADLINE_MARKERS, SEED_DEADLINE_GATE) == (None, "no_marker")
    assert _dl(spark, "SUBMISSION DEADLINE: 1 May", CARD_DEADLINE_MARKERS) == ("1 May", "ok")


def test_deadline_runs_to_guest_editors_exact_text(spark):
    assert _dl(spark, "Submission deadline: 1 May Guest editors: X", CARD_DEADLINE_MARKERS)[0] == "1 May Guest editors: X"
    assert _dl(spark, "Submission deadline: 1 May\nnext line Guest Editors: X", CARD_DEADLINE_MARKERS)[0] == "1 May\nnext line"


def test_earliest_marker_wins(spark):
    got = _dl(spark, "Submissions due: A. Submission deadline: B", CARD_DEADLINE_MARKERS)
    assert got == ("A. Submission deadline: B", "ok")


def test_marker_without_value_gives_empty_ok(spark):
    assert _dl(spark, "Submission deadline:", CARD_DEADLINE_MARKERS) == ("", "ok")
    assert _dl(spark, None, CARD_DEADLINE_MARKERS) == (None, "no_block")


BLOCKS = "v array<struct<text:string,has_strong:boolean,strong:string>>"


def test_block_deadline_last_colon_rule(spark):
    blocks = [("Open: Submission: 1 May 23:59", False, None)]
    assert one(spark, deadline_from_blocks(F.col("v")), blocks, BLOCKS) == "59"
    blocks = [("Submission open", False, None)]
    assert one(spark, deadline_from_blocks(F.col("v")), blocks, BLOCKS) == "Submission open"
    blocks = [("Other", False, None), ("Submission deadline: ", True, "30 June 2025")]
    assert one(spark, deadline_from_blocks(F.col("v")), blocks, BLOCKS) == "30 June 2025"
    assert one(spark, deadline_from_blocks(F.col("v")), [("Nothing", False, None)], BLOCKS) is None


def test_deadline_dates(spark):
    cases = {
        "Extended to 5 March 2026": "2026-03-05",
        "March 6, 2026 (extended)": "2026-03-06",
        "2026-05-01": "2026-05-01",
        "01.02.2026, 23:59 AoE": "2026-02-01",
        "Deadline: 28 Feb 2026": "2026-02-28",
        "31 June 2026": None,
        "TBA": None,
        "59": None,
    }
    for text, want in cases.items():
        got = one(spark, deadline_date(F.col("v")), text)
        assert (None if got is None else str(got)) == want, text


ARR = "v array<string>"


def test_skip_headings(spark):
    h1, h2 = "Guest Editors: A", "Guest Editors: B"
    f = skip_headings(F.col("v"), SPRHUB_SUMMARY_TERMS)
    assert one(spark, f, ["a", h1, "b"], ARR) == ["a", "b"]
    assert one(spark, f, [h1, h2, "b"], ARR) == [h2, "b"]
    assert one(spark, f, ["a", h1], ARR) == ["a", h1]


def test_budget_prefix(spark):
    paras = ["a" * 300, "b" * 150, "c" * 100, "d" * 10]
    assert one(spark, budget_count(F.col("v")), paras, ARR) == 2
    assert len(one(spark, budget_summary(F.col("v")), paras, ARR)) == 451
    assert len(one(spark, budget_summary(F.col("v")), ["a" * 250, "b" * 250], ARR)) == 501
    assert one(spark, budget_summary(F.col("v")), ["a" * 501, "b"], ARR) is None
    assert one(spark, budget_summary(F.col("v")), [""], ARR) == ""


def test_truncation(spark):
    assert len(one(spark, truncate_text("v", 500), "a" * 501)) == 500
    assert len(one(spark, truncate_text("v", 500, "..."), "a" * 501)) == 503
    assert one(spark, truncate_text("v", 500, "..."), "short") == "short"


def test_sprhub_summary_policy(spark):
    schema = "ready boolean, body array<string>, page array<string>"
    df = spark.createDataFrame(
        [
            (False, ["x"], ["x"]),
            (True, ["Scope.", "Topics."], ["Scope.", "Topics."]),
            (True, None, ["Guest editor: Z", "p1", "p2", "p3", "p4"]),
            (True, ["a" * 501], []),
        ],
        schema,
    )
    s = sprhub_summary(F.col("ready"), F.col("body"), F.col("page"))
    got = [(r[0], r[1]) for r in df.select(s["summary"], s["status"]).collect()]
    assert got == [(None, "not_ready"), ("Scope. Topics.", "ok"), ("p1 p2 p3", "fallback"), (None, "no_text")]


def test_scidirect_summary_policy(spark):
    schema = "has boolean, paras array<string>, first string, upd string"
    df = spark.createDataFrame(
        [
            (False, None, "p", None),
            (True, ["Guest editors: X", "Scope."], "Guest editors: X", None),
            (True, ["Contactless pay", "contact us"], "Contactless pay", None),
            (True, [], None, None),
            (True, ["a" * 501], "a" * 501, None),
        ],
        schema,
    )
    s = scidirect_summary(F.col("has"), F.col("paras"), F.col("first"), F.col("upd"))
    got = [(r[0], r[1], r[2]) for r in df.select(s["summary"], s["status"], s["source"]).collect()]
    assert got[0] == (None, "no_block", None)
    assert got[1] == ("Scope.", "ok", "container")
    assert got[2] == ("contact us", "ok", "container")
    assert got[3] == (None, "no_text", None)
    assert got[4] == ("a" * 500, "ok", "page")
