from callboard.functions.html import parse_html, tag_is, tag_with_class, tag_with_exact_class


def texts(html, tag="p"):
    return [p.text() for p in parse_html(html).find_all(tag_is(tag))]


def test_unclosed_paragraph_contains_the_rest():
    html = "<div><p><b>A<br><p>B</p><p>C</p></div>"
    assert texts(html) == ["ABC", "B", "C"]


def test_outer_and_node_text_modes():
    p = parse_html("<p>a <b>b</b></p>").find(tag_is("p"))
    assert p.text() == "a b"
    assert p.node_text() == "ab"


def test_script_style_and_comments_are_not_text_or_elements():
    html = '<script>var t = "<p>no</p>";</script><style>p{}</style><!-- <p>x</p> --><p>yes</p>'
    assert texts(html) == ["yes"]


def test_entities_are_decoded_and_whitespace_stripped():
    assert texts("<p>  Help &amp; Support \t</p>") == ["Help & Support"]


def test_end_tag_closes_back_to_nearest_open_element():
    root = parse_html("<ul><li>a<li>b</ul><p>c</p>")
    items = root.find_all(tag_is("li"))
    assert [li.text() for li in items] == ["ab", "b"]
    assert texts("<ul><li>a<li>b</ul><p>c</p>") == ["c"]


def test_stray_end_tag_is_ignored():
    assert texts("<p>a</span>b</p>") == ["ab"]


def test_class_token_and_exact_class_string():
    root = parse_html('<div class="x  c-list-bullets y"></div><div class="b a"></div><div class="a b"></div>')
    assert len(root.find_all(tag_with_class("div", "c-list-bullets"))) == 1
    assert len(root.find_all(tag_with_exact_class("div", "a b"))) == 1


def test_truncated_page_keeps_parsed_prefix():
    assert texts("<p>one</p><p>tw") == ["one", "tw"]


def test_missing_body_gives_none():
    assert parse_html(None) is None
