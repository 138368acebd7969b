"""Main text of pages, phrase fingerprints, and linked tool calls."""

import hashlib
import json
import time

import numpy as np
import pytest

from starmetrics.llm.fingerprints import compare_with_successors, fingerprint, likeness, to_text
from starmetrics.llm.main_text import LABELLED_BLOCKS, extract_main_text, grow, main_text
from starmetrics.llm.tool_calls import format_tool_calls

PAGE = """<!doctype html><html><head><title>Site</title><style>p{}</style></head><body class="has-sidebar">
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">One</a></li><li><a href="/b">Two</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies on this site, and by reading on you agree to all of them.</p></div>
<article><h1>A &amp; B</h1><p>First   paragraph with a <a href="x">link</a> in<br>it.<script>var p = "</p>";</script></p><p>Short.
<p title="a > b">Unclosed &eacute; paragraph, with 1 < 2.<aside><p>Advert for something that is long enough to look like text.</p></aside>
</article><section id="comments"><p>Reader: I have read this article with great interest, thank you very much!</p></section>
<form><p>Subscribe to our letter and never miss any of our articles again.</p></form><footer>&copy; Site</footer></body></html>"""


def test_labelled_blocks_are_told_apart():
    tree = grow(np.array(LABELLED_BLOCKS))
    assert all(tree.decide(row[:-1]) == bool(row[-1]) for row in LABELLED_BLOCKS)


def test_main_text(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<nav><a href=x>menu</a></nav"), (1, "u", PAGE)]
    got = extract_main_text(spark.createDataFrame([(*r, "t") for r in rows], "page_id bigint, url string, html string, text string"))
    texts = [(r.page_id, r.text) for r in got.orderBy("page_id").collect()]
    article = "A & B\n\nFirst paragraph with a link in it.\n\nShort.\n\nUnclosed é paragraph, with 1 < 2."
    assert texts == [(1, article), (1, article), (2, ""), (3, ""), (4, "")]
    assert got.limit(0).count() == 0


@pytest.mark.parametrize("before, after", [
    ('<svg class="a"/>', ""), ("<svg-icon></svg-icon>", ""), ("<button>", ""), ("<button>", "<button>Share</button>"),
    ("<object data='a>b' />", "<object></object>"), ("<iframe src=x>", "<iframe src=y></iframe>"), ("<title>", ""),
    ("<svg><svg><text>Drawn</text></svg><text>Drawn</text></svg>", ""), ("<title>The <script> tag</title>", ""),
    ("<script>if (a</b/>1) '<svg>'</script>", "<style>p{}"), ("<select><option>One</select>", "<!-- <p>Left out")])
def test_elements_without_text_leave_the_article(before, after):
    """Made-up pages, some with tags left open."""
    text = "The article has a sentence of some length, and nothing around it."
    page = f"<body>{before}<article><p>{text}</p></article>{after}</body>"
    assert main_text(page, grow(np.array(LABELLED_BLOCKS))) == text


def test_wrappers_named_like_an_aside_keep_the_article():
    """Made-up pages."""
    tree, text = grow(np.array(LABELLED_BLOCKS)), "The article has a sentence of some length, and nothing around it."
    comment = '<article class="comment-body"><p>I have read this with great interest, thank you very much!</p></article>'
    for tag in ("main", "article"):
        inner = f"<{tag}><p>{text}</p></{tag}>"
        around = f'<div class="sidebar"><p>{text}</p></div><div id="comments">{comment}</div>'
        assert main_text(f'<div class="content-sidebar-wrap">{inner}{around}</div>', tree) == text
        assert main_text(f'<main><div class="social search">{inner}</div></main>{around}', tree) == text
        assert main_text(f"<aside>{inner}</aside>", tree) == ""


@pytest.mark.parametrize("part, kept", [
    ('<section class="related-work"><h2>Related work</h2><p>TEXT</p></section>', "Related work\n\nTEXT"),
    ('<div class="share-price"><p>The share price fell.</p></div>', "The share price fell."),
    ('<div class="legal"><p>The court has ruled.</p></div>', "The court has ruled."),
    ("<ul><li><a href=x>First source</a></li><li><a href=y>Second</a></li></ul>", "First source\n\nSecond"),
    ("<h2>Part</h2>", "Part"),
    ('<div class="related"><h3>Related articles</h3><ul><li><a href=x>Other news</a></li><li><a href=x>More</a></li></ul></div>', ""),
    ('<div class="share"><span>Share this</span><ul><li><a href=x>Mail</a></li></ul></div>', ""),
    ('<div class="newsletter"><p>TEXT</p></div>', "")])
@pytest.mark.parametrize("last", [False, True])
def test_parts_with_ambiguous_names_are_told_apart_by_their_text(part, kept, last):
    """Made-up pages: the same names stand on parts of an article and on what surrounds it."""
    text = "The article has a sentence of some length, and then it goes on with another one."
    after = "" if last else f"<p>{text}</p>"
    page = f"<article><p>{text}</p>{part.replace('TEXT', text)}{after}</article>"
    expected = [text, *([kept.replace("TEXT", text)] if kept else []), *([text] if after else [])]
    assert main_text(page, grow(np.array(LABELLED_BLOCKS))) == "\n\n".join(expected)


def test_pages_without_an_article_element_keep_headings():
    """Made-up page."""
    text = "The page has a sentence of some length, and then it goes on with another one."
    page = f"<div><ul><li><a href=x>Home</a></li></ul><h2>Part</h2><p>{text}</p><h2>End</h2><p>{text}</p></div><footer>Site</footer>"
    assert main_text(page, grow(np.array(LABELLED_BLOCKS))) == f"Part\n\n{text}\n\nEnd\n\n{text}"


def test_many_open_and_stray_tags_take_linear_time():
    """Made-up page of over a megabyte."""
    started = time.process_time()
    assert main_text("<article>" + "<section><p>word</p></table>" * 40_000, grow(np.array(LABELLED_BLOCKS))).startswith("word\n\nword")
    assert time.process_time() - started < 10


def test_fingerprints_of_texts_edits_and_successors(spark):
    texts = [None, "", "x", "some words, and more words", "naïve café " * 40, "some words, and more words", "abc def " * 9000, "é" * 9]
    docs = spark.createDataFrame([(i * 7, t, "f") for i, t in enumerate(texts)], "doc_id bigint, text string, fingerprint string")
    rows = {r.doc_id // 7: r for r in compare_with_successors(docs.repartition(3)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        cut = len(text) - len(text) // 4
        edited = text[:cut] + after[:len(text) - cut]
        r = rows[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (to_text(fingerprint(text)), to_text(fingerprint(edited)))
        assert r.near_next == likeness(fingerprint(text), fingerprint(after))
    one = compare_with_successors(docs.where("doc_id = 14")).collect()
    assert [r.near_next for r in one] == [1.0]
    assert compare_with_successors(docs.limit(0)).count() == 0
    assert compare_with_successors(docs.union(docs).union(docs.selectExpr("null", "text", "'f'"))).count() == 3 * len(texts)


SCHEMAS = {"add": {"type": "object", "required": ["a"], "additionalProperties": False,
                   "properties": {"a": {"type": "integer"}, "b": {"type": "array", "items": {"type": "number"}}}}}


def test_tool_calls_are_linked_ordered_and_checked(spark):
    """Made-up chat turns."""
    call = lambda turn, call_id, arguments, uses=None, tool="add": (1, turn, "assistant", None, call_id, tool, arguments, uses)
    rows = [
        (1, 0, "user", "Hi", None, None, None, None),
        call(1, "second", '{"b": [1, 2.5], "a": 1}', ["first"]), call(2, "first", '{"a": 2}'),
        (1, 3, "tool", "3", "second", None, None, None), (1, 3, "tool", "2", "first", None, None, None),
        (1, 4, "tool", "?", "nobody", None, None, None),
        call(5, "bad", '{"a": true}'), call(5, "broken", "{"), call(5, "odd", "{}", None, "sing"), call(5, "lonely", '{"a": 1}'),
        call(6, "x", '{"a": 1}', ["y"]), call(6, "y", '{"a": 1}', ["x"]), call(7, "first", '{"a": 9}'),
        (None, None, None, None, None, None, None, None), (None, 1, "user", "Hi", None, None, None, None),
        (None, 2, "assistant", None, "lost", "add", '{"a": 1}', None), (None, 3, "tool", "1", "lost", None, None, None), (2, None, None, None, None, None, None, None),
    ]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, call_id string, tool string, "
                                        "arguments string, uses array<string>")
    got = format_tool_calls(frame, SCHEMAS).orderBy("conv_id", "ready", "depth", "turn").collect()
    assert len(got) == len(rows)
    assert [r.status for r in got if r.conv_id is None] == ["no conversation"] * 4
    got = [r for r in got if r.conv_id is not None]
    ids = [m.get("tool_call_id") or m["tool_calls"][0]["id"] for m in (json.loads(r.message) for r in got) if len(m) > 2 or "tool_calls" in m]
    assert ids.index("first") < ids.index("second")
    status = {(json.loads(r.message).get("tool_calls") or [{"id": None}])[0]["id"]: r.status for r in got if r.turn != 7}
    assert status["bad"] == "arguments.a is not of type integer" and status["broken"] == "arguments are not JSON"
    assert (status["odd"], status["lonely"], status["x"], status["second"]) == ("unknown tool", "no result", "circular", "ok")
    assert {r.status for r in got if r.turn == 7} == {"repeated call"} and {r.status for r in got if r.turn == 4} == {"no call"}
    assert '{"content":null,"role":"assistant","tool_calls":[{"arguments":{"a":1,"b":[1,2.5]},"id":"second","name":"add"}]}' in [
        r.message for r in got]
    assert format_tool_calls(frame.limit(0), SCHEMAS).count() == 0


def test_odd_arguments_of_tool_calls_stop_nothing(spark):
    """Made-up arguments: half an emoji, very deep nesting, not a number, and a value that may be null."""
    schemas = {"say": {"type": "object", "properties": {"to": {"type": ["string", "null"]}}}}
    deep = '{"to":' * 100_000 + "1" + "}" * 100_000
    arguments = ['{"to": "\\ud83d"}', deep, '{"to": NaN}', '{"to": null}', '{"to": 1}']
    rows = [(1, i, role, None, str(i), "say", a if role == "assistant" else None, None)
            for i, a in enumerate(arguments) for role in ("assistant", "tool")]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, call_id string, tool string, "
                                        "arguments string, uses array<string>")
    got = {r.turn: r for r in format_tool_calls(frame, schemas).where("role = 'assistant'").collect()}
    assert [got[i].status for i in range(5)] == ["ok", "arguments are not JSON", "arguments are not JSON", "ok",
                                                 "arguments.to is not of type string or null"]
    assert json.loads(got[0].message)["tool_calls"][0]["arguments"] == {"to": "�"}
    assert json.loads(got[2].message)["tool_calls"][0]["arguments"] == '{"to": NaN}'
