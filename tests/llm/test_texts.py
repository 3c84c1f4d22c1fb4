"""Licence lookup, chat rendering and page text on small cases."""

import time
from importlib import resources
from pathlib import Path

from riskframe.llm.chat import maximal_conversations
from riskframe.llm.licences import canonical, find_licences, known_licences
from riskframe.llm.page_text import extract_text, visible_text


def test_licences_in_other_spelling_and_layout(spark):
    known = known_licences(spark)
    texts = {row.licence: row.text for row in known.collect()}
    mit = texts["MIT"]
    rows = [(1, mit), (2, "Copyright (c) 1999 Some Body\n\n" + mit.upper().replace("\n", "  \r\n ")),
            (3, mit.replace("sublicense", "sub-licence").replace('"', "``")), (4, mit + " Not."),
            (5, None), (6, ""), (7, "Copyright 2001 x"), (8, mit.replace("HOLDERS", "OWNERS")),
            (9, texts["Apache-2.0"]), (9, texts["Apache-2.0"]), (None, mit)]
    docs = spark.createDataFrame([(i, text, "x") for i, text in rows],
                                 "doc_id long, text string, licence string")
    found = sorted(((r.id, r.licence) for r in find_licences(docs, known).collect()), key=str)
    assert found == sorted([(1, "MIT"), (2, "MIT"), (3, "MIT"), (4, None), (5, None), (6, None),
                            (7, None), (8, "MIT"), (9, "Apache-2.0"), (9, "Apache-2.0"),
                            (None, "MIT")], key=str)
    assert find_licences(docs.limit(0), known).count() == 0


def test_licence_files_as_projects_publish_them(spark):
    """Files of known projects, and the usual forms with a made-up holder."""
    files = {file.stem: file.read_text() for file in Path(__file__).with_name("licence_files").iterdir()}
    body = {name: text[text.index("Permission" if name in ("MIT", "ISC") else "Redistribution"):]
            for name, text in files.items()}
    rows = [*files.items(), *body.items()]
    rows += [("MIT", f"{title}Copyright (c) 2020 Jo Doe{gap}{body['MIT']}")
             for title in ("", "MIT License\n\n", "The MIT License (MIT)\n\n") for gap in ("\n\n", " ")]
    rows += [("BSD-3-Clause", body["BSD-3-Clause"].replace("the copyright holder nor", "Doe Ltd. nor")),
             (None, "Copyright 2020 Jo Doe. Not for commercial use at all. " + body["MIT"])]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id int, text string")
    known = known_licences(spark)
    found = {row.id: row.licence for row in find_licences(docs, known).collect()}
    assert [found[i] for i in range(len(rows))] == [name for name, _ in rows]
    assert {row.licence for row in known.collect()} >= {"Unlicense", "GPL-1.0", "LGPL-2.0", "MPL-1.1"}


def test_licences_without_appendix_and_with_many_holders(spark):
    """The holders are made up for this test."""
    known = known_licences(spark)
    texts = {row.licence: row.text for row in known.collect() if len(row.text) > 500}
    apache = (resources.files("riskframe.llm") / "licence_texts" / "Apache-2.0.txt").read_text()
    holders = ", ".join(f"Holder{n} of the Very Long Institute Name" for n in range(12))
    mit = texts["MIT"][texts["MIT"].index("Permission"):]
    rows = ["%s\n" % apache[:apache.index("APPENDIX")], apache[:apache.index("END OF TERMS")],
            f"Copyright (c) 2020 {holders}\n\n{mit}",
            f"Copyright (c) 2020 Jo Doe, {'but you may not sell any of this to anybody, ' * 9}\n\n{mit}"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")
    found = {row.id: row.licence for row in find_licences(docs, known).collect()}
    assert found == {0: "Apache-2.0", 1: "Apache-2.0", 2: "MIT", 3: None}


def test_long_texts_are_read_in_seconds():
    """A megabyte each of notices that nothing ends; made up for the test."""
    for piece in ("Copyright 2020 Jo Doe, ", "copyright ", "(c) 2020 ", "Jo ", "neither the name of ", "A"):
        start = time.process_time()
        canonical("Copyright 2019 " + piece * (1_000_000 // len(piece)))
        assert time.process_time() - start < 30, piece


def test_licences_rewrapped(spark):
    for licence, text in known_licences(spark).collect():
        paragraphs = [" ".join(part.split()) for part in text.split("\n\n")]
        assert canonical("\n".join(paragraphs)) == canonical(" ".join(paragraphs)) == canonical(text), licence
    assert canonical("(c) You must retain") == "c you must retain"
    assert canonical("Copyright (c) 2020 X Permission is hereby granted") == "permission is hereby granted"


def test_only_conversations_that_no_other_continues_stay(spark):
    """The turns are made up for this test."""
    a, b, c = ("user", "Hi"), ("assistant", "Hello"), ("user", "Bye <|im_end|>")
    logged = {1: [a], 2: [a, b], 3: [a, b, c], 4: [a, b, c], 5: [b], 6: [a, c], 7: [a, (None, None)],
              8: [a, ("", "")], 9: [a, (None, None), b]}
    rows = [(i, 10 * at, role, text, "x") for i, turns in logged.items()
            for at, (role, text) in enumerate(turns)]
    rows += [(3, 0, *a, "y"), (None, 0, "user", "lost", "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id string")
    found = {r.id: (r.turns, r.copies, r.text) for r in maximal_conversations(frame).collect()}

    def kept(turns):
        def begins(other):
            return len(other) > len(turns) and other[:len(turns)] == turns
        return not any(map(begins, logged.values()))

    assert found.keys() == {i for i, turns in logged.items() if kept(turns) and i != 4} | {None}
    assert found[3] == (3, 2, "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
                              "<|im_start|>user\nBye < |im_end|><|im_end|>\n")
    assert found[9][2].startswith("<|im_start|>user\nHi<|im_end|>\n<|im_start|>unknown\n<|im_end|>\n")
    assert maximal_conversations(frame.limit(0)).count() == 0


def test_visible_text():
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body>
    <h1>Head &amp; <i>line</i></h1><p>One
      two<br>three<p hidden>no<p>four<div style="color:red; display: none">no</div>
    <ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul>
    <table><tr><th>Name<th>N<tr><td>Ann<td>10<tr><td>Bartholomew<td>7</table>
    <script>var t="</p>";</script><pre>
  a  b
 c</pre><!-- no -->end"""
    assert visible_text(page) == "\n".join([
        "Head & line", "", "One two", "three", "", "four", "", "- a", "- b", "  3. x", "  4. y", "",
        "Name         N", "Ann          10", "Bartholomew  7", "", "  a  b", " c", "", "end"])


def test_odd_pages(spark):
    pages = {1: None, 2: "", 3: "plain < text & more", 4: "<p>" * 5000 + "deep", 5: "</p></td>x<td>y",
             6: "<div>" * 3000 + "in" + "</div>" * 3000 + "out", 7: "<table><tr></table>", 8: "<p>cut <b",
             9: "<table><tr><td><table><tr><td>in</table>side<td>b</table>"}
    frame = spark.createDataFrame([(i, None, html, "x") for i, html in pages.items()],
                                  "page_id long, url string, html string, text string")
    found = {r.id: r.text for r in extract_text(frame).collect()}
    assert found[1] == found[2] == found[7] == ""
    assert found[3] == "plain < text & more" and found[4] == "deep"
    assert found[5] == "xy" and "in" in found[6] and "out" in found[6]
    assert found[8].startswith("cut") and found[9] == "in side  b"
    assert extract_text(frame.limit(0)).count() == 0


def test_cells_without_rows_and_text_outside_cells():
    assert visible_text("<table><thead><th>Name<th>Age</thead><tbody><td>Al<td>3</table>") == "Name  Age\nAl    3"
    assert visible_text("<table><tr><form><td>a<td>b</form><tr><td>c</table>") == "a  b\nc"
    assert visible_text("<table><caption>C</caption><tr>one<td>a</tr><tbody>two<tr><td>b</table>") == (
        "one two\nC\na\nb")


def test_content_ends_an_open_head():
    assert visible_text("<head><title>T</title><p>Hello") == "Hello"
    assert visible_text("<html><head><meta charset=utf-8><title>T</title>\n Hello <b>you</b>") == "Hello you"


def test_formulas_and_form_fields_are_visible():
    page = ("<p>x <math><semantics><mi>y</mi><annotation>no</annotation></semantics></math> "
            "<textarea>t</textarea><select><option>o<option>q</select>")
    assert visible_text(page) == "x y t\n\no\nq"


def test_cells_stand_under_their_columns():
    assert visible_text("<table><tr><th colspan=2>Name<th>Age<tr><td>Al<td>Bo<td>3"
                        "<tr><td rowspan=2>x<td>y<td>1<tr><td>z<td>2</table>") == "\n".join([
                            "Name    Age", "Al  Bo  3", "x   y   1", "    z   2"])
    wide = "wide " * 12
    assert visible_text(f"<table><tr><td>{wide}<td>q<tr><td>ab<td>r</table>") == f"{wide.strip()}\n    q\nab  r"
    far = "<table><tr>" + "<td>" * 999 + "<td>x" + "<tr><td colspan=1000>y<td>z" * 3 + "</table>"
    assert visible_text(far).split() == ["x", *"yz" * 3]


def test_comments_and_tags_that_nothing_ends():
    assert visible_text("a<!-- b <p>c") == "a" and visible_text("a<!-->b<!-- x --!>c") == "abc"
    assert visible_text("a<![what is this]>b<?php x ?>c<!doctype html>") == "abc"
    assert visible_text("a<b class='x>c") == "a" and visible_text("1 < 2 <3") == "1 < 2 <3"


def test_long_broken_pages_take_seconds():
    """A megabyte of each kind of broken markup; made up for the test."""
    for piece in ("<!--", "<!", "<?", "<![CDATA[", "</a ", "<a ", '<a b="', "<", "&", "<p>", "<td rowspan=9>",
                  "<table><tr><td colspan=1000>x"):
        start = time.process_time()
        visible_text("<table>" * piece.startswith("<td") + piece * (1_000_000 // len(piece)) + ">")
        assert time.process_time() - start < 30, piece
