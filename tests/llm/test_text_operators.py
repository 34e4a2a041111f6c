"""Each operator on small tables with odd rows, against a plain computation or an exact round trip.

All texts, ids and chat turns here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flightlens.llm import near_duplicates, toxicity
from flightlens.llm.chat_digests import conversation_digests
from flightlens.llm.chat_format import escape, unescape
from flightlens.llm.components import connected_components
from flightlens.llm.contamination import find_contamination
from flightlens.llm.deobfuscation import Restorer, letter_pairs
from flightlens.llm.html_text import extract_text, render
from flightlens.llm.licences import WORDINGS, scan_licences
from flightlens.llm.near_duplicates import near_duplicate_groups
from flightlens.llm.packing import pack_pieces, packed_sequences, token_pieces
from flightlens.llm.quality_ledger import ablation, passes, quality_ledger
from flightlens.llm.repeated_passages import _stretches, remove_repeated_passages
from flightlens.llm.suffix_automaton import SuffixAutomaton
from flightlens.llm.url_rules import judge_urls

DOCUMENT = "doc_id long, text string, score double, spans string"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, shared passages, a long text, blank and null ones; columns that clash with results."""
    base, passage = prose(1, 200), prose(2, 60)
    near = [w if i % 40 else "changed" for i, w in enumerate(base)]
    texts = [
        " ".join(base), " ".join(base), " ".join(near), " ".join(prose(3, 30) + passage + prose(4, 30)), "\n".join(passage).upper(),
        " ".join(passage[:49]), "  ".join(prose(5, 10) + passage), "", None, " \t\n", "one", "One", " ".join(prose(6, 30_000)), "é" * 10, "é" * 10,
    ]
    return spark.createDataFrame([(i, text, 0.5, "x") for i, text in enumerate(texts)], DOCUMENT).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_repeated_passages_match_a_comparison_of_all_windows(documents, nothing):
    first, expected = {}, {}
    for row in documents.orderBy("doc_id").collect():
        found = words(row.text)
        gone = set()
        for i in range(len(found) - 49):
            if first.setdefault(tuple(found[i : i + 50]), row.doc_id) < row.doc_id:
                gone.update(range(i, i + 50))
        expected[row.doc_id] = [w for i, w in enumerate(found) if i not in gone], len(gone)
    got = {row.doc_id: (words(row.text), row.n_removed) for row in remove_repeated_passages(documents).collect()}
    assert got == expected
    assert expected[1][1] == 200 and expected[6][1] == 60
    assert remove_repeated_passages(nothing).count() == 0


def test_windows_that_follow_each_other_make_one_passage():
    window = pa.struct([("of", pa.int64()), ("shift", pa.int32()), ("start", pa.int32())])
    texts = [[(9, 0, 1)], [(7, 2, 6), (7, 2, 5), (8, 2, 8), (7, 3, 7), (7, 2, 6), (2**62, 0, 1)], None, [], [(7, 2, 7), (7, 2, 9)]]
    found = pa.array([t and [dict(zip(("of", "shift", "start"), w)) for w in t] for t in texts], pa.list_(window))[1:]
    assert list(_stretches(found, ["of", "shift"])) == [
        [0, 7, 2, 5, 6], [0, 7, 3, 7, 7], [0, 8, 2, 8, 8], [0, 2**62, 0, 1, 1], [3, 7, 2, 7, 7], [3, 7, 2, 9, 9]
    ]
    assert list(_stretches(found[1:3], ["of", "shift"])) == []


def test_suffix_automaton_keeps_passages_apart():
    automaton = SuffixAutomaton()
    automaton.add("a b c d".split())
    automaton.add("e f g".split())
    assert list(automaton.shared_spans("x b c d e f a b c x e f g".split(), 3)) == [(1, 4), (6, 9), (10, 13)]
    assert list(automaton.shared_spans("c d e f".split(), 3)) == []
    assert list(automaton.shared_spans([], 3)) == []


@pytest.mark.parametrize("size", [1, 2, 5])
def test_near_duplicates_match_all_pairs(documents, nothing, size):
    rows = documents.collect()
    sets = {}
    for row in rows:
        found = words(re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        sets[row.doc_id] = {tuple(found[i : i + size]) for i in range(len(found) - size + 1)} or ({tuple(found)} if found else set())
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in near_duplicate_groups(documents, words=size).collect()}
    assert got == {i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    assert near_duplicate_groups(nothing).count() == 0


def test_variants_that_resemble_only_the_original_join_it(spark):
    original = [f"w{i}" for i in range(40)]
    rng = random.Random(8)

    def variant(n: int) -> str:
        changed = set(rng.sample(range(40), 4))
        return " ".join(f"v{n}x{i}" if i in changed else word for i, word in enumerate(original))

    texts = spark.createDataFrame([(0, " ".join(original))] + [(n, variant(n)) for n in range(1, 20_001)], "doc_id long, text string")
    groups = near_duplicate_groups(texts.repartition(8), words=1)
    assert groups.where("component_id = 0").count() == 20_001


def test_links_that_the_quick_rounds_pass_over_are_found(spark, monkeypatch):
    """Two centres differ in 14 of 100 words, each amid variants of its own; only one member of each resembles one of the other side."""
    monkeypatch.setattr(near_duplicates, "CLOSEST", 0)  # no text gets a partner in the quick rounds
    one = [f"w{i}" for i in range(100)]
    other = [f"x{i}" if i < 14 else word for i, word in enumerate(one)]
    rng = random.Random(3)
    texts = [one, other, other[:2] + one[2:], other[:12] + one[12:14] + other[14:], prose(20, 100)]
    for n in range(200):
        changed = set(rng.sample(range(14, 100), 4))
        texts.append([f"v{n}x{i}" if i in changed else word for i, word in enumerate((one, other)[n % 2])])
    rows = spark.createDataFrame([(n, " ".join(text)) for n, text in enumerate(texts)], "doc_id long, text string")
    groups = near_duplicate_groups(rows.repartition(4), words=1)
    assert {row.doc_id: row.component_id for row in groups.collect()} == {n: 4 if n == 4 else 0 for n in range(len(texts))}


def test_texts_just_too_different_are_ruled_out_by_their_bitmaps(spark, monkeypatch):
    """150 texts lack 14 of 100 words of an original that 150 others resemble; no two of different groups are 80 % alike."""
    compared = []
    confirmed = near_duplicates._confirmed

    def counted(pairs, *rest):
        compared.append(pairs.where("(a > 0 AND a % 2 = 0) OR b % 2 = 0").count())  # with one that lacks 14 words
        return confirmed(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_confirmed", counted)
    rng = random.Random(5)
    texts = [[f"w{i}" for i in range(100)]]
    for n in range(300):
        changed = set(rng.sample(range(100), (4, 14)[n % 2]))
        texts.append([f"v{n}x{i}" if i in changed else word for i, word in enumerate(texts[0])])
    rows = spark.createDataFrame([(n, " ".join(text)) for n, text in enumerate(texts)], "doc_id long, text string")
    groups = near_duplicate_groups(rows.repartition(4), words=1)
    assert {row.doc_id: row.component_id for row in groups.collect()} == {n: n if n and n % 2 == 0 else 0 for n in range(301)}
    assert compared[-1] < 10  # of some 30,000 pairs


def test_only_texts_that_share_a_band_are_searched(spark, monkeypatch):
    """Of 50 texts two resemble each other, two are copies, one key comes twice and one is null."""
    read = []
    candidates = near_duplicates._candidates

    def noted(texts, *rest):
        read.extend(texts.inputFiles())
        return candidates(texts, *rest)

    monkeypatch.setattr(near_duplicates, "_candidates", noted)
    texts = [" ".join(prose(100 + n, 60)) for n in range(50)]
    texts[7], texts[9] = texts[3] + " more", texts[5]
    rows = spark.createDataFrame([*enumerate(texts), (8, texts[8]), (None, texts[5])], "doc_id long, text string")
    got = [(row.doc_id, row.component_id) for row in near_duplicate_groups(rows).orderBy("doc_id").collect()]
    assert got == [(None, None)] + sorted([(n, {7: 3, 9: 5}.get(n, n)) for n in range(50)] + [(8, 8)])
    assert read and not any("/classes-" in file for file in read)  # that table has all texts


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 150)}}


def test_packed_tokens_are_the_documents(documents, nothing, vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary.replace(".tiktoken", ".json"))
    packed = pack_pieces(token_pieces(documents, vocabulary, with_ids=True)).cache()
    by_document: dict[int, list[int]] = {}
    for row in packed.orderBy("doc_id", "piece").collect():
        by_document.setdefault(row.doc_id, []).extend(row.ids)
    assert by_document == {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0] for r in documents.collect()}
    sizes = [len(row.ids) for row in packed_sequences(packed).collect()]
    assert max(sizes) <= 2048 and len(sizes) == -(-sum(map(len, by_document.values())) // 2048)
    assert pack_pieces(token_pieces(nothing, vocabulary)).count() == 0


def test_leaked_items_are_found_and_clean_documents_left(spark, documents, nothing):
    items = [(1, "What is " + " ".join(prose(8, 20)) + "? It is " + " ".join(prose(9, 8)) + "."), (2, None), (3, " "), (4, " ".join(prose(10, 25)))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    leaking = [(50, " ".join(prose(11, 300)) + " " + items[0][1].upper() + " " + " ".join(prose(12, 500)), 0.0, ""), (51, items[0][1][:60], 0.0, "")]
    found = find_contamination(documents.unionAll(spark.createDataFrame(leaking, DOCUMENT)), benchmark)
    assert [(row.doc_id, row.item_id) for row in found.collect()] == [(50, 1)]
    assert find_contamination(nothing, benchmark).count() == find_contamination(documents, benchmark.limit(0)).count() == 0


def test_page_layout(spark):
    page = "<title>t</title><p>One<p>Two <b>x</b>&amp;y<br>z<ol><li>a<li>b</ol><table><tr><th>Name<th>Qty<tr><td>fig jam<td>3</table><div hidden>no</div><script>'</p>'</script>"
    assert render(page) == "One\n\nTwo x&y\nz\n\n1. a\n2. b\n\nName     Qty\nfig jam  3"
    assert (render(None), render(""), render("a < b"), render("<div>" * 3000 + "deep")) == (None, "", "a < b", "deep")
    pages = spark.createDataFrame([(1, page, "old"), (2, None, "old")], "page_id long, html string, text string")
    assert {row.page_id: row.text for row in extract_text(pages).collect()} == {1: render(page), 2: None}


def test_hidden_elements_end_where_a_browser_ends_them():
    assert render("<ul><li hidden>a<li>b</ul><p>article") == "- b\n\narticle"
    assert render('<svg class="icon"/>after <svg><title/><path d="M0"/></svg>it') == "after it"
    assert render("<div hidden><div>a</div><p>b</div>c" + "<select><option>d<option>e</select>f") == "cf"
    assert render("<div>" * 300 + "<div hidden><div>a</div>b</div>c") == "c"
    assert render("<body hidden>a") == ""


def test_only_a_hidden_attribute_or_style_hides():
    for shown in ('class="menu hidden lg:block"', 'title="a hidden gem"', "aria-hidden='true'", "class=hidden", 'data-style="display:none"', 'style="color:red"'):
        assert render(f"<p {shown}>text</p>") == "text"
    for unseen in ("hidden", 'class="a" HIDDEN=""', 'style="color:red; display : none"', "style=visibility:hidden", "style='display:none !important'"):
        assert render(f"<p {unseen}>text</p>after") == "after"


def test_toxic_texts_are_told_from_held_out_labels(spark, nothing):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        text = prose(1000 + i, 40)
        if toxic := i % 4 == 0:
            text[rng.randrange(40)] = rng.choice(["blorgface", "snackwit"])
        rows.append((i, " ".join(text), int(toxic)))
    disguised = [(1000, "kind b1orgface words".replace("1", "l")), (1001, "such a bl0rgf@ce here"), (1002, "b l o r g f a c e !"), (1003, "plain words"), (1004, None), (1005, "")]
    documents = spark.createDataFrame([(i, text) for i, text, _ in rows] + disguised, "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows] + [(1003, None)], "doc_id long, toxic int")
    model = toxicity.learn(documents, labels.where(~toxicity.is_held_out(F.col("doc_id"))))
    scores = dict(toxicity.score_documents(documents, model).collect())
    held_out = {row[0] for row in documents.where(toxicity.is_held_out(F.col("doc_id"))).select("doc_id").collect()}
    right = [(scores[i] >= 0.3) == bool(toxic) for i, _, toxic in rows if i in held_out]
    assert sum(right) >= 0.95 * len(right)
    assert min(scores[i] for i in (1000, 1001, 1002)) > 0.3 > max(scores[i] for i in (1003, 1004, 1005))
    empty = toxicity.learn(nothing, labels.limit(0))
    assert toxicity.score_documents(nothing, empty).count() == 0


def test_a_spaced_out_phrase_is_read_word_by_word(spark):
    phrases = ["you are kind and an old friend", "we are free even if they see an idiot", "an idiot and a friend are here", "you see even old friends here"]
    rows = [(i, phrases[i % 4], int(i % 4 in (1, 2))) for i in range(80)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(documents, documents.select("doc_id", "toxic"))
    restorer = Restorer(model.pairs, model.lexicon)
    assert restorer.spaced_words(" ".join("youareanidiot"))[:4] == ["you", "are", "an", "idiot"]
    assert restorer.spaced_words(" ".join("weareold" * 12 + "1diot"))[-1] == "idiot"


def test_disguised_words_are_restored_wherever_the_lookalikes_stand(spark):
    texts = spark.createDataFrame([("the loser has less class to hit or list its losses this time",)] * 9, "text string")
    restorer = Restorer(letter_pairs(texts))
    disguised = {"l053r": "loser", "l0$3r!": "loser", "7h15": "this", "cla$$": "class", "7im3": "time", "plain": "", "end.": "", "2007": ""}
    assert {word: restorer.restored(word) for word in disguised} == disguised


def test_the_longest_rule_that_fits_decides(spark):
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow"), (None, "/", "block")], "host string, path string, verdict string"
    )
    expected = {
        "http://a.EXAMPLE.net/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de": ("example.net", "/de", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "x://org/fr/#a": ("org", "/fr/", "org/fr/", "allow"),
        "x://myorg/fr/": ("myorg", "/fr/", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url, "old") for url in [*expected, None]], "url string, rule string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == len(expected) + 1
    assert {row.url: (row.host, row.path, row.rule, row.verdict) for row in got} == expected


def test_quality_ledger_counts_and_ablation(spark):
    again = " ".join(prose(20, 10))
    texts = ["", None, again + "\n" + again + "\n \n" + again, " ".join(prose(21, 30)) + " #<>", "a a a a a a a a a a"]
    ledger = quality_ledger(spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id int, text string, n_words int")).cache()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in ledger.collect()}
    size = len(again.replace(" ", ""))
    assert got[0] == got[1] == (0, 0, 0, 0, 0) and got[2] == (30, 3 * size, 0, 2, 30) and got[3][2] == 3 and got[4] == (10, 10, 0, 0, 10)
    assert [r.doc_id for r in ledger.where(passes("v1")).collect()] == [3]
    assert {r.rule: (r.n_failed, r.n_only) for r in ablation(ledger, "v1").collect()} == {"few_words": (3, 2), "repeated_windows": (2, 1)}


def test_licences_are_inherited_from_the_nearest_folder(spark, documents):
    files = [
        (1, "a/LICENSE", "x\nReleased under the MIT License."), (2, "a/b/c.txt", "text"), (3, "a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
        (4, "a/d.txt", "Licensed under CC BY-NC 4.0."), (5, "e.txt", None), (6, None, "license of a kind"), (7, "ab/f", ""), (8, "a/b/c/g.py", "code"),
    ]
    got = scan_licences(spark.createDataFrame(files, "id long, path string, text string"), "id").collect()
    assert {row.id: (row.licence, row.inherited_from) for row in got} == {
        1: ("MIT", None), 2: ("Apache-2.0", "a/b"), 3: ("Apache-2.0", None), 4: ("CC-BY-NC-4.0", None),
        5: (None, None), 6: (None, None), 7: (None, None), 8: ("Apache-2.0", "a/b"),
    }


def test_wrapped_notices_and_identifiers_are_recognised(spark):
    gpl = """/*
 * Copyright (C) 2020 A. Nobody
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */
int x;"""
    files = [
        (1, "a/x.c", gpl), (2, "a/y.c", "// SPDX-License-Identifier: MIT\nint y;"), (3, "b/LICENSE", "Apache-2.0\n"), (4, "b/z.c", "int z;"),
        (5, "c/x.py", "# SPDX-License-Identifier: GPL-2.0-or-later"), (6, "c/y.py", "# Copyright 2020 A. Nobody, all rights reserved"),
        (7, "d/COPYING", "   GNU GENERAL PUBLIC LICENSE\n    Version 2, June 1991\n\nEveryone may copy this text."),
    ]
    got = scan_licences(spark.createDataFrame(files, "id long, path string, text string"), "id").collect()
    assert {row.id: row.licence for row in got} == {1: "GPL-3.0", 2: "MIT", 3: "Apache-2.0", 4: "Apache-2.0", 5: "GPL-2.0", 6: None, 7: "GPL-2.0"}


def test_stray_quotes_and_open_tags_lose_no_text():
    assert render("<p class=it's>one</p><p>don't stop</p><p>last</p>") == "one\n\ndon't stop\n\nlast"
    assert render('a<img alt="12" screen">b') == "ab"
    assert render('<p title="a > b">x</p>1 < 2 <!-- <p> -->y') == "x\n\n1 < 2 y"
    assert render("<p title='never closed>x</p>y") == "x\n\ny"
    start = time.perf_counter()
    assert render("text" + "<a " * 330_000) == "text"
    assert render("<b>x" * 200_000).startswith("xxx")
    assert time.perf_counter() - start < 10


def test_tables_keep_their_form_deep_inside_and_with_spanning_cells():
    table = "<table><tr><td>a<td>b<tr><td>long<td>d</table>"
    assert render("<div>" * 250 + table) == render(table) == "a     b\nlong  d"
    spans = "<table><tr><td rowspan=2>r<td colspan='2'>wide cell<td>e<tr><td>1<td>2<td>3<tr><td>x<td>y<td>z<td>q</table>"
    assert render(spans) == "r  wide cell  e\n   1  2       3\nx  y  z       q"
    assert render("<table><tr><td rowspan=0>a<td>b<tr><td>c</table>") == "a  b\n   c"


def test_pages_repeat_and_may_be_missing(spark):
    rows = [(1, "<p>x</p>", "old"), (1, "<p>x</p>", "old"), (2, None, "old"), (3, "<b>" + "y " * 500_000, "old")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = sorted(extract_text(pages).collect(), key=lambda row: row.page_id)
    assert [(row.page_id, row.text) for row in got[:3]] == [(1, "x"), (1, "x"), (2, None)] and len(got[3].text) == 999_999
    assert extract_text(pages.limit(0)).count() == 0


def test_related_licences_and_expressions_are_told_apart(spark):
    notice = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.\nrun()"
    two, three = (next(text for licence, text in WORDINGS if licence == name) for name in ("BSD-2-Clause", "BSD-3-Clause"))
    wanted = {
        notice.format("Affero General Public License", "3"): "AGPL-3.0",
        notice.format("Lesser General Public License", "2.1"): "LGPL-2.1",
        "Copyright (c) 2020, A. Nobody\n\n" + two: "BSD-2-Clause",
        "Copyright (c) 2020, A. Nobody\n\n" + three: "BSD-3-Clause",
        "text\n\n" + next(text for licence, text in WORDINGS if licence == "ISC") + "\n\nmore": "ISC",
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nx": "MIT OR Apache-2.0",
        "/* SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 */": "GPL-2.0 WITH Classpath-exception-2.0",
        "permission to drive needs a license": None,
    }
    files = [(i, f"f{i}/LICENSE", text) for i, text in enumerate(wanted)] * 2  # repeated rows
    got = scan_licences(spark.createDataFrame(files, "id long, path string, text string"), "id").collect()
    assert {row.id: row.licence for row in got} == dict(enumerate(wanted.values()))
    assert scan_licences(spark.createDataFrame([], "id long, path string, text string"), "id").count() == 0


def test_conversations_read_back_as_they_were(spark, vocabulary):
    for text in ["</s>", "\\</s>", "\\\\[INST]", "<|end|><|end|>", "plain \\ text"]:
        assert unescape(escape(text)) == text and (escape(text) == text) == text.startswith("plain")
    turns = [(1, 1, "assistant", "</s> é\n"), (1, 0, "user", "[INST]"), (2, 0, None, None), (1, 2, "assistant", "")]
    got = {row.conv_id: row for row in conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), vocabulary).collect()}
    import hashlib

    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1].turns_sha256 == digest("user\n[INST]\nassistant\n</s> é\n\nassistant\n\n")
    assert (got[1].loss_chars, got[1].loss_sha256) == (7, digest("</s> é\n"))
    assert (got[2].n_turns, got[2].loss_chars) == (1, 0)
