"""Language, decontamination, license and page-text operators on small made-up texts."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from clickpulse.llm.decontamination import benchmark_leaks
from clickpulse.llm.language import document_languages, language_of, train_centroids
from clickpulse.llm.licenses import differences, find_licenses
from clickpulse.llm.page_text import extract_main_text, main_text, source_side

DOCS = "doc_id long, text string, lang string, found string, n string"


def test_held_out_accuracy(spark, mid_dir):
    truth = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, mid_dir).filter("held_out").join(truth, "doc_id")
    right, n = held.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right / n > 0.98


def test_odd_texts_have_no_language(spark):
    words = {"aa": "kalo mera tuni savo", "bb": "zwicht grmpf schlox trrk"}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words[x].split(), k=30)), x, "f", "n") for i, x in enumerate(["aa", "bb"] * 30)]
    rows += [(100, None, "aa", "f", "n"), (101, "", None, "f", "n"), (102, "12 !? 3", "bb", "f", "n"), (103, "Zwicht, TRRK! schlox", None, "f", "n")]
    rows += [(104, "\u0301 \u0301\u0300 5", None, "f", "n")]
    docs = spark.createDataFrame(rows, DOCS)
    model = train_centroids(docs)
    found = {r.doc_id: r.x for r in docs.select("doc_id", language_of(F.col("text"), model).alias("x")).collect()}
    assert all(found[i]["lang"] == rows[i][2] and found[i]["accepted"] for i in range(60))
    assert [tuple(found[i]) for i in (100, 101, 102, 104)] == [("und", 0.0, False)] * 4
    assert found[103]["lang"] == "bb" and 0 < found[103]["score"] <= 1
    untrained = train_centroids(docs.limit(0))
    assert {r.x["lang"] for r in docs.select(language_of(F.col("text"), untrained).alias("x")).collect()} == {"und"}


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    items = [(i, prose(n), "x") for i, n in enumerate([12, 30, 60, 60, 700])]
    items += [(10, "only four words here", "x"), (11, None, "x"), (12, "", "x"), (1, items[1][1], "x")]
    changed = items[2][1].split()
    changed[30] = "changed"
    docs = [
        (1, f"{prose(50)} {items[0][1]} {prose(50)}", None, None, None),
        (2, items[1][1].upper().replace(" ", "!!\n"), None, None, None),
        (3, f"{prose(20_000)} {' '.join(changed)}", None, None, None),
        (4, f"{items[3][1][:150]} {prose(80)}", None, None, None),
        (5, prose(300), None, None, None),
        (6, None, None, None, None),
        (7, "only four words here", None, None, None),
        (8, f"{items[4][1]} {items[0][1]}", None, None, None),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string, doc_id string")
    found = benchmark_leaks(spark.createDataFrame(docs, DOCS), benchmark)
    rows = {(r.doc_id, r.item_id): r for r in found.collect()}
    assert set(rows) == {(1, 0), (2, 1), (3, 2), (8, 4), (8, 0)}
    assert (rows[1, 0].first_word, rows[1, 0].n_words, rows[1, 0].similarity) == (50, 12, 1.0)
    assert rows[3, 2].similarity == pytest.approx(51 / 61)
    assert benchmark_leaks(spark.createDataFrame(docs, DOCS), benchmark.limit(0)).count() == 0


def test_leak_whose_fingerprint_differs_in_many_bits(spark):
    rng = random.Random(260)
    item = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(55)]
    docs = spark.createDataFrame([(1, " ".join([*item[:20], "changed", *item[21:]]), None, None, None)], DOCS)
    found = benchmark_leaks(docs, spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")).collect()
    assert [r.similarity for r in found] == [pytest.approx(46 / 56)]


def test_licenses(spark):
    texts = {
        1: "Text.\nlicensed under CC  BY-NC 4.0!\nEnd",
        2: "This work is licensed under the GNU General Public License, version 2.",
        3: "The license to drive was lost, and with it the right to work.",
        4: None,
        5: "",
        6: f"{'word ' * 20_000}\n(Released under the MIT License.)",
        7: "# Copyright (c) Jane Roe\n# Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "# of this software and associated documentation files, to deal\n# in the Software without restriction, and more.",
        9: "Some text.\nThis work is\nlicensed under the GNU General\nPublic License, version 3.\nReleased under the MIT License.",
        8: "Redistribution and use in source and binary forms, with or\n\nwithout modification, are permitted",
    }
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], DOCS)
    found = {(r.doc_id, r.line_no, r.license, r.differences) for r in find_licenses(docs).collect()}
    assert found == {(1, 1, "CC-BY-NC-4.0", 0), (2, 0, "GPL-2.0", 0), (6, 1, "MIT", 0), (7, 1, "MIT", 0), (9, 1, "GPL-3.0", 0), (9, 4, "MIT", 0)}
    assert find_licenses(docs.limit(0)).count() == 0
    assert differences("a b c d".split(), "x a b q d y".split()) == 1


def test_every_license_notice_of_a_long_line_is_found(spark):
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 9))) for _ in range(n))
    both = "All rights reserved. Licensed under the Apache License, Version 2.0."
    texts = [both, *(f"{prose(3000)} {both} {prose(3000)} Released under the MIT License. {prose(500)}" for _ in range(20))]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)
    found = sorted((r.doc_id, r.license) for r in find_licenses(docs).collect())
    expected = [(i, x) for i in range(21) for x in ("Apache-2.0", "MIT", "all-rights-reserved") if i or x != "MIT"]
    assert found == expected


def test_license_wordings_in_use(spark):
    conditions = (
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the"
        " following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this\n"
        "list of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above"
        " copyright notice,\nthis list of conditions and the following disclaimer in the documentation\nand/or other"
        " materials provided with the distribution.\n\n"
    )
    disclaimer = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"'
    wordings = [
        ("MIT", "This project is licensed under the terms of the MIT license."),
        ("MIT", "Code is available under the MIT Licence"),
        ("GPL-3.0", "Licensed under the GNU General Public License v3.0"),
        ("GPL-2.0", "Foo is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public"
                    " License as published by\nthe Free Software Foundation; either version 2, or (at your option)\nany later version."),
        ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nCopyright (C) 2007 Free Software Foundation, Inc."),
        ("ISC", "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby"
                " granted, provided that the above\ncopyright notice and this permission notice appear in all copies."),
        ("Unlicense", "This is free and unencumbered software released into the public domain."),
        ("BSD-2-Clause", conditions + disclaimer),
        ("BSD-3-Clause", f"{conditions}3. Neither the name of Foo nor the names of its\ncontributors may be used to endorse or"
                         f" promote products derived from\nthis software without specific prior written permission.\n\n{disclaimer}"),
        ("CC-BY-SA-3.0", "Text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License"),
        ("MIT", "License: MIT"),
        ("MIT", '{"name": "foo", "license": "MIT"}'),
        ("MIT", "# MIT License\n\nCopyright (c) Foo"),
        ("Apache-2.0", "Published by Foo. Released under the\nApache License 2.0\n"),
        (None, "This work is not in the public domain."),
        (None, "He came out under GPL 3 last year."),
        (None, "The MIT License is short, and many like it."),
        (None, "No rights reserved."),
        (None, "The band released under the bridge a song about the MIT and its many rights."),
    ]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, (_, t) in enumerate(wordings)], DOCS)
    found = sorted((r.doc_id, r.license) for r in find_licenses(docs).collect())
    assert found == [(i, name) for i, (name, _) in enumerate(wordings) if name]


def test_all_licenses_of_a_choice_are_found(spark):
    texts = ["Dual licensed under MIT or Apache-2.0.", "Licensed under the MIT License, the author says, or not.", "MIT License", "MIT License"]
    found = find_licenses(spark.createDataFrame([(min(i, 2), t, None, None, None) for i, t in enumerate(texts)], DOCS)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(0, "Apache-2.0"), (0, "MIT"), (1, "MIT"), (2, "MIT"), (2, "MIT")]


def test_minimum_cut_equals_cheapest_labelling():
    rng = random.Random(3)
    for _ in range(60):
        n = rng.randint(1, 7)
        pull = [rng.randint(-9, 9) for _ in range(n)]
        ties = [(a, b, rng.randint(0, 6)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(kept):
            missed = sum(abs(p) for p, k in zip(pull, kept, strict=True) if (p > 0) != k and p)
            return missed + sum(c for a, b, c in ties if kept[a] != kept[b])

        assert cost(source_side(pull, ties)) == min(map(cost, itertools.product([False, True], repeat=n)))


def test_main_text_of_other_layouts():
    # Pages made up for the test.
    said = "This sentence tells the reader about the rivers and bridges of the old town."
    story = f"<h1>Old bridges</h1><p>{said}</p><ul><li>first</li><li>second</li></ul><table><tr><td>one cell</td></tr></table>"
    wanted = f"Old bridges {said} first second one cell"
    menu = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>About us</a></li></ul>"
    comments = f"<div id='comments'><article class='comment-body'><p>{said}</p></article></div>"
    assert main_text(f"<body><div><div>{menu}</div><div>{story}</div>{comments}</div></body>") == wanted
    assert main_text(f"<div class='with-sidebar'><div class='content sidebar-right'>{story}</div></div>") == wanted
    assert main_text(f"<article class='post comments-open'>{story}{comments}</article>") == wanted
    assert main_text(f"<article>{story}<p style='display: none'>{said}</p></article>") == wanted
    assert main_text(f"<main><header>{story}</header></main><div class='sidebar'><p>{said}</p></div>") == wanted


def test_main_text(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site name</header>
    <nav><ul><li><a href="/">Home</a><li><a href="/x">News</a></ul></nav><div class="cookie-notice">We use cookies.</div>
    <article><header><h1>A &amp; B</h1></header><p>First  <b>pa</b>rt<br>of it.<p>Second, longer part of the story, with more words.
    <aside>Related story</aside><script>var p = "<p>no</p>"</script><p>End.</article>
    <section id="comments"><article class="comment"><p>I liked this story very much, thanks for it.</p></article></section>
    <form>Subscribe <input></form><footer>&copy; Site</footer></body></html>"""
    assert main_text(page) == "A & B First part of it. Second, longer part of the story, with more words. End."
    rows = [(1, "u", page, "t"), (2, None, None, "t"), (3, "u", "", "t"), (4, "u", "<nav>Menu</nav>", "t"), (5, "u", f"<article>{'<p>One more line.' * 5000}", "t")]
    found = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert [found[i].text for i in (2, 3, 4)] == ["", "", ""]
    assert found[5].n_chars == 5000 * len("One more line. ") - 1
