"""License scan against a plain search for the phrases."""

import re

from tillsight.llm.license_scan import NOTICES, PHRASES, WORD, scan_licenses


def places(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for label, p in PHRASES.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
    return len(words), len(found), min(found, default=(None,))[0], max(found, default=(None,))[0], ",".join(sorted({x for _, x in found}))


def test_exact_places_and_changed_notices(spark):
    texts = ["Released under the MIT License.", "é UNDER the-mit LICENSE under the mit license", "under the the mit license", "cc by nc by nc cc by nc",
             "Licensed under the Apache License, Version 2.0 (CC-BY-NC)", "apache license version 3", None, "", "...", "cc by", "a", "x" * 40_000,
             "w " * 50_000 + "cc by nc", "under\x7fthe\x00mit license", "cc byé nc", "cc by nc"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    out = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, label string, start int")).collect()}
    assert {i: tuple(r)[1:6] for i, r in out.items()} == {i: places(t) for i, t, *_ in rows}
    assert out[0].score == 1 and out[6].score == 0 and out[6].labels == ""


def test_notices_with_added_and_dropped_words(spark):
    words = NOTICES["bsd"].split()
    texts = [" ".join(words), " ".join(words[:9] + ["all"] + words[9:]), " ".join(words[:6] + words[8:]), " ".join(words[:5]), " ".join(words[::-1]),
             "This work is licensed under the GNU General Public License, version 3."]
    out = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [out[i].labels for i in range(6)] == ["bsd", "bsd", "bsd", "", "", "gpl-3"]
    assert out[0].score == 1 > out[1].score > 0.6 and all(r.n_base == 0 for r in out.values())


def test_related_licenses_are_told_apart(spark):
    cases = [(text, label) for label, text in NOTICES.items()]
    cases += [("Licensed under a Creative Commons Attribution (CC BY) 4.0 International License. Commercial use is welcome.", "cc-by"),
              ("licensed under a Creative Commons Attribution-Non-Commercial 4.0 International License", "cc-by-nc"),
              ("licensed under the GNU General Public License v3", "gpl-3"), ("licensed under the GNU General Public License (GPL) version 2", "gpl-2"),
              ("This library is licensed under the GNU Lesser General Public License, version 3.", "lgpl-3"),
              ("licensed under the GNU Library General Public License version 2", "lgpl-2"),
              ("licensed under the GNU Affero General Public License v3", "agpl-3"),
              ("licensed under the GNU Affero General Public License version 4", ""),
              ("under the terms of the GNU General Public License as published by the Free Software Foundation", "gpl"),
              ("under the terms of the GNU Library General Public License as published by the Free Software Foundation", "lgpl"),
              ("licensed under the Apache License version 1.1 you may not use this file except in compliance with the license", "")]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: r.labels for r in scan_licenses(docs).collect()}
    assert [(text, found[i]) for i, (text, _) in enumerate(cases)] == cases


def test_repeated_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "cc by nc"), (None, "cc by nc"), (1, None), (1, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_base) for r in scan_licenses(docs).collect()) == [(0, 1), (0, 1), (1, 0), (1, 0)]
    assert scan_licenses(docs.limit(0)).count() == 0
