"""Licence notices, benchmark passages, repeated passages and repeated lines against brute force."""

import re
from collections import Counter

from corpus import frame, odd_rows, rows, sentences
from pyspark.sql import functions as F

from encore.llm import decontamination, licenses, line_dedup, substrings

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def folded(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_licenses(spark):
    texts = [
        "Released UNDER the MIT-License. Under the mit license again",
        "Licensed under the Apache License, Version 2.0.",
        "This is licensed under the GNU General Public License, version 3. Été",
        "the license of mit is under the table",
        "CC\nBY-NC cc by nc",
    ]
    found = licenses.scan_licenses(frame(spark, rows(texts) + odd_rows())).collect()
    assert len(found) == len(texts) + len(odd_rows())
    by_id = {r.doc_id: r for r in found}
    for row in rows(texts) + odd_rows():
        words, places = folded(row[1]), []
        for phrase, label in licenses.PHRASES.items():
            p = phrase.split()
            places += [(k, label) for k in range(len(words)) if words[k : k + len(p)] == p]
        assert by_id[row[0]].n_words == len(words)
        assert [tuple(p) for p in by_id[row[0]].places] == sorted(places)
    assert {s.label for s in by_id[3].spans} == {"gpl-3"}
    assert not by_id[4].spans and not by_id[904].spans


def test_standard_notices(spark):
    header = """# This {} is free software{} you can redistribute it and/or modify
        # it under the terms of the GNU {} as published by
        # the Free Software Foundation{} either version {} of the License, or
        # (at your option) any later version."""
    gpl, lesser = "General Public License", "Lesser General Public License"
    title = """                GNU {}
                       Version {}

     Copyright (C) Free Software Foundation, Inc. <https://fsf.org/>
     Everyone is permitted to copy and distribute verbatim copies"""
    notices = [
        ("gpl-3", header.format("program", ":", gpl, ",", "3")),
        ("gpl-2", header.format("program", ";", gpl, ";", "2")),
        ("lgpl", header.format("library", ";", lesser, ";", "2.1")),
        ("lgpl", header.format("library", ":", lesser, ",", "3")),
        ("agpl-3", header.format("program", ":", "Affero " + gpl, ",", "3")),
        ("gpl-3", title.format(gpl.upper(), "3, 29 June 2007")),
        ("gpl-2", title.format(gpl.upper(), "2, June 1991")),
        ("lgpl", title.format(lesser.upper(), "3, 29 June 2007")),
        ("mpl-2", "Mozilla Public License Version 2.0\n======\n\n1. Definitions"),
        ("", "Some other software is covered by the GNU Lesser General Public License instead."),
        ("", 'means either the GNU General Public License, Version 2.0, the GNU Lesser General Public License, Version 2.1'),
    ]
    found = licenses.scan_licenses(frame(spark, rows([text for _, text in notices]))).collect()
    labels = {r.doc_id: ",".join(sorted({s.label for s in r.spans})) for r in found}
    assert [labels[k + 1] for k in range(len(notices))] == [label for label, _ in notices]


def test_contamination(spark, monkeypatch):
    parts = sentences(1, 12, 15)
    items = [(k, p) for k, p in enumerate(parts[:6])] + [(6, "Short Item"), (7, None), (None, parts[6]), (0, parts[0])]
    texts = [
        f"x {parts[0]} y", parts[1][8:], f"{parts[2].upper()}! {parts[3]}", "a short item.", parts[6], *parts[7:], "Ünïc " + parts[4],
    ]
    documents = frame(spark, rows(texts) + odd_rows())
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def check():
        found = {r.doc_id: r for r in decontamination.find_contamination(documents, benchmark)
                 .withColumn("n_hit", decontamination.words_hit(F.col("hits"))).collect()}
        for row in rows(texts) + odd_rows():
            words, hit, names = folded(row[1]), set(), set()
            for item, text in items:
                w = folded(text)
                for k in range(max(1, len(w) - 9) if w else 0):
                    window = w[k : k + 10]
                    for at in range(len(words)):
                        if words[at : at + len(window)] == window:
                            hit |= set(range(at, at + len(window)))
                            names |= {str(item)} if item is not None else set()
            got = found[row[0]]
            assert (got.n_words, got.n_hit, sorted(got["items"])) == (len(words), len(hit), sorted(names))
            for h in got.hits:
                part = row[1].encode()[h.from_byte : h.to_byte].decode()
                assert folded(part) == words[h.start : h.end]

    check()
    monkeypatch.setattr(decontamination, "PATTERNS", 7)  # many blocks, the same result
    check()
    clean = decontamination.drop_contaminated(documents, benchmark)
    assert clean.columns == documents.columns and clean.count() == documents.count() - 6


def test_repeated_passages(spark):
    parts = sentences(2, 8, 60)
    edited = " ".join(w if k % 41 else "new" for k, w in enumerate(parts[3].split()))
    texts = [parts[0], f"{parts[1]} {parts[0][5:]}", "\n".join([parts[2], "cut", parts[2]]), parts[3], edited, parts[4],
             "again " * 50, parts[5][:-30] + " end", parts[5]]
    data = rows(texts) + odd_rows()
    got = substrings.remove_repeated_passages(frame(spark, data))
    runs = Counter(tuple(w[k : k + 35]) for r in data for w in [(r[1] or "").split()] for k in range(len(w) - 34))
    want = []
    for r in data:
        w = (r[1] or "").split()
        gone = {k + j for k in range(len(w) - 34) if runs[tuple(w[k : k + 35])] > 1 for j in range(35)}
        want.append((r[0], len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_repeated_lines(spark):
    lines = sentences(3, 40, 12)
    near = [" ".join(["new", *line.split()[1:]]) for line in lines[:10]]
    texts = ["\n".join(lines[k : k + 5]) for k in range(0, 40, 5)] + ["\n".join(near), "\n".join([lines[7], "unseen", "", "unseen"])]
    data = rows(texts) + odd_rows()[:5]
    documents = frame(spark, data)
    want, seen = [], []
    for r in sorted(data):
        for k, line in enumerate((r[1] or "").split("\n")):
            words = frozenset(line.split())
            if words and r[0] != 904:
                if any(5 * len(words & s) >= 4 * len(words | s) for s in seen):
                    want.append((r[0], k))
                seen.append(words)
    found = line_dedup.find_repeated_lines(documents).select("doc_id", "line").collect()
    assert sorted(map(tuple, found)) == sorted(want)
    cut = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(documents).collect()}
    assert cut[10] == "unseen\n" and cut[900] is None and cut[901] == ""


def test_repeated_lines_of_many_lengths(spark):
    """Similar lines on both sides of every length limit, groups of near copies, and words parted by tabs."""
    texts = []
    for k, length in enumerate([3, 4, 5, 9, 40, 79, 81, 99, 130, 200]):
        words = sentences(50 + k, 1, length, 5000)[0].split()
        edited = lambda n: [f"new{k}x{n}x{i}" if i < n else w for i, w in enumerate(words)]
        longer = [*words, *(f"more{k}x{i}" for i in range(length // 4))]
        near = [" ".join(edited(n)) for n in sorted({1, length // 9, length // 9 + 1, length // 5})]
        texts += [" ".join(words), "\n".join(near), "\t".join(words[::-1]), " \v".join(longer), "  ".join([*longer, "last"])]
    want, seen = [], []
    for doc, text in enumerate(texts, 1):
        for k, line in enumerate(text.split("\n")):
            words = frozenset(line.split())
            if any(5 * len(words & s) >= 4 * len(words | s) for s in seen):
                want.append((doc, k))
            seen.append(words)
    found = line_dedup.find_repeated_lines(frame(spark, rows(texts))).select("doc_id", "line").collect()
    assert sorted(map(tuple, found)) == want


def test_empty_tables(spark):
    none = frame(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    assert licenses.scan_licenses(none).count() == 0
    assert decontamination.find_contamination(none, items).count() == 0
    assert substrings.remove_repeated_passages(none).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0
    full = frame(spark, rows(["some text"]))
    assert not decontamination.find_contamination(full, items).first().hits
