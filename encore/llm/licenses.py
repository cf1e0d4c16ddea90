"""Finds licence notices in texts.

All notice templates go into one generalised suffix automaton over words.  Each
text streams through it once.  After every word the automaton gives the longest
run of words, ending there, that stands in some template.  Long runs that follow
each other in text and template are chained, and a template whose words a chain
covers well enough labels the text.  Fixed phrases are read off the same states,
so a phrase is found wherever its words stand one after another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import map_texts, read_table
from encore.llm.words import folded_words

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_GNU = "under the terms of the GNU {} as published by the Free Software Foundation, "

# The notices that licences ask for or that usually name them, and the openings of their full texts.
TEMPLATES = [
    ("mit", "Released under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    ("apache-2", "Licensed under the Apache License, Version 2.0."),
    ("apache-2", "Apache License Version 2.0, January 2004"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by", "Creative Commons Attribution 4.0 International License"),
    ("cc-by", "Creative Commons Attribution 4.0 International Public License"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("gpl-3", _GNU.format("General Public License") + "either version 3 of the License"),
    ("gpl-3", _GNU.format("General Public License") + "version 3"),
    ("gpl-3", "GNU General Public License Version 3, 29 June 2007"),
    ("gpl-2", "licensed under the GNU General Public License, version 2"),
    ("gpl-2", _GNU.format("General Public License") + "either version 2 of the License"),
    ("gpl-2", _GNU.format("General Public License") + "version 2"),
    (
        "gpl-2",
        "under the terms of the GNU General Public License version 2 as published by the Free "
        "Software Foundation",
    ),
    ("gpl-2", "GNU General Public License Version 2, June 1991"),
    ("gpl-1", _GNU.format("General Public License") + "either version 1, or any later version"),
    ("gpl-1", "GNU General Public License Version 1, February 1989"),
    ("agpl-3", _GNU.format("Affero General Public License") + "either version 3 of the License"),
    ("agpl-3", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("lgpl", "licensed under the GNU Lesser General Public License"),
    ("lgpl", _GNU.format("Lesser General Public License") + "either version 3 of the License"),
    ("lgpl", _GNU.format("Lesser General Public License") + "either version 2.1 of the License"),
    ("lgpl", _GNU.format("Library General Public License") + "either version 2 of the License"),
    ("lgpl", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("lgpl", "GNU Lesser General Public License Version 2.1, February 1999 Copyright (C)"),
    ("lgpl", "GNU Library General Public License Version 2, June 1991"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("mpl-2", "Mozilla Public License Version 2.0 1. Definitions"),
]


class SuffixAutomaton:
    """A generalised suffix automaton of word sequences.

    ``ends[state]`` lists (template, end position) for every place where the
    state's sequences end.  The templates are a short fixed list, so the
    automaton has a few hundred states.
    """

    def __init__(self, sequences: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [set()]
        for k, words in enumerate(sequences):
            state = 0
            for at, word in enumerate(words):
                state = self._extend(state, word)
                self.ends[state].add((k, at + 1))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def _add(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for ``state`` followed by ``word``, exact in length."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.next[state]:
            return self._split(state, word)
        new = self._add(self.length[state] + 1, 0, {})
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def matches(self, words: list[bytes]):
        """Yield (end, length, state) after each word that stands in a template."""
        state = length = 0
        following, known = self.next, self.next[0]
        for at, word in enumerate(words, 1):
            if word not in known:
                state = length = 0
                continue
            while word not in following[state]:
                state = self.link[state]
                length = self.length[state]
            state = following[state][word]
            length += 1
            yield at, length, state


def _chains(runs: list[tuple[int, int, int, int]], most_gap: int) -> list[tuple[int, int, int]]:
    """Chain runs (start, end, template start, template end) of one template.

    Returns (start, end, template words covered) per chain.  Runs join a chain
    if they go on in both text and template, at most ``most_gap`` words later.
    """
    chains: list[list[int]] = []
    for start, end, t_start, t_end in sorted(runs):
        for chain in reversed(chains[-4:]):
            if chain[1] <= start <= chain[1] + most_gap and chain[3] <= t_start <= chain[3] + most_gap:
                chain[1], chain[2], chain[3] = end, chain[2] + t_end - t_start, t_end
                break
        else:
            chains.append([start, end, t_end - t_start, t_end])
    return [(start, end, covered) for start, end, covered, _ in chains]


def scan_licenses(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    phrases: dict[str, str] = PHRASES,
    templates: list[tuple[str, str]] = TEMPLATES,
    least_run: int = 2,
    most_gap: int = 3,
    least_cover: float = 0.8,
) -> DataFrame:
    """Licence notices of every whole text, one row per row of ``documents``.

    ``phrases`` maps fixed phrases to labels; ``places`` lists where one starts,
    as word positions from 0.  ``spans`` lists covered template spans (label,
    start and end word, share of the template's words).  Runs shorter than
    ``least_run`` words are not chained, and spans that cover less than
    ``least_cover`` of their template are dropped.

    Null and empty texts have no words and no labels.  Repeated rows give
    repeated results, and other columns, whatever their names, are not read.
    """
    fixed = [(folded_words(p.encode()), label) for p, label in phrases.items()]
    notices = [(folded_words(t.encode()), label) for label, t in templates]
    automaton = SuffixAutomaton([words for words, _ in fixed + notices])
    # Phrases that end where a state ends: its own and those of all its suffixes.
    whole: list[set[tuple[int, str]]] = [set() for _ in automaton.ends]
    for state in sorted(range(1, len(whole)), key=automaton.length.__getitem__):
        shorter = automaton.length[automaton.link[state]]
        whole[state] = whole[automaton.link[state]] | {
            (at, fixed[k][1])
            for k, at in automaton.ends[state]
            if k < len(fixed) and at == len(fixed[k][0]) and shorter < at <= automaton.length[state]
        }
    ends_in = [[(k, at) for k, at in sorted(ends) if k >= len(fixed)] for ends in automaton.ends]

    def scan(value: bytes | None) -> tuple:
        words = folded_words(value)
        places, runs = [], {}
        before = (0, 0, 0)
        for found in [*automaton.matches(words), (0, 0, 0)]:
            end, length, state = found
            places += [(end - n, label) for n, label in whole[state] if n <= length]
            # A run is as long as it gets when the next word does not lengthen it.
            if before[1] >= least_run and not (end == before[0] + 1 and length == before[1] + 1):
                for k, at in ends_in[before[2]]:
                    start, t_start = before[0] - before[1], at - before[1]
                    runs.setdefault(k, []).append((start, before[0], t_start, at))
            before = found
        spans = []
        for k, of_template in runs.items():
            size, label = len(notices[k - len(fixed)][0]), notices[k - len(fixed)][1]
            spans += [
                {"label": label, "start": start, "end": end, "cover": covered / size}
                for start, end, covered in _chains(of_template, most_gap)
                if covered >= least_cover * size
            ]
        return len(words), [{"start": s, "label": label} for s, label in sorted(places)], spans

    return map_texts(
        documents,
        [doc_id],
        text,
        scan,
        "n_words long, places array<struct<start: long, label: string>>, "
        "spans array<struct<label: string, start: long, end: long, cover: double>>",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document: those of fixed phrases, and all.

    ``score`` is 1 for a fixed phrase, else the best cover of a template.
    """
    found = scan_licenses(read_table(spark, folder, "documents"))
    base, spans = F.col("places.label"), F.col("spans.label")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, spans)).alias("labels"),
        F.when(F.size("places") > 0, 1.0)
        .otherwise(F.coalesce(F.array_max("spans.cover"), F.lit(0.0)))
        .alias("score"),
    )
