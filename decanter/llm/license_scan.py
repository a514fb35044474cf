"""Licence notices in texts, by matching statistics against a suffix automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.llm import tokens

#: Short names of licences; each place where one stands counts.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def _creative_commons() -> dict[str, str]:
    """Names of the Creative Commons licences with all spellings and orders of their conditions."""
    spellings = {"": [""], "-nc": [" nc", " noncommercial", " non commercial"], "-sa": [" sa", " sharealike", " share alike"],
                 "-nd": [" nd", " noderivatives", " noderivs", " no derivatives", " no derivs"]}
    names = {}
    for first, second in (("", ""), ("-nc", ""), ("-sa", ""), ("-nd", ""), ("-nc", "-sa"), ("-nc", "-nd")):
        for start in ("cc by", "cc attribution", "creative commons by", "creative commons attribution",
                      "creativecommons org licenses by"):
            for one, other in product(spellings[first], spellings[second]):
                names[start + one + other] = names[start + other + one] = f"cc-by{first}{second}"
    return names


#: All names of licences. Where one is part of a longer one, only the longer counts.
NAMES = PHRASES | _creative_commons() | {name: label for label, names in {
    "gpl": ("gnu gpl", "spdx license identifier gpl"),
    "lgpl": ("gnu lesser general public license", "gnu library general public license", "lesser general public license",
             "library general public license", "gnu lgpl", "spdx license identifier lgpl"),
    "agpl": ("gnu affero general public license", "affero general public license", "gnu agpl",
             "spdx license identifier agpl"),
    "gfdl": ("gnu free documentation license", "spdx license identifier gfdl"),
    "apache": ("spdx license identifier apache",),
    "mit": ("spdx license identifier mit",),
    "bsd": ("bsd license", "bsd 2 clause", "bsd 3 clause", "spdx license identifier bsd"),
    "0bsd": ("zero clause bsd", "zero clause bsd license", "spdx license identifier 0bsd"),
    "isc": ("isc license", "spdx license identifier isc"),
    "mpl": ("mozilla public license", "mpl 2 0", "spdx license identifier mpl"),
    "epl": ("eclipse public license", "spdx license identifier epl"),
    "eupl": ("european union public license", "spdx license identifier eupl"),
    "ecl": ("educational community license", "spdx license identifier ecl"),
    "boost": ("boost software license", "spdx license identifier bsl"),
    "artistic": ("artistic license 1 0", "artistic license 2 0", "artistic license version 2 0",
                 "spdx license identifier artistic"),
    "zlib": ("zlib license", "spdx license identifier zlib"),
    "unlicense": ("the unlicense", "spdx license identifier unlicense"),
    "cc0": ("cc0 1 0", "cc0 license", "creative commons zero", "creativecommons org publicdomain zero"),
}.items() for name in names}
NAMES |= {name.replace("license", "licence"): label for name, label in NAMES.items() if name.endswith(" license")}

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
    General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
    option) any later version."""
_CREATIVE_COMMONS = "This work is licensed under a Creative Commons Attribution{} 4.0 International License"

#: Public notices that authors put into their works, with the label of the licence. Words between
#: asterisks tell a licence from others with like notices, and must stand there.
NOTICES = (
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"""),
    ("boost", """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
    software and accompanying documentation covered by this license (the "Software") to use, reproduce, display,
    distribute, execute, and transmit the Software, and to prepare derivative works of the Software"""),
    ("apache", """Licensed under the *Apache* License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at"""),
    ("mpl", """This Source Code Form is subject to the terms of the *Mozilla* Public License, v. 2.0. If a copy of the
    MPL was not distributed with this file, You can obtain one at"""),
    ("gpl", _GNU.format("")),
    ("lgpl", _GNU.format("*Lesser*")),
    ("lgpl", _GNU.format("*Library*")),
    ("agpl", _GNU.format("*Affero*")),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met"""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, *provided* that the above copyright notice and this permission notice appear in all copies"""),
    ("0bsd", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted"""),
    ("hpnd", """Permission to use, copy, modify, and distribute this software and its *documentation* for any purpose
    and without fee is hereby granted, provided that the above copyright notice appear in all copies and that both that
    copyright notice and this permission notice appear in supporting documentation"""),
    ("zlib", """Permission is granted to anyone to use this software for any purpose, including commercial applications,
    and to alter it and redistribute it freely, subject to the following restrictions"""),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-by", _CREATIVE_COMMONS.format("")),
    ("cc-by-nc", _CREATIVE_COMMONS.format("-*NonCommercial*")),
    ("cc-by-sa", _CREATIVE_COMMONS.format("-*ShareAlike*")),
    ("cc-by-nd", _CREATIVE_COMMONS.format("-*NoDerivatives*")),
    ("cc-by-nc-sa", _CREATIVE_COMMONS.format("-*NonCommercial*-*ShareAlike*")),
    ("cc-by-nc-nd", _CREATIVE_COMMONS.format("-*NonCommercial*-*NoDerivatives*")),
)
#: Matches of fewer words don't count towards a notice.
LEAST_MATCH = 4
#: Words that may be missing or added between two matches of one span.
MOST_GAP = 12
#: Part of a notice's words that a span must cover.
LEAST_COVERAGE = 0.5


def words_of(text: str) -> list[str]:
    """Words of a text in lower case: ASCII letters and digits, and non-ASCII characters."""
    for chunk in tokens.chunks(pa.array([text])):
        words, data = tokens.words(chunk, tokens.ALPHANUMERIC), tokens.LOWER[chunk.data].tobytes()
        return [data[a:b].decode() for a, b in zip(words.starts, words.ends)]
    return []


class SuffixAutomaton:
    """All runs of words that stand in any of the given word lists.

    State s stands for runs that end at the same places. ``ends[s]`` holds those places as
    (list, position after the run), ``whole[s]`` the lists that such a run ends with.
    """

    def __init__(self, lists: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, words in enumerate(lists):
            last = 0
            for position, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].add((number, position + 1))
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(by_length):
            self.ends[self.link[state]] |= self.ends[state]
        self.whole: list[list[int]] = [[] for _ in self.next]
        for number, words in enumerate(lists):
            state = 0
            for word in words:
                state = self.next[state][word]
            self.whole[state].append(number)
        for state in by_length:
            self.whole[state] += self.whole[self.link[state]]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state after ``word``, cut to the runs that extend those of ``state``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def match(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """For each word, the state and length of the longest run ending there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


class Scanner:
    """Finds the phrases, names and notices in chunks of texts."""

    def __init__(self):
        self.labels = [*NAMES.values(), *(label for label, _ in NOTICES)]
        lists = [words_of(text) for text in (*NAMES, *(text for _, text in NOTICES))]
        # Places in each notice of the words that must stand there.
        self.telling = [{words.index(word.lower()) for word in re.findall(r"\*(\w+)\*", text)}
                        for words, (_, text) in zip(lists[len(NAMES):], NOTICES)]
        vocabulary = sorted({word for words in lists for word in words}, key=tokens.hash_word)
        number = {word: i for i, word in enumerate(vocabulary)}
        self.hashes = np.array([tokens.hash_word(word) for word in vocabulary], np.uint64)
        self.sizes = [len(words) for words in lists]
        lists = [[number[word] for word in words] for words in lists]
        self.automaton = SuffixAutomaton(lists)
        self.pairs = np.zeros((len(vocabulary) + 1,) * 2, bool)
        for words in lists:
            self.pairs[words[:-1], words[1:]] = True

    def scan(self, chunk: tokens.Chunk) -> Iterator[tuple[int, list, list]]:
        """Per text: its number of words, phrase places ``(start, label)`` and spans of names and
        notices ``(start, end, label, coverage)``."""
        words = tokens.words(chunk, tokens.ALPHANUMERIC)
        hashes = tokens.span_hashes(tokens.LOWER[chunk.data], words.starts, words.ends)
        ids = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        ids[self.hashes[ids] != hashes] = len(self.hashes)
        # Only runs whose neighbouring words stand together in some notice can match further.
        joined = np.zeros(len(ids) + 1, bool)
        joined[1:-1] = self.pairs[ids[:-1], ids[1:]] if len(ids) else False
        joined[words.bounds] = False
        edges = np.flatnonzero(joined[1:] != joined[:-1])
        begins, ends = edges[::2], edges[1::2] + 1
        first = np.searchsorted(begins, words.bounds)
        for text in range(chunk.size):
            start, names, matches = words.bounds[text], [], {}
            for a, b in zip(begins[first[text]:first[text + 1]], ends[first[text]:first[text + 1]]):
                self._run(ids[a:b].tolist(), int(a - start), names, matches)
            places = [(at, self.labels[number]) for at, _, number in names if number < len(PHRASES)]
            yield int(words.bounds[text + 1] - start), places, self._spans(names, matches)

    def _run(self, ids: list[int], start: int, names: list, matches: dict[int, list]) -> None:
        steps = [*self.automaton.match(ids), (0, 0)]
        for i, (state, length) in enumerate(steps[:-1]):
            for number in self.automaton.whole[state]:
                if number < len(NAMES) and self.sizes[number] <= length:
                    names.append((start + i + 1 - self.sizes[number], start + i + 1, number))
            if length >= LEAST_MATCH and steps[i + 1][1] <= length:
                for number, end in self.automaton.ends[state]:
                    if number >= len(NAMES):
                        matches.setdefault(number, []).append((start + i + 1 - length, end - length, length))

    def _spans(self, names: list[tuple[int, int, int]], matches: dict[int, list]) -> list[tuple[int, int, str, float]]:
        """The longest names, and the notices that cover most words where several share some.

        A notice whose words belong to the name of another licence is that licence's.
        """
        spans: list[tuple[int, int, str, float]] = []
        for start, end, number in sorted(names, key=lambda name: (name[0], -name[1])):
            if not spans or end > spans[-1][1]:
                spans.append((start, end, self.labels[number], 1.0))
        named = {word: label for start, end, label, _ in spans for word in range(start, end)}
        taken: set[int] = set()
        for number, chain in sorted(self._chains(matches), key=lambda found: -sum(part[2] for part in found[1])):
            label, words = self.labels[number], {at + k for at, _, length in chain for k in range(length)}
            if taken.isdisjoint(words) and all(named.get(word, label) == label for word in words):
                taken |= words
                spans.append((min(words), max(words) + 1, label, len(words) / self.sizes[number]))
        return sorted(spans)

    def _chains(self, matches: dict[int, list]) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """Matches that follow each other in both the text and the notice, if they cover enough of it."""
        for number, found in matches.items():
            chains: list[list[tuple[int, int, int]]] = []  # each match: start, start in the notice, words
            for start, at, length in sorted(found):
                for chain in chains:
                    last = chain[-1]
                    if 0 <= start - last[0] - last[2] <= MOST_GAP and 0 <= at - last[1] - last[2] <= MOST_GAP:
                        chain.append((start, at, length))
                        break
                else:
                    chains.append([(start, at, length)])
            for chain in chains:
                covered = {at + k for _, at, length in chain for k in range(length)}
                if len(covered) >= LEAST_COVERAGE * self.sizes[number] and self.telling[number - len(NAMES)] <= covered:
                    yield number, chain


@lru_cache(maxsize=1)
def _scanner() -> Scanner:
    return Scanner()


_PLACE = pa.struct([("start", pa.int64()), ("label", pa.string())])
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("coverage", pa.float64())])


def scan(text: Column) -> Column:
    """Licence phrases, names and notices of each whole text.

    A struct of the number of words ``n_words``, the ``phrases`` with the word where each
    starts, and the ``notices`` with their first word, the word after their last, and the part
    of the notice that is covered. A notice counts if half its words stand there, in runs of
    four or more with small gaps, and with them those that tell it from like notices. Of
    notices that share words, the one that covers most counts. A licence's full name is a
    notice too. Null and empty texts have no words.
    """
    @F.arrow_udf("n_words long, phrases array<struct<start: long, label: string>>, "
                 "notices array<struct<start: long, end: long, label: string, coverage: double>>")
    def scanned(texts: pa.Array) -> pa.Array:
        rows = [row for chunk in tokens.chunks(texts) for row in _scanner().scan(chunk)]
        return pa.StructArray.from_arrays([
            pa.array([n for n, _, _ in rows], pa.int64()),
            pa.array([[dict(zip(("start", "label"), x)) for x in sorted(p)] for _, p, _ in rows], pa.list_(_PLACE)),
            pa.array([[dict(zip(("start", "end", "label", "coverage"), x)) for x in s] for _, _, s in rows],
                     pa.list_(_SPAN))], ["n_words", "phrases", "notices"])

    return scanned(text)


def document_licenses(spark, tables: str) -> DataFrame:
    """Licences of every document, from short phrases alone and from full names and notices.

    ``labels`` has those of the phrases and of the notices. A phrase may be part of another
    licence's name, as in "CC BY-NC", which then gives both labels. The score is 1 where a phrase or name stands, else the largest
    covered part of a notice.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = docs.select("doc_id", scan(F.col("text")).alias("found")).select("doc_id", "found.*")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"), joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(
            F.least(F.lit(1.0), F.coalesce(F.array_max("notices.coverage"), F.lit(0.0)))).alias("score"))
