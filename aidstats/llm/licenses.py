"""Find licence texts in documents with a generalised suffix automaton.

The automaton holds every run of words of all licence templates.  A document
is streamed through it to obtain, at each word, the longest run that ends
there and occurs in a template.  Long runs are chained in template order, and
a template counts as present when the chain covers enough of it.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from aidstats.llm._text import filled, in_chunks, split_words, starts_of

#: Phrases that name a licence by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
_PHRASE_OF = {label: phrase for phrase, label in PHRASES.items()}
#: Wording of the licences' notices, and of passages that their full texts have, by label.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    ("mit", "released under the mit license"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nd", "this work is licensed under a creative commons attribution noderivatives 4 0 international license"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-nc-sa", "this work is licensed under a creative commons attribution noncommercial sharealike 4 0 international license"),
    ("cc-by-nc-nd", "this work is licensed under a creative commons attribution noncommercial noderivatives 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation"),
    ("epl-2", "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0"),
    ("apache-2", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce prepare derivative works of"),
    ("gpl", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("mpl-2", "contributor means each individual or legal entity that creates contributes to the creation of or owns covered software"),
    ("cc0", "the person who associated a work with this deed has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law"),
    ("cc0", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders all of affirmer s copyright and related rights"),
    ("unlicense", "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use compile sell or distribute this software"),
)
#: Shortest run of words that counts, most words skipped between two runs, and the share of a template to cover.
SHORTEST, GAP, COVERED = 3, 8, 0.7

# Letters in lower case; everything else of ASCII but digits becomes a space.
_FOLD = np.array([c if c >= 128 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256)], np.uint8)


def folded(texts: pa.Array) -> pa.Array:
    """Texts with ASCII letters in lower case and other ASCII characters but digits as spaces."""
    texts = pa.concat_arrays([filled(texts)])
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return pa.StringArray.from_buffers(len(texts), texts.buffers()[1], pa.py_buffer(_FOLD[data].tobytes()), offset=texts.offset)


class SuffixAutomaton:
    """Generalised suffix automaton over lists of symbols, with every place where a state's runs end."""

    def __init__(self, templates: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [set()]
        for number, template in enumerate(templates):
            state = 0
            for place, symbol in enumerate(template):
                state = self._extend(state, symbol)
                self.ends[state].add((number, place))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def _new(self, length: int, link: int, arrows: dict[int, int]) -> int:
        self.next.append(arrows)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, state: int, symbol: int, target: int) -> int:
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.next[last]:
            return self._split(last, symbol, self.next[last][symbol])
        made, state = self._new(self.length[last] + 1, 0, {}), last
        while state >= 0 and symbol not in self.next[state]:
            self.next[state][symbol] = made
            state = self.link[state]
        if state >= 0:
            self.link[made] = self._split(state, symbol, self.next[state][symbol])
        return made

    def matches(self, symbols: list[int]):
        """(end, length, state) of every run found in a template that the next symbol can't extend."""
        state, length = 0, 0
        for place, symbol in enumerate([*symbols, -1]):
            before = (place - 1, length, state)
            while state and symbol not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.next[state]:
                state, length = self.next[state][symbol], length + 1
            if length <= before[1]:
                yield before


@lru_cache(maxsize=1)
def _templates() -> tuple[pa.Array, SuffixAutomaton, np.ndarray, list[list[int]]]:
    texts = [text.split() for _, text in TEMPLATES]
    words = sorted({word for text in [*texts, *(phrase.split() for phrase in PHRASES)] for word in text})
    number = {word: i for i, word in enumerate(words)}
    coded = [[number[word] for word in text] for text in texts]
    pairs = np.zeros((len(words) + 1, len(words) + 1), bool)
    for text in coded:
        pairs[text[:-1], text[1:]] = True
    return pa.array(words), SuffixAutomaton(coded), pairs, [[number[w] for w in phrase.split()] for phrase in PHRASES]


def covered_spans(symbols: list[int]) -> list[tuple[int, float, int, int]]:
    """(template, share covered, first word, last word) for each chain of matching runs in a stretch of words.

    Of chains that overlap, the one that covers most of the template is given.
    """
    _, automaton, _, _ = _templates()
    chains: dict[int, list[tuple[int, int, int, int]]] = {}
    found: dict[int, list[tuple[float, int, int]]] = {}
    for end, length, state in automaton.matches(symbols):
        if length < SHORTEST:
            continue
        for template, place in automaton.ends[state]:
            size = len(TEMPLATES[template][1].split())
            # Extend the best chain that ends before this run in the text and in the template.
            earlier = [c for c in chains.get(template, ()) if c[0] <= end - length and c[1] <= place - length and end - length - c[0] <= GAP]
            before = max(earlier, key=lambda c: c[2], default=(0, 0, 0, end - length + 1))
            total, first = length + before[2], before[3]
            recent = [c for c in chains.get(template, ()) if end - c[0] <= GAP + size]
            chains[template] = [*recent, (end, place, total, first)]
            known = found.setdefault(template, [])
            if known and first <= known[-1][2]:
                known[-1] = max(known[-1], (total / size, first, end), key=lambda c: c[0])
            else:
                known.append((total / size, first, end))
    return [(template, *span) for template, spans in found.items() for span in spans]


def scan(texts: pa.Array) -> list[tuple]:
    """n_words, n_base, first_word, last_word, base_labels, labels, score and spans of each text."""
    words, automaton, pairs, phrases = _templates()
    counts, found = split_words(folded(texts))
    coded = found.dictionary_encode()
    known = pc.fill_null(pc.index_in(coded.dictionary, words), len(words)).to_numpy(zero_copy_only=False)
    symbols = known[coded.indices.to_numpy()] if len(found) else np.zeros(0, np.int64)
    owner, starts = np.repeat(np.arange(len(counts)), counts), starts_of(counts)
    base = [[] for _ in range(len(counts))]
    for phrase, label in zip(phrases, PHRASES.values()):
        size = len(phrase)
        if len(symbols) >= size:
            at = np.flatnonzero(symbols[: len(symbols) - size + 1] == phrase[0])
            for step in range(1, size):
                at = at[symbols[at + step] == phrase[step]]
            for place in at[owner[at] == owner[at + size - 1]].tolist():
                base[owner[place]].append((place - int(starts[owner[place]]), label))
    # Only stretches whose neighbouring words follow each other in a template can hold a long match.
    joined = pairs[symbols[:-1], symbols[1:]] & (owner[:-1] == owner[1:]) if len(symbols) else np.zeros(0, bool)
    edges = np.flatnonzero(np.diff(np.concatenate(([0], joined.astype(np.int8), [0]))))
    begins, stops = edges[::2], edges[1::2] + 1
    long = stops - begins >= SHORTEST
    stretches: dict[int, list[tuple[int, int]]] = {}
    for begin, stop in zip(begins[long].tolist(), stops[long].tolist()):
        near = stretches.setdefault(int(owner[begin]), [])
        if near and begin - near[-1][1] <= GAP:
            near[-1] = (near[-1][0], stop)
        else:
            near.append((begin, stop))
    rows = []
    for i, count in enumerate(counts.tolist()):
        best, covered = 0.0, []
        spans = {(place, place + len(_PHRASE_OF[label].split()) - 1, label) for place, label in base[i]}
        for begin, stop in stretches.get(i, ()):
            for template, share, first, last in covered_spans(symbols[begin:stop].tolist()):
                label, offset = TEMPLATES[template][0], begin - int(starts[i])
                best = max(best, share)
                if share >= COVERED:
                    covered.append((share * len(TEMPLATES[template][1].split()), share, first + offset, last + offset, label))
        # Notices of related licences share most of their words: where finds overlap, the one that covers most words holds.
        held: list[tuple[int, int, str]] = []
        for _, _, first, last, label in sorted(covered, reverse=True):
            if all(last < other[0] or first > other[1] for other in held):
                held.append((first, last, label))
        spans |= set(held)
        names = {label for _, label in base[i]}
        places = [place for place, _ in base[i]]
        labels = names | {label for _, _, label in held}
        score = 1.0 if names else best
        rows.append((count, len(places), min(places, default=None), max(places, default=None),
                     ",".join(sorted(names)), ",".join(sorted(labels)), min(score, 1.0),
                     ",".join(f"{label}:{first}:{last}" for first, last, label in sorted(spans))))
    return rows


def find_licenses(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence phrases and notices in every whole text, a row for each row.

    ``spans`` gives each find as label:first:last, in words counted from 0.
    Null and empty texts have no words, no labels and the score 0.
    """
    schema = StructType([df.schema[key], *(StructField(n, LongType()) for n in ("n_words", "n_base", "first_word", "last_word")),
                         StructField("base_labels", StringType()), StructField("labels", StringType()), StructField("score", DoubleType()), StructField("spans", StringType())])

    def transform(batch: pa.RecordBatch) -> pa.RecordBatch:
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.string()]
        columns = [pa.array(values, kind) for values, kind in zip(zip(*scan(batch.column(text))), kinds)]
        return pa.RecordBatch.from_arrays([batch.column(key), *columns], schema.names)

    return df.select(key, text).mapInArrow(in_chunks(transform, text), schema)
