"""Licence notices in text, found through a positional index of rare words.

The index holds, for the words of each licence template that the whole corpus
uses least, their places in the template.  Every such word in a text proposes
where a template would begin; places that several words agree on are compared
with the whole template, and its key phrases must stand there.  So work follows
the rare words of a text, not the number of templates, and each notice of a text
is found on its own.

Defined cases: null texts are empty; they have no words and no labels.
Repeated rows are scanned each on their own.  Words are runs of letters, digits
and non-ASCII characters, with A-Z in lower case, counted from 0.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.text import WORD_CHARS, Words, hash_words, slices

#: Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


class Template(NamedTuple):
    """A notice as lower-case words, and the phrases it cannot do without."""

    label: str
    text: str
    keys: tuple[str, ...]


def _gnu(label: str, kind: str, version: str) -> Template:
    """The notice that the GNU licences ask for at the top of each file."""
    return Template(label, "is free software you can redistribute it and or modify it under the terms of the "
                    f"gnu {kind} public license as published by the free software foundation either version {version} "
                    "of the license or at your option any later version",
                    (f"gnu {kind} public license", f"version {version} of the license"))


#: Sentences by which common licences are granted or named.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0 the license you may not use this file "
             "except in compliance with the license", ("apache license version 2 0",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met", ("source and binary forms",)),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license",
             ("creative commons attribution",)),
    Template("gpl-2", "licensed under the gnu general public license version 2", ("public license version 2",)),
    Template("gpl-3", "licensed under the gnu general public license version 3", ("public license version 3",)),
    _gnu("gpl-2", "general", "2"),
    _gnu("gpl-3", "general", "3"),
    _gnu("lgpl-2.1", "lesser general", "2 1"),
    _gnu("lgpl-3", "lesser general", "3"),
    _gnu("agpl-3", "affero general", "3"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
             "is hereby granted", ("distribute this software for any purpose",)),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             ("hereby granted free of charge",)),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
             ("mozilla public license",)),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             ("free and unencumbered software",)),
)

#: Identifiers of the SPDX list by the label they stand for.
SPDX = {"apache-2.0": "apache 2 0", "bsd": "bsd 3 clause", "cc-by": "cc by 4 0", "gpl-2": "gpl 2 0", "gpl-3": "gpl 3 0",
        "lgpl-2.1": "lgpl 2 1", "lgpl-3": "lgpl 3 0", "agpl-3": "agpl 3 0", "isc": "isc", "mit": "mit", "mpl-2.0": "mpl 2 0",
        "unlicense": "unlicense"}

TEMPLATES = NOTICES + tuple(Template(label, f"spdx license identifier {words}", (f"license identifier {words}",))
                            for label, words in SPDX.items())


def _hashes(text: str) -> np.ndarray:
    return hash_words(pa.array([text]), WORD_CHARS).hashes


def _member_table(words: np.ndarray) -> np.ndarray:
    """Flags by a hash's low 16 bits; most other words fail this test at once."""
    table = np.zeros(1 << 16, bool)
    table[(words & np.uint64(0xFFFF)).astype(np.int64)] = True
    return table


def _places(hashes: np.ndarray, words: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Positions in ``hashes`` of the sorted ``words``."""
    near = np.flatnonzero(table[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
    at = np.minimum(np.searchsorted(words, hashes[near]), len(words) - 1)
    return near[words[at] == hashes[near]]


def word_rarity(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> dict[int, float]:
    """Inverse document frequency, over all texts, of every word in the templates."""
    words = np.unique(np.concatenate([_hashes(t.text) for t in templates]))
    table = _member_table(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(len(words), np.int64), 0
        for batch in slices(batches):
            found = hash_words(batch.column("text"), WORD_CHARS)
            at = _places(found.hashes, words, table)
            row = np.searchsorted(found.first, at, "right") - 1
            own = np.unique(row * len(words) + np.searchsorted(words, found.hashes[at]))
            total += np.bincount(own % len(words), minlength=len(words))
            rows += batch.num_rows
        if rows:
            yield pa.record_batch({"word": np.arange(-1, len(words)), "documents": np.append(rows, total)})
    counted = (docs.select("text").mapInArrow(run, "word long, documents long")
               .groupBy("word").agg(F.sum("documents").alias("documents")).collect())
    by_word = {r["word"]: r["documents"] for r in counted}
    return {int(w): math.log((1 + by_word.get(-1, 0)) / (1 + by_word.get(i, 0))) + 1 for i, w in enumerate(words)}


def _stands(words: np.ndarray, at: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Whether ``phrase`` begins at each of the positions ``at``."""
    there = np.ones(len(at), bool)
    for k, word in enumerate(phrase):
        there &= words[at + k] == word
    return there


class Index:
    """Postings of each template's ``anchors`` rarest words: the template and the word's place in it.

    ``agree`` of them must propose the same start.  Words may then be up to
    ``slack`` places off, as where a word was put in or left out.
    """

    def __init__(self, rarity: dict[int, float], templates: tuple[Template, ...], least: float,
                 anchors: int = 6, agree: int = 2, slack: int = 2):
        self.least, self.agree, self.slack = least, agree, slack
        self.labels = [t.label for t in templates]
        self.words = [_hashes(t.text) for t in templates]
        weights = [np.array([rarity[int(w)] for w in words]) for words in self.words]
        self.weights = [w / w.sum() for w in weights]
        self.keys = []
        for t, words in zip(templates, self.words, strict=True):
            keys = [_hashes(key) for key in t.keys]
            self.keys.append([(key, next(k for k in range(len(words)) if np.array_equal(words[k:k + len(key)], key)))
                              for key in keys])
        self.gap = max(map(len, self.words)) + slack     # room between texts, so that no template spans two
        postings = sorted((int(words[place]), t, int(place)) for t, words in enumerate(self.words)
                          for place in np.argsort(-weights[t], kind="stable")[:anchors])
        anchor, template, place = zip(*postings, strict=True)
        self.template, self.place = np.array(template), np.array(place)
        self.anchors, first = np.unique(np.array(anchor, np.uint64), return_index=True)
        self.first = np.append(first, len(postings))
        self.table = _member_table(self.anchors)

    def candidates(self, words: np.ndarray) -> dict[int, np.ndarray]:
        """Where the rare words of ``words`` agree that a template begins."""
        at = _places(words, self.anchors, self.table)
        anchor = np.searchsorted(self.anchors, words[at])
        many = self.first[anchor + 1] - self.first[anchor]
        posting = np.arange(many.sum()) + np.repeat(self.first[anchor] - np.cumsum(many) + many, many)
        start = np.repeat(at, many) - self.place[posting]
        proposed, votes = np.unique(self.template[posting] * len(words) + start, return_counts=True)
        agreed = proposed[votes >= self.agree]
        return {int(t): agreed[agreed // len(words) == t] % len(words) for t in np.unique(agreed // len(words))}

    def shares(self, words: np.ndarray, template: int, starts: np.ndarray) -> np.ndarray:
        """The share of a template, by rarity, that stands at each start; 0 without its key phrases."""
        shifts = range(-self.slack, self.slack + 1)
        share = np.zeros(len(starts))
        for k, word in enumerate(self.words[template]):
            share += self.weights[template][k] * np.logical_or.reduce([words[starts + k + shift] == word for shift in shifts])
        for key, k in self.keys[template]:
            share *= np.logical_or.reduce([_stands(words, starts + k + shift, key) for shift in shifts])
        return np.minimum(share, 1.0)


def _spaced(found: Words, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with ``gap`` zeros around each text, and where each text begins."""
    before = gap * np.arange(1, len(found.first))
    words = np.zeros(len(found.hashes) + gap * len(found.first), np.uint64)
    words[np.arange(len(found.hashes)) + np.repeat(before, np.diff(found.first))] = found.hashes
    return words, found.first[:-1] + before


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: tuple[Template, ...] = TEMPLATES,
         least: float = 0.6) -> DataFrame:
    """Licence phrases and notices of every text.

    Returns doc_id; n_words; n_base, first_word and last_word: how often the
    words of ``phrases`` stand in a row, and the first and last start;
    base_labels and labels: what the phrases name, and with them what the index
    finds; and score: the best share of a template found (1 for a phrase).
    ``least`` is the share of a template, weighted by rarity, that must be there.
    """
    index = Index(word_rarity(docs, templates), templates, least)
    sought = [(_hashes(phrase), label) for phrase, label in phrases.items()]
    openers = np.unique(np.array([phrase[0] for phrase, _ in sought], np.uint64))
    table = _member_table(openers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = hash_words(batch.column("text"), WORD_CHARS)
            words, begins = _spaced(found, index.gap)
            rows = batch.num_rows
            n_base, score = np.zeros(rows, np.int64), np.zeros(rows)
            first, last = np.full(rows, len(words)), np.full(rows, -1)
            base, labels = defaultdict(set), defaultdict(set)
            at = _places(words, openers, table)
            for phrase, label in sought:
                hits = at[_stands(words, at, phrase)]
                row = np.searchsorted(begins, hits, "right") - 1
                n_base += np.bincount(row, minlength=rows)
                np.minimum.at(first, row, hits - begins[row])
                np.maximum.at(last, row, hits - begins[row])
                score[row] = 1.0
                for r in np.unique(row).tolist():
                    base[r].add(label)
                    labels[r].add(label)
            for template, starts in index.candidates(words).items():
                share = index.shares(words, template, starts)
                good = share >= index.least
                # A notice may lack its first words, so it is its last place that lies in the text.
                row = np.searchsorted(begins, starts[good] + len(index.words[template]) - 1, "right") - 1
                np.maximum.at(score, row, share[good])
                for r in np.unique(row).tolist():
                    labels[r].add(index.labels[template])
            none = n_base == 0
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_words": np.diff(found.first), "n_base": n_base,
                "first_word": pa.array(first, pa.int64(), mask=none), "last_word": pa.array(last, pa.int64(), mask=none),
                "base_labels": pa.array([",".join(sorted(base.get(r, ()))) for r in range(rows)], pa.string()),
                "labels": pa.array([",".join(sorted(labels.get(r, ()))) for r in range(rows)], pa.string()), "score": score})
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
             "base_labels string, labels string, score double")
