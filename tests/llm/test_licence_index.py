"""Licence notices through the positional index.  All texts are made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from wattline.llm import licences
from wattline.llm.text import WORD_CHARS, hash_words

GNU = ("{0} is free software: you can redistribute it and/or modify\n * it under the terms of the GNU {1} Public License as "
       "published by\n * the Free Software Foundation, either version {2} of the License, or\n * (at your option) any later version.")
TEXTS = {
    "gpl,gpl-3": GNU.format("This program", "General", "3"),
    "gpl,gpl-2": GNU.format("This file", "General", "2"),
    "gpl,lgpl-2.1": GNU.format("This library", "Lesser General", "2.1"),
    "agpl-3,gpl": GNU.format("It", "Affero General", "3"),
    "apache-2.0": "# SPDX-License-Identifier: Apache-2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without any modification, are permitted provided that",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "": "free software in the public domain; permission to use the license of any person is granted by the foundation",
}


def test_common_notices_are_told_apart(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS.values())]
    rows += [(50, "\n".join(TEXTS.values()) * 3, "x"), (51, None, "x"), (51, "", None), (None, TEXTS["bsd"], "x")]
    # ``labels`` and ``words`` are columns whose names the scan also uses.
    docs = spark.createDataFrame(rows, "doc_id long, text string, labels string").selectExpr("*", "1 AS words").repartition(2)
    found = sorted(((r.doc_id if r.doc_id is not None else -1, r.labels) for r in licences.scan(docs).collect()))
    every = ",".join(sorted({label for labels in TEXTS for label in labels.split(",") if label}))
    assert found == sorted([(i, labels) for i, labels in enumerate(TEXTS)] + [(50, every), (51, ""), (51, ""), (-1, "bsd")])


@pytest.mark.parametrize("seed", range(5))
def test_candidates_and_shares_match_a_search_of_every_start(seed):
    rnd = random.Random(seed)
    vocabulary = sorted({w for t in licences.TEMPLATES for w in t.text.split()})
    rarity = {int(h): rnd.uniform(1, 9) for w in vocabulary for h in licences._hashes(w)}
    index = licences.Index(rarity, licences.TEMPLATES, 0.6)
    texts = []
    for _ in range(12):
        words = rnd.choices(vocabulary, k=rnd.randrange(30))
        for t in rnd.sample(licences.TEMPLATES, 2):
            own = [w for w in t.text.split() if rnd.random() > 0.05]
            words += own[rnd.randrange(4):] + rnd.choices(vocabulary, k=rnd.randrange(9))
        texts.append(words)
    spaced, begins = licences._spaced(hash_words(pa.array([" ".join(t) for t in texts]), WORD_CHARS), index.gap)
    found = {(int(np.searchsorted(begins, s + len(index.words[t]) - 1, "right")) - 1, t, int(s)): share
             for t, starts in index.candidates(spaced).items()
             for s, share in zip(starts, index.shares(spaced, t, starts), strict=True)}
    expected = {}
    for row, text in enumerate(texts):
        def word(k, text=text):
            return text[k] if 0 <= k < len(text) else None
        for t, template in enumerate(licences.TEMPLATES):
            own = template.text.split()
            weights = [rarity[int(licences._hashes(w)[0])] for w in own]
            rarest = sorted(range(len(own)), key=lambda k: -weights[k])[:6]
            for start in range(-len(own) + 1, len(text)):
                if sum(word(start + k) == own[k] for k in rarest) < 2:
                    continue
                near = sum(w for k, w in enumerate(weights) if own[k] in [word(start + k + d) for d in range(-2, 3)])
                for key in template.keys:
                    at = len(re.split(rf"\b{key}\b", template.text)[0].split())
                    if not any([word(start + at + d + i) for i in range(len(key.split()))] == key.split() for d in range(-2, 3)):
                        near = 0
                expected[row, t, start + int(begins[row])] = near / sum(weights)
    assert found.keys() == expected.keys() and len(found) > 10
    assert all(abs(found[k] - expected[k]) < 1e-9 for k in found)
