"""Token ids of whole batches of text, encoding each different word once.

A byte-level BPE tokenizer never joins bytes across a single space that follows
other text, so a text's ids are those of its space-led words in a row.  Words
repeat, so a worker keeps the ids of those it has seen and only new ones go
through the tokenizer.  The vocabulary comes from a file of the ``tokenizers``
library; its words are encoded by ``tiktoken``, which gives the same ids for
this kind of vocabulary in a third of the time.  Only very long words, such as a
million line feeds, go through ``tokenizers``, as they are too much for the other's
splitting pattern.
"""

from __future__ import annotations

import functools
import itertools
import json

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from wattline.llm.text import NOT_SPACE, buffer_of, span_hashes

#: Words whose ids a worker keeps; beyond this it starts anew.
KEPT_WORDS = 1 << 20
#: Characters from which a word is very long.
LONG_WORD = 1 << 16

# First bytes of the non-ASCII characters that include white space.
_MAY_BE_SPACE = np.zeros(256, bool)
_MAY_BE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


#: How byte-level BPE splits text before merging, as published with the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_bpe(definition: str) -> tiktoken.Encoding:
    """The encoding that a byte-level BPE file of the ``tokenizers`` library describes."""
    parts = json.loads(definition)
    model, split = parts["model"], parts["pre_tokenizer"] or {}
    if model["type"] != "BPE" or split.get("type") != "ByteLevel" or parts["normalizer"] or split["add_prefix_space"]:
        raise ValueError("only byte-level BPE without normalizer or added prefix is supported")
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    # Such files write printable bytes as themselves and the others as characters from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(map(byte_of.get, token)): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_level_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions where a text may be cut without changing its ids, text starts included.

    These are single spaces with a word on either side.  A space next to a
    character that may itself be white space is left uncut.
    """
    space = data == 0x20
    before = np.ones(len(data), bool)
    before[1:] = NOT_SPACE[data[:-1]] & (data[:-1] < 0x80)
    after = np.ones(len(data), bool)
    after[:-1] = NOT_SPACE[data[1:]]
    clear = np.ones(len(data), bool)
    clear[:-1] = ~_MAY_BE_SPACE[data[1:]]
    here = space & after & (before | clear)
    here[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(here)


class WordEncoder:
    """Encodes string arrays with a tokenizer file; one per worker process."""

    def __init__(self, definition: str):
        self.definition = definition
        self.encoding = byte_level_bpe(definition)
        self.special = [t.encode() for t in self.encoding.special_tokens_set]
        self._forget()

    def _forget(self) -> None:
        self.words = np.zeros(0, np.uint64)      # sorted hashes
        self.first = np.zeros(0, np.int64)       # where each word's ids start in the pool
        self.count = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the batch, and where each text's ids start (one more than texts)."""
        data, offsets = buffer_of(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts = cuts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(data, starts, ends, fold_case=False)
        order = np.argsort(hashes)
        new = np.append(True, np.diff(hashes[order]) != 0)
        kinds = hashes[order][new]
        kind_of = np.empty(len(hashes), np.int64)
        kind_of[order] = np.cumsum(new) - 1
        at = self._places(kinds, data, starts, ends, order[new])[kind_of]

        first, count = self.first[at], self.count[at]
        done = np.append(0, np.cumsum(count))
        ids = self.pool[np.repeat(first - done[:-1], count) + np.arange(done[-1])]
        return ids, done[np.searchsorted(starts, offsets)]

    def _ids(self, word: str, special: bool) -> list[int]:
        if len(word) >= LONG_WORD:
            return self.patient.encode(word, add_special_tokens=False).ids
        return self.encoding.encode(word, allowed_special="all") if special else self.encoding.encode_ordinary(word)

    @functools.cached_property
    def patient(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    def _places(self, kinds, data, starts, ends, example) -> np.ndarray:
        """Where each word is among those kept, after encoding the new ones."""
        if len(self.words) > KEPT_WORDS:
            self._forget()
        at = np.searchsorted(self.words, kinds)
        known = np.zeros(len(kinds), bool)
        inside = at < len(self.words)
        known[inside] = self.words[at[inside]] == kinds[inside]
        if not known.all():
            some = example[~known]
            text = data.tobytes()
            words = [text[a:b].decode() for a, b in zip(starts[some].tolist(), ends[some].tolist(), strict=True)]
            special = any(t in text for t in self.special)
            ids = [self._ids(w, special) for w in words]
            count = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.array(list(itertools.chain.from_iterable(ids)), np.uint32)
            first = len(self.pool) + np.cumsum(count) - count
            hashes = np.append(self.words, kinds[~known])
            order = np.argsort(hashes)
            self.words = hashes[order]
            self.first = np.append(self.first, first)[order]
            self.count = np.append(self.count, count)[order]
            self.pool = np.append(self.pool, flat)
            at = np.searchsorted(self.words, kinds)
        return at


@functools.lru_cache(maxsize=1)
def encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer, given as the text of its JSON file."""
    return WordEncoder(definition)
