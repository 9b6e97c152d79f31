"""Ids of very long words equal those of the tokenizers library."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from wattline.llm.tokens import WordEncoder

MANY = 2_000_000


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_long_white_space_and_strings(definition):
    texts = [mark * MANY for mark in (" ", "\t", "\n")]
    texts += ["word" + mark * MANY + "another word" for mark in (" ", "\n")]
    texts += [" \n" * 70_000 + "x", "a word " + "ab1/" * 100_000, "short text", None]
    ids, first = WordEncoder(definition).encode(pa.array(texts))
    plain = Tokenizer.from_str(definition)
    for text, a, b in zip(texts, first[:-1], first[1:], strict=True):
        want = plain.encode(text or "", add_special_tokens=False).ids
        assert np.array_equal(ids[a:b], np.array(want, np.uint32)), (text or "")[:20]
