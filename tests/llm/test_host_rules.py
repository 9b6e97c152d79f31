"""Quality counts and host verdicts against plain Python.  All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from wattline.llm import host_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, host string")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    out = [None, "", " \t\n", "\n\n", "a b c d e f g", "a b c d e f g h", "x " * 9, "same line\n" * 40, "😀 é b c\x0bd\x0c\r\ne",
           "# * $ % & | < > #", "ab " * 3000, " ".join(map(str, range(5000))) * 2]
    for n in (10, 60, 300):
        for few in (2, 5, 400):
            words = [rng.choice("abcdefgh") * (1 + rng.randrange(few)) for _ in range(n)]
            out.append("".join(w + rng.choice([" ", " ", "  ", "\n", "\t"]) for w in words))
            out.append(" ".join(words[:n // 2] + ["other"] + words[:n // 2 + 5]))
    return out


def test_counts_equal_plain_python(spark, texts):
    found = host_rules.judge(documents(spark, [(i, t, None, "clash") for i, t in enumerate(texts)])).collect()
    assert len(found) == len(texts)
    for r in found:
        want = plain_counts(texts[r.doc_id])
        assert tuple(r[1:6]) == want, (r.doc_id, texts[r.doc_id] and texts[r.doc_id][:50])
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert r.kept == (not r.base_failed) and r.host_rate is None


def test_documents_of_a_bad_host_go(spark):
    good = " ".join(f"word{i}" for i in range(50))
    rows = [(i, good if i % 20 == 0 else "menu", "bad", None) for i in range(400)]
    rows += [(1000 + i, good if i % 20 else "menu", f"good{i % 5}", None) for i in range(400)]
    rows += [(2000, "menu", "new", None), (2001, good, "new", None), (2001, good, "new", None), (2002, good, None, None)]
    found = {r.doc_id: r for r in host_rules.judge(documents(spark, rows)).collect()}
    assert not any(found[i].kept for i in range(400))
    assert all(found[1000 + i].kept == (i % 20 > 0) for i in range(400))
    assert found[2001].kept and found[2002].kept
    # One failure of three says little, so the small host is drawn towards all hosts.
    assert 1 / 3 < found[2000].host_rate < 0.5 and found[0].host_rate > 0.9


def test_no_documents(spark):
    assert host_rules.judge(documents(spark, [])).isEmpty()
