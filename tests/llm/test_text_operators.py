"""Text operators against plain Python on small rows.

All texts, and the credentials in them, are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from wattline.llm import (
    decontamination,
    fingerprint,
    language,
    language_model,
    licences,
    packing,
    prefix_tree,
    recurrent_model,
    secret_scan,
    similarity_join,
    toxicity,
    warc,
)
from wattline.llm.components import connected

SCHEMA = "doc_id long, text string, lang string, row int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


@pytest.fixture(scope="module")
def texts():
    """Random texts of three alphabets with copies, near copies, odd and long ones."""
    rnd = random.Random(3)
    letters = {"aa": "abcde fgh", "bb": "mnopq rst", "cc": "äöüß xyz"}
    rows = []
    for i in range(90):
        lang = sorted(letters)[i % 3]
        vocabulary = ["".join(rnd.choices(letters[lang].replace(" ", ""), k=rnd.randint(2, 7))) for _ in range(60)]
        rows.append((i, " ".join(rnd.choices(vocabulary, k=rnd.randint(1, 150))), lang))
    for i in range(90, 130):
        source = rows[rnd.randrange(90)][1].split(" ")
        if i % 2:
            source[rnd.randrange(len(source))] = "Changed"
        rows.append((i, " ".join(source), rows[0][2]))
    rows += [(130, None, None), (131, "", "aa"), (132, " \n\t ", None), (133, "One", "aa"), (134, "été 😀 " * 3000, "cc"),
             (135, "12 34 !!", None), (136, "MIT License and the GNU General Public License, version 3", None)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    # ``row`` is a column that operators also use as a name inside.
    return spark.createDataFrame([(*t, 1) for t in texts], SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_sets(texts):
    words = {i: words_of(t) for i, t, *_ in texts}
    return {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in words.items()}


def test_near_duplicates_match_all_pairs(docs, empty, texts, monkeypatch):
    sets = shingle_sets(texts)
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    want = {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(set(group.values())) < len(group) - 20

    def found():
        return {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.near_duplicates(docs).collect()}
    assert found() == want
    monkeypatch.setattr(similarity_join, "PART_SHINGLES", 50)      # cut buckets into parts
    assert found() == want
    kept = {r.doc_id for r in similarity_join.one_of_each(docs.unionByName(docs)).collect()}
    assert kept == {g for _, g in want.values()}
    assert similarity_join.near_duplicates(empty).count() == 0


def test_prefix_tree_connects_what_all_pairs_connect():
    rnd = np.random.default_rng(1)
    base = [rnd.choice(400, 60, replace=False) for _ in range(8)]
    sets = [np.unique(np.append(b[rnd.random(60) > 0.08], rnd.choice(400, 3))).astype(np.uint64) for b in base * 6]

    def groups(links):
        label = list(range(len(sets)))
        for a, b in links:
            label = [label[a] if x == label[b] else x for x in label]
        return [label.index(x) for x in label]
    every = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
             if i < j and 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))]
    assert groups(prefix_tree.similar_pairs(sets, 80)) == groups(every)


def test_connected_follows_long_chains(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7)]
    found = {r.id: r.component for r in connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}


def test_packing_keeps_every_id_without_padding(docs, empty, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text, _ in texts:
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:at], "<u4").tobytes())
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048 and at & (at - 1) == 0
    assert packing.pack(empty).count() == 0


def test_fingerprints_follow_the_edited_text(docs, empty, texts):
    found = {r.doc_id: r for r in fingerprint.fingerprints(docs).collect()}
    ordered = [(i, t or "") for i, t, _ in sorted(texts)]
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        n = len(text) // 4
        changed = text[:len(text) - n] + after[:n]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
    by_text = defaultdict(set)
    for i, text in ordered:
        by_text[text].add(found[i].fingerprint)
    assert all(len(f) == 1 for f in by_text.values())
    long = [r for r in found.values() if 200 < r.n_chars < 5000]
    assert np.mean([r.near_edited > r.near_next for r in long]) > 0.9
    assert fingerprint.fingerprints(empty).count() == 0


def test_log_likelihoods(docs, empty, texts):
    learned = docs.where("doc_id % 3 <> 0")
    found = {r.doc_id: r for r in language_model.log_likelihoods(docs, learned).collect()}
    tokens = {i: [*words_of(t), None] for i, t, _ in texts}
    counts = Counter(w for i, own in tokens.items() if i % 3 for w in own)
    total = sum(counts.values())
    for i, own in tokens.items():
        want = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert found[i].base_score == pytest.approx(want)
        assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert found[i].train_tokens == total and -1e9 < found[i].score < 0
    assert language_model.log_likelihoods(empty, empty).count() == 0


def test_recurrent_model_learns_an_order():
    text = np.array([1, 2, 3, 4, 5, 6] * 14 + [0])
    weights = recurrent_model.new_weights(4, 4, 8, np.bincount(text, minlength=16))
    first = np.array([0, len(text)])
    before = recurrent_model.score(weights, text, first, 0)[0]
    recurrent_model.train(weights, [text] * 60, 0, lanes=8, rounds=20)
    assert recurrent_model.score(weights, text, first, 0)[0] > before / 3


def test_languages(docs, empty, texts):
    model = language.learn(docs.where("doc_id < 60"))
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    held_out = [(found[i].lang_pred, lang) for i, _, lang in texts[60:90]]
    assert np.mean([a == b for a, b in held_out]) > 0.9
    assert all(found[i].lang_pred == "und" and found[i].lang_score == 0 for i in (130, 131, 132, 135))
    assert found[5].row == 1
    assert language.identify(empty, model).count() == 0
    assert {r.lang_pred for r in language.identify(docs, language.learn(empty)).collect()} == {"und"}


def test_a_very_long_text_leaves_languages_as_they_are(docs, spark, texts):
    long = spark.createDataFrame([(500, "abc " + "7" * 70_000, "aa", 1)], SCHEMA)
    model = language.learn(docs.where("doc_id < 60").unionByName(long))
    assert np.isfinite(model.vectors).all() and np.isfinite(model.least_similarity)
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in texts[60:90]]) > 0.9


def test_toxicity_needs_the_pair(spark, empty):
    rnd = random.Random(5)
    rows = []
    for i in range(1500):
        text = rnd.choices("calm plain words that say little of note today".split(), k=12)
        insult, group = rnd.random() < 0.5, rnd.random() < 0.5
        text += ["insultword"] * insult + ["groupword"] * group
        rnd.shuffle(text)
        rows.append((i, " ".join(text), int(insult and group)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(labelled.where("doc_id < 1000"))
    found = {r.doc_id: r.score for r in toxicity.score(labelled.where("doc_id >= 1000"), model).collect()}
    assert np.mean([(found[i] >= 0.5) == bool(t) for i, _, t in rows[1000:]]) > 0.95
    odd = toxicity.score(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert odd[0].score == odd[1].score < 0.5
    none = toxicity.learn(labelled.where("doc_id < 0"))
    assert toxicity.score(empty, none).count() == 0


def test_licence_phrases_match_a_plain_scan(docs, empty, texts):
    found = {r.doc_id: r for r in licences.scan(docs).collect()}
    for i, text, _ in texts:
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        starts = [k for phrase in licences.PHRASES for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        assert (found[i].n_words, found[i].n_base) == (len(words), len(starts))
        assert (found[i].first_word, found[i].last_word) == (min(starts, default=None), max(starts, default=None))
    assert found[136].base_labels == "gpl,mit"
    assert licences.scan(empty).count() == 0


def test_licence_notice_is_found_without_a_base_phrase(spark):
    text = "Notice: Permission is hereby granted, free of charge, to any person obtaining a copy of this software!"
    rows = spark.createDataFrame([(1, text), (2, "a copy of this software is granted to any person")], "doc_id long, text string")
    assert {r.doc_id: (r.base_labels, r.labels) for r in licences.scan(rows).collect()} == {1: ("", "mit"), 2: ("", "")}


def test_benchmark_items_with_other_values(spark):
    items = [(1, "Alice has 12 apples and gives 5 apples to Bob every day for 3 weeks until none remain"), (2, "too short"),
             (3, None), (4, "a ship leaves the port at noon")]
    rows = [(1, f"Intro. {items[0][1]}. More"),
            (2, "Carol has 40 apples and gives 7 apples to Dan every day for 9 days until none remain"),
            (3, "Ann has 40 pears"), (4, None), (5, ""), (6, "12 " * 30), (None, items[3][1]), (7, f"and {items[3][1]}"),
            (1, f"Intro. {items[0][1]}. More")]
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"),
                                         spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.changed) for r in found.collect()) == [(1, 1, False), (2, 1, True), (7, 4, False)]
    nothing = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"),
                                           spark.createDataFrame([], "item_id long, text string"))
    assert nothing.count() == 0


SECRETS = [
    (1, None), (2, ""), (3, "token=token:abcdefgh x password=\"a.b\" é😀 API_KEY = 'Zz9+/==-_.q' secretkey: abcdefg"),
    (4, "AKIA" + "A" * 15 + " AKIA" + "B" * 16 + "AKIAAKIA " + "deadbeef" * 4), (5, "key Xk29fjQp0sLmV7aRt4BzUe81 end"),
    (6, "id 550e8400-e29b-41d4-a716-446655440000 and pneumonoultramicroscopicsilicovolcanoconiosis"),
]


def test_secrets_match_plain_patterns(spark):
    found = {r.doc_id: r for r in secret_scan.secret_digest(spark.createDataFrame(SECRETS, "doc_id long, text string")).collect()}
    for i, text in SECRETS:
        spans = []
        for rank, f in enumerate(secret_scan.FORMATS):
            spans += [(m.start(), rank, f.kind, m.end()) for m in re.finditer(f.pattern, text or "", re.ASCII)
                      if len(m[f.group]) >= f.least]
        joined = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans))
        assert found[i].base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
    assert found[5].spans == "random_base64:4:28" and found[6].spans == ""


def test_redaction_keeps_everything_else(spark):
    rows = spark.createDataFrame([(*r, "kept") for r in SECRETS], "doc_id long, text string, secrets string")
    found = {r.doc_id: r for r in secret_scan.redact(rows).collect()}
    assert found[5].text == "key [SECRET] end" and found[1].text is None and found[6].text == SECRETS[5][1]
    assert {r.secrets for r in found.values()} == {"kept"}


def test_audit_finds_each_damaged_record(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", "p" * (i * 37 % 900)) for i in range(300)] + [(None, "", None)],
                                  "page_id long, url string, html string")
    records = warc.archive_records(pages, pages_per_archive=100)
    rows = records.collect()
    damaged = [r.asDict() | ({"record": r.record[:-1] + b"?"} if r.page_id == 17 else {}) for r in rows if r.page_id != 250]
    copy = spark.createDataFrame([(r["archive"], r["offset"], r["record"]) for r in damaged],
                                 "archive string, offset long, record binary")
    at = {r.page_id: (r.archive, r.offset) for r in rows}
    found = {(r.archive, r.offset): r.problem for r in warc.audit(records, copy, range_bytes=1000, fanout=4).collect()}
    assert found == {at[17]: "changed", at[250]: "missing"}
    assert warc.audit(records, records).count() == 0
    assert warc.audit(records.limit(0), records.limit(0)).count() == 0


def test_word_hashes_do_not_depend_on_the_batch():
    from wattline.llm.text import hash_words
    both = hash_words(pa.array(["a b", None, "B a " * 30_000]))
    alone = hash_words(pa.array(["B a " * 30_000]))
    assert (both.hashes[both.first[2]:] == alone.hashes).all() and both.hashes[0] == both.hashes[3]


def test_an_unlearned_language_is_rejected(spark):
    rnd = random.Random(1)
    letters = {"aa": "abcdefgh", "bb": "mnopqrst", "foreign": "abcdefuv"}
    rows = [(i, " ".join("".join(rnd.choices(letters[lang], k=rnd.randint(2, 6))) for _ in range(80)), lang)
            for i, lang in enumerate(sorted(letters) * 60)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(made.where("doc_id < 90 AND lang <> 'foreign'"))
    found = language.identify(made.where("doc_id >= 90"), model).collect()
    assert all(r.lang_rejected == (r.lang == "foreign") for r in found)


def test_slashes_do_not_hide_secrets(spark):
    rnd = random.Random(2)
    # Made-up keys, of characters drawn at random.
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    rows = [(i, "".join(rnd.choices(symbols, k=1600))) for i in range(20)]
    key = "Xk29fjQp0sLmV7aRt4BzUe81"
    address = "https://hooks.test/services/T000/B000/"
    rows += [(100, address + key), (101, "https://a.test/blog/2024/03/10-best-ways-to-cook-pasta-at-home/"),
             (102, "/orders/550e8400-e29b-41d4-a716-446655440000/items/3/")]
    found = {r.doc_id: r.spans for r in secret_scan.secret_digest(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i in range(20):
        assert sum(int(s.split(":")[2]) - int(s.split(":")[1]) for s in found[i].split(",") if s) > 1500
    assert found[100] == f"random_base64:{len(address)}:{len(address + key)}"
    assert found[101] == found[102] == ""


def test_a_word_has_one_count_in_any_spelling(spark):
    rows = [(1, "in it a"), (2, "In It A"), (3, "IN IT")]
    spellings = [spark.createDataFrame([r], "doc_id long, text string") for r in rows]
    counted = language_model.count_words(spellings[0].union(spellings[1]).union(spellings[2])).collect()
    assert len({r.word for r in counted}) == len(counted)
    assert sorted(r["count"] for r in counted) == [2, 3, 3, 3]


def test_benchmark_items_of_numbers_and_of_names_that_open_sentences(spark):
    maria = "Maria buys 12 pencils for 3 dollars each. Maria then gives 4 to Tom. How much did she spend?"
    items = [(1, "Evaluate 12 / 3 + 4 * 2 - 1"), (2, maria)]
    rows = [(1, "Now: Evaluate 12 / 3 + 4 * 2 - 1 at once"), (2, "Evaluate 13 / 3 + 5 * 2 - 1"), (3, maria),
            (4, "Question. " + maria.replace("Maria", "Sofia")), (5, "Ben sells 12 pens for 3 dollars each. Anna then leaves.")]
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"),
                                         spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.share, r.changed) for r in found.collect()) == [
        (1, 1, 1.0, False), (3, 2, 1.0, False), (4, 2, 1.0, True)]


def test_every_notice_of_a_text_is_found(spark):
    rnd = random.Random(4)
    words = sorted({w for t in licences.TEMPLATES for w in t.text.split()})
    notices = "\n\n".join(t.text for t in licences.TEMPLATES if t.label in ("bsd", "mit", "isc", "mpl-2.0", "cc-by"))
    rows = [(1, notices), (2, " ".join([*rnd.choices(words, k=2000), licences.TEMPLATES[1].text, *rnd.choices(words, k=2000)])),
            (3, " ".join(rnd.choices(words, k=2000)))]
    found = {r.doc_id: r.labels for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: "bsd,cc-by,isc,mit,mpl-2.0", 2: "bsd", 3: ""}


def test_repeated_lines_do_not_outvote_the_rest_of_a_text():
    rnd = random.Random(1)
    method = fingerprint.OrderMinHash()

    def prose(words):
        return " ".join("".join(rnd.choices("abcdefghijklmnop", k=5)) for _ in range(words))
    shares = []
    for _ in range(10):
        text = (prose(8) + "\n") * 1000
        changed = fingerprint.edited(text, prose(3000))
        shares.append((method.values(text.encode()) == method.values(changed.encode())).mean())
    assert min(shares) > 0.15


def test_the_recurrent_model_learns_from_texts_outside_its_sample(spark, empty):
    texts = spark.createDataFrame([(i, "one two three four five six " * 20) for i in range(200)], "doc_id long, text string")
    v = language_model.vocabulary(language_model.count_words(texts))
    data = texts.limit(1).select("text").toArrow()["text"].combine_chunks()
    hashes, kinds, first = language_model._tokens(data)
    symbols, _ = language_model._look_up(v, hashes, kinds)
    scores = [recurrent_model.score(language_model.learn(docs, v, tokens=0), symbols, first, language_model._end_symbol(v))[0]
              for docs in (empty, texts)]
    assert scores[1] > scores[0] + 1
