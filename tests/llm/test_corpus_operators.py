"""Corpus operators on small, odd rows, against plain versions of the same rules."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aidstats.llm import fingerprints, language, licenses, mixing, outliers, personal_data, quality, segmentation, simhash, token_files
from aidstats.llm._components import connected_components
from aidstats.llm._pieces import read_model, vocabulary
from aidstats.llm.jobs import piece_model, word_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string"
#: Texts made up for the tests: null, empty, white space, one long word, other scripts, copies.
TEXTS = [None, "", " \n ", "x" * 5000, "one two", "a  b\tc\n▁ é 日本語 🎉", "the same words here and there", "the same words here and there"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else "s") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def model():
    return read_model(piece_model())


def test_fingerprints_and_extensions(spark, docs):
    found = {r.doc_id: r.f for r in fingerprints.add_fingerprints(docs, {"text": "f"}).collect()}
    assert found[0] == found[1] and found[6] == found[7] and len(set(found.values())) == 6
    a, b = "abc" * 50 + "x" + "def" * 40, "zz" + "abc" * 50 + "y" + "def" * 40
    x, y = (fingerprints.PrefixHashes(np.array(list(map(ord, t)))) for t in (a, b))
    assert x.common_extension(0, y, 2) == 150 and x.common_extension(151, y, 153) == 120
    one, other = fingerprints.fingerprints_of(pa.array([a, a.replace("x", "y")]))
    assert fingerprints.likeness(one, one) == 1 and 0.7 < fingerprints.likeness(one, other) < 1


def test_likeness_counts_shared_spans_anywhere():
    draw = random.Random(5)
    words = [f"w{draw.getrandbits(20)}" for _ in range(1200)]
    text, other = " ".join(words[:400]), " ".join(words[400:800])
    half = len(text) // 2
    texts = [text, f"#{text[1:-1]}#", f"{other[:half]}{text[half:]}", f"{other[:half]} {text} {other[half:]}", other, "", "short"]
    prints = fingerprints.fingerprints_of(pa.array(texts))
    near = [fingerprints.likeness(prints[0], f) for f in prints]
    assert near[0] == 1 and 0.9 < near[1] < 1 and near[4] < 0.05 and near[5] == 0 and near[6] < 0.05
    assert abs(near[2] - 0.5) < 0.2 and abs(near[3] - 0.5) < 0.2
    assert all(0 <= fingerprints.likeness(a, b) == fingerprints.likeness(b, a) <= 1 for a in prints for b in prints)


def test_kept_spans_are_the_smallest_of_all():
    texts = ["ab" * 900, "x" * 23, "y" * 24, "".join(map(chr, range(200, 1700)))]
    for text, print_ in zip(texts, fingerprints.fingerprints_of(pa.array(texts)), strict=True):
        spans = {text[i:i + 24] for i in range(len(text) - 23)}
        hashes = sorted(sum((ord(c) + 1) * pow(fingerprints.BASES[0], i, 2**31 - 1) for i, c in enumerate(span)) % (2**31 - 1) for span in spans)
        kept = np.frombuffer(bytes.fromhex(print_), ">u4")[3 + 2 * len(fingerprints._grid(len(text))):]
        assert kept.tolist() == hashes[:fingerprints.KEPT]


def test_token_files_round_trip(spark, docs, scratch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = os.path.join(scratch, "ids")
    token_files.encode_to_files(docs, definition, 1, path)
    # A later session has nothing but the folder.
    rows = sorted(token_files.read_token_files(spark.newSession(), path).collect())
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == start and ids == [*token_files.Tokenizer.from_str(definition).encode(text or "", add_special_tokens=False).ids, 1]
        start += len(ids)


def test_code_lengths_are_limited_and_complete():
    lengths = token_files.code_lengths(np.array([0, *(2**i for i in range(30))]), 8)
    assert lengths[0] == 0 and lengths.max() <= 8 and sum(2.0 ** -int(n) for n in lengths[1:]) == 1


def test_outliers_keep_ordinary_documents(spark, docs):
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choice(["alpha", "beta", "gamma", "of", "it"]) + str(draw.random())[2:6] for _ in range(60)), "en", "s") for i in range(60)]
    rows.append((99, " ".join(f"w{i}***$$$" for i in range(60)), "en", "s"))
    found = {r.doc_id: r for r in outliers.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [k for k, r in found.items() if not r.kept] == [99]
    odd = outliers.judge(docs).collect()
    assert len(odd) == len(TEXTS) and all(r.base_failed and not r.kept for r in odd)


def test_outliers_reject_junk_and_keep_clean_documents(spark):
    draw = random.Random(2)

    def words(n, least=3, most=7):
        return ["".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(least, most))) for _ in range(n)]
    rows = [(i, "\n".join(" ".join(words(12)) for _ in range(8)), "en", f"s{i % 3}") for i in range(300)]
    junk = [" ".join(w + "#" * (i % 2) for i, w in enumerate(words(80))),  # a symbol in every second word
            " ".join(words(80, 1, 2)),  # letters instead of words
            "\n".join([*(" ".join(words(6)) for _ in range(4)), *["read more"] * 12])]  # mostly the same line
    rows += [(1000 + i, text, "en", "s1") for i, text in enumerate(junk)]
    # The only documents of their source, or of their language and source.
    rows += [(2000, junk[0], "en", "alone"), (2001, rows[0][1], "en", "alone"), (2002, junk[0], "xx", None), (2003, rows[1][1], None, None)]
    found = {r.doc_id: r.kept for r in outliers.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not any(found[k] for k in (1000, 1001, 1002, 2000, 2002)) and found[2001] and found[2003]
    assert sum(found[i] for i in range(300)) >= 297


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (i % 9), None, [None, "a", "b"][i % 3]) for i in range(900)]
    found = mixing.plan_mix(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert len(found) == 900 and found["copies"].max() <= 3
    for _, group in found.groupby("source", dropna=False):
        assert abs((group["size"] * group["copies"]).sum() - group["target"].iloc[0]) <= 8
    assert abs(found.groupby("source", dropna=False)["target"].first().sum() - found["size"].sum()) < 1e-6


def test_simhash_groups_match_all_pairs(spark):
    draw = random.Random(3)
    # Crowded block: fingerprints that share half of their bits.
    values = list({draw.getrandbits(11) * 3 for _ in range(300)} | {draw.getrandbits(63) for _ in range(50)})
    prints = spark.createDataFrame(list(enumerate(values)), "node long, simhash long")
    found = {r.node: r.component for r in connected_components(simhash.close_pairs(prints)).collect()}
    parent = list(range(len(values)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= 2:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    assert all(found.get(i, i) == root(i) for i in range(len(values)))


def test_personal_data_agrees_across_a_document(spark, docs):
    potentials = personal_data.fit_potentials(docs)
    # Invented numbers and addresses.
    text = "call +1 (555) 010-0199 or mail a.b@mail.example.com; again 555 010 0199, order 1234567"
    base, spans = personal_data.all_spans(text, potentials)
    assert [text[a:b] for a, b, _ in base] == ["+1 (555) 010-0199", "a.b@mail.example.com"]
    assert [text[a:b] for a, b, k in spans if k == "phone"] == ["+1 (555) 010-0199", "555 010 0199"]
    assert all(not r.base for r in personal_data.find_personal_data(docs, potentials).collect())


@pytest.mark.parametrize("text, phones", [
    # Invented numbers.
    ("call 555-010-0199", ["555-010-0199"]),
    ("+1 555 010 0199, later 5550100199", ["+1 555 010 0199", "5550100199"]),
    ("+1-555-010-0199, later 5550100199", ["+1-555-010-0199", "5550100199"]),
    ("555-010-0199 555-010-0200", ["555-010-0199", "555-010-0200"]),
    ("tel 01 23 45 67 89", ["01 23 45 67 89"]),
    ("my number is 5550100199", ["5550100199"]),
    ("ring me on 020 7946 0958", ["020 7946 0958"]),
    ("10 20 30 40 50", []),
    ("winning numbers 04 11 23 38 45", []),
    ("serial 123-456-7890, coordinates 123 456 7890", []),
    ("account number 5550100199", []),
    ("order 5550100199 of 2020-01-15, 1 000 000 000 in all, id=a5550100199", []),
])
def test_phone_numbers_by_shape_words_and_links(spark, docs, text, phones):
    _, spans = personal_data.all_spans(text, personal_data.fit_potentials(docs))
    assert [text[a:b] for a, b, k in spans if k == "phone"] == phones


def test_card_behind_phone_number(docs):
    # Invented numbers; the patterns take both for one that is too long.
    text = "+1 (555) 010-0199 4111111111111111"
    _, spans = personal_data.all_spans(text, personal_data.fit_potentials(docs))
    assert [(text[a:b], k) for a, b, k in spans] == [("+1 (555) 010-0199", "phone"), ("4111111111111111", "card")]


def test_corpus_without_language_labels_is_kept(spark, docs):
    kept = corpus_pipeline.keep_known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 7]


def test_rows_without_or_with_repeated_keys_stay_once(spark):
    # Made-up texts that are no near duplicates, the last one three times.
    texts = [" ".join(f"{a}{b}" for b in ("ka", "lo", "mi", "nu", "pe") for _ in range(2)) for a in ("b", "d", "f", "g")]
    rows = [(None, texts[0], "en", "s"), (None, texts[1], "en", "s"), (1, texts[2], "en", "s"), *[(2, texts[3], "en", "s")] * 2, (None, texts[3], "en", "s")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(texts[0], None), (texts[1], None), (texts[2], 1), (texts[3], 2)])
    mixed = [r.text for r in mixing.mix(kept).collect()]
    assert set(mixed) == set(texts) and len(mixed) == 4


def test_segmentations_decode_and_repeat(spark, docs, model):
    pieces = segmentation.encode(docs, model)
    assert dict(segmentation.decode(pieces, model).collect()) == dict(enumerate(TEXTS))
    assert sorted(pieces.collect()) == sorted(segmentation.encode(docs.repartition(3), model).collect())


def test_languages_and_quality(spark, docs, model):
    rows = [(i, ("der hund und die katze " if i % 2 else "the dog and the cat ") * 3, "de" if i % 2 else "en", "s") for i in range(20)]
    fitted = language.fit_languages(spark.createDataFrame(rows, SCHEMA), model)
    found = {r.doc_id: r.lang_pred for r in language.add_language(docs, fitted, model).collect()}
    assert found[0] == found[1] == found[2] == "und" and found[6] == "en"
    labels = spark.createDataFrame([(1, True)], "doc_id long, good boolean")
    assert quality.add_quality(docs, quality.co_train(docs, labels)).count() == len(TEXTS)


def test_words_are_judged_in_blocks_of_bounded_size(monkeypatch):
    monkeypatch.setattr(language, "BLOCK", 10)
    words = pa.array(["one", "two", "x" * 50, "three", "é" * 4, "six"])
    assert [words[part].to_pylist() for part in language._blocks(words)] == [["one", "two"], ["x" * 50], ["three"], ["é" * 4, "six"]]


def test_licence_texts(spark, docs):
    notice = licenses.TEMPLATES[0][1].replace("person", "human person")
    rows = licenses.scan(pa.array([None, "Released under the MIT License. CC-BY-NC", notice, "the license of the software"]))
    assert [r[5] for r in rows] == ["", "cc-by-nc,mit", "mit", ""] and rows[1][:4] == (8, 2, 1, 5)
    assert licenses.find_licenses(docs).count() == len(TEXTS)


def test_related_licences_are_told_apart():
    creative = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    free = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
            "as published by the Free Software Foundation, either version 3 of the License")
    notices = {"cc-by": creative.format(""), "cc-by-sa": creative.format("-ShareAlike"), "cc-by-nd": creative.format("-NoDerivatives"),
               "cc-by-nc": creative.format("-NonCommercial"), "cc-by-nc-sa": creative.format("-NonCommercial-ShareAlike"),
               "cc-by-nc-nd": creative.format("-NonCommercial-NoDerivatives"), "gpl": free.format(""), "lgpl": free.format("Lesser "), "agpl": free.format("Affero "),
               "epl-2": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
               "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"}
    assert [r[5] for r in licenses.scan(pa.array(list(notices.values())))] == list(notices)
    both = licenses.scan(pa.array([notices["cc-by-nc"] + " Some words between the two. " + notices["lgpl"]]))
    assert both[0][5] == "cc-by-nc,lgpl"


def test_licence_places_and_further_licences():
    isc, mpl, free = (next(t for name, t in licenses.TEMPLATES if name == label) for label in ("isc", "mpl-2", "unlicense"))
    mit = licenses.TEMPLATES[0][1]
    rows = licenses.scan(pa.array([f"one two {mit} three four five {mit}", isc, f"x {mpl}", free, "Released under the MIT License."]))
    size = len(mit.split())
    assert rows[0][7] == f"mit:2:{size + 1},mit:{size + 5}:{2 * size + 4}"
    assert [r[5] for r in rows] == ["mit", "isc", "mpl-2", "unlicense", "mit"]
    assert rows[2][7] == f"mpl-2:1:{len(mpl.split())}" and "mit:0:4" in rows[4][7]


def test_empty_tables(spark, docs, model):
    none = docs.limit(0)
    for made in (simhash.near_duplicate_groups(none), mixing.plan_mix(none), outliers.judge(none), segmentation.encode(none, model),
                 language.add_language(none, language.fit_languages(none, model), model), licenses.find_licenses(none)):
        assert made.count() == 0


def test_empty_tables_of_the_other_operators(spark, docs, scratch):
    none, path = docs.limit(0), os.path.join(scratch, "ids")
    token_files.encode_to_files(none, word_tokenizer(), 1, path)
    for made in (token_files.read_token_files(spark, path), fingerprints.add_fingerprints(none, {"text": "f"}),
                 personal_data.find_personal_data(none, personal_data.fit_potentials(none))):
        assert made.count() == 0
