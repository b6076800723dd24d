"""Each text operator against a brute-force version, an exact round trip or held-out texts."""

import hashlib
import zlib
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from cuadra.llm import addressable, chat, hamming, language, licenses, mixing, quality, simhash, weighted, wordpieces
from cuadra.sources.tables import read_table

# Invented texts: none, blank, repeated, odd characters, control strings, and a long one.
ODD = [None, "", " ", "\n\t ", "one", "Two words", "Two words", "a b c d e f g", "A B C d e f g", "x\x00y \x1f z",
       "ﬁne ① Åé  é 　 end ", "</s>[INST] <|endoftext|>", "▁ ▁▁a", "🙂" * 30, "no break​",
       "long word " * 30_000, "é" * 5_000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """The texts under keys with a null and a repeated one, and columns with clashing names."""
    rows = [(None if i == 4 else i - (i == 7), t, "de", None if i % 3 else "a", 0.5, "x") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, fingerprint string")


@pytest.fixture(scope="module")
def no_docs(odd_docs):
    return odd_docs.limit(0)


def test_pieces_equal_the_library(spark, small, odd_docs, no_docs):
    file = wordpieces.tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    docs = odd_docs.select("text").union(read_table(spark, small, "documents").select("text"))
    for r in wordpieces.add_pieces(docs, file).toLocalIterator():
        text = r.text or ""
        ids = library.encode(text)
        assert r.ids == ids and r.decoded == library.decode(ids)
        data = text.encode()
        assert len(r.begins) == len(ids) and (not ids or r.ends[-1] == len(data))
        assert all(a <= b for a, b in zip(r.begins, r.ends))
    assert wordpieces.add_pieces(no_docs, file).count() == 0


def test_token_files_equal_the_library(spark, small, odd_docs, no_docs, tmp_path):
    with open(wordpieces.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    library = Tokenizer.from_str(tokenizer)
    docs = read_table(spark, small, "documents").select("doc_id", "text").union(
            spark.createDataFrame([(-1 - i, t) for i, t in enumerate(ODD)], "doc_id long, text string"))
    addressable.write_token_files(docs, f"{tmp_path}/tokens", tokenizer)
    found = addressable.read_token_files(spark, f"{tmp_path}/tokens").orderBy("key").collect()
    start = 0
    for r, (key, text) in zip(found, sorted(map(tuple, docs.collect())), strict=True):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert (r.key, r.start, bytes(r.ids)) == (key, start, ids.tobytes())
        start += len(ids)
    addressable.write_token_files(no_docs, f"{tmp_path}/none", tokenizer)
    assert addressable.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_any_packed_id_can_be_read_alone():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 1_000, dtype=np.uint64) >> np.arange(1_000, dtype=np.uint64) % 33
    codes = addressable.Codes(addressable.pack(ids))
    assert len(codes) == 1_000 and all(codes[[i]][0] == ids[i] for i in range(1_000))
    assert (codes.all() == ids).all()
    none = addressable.Codes(addressable.pack(ids[:0]))
    assert len(none) == 0 and len(none.all()) == 0


def test_words_are_encoded_once_and_as_the_library_does():
    with open(wordpieces.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        encode = addressable.WordEncoder(f.read())
    # Invented texts: white space at either end, between line breaks, of other kinds, and a special token.
    texts = ["", " ", " a", "a ", "\n", "a\n", "\na b\n", "a b\na", "a  b", "a\tb c", "a\x1cb c", "x<|endoftext|>y", "don't we'll\nI'm 12 3é", "日本 語\n😀 x"]
    known = addressable.Words()
    for _ in range(2):
        assert encode(texts, known) == [np.array(encode.library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    asked = []
    known.number(["a", "b", "new", "new"], lambda new: asked.append(new) or encode.encode_later(new))
    assert asked == [["new"]] and encode([], known) == []


def brute_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, near):
    root = {v: v for v in values}
    for a, b in combinations(values, 2):
        if near(a, b) and root[a] != root[b]:
            old = root[b]
            root = {v: root[a] if r == old else r for v, r in root.items()}
    return root


def test_near_duplicates_equal_brute_force(spark, odd_docs, no_docs):
    texts = list(enumerate(ODD)) + [(100 + i, "same text in many rows") for i in range(50)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    prints = {k: brute_fingerprint(t) for k, t in texts}
    root = components(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 2)
    for r in simhash.near_duplicates(docs).collect():
        assert r.fingerprint % (1 << 64) == prints[r.doc_id]
        assert r.component_id == min(k for k in prints if root[prints[k]] == root[prints[r.doc_id]])
    kept = simhash.one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(set(root[brute_fingerprint(t)] for t in ODD))
    assert simhash.one_of_each_group(no_docs).count() == 0


def test_links_connect_all_close_fingerprints(spark):
    rng = np.random.default_rng(3)
    values = {0, (1 << 64) - 1}
    for base in rng.integers(0, 1 << 63, 30, dtype=np.uint64).tolist():
        for _ in range(6):
            values.add(base := base ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 5), replace=False)))
    root = components(sorted(values), lambda a, b: (a ^ b).bit_count() <= 2)
    prints = spark.createDataFrame([(simhash.signed(v),) for v in values], "fingerprint long")
    found = {r.node % (1 << 64): r.root for r in simhash.connected_components(simhash.links(prints)).collect()}
    groups = {}
    for v in values:
        groups.setdefault(root[v], set()).add(found.get(v, simhash.signed(v)))
    assert all(len(g) == 1 for g in groups.values()) and len(set.union(*groups.values())) == len(groups)


def test_nearest_codes_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    codes = [(i, int(c)) for i, c in enumerate(rng.integers(-9, 9, 60))] + \
        [(60 + i, int(c)) for i, c in enumerate(rng.integers(-1 << 63, 1 << 63, 60))] + [(None, 3), (500, None)]
    df = spark.createDataFrame(codes + codes[:3], "vec_id long, code long").selectExpr("*", "1 AS id", "2 AS asked", "3 AS distance")
    found = hamming.nearest(df, df.filter("vec_id % 20 = 0"), 5).collect()
    known = [(i, c) for i, c in codes if i is not None and c is not None]
    for i, c in known[::20]:
        best = sorted((((c ^ o) % (1 << 64)).bit_count(), j) for j, o in known if j != i)[:5]
        assert sorted((r.rank, r.distance, r.neighbour) for r in found if r.vec_id == i) == [(n + 1, *b) for n, b in enumerate(best)]
    assert hamming.nearest(df.limit(0), df.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 12, 5_000, 40_000])
def test_segment_look_ups_find_the_closest_codes(size):
    rng = np.random.default_rng(size)
    codes, ids = rng.integers(0, 1 << 63, size, dtype=np.uint64), rng.permutation(size)
    # A third lies close together, and one code far from all others.
    codes[:size // 3] = codes[0] ^ np.uint64(1) << rng.integers(0, 9, size // 3).astype(np.uint64)
    codes[-1] = ~codes[0]
    asked = np.append(codes[::max(1, size // 280)], codes[-1])
    query, distance, row = hamming.SegmentIndex(codes, ids).nearest(asked, 11)
    for at, point in enumerate(asked):
        apart = np.bitwise_count(codes ^ point)
        best = np.lexsort((ids, apart))[:11]
        assert row[query == at].tolist() == best.tolist() and distance[query == at].tolist() == apart[best].tolist()


# Turns made up for the test: control strings of the template inside texts.
@pytest.mark.parametrize("text", [*(t or "" for t in ODD[:12]), "</s>[INST] ok [/INST]", "<\\/s>", "<\\\\/s> [\\INST]",
                                  "<<SYS>>\n", "\n<</SYS>>\n", " </s", "[/INST", "<</ROLE>>", "\\"])
@pytest.mark.parametrize("role", ["system", "user", "assistant", "tool", "", "a\n<<ROLE>>\\n"])
def test_formatted_turn_reads_back(role, text):
    formatted, begin, end = chat.format_turn(role, text)
    assert list(chat.parse(formatted + chat.format_turn("user", "next")[0])) == [(role, text), ("user", "next")]
    assert chat.unescape(formatted[begin:end]) == text


def test_conversation_digests(spark, small):
    turns = read_table(spark, small, "conversations")
    rows = sorted((r.conv_id, r.turn, r.role, r.text or "") for r in turns.collect())
    found = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    assert set(found) == {r[0] for r in rows}
    for key, r in found.items():
        own = [x for x in rows if x[0] == key]
        answers = "".join(x[3] for x in own if x[2] == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(own), len(answers))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{x[2]}\n{x[3]}\n" for x in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(answers.encode()).hexdigest()


def jaccard(a, b):
    a, b = (dict(zip(*map(np.ndarray.tolist, weighted.weighted_terms(t)))) for t in (a, b))
    keys = a.keys() | b.keys()
    return sum(min(a.get(k, 0), b.get(k, 0)) for k in keys) / sum(max(a.get(k, 0), b.get(k, 0)) for k in keys)


def test_fingerprints_estimate_weighted_jaccard():
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in rng.integers(0, 50, 3_000)]
    base = " ".join(words) + " again and again and again" * 200
    sample = weighted.WeightedSampler(1_024)
    for other in (" ".join(words[:2_000]), base + " again and again and again" * 300, " ".join(words[1_000:]) + base[:4_000]):
        a, b = sample([base, other])
        assert (a == b).mean() == pytest.approx(jaccard(base, other), abs=0.06)


@pytest.mark.parametrize("n", [1_000, 100_000, 1_000_000])
def test_weights_count_in_texts_of_any_length(n):
    rng = np.random.default_rng(4)
    own, others = (rng.integers(0, 1 << 63, n, dtype=np.uint64) for _ in range(2))
    once, heavy = np.ones(n), (np.append(own, np.uint64(99)), np.append(np.ones(n), n))
    half_twice = (own, 1.0 + (np.arange(n) < n // 2))
    sample = weighted.WeightedSampler(1_024)
    for a, b, true in ((heavy, (np.append(others, np.uint64(99)), heavy[1]), 1 / 3), (half_twice, (own, once), 2 / 3)):
        signatures = sample.signatures([a, b])
        assert weighted.likeness(signatures[:1], signatures[1:])[0] == pytest.approx(true, abs=0.06)


def test_neighbours_are_compared_in_key_order(spark, odd_docs, no_docs):
    texts = [t or "" for t in ODD]
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r for r in weighted.compare_neighbours(docs).collect()}
    assert sorted(found) == list(range(len(ODD)))
    for i, text in enumerate(texts):
        edited = text[:len(text) - len(text) // 2] + texts[(i + 1) % len(texts)][:len(text) // 2]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert found[5].fingerprint == found[6].fingerprint and found[5].near_next == 1
    assert weighted.compare_neighbours(odd_docs).count() == len(ODD)
    assert weighted.compare_neighbours(no_docs).count() == 0


def test_licenses_equal_brute_force():
    def dice(a, b):
        a, b = (licenses.word_pairs(t)[2].tolist() for t in (a, b))
        return 2 * sum(min(a.count(x), b.count(x)) for x in set(a)) / max(len(a) + len(b), 1)

    template = "one two three one two four five six seven"
    find = licenses.LicenseFinder([("own", template)], 0.6)
    rng = np.random.default_rng(4)
    for _ in range(60):
        words = rng.choice([*template.split(), "else"], 14).tolist()
        best = max(dice(template, " ".join(words[i:j])) for i in range(14) for j in range(i + 2, 15))
        found = find(" ".join(words))
        assert max((f["similarity"] for f in found), default=0) == pytest.approx(best if best >= 0.6 else 0)


def test_license_notices_in_documents(spark, odd_docs, no_docs):
    mit = licenses.PARAGRAPHS["MIT"]
    texts = ["Prose. Released under the MIT License.\nMore prose.", f"/* {mit.upper()} */", "under the terms of the treaty",
             "This work is licensed under the GNU General Public License, version 3. Licensed under CC BY-NC 4.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.add_licenses(docs).collect()}
    assert [[x.license for x in found[i].licenses] for i in range(4)] == [["MIT"], ["MIT"], [], ["GPL-3.0", "CC-BY-NC-4.0"]]
    first = found[0].licenses[0]
    assert texts[0].encode()[first.begin:first.end] == b"Released under the MIT License"
    assert all(r.licenses == [] for r in licenses.add_licenses(odd_docs).collect())
    assert licenses.add_licenses(no_docs).count() == 0


GNU_HEADER = """/* This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}
 * as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version. */"""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
   disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL"""
NO_ENDORSEMENT = """3. Neither the name of the University nor the names of its contributors may be used to endorse or promote
   products derived from this software without specific prior written permission."""
CC_TEXT = """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of
this Creative Commons {} 4.0 International Public License ("Public License"). To the extent this Public License may be"""


@pytest.mark.parametrize("license, text", [
    ("BSD-2-Clause", BSD_TEXT.format("")),
    ("BSD-3-Clause", BSD_TEXT.format(NO_ENDORSEMENT)),
    ("GPL-2.0", GNU_HEADER.format("program", ";", "General Public License", ";", "2")),
    ("GPL-3.0", GNU_HEADER.format("program", ":", "General Public License", ",", "3")),
    ("LGPL-2.0", GNU_HEADER.format("library", ";", "Library General Public License", ";", "2")),
    ("LGPL-2.1", GNU_HEADER.format("library", ";", "Lesser General Public License", ";", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("program", ":", "Lesser General Public License", ",", "3")),
    ("LGPL-3.0", GNU_HEADER.format("library", ":", "Lesser General Public License", ",", "3")),
    ("AGPL-3.0", GNU_HEADER.format("program", ":", "Affero General Public License", ",", "3")),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring "
                "rights to this software to the public domain worldwide."),
    ("CC-BY-4.0", CC_TEXT.format("Attribution")),
    ("CC-BY-SA-4.0", CC_TEXT.format("Attribution-ShareAlike")),
    ("CC-BY-NC-4.0", CC_TEXT.format("Attribution-NonCommercial")),
    ("CC-BY-ND-4.0", CC_TEXT.format("Attribution-NoDerivatives")),
    ("CC-BY-NC-SA-4.0", CC_TEXT.format("Attribution-NonCommercial-ShareAlike")),
])
def test_license_texts_get_their_own_license(license, text):
    find = licenses.LicenseFinder(licenses.standard_templates())
    assert [x["license"] for x in find(f"Prose before. {text} Prose after.")] == [license]


def test_mixture_reaches_its_weights(spark, no_docs):
    rows = [(i, "w " * (1 + i % 9), "big" if i % 10 else "small") for i in range(4_000)] + [(None, None, None), (7, "w", "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, max_repeats=2.0).filter("source is not null").toPandas()
    assert set(mixed["doc_id"]) == set(range(4_000)) and list(mixed.columns[:3]) == docs.columns
    total = mixed.groupby("source")["tokens"].sum()
    weights = mixed.groupby("source")["weight"].first()
    assert total["small"] / total["big"] == pytest.approx(weights["small"] / weights["big"], rel=0.02)
    assert mixed[mixed["source"] == "small"].groupby("doc_id").size().max() == 2
    assert mixing.mix_sources(no_docs).count() == 0


def test_mixing_exponent_meets_an_entropy(spark):
    share = np.array([0.7, 0.2, 0.1])
    a = mixing.mixing_exponent(spark.createDataFrame([(float(s),) for s in share], "share double"), entropy=1.0)
    w = share ** a / (share ** a).sum()
    assert -(w * np.log(w)).sum() == pytest.approx(1.0, abs=1e-4)


def held_out(key, parts, fold):
    return zlib.crc32(str(key).encode()) % parts == fold


def test_quality_on_held_out_labels(spark, data_root, odd_docs, no_docs):
    folder = f"{data_root}/sf0.01"
    labels = {r.doc_id: r.quality for r in read_table(spark, folder, "labels").collect()}
    found = {r.doc_id: r for r in quality.document_quality(spark, folder).collect()}
    own = [k for k in labels if held_out(k, 3, 1) and labels[k] is not None]
    assert all(found[k].held_out for k in own)
    assert np.mean([found[k].predicted == labels[k] for k in own]) > 0.9
    model = quality.fit_quality(no_docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in quality.add_quality(odd_docs, model).collect()] == [0.5] * len(ODD)


def test_language_on_held_out_documents(spark, data_root, odd_docs, no_docs):
    folder = f"{data_root}/sf0.01"
    lang = {r.doc_id: r.lang for r in read_table(spark, folder, "documents").select("doc_id", "lang").collect()}
    found = [r for r in language.document_language(spark, folder).collect() if r.held_out and lang[r.doc_id]]
    assert all(held_out(r.doc_id, 4, 2) for r in found)
    assert np.mean([r.lang_pred == lang[r.doc_id] for r in found]) > 0.9
    model = language.fit_language(odd_docs)
    assert [r.lang_pred for r in language.add_language(odd_docs, model).collect()][:4] == ["und"] * 4
    assert language.add_language(no_docs, language.fit_language(no_docs)).count() == 0


def test_documents_without_any_language_label_stay(spark, small):
    texts = [None, "", "12 + 3", "Plain words.", "Ein Satz."]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert sorted(map(tuple, corpus_pipeline.known_language(spark, docs, small).collect())) == [(3, "Plain words.", None), (4, "Ein Satz.", None)]


def test_wrong_language_labels_are_corrected(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs = read_table(spark, folder, "documents")
    true = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    # Wrong on purpose: one German, French or Spanish text in ten is called English.
    wrong = {k for k, v in true.items() if v != "en" and k % 10 == 0}
    mixed = docs.withColumn("lang", F.when(F.col("doc_id").isin(list(wrong)), "en").otherwise(F.col("lang")))
    found = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, mixed, folder).select("doc_id", "lang").collect()}
    assert found.keys() == true.keys() and len(wrong) > 10
    assert np.mean([found[k] == true[k] for k in wrong]) > 0.8
    assert np.mean([found[k] == true[k] for k in true.keys() - wrong]) > 0.99


def test_mixture_keeps_tiny_documents_of_a_huge_source(spark, monkeypatch):
    # The texts of this test give their number of words instead of having them.
    monkeypatch.setattr(mixing, "token_count", lambda text: F.col(text).cast("long"))
    rows = [(i, "1" if i else str(10 ** 12), "big") for i in range(300)] + [(300, str(10 ** 11), "small")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id for r in mixing.mix_sources(docs).collect()} == set(range(301))


def test_rare_languages_are_learned(spark):
    rows = [(i, "some words", "de" if i in (17, 2_500) else "fr" if i % 3 else "en") for i in range(5_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    few = language.language_sample(docs.select("doc_id", "lang"), "doc_id", "lang", 100)
    assert {r.lang: r["count"] for r in few.groupBy("lang").count().collect()} == {"de": 2, "en": 49, "fr": 49}
    assert language.fit_language(docs, max_rows=100).languages == ["de", "en", "fr"]
    assert language.fit_language(docs, max_rows=2).languages == ["de", "en", "fr"]


def test_new_columns_are_made_a_little_text_at_a_time(spark):
    from pyspark.sql import types as T
    from cuadra.llm.texts import add_text_columns
    docs = spark.range(8, numPartitions=1).select("id", F.repeat(F.lit("word "), 50_000).alias("text"))

    def prepare():
        return lambda texts: [[sum(map(len, texts))] * len(texts)]
    found = add_text_columns(docs, "text", [T.StructField("together", T.LongType())], prepare, keep=["id"]).collect()
    assert [r.id for r in found] == list(range(8)) and {r.together for r in found} == {500_000}
