"""Byte-level BPE and packing against the tokenizer library, and licence notices against plain search."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from estatelake.llm import bpe, licenses, packing

SCHEMA = "doc_id bigint, text string, length string, offset int"
RANKS = "byte_bpe_multi_50k.tiktoken"


def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    alphabet = ["a", "Z", "é", "漢", "9", "½", " ", "  ", "\n", "\t", " ", " ", "'", "'s", "'ll", "!", "😀", "<|endoftext|>", "\0"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 60))) for _ in range(1500)]
    return texts + [None, "", " ", "x" * 5000, "we'll it's 'tis \n\n end  ", "word " * 4000]


def test_ids_equal_the_library_and_decode_exactly(spark):
    texts = odd_texts()
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "a", None, None)]
    found = bpe.round_trip_digests(spark.createDataFrame(rows, SCHEMA), RANKS).collect()
    encoding = packing.load_encoding(RANKS)
    expected = []
    for i, t, *_ in rows:
        ids = np.array(encoding.encode_ordinary(t or ""), dtype="<u4")
        expected.append((i, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest()))
    got = [(r["doc_id"], r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_every_code_point_is_split_as_the_library_splits_it():
    encoding, own = packing.load_encoding(RANKS), bpe.load_bpe(bpe.rank_path(RANKS))
    texts = [f"a{chr(c)}1" for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for at in range(0, len(texts), 50_000):
        some = texts[at:at + 50_000]
        assert [ids.tolist() for ids in own.encode(some)] == encoding.encode_ordinary_batch(some, num_threads=4)


def test_encoded_documents_decode_to_their_texts(spark):
    texts = [None, "", "same", "same", "we'll\n\n漢字 ½ "]
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    decoded = bpe.decode_documents(bpe.encode_documents(documents, RANKS), RANKS)
    assert sorted((r["doc_id"], r["text"] or "") for r in decoded.collect()) == [(i, t or "") for i, t in enumerate(texts)]
    assert bpe.round_trip_digests(documents.limit(0), RANKS).count() == 0


def test_sequences_hold_every_piece_without_gaps(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(odd_texts())] * 2
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string, a string, b int"),
                                    "byte_bpe_50k.tiktoken", end_id=2).toPandas()
    assert set(packed["doc_id"]) == {r[0] for r in rows}
    for _, pieces in packed.sort_values("offset").groupby("sequence_id"):
        assert pieces["offset"].tolist() == [0, *pieces["length"].cumsum()[:-1]] and pieces["length"].sum() <= 1024
    least = -(-packed["length"].sum() // 1024)
    assert packed["sequence_id"].nunique() <= 1.02 * least + 1
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA).select("doc_id", "text"), "byte_bpe_50k.tiktoken", 2).count() == 0


def test_notices_are_found_with_and_without_errors(spark):
    texts = ["Released under the MIT License.", "under the MIT-license under the mit license", "under teh mit license", None, "",
             "Apache License, Version 2.0", "cc by nc cc by nc", "under the mitt", "CC BYNC", "x " * 3000 + "apache licence version 2"]
    rows = [(i, t, None, None) for i, t in enumerate(texts)]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text, *_ in rows:
        words = re.findall(r"[0-9a-z]+", (text or "").lower())
        exact = sorted((at, n.label) for n in licenses.BASE_NOTICES for at in range(len(words))
                       if words[at:at + len(n.words.split())] == n.words.split())
        assert found[i]["n_words"] == len(words)
        assert sorted((s["first_word"], s["label"]) for s in found[i]["spans"] if s["edits"] == 0) == exact
    assert [s["label"] for s in found[2]["spans"]] == ["mit"] and found[9]["spans"][0]["first_word"] == 3000
    assert not found[7]["spans"] and not found[8]["spans"]


def test_every_one_of_many_misspelt_notices_is_placed():
    text = "under teh mit license " * 3000 + "under the mit license"
    n_words, spans = licenses.find_notices(text, licenses.BASE_NOTICES)
    assert n_words == 12_004
    assert [(s["first_word"], s["n_words"], s["edits"] > 0) for s in spans] == [(4 * i, 4, i < 3000) for i in range(3001)]
    assert licenses.find_notices("", licenses.BASE_NOTICES) == (0, [])
