"""Passages that repeat across documents, compared with a plain search for every 50-byte string."""

from __future__ import annotations

import hashlib
import random
import time

import numpy as np
import pyarrow as pa
import pytest

from estatelake.llm import repeats
from estatelake.llm.common import pack_ascending, unpack_ascending

SCHEMA = "doc_id bigint, text string, n_chars int, block string, row int"


def sample_rows() -> list[tuple]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß漢") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(30) for _ in range(4)]
    texts = [prose(20) + rng.choice(shared) + prose(10) + rng.choice(shared)[5:60] for _ in range(40)]
    texts += ["a" * 49, "a" * 50, "a" * 300, "ab" * 200, "漢" * 90, None, "", shared[0], shared[0]]
    rows = [(i * 3, t, len(t or ""), "x", i) for i, t in enumerate(texts)]
    rows += [rows[3], (9, shared[1], 1, None, 7), (None, shared[2], 1, "y", None), (None, None, None, None, None)]
    return rows


def repeated_bytes(rows: list[tuple]) -> list[np.ndarray]:
    first = {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49) if doc_id is not None else ():
            first[data[i:i + 50]] = min(doc_id, first.get(data[i:i + 50], doc_id))
    out = []
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        flags = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - 49) if doc_id is not None else ():
            if first[data[i:i + 50]] < doc_id:
                flags[i:i + 50] = True
        out.append(flags)
    return out


@pytest.mark.parametrize("common", [repeats.COMMON, 12, 0])
def test_removed_bytes_equal_a_plain_search(spark, monkeypatch, common):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 3000)          # several blocks
    monkeypatch.setattr(repeats, "COMMON", common)
    rows = sample_rows()
    expected = []
    for (doc_id, text, *_), flags in zip(rows, repeated_bytes(rows)):
        data = np.frombuffer((text or "").encode(), dtype=np.uint8)
        spans = int((np.diff([0, *flags.astype(int)]) == 1).sum())
        expected.append((doc_id, len(data), int(flags.sum()), spans, hashlib.sha256(data[~flags].tobytes()).hexdigest()))
    found = [tuple(r) for r in repeats.repeat_digests(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sum(r[2] for r in found) > 0


def test_a_passage_in_all_documents_does_not_meet_in_one_task(spark, monkeypatch):
    whole = repeats.first_documents

    def bounded(segments: np.ndarray, documents: np.ndarray) -> np.ndarray:
        assert len(segments) <= 100
        return whole(segments, documents)

    monkeypatch.setattr(repeats, "BLOCK_BYTES", 10_000)
    monkeypatch.setattr(repeats, "COMMON", 50, raising=False)
    monkeypatch.setattr(repeats, "first_documents", bounded)
    rng = random.Random(8)
    prose = lambda: "".join(rng.choice("abcdefgh ") for _ in range(60))
    shared = prose()
    rows = [(i, prose() + shared + prose(), 180, "x", i) for i in range(400)]
    found = {r["doc_id"]: r["n_removed"] for r in repeats.repeat_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: int(flags.sum()) for (i, *_), flags in zip(rows, repeated_bytes(rows))}
    assert found[0] == 0 and min(found[i] for i in range(1, 400)) >= 60


def test_cleaned_documents_keep_rows_columns_and_whole_characters(spark):
    rows = sample_rows()
    documents = spark.createDataFrame(rows, SCHEMA)
    cleaned = repeats.remove_repeats(documents)
    assert cleaned.columns == documents.columns
    expected = []
    for (doc_id, text, _, block, row), flags in zip(rows, repeated_bytes(rows)):
        left, at = "", 0
        for c in text or "":
            size = len(c.encode())
            left += "" if flags[at:at + size].any() else c
            at += size
        expected.append((doc_id, None if text is None else left, None if text is None else len(left), block, row))
    assert sorted(map(tuple, cleaned.collect()), key=str) == sorted(expected, key=str)


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repeats.repeat_digests(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0


def test_suffix_order_equals_plain_sorting():
    rng = np.random.default_rng(3)
    for text in (rng.integers(97, 100, 500).astype(np.uint8), np.array([97], dtype=np.uint8)):
        data = text.tobytes()
        found = repeats.suffix_array(text).tolist()
        assert sorted(found) == list(range(len(data)))
        pieces = [data[i:i + 64] for i in found]
        assert pieces == sorted(pieces)


def test_time_to_find_shared_anchors_grows_with_anchors_not_with_blocks_times_anchors():
    blocks, own = 3000, 300                                    # every anchor stands in two neighbouring blocks
    held = [np.sort(np.arange(i * own, (i + 2) * own) % (blocks * own)).astype(np.uint32) for i in range(blocks)]
    sent = pa.table({"part": [0] * blocks, "block": list(range(blocks)), "once": [pack_ascending(h) for h in held],
                     **{c: [b""] * blocks for c in ("often", "again", "times")}})
    start = time.process_time()
    found = repeats.shared_anchors(sent, repeats.COMMON)
    assert time.process_time() - start < 10
    assert all((unpack_ascending(b, np.uint32) == h).all() for b, h in zip(found.column("shared").to_pylist(), held))
