"""Token alignment, compared with comparing all pairs of token ends of small texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from estatelake.llm import alignment

FILES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
SCHEMA = "doc_id bigint, text string, groups string, n_a int"


def sample() -> list[str | None]:
    rng = random.Random(2)
    parts = ["the", "tokens", "Überraschung", "漢字", "🙂", "don't", "12345", "\n\n", "  ", "\t", "…", "é", "<|endoftext|>",
             "</s>", "ﬁ", "x", " ", "ⅷ", "á"]
    texts = [rng.choice(["", " "]).join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(80)]
    return [*texts, None, "", " ", "▁", "a ▁b", "\x00", "<0x41>", "long " * 3000, "y" * 5000, "  two  blanks  "]


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """(groups, linked pairs) of each text, by the tokenisers' own libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    bpe = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    bpe.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, FILES[1]))
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]       # bytes that stand for themselves
    hidden = [b for b in range(256) if b not in visible]
    as_byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    out = []
    for text in texts:
        a = bpe.encode(" " + (text or ""), add_special_tokens=False).ids
        b = model.encode(text or "")
        bytes_a = [bytes(as_byte[c] for c in bpe.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode()
                   for p in map(model.id_to_piece, b)]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            out.append(([], [], [], []))
            continue
        ends = [[sum(map(len, row[:i + 1])) for i in range(len(row))] if len(row) < 400 else list(_sums(row))
                for row in (bytes_a, bytes_b)]
        shared = sorted(set(ends[0]) & set(ends[1]))
        groups = []
        place = [{e: i for i, e in enumerate(row)} for row in ends]
        begin = [0, 0]
        for high in shared:
            stop = [p[high] + 1 for p in place]
            groups.append((a[begin[0]:stop[0]], b[begin[1]:stop[1]]))
            begin = stop
        out.append((a, b, groups, [(a[place[0][e]], b[place[1][e]]) for e in shared]))
    return out


def _sums(row: list[bytes]):
    total = 0
    for token in row:
        total += len(token)
        yield total


def test_groups_links_and_counts_equal_plain_alignment(spark):
    rows = [(i, t, "x", i) for i, t in enumerate(sample())]
    rows += [rows[3], rows[3], (None, rows[5][1], None, None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    plain = plain_alignment([r[1] for r in rows])
    links = Counter(pair for *_, pairs in plain for pair in pairs)
    most = {}
    for (_, b), n in links.items():
        most[b] = max(n, most.get(b, 0))
    digests, groups = [], []
    for (doc_id, *_), (a, b, cut, pairs) in zip(rows, plain):
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in cut)
        digests.append((doc_id, len(a), len(b), len(cut), len(pairs), sum(links[p] == most[p[1]] for p in pairs),
                        sum(links[p] for p in pairs), hashlib.sha256(written.encode()).hexdigest() if cut else ""))
        groups.append((doc_id, cut))
    found = alignment.alignment_digests(documents, *FILES).collect()
    assert sorted(map(tuple, found), key=str) == sorted(digests, key=str)
    found = [(r.doc_id, [(g.a, g.b) for g in r.groups]) for r in alignment.align_documents(documents, *FILES).collect()]
    assert sorted(found, key=str) == sorted(groups, key=str)
    assert sum(bool(cut) for _, cut in groups) > 60 and not groups[83][1]


def test_no_documents(spark):
    documents = spark.createDataFrame([], SCHEMA)
    assert alignment.alignment_digests(documents, *FILES).count() == 0
    assert alignment.align_documents(documents, *FILES).count() == 0
