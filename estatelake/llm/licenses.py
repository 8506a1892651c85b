"""Fuzzy search for short licence notices in whole texts.

A notice with at most k typing errors, cut into k + 1 pieces, keeps one piece intact.  So each piece is
searched exactly, and only the places where one occurs are checked with bounded-error matching of the
``regex`` library.  Texts are compared as lower-case words joined by single blanks.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from estatelake.llm.common import text_slices


@dataclass(frozen=True)
class Notice:
    """A notice's words, the licence they name and the number of character edits allowed."""

    label: str
    words: str
    edits: int


#: Notices whose exact wording is counted on its own.
BASE_NOTICES = (
    Notice("mit", "under the mit license", 2),
    Notice("apache-2", "apache license version 2", 2),
    Notice("cc-by-nc", "cc by nc", 0),
)
#: Further notices that give a text a label.
MORE_NOTICES = (
    Notice("gpl", "gnu general public license", 3),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("mpl", "mozilla public license", 2),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("mit", "permission is hereby granted free of charge to any person", 4),
    Notice("public-domain", "released into the public domain", 3),
    Notice("all-rights-reserved", "all rights reserved", 1),
)

#: Bytes that belong to words (digits, letters, everything beyond ASCII), lower-cased; others become blanks.
_FOLD = bytes(c if c >= 0x80 or chr(c).isalnum() and not 0x41 <= c <= 0x5A else c + 32 if 0x41 <= c <= 0x5A else 0x20
              for c in range(256))

SPANS = "array<struct<label:string,words:string,first_word:bigint,n_words:bigint,edits:int,similarity:double>>"


@lru_cache(maxsize=64)
def _prepared(notices: tuple[Notice, ...]):
    """Per notice its pattern and pieces with their places; and one pattern for all pieces."""
    plans = []
    for notice in notices:
        text, parts = notice.words.encode(), notice.edits + 1
        cuts = [len(text) * i // parts for i in range(parts + 1)]
        pattern = regex.compile(rb"(?b)(?<![^ ])(?:%s){e<=%d}(?![^ ])" % (re.escape(text).replace(b"\\ ", b" "), notice.edits))
        plans.append((notice, text, pattern, [(text[a:b], a) for a, b in zip(cuts, cuts[1:])]))
    return plans


def _occurrences(piece: bytes, text: bytes) -> Iterator[int]:
    at = text.find(piece)
    while at >= 0:
        yield at
        at = text.find(piece, at + 1)


def find_notices(text: str | None, notices: tuple[Notice, ...]) -> tuple[int, list[dict]]:
    """Number of words of a text, and the spans of its notices in order.

    Exact wordings are all reported.  A span with edits is reported unless it overlaps another span
    of the same notice with fewer.
    """
    words = (text or "").encode().translate(_FOLD).split()
    joined = b" " + b" ".join(words) + b" "
    spans = []
    for notice, wording, pattern, pieces in _prepared(notices):
        places = {at - offset for piece, offset in pieces for at in _occurrences(piece, joined)}
        exact = {p for p in places if p > 0 and joined[p - 1:p + len(wording) + 1] == b" " + wording + b" "}
        found = {(p, p + len(wording)): 0 for p in exact}
        reach = 0
        for place in sorted(places - exact) if notice.edits else ():
            if place + len(wording) <= reach:
                continue                                     # lies in the last window that was searched
            start, end = max(0, place - notice.edits), place + len(wording) + notice.edits + 1
            match = pattern.search(joined, start, end)
            if match and match.start() < match.end():
                found.setdefault(match.span(), sum(match.fuzzy_counts))
                reach = match.end()
        taken = []                                           # in order of start and of end
        for (start, end), edits in sorted(found.items(), key=lambda x: (x[1], x[0])):
            before = bisect_left(taken, (end,))
            if edits and before and taken[before - 1][1] > start:
                continue
            insort(taken, (start, end))
            spans.append((start, end, notice, edits))
    rows, blanks, counted = [], 0, 0
    for start, end, notice, edits in sorted(spans, key=lambda s: s[0]):
        blanks, counted = blanks + joined.count(b" ", counted, start), start
        rows.append({"label": notice.label, "words": notice.words, "first_word": blanks - 1,
                     "n_words": joined.count(b" ", start, end) + 1, "edits": edits,
                     "similarity": 1 - edits / len(notice.words.encode())})
    return len(words), sorted(rows, key=lambda s: (s["first_word"], s["words"]))


def scan_licenses(documents: DataFrame, notices: tuple[Notice, ...] = BASE_NOTICES + MORE_NOTICES) -> DataFrame:
    """doc_id, ``n_words`` and the ``spans`` of licence notices in every whole text.

    NULL and empty texts have no words and no spans.  One row per row of ``documents``, repeated ones
    included; columns other than doc_id and text are ignored.
    """
    fields = pa.list_(pa.struct([("label", pa.string()), ("words", pa.string()), ("first_word", pa.int64()),
                                 ("n_words", pa.int64()), ("edits", pa.int32()), ("similarity", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = [find_notices(t, notices) for t in part.column("text").to_pylist()]
            yield pa.record_batch([part.column("doc_id"), pa.array([n for n, _ in rows], pa.int64()),
                                   pa.array([s for _, s in rows], fields)], names=["doc_id", "n_words", "spans"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words bigint, spans {SPANS}")
