"""Stretches of a text that keep repeating themselves, found from its suffixes by descending common prefix.

Two suffixes that share their first L words belong to one class at level L.  Going down from the highest
level, classes are united, each a union-find set of ordered positions.  Positions that become neighbours
at a distance of at most L start a run: the words between them repeat at least once.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from estatelake.llm.common import text_slices

#: A run has at least this many words, and at least two periods.
LEAST_WORDS = 12
#: A run's first word begins a stretch of this many words that occurs again: max(LEAST_WORDS - q, q) is never less.
SHARED = LEAST_WORDS // 2
#: Suffixes are ranked in doublings; those alone in their class at this many words cannot begin a run.
FIRST_WIDTH = 4


class _Numbers(dict):
    """Word -> number, counted on for words not seen before."""

    def __init__(self, first: int):
        self.next = first

    def __missing__(self, word: bytes) -> int:
        self[word] = number = self.next
        self.next += 1
        return number


def number_words(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all words, a 0 after each text, and where each text begins; texts share no numbers."""
    codes, first = [], 1
    for words in texts:
        numbers = _Numbers(first)
        codes.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        codes.append(np.zeros(1, dtype=np.int64))
        first = numbers.next
    return np.concatenate(codes), np.cumsum([0, *[len(w) + 1 for w in texts]])


def repeated_suffixes(codes: np.ndarray) -> np.ndarray:
    """Positions whose next FIRST_WIDTH words occur again in their text, in the order of their suffixes."""
    counts = np.bincount(codes)
    rank = (np.cumsum(counts) - counts)[codes]                # room for each class's members behind its rank
    open_ = np.flatnonzero((counts[codes] > 1) & (codes > 0))
    width, found = 1, open_[:0]
    while len(open_):
        keys = rank[open_] << 32 | rank[open_ + width]        # classes share ``width`` words, so no text ends before
        by_key = np.argsort(keys)
        open_, keys = open_[by_key], keys[by_key]
        place = np.arange(len(open_))
        begins = np.concatenate([[True], keys[1:] != keys[:-1]])
        old_begins = np.concatenate([[True], keys[1:] >> 32 != keys[:-1] >> 32])
        start = np.maximum.accumulate(np.where(begins, place, 0))
        rank[open_] += start - np.maximum.accumulate(np.where(old_begins, place, 0))
        alone = begins & np.concatenate([begins[1:], [True]])
        open_, width = open_[~alone], width * 2
        if width == FIRST_WIDTH:
            found = open_
    return found[np.argsort(rank[found])]


def common_prefixes(words: list[int], order: list[int]) -> dict[int, int]:
    """For each position, how many words its suffix shares with the one before it in ``order``.

    ``words`` ends in a number of its own.  Each answer starts from that of the position before, less one.
    """
    before = dict(zip(order[1:], order))
    shared, last, at = {}, 0, 0
    for i in sorted(order):
        last, at = last - (i - at), i
        if last < FIRST_WIDTH:
            last = 0
        if (j := before.get(i)) is None:
            last = 0
            continue
        while words[i + last] == words[j + last]:
            last += 1
        shared[i] = last
    return shared


def runs_of(words: list[int], order: list[int]) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of one text, from its suffixes in order."""
    shared = common_prefixes(words, order)
    before = dict(zip(order[1:], order))
    owner = {i: i for i in order}                             # union-find over positions
    members = {i: [i] for i in order}                         # ordered positions of each set
    n, runs = len(words) - 1, set()

    def root(i: int) -> int:
        while owner[i] != i:
            owner[i] = i = owner[owner[i]]
        return i

    descending = sorted((i for i in shared if shared[i] >= SHARED), key=shared.__getitem__, reverse=True)
    for level, united in groupby(descending, key=shared.__getitem__):
        moved: list[int] = []
        for i in united:
            small, large = sorted((root(i), root(before[i])), key=lambda r: len(members[r]))
            owner[small] = large
            moved += members[small]
            for j in members.pop(small):
                insort(members[large], j)
        for i in moved:                                       # who stands next to them now
            near = members[root(i)]
            at = bisect_left(near, i)
            for a, b in zip(near[max(at - 1, 0):at + 1], near[max(at - 1, 0) + 1:at + 2]):
                period = b - a
                if (period <= level and level + period >= LEAST_WORDS and words[a + level] != words[b + level]
                        and (a == 0 or words[a - 1] != words[b - 1])):
                    runs.add((a, level + period, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def runs_in_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as words."""
    if not texts:
        return []
    codes, starts = number_words(texts)
    order = repeated_suffixes(codes)
    text = np.searchsorted(starts, order, "right") - 1
    by_text = np.argsort(text, kind="stable")
    order, text = order[by_text], text[by_text]
    runs: list[list] = [[] for _ in texts]
    cuts = [0, *(np.flatnonzero(np.diff(text)) + 1).tolist(), len(text)]
    for lo, hi in zip(cuts, cuts[1:]):
        if hi > lo:
            begin, end = starts[text[lo]], starts[text[lo] + 1]
            runs[text[lo]] = runs_of(codes[begin:end].tolist(), (order[lo:hi] - begin).tolist())
    return runs


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words outside all runs, and those in each run's first period unless another run repeats them."""
    if not runs:
        return words
    start, length, period = np.array(runs).T
    depth = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
    return list(compress(words, (np.cumsum(depth)[:-1] == 0).tolist()))


def find_runs(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: doc_id, its ``runs`` and the text ``collapsed`` to one period of each.

    Words are separated by ASCII white space.  A run is a stretch of at least LEAST_WORDS words, and of two
    periods, in which words one ``period`` apart are equal, and which cannot be longer on either side.
    Its period is the smallest such distance.  Runs are ordered by start, then period.  ``collapsed`` joins
    the words that are left with single blanks.  NULL and empty texts have no runs and collapse to an empty
    text.  Repeated rows are treated one by one, and columns besides doc_id and text are ignored.
    """
    run_type = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = [(t or "").encode().split() for t in part.column("text").to_pylist()]
            runs = runs_in_texts(texts)
            left = [b" ".join(without_repeats(words, found)).decode() for words, found in zip(texts, runs)]
            named = [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs]
            yield pa.record_batch([part.column("doc_id"), pa.array(named, run_type), pa.array(left, pa.string())],
                                  names=["doc_id", "runs", "collapsed"])

    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
