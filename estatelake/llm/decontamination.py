"""Removal of benchmark items from training texts, found with a generalised suffix automaton of the items.

The automaton holds every stretch of words of every item.  Training words stream through it, and the
state always stands for the longest stretch of an item that ends at the current word.  A stretch is a
leak when it reaches a length limit, or a limit on the share of the item that it covers.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.llm.common import text_slices

#: A stretch of this many words of an item is a leak.
MAX_WORDS = 10
#: So is a shorter one that covers this share of its item.
COVERAGE = 1.0
#: Bytes of items per automaton.  A larger benchmark is spread over several, which the texts pass in turn.
ITEM_BYTES = 16_000_000

#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a blank.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NEVER = 1 << 60


def normal_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters and digits; every character beyond ASCII counts as a letter."""
    return (text or "").encode().translate(_NORMAL).split()


class ItemAutomaton:
    """Suffix automaton over the words of many items, with the leak lengths of each item."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], max_words: int = MAX_WORDS,
                 coverage: float = COVERAGE):
        self.vocabulary: dict[bytes, int] = {}
        self.following: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.limit = max_words
        self.windows: dict[int, set[tuple[int, str | None]]] = {}    # state -> (words, item) of leaks ending there
        kept = []
        for item, text in items:
            codes = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in normal_words(text)]
            if codes:
                last = 0
                for code in codes:
                    last = self._extend(last, code)
                kept.append((item, codes))
        for item, codes in kept:
            self._add_windows(item, codes, min(max_words, max(1, math.ceil(coverage * len(codes)))))
        self.shortest = min((n for found in self.windows.values() for n, _ in found), default=_NEVER)
        self._least = self._least_lengths()
        self._found: dict[tuple[int, int], tuple[int, frozenset]] = {}

    def _new_state(self, length: int, following: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.following.append(following)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state of the stretches one word longer than those of ``state``; it may need a state of its own."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._new_state(self.length[state] + 1, dict(self.following[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.following[state].get(word) == target:
            self.following[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        """Add a word after the stretch that ends in ``last``; an item begins at state 0."""
        if (known := self.following[last].get(word)) is not None:
            return self._split(last, word, known)
        new, state = self._new_state(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.following[state]:
            self.following[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.following[state][word])
        return new

    def _add_windows(self, item: str | None, codes: list[int], size: int) -> None:
        state = 0
        for i, word in enumerate(codes):
            state = self.following[state][word]
            while self.length[self.link[state]] >= size:             # keep to the last ``size`` words
                state = self.link[state]
            if i + 1 >= size:
                self.windows.setdefault(state, set()).add((size, item))

    def _least_lengths(self) -> list[int]:
        """Per state, the shortest leak that may end there."""
        least = [_NEVER] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            own = min((n for n, _ in self.windows.get(state, ())), default=_NEVER)
            least[state] = min(own, least[self.link[state]])
        return least

    def _ending(self, state: int, matched: int) -> tuple[int, frozenset]:
        """Words of the longest leak that ends in ``state``, and all items with one."""
        key = state, min(matched, self.limit)
        if key not in self._found:
            ends = []
            while state > 0:
                ends += [(n, item) for n, item in self.windows.get(state, ()) if n <= matched]
                state = self.link[state]
            self._found[key] = max(n for n, _ in ends), frozenset(item for _, item in ends)
        return self._found[key]

    def scan(self, codes: Sequence[int]) -> Iterator[tuple[int, int, frozenset]]:
        """Stream words that items know; yields (place after the leak, its words, items) for each one's end."""
        following, link, length, least = self.following, self.link, self.length, self._least
        state = matched = 0
        for place, word in enumerate(codes, 1):
            while word not in following[state]:
                state = link[state]
                matched = length[state]
            state = following[state][word]
            matched += 1
            if matched >= least[state]:
                yield place, *self._ending(state, matched)


def leaked_words(texts: list[str | None], items: ItemAutomaton) -> list[tuple[int, np.ndarray, set]]:
    """For each text its number of words, which of them lie in a leak, and the leaked items."""
    look_up, codes, sizes = items.vocabulary.get, [], []
    for text in texts:
        words = normal_words(text)
        codes.append(np.fromiter(map(look_up, words, repeat(-1)), np.int64, len(words)))
        codes.append(np.array([-1]))                                  # nothing runs on into the next text
        sizes.append(len(words))
    if not texts:
        return []
    codes = np.concatenate(codes)
    bounds = np.flatnonzero(np.diff(np.concatenate([[False], codes >= 0, [False]])))
    first, last = bounds[::2], bounds[1::2]
    long_enough = last - first >= items.shortest                      # other stretches cannot hold a leak
    depth, starts, found = np.zeros(len(codes) + 1, dtype=np.int64), np.cumsum([0, *[n + 1 for n in sizes]]), {}
    for lo, hi in zip(first[long_enough].tolist(), last[long_enough].tolist()):
        for place, words, leaked in items.scan(codes[lo:hi].tolist()):
            depth[lo + place - words] += 1
            depth[lo + place] -= 1
            found.setdefault(lo, set()).update(leaked)
    hit = np.cumsum(depth) > 0
    of_text: list[set] = [set() for _ in texts]
    for lo, leaked in found.items():
        of_text[int(np.searchsorted(starts, lo, "right")) - 1] |= leaked
    return [(n, hit[a:a + n], leaked) for n, a, leaked in zip(sizes, starts.tolist(), of_text)]


def _automata(benchmark: DataFrame, max_words: int, coverage: float) -> list:
    """Broadcast automata of all items, each over at most about ITEM_BYTES of text."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(size // ITEM_BYTES + 1)
    mine = F.pmod(F.xxhash64("item_id", "text"), F.lit(shards))
    context = benchmark.sparkSession.sparkContext
    return [context.broadcast(ItemAutomaton(map(tuple, rows.filter(mine == s).collect()), max_words, coverage))
            for s in range(shards)]


def find_leaks(documents: DataFrame, benchmark: DataFrame, max_words: int = MAX_WORDS,
               coverage: float = COVERAGE) -> DataFrame:
    """Per row of ``documents``: doc_id, ``n_words``, ``n_hit`` (words in leaks) and the leaked ``items``.

    ``benchmark`` has item_id and text.  An item leaks with ``max_words`` consecutive words, or with fewer
    that are at least ``coverage`` of its words.  NULL and empty texts have no words, on either side.  Items
    without an id count towards ``n_hit`` but are not listed.  Repeated rows are judged one by one.

    Documents are not shuffled.  A benchmark of more than ITEM_BYTES takes several automata, and so several
    passes over each batch of texts.
    """
    automata = _automata(benchmark, max_words, coverage)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            passes = [leaked_words(part.column("text").to_pylist(), a.value) for a in automata]
            of_text = list(zip(*passes))
            items = [sorted(set().union(*[leaked for _, _, leaked in p]) - {None}) for p in of_text]
            hits = [int(np.logical_or.reduce([hit for _, hit, _ in p]).sum()) for p in of_text]
            yield pa.record_batch([part.column("doc_id"), pa.array([p[0][0] for p in of_text], pa.int64()),
                                   pa.array(hits, pa.int64()), pa.array(items, pa.list_(pa.string()))],
                                  names=["doc_id", "n_words", "n_hit", "items"])

    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_words bigint, n_hit bigint, items array<string>")


def without_words(text: str, hit: np.ndarray) -> str:
    """``text`` without its hit words and what stands between two of them."""
    bounds = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for lo, hi in zip(bounds[::2].tolist(), bounds[1::2].tolist()):
        kept.append(text[at:places[lo][0]])
        at = places[hi - 1][1]
    return "".join([*kept, text[at:]])


def remove_leaks(documents: DataFrame, benchmark: DataFrame, max_words: int = MAX_WORDS,
                 coverage: float = COVERAGE) -> DataFrame:
    """``documents`` with all leaks cut out of their texts; rows and other columns stay as they are.

    Limits as in :func:`find_leaks`.  A column ``n_chars`` follows the new text.  NULL texts stay NULL.
    """
    automata = _automata(benchmark, max_words, coverage)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = part.column("text").to_pylist()
            passes = [leaked_words(texts, a.value) for a in automata]
            hits = [np.logical_or.reduce([hit for _, hit, _ in p]) for p in zip(*passes)]
            cleaned = [without_words(t, hit) if hit.any() else t for t, hit in zip(texts, hits)]
            yield part.set_column(part.schema.get_field_index("text"), "text", pa.array(cleaned, pa.string()))

    result = documents.mapInArrow(run, documents.schema)
    if "n_chars" in documents.columns:
        result = result.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return result
