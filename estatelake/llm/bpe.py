"""Byte-level BPE without a regular expression: pre-tokens come from a scan over character classes.

A small automaton says where a pre-token starts.  Each character acts on it as a function from state
to state, and such functions compose associatively, so blocks of text are scanned side by side with
array look-ups.  The slices found this way go through pair merging once per distinct slice and are
then taken from a cache.  Token byte offsets are kept; decoding places every token at its offset.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from estatelake.llm.common import text_slices

OTHER, LETTER, NUMBER, SPACE = range(4)

#: Input symbols: a character's class, with what follows it where that decides.
#: PREFIX is a blank before a visible character, LONE other white space before one; TAIL is any other
#: white space.  QUOTE1 and QUOTE2 are apostrophes before a contraction of one or two letters.
SYMBOLS = ("OTHER", "LETTER", "NUMBER", "PREFIX", "LONE", "TAIL", "QUOTE1", "QUOTE2", "END")
#: States: what the current pre-token can still take in.  FRESH takes nothing, so the next
#: character starts a new one; ONE and TWO are letters left of a contraction.
STATES = ("FRESH", "others", "letters", "numbers", "blank", "spaces", "ONE", "TWO")

#: Distinct slices kept in a task's cache.
CACHE_SIZE = 400_000
#: Slices of more bytes are merged with a heap.
LONG_SLICE = 128


def _step(state: str, symbol: str) -> tuple[str, bool]:
    """Next state, and whether the character starts a pre-token."""
    if symbol == "LETTER" and state in ("ONE", "TWO"):
        return ("FRESH" if state == "ONE" else "ONE"), False
    if symbol in ("QUOTE1", "QUOTE2") and state not in ("others", "blank"):
        return ("ONE" if symbol == "QUOTE1" else "TWO"), True
    runs = {"LETTER": "letters", "NUMBER": "numbers", "OTHER": "others", "QUOTE1": "others", "QUOTE2": "others"}
    if symbol in runs:
        return runs[symbol], state not in (runs[symbol], "blank")
    if symbol == "TAIL":
        return "spaces", state != "spaces"
    return {"PREFIX": "blank", "LONE": "FRESH", "END": "FRESH"}[symbol], True


@lru_cache(maxsize=1)
def automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Composition table, states reached per function, function of each symbol, and start flags.

    The functions are all those that texts can produce; composing two looks up a third.
    """
    at = {s: i for i, s in enumerate(STATES)}
    single = [tuple(at[_step(s, x)[0]] for s in STATES) for x in SYMBOLS]
    functions = [tuple(range(len(STATES)))]
    for f in functions:                       # grows while it is read, until nothing new appears
        for g in single:
            if (both := tuple(g[s] for s in f)) not in functions:
                functions.append(both)
    index = {f: i for i, f in enumerate(functions)}
    then = np.array([[index[tuple(g[s] for s in f)] for g in functions] for f in functions], dtype=np.intp)
    starts = np.array([[_step(s, x)[1] for x in SYMBOLS] for s in STATES])
    return then, np.array(functions), np.array([index[f] for f in single]), starts


def scan_states(symbols: np.ndarray) -> np.ndarray:
    """The automaton's state before each symbol, starting fresh."""
    then, reached, of_symbol, _ = automaton()
    n = len(symbols)
    width = max(1, int(np.sqrt(n)))
    rows = -(-n // width)
    steps = np.zeros(rows * width, dtype=np.intp)             # function 0 changes nothing
    steps[:n] = of_symbol[symbols]
    steps = np.ascontiguousarray(steps.reshape(rows, width).T)   # one block per column
    flat, size = then.ravel(), len(then)
    for i in range(1, width):
        steps[i] = flat[steps[i - 1] * size + steps[i]]       # all blocks advance by one character
    carry = np.zeros(rows, dtype=np.intp)
    for block in range(1, rows):
        carry[block] = reached[steps[-1, block - 1], carry[block - 1]]
    after = reached[steps, carry].T.ravel()[:n]
    return np.concatenate([[0], after[:-1]])


def _members(character_class: str) -> np.ndarray:
    """All code points of a class such as ``\\p{L}``, in the Unicode version that tiktoken knows.

    Text outside an encoding's pattern is dropped, so with one token per byte exactly the members come back.
    """
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    encoding = tiktoken.Encoding("members", pat_str=character_class, special_tokens={},
                                 mergeable_ranks={bytes([b]): b for b in range(256)})
    return np.frombuffer(bytes(encoding.encode_ordinary(everything)).decode().encode("utf-32-le"), dtype=np.uint32)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    for kind, name in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        table[_members(name)] = kind
    return table


def pre_tokens(texts: list[str]) -> list[list[str]]:
    """The pre-tokens of each text."""
    joined = "\0".join(texts) + "\0"                          # the separators are known by position
    codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    kinds = character_classes()[codes]
    kinds[ends] = SPACE
    ahead = lambda values, k: np.concatenate([values[k:], np.zeros(k, values.dtype)])
    symbols = kinds.copy()
    is_space = kinds == SPACE
    before_visible = is_space & (ahead(kinds, 1) != SPACE)
    symbols[is_space] = SYMBOLS.index("TAIL")
    symbols[before_visible] = np.where(codes[before_visible] == 0x20, SYMBOLS.index("PREFIX"), SYMBOLS.index("LONE"))
    quotes = np.flatnonzero(codes == 0x27)
    if len(quotes):
        pairs = [joined[q + 1:q + 3] for q in quotes.tolist()]
        symbols[quotes] = [SYMBOLS.index("QUOTE1") if p[:1] in tuple("stmd") else
                           SYMBOLS.index("QUOTE2") if p in ("re", "ve", "ll") else OTHER for p in pairs]
    symbols[ends] = SYMBOLS.index("END")
    starts = np.flatnonzero(automaton()[3][scan_states(symbols), symbols])
    bounds = starts.tolist()
    slices = [joined[a:b] for a, b in zip(bounds, bounds[1:])]
    cuts = np.searchsorted(starts, ends).tolist()             # each separator is a slice of its own
    return [slices[lo:hi] for lo, hi in zip([0, *[c + 1 for c in cuts]], cuts)]


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one slice: the pair of lowest rank is merged first, the leftmost on ties."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > LONG_SLICE:
        return _merge_long(piece, ranks)
    rank, never = ranks.get, 1 << 62
    cuts = [*range(len(piece) + 1)]
    pairs = [rank(piece[i:i + 2], never) for i in range(len(piece) - 1)]
    while pairs and (best := min(pairs)) != never:
        i = pairs.index(best)
        del cuts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = rank(piece[cuts[i]:cuts[i + 2]], never)
        if i:
            pairs[i - 1] = rank(piece[cuts[i - 1]:cuts[i + 1]], never)
    return [ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for long slices, with a heap of pairs instead of a search for each merge."""
    n = len(piece)
    after, before = [*range(1, n + 1), n], [*range(-1, n)]
    waiting = []

    def offer(start: int, end: int) -> None:
        if (rank := ranks.get(piece[start:end])) is not None:
            heapq.heappush(waiting, (rank, start, end))

    for i in range(n - 1):
        offer(i, i + 2)
    while waiting:
        _, i, end = heapq.heappop(waiting)
        middle = after[i]
        if middle < 0 or middle >= n or after[middle] != end:
            continue                                          # one of the two parts has changed since
        after[i], after[middle], before[end] = end, -1, i
        if end < n:
            offer(i, after[end])
        if i:
            offer(before[i], end)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


class ByteBPE:
    """Encoder and decoder over a file of base64 tokens and ranks."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())}
        tokens = sorted(self.ranks.items(), key=lambda x: x[1])
        self.lengths = np.zeros(tokens[-1][1] + 1, dtype=np.int64)
        self.lengths[[r for _, r in tokens]] = [len(t) for t, _ in tokens]
        self.places = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(t for t, _ in tokens), dtype=np.uint8)
        self.cache: dict[str, bytes] = {}

    def _encode_slice(self, piece: str) -> bytes:
        ids = b"".join([i.to_bytes(4, "little") for i in merge_pairs(piece.encode(), self.ranks)])
        if len(self.cache) >= CACHE_SIZE:
            self.cache.clear()
        self.cache[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        cached, fresh = self.cache.get, self._encode_slice
        return [np.frombuffer(b"".join([cached(p) or fresh(p) for p in pieces]), dtype="<u4")
                for pieces in pre_tokens(texts)]

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Byte offset of every token in its text."""
        lengths = self.lengths[ids]
        return np.cumsum(lengths) - lengths

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of ``ids``, each token placed at its offset (counted from the first)."""
        if not len(ids):
            return b""
        lengths = self.lengths[ids]
        shift = np.repeat(self.places[ids] - (offsets - offsets[0]), lengths)
        return self.bytes[shift + np.arange(len(shift))].tobytes()


@lru_cache(maxsize=2)
def load_bpe(rank_file: str) -> ByteBPE:
    return ByteBPE(rank_file)


def rank_path(rank_file: str) -> str:
    """``rank_file`` itself, or its place in the folder that TOKENIZER_DIR names on this machine."""
    return rank_file if os.path.isabs(rank_file) else os.path.join(os.environ["TOKENIZER_DIR"], rank_file)


def encode_documents(documents: DataFrame, rank_file: str) -> DataFrame:
    """doc_id, ``ids`` and the byte ``offsets`` of the tokens of every text; NULL counts as empty.

    ``rank_file`` is an absolute path, or a file name in each machine's TOKENIZER_DIR.  One row per
    row of ``documents``, repeated ones included; columns other than doc_id and text are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(rank_path(rank_file))
        for part in text_slices(batches):
            ids = bpe.encode([t or "" for t in part.column("text").to_pylist()])
            yield pa.record_batch([part.column("doc_id"), pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32())),
                                   pa.array([bpe.offsets(i) for i in ids], pa.list_(pa.int64()))],
                                  names=["doc_id", "ids", "offsets"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, offsets array<bigint>")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """doc_id and ``text`` of rows made by :func:`encode_documents`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(rank_path(rank_file))
        for part in batches:
            rows = zip(part.column("ids").to_pylist(), part.column("offsets").to_pylist())
            texts = [bpe.decode(np.array(i, dtype=np.int64), np.array(o, dtype=np.int64)).decode() for i, o in rows]
            yield pa.record_batch([part.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids", "offsets").mapInArrow(
        run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")


def round_trip_digests(documents: DataFrame, rank_file: str) -> DataFrame:
    """Token count and SHA-256 of ids (little-endian 32 bit) and of the decoded bytes of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(rank_path(rank_file))
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for part in text_slices(batches):
            ids = bpe.encode([t or "" for t in part.column("text").to_pylist()])
            yield pa.record_batch(
                [part.column("doc_id"), pa.array([len(i) for i in ids], pa.int64()), pa.array([sha(i) for i in ids]),
                 pa.array([sha(bpe.decode(i, bpe.offsets(i))) for i in ids])],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, "
                                "ids_sha256 string, decoded_sha256 string")
