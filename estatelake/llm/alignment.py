"""Alignment of two tokenisers' tokens over the same texts, by merging their byte offsets in lockstep.

Each text is tokenised by a byte-level BPE (A) and a piece model (B).  Pointers into the ends of both
token rows advance until they meet: there both tokens end, which links them and cuts the text.  One
vector of pointers moves through all texts of a batch at once, and finished texts leave it.  Long texts
are cut into lanes with pointers of their own, so none holds up the rest.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.llm.common import staged, text_slices
from estatelake.llm.packing import load_encoding

#: Bytes of a lane.
LANE = 256
#: Ids of B lie below this, so a pair of ids fits one integer.
B_IDS = 1 << 20


class Pieces(NamedTuple):
    """A piece model and what each of its ids stands for."""

    model: sentencepiece.SentencePieceProcessor
    tokens: list[bytes]
    lengths: np.ndarray


@lru_cache(maxsize=2)
def load_pieces(model_file: str) -> Pieces:
    path = model_file if os.path.isabs(model_file) else os.path.join(os.environ["TOKENIZER_DIR"], model_file)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    return Pieces(model, tokens, np.array([len(t) for t in tokens]))


@lru_cache(maxsize=2)
def byte_lengths(rank_file: str) -> np.ndarray:
    """Bytes of every token of a byte-level BPE."""
    encoding = load_encoding(rank_file)
    return np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])


def merge_ends(ends_a: np.ndarray, ends_b: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """For each A token the place of the B token that ends with it, or -1.

    All offsets count through the whole batch, in which texts follow each other; both token rows cover it.
    """
    link = np.full(len(ends_a), -1, dtype=np.int64)
    if not len(ends_a):
        return link
    bounds = np.unique(np.concatenate([[0], text_ends, np.arange(LANE, text_ends[-1], LANE)]))
    a, b = (np.searchsorted(ends, bounds, "right") for ends in (ends_a, ends_b))
    (a, last_a), (b, last_b) = (a[:-1], a[1:]), (b[:-1], b[1:])
    going = (a < last_a) & (b < last_b)
    while going.any():
        if not going.all():
            a, b, last_a, last_b = a[going], b[going], last_a[going], last_b[going]
        at_a, at_b = ends_a[a], ends_b[b]
        meet = at_a == at_b
        link[a[meet]] = b[meet]
        a, b = a + (at_a <= at_b), b + (at_b <= at_a)
        going = (a < last_a) & (b < last_b)
    return link


class Aligned(NamedTuple):
    """Tokens of a batch of texts.  ``a_of`` and ``b_of`` say where each text's tokens begin, and end with the last."""

    a: np.ndarray
    b: np.ndarray
    a_of: np.ndarray
    b_of: np.ndarray
    link: np.ndarray


def align_texts(texts: list[str | None], rank_file: str, model_file: str) -> Aligned:
    """Tokenise and align.  Texts that are NULL, empty or changed by one of the tokenisers have no tokens.

    Both see a blank before the text; B adds it itself.
    """
    encoding, pieces, lengths = load_encoding(rank_file), load_pieces(model_file), byte_lengths(rank_file)
    ids_b = pieces.model.encode([t or "" for t in texts], num_threads=1)
    rows_a, rows_b, sizes = [], [], []
    for text, ids in zip(texts, ids_b):
        whole = b" " + (text or "").encode()
        same = bool(text) and b"".join(map(pieces.tokens.__getitem__, ids)) == whole
        row = encoding.encode_to_numpy(" " + text) if same else np.zeros(0, dtype=np.uint32)
        if same and encoding.decode_bytes(row) != whole:
            same, row = False, row[:0]
        rows_a.append(row)
        rows_b.append(np.array(ids if same else [], dtype=np.int64))
        sizes.append(len(whole) if same else 0)
    starts = lambda rows: np.cumsum([0, *map(len, rows)])
    a, b = (np.concatenate([np.zeros(0, np.int64), *rows]).astype(np.int64) for rows in (rows_a, rows_b))
    link = merge_ends(np.cumsum(lengths[a]), np.cumsum(pieces.lengths[b]), np.cumsum(sizes))
    return Aligned(a, b, starts(rows_a), starts(rows_b), link)


def align_documents(documents: DataFrame, rank_file: str, model_file: str) -> DataFrame:
    """Per row of ``documents``: doc_id and ``groups``, the smallest stretches that both token rows share.

    A group holds the ids ``a`` and ``b`` of the same bytes.  ``rank_file`` and ``model_file`` are absolute
    paths or names in each machine's TOKENIZER_DIR.  NULL and empty texts, and those that a tokeniser changes,
    have no groups.  Repeated rows are treated one by one; columns besides doc_id and text are ignored.
    """
    ids = pa.list_(pa.int32())
    lists = lambda values, cuts: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, pa.int32()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = align_texts(part.column("text").to_pylist(), rank_file, model_file)
            cuts = np.flatnonzero(found.link >= 0)
            both = pa.StructArray.from_arrays([lists(found.a, np.concatenate([[0], cuts + 1])),
                                               lists(found.b, np.concatenate([[0], found.link[cuts] + 1]))], ["a", "b"])
            of_text = pa.array(np.searchsorted(cuts, found.a_of), pa.int32())
            yield pa.record_batch([part.column("doc_id"), pa.ListArray.from_arrays(of_text, both)
                                   .cast(pa.list_(pa.struct([("a", ids), ("b", ids)])))], names=["doc_id", "groups"])

    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, groups array<struct<a:array<int>,b:array<int>>>")


def group_texts(found: Aligned) -> list[bytes]:
    """Each text's groups written as ``a1,a2|b1;a3|b2,b3`` with decimal ids."""
    is_cut_a = found.link >= 0
    is_cut_b = np.zeros(len(found.b), dtype=bool)
    is_cut_b[found.link[is_cut_a]] = True
    cuts_a, cuts_b = np.flatnonzero(is_cut_a), np.flatnonzero(is_cut_b)
    group_a, group_b = np.cumsum(is_cut_a) - is_cut_a, np.cumsum(is_cut_b) - is_cut_b
    # A group's A tokens come after the B tokens of all groups before, and its B tokens after its own A tokens.
    place_a = np.arange(len(found.a)) + np.concatenate([[0], cuts_b + 1])[group_a]
    place_b = np.arange(len(found.b)) + (cuts_a + 1)[group_b]
    written = np.empty(len(found.a) + len(found.b), dtype=np.int64)
    written[place_a] = found.a * 3 + is_cut_a
    written[place_b] = found.b * 3 + 2 * is_cut_b
    words, at = _DECIMALS, found.a_of + found.b_of
    return [b"".join(map(words.__getitem__, written[lo:hi].tolist()))[:-1] for lo, hi in zip(at, at[1:])]


class _Decimals(dict):
    """3 * id + end -> the id in decimal with a comma (0), bar (1) or semicolon (2)."""

    def __missing__(self, key: int) -> bytes:
        self[key] = text = b"%d%c" % (key // 3, b",|;"[key % 3])
        return text


_DECIMALS = _Decimals()


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64)


def _column(batch: pa.RecordBatch, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column(name).to_pylist()), dtype=kind)


def linked_pairs(links: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all texts: ``a``, ``b``, ``n`` and whether ``b`` has no more frequent one.

    The tokens of a pair end together, so one is the end of the other.  A token has no more ends than bytes:
    the number of pairs is bounded by the bytes of both vocabularies, whatever the texts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = _summed(_column(batch, "pairs", np.int64), _column(batch, "counts", np.uint32))
            yield pa.record_batch([pa.array(keys // B_IDS), pa.array(keys % B_IDS), pa.array(counts)], names=["a", "b", "n"])

    pairs = staged(links.select("pairs", "counts").mapInArrow(count, "a bigint, b bigint, n bigint")
                   .groupBy("a", "b").agg(F.sum("n").alias("n")), "linked-pairs")
    most = pairs.groupBy("b").agg(F.max("n").alias("most"))
    return pairs.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def alignment_digests(documents: DataFrame, rank_file: str, model_file: str,
                      digest: Callable[[bytes], str] = lambda b: hashlib.sha256(b).hexdigest() if b else "") -> DataFrame:
    """Per row of ``documents``: its tokens, groups and links, how common its links are, and a digest of its groups.

    ``n_best`` counts links whose pair is the most frequent of its B id in all texts, ``count_sum`` adds up the
    pairs' frequencies.  Texts without tokens have zeros and an empty digest.  Other cases as in :func:`align_documents`.
    """
    names = ["doc_id", "n_a", "n_b", "n_links", "groups_sha256", "pairs", "counts"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = align_texts(part.column("text").to_pylist(), rank_file, model_file)
            cuts = np.flatnonzero(found.link >= 0)
            keys, of_text = found.a[cuts] * B_IDS + found.b[found.link[cuts]], np.searchsorted(cuts, found.a_of)
            summed = [_summed(keys[lo:hi]) for lo, hi in zip(of_text, of_text[1:])]
            columns = [np.diff(x).astype(np.int64) for x in (found.a_of, found.b_of, of_text)]
            yield pa.record_batch([part.column("doc_id"), *map(pa.array, columns),
                                   pa.array(map(digest, group_texts(found)), pa.string()),
                                   pa.array([k.tobytes() for k, _ in summed], pa.binary()),
                                   pa.array([n.astype(np.uint32).tobytes() for _, n in summed], pa.binary())], names=names)

    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    links = staged(rows.mapInArrow(align, f"doc_id {kind}, n_a bigint, n_b bigint, n_links bigint, groups_sha256 string, "
                                          "pairs binary, counts binary"), "token-links")
    pairs = linked_pairs(links).toArrow()
    keys = np.asarray(pairs.column("a")) * B_IDS + np.asarray(pairs.column("b"))
    order = np.argsort(keys)
    known = links.sparkSession.sparkContext.broadcast(
        (keys[order], np.asarray(pairs.column("n"))[order], np.asarray(pairs.column("best"))[order]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, frequency, best = known.value
        for batch in batches:
            found, counts = _column(batch, "pairs", np.int64), _column(batch, "counts", np.uint32).astype(np.int64)
            place = np.searchsorted(keys, found)
            sizes = [len(p) // 8 for p in batch.column("pairs").to_pylist()]
            per_text = lambda x: pa.array(np.diff(np.concatenate([[0], np.cumsum(x)])[np.cumsum([0, *sizes])]))
            yield pa.record_batch([*[batch.column(c) for c in names[:4]], batch.column("n_links"),
                                   per_text(counts * best[place]), per_text(counts * frequency[place]),
                                   batch.column("groups_sha256")],
                                  names=[*names[:3], "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return links.mapInArrow(rate, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                                  "n_best bigint, count_sum bigint, groups_sha256 string")
