"""Score texts with a bigram language model smoothed by deleted interpolation.

The probability of a word after its predecessor mixes the bigram estimate, the word's own frequency and
a uniform floor.  The mixture weights depend on how often the predecessor occurs.  They are learned by
expectation-maximisation on deleted counts: every training token is predicted from the counts of all
the others.

Texts stay in blocks of documents.  Each block sends its distinct words and bigrams with their counts to
the parts that add them up, and gets the totals back in the same order.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.llm.common import pack_ascending, staged, unpack_ascending

#: Bytes of text per block, and per part that adds up counts.
BLOCK_BYTES, PART_BYTES = 4_000_000, 16_000_000
#: Context frequencies 0, 1, 2-3, 4-7, ... share weights, up to this many groups.
GROUPS = 24
#: Deleted counts are summed in cells this wide (natural log) before the weights are fitted.
CELL = 0.1
#: The cell of estimates that are zero, below all others, and how many cells there can be.
ZERO, LEVELS = -9999, 20_000
PASSES = 60

_LOWER = bytes(c + 32 if 0x41 <= c <= 0x5A else c for c in range(256))
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_END = np.uint64(xxhash.xxh3_64_intdigest(b" "))


class _WordHashes(dict):
    """Word -> 64-bit hash, emptied when it grows too large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 200_000:
            self.clear()
        self[word] = code = xxhash.xxh3_64_intdigest(word)
        return code


_HASHES = _WordHashes()


def _block_tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of a block's texts, each closed by the end token; bigram hashes; tokens per text."""
    words, sizes = [], []
    for text in table.column("text").to_pylist():
        found = _WORD.findall((text or "").encode().translate(_LOWER))
        words.append(np.array([*[_HASHES[w] for w in found], _END], dtype=np.uint64))
        sizes.append(len(found) + 1)
    tokens, sizes = np.concatenate(words), np.array(sizes)
    previous = np.concatenate([[_END], tokens[:-1]])          # each text starts after an end token
    pairs = (previous * _MIX ^ (previous >> np.uint64(31))) + tokens
    pairs = (pairs ^ (pairs >> np.uint64(29))) * _MIX
    return tokens, pairs ^ (pairs >> np.uint64(32)), sizes


def _distinct(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes ordered by part, their parts, and for every input its place among them."""
    values, places = np.unique(hashes, return_inverse=True)
    part = (values % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    moved = np.empty(len(order), dtype=np.int64)
    moved[order] = np.arange(len(order))
    return values[order], part[order], moved[places]


def _packed(counts: np.ndarray) -> bytes:
    """Counts in four bytes each, or in eight if one of them needs more."""
    return counts.astype(np.uint32 if counts.max(initial=0) < 1 << 32 else np.uint64).tobytes()


def _unpacked(packed: list[bytes], sizes: Iterable[int]) -> np.ndarray:
    """The counts of several packed rows of known sizes."""
    rows = [np.frombuffer(b, dtype=np.uint32 if len(b) == 4 * n else np.uint64) for b, n in zip(packed, sizes)]
    return np.concatenate([np.zeros(0, np.int64), *rows]).astype(np.int64)


def _slices(part: np.ndarray, parts: int) -> np.ndarray:
    return np.searchsorted(part, np.arange(parts + 1))


def token_counts(documents: DataFrame, training: Column) -> tuple[DataFrame, int]:
    """Per document its tokens' corpus counts, and the number of distinct training tokens.

    Columns: doc_id, ``training``, ``n_tokens`` and the packed counts of each token (``words``) and of the
    token with its predecessor (``pairs``), all taken from training documents.  Tokens are lower-cased words
    and one end per text; the first one follows an end.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // PART_BYTES + 1)
    blocks = documents.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(int(size // BLOCK_BYTES + 1))).cast("int").alias("block"), "doc_id", "text",
                              F.coalesce(training, F.lit(False)).alias("training"))

    def count(table: pa.Table) -> pa.Table:
        words, pairs, sizes = _block_tokens(table)
        used = np.repeat(table.column("training").to_numpy(), sizes)
        columns: list[list[bytes]] = []
        for hashes, kind in ((words, np.uint64), (pairs, np.uint32)):
            values, part, places = _distinct(hashes, parts)
            counts = np.bincount(places[used], minlength=len(values)).astype(np.uint32)
            cuts = _slices(part, parts)
            if kind is np.uint32:
                values = values >> np.uint64(32)              # enough to tell bigrams of one part apart
            values = values.astype(kind)
            columns += [[pack_ascending(values[a:b]) for a, b in zip(cuts, cuts[1:])],
                        [counts[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]]
        block = table.column("block")[0].as_py()
        return pa.table([pa.array(range(parts), pa.int32()), pa.array([block] * parts, pa.int32()),
                         *[pa.array(c, pa.binary()) for c in columns]],
                        names=["part", "block", "words", "word_counts", "pairs", "pair_counts"])

    def add_up(table: pa.Table) -> pa.Table:
        replies, seen = [], 0
        for name, kind in (("word", np.uint64), ("pair", np.uint32)):
            keys = [unpack_ascending(b, kind) for b in table.column(f"{name}s").to_pylist()]
            counts = np.frombuffer(b"".join(table.column(f"{name}_counts").to_pylist()), dtype=np.uint32)
            values, places = np.unique(np.concatenate(keys), return_inverse=True)
            totals = np.bincount(places, counts, len(values)).astype(np.int64)
            seen = seen or int((totals > 0).sum())            # distinct words: the first of the two
            answer, cuts = totals[places], np.cumsum([0, *map(len, keys)])
            replies.append([_packed(answer[a:b]) for a, b in zip(cuts, cuts[1:])])
        part = table.column("part")[0].as_py()
        kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int64()]
        rows = [[part] * (len(table) + 1), [*table.column("block").to_pylist(), -1], *[[*r, b""] for r in replies],
                [0] * len(table) + [seen]]
        return pa.table([pa.array(c, k) for c, k in zip(rows, kinds)], names=["part", "block", "words", "pairs", "distinct"])

    names = ["doc_id", "training", "n_tokens", "words", "pairs"]
    id_kind = documents.schema["doc_id"].dataType.simpleString()

    def look_up(key, texts: pa.Table, totals: pa.Table) -> pa.Table:
        id_type = texts.schema.field("doc_id").type
        kinds = [id_type, pa.bool_(), pa.int64(), pa.binary(), pa.binary()]
        if not len(texts):                                    # the parts' numbers of distinct words
            rows = [[None], [None], [sum(totals.column("distinct").to_pylist())], [None], [None]]
            return pa.table([pa.array(c, k) for c, k in zip(rows, kinds)], names=names)
        totals = totals.sort_by("part")
        words, pairs, sizes = _block_tokens(texts)
        counted = []
        for name, hashes in (("words", words), ("pairs", pairs)):
            _, part, places = _distinct(hashes, parts)
            counted.append(_unpacked(totals.column(name).to_pylist(), np.diff(_slices(part, parts)))[places])
        cuts = np.cumsum([0, *sizes])
        packed = [[_packed(x[a:b]) for a, b in zip(cuts, cuts[1:])] for x in counted]
        return pa.table([texts.column("doc_id"), texts.column("training"), pa.array(sizes, pa.int64()),
                         *[pa.array(c, pa.binary()) for c in packed]], names=names)

    totals = (blocks.groupBy("block").applyInArrow(
        count, "part int, block int, words binary, word_counts binary, pairs binary, pair_counts binary")
        .groupBy("part").applyInArrow(add_up, "part int, block int, words binary, pairs binary, distinct bigint"))
    rows = staged(blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        look_up, f"doc_id {id_kind}, training boolean, n_tokens bigint, words binary, pairs binary"),
        "token-counts", compression="zstd")
    distinct = rows.filter("training IS NULL").agg(F.sum("n_tokens")).first()[0] or 0
    return rows.filter("training IS NOT NULL"), int(distinct)


def _batch_counts(batch: pa.RecordBatch, ends: int) -> list[np.ndarray]:
    """Counts of the tokens of a batch, of their predecessors and of both; ``ends`` is how often a text ends."""
    sizes = batch.column("n_tokens").to_pylist()
    words, pairs = (_unpacked(batch.column(c).to_pylist(), sizes).astype(float) for c in ("words", "pairs"))
    contexts = np.concatenate([[0.0], words[:-1]])
    contexts[np.cumsum([0, *sizes])[:-1]] = ends
    return [words, contexts, pairs]


def _estimates(words, contexts, pairs, tokens: int, distinct: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context group, and the bigram and word estimates as multiples of the uniform probability."""
    group = np.minimum(np.log2(contexts + 1).astype(np.int64), GROUPS - 1)
    return group, pairs / np.maximum(contexts, 1) * (distinct + 1), words / max(tokens, 1) * (distinct + 1)


def learn_weights(counts: DataFrame, tokens: int, distinct: int, ends: int) -> np.ndarray:
    """Weights of the bigram, word and uniform estimates per context group."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            group, pair, word = _estimates(*(np.maximum(x - 1, 0) for x in _batch_counts(batch, ends)), tokens - 1, distinct)
            level = lambda x: np.where(x > 0, np.round(np.log(np.maximum(x, 1e-30)) / CELL), ZERO).astype(np.int64) - ZERO
            found, n = np.unique((group * LEVELS + level(pair)) * LEVELS + level(word), return_counts=True)
            columns = found // LEVELS ** 2, found // LEVELS % LEVELS + ZERO, found % LEVELS + ZERO, n
            yield pa.record_batch([*map(pa.array, columns)], names=["grp", "pair", "word", "n"])

    summed = (counts.filter("training").select("n_tokens", "words", "pairs")
              .mapInArrow(cells, "grp bigint, pair bigint, word bigint, n bigint")
              .groupBy("grp", "pair", "word").agg(F.sum("n").alias("n")).toPandas())
    weights = np.full((GROUPS, 3), 1 / 3)
    for group, rows in summed.groupby("grp"):
        value = lambda c: np.where(rows[c] == ZERO, 0, np.exp(rows[c] * CELL))
        odds, n = np.stack([value("pair"), value("word"), np.ones(len(rows))], axis=1), rows["n"].to_numpy(float)
        for _ in range(PASSES):
            share = odds * weights[group]
            share /= share.sum(axis=1, keepdims=True)
            weights[group] = np.maximum((share * n[:, None]).sum(axis=0) / n.sum(), 1e-6)
            weights[group] /= weights[group].sum()
    return weights


def score_documents(documents: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every whole text under the model learned from the rows where ``training`` holds.

    Returns doc_id, n_tokens, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (add-one
    word frequencies alone) and ``score``.  NULL and empty texts are the end token alone.
    """
    counts, distinct = token_counts(documents, training)
    tokens, ends = counts.filter("training").agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.count("*")).first()
    weights = learn_weights(counts, tokens, distinct, ends)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            words, contexts, pairs = _batch_counts(batch, ends)
            starts = np.cumsum([0, *batch.column("n_tokens").to_pylist()])[:-1]
            group, pair, word = _estimates(words, contexts, pairs, tokens, distinct)
            mixed = (np.stack([pair, word, np.ones(len(word))], axis=1) * weights[group]).sum(axis=1) / (distinct + 1)
            per_text = lambda x: pa.array(np.add.reduceat(x, starts))
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("n_tokens"), per_text((words > 0).astype(np.int64)),
                 per_text(np.log10((words + 1) / (tokens + distinct + 1))), per_text(np.log10(mixed))],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    id_kind = documents.schema["doc_id"].dataType.simpleString()
    return counts.select("doc_id", "n_tokens", "words", "pairs").mapInArrow(
        score, f"doc_id {id_kind}, n_tokens bigint, n_known bigint, base_score double, score double") \
        .withColumn("train_tokens", F.lit(tokens).cast("bigint"))
