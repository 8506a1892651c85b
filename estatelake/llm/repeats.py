"""Removal of passages that repeat across documents, found with suffix arrays built by two-stage sorting.

A passage of PASSAGE bytes counts as a repeat when it also starts in a document with a smaller id.
Texts stay in blocks of documents.  Each passage has an anchor: the 24-byte window in it with the
smallest hash.  Equal passages have equal anchors, so only the surroundings of anchors that occur in
several documents travel.  They meet by anchor hash, a suffix array puts equal passages side by side,
and each block learns which of its bytes to drop.

The surroundings of an anchor with very many places would not fit one task.  Each block sorts its own
and sends every distinct passage once, with its smallest document; these meet by passage instead.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estatelake.llm.common import pack_ascending, unpack_ascending

PASSAGE, ANCHOR = 50, 24
#: Anchor windows in a passage; also the passages that one anchor can stand for.
WINDOWS = PASSAGE - ANCHOR + 1
#: An anchor's surroundings: all passages that contain it.
REACH = PASSAGE + WINDOWS - 1
#: Bytes of a segment that travels: the surroundings, how many of them count, and 32 bits of the anchor's hash.
SEGMENT = REACH + 5
#: Bytes of text per block, and per group of anchors.
BLOCK_BYTES = 8_000_000
#: Anchors with more places than this are common: their passages meet one by one.
COMMON = 20_000
#: Suffixes are in order up to this many bytes, which covers a passage.
DEPTH = 64
#: Segments sorted together; a suffix array takes about 50 bytes for each of theirs.
SLICE = 5_000
#: Bytes of text searched for anchors at once; a longer text stays whole.
STRETCH = 50_000
#: What a message between blocks and parts holds.
SURROUNDINGS, PASSAGES, PLACES = range(3)

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _eight_bytes(text: np.ndarray) -> np.ndarray:
    """Big-endian integer of the eight bytes from every position; ``text`` ends in padding."""
    n = len(text) - 7
    out = np.zeros(n, dtype=np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | text[i:n + i]
    return out


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values."""
    done = 1
    while done * 2 <= width:
        values, done = pick(values[:-done], values[done:]), done * 2
    rest = width - done
    return pick(values[:-rest], values[rest:]) if rest else values


def anchors(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all anchors of texts that stand one after another and end at ``ends``."""
    if len(text) < PASSAGE:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    words = _eight_bytes(text)
    hashes = np.zeros(len(text) - ANCHOR + 1, dtype=np.uint64)
    for i in range(0, ANCHOR, 8):
        hashes = (hashes ^ words[i:len(hashes) + i]) * _MIX
        hashes ^= hashes >> np.uint64(32)
    lengths = np.diff(ends, prepend=0)
    left = np.repeat(ends, lengths) - np.arange(len(text))    # bytes from here to the end of the text
    lowest = _sliding(hashes, WINDOWS, np.minimum)
    lowest[left[:len(lowest)] < PASSAGE] = 0
    around = np.concatenate([np.zeros(WINDOWS - 1, np.uint64), lowest, np.zeros(WINDOWS - 1, np.uint64)])
    places = np.flatnonzero(hashes == _sliding(around, WINDOWS, np.maximum))
    places = places[(left[places] >= ANCHOR) & (np.repeat(lengths, lengths)[places] >= PASSAGE)]
    return places, hashes[places]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, right to a depth of DEPTH bytes.

    Only suffixes smaller than their successor are sorted directly.  Every other suffix is its first
    byte before a smaller suffix, so scanning the buckets of first bytes in order yields them sorted.
    """
    n = len(text)
    if not n:
        return np.zeros(0, dtype=np.int64)
    change = np.flatnonzero(text[1:] != text[:-1])            # last position of every run but the final one
    run_end = np.searchsorted(change, np.arange(n))
    smaller = np.zeros(n, dtype=bool)                         # suffix smaller than its successor
    inner = run_end < len(change)
    ends = change[run_end[inner]]
    smaller[inner] = text[ends] < text[ends + 1]

    direct = np.flatnonzero(smaller)
    padded = np.concatenate([text, np.zeros(DEPTH, np.uint8)])
    beginnings = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, DEPTH)[direct])
    direct = direct[np.argsort(beginnings.view(f"S{DEPTH}").ravel(), kind="stable")]
    bounds = np.searchsorted(text[direct], np.arange(257))

    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    order = []

    def induce(scanned: np.ndarray, byte: int) -> np.ndarray:
        """Hand the larger predecessors of ``scanned`` to their buckets; return those of this bucket."""
        before = scanned[scanned > 0] - 1
        before = before[~smaller[before]]
        first = text[before]
        by_byte = np.argsort(first, kind="stable")
        before, first = before[by_byte], first[by_byte]
        cuts = np.flatnonzero(np.diff(first)) + 1
        same = before[:0]
        for part in np.split(before, cuts) if len(before) else ():
            if text[part[0]] == byte:
                same = part
            else:
                waiting[text[part[0]]].append(part)
        return same

    for byte in range(256):
        wave = np.concatenate([np.zeros(0, np.int64), *waiting[byte]])
        while len(wave):
            order.append(wave)
            wave = induce(wave, byte)
        sorted_part = direct[bounds[byte]:bounds[byte + 1]]
        if len(sorted_part):
            order.append(sorted_part)
            induce(sorted_part, byte)
    return np.concatenate(order)


def _distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a byte matrix, and for every row its place among them."""
    _, first, same = np.unique(np.ascontiguousarray(rows).view(f"V{rows.shape[1]}").ravel(), return_index=True, return_inverse=True)
    return rows[first], same


def first_documents(segments: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """For every passage start in every segment, the smallest document holding that passage.

    ``segments`` are distinct rows of REACH bytes, the number of them that count, and the anchor's hash;
    ``documents`` is the smallest document of each row.  The result has WINDOWS columns; starts without a
    whole passage get the largest integer.  Equal passages have equal anchors, so only segments that share
    their anchor with another one are sorted, in slices that end between anchors.
    """
    never = np.iinfo(np.int64).max
    lengths = segments[:, REACH].astype(np.int64)
    _, anchor, sharing = np.unique(np.ascontiguousarray(segments[:, REACH + 1:]).view(np.uint32).ravel(),
                                   return_inverse=True, return_counts=True)
    out = np.where(np.arange(WINDOWS) + PASSAGE <= lengths[:, None], documents[:, None], never)
    several = np.flatnonzero(sharing[anchor] > 1)
    several = several[np.argsort(anchor[several], kind="stable")]
    begins = np.flatnonzero(np.diff(anchor[several], prepend=-1))
    cuts = np.unique(begins[np.searchsorted(begins, np.arange(0, len(several), SLICE), "right") - 1])
    for some in np.split(several, cuts[1:]) if len(several) else ():
        out[some] = _first_by_sorting(np.ascontiguousarray(segments[some, :REACH]), lengths[some], documents[some])
    return out


def _side_by_side(segments: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and column of every whole passage, equal ones side by side, and where each distinct one begins."""
    order = suffix_array(segments.ravel())
    row, column = np.divmod(order, REACH)
    whole = column + PASSAGE <= lengths[row]
    order, row, column = order[whole], row[whole], column[whole]
    if not len(order):
        return row, column, order
    words = _eight_bytes(np.concatenate([segments.ravel(), np.zeros(7, np.uint8)]))
    common = np.ones(len(order) - 1, dtype=bool)              # neighbours whose common prefix is a whole passage
    for i in (*range(0, PASSAGE - 8, 8), PASSAGE - 8):
        at = words[order + i]
        common &= at[1:] == at[:-1]
    return row, column, np.concatenate([[0], np.flatnonzero(~common) + 1])


def _first_by_sorting(segments: np.ndarray, lengths: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """The same for any segments: a suffix array puts equal passages side by side."""
    row, column, starts = _side_by_side(segments, lengths)
    out = np.full((len(segments), WINDOWS), np.iinfo(np.int64).max)
    if len(row):
        lowest = np.minimum.reduceat(documents[row], starts)
        out[row, column] = np.repeat(lowest, np.diff([*starts, len(row)]))
    return out


def distinct_passages(segments: np.ndarray, lengths: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct passages in ``segments``, the smallest document of each, and the number of every start's passage.

    Starts without a whole passage get the number after the last.  Segments are sorted in slices; a passage
    found in several of them has a number in each.
    """
    passages, first = [np.zeros((0, PASSAGE), np.uint8)], [np.zeros(0, np.int64)]
    none, total = np.iinfo(np.uint32).max, 0
    numbers = np.full((len(segments), WINDOWS), none, dtype=np.uint32)
    for at in range(0, len(segments), SLICE):
        some = segments[at:at + SLICE]
        row, column, starts = _side_by_side(some, lengths[at:at + SLICE])
        if not len(row):
            continue
        numbers[row + at, column] = np.repeat(np.arange(len(starts)), np.diff([*starts, len(row)])) + total
        passages.append(some[row[starts][:, None], column[starts][:, None] + np.arange(PASSAGE)])
        first.append(np.minimum.reduceat(documents[at:at + SLICE][row], starts))
        total += len(starts)
    numbers[numbers == none] = total
    return np.concatenate(passages), np.concatenate(first), numbers


def _passage_hashes(passages: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(passages), dtype=np.uint64)
    for i in (*range(0, PASSAGE - 8, 8), PASSAGE - 8):
        hashes = (hashes ^ np.ascontiguousarray(passages[:, i:i + 8]).view(np.uint64).ravel()) * _MIX
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _masks(first: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Bit masks of the starts whose passage has a smaller document than the place itself."""
    return ((first < ids[:, None]) @ (1 << np.arange(WINDOWS))).astype(np.uint32)


def _ordered(table: pa.Table) -> pa.Table:
    """A block's rows in an order that every step repeats; equal rows are interchangeable."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _stretches(table: pa.Table):
    """The table's texts in stretches of about STRETCH bytes: number of the first text, bytes, and where each text ends."""
    texts = table.column("text").cast(pa.large_binary()).fill_null(b"").combine_chunks()
    texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    cuts = np.flatnonzero(np.diff((offsets[1:] - offsets[0]) // STRETCH)) + 1
    for lo, hi in zip([0, *cuts], [*cuts, len(texts)]):
        yield int(lo), data[offsets[lo]:offsets[hi]], offsets[lo + 1:hi + 1] - offsets[lo]


def _anchored(table: pa.Table):
    """Anchors of every stretch: bytes, and for each anchor the text's number, begin and end, its place, and its hash.

    Texts without a doc_id have none.
    """
    known = table.column("doc_id").is_valid().to_numpy()
    for first, text, ends in _stretches(table):
        places, hashes = anchors(text, ends)
        owner = np.searchsorted(ends, places, "right")
        kept = known[first + owner]
        places, hashes, owner = places[kept], hashes[kept], owner[kept]
        yield text, first + owner, np.concatenate([[0], ends])[owner], ends[owner], places, hashes


def _by_part(parts: np.ndarray, *columns: np.ndarray):
    """Group aligned arrays by ``parts``."""
    order = np.argsort(parts, kind="stable")
    parts, columns = parts[order], [c[order] for c in columns]
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
    for lo, hi in zip(cuts, cuts[1:]):
        if hi > lo:
            yield int(parts[lo]), [c[lo:hi] for c in columns]


def _short(hashes: np.ndarray) -> np.ndarray:
    """The 32 bits that tell anchors of one part apart; a rare clash only sends a segment too many."""
    return (hashes >> np.uint64(32)).astype(np.uint32)


def shared_anchors(table: pa.Table, limit: int) -> pa.Table:
    """For each block, which of its anchors in this part occur in several documents, and those with over ``limit`` places in all.

    A block is compared with its own anchors only, so the time grows with what all blocks have sent.
    """
    once, often, again = ([unpack_ascending(b, np.uint32) for b in table.column(c).to_pylist()]
                          for c in ("once", "often", "again"))
    times = np.frombuffer(b"".join(table.column("times").to_pylist()), dtype=np.uint32)
    values = np.unique(np.concatenate(once + often))
    at = lambda found: np.searchsorted(values, np.concatenate(found))
    in_one, in_several = at(once), at(often)
    places = np.bincount(in_one, minlength=len(values)) + np.bincount(in_several, minlength=len(values))
    shared = places + np.bincount(in_several, minlength=len(values)) > 1
    places += np.bincount(at(again), times, len(values)).astype(np.int64)
    common = shared & (places > limit)
    own, own_common = [], []
    for x, y in zip(*(np.split(c, np.cumsum([len(b) for b in found])[:-1]) for c, found in ((in_one, once), (in_several, often)))):
        held = np.union1d(x, y) if len(y) else x
        own.append(pack_ascending(values[held[shared[held]]]))
        own_common.append(pack_ascending(values[held[common[held]]]))
    return pa.table([table.column("part"), table.column("block"), pa.array(own, pa.binary()), pa.array(own_common, pa.binary())],
                    names=["part", "block", "shared", "common"])


def cut_repeats(documents: DataFrame, finish, schema: StructType) -> DataFrame:
    """Find repeated bytes and build the result with ``finish``.

    ``finish`` gets a table of rows (doc_id, text, ``row``: all columns but the text), and for each its text's
    bytes and which of them are repeated.  It returns the columns of ``schema``.  Rows without a doc_id
    come neither before nor after others, so they lose nothing and cost others nothing.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // BLOCK_BYTES + 1)
    blocks = documents.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int").alias("block"),
                              F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                              F.struct(*[c for c in documents.columns if c != "text"]).alias("row"))
    messages = {"block": "int", "kind": "int"} | dict.fromkeys(("rows", "segment", "ids", "texts", "starts", "numbers"), "binary")

    def block_anchors(table: pa.Table) -> pa.Table:
        """Anchors of a block's documents by part: those in one document, those in several, and further places."""
        found = [(owner, hashes) for _, owner, *_, hashes in _anchored(table)]
        owner = np.concatenate([np.zeros(0, np.int64), *[o for o, _ in found]])
        every = np.concatenate([np.zeros(0, np.uint64), *[h for _, h in found]])
        order = np.argsort(every, kind="stable")
        owner, every = owner[order], every[order]
        new_hash = np.concatenate([[True], every[1:] != every[:-1]])[:len(every)]
        new_text = new_hash | np.concatenate([[True], owner[1:] != owner[:-1]])[:len(every)]
        starts = np.flatnonzero(new_hash)
        hashes, places = every[starts], np.diff([*starts, len(every)])
        documents_with = np.add.reduceat(new_text.astype(np.int64), starts) if len(starts) else places
        rows = [(part, table.column("block")[0].as_py(), pack_ascending(np.unique(_short(h[n == 1]))), pack_ascending(np.unique(_short(h[n > 1]))),
                 pack_ascending(_short(h[p > 1])), (p[p > 1] - 1).astype(np.uint32).tobytes())
                for part, (h, n, p) in _by_part(hashes % np.uint64(parts), hashes, documents_with, places)]
        kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
        return pa.table([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 6, kinds)],
                        names=["part", "block", "once", "often", "again", "times"])

    def segments(key, texts: pa.Table, shared: pa.Table) -> pa.Table:
        """Surroundings of a block's shared anchors by part, each distinct one once, with its places.

        Of common anchors, the distinct passages go to parts of their own, and the places only back to the block.
        """
        wanted, common = (np.unique(np.concatenate([np.zeros(0, np.uint64)] + [
            (unpack_ascending(b, np.uint32).astype(np.uint64) << np.uint64(32)) + np.uint64(p)
            for p, b in zip(shared.column("part").to_pylist(), shared.column(c).to_pylist())])) for c in ("shared", "common"))
        is_common, found = np.isin(wanted, common), []
        texts = _ordered(texts)
        doc_ids = texts.column("doc_id").fill_null(0).to_numpy()
        for text, owner, begin, end, places, hashes in _anchored(texts) if len(wanted) else ():
            part = hashes % np.uint64(parts)
            codes = (_short(hashes).astype(np.uint64) << np.uint64(32)) + part
            at = np.minimum(np.searchsorted(wanted, codes), len(wanted) - 1)
            hit = np.flatnonzero(wanted[at] == codes)
            if not len(hit):
                continue
            starts = np.maximum(places[hit] - WINDOWS + 1, begin[hit])
            lengths = np.minimum(places[hit] + PASSAGE, end[hit]) - starts
            padded = np.concatenate([text, np.zeros(REACH, np.uint8)])
            rows = np.lib.stride_tricks.sliding_window_view(padded, REACH)[starts]
            rows[np.arange(REACH) >= lengths[:, None]] = 0
            rows = np.concatenate([rows, lengths[:, None].astype(np.uint8), _short(hashes[hit])[:, None].view(np.uint8)], axis=1)
            found.append((part[hit].astype(np.int64), rows, doc_ids[owner[hit]], owner[hit], starts - begin[hit], is_common[at[hit]]))
        out, block = [], key[0].as_py()

        def send(part: int, kind: int, rows=(), segment=(), ids=(), texts_at=(), starts=(), numbers=()) -> None:
            longs = np.asarray(ids, dtype=np.int64).tobytes()
            ints = [np.asarray(c, dtype=np.uint32).tobytes() for c in (segment, texts_at, starts, numbers)]
            rows = zstandard.compress(np.asarray(rows, dtype=np.uint8).tobytes(), 1)
            out.append((part, block, kind, rows, ints[0], longs, *ints[1:]))

        if found:
            *columns, apart = (np.concatenate(c) for c in zip(*found))
            for part, (rows, *places) in _by_part(*(c[~apart] for c in columns)):
                send(part, SURROUNDINGS, *_distinct_rows(rows), *places)
            if apart.any():
                _, rows, ids, *places = (c[apart] for c in columns)
                distinct, same = _distinct_rows(rows[:, :REACH + 1])
                lowest = np.full(len(distinct), np.iinfo(np.int64).max)
                np.minimum.at(lowest, same, ids)
                passages, first, numbers = distinct_passages(
                    np.ascontiguousarray(distinct[:, :REACH]), distinct[:, REACH].astype(np.int64), lowest)
                for part, (some, lows, n) in _by_part(_passage_hashes(passages) % np.uint64(parts), passages, first, np.arange(len(first))):
                    send(part, PASSAGES, some, ids=lows, numbers=n)
                send(block, PLACES, (), same, ids, *places, numbers)
        kinds = [*[pa.int32()] * 3, *[pa.binary()] * 6]
        return pa.table([pa.array(c, k) for c, k in zip(list(zip(*out)) or [[]] * 9, kinds)], names=["part", *messages])

    def answers(table: pa.Table) -> pa.Table:
        """What a part tells each block; places that a block has sent to itself pass unchanged."""
        kind = table.column("kind").to_numpy()
        out = [table.select(list(messages)).filter(pa.array(kind == PLACES))]
        for k, answer in ((SURROUNDINGS, repeated_places), (PASSAGES, first_of_passages)):
            if (kind == k).any():
                some = answer(table.filter(pa.array(kind == k)))
                empty = pa.array([b""] * len(some), pa.binary())
                values = {c: some.column(c) if c in some.column_names else empty for c in messages}
                out.append(pa.table(values | {"kind": pa.array([k] * len(some), pa.int32())}))
        return pa.concat_tables([t.cast(out[0].schema) for t in out])

    def sent_rows(table: pa.Table) -> list[np.ndarray]:
        return [np.frombuffer(zstandard.decompress(b), dtype=np.uint8) for b in table.column("rows").to_pylist()]

    def first_of_passages(table: pa.Table) -> pa.Table:
        """For each block, the smallest of all documents with each passage it has sent."""
        rows = [r.reshape(-1, PASSAGE) for r in sent_rows(table)]
        distinct, same = _distinct_rows(np.concatenate(rows))
        first = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(first, same, np.frombuffer(b"".join(table.column("ids").to_pylist()), dtype=np.int64))
        ids = [f.tobytes() for f in np.split(first[same], np.cumsum([len(r) for r in rows])[:-1])]
        return pa.table([table.column("block"), pa.array(ids, pa.binary()), table.column("numbers")], names=["block", "ids", "numbers"])

    def repeated_places(table: pa.Table) -> pa.Table:
        """For each block, the places whose passages also start in a smaller document, as bit masks."""
        column = lambda name, kind: [np.frombuffer(b, dtype=kind) for b in table.column(name).to_pylist()]
        rows, ids = sent_rows(table), column("ids", np.int64)
        segment, texts, starts = (column(c, np.uint32) for c in ("segment", "texts", "starts"))
        shift = np.cumsum([0, *[len(x) // SEGMENT for x in rows]])
        matrix = np.concatenate(rows).reshape(-1, SEGMENT)
        every = np.concatenate([s + np.int64(k) for s, k in zip(segment, shift)])
        lowest = np.full(len(matrix), np.iinfo(np.int64).max)
        np.minimum.at(lowest, every, np.concatenate(ids))
        distinct, same = _distinct_rows(matrix)
        smallest = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(smallest, same, lowest)
        first = first_documents(distinct, smallest)[same]
        out = []
        for s, k, i, text, at in zip(segment, shift, ids, texts, starts):
            masks = _masks(first[s + np.int64(k)], i)
            hit = masks > 0
            out.append((text[hit].tobytes(), at[hit].tobytes(), masks[hit].tobytes()))
        return pa.table([table.column("block"), *[pa.array(c, pa.binary()) for c in zip(*out)]],
                        names=["block", "texts", "starts", "numbers"])

    def finished(key, texts: pa.Table, repeats: pa.Table) -> pa.Table:
        kinds = repeats.column("kind").to_numpy()

        def join(kind: int, name: str) -> np.ndarray:
            some = repeats.column(name).filter(pa.array(kinds == kind)).to_pylist()
            return np.frombuffer(b"".join(some), dtype=np.int64 if name == "ids" else np.uint32)

        owners, starts, masks = (join(SURROUNDINGS, c) for c in ("texts", "starts", "numbers"))
        if (kinds == PLACES).any():
            numbers = join(PASSAGES, "numbers")
            first = np.full(len(numbers) + 1, np.iinfo(np.int64).max)
            first[numbers] = join(PASSAGES, "ids")
            around = first[join(PLACES, "numbers").reshape(-1, WINDOWS)]
            more = join(PLACES, "texts"), join(PLACES, "starts"), _masks(around[join(PLACES, "segment")], join(PLACES, "ids"))
            owners, starts, masks = (np.concatenate(c) for c in zip((owners, starts, masks), more))
        order = np.argsort(owners, kind="stable")
        owners, starts, masks = owners[order], starts[order].astype(np.int64), masks[order]
        texts, flagged = _ordered(texts), []
        for first, text, ends in _stretches(texts):
            lo, hi = np.searchsorted(owners, [first, first + len(ends)])
            begins = np.concatenate([[0], ends])
            row, bit = np.nonzero((masks[lo:hi, None] >> np.arange(WINDOWS, dtype=np.uint32)) & 1)
            at = (starts[lo:hi] + begins[owners[lo:hi] - first])[row] + bit
            depth = np.bincount(at, minlength=len(text) + 1) - np.bincount(at + PASSAGE, minlength=len(text) + 1)
            repeated = np.cumsum(depth)[:len(text)] > 0
            flagged += [(text[x:y], repeated[x:y]) for x, y in zip(begins, ends)]
        return pa.table(finish(texts, flagged), names=schema.names)

    found = (blocks.groupBy("block").applyInArrow(block_anchors, "part int, block int, once binary, often binary, again binary, times binary")
             .groupBy("part").applyInArrow(lambda table: shared_anchors(table, COMMON), "part int, block int, shared binary, common binary"))
    around = blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        segments, "part int, " + ", ".join(f"{c} {kind}" for c, kind in messages.items()))
    repeats = around.groupBy("part").applyInArrow(answers, ", ".join(f"{c} {kind}" for c, kind in messages.items()))
    return blocks.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(finished, schema)


def repeat_digests(documents: DataFrame) -> DataFrame:
    """Per row: doc_id, its bytes, the bytes and runs removed as repeats, and the SHA-256 of what is left.

    NULL counts as an empty text.
    """
    def digests(table: pa.Table, flagged: list[tuple[np.ndarray, np.ndarray]]) -> list[pa.Array]:
        longs = lambda values: pa.array([int(v) for v in values], pa.int64())
        return [table.column("doc_id"), longs(len(t) for t, _ in flagged), longs(r.sum() for _, r in flagged),
                longs((np.diff(np.concatenate([[0], r.astype(np.int8)])) == 1).sum() for _, r in flagged),
                pa.array([hashlib.sha256(t[~r].tobytes()).hexdigest() for t, r in flagged], pa.string())]

    schema = StructType.fromDDL("doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    return cut_repeats(documents.select("doc_id", "text"), digests, schema)


def whole_characters(text: np.ndarray, repeated: np.ndarray) -> str:
    """What is left of a UTF-8 text; a character that is cut anywhere goes as a whole."""
    if not repeated.any():
        return text.tobytes().decode()
    starts = np.flatnonzero((text & 0xC0) != 0x80)
    cut = np.logical_or.reduceat(repeated, starts)
    return text[~np.repeat(cut, np.diff([*starts, len(text)]))].tobytes().decode()


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with the repeated passages cut out of their texts, every row kept.

    A column ``n_chars`` follows the new text.  NULL texts stay NULL.
    """
    def cleaned(table: pa.Table, flagged: list[tuple[np.ndarray, np.ndarray]]) -> list[pa.Array]:
        texts = [whole_characters(t, r) if known else None
                 for (t, r), known in zip(flagged, table.column("text").is_valid().to_pylist())]
        return [table.column("row"), pa.array(texts, pa.string())]

    rest = StructType([f for f in documents.schema if f.name != "text"])
    result = cut_repeats(documents, cleaned, StructType().add("row", rest).add("text", "string"))
    new = {"text": F.col("text")}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.length("text").cast(documents.schema["n_chars"].dataType)
    return result.select(*[new.get(c, F.col("row")[c]).alias(c) for c in documents.columns])
