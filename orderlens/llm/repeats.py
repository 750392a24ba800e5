"""Remove passages that already occur in an earlier document.

Reference blocks that do not overlap (half a window long) are indexed for every document
and probed with every rolling run of words. A window that repeats anywhere holds exactly
one block start of its twin in its first half, so windows without a hit cannot repeat and
are dropped there. Hits are extended to whole windows, each window goes to the earliest
document it starts in, and the windows of one maximal repeat overlap, so removing the
words they cover removes the repeat exactly.

Codes travel packed, a binary column per task and part of the code range, not as a row per
word. A task first settles what its own rows decide and sends each common code once, so a
passage that a third of all documents share does not pile up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import Words, slices, windows, within

CHUNK_WORDS = 1 << 20  # settled together in one task before anything is sent
SORTED_WORDS = 1 << 18  # sorted at once to settle them, which takes some 64 bytes for each

_PACKED = "part int, own boolean, docs binary, counts binary, codes binary, blocks binary"
_PACKED_FIELDS = pa.schema({"part": pa.int32(), "own": pa.bool_()} | dict.fromkeys(("docs", "counts", "codes", "blocks"), pa.binary()))
_HITS = "bucket int, docs binary, counts binary, codes binary"


def remove_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``n_words``, ``n_removed`` and ``kept_text`` (kept words, one space between).

    A word goes if a window of ``window`` words covering it also starts in a row with a
    smaller id. Windows are judged on the input, not on what is left. Null and empty texts
    have no words; texts shorter than a window lose nothing; rows of one id never remove
    each other's words; a row without id neither loses words nor removes any. Other columns
    pass through, but for those named like a result.
    """
    if window < 2:
        raise ValueError("window must be at least 2 words")
    parts = max(2, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    buckets = parts | 1  # of documents, as many as partitions: each pair exchanges a packed row; odd, so that ids with a common step spread as well
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    anchors = _shared(texts.mapInArrow(_blocks_and_probes(window, parts), _PACKED), parts, buckets, np.uint32)
    kept = [c for c in docs.columns if c not in _RESULTS]
    bucket = F.pmod(F.coalesce(F.col(id_col).cast("long"), F.lit(0)), F.lit(buckets)).cast("int")
    names = "_" * max(map(len, docs.columns))  # longer than any column's name
    rows = docs.select(bucket.alias(f"{names}bucket"), F.col(id_col).cast("long").alias(f"{names}id"), *kept)  # shuffled once for both steps
    at = 2 + kept.index(text_col)
    repeats = _shared(_beside(rows, anchors).applyInArrow(_extended(window, parts, at), _PACKED), parts, buckets, np.uint64)
    schema = type(docs.schema)([docs.schema[c] for c in kept]).add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return _beside(rows, repeats).applyInArrow(_kept(window, at), schema)


_RESULTS = ("n_words", "n_removed", "kept_text")


def _beside(rows: DataFrame, hits: DataFrame):
    """Each bucket of documents with what was found for it."""
    return rows.groupBy(rows.columns[0]).cogroup(hits.groupBy("bucket"))


def _block(window: int) -> int:
    """Any window holds a whole block of this length that starts at a multiple of it."""
    return (window + 1) // 2


def _settle(codes: np.ndarray, docs: np.ndarray, blocks: np.ndarray | None) -> np.ndarray:
    """Which entries are decided as shared, given all entries at hand.

    With ``blocks`` (is the entry also a reference block?): the code is a block somewhere and
    occurs in two documents. Without: the code occurs in an earlier document.
    """
    out = np.empty(len(codes), bool)
    shares = 1 << max(0, (len(codes) - 1).bit_length() - (SORTED_WORDS - 1).bit_length())
    for k in range(shares):  # equal codes are in one share
        at = np.flatnonzero(codes & codes.dtype.type(shares - 1) == k)
        if len(at):
            out[at] = _settle_sorted(codes[at], docs[at], None if blocks is None else blocks[at])
    return out


def _settle_sorted(codes: np.ndarray, docs: np.ndarray, blocks: np.ndarray | None) -> np.ndarray:
    order = np.argsort(codes)
    code, doc = codes[order], docs[order]
    starts = np.flatnonzero(np.r_[True, code[1:] != code[:-1]])
    sizes = np.diff(np.r_[starts, len(code)])
    least = np.minimum.reduceat(doc, starts)
    if blocks is None:
        found = doc > np.repeat(least, sizes)
    else:
        found = np.repeat((np.maximum.reduceat(doc, starts) != least) & np.logical_or.reduceat(blocks[order], starts), sizes)
    out = np.empty(len(codes), bool)
    out[order] = found
    return out


def _runs(docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values start, and their lengths."""
    starts = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]])
    return starts, np.diff(np.r_[starts, len(docs)])


def _packed(codes: np.ndarray, docs: np.ndarray, blocks: np.ndarray | None, parts: int) -> Iterator[pa.RecordBatch]:
    """Rows for one chunk: what it settled itself (own), then what the rest must settle."""
    if not len(codes):
        return
    shared = _settle(codes, docs, blocks)
    small = np.uint32 if blocks is not None else np.uint64
    rows = []
    if shared.any():
        known, of = codes[shared], docs[shared]
        starts, sizes = _runs(of)
        for s in range(0, len(starts), 256):
            a, b = starts[s], starts[s : s + 256][-1] + sizes[s : s + 256][-1]
            rows.append((int(of[a]) % parts, True, of[starts[s : s + 256]].tobytes(), sizes[s : s + 256].astype(np.int32).tobytes(), known[a:b].astype(small).tobytes(), None))
    if blocks is None:
        send = ~shared
    else:  # one entry speaks for a code that is settled here, as a block in another document
        found = np.flatnonzero(shared)
        send = ~shared
        send[found[np.unique(codes[found], return_index=True)[1]]] = True
        blocks = blocks | shared
    codes, docs = codes[send], docs[send]
    part = ((codes >> np.uint64(32)) % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.uint32)
    order = np.argsort(part, kind="stable")
    codes, docs, part = codes[order].astype(small), docs[order], part[order]
    flags = blocks[send][order] if blocks is not None else None
    for a, n in zip(*_runs(part), strict=True):
        starts, sizes = _runs(docs[a : a + n])
        rows.append((int(part[a]), False, docs[a : a + n][starts].tobytes(), sizes.astype(np.int32).tobytes(), codes[a : a + n].tobytes(), None if flags is None else np.packbits(flags[a : a + n]).tobytes()))
    for k in range(0, len(rows), 256):
        columns = zip(*rows[k : k + 256], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _PACKED_FIELDS.types, strict=True)], schema=_PACKED_FIELDS)


def _in_chunks(batches, entries, parts: int) -> Iterator[pa.RecordBatch]:
    """Gather the entries of many slices of text, so that common codes meet before they are sent."""
    held, count = [], 0
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for a, b, words in slices(batch.column(1)):
            at, codes, blocks = entries(words, batch, a)
            held.append((codes, ids[a:b][words.rows()[at]], blocks))
            count += len(codes)
            if count >= CHUNK_WORDS:
                yield from _packed(*_joined(held), parts)
                held, count = [], 0
    if held:
        yield from _packed(*_joined(held), parts)


def _joined(held: list) -> tuple:
    """One array of each kind; the pieces are let go."""
    codes, docs, blocks = zip(*held, strict=True)
    held.clear()
    return np.concatenate(codes), np.concatenate(docs), None if blocks[0] is None else np.concatenate(blocks)


def _blocks_and_probes(window: int, parts: int):
    size = _block(window)

    def entries(words: Words, batch, a):
        at = np.flatnonzero(within(words, size))
        return at, _anchor(windows(words.codes, size)[at], parts), words.places()[at] % size == 0

    return lambda batches: _in_chunks(batches, entries, parts)


def _anchor(codes: np.ndarray, parts: int) -> np.ndarray:
    """The part of the code range and 32 bits: a filter may err towards keeping a window."""
    return ((codes >> np.uint64(32)) % np.uint64(parts)) << np.uint64(32) | codes & np.uint64(0xFFFFFFFF)


def _extended(window: int, parts: int, at: int):
    """Whole windows around the anchors that other documents share."""
    size = _block(window)

    def extend(rows: pa.Table, hits: pa.Table) -> pa.Table:
        found = _Found(hits, np.uint32)
        some = rows.select([1, at]).filter(pc.is_in(rows.column(1), pa.array(found.ids))) if rows.num_rows else rows.select([])

        def entries(words: Words, batch, a):
            hit = np.zeros(len(words.codes) + size, bool)
            found.mark(hit, windows(words.codes, size).astype(np.uint32), words, batch.column(0), a)
            near = np.cumsum(np.r_[0, hit])
            fits = within(words, window)
            at = np.flatnonzero(fits & (near[size : size + len(fits)] > near[: len(fits)]))
            return at, windows(words.codes, window)[at], None

        return pa.Table.from_batches(_in_chunks(some.to_batches() if some.num_columns else [], entries, parts), _PACKED_FIELDS)

    return extend


class _Found:
    """Codes found for the documents of a bucket."""

    def __init__(self, hits: pa.Table, kind: type):
        doc, code = [np.empty(0, np.int64)], [np.empty(0, kind)]
        for x in hits.to_pylist():
            doc.append(np.repeat(np.frombuffer(x["docs"], np.int64), np.frombuffer(x["counts"], np.int32)))
            code.append(np.frombuffer(x["codes"], kind))
        doc, code = np.concatenate(doc), np.concatenate(code)
        order = np.argsort(doc, kind="stable")
        self.codes = code[order]
        self.ids, first = np.unique(doc[order], return_index=True)
        self.first = np.r_[first, len(doc)]

    def mark(self, hit: np.ndarray, codes: np.ndarray, words: Words, ids: pa.Array, a: int) -> None:
        """Set the places whose code is among those found for their row."""
        rows = ids.slice(a, len(words.first) - 1).to_pylist()
        for r, doc in enumerate(rows):
            k = int(np.searchsorted(self.ids, doc)) if doc is not None else len(self.ids)
            if k < len(self.ids) and self.ids[k] == doc:
                mine = codes[words.first[r] : words.first[r + 1]]
                hit[words.first[r] : words.first[r] + len(mine)] = np.isin(mine, self.codes[self.first[k] : self.first[k + 1]])


def _shared(packed: DataFrame, parts: int, buckets: int, kind: type) -> DataFrame:
    """The entries settled as shared over all tasks, packed for each bucket of documents."""

    def settle(batches):
        codes, docs, counts, blocks, own = [], [], [], [], []
        for batch in batches:
            for x in batch.to_pylist():
                doc, count = np.frombuffer(x["docs"], np.int64), np.frombuffer(x["counts"], np.int32)
                code = np.frombuffer(x["codes"], kind)
                if x["own"]:
                    own.append((np.repeat(doc, count), code))
                    if sum(len(d) for d, _ in own[-64:]) > CHUNK_WORDS or len(own) >= 64:
                        yield from _hits(own, buckets)
                        own = []
                    continue
                codes.append(code)
                docs.append(doc)
                counts.append(count)
                if x["blocks"] is not None:
                    blocks.append(np.unpackbits(np.frombuffer(x["blocks"], np.uint8), count=len(code)).astype(bool))
        if own:
            yield from _hits(own, buckets)
        if codes:
            code, doc = np.concatenate(codes), np.repeat(np.concatenate(docs), np.concatenate(counts))
            del codes, docs, counts, x  # the packed bytes go with them
            shared = _settle(code, doc, np.concatenate(blocks) if blocks else None)
            yield from _hits([(doc[shared], code[shared])], buckets)

    return packed.repartitionById(parts, "part").mapInArrow(settle, _HITS)


def _hits(found: list, buckets: int) -> Iterator[pa.RecordBatch]:
    doc, code = (np.concatenate(x) for x in zip(*found, strict=True))
    if not len(doc):
        return
    order = np.lexsort((doc, doc % buckets))
    doc, code = doc[order], code[order]
    rows = []
    for a, n in zip(*_runs(doc % buckets), strict=True):
        starts, sizes = _runs(doc[a : a + n])
        rows.append((int(doc[a] % buckets), doc[a + starts].tobytes(), sizes.astype(np.int32).tobytes(), code[a : a + n].tobytes()))
    types = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["bucket", "docs", "counts", "codes"])


def _kept(window: int, at: int):
    """Drop the words under repeated windows and join the rest."""

    def keep(rows: pa.Table, hits: pa.Table) -> pa.Table:
        found, done = _Found(hits, np.uint64), []
        for batch in rows.to_batches():
            total, removed, kept = [], [], []
            for a, _, words in slices(batch.column(at)):
                codes = windows(words.codes, window)
                hit = np.zeros(len(words.codes) + 1, bool)
                found.mark(hit, codes, words, batch.column(1), a)
                step = np.zeros(len(words.codes) + window + 1, np.int64)
                starts = np.flatnonzero(hit[: len(codes)] & within(words, window))
                step[starts] += 1
                step[starts + window] -= 1
                gone = np.cumsum(step)[: len(words.codes)] > 0
                before = np.cumsum(np.r_[0, gone])
                total.append(np.diff(words.first))
                removed.append(before[words.first[1:]] - before[words.first[:-1]])
                kept += _texts(words, ~gone)
            new = [_longs(total), _longs(removed), pa.array(kept, pa.string())]
            done.append(pa.RecordBatch.from_arrays([*batch.columns[2:], *new], [*batch.schema.names[2:], *_RESULTS]))
        if done:
            return pa.Table.from_batches(done)
        own = [(f.name, pa.array([], f.type)) for f in list(rows.schema)[2:]]
        return pa.table(dict(own) | {"n_words": _longs([]), "n_removed": _longs([]), "kept_text": pa.array([], pa.string())})

    return keep


def _longs(pieces: list) -> pa.Array:
    return pa.array(np.concatenate(pieces) if pieces else np.empty(0), pa.int64())


def _texts(words: Words, keep: np.ndarray) -> list[str]:
    """Each row's kept words with one space between."""
    out = []
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if a == b:
            out.append("")
        elif keep[a:b].all():
            out.append(b" ".join(words.data[words.begin[a] : words.end[b - 1]].tobytes().split()).decode())
        else:
            out.append(b" ".join(words.text(i) for i in np.flatnonzero(keep[a:b]) + a).decode())
    return out
