"""Pack tokenised documents into sequences of one length: concatenate and cut.

All documents form one long row of tokens in table order. Token totals of the partitions
give each document its place in that row, and the sequence borders cut it into pieces, so
only the very last sequence is padded. A piece is a boundary record: which tokens of which
document lie where.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.numbering import with_offsets
from orderlens.llm.words import exact_codes, slices

CACHED_WORDS = 1 << 20  # some 65 MB
BATCH_ROWS = 1_000  # token lists held at once

_PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")  # letters, then signs but no apostrophe


class _Remembered:
    """Token ids by 64-bit code, in arrays: worker processes outlive the job, and a dict would hold several times the memory."""

    def __init__(self):
        self.codes, self.slot = np.empty(0, np.uint64), np.empty(0, np.int32)  # codes in order
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def new(self, codes: np.ndarray) -> np.ndarray:
        """Which of the codes are not remembered yet."""
        place = np.searchsorted(self.codes, codes)
        new = np.ones(len(codes), bool)
        inside = place < len(self.codes)
        new[inside] = self.codes[place[inside]] != codes[inside]
        return new

    def add(self, codes: np.ndarray, found: list[bytes]) -> None:
        """Remember the ids of distinct new codes."""
        order = np.argsort(codes)
        at = np.searchsorted(self.codes, codes[order])
        self.slot = np.insert(self.slot, at, order + len(self.codes))
        self.codes = np.insert(self.codes, at, codes[order])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4)])

    def spans(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of remembered codes start and end in ``ids``."""
        slot = self.slot[np.searchsorted(self.codes, codes)]
        return self.ends[slot], self.ends[slot + 1]


class WordTokens:
    """Token ids of whole texts, each distinct word tokenised once.

    For tokenizers that drop white space, fold case and split letters from signs. Plain
    words skip the tokenizer's normaliser and splitter, which would leave them as they are.
    Up to ``CACHED_WORDS`` words are remembered; then the memory starts anew.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core, and each thread keeps memory of its own
        self.tokenizer = Tokenizer.from_file(path)
        self.steps = {
            "letters": (normalizers.Sequence([]), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)),
            "any": (self.tokenizer.normalizer, self.tokenizer.pre_tokenizer),
        }
        self._forget()

    def _forget(self):
        self.words, self.parts = _Remembered(), _Remembered()

    def _learn(self, codes: np.ndarray, words: list[str]) -> None:
        parts = [m.groups() if (m := _PLAIN.fullmatch(w.lower())) else ("", w) for w in words]
        known = {"": b""}
        for steps, distinct in (("letters", {x for x, _ in parts}), ("any", {x for _, x in parts})):
            self.tokenizer.normalizer, self.tokenizer.pre_tokenizer = self.steps[steps]
            some = list(distinct - {""})
            hashes = np.fromiter(map(hash, some), np.int64, len(some)).view(np.uint64)
            new = np.flatnonzero(self.parts.new(hashes))
            found = []
            for k in range(0, len(new), 10_000):
                encoded = self.tokenizer.encode_batch_fast([some[i] for i in new[k : k + 10_000]], add_special_tokens=False)
                found += [array("I", x.ids).tobytes() for x in encoded]
            self.parts.add(hashes[new], found)
            for x, start, end in zip(some, *(x.tolist() for x in self.parts.spans(hashes)), strict=True):
                known[x] = self.parts.ids[start:end].tobytes()
        self.words.add(codes, [known[x] + known[y] for x, y in parts])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each text."""
        for _, _, words in slices(texts, fold=True):
            if b"<|" in words.data.tobytes():  # a special token's name holds only as it is written
                words.codes = exact_codes(words)
            coded = pa.array(words.codes).dictionary_encode()  # hashed, which is quicker than sorting them
            distinct, inverse = coded.dictionary.to_numpy(), coded.indices.to_numpy()
            at = np.empty(len(distinct), np.int64)
            at[inverse] = np.arange(len(inverse))
            if len(self.words.codes) + len(distinct) > CACHED_WORDS:
                self._forget()
            new = self.words.new(distinct)
            if new.any():
                data = words.data.tobytes()
                self._learn(distinct[new], [data[a:b].decode() for a, b in zip(words.begin[at[new]].tolist(), words.end[at[new]].tolist(), strict=True)])
            starts, stops = (x[inverse] for x in self.words.spans(distinct))
            sizes = stops - starts
            ends = np.cumsum(sizes)
            flat = self.words.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]
            edges = np.r_[0, ends][words.first]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                yield flat[a:b]


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One for each worker process, so that words learned in one task serve the next."""
    return WordTokens(path)


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row for each piece of each document: its tokens ``start`` to ``start + length`` of ``doc_tokens``.

    ``tokenizer`` is the path of a tokenizer file that every executor can read. Each document
    ends with ``end_id``; a null or empty text is that id alone. Piece tokens are returned in
    ``ids``. Rows that repeat, or have no id, are packed like any other.
    """

    def tokenise(batches):
        tokens = word_tokens(tokenizer)
        kind = np.uint16 if max(tokens.tokenizer.get_vocab_size(), end_id) < 1 << 16 else np.uint32
        for batch in (whole.slice(k, BATCH_ROWS) for whole in batches for k in range(0, whole.num_rows, BATCH_ROWS)):
            rows = [np.append(x, np.uint32(end_id)).astype(kind) for x in tokens.encode(batch.column(1))]
            width = pa.array([kind().itemsize] * len(rows), pa.int32())
            columns = [batch.column(0), pa.array([len(x) for x in rows], pa.int64()), width, pa.array([x.tobytes() for x in rows], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "doc_tokens", "width", "tokens"])

    def cut(batches):
        for batch in batches:
            out: list[tuple] = []
            ids, totals, widths, tokens, places = batch.columns
            for i, (total, width, place) in enumerate(zip(totals.to_pylist(), widths.to_pylist(), places.to_pylist(), strict=True)):
                all_ids = np.frombuffer(tokens[i].as_buffer(), np.uint16 if width == 2 else np.uint32)
                start = 0
                while start < total:
                    sequence, offset = divmod(place + start, length)
                    size = min(length - offset, total - start)
                    out.append((i, start, size, all_ids[start : start + size].astype("<u4").tobytes(), total, sequence, offset))
                    start += size
                    if len(out) >= BATCH_ROWS:
                        yield _pieces(ids, out)
                        out = []
            if out:
                yield _pieces(ids, out)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    tokens = texts.mapInArrow(tokenise, "id long, doc_tokens long, width int, tokens binary")
    fields = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
    pieces = with_offsets(tokens, "doc_tokens", name="place", then=(cut, fields))
    return pieces.withColumnRenamed("id", id_col)


def _pieces(ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
    row, start, size, tokens, total, sequence, offset = zip(*rows, strict=True)
    columns = [ids.take(pa.array(row)), *(pa.array(x, pa.int64()) for x in (start, size, [zlib.crc32(x) for x in tokens], total, sequence, offset))]
    return pa.RecordBatch.from_arrays([*columns, pa.array(tokens, pa.binary())], ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])
