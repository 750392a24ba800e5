"""Parsing landed CSV and ZIP extracts into records.

Extracts arrive as rows of a binary-file listing (path, modification_time, length,
content). A plain file is a UTF-8 CSV with a header row; an archive (path ending in
``.zip``) holds that CSV as member ``orders.csv``. Quoted cells may hold commas,
doubled quotes and line breaks, so a file cannot be split by lines: each file is
parsed whole by one task, like Spark's own multi-line CSV reader. Files are spread
over the tasks of the scan, and a task streams its file's records out in bounded
Arrow batches rather than building the whole file in memory.

``parse_landed_files`` yields, per readable file, one header row (``line_no`` 0)
and one row per data record (``line_no`` 1, 2, ... counting records, not physical
lines), each carrying the file's raw headers, their normalised names and the cells.
The header row also has the digest of the file's bytes, so that they are read only once.
An archive that cannot be opened, or lacks ``orders.csv``, gives a single row with
``error = 'unreadable_archive'``. Everything after this point is Spark expressions.
"""

from __future__ import annotations

import csv
import hashlib
import io
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark import cloudpickle

from orderlens.functions import headers as _headers
from orderlens.functions.headers import normalize_name

# The parser runs in Python workers on the executors; ship its code with the task so
# that executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(_headers)

ARCHIVE_MEMBER = "orders.csv"
UNREADABLE_ARCHIVE = "unreadable_archive"

PARSED_SCHEMA = (
    "path string, line_no long, headers array<string>, columns array<string>, "
    "cells array<string>, error string, digest string, raw string"
)
_ARROW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("line_no", pa.int64()),
        ("headers", pa.list_(pa.string())),
        ("columns", pa.list_(pa.string())),
        ("cells", pa.list_(pa.string())),
        ("error", pa.string()),
        ("digest", pa.string()),
        ("raw", pa.string()),
    ]
)
_BATCH_ROWS = 4096
_PIECE = 1 << 20  # bytes unpacked at once
# Records end at LF or CRLF. The CSV reader would also end one at a lone CR, which
# therefore passes it under a code point that is never a character.
_LONE_CR, _CR = re.compile(r"\r(?!\n)"), "\ufdd0"


def is_archive(path: F.Column) -> F.Column:
    """True for a landed path that names a ZIP archive."""
    return path.endswith(".zip")


def _open_text(path: str, content: bytes) -> io.TextIOBase | None:
    """The file's text (byte-order mark dropped), or None for an unreadable archive.

    An archive is unpacked in pieces, once to verify its checksum and again while its
    records are read, so memory does not grow with the unpacked size.
    """
    raw: io.BufferedIOBase
    if path.endswith(".zip"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            with archive.open(ARCHIVE_MEMBER) as packed:
                while packed.read(_PIECE):
                    pass
            raw = archive.open(ARCHIVE_MEMBER)
        except (zipfile.BadZipFile, KeyError, zlib.error, EOFError, OSError, RuntimeError, NotImplementedError, ValueError):
            return None
    else:
        raw = io.BytesIO(content)
    return io.TextIOWrapper(raw, encoding="utf-8-sig", errors="replace", newline="\n")


class _Lines:
    """The lines of a file; tells whether those read since ``start`` hold text, and lone CRs.

    With ``keep`` it also holds them as they are in the file.
    """

    def __init__(self, text: io.TextIOBase, keep: bool = False):
        self.text, self.keep = text, keep
        self.start()

    def start(self) -> None:
        self.filled = self.lone_cr = False
        self.raw: list[str] = []

    def __iter__(self) -> Iterator[str]:
        for line in self.text:
            if self.keep:
                self.raw.append(line)
            self.filled = self.filled or bool(line.strip(" \t\r\n"))
            if line.count("\r") > line.endswith("\r\n"):
                self.lone_cr = True
                line = _LONE_CR.sub(_CR, line)
            yield line


def _records(path: str, content: bytes, only_headers: bool, raw: bool) -> Iterator[tuple]:
    text, digest = _open_text(path, content), hashlib.sha256(content).hexdigest()
    if text is None:
        yield (path, None, None, None, None, UNREADABLE_ARCHIVE, digest, None)
        return
    csv.field_size_limit(2**31 - 1)  # a cell may be as long as a file
    lines = _Lines(text, keep=raw)
    headers: list[str] | None = None
    columns: list[str] | None = None
    line_no = 0
    lines.start()
    for record in csv.reader(lines):
        filled, lone_cr, as_landed = lines.filled, lines.lone_cr, "".join(lines.raw).rstrip("\r\n") if raw else None
        lines.start()
        if not filled:
            continue  # an empty line, or one of spaces and tabs, is not a record; a quoted cell is
        if lone_cr:
            record = [cell.replace(_CR, "\r") for cell in record]
        if headers is None:
            headers = record
            columns = [normalize_name(h) for h in headers]
            yield (path, 0, headers, columns, headers, None, digest, as_landed)
            if only_headers:
                return
            continue
        line_no += 1
        yield (path, line_no, headers, columns, record, None, None, as_landed)
    if headers is None:
        # An empty file: readable, with no columns.
        yield (path, 0, [], [], [], None, digest, None)


def _parse_batches(batches: Iterator[pa.RecordBatch], only_headers: bool, raw: bool) -> Iterator[pa.RecordBatch]:
    buffer: list[tuple] = []
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            content = contents[i].as_py() or b""
            for row in _records(path, content, only_headers, raw):
                buffer.append(row)
                if len(buffer) >= _BATCH_ROWS:
                    yield _to_batch(buffer)
                    buffer = []
    if buffer:
        yield _to_batch(buffer)


def _to_batch(rows: list[tuple]) -> pa.RecordBatch:
    cols = list(zip(*rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), type=f.type) for c, f in zip(cols, _ARROW_SCHEMA)], schema=_ARROW_SCHEMA
    )


def parse_landed_files(files: DataFrame, only_headers: bool = False, raw: bool = False) -> DataFrame:
    """Header and record rows of every landed file (see the module docstring).

    With ``only_headers`` parsing stops after the header row of each file. With ``raw`` each
    row also has its text as it stands in the file, without the final line break.
    """
    return files.select("path", "content").mapInArrow(lambda batches: _parse_batches(batches, only_headers, raw), PARSED_SCHEMA)


def cell(columns: F.Column, cells: F.Column, name: str) -> F.Column:
    """The cell under normalised column ``name`` (its first occurrence); null when the
    file has no such column or the record is too short."""
    return F.get(cells, F.array_position(columns, F.lit(name)).cast("int") - F.lit(1))


def file_cells(parsed: DataFrame) -> DataFrame:
    """One row per data record and header: path, line_no, header, value.

    A record shorter than its header row gives null for the missing cells; extra cells
    beyond the headers have no header and are not returned.
    """
    return parsed.where(F.col("line_no") >= 1).select(
        "path",
        "line_no",
        F.posexplode("headers").alias("_pos", "header"),
        "cells",
    ).select("path", "line_no", "header", F.get(F.col("cells"), F.col("_pos")).alias("value"))
