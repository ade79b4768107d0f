"""Release archives: ZIP files held in a table, each unpacked and read by one task."""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import io
import itertools
import posixpath
import re
import sys
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs

_BLOCK = 1 << 20
_BROKEN = (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError, NotImplementedError, ValueError)

MEMBERS = "array<struct<member: string, member_bytes: bigint, sha256: string>>"


def _files(archive: zipfile.ZipFile) -> dict[str, zipfile.ZipInfo]:
    """The files that stay within the folder they are unpacked to; of files with one path the last one counts."""
    inside = {}
    for info in archive.infolist():
        path = posixpath.normpath(info.filename)
        if not info.is_dir() and not path.startswith("/") and path.split("/")[0] != "..":
            inside[info.filename] = info
    return inside


def _digest(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> tuple[int, str]:
    size, digest = 0, hashlib.sha256()
    with archive.open(info) as fh:
        while block := fh.read(_BLOCK):
            size += len(block)
            digest.update(block)
    return size, digest.hexdigest()


def members(content: bytes | None) -> list[dict] | None:
    """Path, size and SHA-256 of each file of an archive, or None when it isn't a ZIP archive that unpacks without error."""
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            inside = _files(archive)
            for info in archive.infolist():
                if not info.is_dir() and inside.get(info.filename) is not info:
                    _digest(archive, info)  # not listed, but it has to be sound
            return [dict(zip(("member", "member_bytes", "sha256"), (name, *_digest(archive, info)))) for name, info in inside.items()]
    except _BROKEN:
        return None


def unpack(content: bytes, folder: str) -> int:
    """Writes an archive's files below ``folder``, replacing files of the same name, and returns their number.

    Each file appears whole or not at all, so a task that is repeated does no harm.
    """
    system, root = fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        inside = _files(archive)
        for name, info in inside.items():
            target = posixpath.join(root, posixpath.normpath(name))
            system.create_dir(posixpath.dirname(target), recursive=True)
            part = f"{posixpath.dirname(target)}/.{uuid.uuid4().hex}.part"
            with archive.open(info) as source, system.open_output_stream(part) as out:
                while block := source.read(_BLOCK):
                    out.write(block)
            system.move(part, target)
        return len(inside)


_WHOLE = re.compile(r"[+-]?[0-9]+")
_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def _is_bigint(value: str) -> bool:
    if not _WHOLE.fullmatch(value):
        return False
    digits = value.lstrip("+-0") or "0"
    return len(digits) < 20 and int(digits) < (1 << 63) + value.startswith("-")


def _is_date(value: str) -> bool:
    try:
        return bool(_DAY.fullmatch(value)) and dt.date.fromisoformat(value) is not None
    except ValueError:
        return False


# Column types from the narrowest on, each with the test that its values pass.
COLUMN_TYPES = {"BIGINT": _is_bigint, "DOUBLE": lambda v: bool(_NUMBER.fullmatch(v)), "DATE": _is_date, "STRING": lambda v: True}


def _layout(lines: io.TextIOBase) -> list[tuple[int, str, str | None, int]]:
    """Position, name, type and number of values of each column of a CSV file with a header line."""
    csv.field_size_limit(sys.maxsize)
    records = csv.reader(lines)
    header = next(records, [])
    filled, possible = [0] * len(header), [list(COLUMN_TYPES) for _ in header]
    for record in records:
        for i, value in enumerate(record[: len(header)]):
            value = value.strip()
            if value:
                filled[i] += 1
                if len(possible[i]) > 1:
                    possible[i] = [t for t in possible[i] if COLUMN_TYPES[t](value)]
    return [(i, name, possible[i][0] if filled[i] else None, filled[i]) for i, name in enumerate(header)]


def csv_layouts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The columns of every ``.csv`` file of the archives in ``content``; other columns of the batch are repeated."""
    for batch in batches:
        for row in batch.to_dict("records"):
            with zipfile.ZipFile(io.BytesIO(row.pop("content"))) as archive:
                for name, info in _files(archive).items():
                    if name.endswith(".csv"):
                        with io.TextIOWrapper(archive.open(info), "utf-8-sig", errors="replace", newline="") as lines:
                            found = _layout(lines)
                        out = pd.DataFrame(found, columns=["position", "column_name", "column_type", "filled"])
                        yield out.assign(member=name, **row)


def csv_rows(table: str, columns: list[str], size: int = 50_000) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Reads ``<table>.csv`` of the archives in ``content`` as text columns, found by name in the file's header.

    Editions differ in their columns: others are ignored and a missing one is NULL, as an empty field is, so that
    no archive stops the reading of the rest.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for row in batch.to_dict("records"):
                with zipfile.ZipFile(io.BytesIO(row.pop("content"))) as archive:
                    for name, info in _files(archive).items():
                        if posixpath.basename(name) != f"{table}.csv":
                            continue
                        with io.TextIOWrapper(archive.open(info), "utf-8-sig", newline="") as lines:
                            records = csv.reader(lines)
                            header = next(records, [])
                            places = [header.index(c) if c in header else len(header) for c in columns]
                            filled = (r[: len(header)] + [""] * max(1, len(header) + 1 - len(r)) for r in records if r)
                            while chunk := [[r[p] or None for p in places] for r in itertools.islice(filled, size)]:
                                yield pd.DataFrame(chunk, columns=columns, dtype=object).assign(**row)

    return read
