"""Unpacking the cells of .xlsx files inside a task. This module imports nothing else of the library."""

import posixpath
import zlib
from collections.abc import Collection, Iterator
from datetime import date, timedelta
from decimal import Decimal
from io import BytesIO
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

SERIAL_EPOCH = date(1899, 12, 30)
MAX_COLUMNS = 16_384
ROWS_PER_BATCH = 10_000
# Parsing a part in one piece is faster, but its tree takes many times the size of the text.
STREAM_FROM_BYTES = 2**20
UNREADABLE = (
    ArithmeticError,
    BadZipFile,
    EOFError,
    LookupError,
    ParseError,
    RuntimeError,
    ValueError,
    zlib.error,
)

ROW_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "row_no": pa.int64(),
        "cells": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)

Cells = list[str | None]


def _iter_elements(archive: ZipFile, part: str, tag: str) -> Iterator[Element]:
    if archive.getinfo(part).file_size < STREAM_FROM_BYTES:
        yield from fromstring(archive.read(part)).iter(tag)
        return
    with archive.open(part) as stream:
        for _, element in iterparse(stream):
            if element.tag == tag:
                yield element
                element.clear()


def _extract_text(item: Element, ns: str) -> str:
    """All runs of a string, without its phonetic hints."""
    return item.findtext(f"{ns}t", "") + "".join(
        run.findtext(f"{ns}t", "") for run in item.findall(f"{ns}r")
    )


def _column_index(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 < number <= MAX_COLUMNS:
        raise ValueError(f"bad cell address {address!r}")
    return number - 1


def _format_numeric_cell(raw: str, is_date: bool) -> str | None:
    if not is_date:
        return (
            raw
            if raw.isdecimal()
            else format(Decimal(repr(float(raw))).normalize(), "f")
        )
    try:
        return (SERIAL_EPOCH + timedelta(days=int(float(raw)))).isoformat()
    except OverflowError:
        return None


def _parse_row_cells(
    row: Element, ns: str, shared: list[str], date_columns: Collection[int]
) -> Cells:
    values, column = {}, -1
    for cell in row.findall(f"{ns}c"):
        address = cell.get("r")
        kind = cell.get("t", "n")
        value = cell.findtext(f"{ns}v")
        column = _column_index(address) if address else column + 1
        if kind == "inlineStr":
            values[column] = "".join(
                _extract_text(item, ns) for item in cell.findall(f"{ns}is")
            )
        elif value and kind == "s":
            values[column] = shared[int(value)]
        elif value:
            values[column] = (
                _format_numeric_cell(value, column in date_columns)
                if kind == "n"
                else value
            )
        else:
            # An empty cell still counts toward a header's width.
            values[column] = None
    return [values.get(column) for column in range(max(values, default=-1) + 1)]


def read_first_sheet(
    workbook: bytes, date_columns: Collection[int]
) -> list[tuple[int, Cells]]:
    """The numbered rows of the sheet listed first, as text. Numbers in ``date_columns`` are day serials."""
    with ZipFile(BytesIO(workbook)) as archive:
        book = fromstring(archive.read("xl/workbook.xml"))
        ns = book.tag.removesuffix("workbook")
        parts, shared = {}, []
        for link in fromstring(archive.read("xl/_rels/workbook.xml.rels")):
            part = parts[link.get("Id")] = posixpath.normpath(
                posixpath.join("/xl", link.attrib["Target"])
            )[1:]
            if (
                link.attrib["Type"].endswith("/sharedStrings")
                and part in archive.namelist()
            ):
                shared = [
                    _extract_text(item, ns)
                    for item in _iter_elements(archive, part, f"{ns}si")
                ]
        listed = book.findall(f"{ns}sheets/{ns}sheet")[0]
        (link_id,) = (value for name, value in listed.items() if name.endswith("}id"))
        rows, row_no = [], 0
        for row in _iter_elements(archive, parts[link_id], f"{ns}row"):
            row_no = int(row.get("r", row_no + 1))
            rows.append((row_no, _parse_row_cells(row, ns, shared, date_columns)))
        return rows


def _decode_workbook_rows(
    workbook: bytes | None, date_columns: Collection[int]
) -> list[tuple]:
    if workbook is None:
        return [(None, None, "missing")]
    try:
        rows = read_first_sheet(workbook, date_columns)
    except UNREADABLE as error:
        return [(None, None, f"unreadable: {error}")]
    return [(row_no, cells, None) for row_no, cells in rows] or [(1, [], None)]


def decode_batches(
    batches: Iterator[pa.RecordBatch], date_columns: Collection[int]
) -> Iterator[pa.RecordBatch]:
    """Turn (file_id, file_name, workbook) into sheet rows; a file that fails gives one row with a ``problem``."""
    pending: list[tuple] = []

    def flush() -> Iterator[pa.RecordBatch]:
        for start in range(0, len(pending), ROWS_PER_BATCH):
            yield pa.record_batch(
                list(zip(*pending[start : start + ROWS_PER_BATCH])), schema=ROW_SCHEMA
            )
        pending.clear()

    for batch in batches:
        for file_id, file_name, workbook in zip(
            batch[0].to_pylist(), batch[1].to_pylist(), batch[2]
        ):
            pending.extend(
                (file_id, file_name, *row)
                for row in _decode_workbook_rows(workbook.as_py(), date_columns)
            )
            if len(pending) >= ROWS_PER_BATCH:
                yield from flush()
    yield from flush()
