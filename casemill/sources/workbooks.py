"""Read rows from .xlsx workbooks. Tasks only parse the cells; selection and casting are left to column expressions."""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casemill.session import ensure_min_partitions

SHEET_ROW_SCHEMA = (
    "file_name string, sheet string, row_no int, headings array<string>, "
    "cells array<struct<text: string, is_number: boolean>>, problem string"
)


def read_workbook_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return the ``file_name``, ``received_at`` and ``content`` of each workbook in a directory."""
    return spark.read.load(directory, "binaryFile", pathGlobFilter="*.xlsx").select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        "content",
    )


def scan_workbooks(
    workbooks_df: DataFrame, sheet_names: Sequence[str], header_row: int
) -> DataFrame:
    """Parse the header row and all subsequent rows of the given sheets, aligning ``cells`` with ``headings``.

    Columns without a heading are dropped. An unreadable workbook, a missing sheet or a missing header produces one
    row with the error in ``problem``, and the remaining data still loads.
    """
    schema = StructType.fromDDL(SHEET_ROW_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(file_name: str, rows: Iterable[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"file_name": file_name, **row} for row in rows], arrow_schema
        )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(*batch.columns):
                # A corrupt file can raise almost any exception from the zip, compression, XML or Arrow libraries.
                try:
                    parsed = to_record_batch(
                        str(file_name),
                        _workbook_rows(content.as_py(), sheet_names, header_row),
                    )
                except Exception:
                    parsed = to_record_batch(
                        str(file_name), [{"problem": "unreadable workbook"}]
                    )
                yield parsed

    return ensure_min_partitions(
        workbooks_df.select("file_name", "content")
    ).mapInArrow(parse_batches, schema)


def cell_under(heading: str) -> Column:
    """Return a parsed row's cell in the leftmost column with this heading, or null if the cell is empty."""
    return F.get("cells", (F.array_position("headings", heading) - 1).cast("int"))


def _workbook_rows(
    content: bytes, sheet_names: Sequence[str], header_row: int
) -> Iterator[dict]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:

        def read_xml_part(name: str) -> ElementTree.Element:
            root = ElementTree.fromstring(
                archive.read(posixpath.normpath(posixpath.join("/xl", name))[1:])
            )
            for element in root.iter():
                element.tag = element.tag.rpartition("}")[2]
            return root

        relationships = list(read_xml_part("_rels/workbook.xml.rels"))
        targets_by_id = {
            rel.attrib["Id"]: rel.attrib["Target"] for rel in relationships
        }
        string_parts = [
            rel.attrib["Target"]
            for rel in relationships
            if rel.attrib["Type"].endswith("/sharedStrings")
        ]
        shared_strings = [
            _text(item) for name in string_parts for item in read_xml_part(name)
        ]
        sheet_parts = {
            sheet.get("name"): targets_by_id[value]
            for sheet in read_xml_part("workbook.xml").iter("sheet")
            for attribute, value in sheet.items()
            if attribute.endswith("}id")
        }
        for sheet_name in sheet_names:
            if sheet_name in sheet_parts:
                rows = _sheet_rows(
                    read_xml_part(sheet_parts[sheet_name]), shared_strings, header_row
                )
            else:
                rows = [{"problem": "missing sheet"}]
            yield from ({"sheet": sheet_name, **row} for row in rows)


def _sheet_rows(
    sheet: ElementTree.Element, shared_strings: Sequence[str], header_row: int
) -> list[dict]:
    rows, row_no = {}, 0
    for row in sheet.iter("row"):
        row_no = int(row.get("r", row_no + 1))
        rows[row_no] = _filled_cells(row, shared_strings)
    header = dict(sorted(rows.get(header_row, {}).items()))
    if not header:
        return [{"problem": "missing heading"}]
    headings = [cell["text"] for cell in header.values()]
    return [
        {
            "row_no": row_number,
            "headings": headings,
            "cells": [cells.get(column) for column in header],
        }
        for row_number, cells in rows.items()
        if row_number >= header_row
    ]


def _filled_cells(
    row: ElementTree.Element, shared_strings: Sequence[str]
) -> dict[int, dict]:
    """Return a row's non-empty cells keyed by column number. A cell without a reference takes the next column."""
    cells, column = {}, 0
    for cell in row.findall("c"):
        letters = cell.get("r", "").rstrip("0123456789")
        column = (
            sum(
                (int(letter, 36) - 9) * 26**power
                for power, letter in enumerate(letters[::-1])
            )
            or column + 1
        )
        cell_type = cell.get("t", "n")
        text = cell.findtext("v")
        if cell_type == "inlineStr":
            text = "".join(map(_text, cell.findall("is")))
        elif cell_type == "s" and text:
            text = shared_strings[int(text)]
        if text:
            cells[column] = {"text": text, "is_number": cell_type == "n"}
    return cells


def _text(item: ElementTree.Element) -> str:
    """Extract a string stored as plain text or as rich text runs."""
    return "".join(run.findtext("t", "") for run in [item, *item.findall("r")])
