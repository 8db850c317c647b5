"""Spreadsheet workbooks (``.xlsx``) as a distributed source.

Files are listed and read with Spark's ``binaryFile`` source; each workbook is decoded
inside ``mapInPandas`` with the standard library (``zipfile`` and ``xml.etree``), so decoding
runs on the executors and parallelism comes from the number of files (one workbook cannot
be split). Cells come out as text and are typed by Spark with ``try_cast``.

Supported cell kinds: shared strings, inline strings, formula results (cached values),
booleans, numbers and date/time numbers (by the cell's number format). Empty cells are null.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Mapping
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = "{%s}" % _NS["m"]
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)
_REF = re.compile(r"([A-Z]+)(\d+)")
_RANGE = re.compile(r"^([A-Z]+)(\d+):([A-Z]+)(\d*)$")

META_FIELDS = [
    StructField("_file", StringType()),
    StructField("_sheet", StringType()),
    StructField("_row", LongType()),
]


def column_index(letters: str) -> int:
    """Zero-based column index of ``A``, ``B`` ... ``AA``."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def parse_range(address: str) -> tuple[int, int, int, int | None]:
    """``A1:F361`` -> (first column, first row, last column, last row); ``A1:F`` is open-ended."""
    m = _RANGE.match(address.upper())
    if not m:
        raise ValueError(f"bad range {address!r}")
    c1, r1, c2, r2 = m.groups()
    return column_index(c1), int(r1), column_index(c2), int(r2) if r2 else None


def _is_date_format(code: str) -> bool:
    cleaned = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return bool(re.search(r"[dmyhs]", cleaned)) and "general" not in cleaned


def _date_styles(z: zipfile.ZipFile) -> list[bool]:
    if "xl/styles.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {
        int(f.get("numFmtId")): _is_date_format(f.get("formatCode", ""))
        for f in root.iter(f"{_M}numFmt")
    }
    xfs = root.find(f"{_M}cellXfs")
    out = []
    for xf in [] if xfs is None else xfs.findall(f"{_M}xf"):
        fid = int(xf.get("numFmtId", "0"))
        out.append(fid in _DATE_FORMAT_IDS or custom.get(fid, False))
    return out


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{_M}t")) for si in root.findall(f"{_M}si")]


def _sheets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, member path) in workbook order."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", _NS)}
    out = []
    for s in wb.iter(f"{_M}sheet"):
        target = targets[s.get("{%s}id" % _NS["r"])]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((s.get("name"), path))
    return out


def _number_text(v: str) -> str:
    if re.fullmatch(r"-?\d+\.0+", v):
        return v.split(".")[0]
    return v


def _date_text(v: str) -> str:
    serial = float(v)
    moment = _EXCEL_EPOCH + dt.timedelta(days=serial)
    if serial == int(serial):
        return moment.date().isoformat()
    # A stored time of day is a rounded fraction, so it may lie just below the second it means.
    return (moment + dt.timedelta(microseconds=500_000)).replace(microsecond=0).isoformat(sep=" ")


def _cell_text(c: ET.Element, shared: list[str], date_styles: list[bool]) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        is_ = c.find(f"{_M}is")
        return None if is_ is None else "".join(t.text or "" for t in is_.iter(f"{_M}t"))
    v = c.find(f"{_M}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind in ("str", "e"):
        return v.text
    if kind == "b":
        return "true" if v.text == "1" else "false"
    style = int(c.get("s", "0"))
    if style < len(date_styles) and date_styles[style]:
        return _date_text(v.text)
    return _number_text(v.text)


def iter_sheet_rows(data: bytes, sheet: str | None = None) -> Iterator[tuple[str, int, dict[int, str | None]]]:
    """Yield ``(sheet name, row number, {column index: text})`` for every non-empty row."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared, styles = _shared_strings(z), _date_styles(z)
        for name, member in _sheets(z):
            if sheet is not None and name != sheet:
                continue
            with z.open(member) as fh:
                for _, el in ET.iterparse(fh, events=("end",)):
                    if el.tag != f"{_M}row":
                        continue
                    cells: dict[int, str | None] = {}
                    for pos, c in enumerate(el.findall(f"{_M}c")):
                        ref = c.get("r")
                        col = column_index(_REF.match(ref).group(1)) if ref else pos
                        text = _cell_text(c, shared, styles)
                        if text is not None:
                            cells[col] = text
                    row_no = int(el.get("r"))
                    el.clear()
                    if cells:
                        yield name, row_no, cells


def _decode(
    batches: Iterator[pd.DataFrame],
    names: list[str],
    sheet: str | None,
    ranges: Mapping[str, str] | None,
    default_range: str | None,
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            out: list[list] = []
            fname = posixpath.basename(path)
            header: dict[str, dict[int, str]] = {}
            for sheet_name, row_no, cells in iter_sheet_rows(content, sheet):
                address = (ranges or {}).get(sheet_name, default_range)
                if address:
                    c1, r1, c2, r2 = parse_range(address)
                    if row_no < r1 or (r2 is not None and row_no > r2):
                        continue
                    cells = {k: v for k, v in cells.items() if c1 <= k <= c2}
                    first_row = r1
                else:
                    first_row = None
                if sheet_name not in header:
                    if first_row is not None and row_no != first_row:
                        raise ValueError(f"{fname}!{sheet_name}: header row {first_row} is empty")
                    header[sheet_name] = {k: v for k, v in cells.items()}
                    continue
                by_name = {header[sheet_name].get(k): v for k, v in cells.items()}
                out.append([fname, sheet_name, row_no, *[by_name.get(n) for n in names]])
            if out:
                yield pd.DataFrame(out, columns=["_file", "_sheet", "_row", *names])


def _typed(raw: DataFrame, schema: StructType) -> DataFrame:
    cols = [F.col("_file"), F.col("_sheet"), F.col("_row")]
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        cols.append(c.alias(f.name) if isinstance(f.dataType, StringType) else c.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def _scan(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sheet: str | None,
    ranges: Mapping[str, str] | None,
    default_range: str | None,
) -> DataFrame:
    from fieldmill.session import ship_package

    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")
    names = [f.name for f in schema.fields]
    raw_schema = StructType([*META_FIELDS, *[StructField(n, StringType()) for n in names]])
    raw = files.mapInPandas(lambda it: _decode(it, names, sheet, ranges, default_range), raw_schema)
    return _typed(raw, schema)


def workbook_scan(spark: SparkSession, path: str, schema: StructType, sheet: str | None = None) -> DataFrame:
    """Rows of every ``.xlsx`` under ``path``; the first non-empty row of a sheet is its header.

    Returns ``_file`` (file name), ``_sheet``, ``_row`` (sheet row number) and the schema's
    columns, matched to header cells by name and typed with ``try_cast``.
    """
    return _scan(spark, path, schema, sheet, None, None)


def workbook_range_scan(
    spark: SparkSession,
    path: str,
    schema: StructType,
    ranges: Mapping[str, str] | None = None,
    default_range: str = "A1:F",
) -> DataFrame:
    """Read one cell range per sheet (``'General': 'A1:F361'``); the range's first row is its
    header. Sheets without an entry use ``default_range``; an open range (``A1:F``) runs to
    the sheet's last row. All ranges of a workbook are taken in one pass over the file.
    """
    return _scan(spark, path, schema, None, ranges, default_range)
