"""Spreadsheet exports (.xlsx) as cell tables and headed tables.

An .xlsx file is a ZIP of XML parts; each file is decoded by one task with
``zipfile`` and ``xml.etree`` (no spreadsheet library is needed), and its
cells leave the task as Arrow batches. Everything after decoding -- header
detection and pivoting -- is ordinary Spark.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.text import snake_case, trim_edges
from fieldledger.operators.sizing import small_side

CELLS_SCHEMA = "path string, row_idx int, col_idx int, value string"
_ARROW_CELLS = pa.schema([("path", pa.string()), ("row_idx", pa.int32()), ("col_idx", pa.int32()), ("value", pa.string())])
_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"


def _col_number(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _first_sheet(zf: zipfile.ZipFile) -> str:
    names = sorted(n for n in zf.namelist() if re.match(r"xl/worksheets/sheet\d+\.xml$", n))
    if not names:
        raise ValueError("workbook has no worksheet")
    return min(names, key=lambda n: int(re.search(r"(\d+)\.xml$", n).group(1)))


def _cells(path: str, content: bytes):
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            for si in root.iter(f"{_NS}si"):
                shared.append("".join(t.text or "" for t in si.iter(f"{_NS}t")))
        sheet = ET.fromstring(zf.read(_first_sheet(zf)))
        for row in sheet.iter(f"{_NS}row"):
            r = int(row.get("r"))
            for c in row.iter(f"{_NS}c"):
                kind = c.get("t")
                if kind == "inlineStr":
                    value = "".join(t.text or "" for t in c.iter(f"{_NS}t"))
                else:
                    v = c.find(f"{_NS}v")
                    if v is None or v.text is None:
                        continue
                    value = shared[int(v.text)] if kind == "s" else v.text
                yield path, r, _col_number(c.get("r")), value


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            out = {"path": [], "row_idx": [], "col_idx": [], "value": []}
            for p, r, c, v in _cells(path, content):
                out["path"].append(p)
                out["row_idx"].append(r)
                out["col_idx"].append(c)
                out["value"].append(v)
                if len(out["path"]) >= 65536:
                    yield pa.RecordBatch.from_pydict(out, schema=_ARROW_CELLS)
                    out = {k: [] for k in out}
            if out["path"]:
                yield pa.RecordBatch.from_pydict(out, schema=_ARROW_CELLS)


def scan_workbooks(spark: SparkSession, paths) -> DataFrame:
    """Cells of the first sheet of each workbook: ``(path, row_idx, col_idx, value)``, 1-based."""
    raw = spark.read.format("binaryFile").load(paths if isinstance(paths, str) else list(paths))
    return raw.select("path", "content").mapInArrow(_decode, CELLS_SCHEMA)


def headed_table(cells: DataFrame) -> DataFrame:
    """Cells as a headed table per workbook, in long form.

    Row 1 is the header unless its second cell is blank (a banner title
    spanning the row), in which case row 2 is. Output: ``path, row_idx,
    column_name`` (snake_case header) and ``value`` for every cell below
    the header that has a header.
    """
    second = cells.filter((F.col("row_idx") == 1) & (F.col("col_idx") == 2) & (trim_edges(F.col("value")) != "")).select("path")
    hdr_row = cells.select("path").distinct().join(second.withColumn("_ok", F.lit(True)), "path", "left").select(
        "path", F.when(F.col("_ok"), 1).otherwise(2).alias("_hrow")
    )
    c = cells.join(small_side(hdr_row), "path")
    headers = c.filter(F.col("row_idx") == F.col("_hrow")).select("path", "col_idx", snake_case(F.col("value")).alias("column_name"))
    body = c.filter(F.col("row_idx") > F.col("_hrow")).join(headers, ["path", "col_idx"])
    return body.select("path", "row_idx", "column_name", "value")


def to_wide(long: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Headed long cells -> one row per (path, row_idx) with a column per header."""
    if names is None:
        names = sorted(r[0] for r in long.select("column_name").distinct().collect())
    return long.groupBy("path", "row_idx").pivot("column_name", names).agg(F.first("value"))

