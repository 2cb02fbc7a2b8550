"""Reading uploaded grade workbooks into the `sheet_files` and `sheet_rows` tables.

Files are listed by Spark's binaryFile source and decoded on the executors, many files per task, by
`mapInPandas`; a single workbook cannot be split, so parallelism is per file. The decoder is a plain function
from file bytes to {sheet name: rows of text cells, header row first}, so any spreadsheet library (or CSV
exports) can be plugged in. Cells are matched to grade columns by header name; extra columns are ignored and
missing ones stay blank, exactly as the loader's checks expect.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurel.schema import GRADE_COLUMNS, SHEET_HEADERS
from laurel.session import materialize

# Decoder: workbook bytes -> {sheet name: [header row, data row, ...]}, every cell text or None.
Decoder = Callable[[bytes], dict[str, list[list[str | None]]]]

DECODED_SCHEMA = (
    "file_name string, uploaded_at timestamp, sheet_names array<string>, header array<string>, first boolean, "
    "sheet_name string, row_number int, " + ", ".join(f"{c} string" for c in GRADE_COLUMNS)
)


def csv_decoder(content: bytes, sheet_name: str = "Notas") -> dict[str, list[list[str | None]]]:
    """Decodes a CSV export of one grade sheet; empty cells are blank."""
    text = content.decode("utf-8-sig")
    rows = [[cell if cell != "" else None for cell in row] for row in csv.reader(io.StringIO(text))]
    return {sheet_name: rows}


def excel_decoder(content: bytes) -> dict[str, list[list[str | None]]]:
    """Decodes every sheet of a workbook with pandas; needs a spreadsheet engine (such as xlrd) installed."""
    sheets = pd.read_excel(io.BytesIO(content), sheet_name=None, header=None, dtype=str)
    return {
        name: [[None if pd.isna(v) else str(v) for v in row] for row in frame.itertuples(index=False)]
        for name, frame in sheets.items()
    }


def _decode_files(decoder: Decoder) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    header_to_column = SHEET_HEADERS
    grade_sheet = "Notas"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, modified, content in zip(batch["path"], batch["modificationTime"], batch["content"]):
                sheets = decoder(bytes(content))
                names = list(sheets)
                header = [h for h in (sheets.get(grade_sheet) or [[]])[0] if h is not None]
                base = {"file_name": path, "uploaded_at": modified, "sheet_names": names, "header": header}
                emitted = False
                for sheet, rows in sheets.items():
                    if not rows:
                        continue
                    positions = {header_to_column[h]: i for i, h in enumerate(rows[0]) if h in header_to_column}
                    for number, row in enumerate(rows[1:], start=1):
                        record = dict(base, first=not emitted, sheet_name=sheet, row_number=number)
                        for column in GRADE_COLUMNS:
                            i = positions.get(column)
                            record[column] = row[i] if i is not None and i < len(row) else None
                        out.append(record)
                        emitted = True
                if not emitted:
                    out.append(dict(base, first=True, sheet_name=None, row_number=None,
                                    **{c: None for c in GRADE_COLUMNS}))
            yield pd.DataFrame(out, columns=[f.split()[0] for f in DECODED_SCHEMA.split(", ")])

    return run


def read_grade_sheets(
    spark: SparkSession, path: str, decoder: Decoder = excel_decoder, glob: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Reads every workbook under `path` into (sheet_files, sheet_rows).

    file_id is a 64-bit hash of the file's path and modification time, the same on every read of that
    upload; uploaded_at is the modification time. Workbooks are decoded once: the decoded rows are written
    to the checkpoint folder and both tables read them from there.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path).select("path", "modificationTime", "content")
    decoded = files.mapInPandas(_decode_files(decoder), DECODED_SCHEMA).withColumn(
        "file_id", F.xxhash64("file_name", "uploaded_at")
    )
    decoded = materialize(decoded, "decoded-workbooks")
    sheet_files = decoded.filter("first").select("file_id", "file_name", "sheet_names", "header", "uploaded_at")
    sheet_rows = decoded.filter(F.col("sheet_name").isNotNull()).select(
        "file_id", "sheet_name", "row_number", *GRADE_COLUMNS
    )
    return sheet_files, sheet_rows
