"""Rows and cells of the first matching HTML table of each fetched page.

Pages are parsed where they are stored: ``mapInPandas`` runs the standard
library's ``html.parser`` over each Arrow batch of pages, one page at a time,
and emits one row per page with the table's rows as a nested array. Nothing
is shuffled before parsing; the parsed rows are far smaller than the HTML, so
any de-duplication or aggregation happens after this step. As Python objects
they are larger than it, so they are handed on after a few pages, however many
a batch holds.

Table rules, as browsers and lenient parsers apply them:

* the table is the first ``<table>`` whose class attribute holds the token;
* rows are its ``<tr>`` elements; cells are ``<td>`` elements (``<th>`` cells
  end an open cell but are not collected);
* an unclosed ``<td>``/``<th>`` ends at the next cell, row or ``</table>``,
  an unclosed ``<tr>`` at the next row or ``</table>``;
* tables nested inside it, and everything after it, are not read;
* cell text has tags removed, entities decoded, whitespace stripped.
"""

from __future__ import annotations

import re
import sys

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Executors run this module's parser; ship its code with each task so workers
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_TYPE = T.StructType(
    [T.StructField("row_pos", T.IntegerType(), True), T.StructField("cells", T.ArrayType(T.StringType(), True), True)]
)
ARROW_ROWS = pa.list_(pa.struct([("row_pos", pa.int32()), ("cells", pa.list_(pa.string()))]))
# Pages whose rows a task holds as Python objects at once.
PAGES_AT_ONCE = 16
# Nearly all tags of a list page are these, without attributes.
_PLAIN_START = re.compile("<([Tt][DdHhRr])>")
_PLAIN_END = re.compile("</([Tt][DdHhRr]|[Aa])>")


class _FirstTable(HTMLParser):
    """Collects the <tr>/<td> structure of the first table with a CSS class."""

    def __init__(self, css_class: str):
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.found = False
        self.done = False
        self.nested = 0
        self.rows: list[list[str]] = []
        self._row: list[str] | None = None
        self._cell: list[str] | None = None
        self._cell_is_td = False

    def updatepos(self, i: int, j: int) -> int:
        """Nobody asks for line numbers, and counting them takes a tenth of the time."""
        return j

    def parse_starttag(self, i: int) -> int:
        """Tags without attributes need no search for any."""
        plain = _PLAIN_START.match(self.rawdata, i)
        if plain is None:
            return super().parse_starttag(i)
        self.handle_starttag(plain[1].lower(), [])
        return plain.end()

    def parse_endtag(self, i: int) -> int:
        plain = None if self.cdata_elem else _PLAIN_END.match(self.rawdata, i)
        if plain is None:
            return super().parse_endtag(i)
        self.handle_endtag(plain[1].lower())
        return plain.end()

    def _close_cell(self) -> None:
        if self._cell is not None and self._row is not None and self._cell_is_td:
            self._row.append("".join(self._cell).strip())
        self._cell = None

    def _close_row(self) -> None:
        self._close_cell()
        if self._row is not None:
            self.rows.append(self._row)
        self._row = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if not self.found:
                classes = next((v for k, v in attrs if k == "class"), None) or ""
                self.found = self.css_class in classes.split()
            else:
                self.nested += 1
            return
        if not self.found or self.nested:
            return
        if tag == "tr":
            self._close_row()
            self._row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self._row is not None:
                self._cell = []
                self._cell_is_td = tag == "td"

    def handle_endtag(self, tag):
        if self.done or not self.found:
            return
        if tag == "table":
            if self.nested:
                self.nested -= 1
            else:
                self._close_row()
                self.done = True
        elif self.nested:
            return
        elif tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()

    def handle_data(self, data):
        if self.found and not self.done and not self.nested and self._cell is not None:
            self._cell.append(data)

    def finish(self) -> None:
        self.close()
        if self.found and not self.done:
            self._close_row()
            self.done = True


def first_table(html: str | None, css_class: str = "wikitable") -> tuple[bool, list[list[str]]]:
    """(has_table, rows) of the first table with the class; rows include the header row."""
    if html is None:
        return False, []
    parser = _FirstTable(css_class)
    parser.feed(html)
    parser.finish()
    return parser.found, parser.rows


def _parse_batches(batches: Iterator[pa.RecordBatch], html_col: str, css_class: str, skip_rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = [name for name in batch.schema.names if name != html_col]
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            pages = batch.slice(start, PAGES_AT_ONCE)
            texts = pages.column(html_col).cast(pa.string())
            tables = [first_table(html.as_py(), css_class) for html in texts]
            has_table = pa.array([found for found, _ in tables], pa.bool_())
            rows = [[{"row_pos": i, "cells": cells} for i, cells in enumerate(own[skip_rows:], 1)] for _, own in tables]
            columns = [*map(pages.column, kept), has_table, pa.array(rows, ARROW_ROWS)]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "has_table", "rows"])


def _parse_frames(frames: Iterator[pd.DataFrame], html_col: str, css_class: str, skip_rows: int) -> Iterator[pd.DataFrame]:
    few = (frame[i : i + PAGES_AT_ONCE] for frame in frames for i in range(0, len(frame), PAGES_AT_ONCE))
    batches = (pa.RecordBatch.from_pandas(pages, preserve_index=False) for pages in few)
    for parsed in _parse_batches(batches, html_col, css_class, skip_rows):
        yield parsed.to_pandas()


def parse_first_tables(
    pages: DataFrame, html_col: str = "html", css_class: str = "wikitable", skip_rows: int = 1
) -> DataFrame:
    """One row per input row: its other columns, ``has_table`` and ``rows``.

    ``rows`` is ARRAY<STRUCT<row_pos INT, cells ARRAY<STRING>>> with the table's
    rows after the first ``skip_rows`` (the header), numbered from 1.
    NULL html gives has_table false and no rows.
    """
    kept = [f for f in pages.schema.fields if f.name != html_col]
    # Times pass as numbers: pandas has them in local time, where an hour comes twice when clocks go back.
    times = [f.name for f in kept if f.dataType == T.TimestampType()]
    schema = T.StructType(
        [T.StructField(f.name, T.LongType(), f.nullable) if f.name in times else f for f in kept]
        + [
            T.StructField("has_table", T.BooleanType(), False),
            T.StructField("rows", T.ArrayType(ROW_TYPE, False), False),
        ]
    )
    # HTML passes as bytes: as text, one letter beyond Latin-1 makes a page take two to four bytes a character.
    plain = pages.withColumns({html_col: F.col(html_col).cast("binary")} | {c: F.unix_micros(c) for c in times})
    parsed = plain.mapInPandas(lambda it: _parse_frames(it, html_col, css_class, skip_rows), schema)
    return parsed.withColumns({c: F.timestamp_micros(c) for c in times})
