"""Results pages: schedule-table extraction and typed results rows.

Extraction is the one step that needs Python on the executors: each
partition of the pages table streams through ``mapInArrow`` with the
standard-library HTML parser, emitting one header -> cell record per kept
schedule row.  Everything after that (header drift, scores, attendance,
dates, team names) is built-in column expressions.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions import parsing
from matchframe.session import spread
from matchframe.sources import aliases as alias_ops

SCHEDULE_ID = re.compile(r"sched_\d{4}-\d{4}")
SKIP_ROW_CLASSES = ("spacer", "thead", "partial_table")
MIN_CELLS = 5
EN_DASH = "–"

RECORD_SCHEMA = ("page_id bigint, season int, league string, fetched_at timestamp, "
                 "row_no int, record map<string,string>")


_ATTRIBUTES = r"""(?:\s++[a-z_:][\w:.-]*+(?:=(?:"[^"]*"|'[^']*'|[^\s"'<>=`]++(?=[\s>])))?)*+"""
# Text and the plain tag, comment or document type after it.
_PIECE = re.compile(rf"([^<]*)<(?:(/?)([a-z][\w:-]*+)({_ATTRIBUTES})\s*+(/?)>"
                    r"|!--(?!-?>)(?:[^-]|-(?!-))*+-->|!doctype\s[^<>]*>)", re.A | re.I)
# A cell that holds only text.
_CELL = re.compile(rf"[^<]*<t[dh]{_ATTRIBUTES}\s*+>([^<]*)</t[dh]\s*+>", re.A | re.I)
_CELLS = re.compile(f"(?:{_CELL.pattern.replace('([^<]*)', '[^<]*')})+", re.A | re.I)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:=(?:"([^"]*)"|'([^']*)'|(\S+)))?""", re.A)
_SCRIPT_END = {tag: re.compile(rf"</\s*{tag}\s*>", re.I) for tag in ("script", "style")}
_TABLE_TAGS = frozenset(("table", "thead", "tbody", "tr", "td", "th"))


class _Table:
    __slots__ = ("id", "classes", "has_thead", "has_tbody", "headers", "rows")

    def __init__(self, attrs: dict):
        self.id = attrs.get("id") or ""
        self.classes = (attrs.get("class") or "").split()
        self.has_thead = False
        self.has_tbody = False
        self.headers: list[str] = []
        self.rows: list[tuple[list[str], list[str]]] = []


class _ScheduleScan(HTMLParser):
    """Collects every table's header cells and body rows in one pass."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[_Table] = []
        self._stack: list[_Table] = []
        self._section: list[str | None] = []
        self._row: list[str] | None = None
        self._row_classes: list[str] = []
        self._cell: list[str] | None = None

    def read(self, html: str) -> None:
        """Scan a whole page.

        Plain markup goes straight to the handlers below, which is many times
        faster; from the first piece that isn't plain, the parser takes over.
        """
        at = 0
        while piece := _PIECE.match(html, at):
            text, closing, tag, attributes, empty = piece.groups()
            if text and self._cell is not None:
                self._cell.append(unescape(text))
            at = piece.end()
            if tag is None:
                continue
            tag = tag.lower()
            if closing:
                if attributes or empty:
                    at = piece.end(1)
                    break
                if tag in _TABLE_TAGS:
                    self.handle_endtag(tag)
            elif tag in _TABLE_TAGS:
                self.handle_starttag(tag, [(k.lower(), unescape(a or b or c)) for k, a, b, c in _ATTRIBUTE.findall(attributes)]
                                     if attributes and tag in ("table", "tr") else ())
                if empty:
                    self.handle_endtag(tag)
                elif tag == "tr" and self._row is not None and (cells := _CELLS.match(html, at)):
                    self._row.extend([unescape(cell).strip() for cell in _CELL.findall(html, at, cells.end())])
                    at = cells.end()
            elif tag in _SCRIPT_END and not empty:
                end = _SCRIPT_END[tag].search(html, at)
                if end is None:
                    at = piece.end(1)
                    break
                self.handle_data(html[at:end.start()])
                at = end.end()
        self.feed(html[at:])
        self.close()

    def _close_cell(self):
        if self._cell is not None and self._row is not None:
            self._row.append("".join(self._cell).strip())
        self._cell = None

    def _close_row(self):
        self._close_cell()
        if self._row is not None and self._stack:
            table, section = self._stack[-1], self._section[-1]
            if section == "thead":
                table.headers.extend(self._row)
            elif section == "tbody":
                table.rows.append((self._row_classes, self._row))
        self._row = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._close_row()
            table = _Table(dict(attrs))
            self.tables.append(table)
            self._stack.append(table)
            self._section.append(None)
        elif not self._stack:
            return
        elif tag in ("thead", "tbody"):
            self._close_row()
            table = self._stack[-1]
            if tag == "thead":
                table.has_thead = True
            else:
                table.has_tbody = True
            self._section[-1] = tag
        elif tag == "tr":
            self._close_row()
            self._row = []
            self._row_classes = (dict(attrs).get("class") or "").split()
        elif tag in ("td", "th"):
            self._close_cell()
            if self._row is not None:
                self._cell = []

    def handle_endtag(self, tag):
        if not self._stack:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag in ("thead", "tbody"):
            self._close_row()
            self._section[-1] = None
        elif tag == "table":
            self._close_row()
            self._stack.pop()
            self._section.pop()

    def parse_marked_section(self, i, report=1):
        """Browsers take such a section for a comment."""
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)


def schedule_table(html: str | None):
    """The page's schedule table, or None without a complete one."""
    if not html:
        return None
    scan = _ScheduleScan()
    scan.read(html)
    table = next((t for t in scan.tables if SCHEDULE_ID.search(t.id)), None)
    if table is None:
        table = next((t for t in scan.tables if "stats_table" in t.classes), None)
    return table if table is not None and table.has_thead and table.has_tbody else None


def schedule_records(html: str | None) -> list[tuple[int, dict[str, str]]]:
    """(row_no, record) of the kept rows of a page's schedule table."""
    table = schedule_table(html)
    return _kept_rows(table) if table else []


def _kept_rows(table) -> list[tuple[int, dict[str, str]]]:
    out = []
    for row_no, (classes, cells) in enumerate(table.rows):
        if any(skip in c for c in classes for skip in SKIP_ROW_CLASSES):
            continue
        if len(cells) < MIN_CELLS:
            continue
        record: dict[str, str] = {}
        for header, cell in zip(table.headers, cells):
            record[header] = cell
        if EN_DASH in record.get("Score", ""):
            out.append((row_no, record))
    return out


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), PAGES_PER_OUTPUT):
            part = batch.slice(start, PAGES_PER_OUTPUT)
            page, rows, sizes, headers, cells = [], [], [0], [], []
            for i, html in enumerate(part.column("html")):
                # A page without a complete schedule table gives one row without a record.
                table = schedule_table(html.as_py())
                for row_no, record in _kept_rows(table) if table else [(None, {})]:
                    page.append(i)
                    rows.append(row_no)
                    headers.extend(record)
                    cells.extend(record.values())
                    sizes.append(len(headers))
            rows = pa.array(rows, pa.int32())
            # A null offset makes the record null.
            offsets = pa.array(sizes, pa.int32(), mask=np.append(rows.is_null().to_numpy(zero_copy_only=False), False))
            given = part.select(["page_id", "season", "league", "fetched_at"]).take(pa.array(page, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*given.columns, rows, pa.MapArray.from_arrays(offsets, pa.array(headers, pa.string()), pa.array(cells, pa.string()))],
                [*given.schema.names, "row_no", "record"])


# Pages can be several MB each; Arrow batches of this many pages keep a
# Python worker's memory bounded whatever the session default is.
PAGES_PER_BATCH = 64
PAGES_PER_OUTPUT = 8
_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _bound_batches(spark) -> None:
    current = int(spark.conf.get(_BATCH_CONF, "10000"))
    if current <= 0 or current > PAGES_PER_BATCH:
        spark.conf.set(_BATCH_CONF, str(PAGES_PER_BATCH))


def html_fixture_rows(pages: DataFrame) -> DataFrame:
    """Pages -> (page_id, season, league, fetched_at, row_no, record)."""
    return extracted(pages).where("record is not null")


def extracted(pages: DataFrame) -> DataFrame:
    """The pages' records, and a row without a record for each page that has no complete schedule table.

    Pages are independent, so extraction is a per-partition step that
    scales with the number of executors.  A pages table that scans into
    fewer partitions than there are cores (a few large row groups) is first
    spread round-robin, so the Python parsing uses every core.
    """
    _bound_batches(pages.sparkSession)
    # The parser travels with the task, so executors need no copy of this
    # package to run it.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return spread(pages).select(F.col("page_id").cast("bigint"), F.col("season").cast("int"), "league",
                                F.col("fetched_at").cast("timestamp"), "html").mapInArrow(_extract, RECORD_SCHEMA)


# Standard result fields and the header names that may carry them, tried
# in order against the lower-cased header text.
HEADER_CANDIDATES = {
    "date": ("date",),
    "home": ("home", "squad_home"),
    "score": ("score",),
    "away": ("away", "squad_away"),
    "attendance": ("attendance", "attend"),
    "venue": ("venue",),
    "referee": ("referee", "ref"),
    "wk": ("wk", "week", "matchweek"),
}


def header_resolve(records: DataFrame) -> DataFrame:
    """Add the standard fields, each from the first candidate header present."""
    def value(header: str) -> Column:
        return F.get(F.map_values("record"), F.array_position("__headers", header).cast("int") - 1)
    return (records.withColumn("__headers", F.transform(F.map_keys("record"), F.lower))
            .withColumns({k: F.coalesce(*map(value, v)) for k, v in HEADER_CANDIDATES.items()}).drop("__headers"))


def html_results(records: DataFrame, aliases: DataFrame, source: str = "site") -> DataFrame:
    """Typed results rows from page records; rows with a bad date drop."""
    fields = header_resolve(records)
    home_goals, away_goals = parsing.score_goals(F.col("score"))
    typed = fields.select(
        "page_id", "row_no", "league", "fetched_at",
        parsing.page_date(F.col("date")).alias("date"),
        F.col("home").alias("home_team"), F.col("away").alias("away_team"),
        home_goals.alias("home_goals"), away_goals.alias("away_goals"),
        F.col("venue").alias("venue"),
        parsing.attendance(F.col("attendance")).alias("attendance"),
        F.col("wk").alias("matchweek"), F.col("referee").alias("referee"),
        F.col("season").cast("int").alias("season"))
    typed = typed.filter(F.col("date").isNotNull())
    return alias_ops.normalize(typed, ["home_team", "away_team"], aliases, source)


RESULT_COLUMNS = ("page_id", "row_no", "date", "home_team", "away_team", "home_goals",
                  "away_goals", "venue", "attendance", "matchweek", "referee", "season")


def latest_fetch(results: DataFrame) -> DataFrame:
    """Rows of the latest fetch per (league, season), one per match key."""
    latest = results.groupBy("league", "season").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    rows = results.join(latest.select("page_id"), "page_id")
    return (rows.groupBy("date", "home_team", "away_team")
            .agg(F.min_by(F.struct(*[c for c in rows.columns if c not in
                                     ("date", "home_team", "away_team")]), "row_no").alias("r"))
            .select("date", "home_team", "away_team", "r.*"))
