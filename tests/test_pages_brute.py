"""Schedule extraction on the landed pages against an independent reading.

The reading below uses regular expressions instead of an HTML parser: it
finds the schedule table, splits its head and body into rows and cells,
and applies the same row rules.  Both must give the same records.
"""

import html
import os
import re

import pyarrow.parquet as pq
import pytest

from matchframe.sources import pages

TABLE = re.compile(r"<table\b([^>]*)>(.*?)</table>", re.S | re.I)
ROW = re.compile(r"<tr\b([^>]*)>(.*?)(?=<tr\b|</tbody>|</thead>|</table>|$)", re.S | re.I)
CELL = re.compile(r"<t[hd]\b[^>]*>(.*?)(?=<t[hd]\b|</tr>|$)", re.S | re.I)
TAG = re.compile(r"<[^>]+>")
ATTR = re.compile(r'(\w+)="([^"]*)"')


def text(fragment):
    return html.unescape(TAG.sub("", fragment)).strip()


def brute_records(page):
    tables = [(dict(ATTR.findall(a)), body) for a, body in TABLE.findall(page or "")]
    chosen = next((t for t in tables if re.search(r"sched_\d{4}-\d{4}", t[0].get("id", ""))), None)
    if chosen is None:
        chosen = next((t for t in tables if "stats_table" in t[0].get("class", "").split()), None)
    if chosen is None:
        return []
    body = chosen[1]
    head = re.search(r"<thead\b[^>]*>(.*?)</thead>", body, re.S | re.I)
    rows = re.search(r"<tbody\b[^>]*>(.*?)</tbody>", body, re.S | re.I)
    if not head or not rows:
        return []
    headers = [text(c) for _, r in ROW.findall(head.group(1)) for c in CELL.findall(r)]
    out = []
    for row_no, (attrs, r) in enumerate(ROW.findall(rows.group(1))):
        classes = dict(ATTR.findall(attrs)).get("class", "")
        cells = [text(c) for c in CELL.findall(r)]
        if any(k in classes for k in ("spacer", "thead", "partial_table")) or len(cells) < 5:
            continue
        record = dict(zip(headers, cells))
        if "–" in record.get("Score", ""):
            out.append((row_no, record))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_extraction_matches_independent_reading(folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "results_pages.parquet")
    table = pq.read_table(path, columns=["page_id", "html"]).to_pylist()
    total = 0
    for row in table:
        got = pages.schedule_records(row["html"])
        assert got == brute_records(row["html"]), row["page_id"]
        total += len(got)
    assert total > 100
