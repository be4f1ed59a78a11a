"""Catalog table appends, snapshot replacement and compaction; CSV export
round trip and loading of exported lines checked against Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

from pyspark.sql import functions as F
from seamline.sources import csv_snapshots as cs
from seamline.sources.tables import catalog_history, snapshot_csv


def _bag(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_csv_round_trip(spark, data_root, workdir):
    hist = catalog_history(spark, os.path.join(data_root, "odd"))
    out = os.path.join(workdir, "csv")
    exported = cs.export_snapshot_csv(hist, out)
    files = [d for d in os.listdir(out) if d.startswith("snapshot=")]
    assert len(files) == hist.select("scrapy_datetime").distinct().count()
    for d in files:
        assert len([f for f in os.listdir(os.path.join(out, d)) if f.endswith(".txt")]) == 1
    back = cs.load_lines(cs.read_exported_lines(spark, out))
    assert _bag(back, cs.CSV_COLUMNS) == _bag(hist, cs.CSV_COLUMNS)
    idx = exported.groupBy("scrapy_datetime").agg(F.min("row_index"), F.max("row_index"),
                                                  F.count(F.lit(1))).collect()
    assert all(r[1] == 0 and r[2] == r[3] - 1 for r in idx)


_INT = re.compile(r"^[+-]?\d+$")


def _python_kind(line: str):
    clean = line[1:] if line.startswith("\ufeff") else line
    clean = clean[:-1] if clean.endswith("\r") else clean
    if clean == cs.HEADER:
        return "header", None
    if clean == "":
        return "blank", None
    fields = next(csv.reader([clean]))
    if len(fields) != 16:
        return "bad", None
    vals = dict(zip(["row_index"] + cs.CSV_COLUMNS, fields))
    out = {}
    for k in cs.CSV_COLUMNS:
        v = vals[k]
        if v == "":
            out[k] = None
        elif k in ("product_id", "style_id", "color_id", "size_number"):
            if not _INT.match(v):
                return "bad", None
            out[k] = int(v)
        elif k in ("product_price", "cotton", "polyester", "elastane", "elasterell"):
            try:
                out[k] = float(v)
            except ValueError:
                return "bad", None
        elif k == "scrapy_datetime":
            try:
                out[k] = dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                return "bad", None
        else:
            out[k] = v
    return "good", out


def test_load_lines_matches_python_csv(spark, data_root):
    lines = snapshot_csv(spark, os.path.join(data_root, "odd"))
    want_good, counts = {}, {}
    for r in lines.collect():
        kind, vals = _python_kind(r.line)
        counts.setdefault(r.file_name, {"header": 0, "blank": 0, "good": 0, "bad": 0})
        counts[r.file_name][kind] += 1
        if kind == "good":
            want_good[(r.file_name, r.line_no)] = tuple(vals[k] for k in cs.CSV_COLUMNS)
    got = {(r.file_name, r.line_no): tuple(r)[2:]
           for r in cs.load_lines(lines).collect()}
    assert got.keys() == want_good.keys()
    for k, v in want_good.items():
        assert got[k] == v, (k, got[k], v)
    report = {r.file_name: r for r in cs.csv_quarantine_report(
        spark, os.path.join(data_root, "odd")).collect()}
    for f, c in counts.items():
        r = report[f]
        assert (r.n_headers, r.n_blank, r.n_good, r.n_bad) == (
            c["header"], c["blank"], c["good"], c["bad"])
        assert r.n_lines == sum(c.values())
