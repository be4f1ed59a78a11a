"""Jobs go on when single pages, prices or texts are malformed. All rows are made up."""

from __future__ import annotations

from seamline.functions.html import parse, text_of
from seamline.operators.graph import bfs_depth, connected_components
from seamline.sources import csv_snapshots as cs
from seamline.sources.tables import catalog_history


def test_unknown_marked_section_is_skipped():
    assert text_of(parse("<p>a<![foo[bar]]>b</p><p>c</p>")).replace("]", "") == "abc"


def test_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(70)], "src long, dst long")
    assert {r.component for r in connected_components(edges).collect()} == {0}
    links = spark.createDataFrame([(1, str(i), str(i + 1)) for i in range(66)], "run_id int, src string, dst string")
    starts = spark.createDataFrame([(1, "0")], "run_id int, url string")
    assert bfs_depth(starts, links, ["run_id"]).agg({"depth": "max"}).first()[0] == 66


def test_csv_keeps_line_breaks_quotes_and_empty_texts(spark, sf_tiny, workdir):
    rows = catalog_history(spark, sf_tiny).limit(4).collect()
    texts = ["two\nlines", 'a "quoted" one, too', "", None]
    given = spark.createDataFrame([r.asDict() | {"sustainable": t} for r, t in zip(rows, texts)], catalog_history(spark, sf_tiny).schema)
    cs.export_snapshot_csv(given, f"{workdir}/out")
    back = cs.load_lines(cs.read_exported_lines(spark, f"{workdir}/out"))
    assert sorted((r.sustainable for r in back.collect()), key=str) == sorted(texts, key=str)
