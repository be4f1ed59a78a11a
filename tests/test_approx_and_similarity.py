"""Approximate aggregates within their stated bounds, and near-duplicate pages
and colour families against brute-force computations."""

from __future__ import annotations

import itertools

from seamline.functions import html as H
from seamline.plans import graphs, market, similarity
from seamline.schemas import CRAWL_PAGES
from seamline.sources.tables import catalog_history, crawl_pages


def test_approx_median_rank_bound(spark, sf_small):
    got = {(r.product_category, r.fit): (r.n_priced, r.approx_median)
           for r in market.approx_median_price(spark, sf_small).collect()}
    prices = {}
    for r in catalog_history(spark, sf_small).distinct().collect():
        if r.product_price is not None:
            prices.setdefault((r.product_category, r.fit), []).append(r.product_price)
    for key, (n, approx) in got.items():
        ps = sorted(prices.get(key, []))
        assert n == len(ps)
        if not ps:
            assert approx is None
            continue
        slack = max(1, int(0.01 * n))
        middle = (n + 1) / 2
        ranks = [i + 1 for i, p in enumerate(ps) if p == approx]
        assert ranks and any(abs(rk - middle) <= slack + 0.5 for rk in ranks), (key, approx)


def test_approx_distinct_bounds(spark, sf_small):
    exact = {}
    for r in catalog_history(spark, sf_small).collect():
        e = exact.setdefault(r.product_category, [0, set(), set()])
        e[0] += 1
        e[1].add(r.product_id)
        e[2].add(r.style_id)
    for r in market.approx_distinct_styles(spark, sf_small).collect():
        n, products, styles = exact[r.product_category]
        assert r.n_rows == n
        for est, true in ((r.approx_products, len(products)), (r.approx_styles, len(styles))):
            assert est == true if true < 100 else abs(est - true) <= 0.05 * true


def _visible_words(page_html: str) -> list[str]:
    text = H.text_of(H.parse(page_html))
    return text.lower().split()


def _shingles(words, k=3):
    if len(words) < k:
        return {" ".join(words)} if words else set()
    return {" ".join(words[i:i + k]) for i in range(len(words) - k + 1)}


def test_near_duplicates_against_brute_force(spark, sf_small):
    pages = [r for r in crawl_pages(spark, sf_small).collect()
             if r.http_status == 200 and r.html is not None and "/productpage." in r.url]
    sets = {p.page_id: _shingles(_visible_words(p.html)) for p in pages}
    exact = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        u = sets[a] | sets[b]
        if u:
            exact[(a, b)] = len(sets[a] & sets[b]) / len(u)
    got = {(r.page_a, r.page_b): r.similarity
           for r in similarity.near_duplicate_pages(spark, sf_small).collect()}
    for pair, sim in exact.items():
        if sim >= 0.95:
            assert pair in got, (pair, sim)
    for pair, sim in got.items():
        assert exact[pair] >= 0.8 and abs(exact[pair] - sim) <= 0.05, (pair, sim, exact[pair])


def test_variant_components_against_union_find(spark, sf_small):
    edges = [(r.src, r.dst) for r in graphs.swatch_edges(spark, sf_small).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = {}
    for members in groups.values():
        styles = {m[:-3] for m in members}
        for m in members:
            want[m] = (min(members), len(members), len(styles) == 1)
    got = {r.product_id: (r.component_id, r.component_size, r.same_style)
           for r in graphs.variant_components(spark, sf_small).collect()}
    assert got == want


def test_pages_are_not_sent_whole_to_be_compared(spark, workdir):
    """Pages made up for the test: two copies, one with another last word, and a long one."""
    words = [f"w{i}" for i in range(200)]
    texts = {3: words, 1: words, 2: [*words[:-1], "other"], 4: [f"x{i}" for i in range(20_000)]}
    pages = [(i, 1, f"https://shop/productpage.{i}.html", "product", 200, None, f"<p>{' '.join(t)}</p>") for i, t in texts.items()]
    spark.createDataFrame(pages, CRAWL_PAGES).write.parquet(f"{workdir}/crawl_pages.parquet")
    found = similarity.near_duplicate_pages(spark, workdir)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    near = 197 / 199
    assert sorted(map(tuple, found.collect())) == [(1, 2, near), (1, 3, 1.0), (2, 3, near)]
