"""Text expressions against plain-Python statements of the same rules, on
random strings (seeded) drawn from the characters scraped text is made of."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from seamline.functions import text as T

PRICE_CHARS = list("0123456789.. $,")
SIZE_CHARS = list("0123456789cm/ Mx")


def _strings(chars, n, rng, max_len=14):
    return ["".join(rng.choice(chars) for _ in range(rng.randint(0, max_len))) for _ in range(n)]


def _py_price(s):
    try:
        return float(s.replace("$", ""))
    except ValueError:
        return None


def _py_size_number(s):
    m = re.search(r"(\d{3})cm", s)
    return int(m.group(1)) if m else None


def _py_size_model(s):
    m = re.search(r"\d+/\d+", s)
    return m.group(0) if m else None


def test_names(spark):
    expected = {"Slim Jeans": "slim_jeans", "  Skinny  Jeans\n": "skinny__jeans", "Relaxed__Fit ": "relaxed_fit",
                "Fréefit® SLIM": "fréefit®_slim", "": "", "a b\tc": "a_b\tc"}
    rows = spark.createDataFrame([(k,) for k in expected], "n string").select("n", T.normalize_name("n").alias("name")).collect()
    assert {r.n: r.name for r in rows} == expected


def test_text_rules_match_python(spark):
    rng = random.Random(11)
    prices = _strings(PRICE_CHARS, 300, rng, 8)
    sizes = _strings(SIZE_CHARS, 300, rng, 20)
    df = spark.createDataFrame(list(zip(prices, sizes)), "p string, s string")
    rows = df.select("p", "s", T.parse_price("p").alias("price"), T.size_number("s").alias("num"),
                     T.size_model("s").alias("model"),
                     T.is_digits("p").alias("digits")).collect()
    for r in rows:
        assert r.price == _py_price(r.p), repr(r.p)
        assert r.num == _py_size_number(r.s), repr(r.s)
        assert r.model == _py_size_model(r.s), repr(r.s)
        assert r.digits == bool(re.fullmatch(r"[0-9]+", r.p)), repr(r.p)


def test_stamp_rule_matches_python(spark):
    import datetime as dt
    rng = random.Random(5)
    stamps = []
    for _ in range(300):
        y, mo, d = rng.randint(2023, 2025), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, s = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
        text = f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}"
        stamps.append(rng.choice([text, text + " ", text[:10], text + "\n"]))
    df = spark.createDataFrame([(s,) for s in stamps], "t string")
    for r in df.select("t", T.parse_stamp("t").alias("ts")).collect():
        try:
            want = dt.datetime.strptime(r.t, "%Y-%m-%d %H:%M:%S") if re.fullmatch(
                r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", r.t) else None
        except ValueError:
            want = None
        assert r.ts == want, repr(r.t)
