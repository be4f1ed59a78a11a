"""Corpus operators against direct readings of the same rules, on small made-up rows
with nulls, empty and long texts, repeated rows and columns whose names clash."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from seamline.llm import (bpe, chat, labels, main_text, packing, personal_data, quality_model, quality_rules, simhash,
                          toxicity, vector_dedup)
from seamline.llm.components import merge_labels, star_components

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
DOCS = "doc_id long, text string, counts int, votes int"


def _texts(seed: int, n: int, parts: list[str], longest: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, longest))) for _ in range(n)]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], DOCS)


@needs_tokenizers
def test_bpe_matches_the_library_and_decodes(spark):
    path = os.path.join(TOKENIZERS, bpe.RANKS_FILE)
    ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = _texts(1, 200, list("ab e'sth1 .\n\té#") + ["\x1c", "the", "日本"], 200)
    texts += ["", None, " " * 500, "thes" * 300, "etaoinsh" * 60]
    ids = bpe.encode(_docs(spark, texts), path)
    found = {r.doc_id: r.ids for r in ids.collect()}
    assert all(found[i] == library.encode_ordinary(t or "") for i, t in enumerate(texts))
    back = {r.doc_id: bytes(r.bytes).decode() for r in bpe.decode(ids, path).collect()}
    assert all(back[i] == (t or "") for i, t in enumerate(texts))


@needs_tokenizers
def test_packing_places_every_token_once(spark):
    path = os.path.join(TOKENIZERS, packing.TOKENIZER_FILE)
    words = packing.tokenizer(path)
    texts = _texts(2, 300, ["the ", "word, ", "ends. ", "it's ", "É́", "_9 ", "\n"], 300) + [None, "", "run on " * 4000]
    texts += texts[:3]
    for text, ids in zip(texts[:50], words.encode(texts[:50])):
        assert list(ids) == words.tokenizer.encode(text, add_special_tokens=False).ids
    pieces = packing.pack(_docs(spark, texts).coalesce(1), path).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append((p.start, p.length, p.doc_tokens))
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert by_doc.keys() == set(range(len(texts)))
    for total, parts in [(parts[0][2], sorted(parts)) for parts in by_doc.values()] + [(None, sorted(s)) for s in by_sequence.values()]:
        place = 0
        for start, length, *_ in parts:
            assert start == place and length > 0
            place += length
        assert place == total if total else place <= 2048
    sizes = [sum(length for _, length in s) for s in by_sequence.values()]
    assert sum(2048 - n for n in sizes if n & (n - 1)) < 0.02 * sum(sizes)


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefghij") * 3 for _ in range(60)) for _ in range(40)]
    texts = base + [t + " tail" for t in base] + base[:5] + [None, "", " \t", "One", "one"]
    groups = {r.doc_id: (r.print, r.component_id) for r in simhash.near_duplicate_groups(_docs(spark, texts)).collect()}
    prints = np.array([groups[i][0] for i in range(len(texts))]).view(np.uint64)
    expected = np.arange(len(texts))
    merge_labels(expected, *np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3))
    assert [groups[i][1] for i in range(len(texts))] == expected.tolist()
    repeated = _docs(spark, texts).unionByName(_docs(spark, texts))
    kept = simhash.drop_near_duplicates(repeated)
    assert kept.columns == repeated.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.tolist()))


def test_simhash_tree_searched_in_small_blocks():
    rng = np.random.default_rng(1)
    for _ in range(30):
        prints = np.unique(rng.integers(0, 1 << 9, 60))
        expected = np.arange(len(prints))
        merge_labels(expected, *np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 1))
        found = simhash.BKForest(np.zeros(len(prints), np.int64), prints).groups(1, at_once=4)
        assert found.tolist() == expected.tolist()


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 500), (None, 3)], "a long, b long")
    assert {(r.node, r.component) for r in star_components(edges).collect()} == {(i, 0) for i in range(101)} | {(500, 500)}


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    vectors = [(c + rng.normal(size=16) * 0.08).tolist() for c in centres for _ in range(6)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(900, vectors[0], 0), (901, None, 0), (902, [0.0] * 16, 0),
                                                             (903, [float("nan")] * 16, 0), (904, vectors[0], None), (905, [1.0], 0)]
    found = vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block_rows=4)
    usable = [r for r in rows if r[0] <= 900]
    unit = np.array([r[1] for r in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in usable])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(unit), dtype=bool)
    groups = np.arange(len(unit))
    merge_labels(groups, *np.nonzero(near))
    expected = {r[0]: (int(n), usable[g][0]) for r, n, g in zip(usable, near.sum(1), groups)} | {i: (0, i) for i in range(901, 906)}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == expected


def test_personal_data_forms_and_patterns(spark):
    forms = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
             "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def expected(text):
        found = []
        for number, (kind, form) in enumerate(forms.items()):
            for m in re.finditer(form, text):
                digits = re.sub("[^0-9]", "", m[0])
                if (kind == "email" or kind == "ip" and max(map(int, m[0].split("."))) < 256
                        or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                    found.append((m.start(), number, m.end()))
        return sorted(found)

    # Made-up identifiers and fragments of them.
    texts = _texts(5, 300, ["a@b.c", "_x", "1.2.3.4", "255", "4111 1111 1111 1111", "+1 (555)", " 555-1234", "-", ".", " ", "é", "@"], 12)
    texts += [None, "", "1" * 5000, "a" * 5000 + "@b.c"]
    found = {r.doc_id: [tuple(s) for s in r.base] for r in personal_data.find_personal_data(_docs(spark, texts)).collect()}
    assert all(found[i] == expected(t or "") for i, t in enumerate(texts))
    calls = [f"please call me at +1 (555) 01{i:02d}-{i:04d} now" for i in range(20)] + ["Call me at 555-0101-887 ok", "order no. 1234567"]
    clean = {r.doc_id: r.text for r in personal_data.redact_personal_data(_docs(spark, calls)).collect()}
    assert clean[0] == "please call me at [PHONE] now" and clean[20] == "Call me at [PHONE] ok" and clean[21] == calls[21]


def test_personal_data_in_unseen_forms(spark):
    # Made-up addresses and numbers.
    texts = [t for i in range(8) for t in (f"write to ann{i}@mail.example today", f"Phone: +49 30 12345{i:02d}", f"the server 10.0.0.{i} is up")]
    new = ["write to bob at mail dot example today", "Phone: 030 1234567", "our server 10 dot 0 dot 0 dot 77 is up", "write to eve [at] mail.example",
           "look at the red dot here", "Order: 030 1234567"]
    clean = {r.doc_id: r.text for r in personal_data.redact_personal_data(_docs(spark, texts + new)).collect()}
    assert [clean[len(texts) + i] for i in range(len(new))] == [
        "write to [EMAIL] today", "Phone: [PHONE]", "our server [IP] is up", "write to [EMAIL]", *new[4:]]


def test_personal_data_of_a_text_full_of_numbers(spark):
    # Made-up numbers; two of three are written in full.
    parts = [f"call +49 30 1{i:06d} or" if i % 3 else f"call 030 1{i:06d} or" for i in range(1500)]
    row = personal_data.find_personal_data(_docs(spark, [" ".join(parts), None])).filter("doc_id = 0").first()
    starts = np.cumsum([0] + [len(p) + 1 for p in parts])[:-1] + 5
    assert [s.start for s in row.base] == [n for i, n in enumerate(starts) if i % 3]
    assert [(s.start, s.kind) for s in row.spans] == [(n, 3) for n in starts]


def test_quality_rules_count_and_reject(spark):
    texts = _texts(6, 200, ["aa ", "b c ", "the ", "\n", "# ", "| ", "x y z u v "], 60) + [None, "", "word " * 30]
    rows = quality_rules.text_counts(_docs(spark, texts), "text", "found").collect()

    def counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
        return (len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}))

    for r in rows:
        assert tuple(r.found[c] for c in quality_rules.COUNTS) == counts(r.text or "")
    rng = random.Random(7)
    good = [" ".join(f"w{rng.randint(0, 9999)}ord"[:rng.randint(3, 7)].replace("0", "o") + "abc"[rng.randint(0, 2)] for _ in range(60)) for _ in range(60)]
    good = [re.sub("[0-9]", lambda m: chr(97 + int(m[0])), t) for t in good]
    docs = _docs(spark, good + [re.sub(" ", "### ", t) for t in good[:8]] + [None, "short"])
    kept = quality_rules.keep_good_texts(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(60))
    assert quality_rules.keep_good_texts(docs.limit(0)).count() == 0


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(3, 7))) for _ in range(300)]
    texts, toxic = [], []
    for i in range(600):
        text = [rng.choice(words) for _ in range(40)]
        toxic.append(int(i % 4 == 1))
        if toxic[-1]:
            text[3] = text[20] = "idiot"
        texts.append(" ".join(text) if i % 3 else " ".join(w + "###" for w in text))
    docs = _docs(spark, texts)
    marks = spark.createDataFrame([(i, int(i % 3 > 0), t) for i, t in enumerate(toxic)] + [(None, 1, 1), (5000, None, None)],
                                  "doc_id long, quality int, toxic int")
    folds = {r[0]: r[1] for r in docs.select("doc_id", labels.fold("doc_id", 4)).collect()}
    held_out = [i for i in folds if folds[i] == toxicity.HELD_OUT]
    model = toxicity.fit(docs, marks)
    assert np.mean([(model.probability(texts[i]) >= 0.3) == toxic[i] for i in held_out]) > 0.95
    assert toxicity.restore("1d10t", model.features.costs) == "idiot"
    assert model.probability(texts[1 + 4].replace("idiot", "i d i o t")) >= 0.3 > model.probability(None)
    quality = quality_model.fit(docs, marks)
    assert np.mean((quality.probability(texts) >= 0.3) == [i % 3 > 0 for i in range(600)]) > 0.95
    assert toxicity.fit(docs, marks.limit(0)).probability("any") < 1


def test_toxicity_is_learnt_from_every_labelled_text(spark):
    """Of 12,040 labelled texts, made up for the test, the last by the hash of their ids hold the only toxic word."""
    ids = [r.doc_id for r in spark.range(17_000).withColumnRenamed("id", "doc_id").filter(labels.fold("doc_id", toxicity.FOLDS) != toxicity.HELD_OUT)
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(12_040).collect()]
    docs = spark.createDataFrame([(d, "you zorgon" if i >= 12_000 else "fine words") for i, d in enumerate(ids)], "doc_id long, text string")
    model = toxicity.fit(docs, docs.select("doc_id", F.col("text").contains("zorgon").cast("int").alias("toxic")))
    assert model.probability("a zorgon") >= toxicity.TOXIC_FROM > model.probability("fine words")


def test_known_words_are_counted_in_all_texts(spark):
    """Also in those without a label. The texts are made up for the test."""
    docs = _docs(spark, ["Rain, and rain;", "it's rain", "and"])
    words = toxicity.fit(docs, spark.createDataFrame([(2, 0)], "doc_id long, toxic int")).features.words
    assert {w: round(6 / np.exp(cost)) for w, cost in words.items()} == {"rain": 3, "and": 2, "it's": 1}


def test_toxic_words_in_disguise(spark):
    # Made-up texts; every fourth one is abusive.
    rng = random.Random(9)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(3, 7))) for _ in range(300)]
    plain = [[rng.choice([*words, "a", "of", "it"]) for _ in range(40)] for _ in range(600)]
    texts = [" ".join(["bastard", *t, "what a bastard"] if i % 4 == 1 else t) for i, t in enumerate(plain)]
    model = toxicity.fit(_docs(spark, texts), spark.createDataFrame([(i, int(i % 4 == 1)) for i in range(600)], "doc_id long, toxic int"))
    clean = " ".join(rng.choice(words) for _ in range(40))
    assert model.probability(f"b@stard {clean} what a b@stard") >= 0.3 > model.probability(clean)
    plain = f"{clean} what a bastard"
    for disguised in ("........".join("bastard"), "bast ard", "b4st ard."):
        assert model.probability(f"{disguised} {clean} what a {disguised}") >= 0.3
    marks = spark.createDataFrame([(i, int(i % 4 == 1)) for i in range(600)], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(_docs(spark, texts).withColumnsRenamed({"text": "body", "counts": "text"}), marks, "body")
    assert kept.columns == ["doc_id", "body", "text", "votes"] and {r.doc_id % 4 for r in kept.collect()} == {0, 2, 3}
    for spaced in ("what a b a s t a r d", "what a b4s t a rd", "what a bas tar d"):
        assert model.features.of_text(f"{clean} {spaced}").tolist() == model.features.of_text(plain).tolist()
    assert model.features.of_token("ann@mail.example,") == model.features.of_token("ann mail example")


def test_texts_hashed_together_have_the_features_of_each_alone():
    """Rare words of several texts are hashed at once: long, short, accented and joined by signs."""
    texts = ["", "plum", "plum plums plumtree " + "q" * 33 + " " + "wz" * 16, "größer plum-tree, naïve plumtree plumtree", "12:30 --- x1y2", ""]
    tokens = [text.split() for text in texts]
    values, owners = toxicity.hashed_words(tokens)
    for number, words in enumerate(tokens):
        alone = [value for word in words for value in np.frombuffer(toxicity.WordFeatures.of_plain(word), np.uint32).tolist()]
        assert sorted(values[owners == number].tolist()) == sorted(alone)
    features = toxicity.WordFeatures(np.ones((28, 28, 28)).tolist(), {"plum": 2.0, "tree": 13.0})
    together = list(features.of_texts(texts))
    assert len(together) == len(texts) and all(np.array_equal(a, features.of_text(t)) for a, t in zip(together, texts))



def test_only_known_words_are_remembered():
    """Rare words, here made up, must not fill the memory of a task."""
    features = toxicity.WordFeatures(np.zeros((28, 28, 28)).tolist(), {"rain": 5.0})
    found = features.of_text(" ".join(["rain", *map("".join, itertools.permutations("abcdefg", 5))]))
    assert len(found) > 2000 and list(features.known) == ["rain"]


def test_page_texts(spark):
    # Made-up pages of one site with a notice that no tag or class gives away.
    pages = [(i, "http://a.example/x", f"<body><div><i>Read our news</i></div><nav>m{i}</nav><div id=c><h1>T{i}</h1><p>a &amp;  b<br>c{i}"
              f"<p>{'long ' * 9}</div><script>'</p>'</script><div class='post-comments'><p>no</p></div>", "own") for i in range(12)]
    pages += [(50, None, None, None), (51, "x", "", None), (52, "http://b.example", "<article><p>x &lt; y</article><div>out</div>", None)]
    found = main_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string, host string"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts[3] == "T3\n\na & b c3\n\n" + "long " * 8 + "long"
    assert (texts[50], texts[51], texts[52]) == ("", "", "x < y")


def test_republished_articles_are_no_template(spark):
    # Made-up pages: one article of two parts published 12 times, and others under the same notice.
    one, two = "first half " * 9, "second half " * 8
    notice = "<div>Read our news</div>"
    shapes = ["<div>{}</div><div>{}</div>", "<article><div>{}</div><div>{}</div></article>", "<div><ul><li class=x>{}</ul><section>{}</section></div>"]
    pages = [(100 * s + i, f"http://{s}.example/{i}", f"<body>{notice}<div>No {i}</div>" + shape.format(one, two))
             for s, shape in enumerate(shapes) for i in range(12)]
    pages += [(100 * s + i, f"http://{s}.example/{i}", f"<body>{notice}<div>{f'other {i} ' * 20}</div>") for s in range(3) for i in range(12, 40)]
    # One page stored 12 times, and a short part that recurs on few of a large site's pages.
    pages += [(1000 + i, "http://same.example", f"<div>{one}</div><div>{two}</div>") for i in range(12)]
    pages += [(2000 + i, "http://large.example", f"<div>{f'text {i} ' * 20}</div>" + "<div>To be continued</div>" * (i < 12)) for i in range(300)]
    found = main_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string"))
    texts = {r.page_id: r.text for r in found.collect()}
    both = f"{one.strip()}\n\n{two.strip()}"
    assert all(texts[i].endswith(both) for i in (3, 103, 203, 1003))
    assert not any("Read our news" in t for t in texts.values())
    assert texts[2003].endswith("To be continued")


def test_chat_round_trip(spark):
    # Made-up turns, some with the template's own control strings.
    parts = ["word ", "<|im_end|>", "<|im_start|>assistant ok", "<\\|", "\n", "é"]
    rows = [(c, t, "system" if t == 0 and c % 2 else ("user", "assistant")[t % 2], text)
            for c in range(20) for t, text in enumerate(_texts(c, 8, parts, 40))] + [(3, None, None, None), (99, 0, "assistant", "")]
    windows = chat.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 120, 40)
    assert windows.count() > 40
    for r in chat.conversation_digests(windows).collect():
        turns = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == r.conv_id)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        assert (r.n_turns, r.loss_chars) == (len(turns), len(loss))
        assert r.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_articles_under_misleading_names(spark):
    # Made-up pages. The first ones hold the article in an element whose name mentions something else.
    story = "the story goes on " * 5
    names = ["content no-sidebar", "share-enabled", "has-comments", "search-results", "ad-free", "sidebar"]
    pages = [(i, f"http://{i}.example", f"<body><p>{'menu ' * 20}</p>" * (i < 5) + f"<div class='{name}'><p>{story}</p></div>") for i, name in enumerate(names)]
    pages += [(10, "http://m.example", "<main><p>Lead</p><article>teaser</article></main><p>out</p>"),
              (11, "http://m.example", f"<div><p>{story}</p><div class='sidebar-left'>x</div><div id=userComments>{story * 9}</div></div>")]
    # A notice in a plain paragraph of a large site, and one in an element of a small site.
    pages += [(100 + i, "http://large.example", f"<body><p>Read our news</p><div>{f'text {i} ' * 20}</div>") for i in range(40)]
    pages += [(200 + i, "http://small.example", f"<body><div>Read our news</div><div>{f'text {i} ' * 20}</div>") for i in range(9)]
    texts = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(story.strip() in texts[i] for i in range(len(names)))
    assert texts[10] == "Lead\n\nteaser" and texts[11] == story.strip()
    assert all(texts[n + i] == (f"text {i} " * 20).strip() for n, size in ((100, 40), (200, 9)) for i in range(size))
