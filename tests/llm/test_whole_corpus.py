"""Operators whose results depend on the whole corpus, against plain Python over made-up rows:
nulls, empty and long texts, repeated rows, clashing columns and empty tables among them."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from seamline.llm import repeated_passages, token_alignment, vector_codes

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
DOCS = "doc_id long, text string, bucket int, block int, ids int"


def write_docs(spark, folder, texts):
    rows = [(i, t, 1, 2, 3) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).repartition(3, "doc_id").write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def covered(widths):
    """The byte range of each token."""
    ends = np.cumsum(widths).tolist()
    return list(zip([0, *ends], ends))


@needs_tokenizers
def test_alignment_matches_all_overlaps(spark, tmp_path):
    rng = random.Random(1)
    parts = ["the ", "unlikely ", "é", "日本", "\n", "  ", "don't ", "1234", "<|endoftext|>", "</s>", "\x1c", "\t", "."]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(60)] + [None, "", " ", "a▁b", "long " * 3000]
    texts += texts[:5]
    first = Tokenizer.from_file(os.path.join(TOKENIZERS, token_alignment.BYTE_TOKENIZER_FILE))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, token_alignment.PIECE_TOKENIZER_FILE))
    expected, counts = {}, Counter()
    for i, text in enumerate(texts):
        if not text or "▁" in text:
            expected[i] = (0, 0, 0, [], "")
            continue
        a, b = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)
        # Each character of a byte-level token stands for one byte.
        at_a = covered([len(first.id_to_token(t)) for t in a])
        at_b = covered([1 if second.is_byte(t) else len(second.id_to_piece(t).replace("▁", " ").encode()) for t in b])
        links = [(x, y) for x, (s, e) in zip(a, at_a) for y, (u, v) in zip(b, at_b) if s < v and u < e] if len(a) < 500 else [
            pair for pair in zip(a, b)]
        ends = sorted({e for _, e in at_a} & {e for _, e in at_b})
        groups = [",".join(str(x) for x, (_, e) in zip(a, at_a) if low < e <= high) + "|"
                  + ",".join(str(y) for y, (_, e) in zip(b, at_b) if low < e <= high)
                  for low, high in zip([0, *ends], ends)] if len(a) < 500 else [f"{x}|{y}" for x, y in zip(a, b)]
        expected[i] = (len(a), len(b), len(ends), links, hashlib.sha256(";".join(groups).encode()).hexdigest())
        counts.update(set(links))
    best = {x: max(n for (own, _), n in counts.items() if own == x) for x, _ in counts}
    folder = write_docs(spark, tmp_path, texts)
    found = token_alignment.aligned_documents(spark, folder)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    paths = [os.path.join(TOKENIZERS, f) for f in (token_alignment.BYTE_TOKENIZER_FILE, token_alignment.PIECE_TOKENIZER_FILE)]
    # Small blocks and few runs at a time give the same.
    small = token_alignment.align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), *paths, buckets=7, block_pairs=300, fan_in=2)
    for result in (found, small):
        assert {r.doc_id: tuple(r)[1:] for r in result.collect()} == {
            i: (a, b, groups, len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links), digest)
            for i, (a, b, groups, links, digest) in expected.items()}
    assert token_alignment.align_tokens(spark.createDataFrame([], DOCS), *paths).count() == 0


def without_repeats(texts):
    """Words, number of removed ones and those left, straight from the definition."""
    seen, found = set(), []
    for text in texts:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        kept = [w for i, w in enumerate(words) if i not in gone]
        found.append((len(words), len(gone), hashlib.sha256(b" ".join(kept)).hexdigest()))
    return found


def test_repeated_passages_match_the_definition(spark, tmp_path, monkeypatch):
    rng = random.Random(2)
    word = lambda: rng.choice(["a", "b", "é", "long-word-that-differs-inside-" + rng.choice("xy") + "-only", "Zz", "\x1c", "0"])
    passages = [[word() for _ in range(rng.randint(15, 60))] for _ in range(6)]
    texts = []
    for _ in range(150):
        words = []
        while len(words) < rng.randint(5, 200):
            words += rng.choice(passages) if rng.random() < 0.4 else [word() for _ in range(rng.randint(1, 30))]
        texts.append("".join(w + rng.choice([" ", "\n", "  ", "\t"]) for w in words))
    texts += [None, "", " \n", "same " * 300, "same " * 19, "x y " * 2000, *texts[:10]]
    folder = write_docs(spark, tmp_path, texts)
    expected = dict(enumerate(without_repeats(texts)))
    for block_bytes in (8_000_000, 2_000):
        monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block_bytes)
        found = repeated_passages.documents_without_repeats(spark, folder)
        assert found.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
        assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0


def test_repeated_rows_and_shared_ids(spark):
    text, other = " ".join(f"w{i}" for i in range(30)), " ".join(f"v{i}" for i in range(25))
    rows = [(1, text), (1, text), (1, other), (2, f"new {text}"), (None, other)]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert sorted((r.doc_id or 99, r.n_words, r.n_removed) for r in found) == [(1, 25, 0), (1, 30, 0), (1, 30, 0), (2, 31, 30), (99, 25, 25)]
    assert {r.text for r in found if r.doc_id == 2} == {"new"}


def test_vector_codes_match_plain_k_means(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(700, 24)) * 0.2, 2)  # rounded, so that distances tie
    vectors[300:500] = vectors[7]
    rows = [(int(i), v.tolist(), int(i) % 3 if i % 5 else None) for i, v in zip(rng.permutation(700), vectors)]
    odd = [(-5, None, 1), (-4, [0.1, None] * 12, 1), (-3, [math.nan] * 24, 1), (-2, [math.inf] * 24, None), (-1, [], 2)]
    schema = "vec_id long, embedding array<double>, label int"
    spark.createDataFrame(rows + odd, schema).repartition(4).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows.sort()
    points = np.floor(np.array([r[1] for r in rows]) * 4096).astype(int)
    codes, errors, final = [], 0, []
    for part in np.split(points, 8, 1):
        entries = part[:16].copy()
        away = lambda: ((part[:, None] - entries) ** 2).sum(2)
        for _ in range(6):
            nearest = away().argmin(1)
            for j in set(nearest.tolist()):
                entries[j] = part[nearest == j].sum(0) // (nearest == j).sum()
        codes.append(away().argmin(1))
        errors = errors + away().min(1)
        final += entries.ravel().tolist()
    digest = hashlib.sha256(",".join(map(str, final)).encode()).hexdigest()
    by_label = Counter()
    for (_, _, label), error in zip(rows, errors.tolist()):
        by_label[label] += error
    found = vector_codes.encoded_embeddings(spark, str(tmp_path))
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect())) == [
        (i, bytes(int(c[k]) for c in codes).hex(), int(errors[k]), by_label[label], digest) for k, (i, _, label) in enumerate(rows)]
    nothing, codebooks = vector_codes.encode_vectors(spark.createDataFrame(odd, schema))
    assert nothing.count() == 0 and codebooks == []
