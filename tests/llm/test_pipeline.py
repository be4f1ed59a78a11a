"""The corpus pipeline over made-up documents: which rows each stage keeps, and going on after a
run that was broken off."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from seamline.llm import packing

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def test_stages_and_resumption(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(3, 7))) for _ in range(400)]
    good = [" ".join(rng.choice(words) for _ in range(60)) + "." for _ in range(400)]
    toxic = {i for i in range(400) if i % 4 == 1}
    texts = [f"idiot {t} you idiot" if i in toxic else t for i, t in enumerate(good)]
    texts += [texts[0], "too short", None, "again and again " * 30, f"{texts[2]} Write to ann@mail.example"]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    stages, out = corpus_pipeline.STAGES, f"{tmp_path}/out"
    with monkeypatch.context() as m:
        m.setattr(corpus_pipeline, "STAGES", [*stages[:4], (stages[4][0], lambda *args: 1 / 0)])
        with pytest.raises(ZeroDivisionError):
            corpus_pipeline.run(spark, str(tmp_path), out)
    with monkeypatch.context() as m:
        m.setattr(corpus_pipeline, "STAGES", [*((name, lambda *args: 1 / 0) for name, _ in stages[:4]), stages[4]])
        pieces = corpus_pipeline.run(spark, str(tmp_path), out).collect()

    steps = sorted(os.listdir(out))
    ids = [{r.doc_id for r in spark.read.parquet(f"{out}/{step}/*").select("doc_id").collect()} for step in steps]
    assert ids[0] == set(range(401)) | {404}
    assert ids[1] == ids[0] - toxic
    assert ids[2] - {404} == ids[1] - {400, 404} and ids[3] == ids[2] == ids[4]
    masked = spark.read.parquet(f"{out}/{steps[3]}/*")
    assert masked.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    final = {r.doc_id: r.text for r in masked.collect()}
    assert not any("@" in t for t in final.values())
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, packing.TOKENIZER_FILE))
    packed = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        packed[p.doc_id] = packed.get(p.doc_id, []) + p.ids
    assert packed == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in final.items()}
