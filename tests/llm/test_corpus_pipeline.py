"""The whole pipeline over a small made-up corpus with documents that have to go."""

from __future__ import annotations

import random
import zlib

import corpus_pipeline


def test_bad_repeated_and_letterless_documents_go(spark, tokenizer_dir, tmp_path):
    rng = random.Random(1)
    words = {"en": "the house and a river with some old trees near it that nobody owns".split(),
             "de": "das Haus und ein Fluss mit alten Bäumen die niemand dort besitzt".split()}
    prose = lambda lang: ".\n".join(" ".join(rng.choices(words[lang], k=12)) for _ in range(12)) + "."
    junk = lambda: "\n".join("$$ %d ## %d !!" % (rng.randint(0, 99), rng.randint(0, 99)) + " buy" * 3 for _ in range(12))
    good = {i: (prose("en" if i % 2 else "de"), ("en" if i % 2 else "de") if i % 5 else None) for i in range(60)}
    bad = {i: (junk(), "en") for i in range(60, 100)}
    copies = {i: good[i - 200] for i in range(200, 210)}
    empty = {300: ("1234 5678", "en"), 301: ("", None), 302: (None, "de")}
    rows = [(i, text, lang, "web", len(text or "")) for i, (text, lang) in (good | bad | copies | empty).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(100)], "doc_id long, quality int, toxic int") \
        .write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    named = {r.doc_id: r.lang for r in corpus_pipeline.language_stage(spark, docs, str(tmp_path)).collect()}
    assert set(named) == set(good) | set(bad) | set(copies)
    assert all(named[i] == ("en" if i % 2 else "de") for i in good)  # every fifth had no language
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(good)
    assert all(zlib.crc32(b"".join(t.to_bytes(4, "little") for t in r.ids)) == r.ids_crc32 for r in packed if "ids" in r)
