"""Language and quality classifiers: exact inference, held-out accuracy and odd texts."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingforge.llm import language, quality
from ratingforge.llm.storage import read_table


def test_languages_of_held_out_documents(spark, sf01):
    rows = language.document_languages(spark, sf01)
    docs = read_table(spark, sf01, "documents")
    assert rows.count() == docs.count()
    held_out = rows.where("held_out").join(docs.where("lang is not null").select("doc_id", "lang"), "doc_id")
    right = held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    assert rows.where("score < 0 or score > 1 or score is null").count() == 0


def test_network_reads_every_window():
    text = "é" * 200 + "x"
    windows = language.text_windows(text)
    assert windows.shape == (2, language.WINDOW) and windows.tobytes().rstrip(b"\0").decode() == text
    net = language.fit_network(np.concatenate([language.text_windows("aaaa bbb " * 50), language.text_windows("zzz yy " * 50)]),
                               ["a"] * 2 + ["z"] * 2)
    assert net.predict(language.text_windows("aa bbb " * 60)).argmax(1).tolist() == [0, 0]


def test_network_equals_plain_loops():
    windows = language.text_windows("Grüße an alle, " * 20 + "and some more")
    net = language.fit_network(windows, ["a", "z"])
    for window, found in zip(windows, net.predict(windows)):
        after = [*window, *[0] * (language.WIDTHS[-1] - 1)]
        strongest = [max(sum(float(net.vectors[after[at + i], j] * net.filters[i * language.VECTOR + j, f])
                             for i in range(language.WIDTHS[f // language.FILTERS]) for j in range(language.VECTOR))
                         for at in range(language.WINDOW)) for f in range(net.filters.shape[1])]
        active = [max(r + t, 0) for r, t in zip(strongest, net.thresholds)]
        scores = [np.exp(sum(a * w for a, w in zip(active, net.weights[:, k])) + net.offsets[k]) for k in range(2)]
        assert found == pytest.approx([x / sum(scores) for x in scores], abs=1e-4)


def test_odd_texts_and_labels(spark, make_docs, odd_texts):
    docs = make_docs([*enumerate(odd_texts), (None, "abc"), (3, "\n\n")])
    assert language.learn_languages(docs) is None
    letters = [t for t in [*odd_texts, "abc"] if t and any(map(str.isalpha, t))]
    assert sorted(r.text for r in language.keep_known_languages(docs).collect()) == sorted(letters)
    rows = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "a").otherwise("b"))
    found = rows.select("text", language.language_of(language.learn_languages(rows))("text").alias("r")).collect()
    assert {r.text for r in found if r.r.lang_pred == "und"} == {None, "", " ", "\n\n"}
    assert language.keep_known_languages(rows).columns == docs.columns
    labels = spark.createDataFrame([(4, 1), (5, 0), (5, 0), (None, 1), (6, None), (7, 1)], "doc_id long, quality int")
    field = quality.learn_quality(docs, labels)
    scores = [r[0] for r in docs.select(quality.quality_of(field)("text")).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert quality.learn_quality(docs, labels.where("quality = 1")) is None
    assert quality.keep_good_documents(docs, labels.limit(0)).count() == docs.count()
    assert quality.keep_good_documents(docs.limit(0), labels).count() == 0


def test_quality_is_learned_from_whole_documents(spark, make_docs):
    # Made up: good and bad documents begin alike and differ after a hundred lines.
    start, good, bad = "A plain sentence with some words.\n" * 100, "It goes on as it began, in words.\n" * 200, "$$ 0 %% 1 ##\n" * 200
    docs = make_docs({i: start + (good if i % 2 else bad) for i in range(20)})
    field = quality.learn_quality(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")))
    better, worse = field.score([start + good, start + bad])
    assert better > worse + 0.2


@pytest.mark.parametrize("seed", range(5))
def test_marginals_equal_the_sum_over_all_labellings(seed):
    rng = np.random.default_rng(seed)
    lengths = np.array([3, 1, 5, 2])
    evidence, stay = rng.normal(0, 2, lengths.sum()), rng.normal(0, 1, 2)
    good, both = quality.marginals(evidence, lengths, quality.line_steps(lengths), stay)
    start = 0
    for n in lengths:
        own = evidence[start:start + n]
        total, one, pair = 0.0, np.zeros(n), np.zeros((n, 2))
        for labels in itertools.product((0, 1), repeat=n):
            y = np.array(labels)
            weight = np.exp(own @ y + sum(stay[a] for a, b in zip(labels, labels[1:]) if a == b))
            total += weight
            one += weight * y
            for at, (a, b) in enumerate(zip(labels, labels[1:])):
                if a == b:
                    pair[at, a] += weight
        assert np.allclose(good[start:start + n], one / total)
        assert np.allclose(both[start:start + n], pair / total)
        start += n


def test_quality_of_held_out_documents(spark, sf01):
    rows = quality.document_quality(spark, sf01)
    assert rows.count() == read_table(spark, sf01, "documents").count()
    held_out = rows.where("held_out").join(read_table(spark, sf01, "labels"), "doc_id")
    found = held_out.select("quality", "score", "predicted").toPandas()
    good, bad = found.score[found.quality == 1].to_numpy(), found.score[found.quality == 0].to_numpy()
    assert (found.quality == found.predicted).mean() > 0.95
    assert (good[:, None] > bad).mean() > 0.98  # a good document nearly always scores above a bad one
