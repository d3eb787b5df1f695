"""Mixing, encoding, embeddings and the fitted models on small made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tarmac.llm.bpe import encode_texts, read_tokenizer
from tarmac.llm.language import best_path, fit_language_model, identify_languages
from tarmac.llm.mixing import mix_sources, plan_mix, split_blocks, target_sizes
from tarmac.llm.quality import mark_largest, resample
from tarmac.llm.toxicity import drop_toxic, fit_severity_model, score_severity


def test_targets_stop_at_three_times_a_source():
    assert target_sizes([10, 100, 100], [1, 1, 1]) == [30, 90, 90]
    assert target_sizes([1, 1, 100], [1, 2, 3]) == [3, 3, 96]
    assert target_sizes([0, 0], [1, 2]) == [0, 0]
    assert target_sizes([], []) == []


def test_split_keeps_totals_and_equal_shards():
    quotas = np.array([700, 0, 3, 97])
    parts = split_blocks(quotas, 8, seed=1)
    assert (parts.sum(axis=0) == quotas).all() and (parts.sum(axis=1) == 100).all() and (parts >= 0).all()


def test_mix_meets_its_targets(documents, texts):
    plan = {r["doc_id"]: r for r in plan_mix(documents)[0].collect()}
    assert {i: r["size"] for i, r in plan.items()} == {i: len(t.encode().split()) for i, t in texts.items()}
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in plan.values())
    assert all(r["taken"] % r["size"] == 0 for r in plan.values() if r["size"])
    by_target: dict[float, list] = {}
    for r in plan.values():
        by_target.setdefault(r["target"], []).append(r)
    for target, own in by_target.items():
        assert abs(target - sum(r["taken"] for r in own)) <= max(r["size"] for r in own) / 2 + 1
    assert {i: r["taken"] for i, r in plan.items()} == {r["doc_id"]: r["taken"] for r in plan_mix(documents)[0].collect()}
    mixed = mix_sources(documents)
    assert mixed.columns == documents.columns
    taken: dict[int, int] = {}
    for r in mixed.collect():
        assert r["text"] == texts[r["doc_id"]]
        taken[r["doc_id"]] = taken.get(r["doc_id"], 0) + len(r["text"].encode().split())
    assert taken == {i: r["taken"] for i, r in plan.items() if r["taken"]}


def test_blank_texts_are_not_gathered_in_one_task(spark):
    docs = spark.range(4000, numPartitions=4).selectExpr("id AS doc_id", "' ' AS text", "'blank' AS source")
    plan = plan_mix(docs)[0]
    assert plan.where("taken = 0").count() == 4000
    assert plan.select(F.spark_partition_id()).distinct().count() > 1


def test_repeated_rows_are_mixed_as_often_as_planned(documents):
    twice = documents.union(documents)
    want: Counter = Counter()
    for r in plan_mix(twice)[0].where("size > 0").collect():
        want[r["doc_id"]] += r["taken"] // r["size"]
    assert max(want.values()) <= 6
    assert Counter(r["doc_id"] for r in mix_sources(twice).collect()) == +want


def test_encoding_matches_the_tokenizer_and_decodes(documents, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents.write.parquet(str(tmp_path / "docs"))
    stored = documents.sparkSession.read.parquet(str(tmp_path / "docs"))
    found = {r["doc_id"]: r for r in encode_texts(stored, read_tokenizer(path), buckets=5).collect()}
    tokenizer = Tokenizer.from_file(path)
    assert set(found) == set(texts)
    for i, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == ids
        assert bytes(found[i]["decoded"]).decode() == tokenizer.decode(ids, skip_special_tokens=False) == text


def test_repeated_rows_in_separate_partitions_are_encoded_each(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.range(3, numPartitions=3).selectExpr("1L AS doc_id", "'one two  one' AS text")
    found = encode_texts(docs, read_tokenizer(path), buckets=3).collect()
    assert [(r["doc_id"], bytes(r["decoded"])) for r in found] == [(1, b"one two  one")] * 3


def test_viterbi_prefers_long_spans():
    scores = np.array([[0, -9], [0, -9], [-2, 0], [0, -9], [-9, 0], [-9, 0], [-9, 0], [-1, 0]], float)
    assert best_path(scores, np.array([0, 7, 7, 8]), switch=6).tolist() == [0, 0, 0, 0, 1, 1, 1, 1]


def test_viterbi_tells_many_languages_apart():
    scores = np.zeros((4, 300))
    scores[[0, 1, 2, 3], [200, 200, 299, 299]] = 20
    assert best_path(scores, np.array([0, 4]), switch=6).tolist() == [200, 200, 299, 299]


def made_up_text(rng: random.Random, stems: str, n: int = 40) -> str:
    return " ".join(rng.choice(stems.split()) + rng.choice(stems.split()) for _ in range(n))


def test_languages_of_plain_and_mixed_texts(spark):
    rng = random.Random(4)
    stems = {"aa": "tion the ing wh er", "bb": "ung sch ein ich", "cc": "при вет сто"}
    train = [(made_up_text(rng, s), lang) for lang, s in stems.items() for _ in range(30)] + [(None, "aa"), ("the", None)]
    model = fit_language_model(spark.createDataFrame(train, "text string, lang string"))
    half = made_up_text(rng, stems["aa"], 30) + " " + made_up_text(rng, stems["bb"], 12)
    docs = [(1, made_up_text(rng, stems["aa"])), (2, made_up_text(rng, stems["bb"])), (3, made_up_text(rng, stems["cc"])),
            (4, half), (5, None), (6, "12 -- 3"), (7, "")]
    found = {r["doc_id"]: r for r in identify_languages(spark.createDataFrame(docs, "doc_id bigint, text string"), model).collect()}
    assert [found[i]["lang_pred"] for i in range(1, 8)] == ["aa", "bb", "cc", "aa", "und", "und", "und"]
    assert found[4]["n_spans"] == 2 and 0.5 < found[4]["score"] < 0.9
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_texts_without_letters_have_no_language(spark):
    train = spark.createDataFrame([("the thing “—” …", "aa"), ("при вет", "cc")], "text string, lang string")
    docs = [(1, "— – …"), (2, "“ ” « »"), (3, "。、「」"), (4, "🙂 🎉"), (5, "— при 。"), (6, "the 。 —")]
    found = identify_languages(spark.createDataFrame(docs, "doc_id bigint, text string"), fit_language_model(train)).collect()
    assert {r["doc_id"]: (r["lang_pred"], r["score"]) for r in found} == {
        **{i: ("und", 0.0) for i in (1, 2, 3, 4)}, 5: ("cc", 1.0), 6: ("aa", 1.0)}


def labelled(spark, marked: bool = True):
    """Made-up texts of which every fourth holds made-up insults."""
    rng = random.Random(6)
    docs, labels = [], []
    for i in range(400):
        text = made_up_text(rng, "tion the ing wh er an")
        if marked and i % 4 == 0:
            text += " Grumpfish, grumpfished! " + "blorkhead " * (i % 3)
        docs.append((i, text))
        if i < 300:
            labels.append((i, int(i % 4 == 0), int(i % 4 != 0)))
    labels.append((1000, None, None))
    return (spark.createDataFrame(docs + [(900, None), (901, "")], "doc_id bigint, text string"),
            spark.createDataFrame(labels, "doc_id bigint, toxic int, quality int"))


def test_toxic_documents_on_held_out_rows(spark):
    docs, labels = labelled(spark)
    model = fit_severity_model(docs, labels)
    assert model.thresholds[0] >= model.thresholds[1]
    found = {r["doc_id"]: r for r in score_severity(docs, model).collect()}
    assert {i for i, r in found.items() if r["toxic"]} == set(range(0, 400, 4))
    assert np.mean([found[i]["severity"] for i in range(8, 400, 12)]) > np.mean([found[i]["severity"] for i in range(0, 400, 12)])
    assert {r["doc_id"] for r in drop_toxic(docs, model).collect()} == {i for i in found if not found[i]["toxic"]}


def test_no_labels_call_nothing_toxic(spark):
    docs, labels = labelled(spark)
    model = fit_severity_model(docs, labels.where("toxic = 0"))
    assert not any(r["toxic"] for r in score_severity(docs, model).collect())


def test_good_documents_are_drawn(spark):
    docs, labels = labelled(spark)
    found = {r["doc_id"]: r for r in resample(docs, labels).collect()}
    assert len(found) == 402 and sum(r["kept"] for r in found.values()) == round(0.75 * 402)
    good = [i for i in range(300, 400) if i % 4]
    poor = [i for i in range(300, 400) if i % 4 == 0]
    assert np.mean([found[i]["kept"] for i in good]) > 0.95 and np.mean([found[i]["kept"] for i in poor]) < 0.1


@pytest.mark.parametrize("k", [0, 1, 3, 4, 7, 9])
def test_largest_rows_with_ties(spark, k):
    values = [(1, 5.0), (2, 1.0), (3, 3.0), (4, 3.0), (5, 3.0), (6, -1e9), (7, 1e-9)]
    found = mark_largest(spark.createDataFrame(values, "doc_id bigint, v double"), "v", k).where("kept").collect()
    assert {r["doc_id"] for r in found} == {i for i, _ in sorted(values, key=lambda x: (-x[1], x[0]))[:k]}
