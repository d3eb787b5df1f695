"""The filter audit against removing documents one filter at a time."""

from __future__ import annotations

import re
from itertools import permutations

from tarmac.llm.filter_audit import audit_filters, removal_edges

SCHEMA = "doc_id bigint, text string, lang string, source string"


def plain_failures(rows):
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, text, lang, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "D": bool(re.search("[#$%&*|]", text)),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "E": doc_id is None or first[text] < doc_id}
        yield doc_id, lang or "", {f for f, fails in failed.items() if fails}


def plain_audit(rows, good, toxic):
    parts = {}
    for row in plain_failures(rows):
        parts.setdefault(row[1], []).append(row)
    out = {}
    for part, docs in parts.items():
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[2]], [d for d in left if f not in d[2]]
                shapley[f] += len(gone)
                out[part, order, step] = [len(left), len(gone), sum(f in d[2] for d in docs) - len(gone), sum(d[2] == {f} for d in docs),
                                          sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone)]
        for (own, order, step), row in out.items():
            if own == part:
                row.append(shapley[order[step - 1]])
    return out


def test_audit_equals_removing_documents(spark, rng):
    # Made-up texts: long, repetitive, shouting, with symbols, repeated, empty and missing.
    long = " ".join(str(rng.random()) for _ in range(250))
    texts = [long, "too short", "again and again " * 100, long + " SHOUTING" * 90, long + " 5 $", "", " \t\n", None,
             "É" * 97 + "ABC", "É" * 96 + "ABCD"]
    rows = [(i, rng.choice(texts), rng.choice(["en", "fr", "", None]), None) for i in range(300)]
    rows += [(None, texts[0], "en", None), (0, *rows[0][1:]), (0, *rows[0][1:])]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 400, 2)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS part", "'x' AS mask", "0 AS toxic")
    got = audit_filters(docs, spark.createDataFrame(labels + labels[:3], "doc_id bigint, quality int, toxic int"))
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got.collect()} == plain_audit(rows, good, toxic)


def test_no_documents_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert audit_filters(spark.createDataFrame([], SCHEMA), labels).isEmpty()


def test_edges_cover_each_order_once():
    for mask in range(1, 32):
        assert sum(rank * -change for own, _, rank, change in removal_edges(5) if own == mask) == 120
