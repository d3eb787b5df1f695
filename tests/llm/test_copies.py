"""Copies, near copies and repeated passages against plain Python versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tarmac.llm.components import connected_components
from tarmac.llm.exact_dedup import RadixTrie, drop_copies, mark_copies, normalise
from tarmac.llm.jaccard_join import drop_similar, link_similar, stars
from tarmac.llm.repeats import with_lists, with_spans
from tarmac.llm.substring_dedup import drop_passages
from tarmac.llm.suffix_array import suffix_array
from tarmac.llm.suffix_dedup import _shared_paths, drop_repeated_strings


def rows(df, key="doc_id"):
    found = {r[key]: r for r in df.collect()}
    return found


def smallest_linked(nodes, links):
    group = {n: n for n in nodes}

    def root(n):
        while group[n] != n:
            n = group[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        group[high] = low
    return {n: root(n) for n in nodes}


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 200), (300, 299), (299, 300), (None, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    want = smallest_linked([*range(21), *range(100, 130), 299, 300], [x for x in links if None not in x and x[0] != 200])
    assert found == want


def test_exact_copies(documents, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(i)
    found = rows(mark_copies(documents))
    assert set(found) == set(texts)
    for text, ids in groups.items():
        for i in ids:
            r = found[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (min(ids), len(ids), i == min(ids))
            assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    kept = drop_copies(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {min(ids) for ids in groups.values()}


def test_radix_trie_holds_the_smallest_id_and_the_copies():
    texts = [b"romane", b"romanu", b"rubens", b"ruberx", b"romane", b"rubens", b"romane"]
    trie = RadixTrie()
    for i, t in enumerate(texts):
        trie.insert(t, t, 10 - i, 1)
    assert sorted(map(tuple, trie.leaves())) == [(b"romane", 4, 3), (b"romanu", 9, 1), (b"rubens", 5, 2), (b"ruberx", 7, 1)]


@pytest.mark.parametrize("text", [b"", b" ", b"\n\t", b"a", b" a\x0b\x0cb ", b"a b\r\n"])
def test_normalised_white_space(text):
    assert normalise(text) == re.sub(rb"[\x20\x09-\x0D]+", b" ", text)


@pytest.mark.parametrize("size,percent,fit", [(3, 90, 2000), (5, 80, 1), (2, 30, 2000)])
def test_similar_documents(documents, texts, monkeypatch, size, percent, fit):
    monkeypatch.setattr("tarmac.llm.jaccard_join.CLASS_DOCUMENTS", fit)
    sets = {}
    for i, text in texts.items():
        w = re.sub("[A-Z]", lambda m: m[0].lower(), text).encode().split()
        sets[i] = {tuple(w[j:j + size]) for j in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = smallest_linked(sets, links)
    assert len(set(want.values())) < len(want)
    found = rows(link_similar(documents, size, percent))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(s), want[i]) for i, s in sets.items()}


def test_large_group_of_near_copies_is_one_group(spark):
    words = [f"w{i}" for i in range(200)]
    docs = [(i, " ".join(words[:i % 190] + [f"x{i}"] + words[i % 190 + 1:])) for i in range(300)]
    found = link_similar(spark.createDataFrame(docs, "doc_id bigint, text string"), 3, 90).collect()
    assert {r["component_id"] for r in found} == {0}


def test_repeated_passages(documents, texts):
    length, first = 50, {}
    split = {i: t.encode().split() for i, t in texts.items()}
    for i in sorted(split):
        for j in range(len(split[i]) - length + 1):
            first.setdefault(tuple(split[i][j:j + length]), i)
    found = rows(drop_passages(documents, length))
    assert set(found) == set(texts)
    assert sum(r["n_removed"] for r in found.values()) > 500
    for i, w in split.items():
        gone = set()
        for j in range(len(w) - length + 1):
            if first[tuple(w[j:j + length])] < i:
                gone.update(range(j, j + length))
        r = found[i]
        assert (r["n_words"], r["n_removed"]) == (len(w), len(gone))
        assert r["text"].encode() == b" ".join(x for j, x in enumerate(w) if j not in gone)


def test_suffix_array_is_sorted():
    draw = np.random.default_rng(5)
    for letters in (1, 2, 3, 256):
        for n in (0, 1, 2, 30, 500):
            data = draw.integers(0, letters, n).astype(np.uint8)
            text = data.tobytes()
            assert [text[i:] for i in suffix_array(data, n + 1)] == sorted(text[i:] for i in range(n))


@pytest.mark.parametrize("most_paths", [500, 1])
def test_repeated_strings(documents, texts, monkeypatch, most_paths):
    monkeypatch.setattr("tarmac.llm.suffix_dedup.MOST_PATHS", most_paths)
    length, data = 200, {i: t.encode() for i, t in texts.items()}
    seen = Counter(t[j:j + length] for t in data.values() for j in range(len(t) - length + 1))
    found = rows(drop_repeated_strings(documents, length))
    assert set(found) == set(texts)
    for i, t in data.items():
        gone = np.zeros(len(t) + 1, int)
        for j in range(len(t) - length + 1):
            if seen[t[j:j + length]] > 1:
                gone[j] += 1
                gone[j + length] -= 1
        gone = np.cumsum(gone[:-1]) > 0
        spans = int((gone & ~np.concatenate([[False], gone[:-1]])[:len(gone)]).sum())
        r = found[i]
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(t), gone.sum(), spans)
        assert bytes(r["kept"]) == bytes(b for b, g in zip(t, gone) if not g)


def test_paths_move_once_to_meet_at_their_anchors(spark):
    paths = spark.createDataFrame([(1, 10, 1, 0, 5), (1, 10, 2, 7, 5), (1, 11, 3, 0, 2), (2, 20, 4, 0, 1), (3, 30, 5, 0, 1), (3, 30, 5, 9, 1)],
                                  "anchor bigint, path bigint, doc_id bigint, start int, more int")
    found = _shared_paths(paths)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r["doc_id"], r["start"], r["n"], r["anchor"]) for r in found.collect()) == [
        (1, 0, 2, 1), (2, 7, 2, None), (3, 0, 1, 1), (5, 0, 2, None), (5, 9, 2, None)]


@pytest.mark.parametrize("few, cells", [(1_000_000, 1), (0, 1), (0, 1 << 20)])
def test_documents_meet_their_spans(spark, monkeypatch, few, cells):
    monkeypatch.setattr("tarmac.llm.repeats.FEW_ROWS", few)
    monkeypatch.setattr("tarmac.llm.repeats.MARKED_CELLS", cells)
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(-100, 100)], "doc_id bigint, text string")
    spans = [(i, first, first + 10) for i in range(-100, 100, 3) for first in (40, 5, 15, 0)]
    found = rows(with_spans(docs, spark.createDataFrame(spans, "doc_id bigint, first int, end int")))
    assert {i: (r["text"], r["spans"]) for i, r in found.items()} == {
        i: (f"text {i}", [(0, 25), (40, 50)] if (i + 100) % 3 == 0 else None) for i in range(-100, 100)}
    items = spark.createDataFrame([(i, i) for i in range(-100, 100, 3)], "doc_id bigint, item int")
    assert {i: r["own"] for i, r in rows(with_lists(docs, items, "own")).items()} == {i: [i] for i in range(-100, 100, 3)}


@pytest.mark.parametrize("operator", [drop_copies, drop_similar])
def test_repeated_rows_stay_once(documents, operator):
    once = sorted(r["doc_id"] for r in operator(documents).collect())
    twice = operator(documents.union(documents))
    assert twice.columns == documents.columns
    assert sorted(r["doc_id"] for r in twice.collect()) == once and len(set(once)) == len(once)


def test_stars_connect_a_group_with_few_links(spark):
    pairs = [(a, b) for a in range(100, 300) for b in range(40)] + [(a, a + 1) for a in range(1000, 1009)] + [(50, 7), (299, 1005)]
    pairs = spark.createDataFrame(pairs, "a bigint, b bigint")
    links = stars(pairs)
    assert links.count() < 300
    assert sorted(connected_components(links).collect()) == sorted(connected_components(pairs).collect())


@pytest.mark.parametrize("operator", [mark_copies, drop_copies, link_similar, drop_similar, drop_passages, drop_repeated_strings])
def test_empty_tables_give_empty_results(no_documents, operator):
    assert operator(no_documents).count() == 0
