"""Lexical search, token counts and the filter audit against plain versions, on small, odd rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from itertools import permutations

import pytest
from tokenizers import Tokenizer

from cellar.llm import search
from cellar.llm.audit import count_failures, edges, failed_filters, filter_steps
from cellar.llm.search import SharedSums, best_documents
from cellar.llm.token_counts import count_tokens

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_search(docs, queries, top=10):
    """Every score of every document by the formula, highest first."""
    held = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in docs]
    n = sum(1 for _, c in held if c)
    total, holders = sum(c.total() for _, c in held), Counter(t for _, c in held for t in c)
    found = []
    for query_id in sorted({q for q, _ in queries}):
        wanted = {t for q, text in queries if q == query_id for t in TERM.findall((text or "").translate(LOWER))}
        scores = []
        for doc_id, c in held:
            m = 10 + (90 * c.total() * n) // total if c else 0
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m))
                for t in wanted & c.keys()
            )
            scores += [(-score, doc_id is None, doc_id)] if score > 0 else []
        found += [(query_id, k, d, -s) for k, (s, _, d) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:top], 1)]
    return found


@pytest.mark.parametrize("terms_per_pass", [20, 20_000])
def test_search_equals_a_plain_ranking(spark, monkeypatch, terms_per_pass):
    monkeypatch.setattr(search, "TERMS_PER_PASS", terms_per_pass)
    monkeypatch.setattr(search, "BLOCK_BYTES", 1000)
    draw = random.Random(4)
    words = ["River", "stone", "éclair", "ÉCLAIR", "x2", "the", "THE", "don't", "a_b", "中文", "lamp", "fox", "oak", "elm"]
    some = lambda most: draw.choice([" ", ", ", "\n"]).join(draw.choices(words, k=draw.randint(0, most)))
    docs = [(k, some(30)) for k in range(300)] + [(300, None), (301, ""), (302, "river " * 5000), (7, "river stone"), (7, "river stone"), (None, "river fox")]
    docs += [(1000 + k, "a tie of oak") for k in range(20)]
    queries = [(k, some(8)) for k in range(30)] + [(30, "river stone lamp"), (31, "River STONE fox"), (31, "elm"), (32, None), (33, "unheard of"), (34, "oak tie")]
    rows = spark.createDataFrame([(d, t, 0, 0) for d, t in docs], "doc_id long, text string, score int, item_id int").repartition(5)
    found = best_documents(rows, spark.createDataFrame(queries, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == plain_search(docs, queries)
    assert best_documents(rows.limit(0), spark.createDataFrame(queries, "item_id long, text string")).count() == 0
    assert best_documents(rows, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_queries_share_their_sums():
    # Three terms that two queries hold, and a pair of the third query that the first holds too.
    queries = [{0, 1, 2, 3, 4}, {0, 1, 2, 5}, {3, 4, 6}]
    sums = SharedSums(queries, 7)
    made = {node: parts for level in sums.levels for node, parts in level}
    assert sorted(map(sorted, made.values())) == [[0, 1, 2], [3, 4]]
    unfold = lambda node: unfold_all(made[node]) if node in made else [node]
    unfold_all = lambda nodes: [t for n in nodes for t in unfold(n)]
    draw = random.Random(2)
    queries += [set(draw.sample(range(40), draw.randint(1, 20))) for _ in range(60)]
    sums = SharedSums(queries, 40)
    made = {node: parts for level in sums.levels for node, parts in level}
    for query, nodes in zip(queries, sums.of_query):
        assert sorted(unfold_all(nodes)) == sorted(query)  # each term once
    assert sum(map(len, sums.of_query)) + sum(map(len, made.values())) < sum(map(len, queries))  # less to add than without sharing


def test_token_counts_equal_the_public_library(spark):
    draw = random.Random(1)
    parts = ["the", "ing", " ", "  ", "\n", "\t", "don't", "é", "中文", "😀", "123", "...", "aaaa", "<|endoftext|>", " ", "Ertion", "!"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(2000)]
    texts += ["", None, " ", "a" * 5000, " " * 3000, " \n x", "word " * 400_000, texts[0]]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)] + [(0, "again", 0)], "doc_id long, text string, n_tokens int")
    found = sorted(map(tuple, count_tokens(docs, limit=20).collect()))
    expected = []
    for k, text in [*enumerate(texts), (0, "again")]:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        expected.append((k, len((text or "").encode()), n, n > 20))
    assert found == sorted(expected)
    assert count_tokens(docs.limit(0)).count() == 0


def plain_audit(docs, labels):
    """Run the filters one after the other, in every order."""
    first = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    rows = []
    for doc_id, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id is not None and first[text] < doc_id,
        }
        marks = [any(d is not None and d == doc_id and m[k] == 1 for d, *m in labels) for k in (0, 1)]
        rows.append((part or "", {f for f, bad in fails.items() if bad}, *marks))
    found, removed = {}, Counter()
    for part in {r[0] for r in rows}:
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            total = sum(1 for r in rows if r[0] == part)
            for step, name in enumerate(order, 1):
                failing = [r for r in rows if r[0] == part and name in r[1]]
                gone, left = [r for r in left if name in r[1]], [r for r in left if name not in r[1]]
                removed[part, name] += len(gone)
                alone = sum(r[1] == {name} for r in failing)
                found[part, "".join(order), step] = (len(left), len(gone), len(failing) - len(gone), alone, sum(r[2] for r in gone), sum(r[3] for r in gone))
            assert len(left) <= total
    return {(*key, *row, removed[key[0], key[1][key[2] - 1]]) for key, row in found.items()}


def test_the_audit_equals_running_the_filters_in_every_order(spark):
    long = " ".join(f"w{k}" for k in range(250))
    texts = [long, long + " #", "Short", "", None, "a " * 300, "A " * 300, long.upper(), "x | y", "\x0b\x1c one two ", long * 50]
    docs = [(k, texts[k % len(texts)], ("web", "books", None, "")[k * 7 % 4]) for k in range(60)]
    docs += [docs[3], docs[0], (5, "another text", "web"), (None, long, "web"), (None, "Short", "books")]
    labels = [(k, k % 2, k % 3 % 2) for k in range(0, 50, 2)] + [(1, 1, None), (3, None, 1), (4, 1, 1), (4, 0, 0), (None, 1, 1)]
    rows = spark.createDataFrame([(*d, "x", 0) for d in docs], "doc_id long, text string, source string, part string, quality int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_steps(count_failures(failed_filters(rows), marks))
    expected = plain_audit(docs, labels)
    assert found.count() == len(expected) == 3 * 120 * 5
    assert set(map(tuple, found.collect())) == expected
    assert filter_steps(count_failures(failed_filters(rows.limit(0)), marks)).count() == 0


def test_every_order_passes_one_edge_of_each_step():
    for filters in (1, 2, 5):
        for step in range(filters):
            assert sum(n for before, _, n in edges(filters) if before.bit_count() == step) == math.factorial(filters)
