"""Tokens, secrets, pseudonyms, URLs and quality on small, odd rows, and the whole pipeline."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cellar.llm.bpe import encode_documents, token_digests, tokenizer, tokenizer_content
from cellar.llm.credentials import BASE_RULES, MORE_RULES, Scanner, find_secrets, joined, trigram_query
from cellar.llm.pseudonyms import Feistel, Pseudonyms, pseudonymise
from cellar.llm.quality import quality_scores
from cellar.llm.urls import filter_urls


def random_texts(count: int) -> list[str]:
    draw = random.Random(1)
    parts = ["the", "ing", " ", "  ", "\n", "\t", "don't", "é", "中文", "😀", "123", "...", "aaaa", "<|endoftext|>", " ", "Ertion", "!"]
    return ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(count)] + ["", " ", "a" * 5000, " \n x"]


def test_tokens_equal_those_of_the_public_library():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    bpe, texts = tokenizer(tokenizer_content()), random_texts(3000)
    for text, pieces in zip(texts, bpe.encode_many(texts)):
        ids = b"".join(pieces)
        assert ids == b"".join(i.to_bytes(4, "little") for i in library.encode(text, add_special_tokens=False).ids)
        assert bpe.decode(bpe.encode(text)).decode() == text


def test_tokens_of_documents(spark):
    docs = spark.createDataFrame([(1, "the ring"), (2, None), (3, ""), (3, "")], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_tokens, len(r.ids)) for r in encode_documents(docs).collect()) == [(1, 2, 2), (2, 0, 0), (3, 0, 0), (3, 0, 0)]
    assert token_digests(docs).count() == 4 and token_digests(docs.limit(0)).count() == 0


# The credentials below are made up for the test.
SECRETS = [
    "", "no secret here", 'PassWord = "hunter22"; token:abc', "api_key=ABCDEF apikey: 'zzzzzz9'", "token=secret=abcdefgh",
    "AKIA" + "Z" * 16 + " AKIA" + "Z" * 15, "ſecret=abcdef secret=ſabcdef", "é " + "0af" * 8 + " " + "0" * 23, "SECRET" * 500 + "=123456",
    "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a1" * 18,
]


def test_secrets_equal_a_plain_scan(spark):
    found = find_secrets(spark.createDataFrame(list(enumerate(SECRETS)) + [(99, None)], "doc_id long, text string"))
    for row in found.collect():
        text, expected = dict(enumerate(SECRETS)).get(row.doc_id, ""), []
        for order, rule in enumerate(BASE_RULES + MORE_RULES):
            expected += [
                (m.start(), order, m.end(), rule.kind)
                for m in re.finditer(rule.pattern, text, re.ASCII) if len(m[rule.group]) >= rule.least
            ]
        assert row.spans == joined([(a, b, kind) for a, _, b, kind in sorted(expected)])
    assert trigram_query("ab[0-9]+cdef") == {frozenset({"cde", "def"})} and trigram_query("[0-9a-f]+") == {frozenset()}


def test_the_span_of_a_private_key_holds_its_body():
    # Made-up keys: whole, cut off, and with headers.
    start, body, end = "-----BEGIN RSA PRIVATE KEY-----", "\nMIIabc+/12\nQUJD==", "\n-----END RSA PRIVATE KEY-----"
    headers = "\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n"
    for key in (start + body + end, start + body, start + headers + body + end, start + headers + body, start):
        for after in ("", "\nand so on.", f"\n{start}{body}{end}"):
            spans = [s for s in Scanner(MORE_RULES).scan([f"x {key}{after}"])[0] if s[2] == "private_key"]
            assert spans[0] == (2, 2 + len(key), "private_key") and len(spans) == 1 + (start in after)


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_a_network_permutes_its_whole_range(size):
    network = Feistel(b"key", "test", size)
    assert sorted(map(network.encrypt, range(size))) == list(range(size))
    assert all(network.decrypt(network.encrypt(k)) == k for k in range(size))


def test_pseudonyms_keep_formats_links_and_can_be_turned_back(spark):
    # Made-up personal data; the second card number has a wrong check digit, the second date does not exist.
    text = "card 4111 1111 1111 1111, 4111111111111112, 2024-02-29, 2024-02-30, +1 (017) 555-7713, 10.0.0.7, 300.1.1.1, ann.lee7@x.org"
    docs = spark.createDataFrame([(1, text), (2, f"again: {text}"), (3, None), (4, "plain")], "doc_id long, text string")
    new = pseudonymise(docs, b"key")
    rows = {r.doc_id: r for r in new.collect()}
    assert rows[2].text == f"again: {rows[1].text}" and rows[3].text == "" and rows[4].text == "plain"
    assert re.sub("[a-z]", "a", re.sub(r"\d", "0", rows[1].text.split(", 10.")[0].split("+")[0])) == re.sub("[a-z]", "a", re.sub(r"\d", "0", text.split("+")[0]))
    assert (rows[1].n_number, rows[1].n_date, rows[1].n_phone, rows[1].n_ip, rows[1].n_email) == (1, 1, 1, 1, 1)
    for private in ("4111 1111 1111 1111", "2024-02-29", "555-7713", "10.0.0.7", "ann.lee7"):
        assert private not in rows[1].text
    assert {r.doc_id: r.text for r in pseudonymise(new, b"key", back=True).collect()} == {1: text, 2: f"again: {text}", 3: "", 4: "plain"}
    assert Pseudonyms(b"other").replace(text)[0] != rows[1].text


def test_values_next_to_each_other_keep_their_pseudonyms():
    # Made-up personal data, two values of most kinds.
    values = [
        "ann.lee7@x.org", "190.137.223.204", "10.0.0.7", "2024-02-29", "29.02.2024", "+1 (826) 555-4081", "+44 20 7946 0958",
        "(826) 555-4081", "826-555-4081", "123-45-6789", "4111 1111 1111 1111", "4111111111111111", "3782 822463 10005",
    ]
    names, back = Pseudonyms(b"key"), Pseudonyms(b"key", back=True)
    new = {v: names.replace(v)[0] for v in values} | {v: v for v in ("123", "12/25", "7")}
    assert all(new[v] != v for v in values)
    pairs = [(a, b) for a in values for b in new] + [(a, b) for a in ("7", "12/25") for b in values]
    for a, b in pairs:
        if a.startswith("+44") and b in ("123", "12/25", "7"):
            continue  # such digits can belong to the number
        for between in (" ", ", ", "\n"):
            text = f"{a}{between}{b}"
            assert names.replace(text)[0] == f"{new[a]}{between}{new[b]}", text
            assert back.replace(names.replace(text)[0])[0] == text


def test_every_social_security_number_can_be_restored():
    # Made-up numbers; the last three cannot be issued.
    names, back = Pseudonyms(b"key"), Pseudonyms(b"key", back=True)
    for k in range(2000):
        text = f"{100 + k % 500}-{1 + k % 99:02}-{1 + k:04}"
        new = names.ssn(text)
        assert new != text and Pseudonyms.ISSUABLE.fullmatch(new) and back.ssn(new) == text
    assert [names.ssn(x) for x in ("000-12-3456", "666-12-3456", "912-12-3456")] == [None] * 3


def url_scores(pages: list[tuple[str, str | None]], texts: list[str]) -> dict[str, float]:
    """Scores of the texts by a plain model of the (url, verdict) pairs it may learn from."""
    seen = {v: Counter() for v in ("allow", "block")}
    for url, verdict in pages:
        padded = "^" * 16 + url
        for k in range(16, len(padded)):
            for context in (0, 1, 2, 4, 8, 16):
                seen[verdict]["in", padded[k - context : k]] += 1
                seen[verdict][padded[k - context : k + 1]] += 1
    out = {}
    for text in texts:
        padded, total = "^" * 16 + text, 0.0
        for k in range(16, len(padded)):
            chance = {"allow": 1 / 256, "block": 1 / 256}
            for context in (0, 1, 2, 4, 8, 16):
                before, end = ("in", padded[k - context : k]), padded[k - context : k + 1]
                if sum(seen[v][before] for v in seen) >= 3:
                    chance = {v: (seen[v][end] + 2 * chance[v]) / (seen[v][before] + 2) for v in seen}
            total += math.log(chance["allow"] / chance["block"])
        out[text] = total / len(text)
    return out


def test_url_scores_equal_a_plain_model(spark):
    urls = [f"http://a{k % 7}.example.org/{('en', 'es', 'fr')[k % 3]}/{k}" for k in range(150)]
    urls += ["http://b.example.net/en/1", "http://b.example.net/en/2", "http://ñ😀.net/é", "no scheme", "http://b.net/" + "x/" * 50_000]
    urls += ["http://b.example.net/en/1"] * 3
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    pages = pages.withColumns({"host": F.lit(1), "rule": F.lit("x"), "gram": F.lit(2), "row": F.lit(0), "score": F.lit("s")})
    found = filter_urls(pages).collect()
    assert sorted(r.page_id for r in found) == list(range(len(urls)))
    held_out = {r.url for r in pages.filter("pmod(xxhash64(url), 5) = 0").collect()}
    learned = [(urls[r.page_id], r.verdict) for r in found if r.rule and urls[r.page_id] not in held_out]
    want = url_scores(learned, list(set(urls)))
    assert {v for _, v in learned} == {"allow", "block"}
    assert all(r.score == pytest.approx(want[urls[r.page_id]], abs=1e-9) for r in found)
    assert want["http://b.example.net/en/1"] < want["http://b.example.net/en/2"]


def test_url_rules_and_model(spark):
    cases = {
        "http://A.Example.ORG/es/1": ("example.org/es/", "block"), "https://example.org/en/12?x": ("example.org/en/1", "block"),
        "http://example.org/en/2": ("org/", "allow"), "http://x.com/de/#a": ("com/de/", "block"), "http://x.com/fr/": ("com/fr/", "allow"),
        "http://org": (None, None), "http://notexample.org/es/": ("org/", "allow"), "x.org/": (None, None), "": (None, None), None: (None, None),
    }
    train = [f"http://good{k}.org/story/{k}" for k in range(200)] + [f"http://casino{k}.com/de/win{k}" for k in range(200)]
    urls = [*cases, *train, "http://good7.net/story/1", "http://casino7.net/win"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {urls[r.page_id]: r for r in filter_urls(pages).collect()}
    assert len(found) == len(urls)
    for url, (rule, verdict) in cases.items():
        assert found[url].rule == rule and found[url].verdict in ((verdict,) if verdict else ("allow", "block"))
    assert (found[None].host, found[None].path, found["http://A.Example.ORG/es/1"].host) == ("", "", "a.example.org")
    assert found["http://good7.net/story/1"].verdict == "allow" and found["http://casino7.net/win"].verdict == "block"
    assert filter_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def quality_rows(count: int) -> tuple[list, list]:
    draw, words = random.Random(3), "river stone cloud amber falcon copper window garden".split()
    docs, labels = [], []
    for k in range(count):
        good = k % 4 > 0
        line = lambda: " ".join(draw.choices(words, k=12)) if good else " | ".join([draw.choice(words)] * 12)
        docs.append((k, "\n".join(line() for _ in range(draw.randint(1, 9)))))
        labels.append((k, int(good)))
    return docs, labels


def test_quality_on_held_out_documents(spark):
    docs, labels = quality_rows(400)
    docs += [(1000, None), (1001, ""), (1002, "\n" * 3000)]
    scored = quality_scores(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int"))
    found = {r.doc_id: r for r in scored.collect()}
    unseen = [k for k, _ in labels if found[k].held_out]
    assert len(unseen) > 40 and sum(found[k].predicted == dict(labels)[k] for k in unseen) >= 0.95 * len(unseen)
    assert all(0 <= r.score <= 1 for r in found.values()) and len(found) == 403
    none = quality_scores(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([], "doc_id long, quality int"))
    assert all(abs(r.score - 0.5) < 1e-9 for r in none.collect())


def test_the_pipeline_keeps_good_distinct_and_clean_documents(spark, tmp_path):
    docs, labels = quality_rows(200)
    leaked = docs[5][1].replace("\n", " ")
    docs += [(900, docs[1][1]), (901, f"{docs[2][1]} {leaked}")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    good = {k for k, label in labels if label}
    assert len(kept & good) >= 0.9 * len(good) and not kept & {5, 900, 901}
    assert len(kept - good) <= 0.1 * (200 - len(good))
