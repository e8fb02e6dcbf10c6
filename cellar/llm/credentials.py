"""Secrets in texts, found through an inverted index of trigrams.

Each rule's pattern is turned into a Boolean query over trigrams that any match
must hold.  Every batch of documents gets its own index of the trigrams that
the queries name; intersecting the postings gives the few documents where the
pattern itself has to run.  A rule whose pattern demands no trigram runs over
all documents.  Nothing is shuffled.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
from pyspark.sql import DataFrame

from cellar.llm.common import id_and_text, map_rows


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int
    least: int


#: The kinds that are reported with counts of their own.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
#: A private key up to its END line, or to the last of its base64 lines where that is missing.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*(?:-(?!----)[^-]*)*-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:\r?\n[A-Za-z-]+: [^\r\n]*)*(?:(?:\r?\n){1,2}[ \t]*[A-Za-z0-9+/]+={0,2}[ \t]*(?=[\r\n]|\Z))*)"
)
#: Further kinds with a fixed, public format.
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY, 0, 1),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 1),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 1),
)

#: A query is a set of alternatives, each a set of trigrams that must all be there; {()} asks for nothing.
Query = frozenset[frozenset[str]]
ANY: Query = frozenset({frozenset()})
#: Alternatives kept while strings are joined; beyond it the strings are closed into a query.
MOST = 64


def both(a: Query, b: Query) -> Query:
    found = frozenset(x | y for x in a for y in b)
    return found if len(found) <= MOST else min(a, b, key=lambda q: (q == ANY, len(q)))


def trigrams(texts: frozenset[str]) -> Query:
    found = frozenset(frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in texts)
    return ANY if frozenset() in found else found


def needed(items: list) -> tuple[frozenset[str] | None, Query]:
    """What a parsed pattern demands: all strings it can match if they are few, else None; and a query."""
    exact: frozenset[str] | None = frozenset({""})
    query, whole = ANY, True
    for kind, value in items:
        strings, more = None, ANY
        if kind is op.LITERAL:
            strings = frozenset({chr(value).lower()})
        elif kind is op.SUBPATTERN:
            strings, more = needed(value[3])
        elif kind is op.BRANCH:
            parts = [needed(branch) for branch in value[1]]
            if all(s is not None for s, _ in parts):
                strings = frozenset().union(*(s for s, _ in parts))
            else:
                parts = [both(q, trigrams(s)) if s is not None else q for s, q in parts]
                more = ANY if ANY in parts else frozenset().union(*parts)
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1) and (inner := needed(value[2])[0]) is not None:
            strings = inner | {""}
        elif kind is op.MAX_REPEAT and value[0] > 0:
            inner, more = needed(value[2])
            more = both(more, trigrams(inner)) if inner is not None else more
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            strings = frozenset(chr(c).lower() for _, c in value)
        query = both(query, more)
        if strings is not None and len(exact) * len(strings) <= MOST:
            exact = frozenset(a + b for a in exact for b in strings)
        else:  # a gap: what was gathered so far is closed, and a new string begins
            query, whole = both(query, trigrams(exact)), False
            exact = strings if strings is not None and len(strings) <= MOST else frozenset({""})
    return (exact, query) if whole else (None, both(query, trigrams(exact)))


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, that a text must hold for the pattern to match."""
    exact, query = needed(list(parser.parse(pattern, re.ASCII)))
    return both(query, trigrams(exact)) if exact is not None else query


class TrigramIndex:
    """Postings of some trigrams over a batch of texts; ASCII letters count as lower case."""

    def __init__(self, wanted: list[str]):
        self.code = {t: int.from_bytes(t.encode("ascii"), "big") for t in wanted}
        self.number = np.zeros(1 << 24, dtype=np.uint16)
        for n, code in enumerate(self.code.values(), 1):
            self.number[code] = n
        self.order = {t: n for n, t in enumerate(self.code, 1)}

    def postings(self, texts: list[str]) -> dict[int, set[int]]:
        found: dict[int, set[int]] = {}
        for row, text in enumerate(texts):
            data = np.frombuffer(text.encode().lower(), dtype=np.uint8)
            if len(data) > 2:
                code = data[:-2].astype(np.int32) << 16
                code |= data[1:-1].astype(np.int32) << 8
                code |= data[2:]
                hits = self.number[code]
                for n in set(hits[hits > 0].tolist()):
                    found.setdefault(n, set()).add(row)
        return found

    def candidates(self, query: Query, postings: dict[int, set[int]], rows: int) -> set[int]:
        if query == ANY:
            return set(range(rows))
        found: set[int] = set()
        for alternative in query:
            found |= set.intersection(*(postings.get(self.order[t], set()) for t in alternative))
        return found


class Scanner:
    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(r, re.compile(r.pattern, re.ASCII), trigram_query(r.pattern)) for r in rules]
        self.index = TrigramIndex(sorted({t for _, _, q in self.rules for a in q for t in a}))

    def scan(self, texts: list[str]) -> list[list[tuple[int, int, str]]]:
        """For each text the (start, end, kind) of its secrets, in the order of start, then rule."""
        found: list[list] = [[] for _ in texts]
        postings = self.index.postings(texts)
        for order, (rule, pattern, query) in enumerate(self.rules):
            for row in self.index.candidates(query, postings, len(texts)):
                for m in pattern.finditer(texts[row]):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found[row].append((m.start(), order, m.end(), rule.kind))
        return [[(a, b, kind) for a, _, b, kind in sorted(spans)] for spans in found]


def joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    ``spans`` lists every find as ``kind:start:end`` in code points, end
    exclusive; ``base_sha256`` is the digest of the same list without the
    further kinds.  A null or empty text has no spans and the digest of the
    empty text.
    """
    base = [r.kind for r in BASE_RULES]

    def make():
        scanner = Scanner(rules)

        def scan(ids: list, texts: list) -> Iterator[tuple]:
            for doc_id, spans in zip(ids, scanner.scan(texts)):
                own = [s for s in spans if s[2] in base]
                counts = [sum(s[2] == kind for s in own) for kind in base]
                yield doc_id, *counts, hashlib.sha256(joined(own).encode()).hexdigest(), joined(spans)

        return scan

    return map_rows(
        id_and_text(docs, id_col, text_col),
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
        make,
    )
