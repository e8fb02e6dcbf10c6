"""Personal data replaced by pseudonyms of the same format.

A keyed Feistel network permutes the values of each format: a card number
becomes another card number with a right check digit, a date another date.
Equal values get equal pseudonyms in every document, so records stay linked,
and the key's owner can turn them back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from datetime import date, timedelta
from functools import lru_cache
from math import isqrt

from pyspark.sql import DataFrame

from cellar.llm.common import id_and_text, map_rows

ROUNDS = 10
#: Dates from 1900 to 2099 are permuted among themselves.
FIRST_DAY, DAYS = date(1900, 1, 1), (date(2100, 1, 1) - date(1900, 1, 1)).days


class Feistel:
    """A keyed permutation of 0 .. size - 1, with its inverse."""

    def __init__(self, key: bytes, name: str, size: int):
        self.size = size
        self.left = isqrt(size - 1) + 1 if size > 1 else 1
        self.right = -(-size // self.left)
        self.key = hashlib.blake2b(name.encode(), key=key[:64], digest_size=32).digest()

    def _mix(self, turn: int, half: int) -> int:
        data = turn.to_bytes(1, "big") + half.to_bytes(64, "big")
        return int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=32).digest(), "big")

    def _once(self, value: int, turns: range, sign: int) -> int:
        a, b = divmod(value, self.right)
        for turn in turns:
            if turn % 2:
                b = (b + sign * self._mix(turn, a)) % self.right
            else:
                a = (a + sign * self._mix(turn, b)) % self.left
        return a * self.right + b

    def _walk(self, value: int, turns: range, sign: int) -> int:
        # The halves span slightly more than size; a value outside is permuted again.
        value = self._once(value, turns, sign)
        while value >= self.size:
            value = self._once(value, turns, sign)
        return value

    def encrypt(self, value: int) -> int:
        return self._walk(value, range(ROUNDS), 1)

    def decrypt(self, value: int) -> int:
        return self._walk(value, range(ROUNDS - 1, -1, -1), -1)


def check_digit(digits: str) -> int:
    """The Luhn check digit that belongs after these digits."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[::-2])
    return -(sum(doubled) + sum(map(int, digits[-2::-2]))) % 10


def is_card(digits: str) -> bool:
    return check_digit(digits[:-1]) == int(digits[-1])


class Pseudonyms:
    """Finds personal data and replaces it; ``back=True`` restores what was replaced."""

    EMAIL = re.compile(r"(?P<email>[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)")
    #: Every number or date below holds such a run; most texts hold none and are done after this test.
    RUN = re.compile(r"\d[\d() ./-]{5,}\d", re.ASCII)
    _IP = r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d|@)"
    _DATE = r"(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?![\w@-]|[./]\d)"
    _LOCAL = r"(?:\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?![\w@-])"
    _SSN = r"\d{3}-\d\d-\d{4}(?![\w@-])"
    #: Usual card layouts, each ending with the card: no group, 4-4-4-4, 4-6-5 and 4-6-4.
    _CARD = r"(?:\d{12,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?![\w@]|-\d)"
    #: A space inside a number, not the one before the next value; of many groups of four, the last four are the card.
    _SPACE = rf" (?!{_IP}|{_DATE}|{_LOCAL}|{_SSN}|{_CARD}(?![ -]\d{{4}}(?!\d)))"
    #: With +1, ten digits follow; other countries' numbers have 15 digits at most.
    _ABROAD = (
        r"\+(?:1[ ./-]?(?:\(\d{3}\)|\d{3})[ ./-]?\d{3}[ ./-]?\d{4}(?![\w@-])"
        rf"|\d(?:(?:[()/-]|\.(?! )|{_SPACE}){{0,3}}\d){{6,14}}(?![\w@-]))"
    )
    #: Digits in any other groups may be a card too.
    _GROUPS = rf"\d(?:(?:-|{_SPACE})?\d){{11,18}}(?![\w@-]|\.\d)"
    NUMBER = re.compile(
        rf"(?<![\w.+@-])(?:(?P<ip>{_IP})|(?P<date>{_DATE})|(?P<phone>{_ABROAD}|{_LOCAL})|(?P<ssn>{_SSN})"
        rf"|(?P<number>{_CARD}|{_GROUPS}))",
        re.ASCII,
    )
    CARDS = re.compile(_CARD, re.ASCII), re.compile(_GROUPS, re.ASCII)
    DIGITS = re.compile(r"\d+", re.ASCII)
    #: Social security numbers that can exist: no part is all zeros, and the first is neither 666 nor 900 or more.
    ISSUABLE = re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", re.ASCII)
    KINDS = ("email", "ip", "date", "phone", "ssn", "number")

    def __init__(self, key: bytes, back: bool = False):
        self.key, self.turn = key, "decrypt" if back else "encrypt"
        self.network = lru_cache(maxsize=4096)(lambda name, size: getattr(Feistel(key, name, size), self.turn))

    def characters(self, name: str, text: str, keep: int = 0) -> str:
        """Digits become digits, letters letters of the same case; the rest and the first ``keep`` stay."""
        spots = [i for i, c in enumerate(text) if c.isalnum() and i >= keep]
        sizes = [10 if text[i].isdigit() else 26 for i in spots]
        value, total = 0, 1
        for i, size in zip(spots, sizes):
            value = value * size + (ord(text[i].lower()) - ord("0" if size == 10 else "a"))
            total *= size
        value = self.network(f"{name} {sizes}", total)(value)
        out = list(text)
        for i, size in zip(reversed(spots), reversed(sizes)):
            value, c = divmod(value, size)
            new = chr(c + ord("0" if size == 10 else "a"))
            out[i] = new.upper() if text[i].isupper() else new
        return "".join(out)

    def email(self, text: str) -> str:
        # One domain for each number of letters would tell nothing: the name is replaced, the host stays.
        name, _, host = text.partition("@")
        return f"{self.characters('email ' + host.lower(), name)}@{host}"

    def ip(self, text: str) -> str | None:
        parts = list(map(int, text.split(".")))
        if max(parts) > 255 or any(len(p) > 1 and p[0] == "0" for p in text.split(".")):
            return None
        value = self.network("ip", 1 << 32)(int.from_bytes(bytes(parts), "big"))
        return ".".join(map(str, value.to_bytes(4, "big")))

    def date(self, text: str) -> str | None:
        iso = text[4] == "-"
        try:
            day = date(*map(int, text.split("-"))) if iso else date(int(text[6:]), int(text[3:5]), int(text[:2]))
        except ValueError:
            return None
        at = (day - FIRST_DAY).days
        if not 0 <= at < DAYS:
            return None
        day = FIRST_DAY + timedelta(days=self.network("date", DAYS)(at))
        return day.isoformat() if iso else day.strftime(f"%d{text[2]}%m{text[5]}%Y")

    def phone(self, text: str) -> str:
        return self.characters("phone", text, keep=2 if text[0] == "+" else 0)

    def ssn(self, text: str) -> str | None:
        """Issuable numbers are permuted among themselves; others are left alone."""
        if not self.ISSUABLE.fullmatch(text):
            return None
        text = self.characters("ssn", text)
        while not self.ISSUABLE.fullmatch(text):
            text = self.characters("ssn", text)
        return text

    def number(self, text: str, shorter: int = 0) -> str | None:
        """Card numbers keep a right check digit; other long numbers are left alone.

        If the first ``shorter`` digits are no card number, those of the pseudonym are none either.
        """
        digits = re.sub(r"\D", "", text)
        if not is_card(digits):
            return None
        head = self.characters("card", digits[:-1])
        while shorter and is_card(head[:shorter]):
            head = self.characters("card", head)
        new = iter(head + str(check_digit(head)))
        return "".join(next(new) if c.isdigit() else c for c in text)

    def card(self, text: str, start: int) -> tuple[int, str | None]:
        """Where the card number from ``start`` ends, and its pseudonym: a usual layout goes before other groups."""
        shorter = 0
        for pattern in self.CARDS:
            if (m := pattern.match(text, start)) and (digits := sum(map(str.isdigit, m[0]))) > shorter:
                if new := self.number(m[0], shorter):
                    return m.end(), new
                shorter = digits
        # What follows the first group may be a card number.
        return self.DIGITS.match(text, start).end(), None

    def numbers(self, text: str, counts: dict[str, int]) -> str:
        """The text with pseudonyms for all but addresses of e-mail; the search goes on right after each value."""
        out, done, at = [], 0, 0
        while m := self.NUMBER.search(text, at):
            kind = m.lastgroup
            at, new = self.card(text, m.start()) if kind == "number" else (m.end(), getattr(self, kind)(m[0]))
            if new is not None:
                out += text[done : m.start()], new
                done = at
                counts[kind] += 1
        return "".join(out) + text[done:]

    def replace(self, text: str) -> tuple[str, dict[str, int]]:
        """The text with pseudonyms, and how many values of each kind were replaced."""
        counts = dict.fromkeys(self.KINDS, 0)

        def swap(m: re.Match) -> str:
            counts["email"] += 1
            return self.email(m[0])

        if "@" in text:
            text = self.EMAIL.sub(swap, text)
        if self.RUN.search(text):
            text = self.numbers(text, counts)
        return text, counts


def pseudonymise(
    docs: DataFrame, key: bytes, back: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, text with pseudonyms, and a count for each kind of value.

    A null text stays null with zero counts.  ``back=True`` with the same key
    restores the values of such texts.
    """

    def make():
        names = Pseudonyms(key, back)

        def work(ids: list, texts: list) -> Iterator[tuple]:
            for doc_id, text in zip(ids, texts):
                new, counts = names.replace(text)
                yield doc_id, new, *counts.values()

        return work

    schema = "doc_id long, text string, " + ", ".join(f"n_{kind} int" for kind in Pseudonyms.KINDS)
    return map_rows(id_and_text(docs, id_col, text_col), schema, make)
