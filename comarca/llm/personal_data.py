"""Personal data in text: patterns propose spans, checksums confirm them, context scores them.

E-mail addresses, IP addresses, payment cards and international phone numbers
count wherever their form and checksum hold. Account numbers (IBAN) must pass
the mod-97 check. National phone numbers and other long numbers are common in
ordinary text, so they count only if a word nearby says what they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from .textwise import add_columns

#: Kinds in the order in which spans are listed; the first four need no context.
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone", "national_id", "secret")
#: Characters on each side of a span that are searched for context words.
CONTEXT = 40
#: A span needs at least this score.
LEAST_SCORE = 0.5

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_domain = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
_ip = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}").finditer
_card = re.compile(r"[0-9](?:[ -]?[0-9])+").finditer
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer
_iban = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))").finditer
_word_end = re.compile(r"(?<=[A-Z0-9])(?![A-Za-z0-9])").match
_local_phone = re.compile(r"(?<![0-9+(.-])\(?0?[0-9]{2,4}\)?[ ./-][0-9]{3,4}[ ./-][0-9]{3,4}(?![0-9-])").finditer
_national_id = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])").finditer
_secret = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+").finditer

#: Characters of an account number by country.
IBAN_LENGTHS = {
    country: int(size)
    for size, *countries in map(
        str.split,
        (
            "15 NO", "16 BE", "18 DK FI FK FO GL NL SD", "19 MK SI", "20 AT BA EE KZ LT LU MN XK", "21 CH HR LI LV",
            "22 BG BH CR DE GB GE IE ME RS VA", "23 AE GI IL IQ OM SO TL", "24 AD CZ ES MD PK RO SA SE SK TN VG",
            "25 LY PT ST", "26 IS TR", "27 BI DJ FR GR IT MC MR SM", "28 AL AZ BY CY DO GT HN HU LB NI PL SV",
            "29 BR EG PS QA UA", "30 JO KW MU YE", "31 MT SC", "32 LC", "33 RU",
        ),
    )
    for country in countries
}

#: Words that raise a kind's score when they stand near a span.
CONTEXT_WORDS = {
    "email": "email e-mail mail correo courriel contact kontakt",
    "ip": "ip address host server adresse",
    "card": "card credit visa mastercard payment tarjeta carte karte",
    "phone": "phone tel call mobile fax telefon teléfono téléphone",
    "iban": "iban account bank konto cuenta compte",
    "local_phone": "phone tel call mobile fax telefon teléfono téléphone",
    "national_id": "ssn social security",
    "secret": "token secret password passwd api_key apikey key bearer",
}
_context = {
    kind: re.compile(r"(?<!\w)(?:" + "|".join(map(re.escape, words.split())) + r")(?!\w)", re.I).search
    for kind, words in CONTEXT_WORDS.items()
}
#: What form and checksum alone are worth; context adds 0.4.
OWN_SCORE = {"email": 0.6, "ip": 0.5, "card": 0.6, "phone": 0.6, "iban": 0.6}


class Span(NamedTuple):
    """A place in a text, end exclusive, with what it holds and how sure that is."""

    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    """The check of payment card numbers."""
    doubled = [int(d) for d in digits[-2::-2]]
    return not (sum(map(int, digits[::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10


def passes_mod97(account: str) -> bool:
    """The check of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """An address starts as far left of its @ as its characters, or the last address, allow."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        domain = _domain(text, at + 1) if local else None
        if domain:
            yield at - local, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers end with a word, which need not be the last that could belong to them."""
    free = 0
    for match in _iban(text):
        start = match.start()
        for end in range(match.end(1), start + 14, -1) if start >= free else ():
            if _word_end(text, end):
                account = text[start:end].replace(" ", "")
                if len(account) == IBAN_LENGTHS.get(account[:2], max(15, len(account))) and passes_mod97(account):
                    yield start, end
                    free = end
                    break


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose form and checksum are right, kind by kind."""
    for start, end in _emails(text):
        yield "email", start, end
    for match in _ip(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) < 4 and int(part) <= 255 for part in parts):
            yield "ip", *match.span()
    for match in _card(text):
        if match.end() - match.start() >= 16:
            digits = _digits(match[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                yield "card", *match.span()
    for match in _phone(text):
        if 8 <= len(_digits(match[0])) <= 15:
            yield "phone", *match.span()
    for start, end in _accounts(text):
        yield "iban", start, end
    for kind, matches in (("local_phone", _local_phone), ("national_id", _national_id), ("secret", _secret)):
        for match in matches(text):
            if kind != "secret" or _digits(match[0]):
                yield kind, *match.span()


def find_spans(text: str | None) -> list[Span]:
    """All spans of a text in the order of ``KINDS``, then by place.

    Spans of the first four kinds always stay. Others go if they score less
    than ``LEAST_SCORE`` or overlap one that stays.
    """
    text = text or ""
    spans: list[Span] = []
    taken = bytearray(len(text))  # 1 where a span lies
    for kind, start, end in proposals(text):
        base = KINDS.index(kind) < 4
        if not base and taken.find(1, start, end) >= 0:
            continue
        around = f"{text[max(0, start - CONTEXT) : start]} \n {text[end : end + CONTEXT]}"
        score = OWN_SCORE.get(kind, 0.3) + (0.4 if _context[kind](around) else 0)
        if base or score >= LEAST_SCORE:
            spans.append(Span(kind, start, end, round(score, 2)))
            taken[start:end] = b"\1" * (end - start)
    return spans


def find_personal_data(documents: DataFrame, *, text: str = "text", drop: Sequence[str] = ()) -> DataFrame:
    """Every row with ``spans``: kind, start and end in code points, and score.

    Whole texts are searched; NULL and empty texts have no spans. A column of
    that name is replaced, all others but those in ``drop`` stay, and repeated
    rows stay repeated. Nothing is shuffled.
    """

    def found(texts: list[str | None]) -> list[list[list[dict]]]:
        return [[[span._asdict() for span in find_spans(text)] for text in texts]]

    kind = "spans array<struct<kind:string,start:int,end:int,score:double>>"
    return add_columns(documents, text, kind, lambda: found, drop=drop)


def mask(text: str | None, spans: list[Span]) -> str | None:
    """The text with each span replaced by its kind in angle brackets."""
    if text is None:
        return None
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            parts += [text[at : span.start], f"<{span.kind}>"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])
