"""Finding personal data: patterns propose spans, checksums confirm them, context scores them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climagrid.session import ship_package

# In the order in which spans are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "local_phone", "secret")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits can only match from its first digit, so later ones are not tried.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Looks ahead only, so an account may start within a string that proved to be none.
IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")
WORD_END = re.compile(r"(?<=[A-Z0-9])(?![A-Za-z0-9])")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{2,5}\)?[ /.-][0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9.-])")
SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+(?![A-Za-z0-9+/_-])")

#: Characters of an account number by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC"}.items() for country in countries.split()}

# Words before a span that speak for its kind.
CONTEXT = {
    "email": r"mail|contact|write|reach",
    "ip": r"\bip\b|address|host|server|login",
    "card": r"card|visa|credit|payment|karte|carte|tarjeta",
    "phone": r"phone|call|tel|mobile|fax|telefon",
    "iban": r"iban|account|bank|konto|compte|cuenta",
    "national_id": r"ssn|social security|national id|tax id",
    "local_phone": r"phone|call us|tel\b|tel[.:]|mobile|fax|telefon|téléphone|teléfono",
    "secret": r"token|secret|passw|api.?key|access.?key|private.?key",
}
CONTEXT = {kind: re.compile(words, re.IGNORECASE) for kind, words in CONTEXT.items()}
CONTEXT_CHARS = 40
#: What a confirmed pattern is worth alone; context adds 0.3.  Spans of the base kinds always
#: stay, others from ACCEPTED on.
PRIOR = {"email": 0.7, "ip": 0.5, "card": 0.7, "phone": 0.6, "iban": 0.7, "national_id": 0.3,
         "local_phone": 0.2, "secret": 0.2}
ACCEPTED = 0.5

SPANS = "array<struct<kind string, start int, end int, score double>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                ("score", pa.float64())]))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) per input row; a span has kind, start, end (code points) and score.

    Email addresses, IPv4 addresses, payment cards (Luhn) and international phone numbers are
    reported wherever their pattern and check hold.  Bank accounts (mod-97), national ids, local
    phone numbers and secrets are reported if checksum and nearby words together score at
    least ``ACCEPTED``.  Spans come by kind, then start; those of one kind never overlap.  A
    NULL or empty text has none.  Work is linear in the length of a text.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([find_spans(t.as_py() or "") for t in batch.column(1)], SPAN_TYPE)
            yield pa.record_batch({"doc_id": batch.column(0), "spans": found})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        scan, f"doc_id long, spans {SPANS}")


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def luhn(digits: str) -> bool:
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(twice) + sum(int(d) for d in digits[::-2])) % 10 == 0


def mod97(account: str) -> bool:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ outwards: a long run of letters is read once, not once for each letter."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers, whatever capitals or digits follow: they end with a word, at the length
    that their country fixes; where it is not known, at the last word end that passes the check."""
    free = 0
    for m in IBAN.finditer(text):
        start, last = m.span(1)
        if start < free:
            continue
        fixed = IBAN_LENGTHS.get(text[start:start + 2])
        for end in reversed([e.start() for e in WORD_END.finditer(text, start, last + 1) if e.start() <= last]):
            account = text[start:end].replace(" ", "")
            if (len(account) == fixed if fixed else len(account) >= 15) and mod97(account):
                yield start, end
                free = end
                break


def _matches(pattern: re.Pattern, text: str, check) -> Iterator[tuple[int, int]]:
    return (m.span() for m in pattern.finditer(text) if check(m[0]))


CHECKS = {
    "ip": (IP, lambda x: all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in x.split("."))),
    "card": (CARD, lambda x: 13 <= len(d := _digits(x)) <= 19 and luhn(d)),
    "phone": (PHONE, lambda x: 9 <= len(_digits(x)) <= 15),
    "national_id": (NATIONAL_ID, lambda x: x[:3] not in ("000", "666") and x[0] != "9"),
    "local_phone": (LOCAL_PHONE, lambda x: 7 <= len(_digits(x)) <= 12),
    "secret": (SECRET, lambda x: any(c.isdigit() for c in x) and any(c.isalpha() for c in x)),
}


FINDERS = {"email": _emails, "iban": _accounts}


def find_spans(text: str) -> list[dict]:
    spans = []
    for kind in KINDS:
        for start, end in FINDERS[kind](text) if kind in FINDERS else _matches(CHECKS[kind][0], text, CHECKS[kind][1]):
            near = CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start)
            score = round(PRIOR[kind] + 0.3 * bool(near), 2)
            if kind in BASE_KINDS or score >= ACCEPTED:
                spans.append({"kind": kind, "start": start, "end": end, "score": score})
    return spans
