"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust a score.

E-mail addresses, IP addresses, card numbers and international phone numbers are always reported
when pattern and validator agree. Account numbers, social security numbers and national phone
numbers look like ordinary numbers, so they also need a score that their validator and the words
around them have to reach. Null and empty texts have no spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe.llm import frames

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "local_phone")
MIN_SCORE = 0.6
CONTEXT = 50    # characters before a span in which context words count

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits starts; possessive runs keep long numbers linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

# Characters of an account number by country, so that a word after the number is not taken for its end.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}


def account_pattern() -> re.Pattern:
    """Account numbers in groups of four: of their country's length, or of any length for other countries."""
    known = [f"(?:{c.replace(' ', '|')})[0-9]{{2}}(?:\\x20?[A-Z0-9]{{4}}){{{n // 4 - 1}}}"
             + (f"\\x20?[A-Z0-9]{{{n % 4}}}" if n % 4 else "") for n, c in ACCOUNT_LENGTHS.items()]
    other = (f"(?!{'|'.join(ACCOUNT_LENGTHS.values()).replace(' ', '|')})"
             r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?")
    return re.compile(rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])")


# Further kinds: pattern, score of a valid match alone, and the words before it that raise the score.
FURTHER = {
    "iban": (account_pattern(), 0.8, re.compile(r"iban|account|konto|compte|cuenta", re.I)),
    "ssn": (re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
            0.4, re.compile(r"ssn|social security|tax id", re.I)),
    "local_phone": (re.compile(r"(?<![0-9+(])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])"),
                    0.4, re.compile(r"phone|call|mobile|fax|tel\b|t[ée]l[ée]|telefon|llama", re.I)),
}
CONTEXT_BONUS = 0.4


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of a text."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Checksum of payment cards: every second digit from the right counts double."""
    total = sum(int(d) for d in digits[-1::-2])
    total += sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(iban: str) -> bool:
    """Checksum of international account numbers."""
    code = iban.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def issued_ssn(number: str) -> bool:
    area, group, serial = number.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


VALID = {"iban": mod97, "ssn": issued_ssn, "local_phone": lambda s: True}


def emails(text: str) -> Iterator[Span]:
    """Local part, at sign and a domain with a dot. Found from the at signs, so long words cost no more."""
    free = 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield Span("email", start, domain.end(), 1.0)
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def valid_matches(kind: str, pattern: re.Pattern, text: str) -> Iterator[re.Match]:
    """Matches that the validator accepts. One that it rejects may hide the start of another, so the search goes on in it."""
    m = pattern.search(text)
    while m:
        valid = VALID[kind](m[0])
        if valid:
            yield m
        m = pattern.search(text, m.end() if valid else m.start() + 1)


def find_spans(text: str) -> list[Span]:
    """All spans of a text, by kind as listed in ``KINDS``, then by place."""
    spans = list(emails(text))
    if not DIGIT.search(text):
        return spans
    spans += [Span("ip", *m.span(), 1.0) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(Span("card", *m.span(), 1.0))
    spans += [Span("phone", *m.span(), 1.0) for m in PHONE.finditer(text)
              if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    taken = [(s.start, s.end) for s in spans]
    for kind, (pattern, alone, words) in FURTHER.items():
        for m in valid_matches(kind, pattern, text):
            if not any(a < m.end() and m.start() < b for a, b in taken):
                score = alone + CONTEXT_BONUS * bool(words.search(text, max(0, m.start() - CONTEXT), m.start()))
                if score >= MIN_SCORE:
                    spans.append(Span(kind, *m.span(), min(score, 1.0)))
    return spans


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for s in sorted(spans, key=lambda s: (s.start, -s.end)):
        if s.start >= at:
            out += [text[at:s.start], f"[{s.kind.upper()}]"]
        at = max(at, s.end)
    return "".join([*out, text[at:]])


def joined(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced in ``text``; ``n_chars``, where there is one, follows the new text.

    Texts without personal data, nulls among them, stay as they are.
    """
    def cleaned(batches):
        for batch in frames.slices(batches):
            new = [t if not t or not (s := find_spans(t)) else redact(t, s) for t in batch.column("text").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(new, pa.string()))

    out = docs.mapInArrow(cleaned, docs.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    def found(batches):
        for batch in frames.slices(batches):
            rows = [find_spans(t) for t in frames.texts(batch)]
            base = [joined([s for s in spans if s.kind in BASE_KINDS]) for spans in rows]
            yield frames.table(
                batch.column("doc_id"),
                **{f"n_{k}": pa.array([sum(s.kind == k for s in spans) for spans in rows], pa.int64()) for k in BASE_KINDS},
                base_sha256=pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base], pa.string()),
                spans=pa.array([joined(spans) for spans in rows], pa.string()))

    docs = frames.doc_columns(frames.read_table(spark, data_dir, "documents"))
    return docs.mapInArrow(found, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                                  "base_sha256 string, spans string")
