"""Finds and masks personal data in whole texts.

Regular expressions propose spans, validators confirm them (number ranges, the
Luhn check of card numbers, the mod-97 check of bank accounts), and words near
a span raise its score.  E-mail and IP addresses, card and phone numbers count
on their own form alone; bank accounts and social security numbers, whose form
is less telling, also need a score of ``ACCEPTED``.

Every scan is linear in the length of the text, whatever it holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.tables import read

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
BASE_KINDS = KINDS[:4]

#: Score of a confirmed span without helpful words nearby, what such a word
#: adds, how many characters before the span count, and the least score kept.
SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.6, "ssn": 0.2}
NEARBY, NEAR_CHARACTERS, ACCEPTED = 0.4, 60, 0.5
CONTEXT = {
    "email": ("mail", "contact", "write"), "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "payment"), "phone": ("phone", "call", "tel", "mobile"),
    "iban": ("iban", "account", "bank"), "ssn": ("ssn", "social security"),
}

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def mod97(account: str) -> bool:
    """The check sum of international bank account numbers."""
    moved = account[4:] + account[:4]
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """What ``[A-Za-z0-9._%+-]+@`` and a domain would match from the left,
    found from each ``@`` outwards so that long words cost nothing extra."""
    free, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > free and not _NOT_LOCAL.match(text, start - 1):
                start -= 1
            if start < at:
                free = domain.end()
                yield start, free
        at = text.find("@", max(at + 1, free))


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def find_spans(text: str | None) -> list[tuple[int, int, str, float]]:
    """All confirmed spans as ``(start, end, kind, score)``, by start and then
    in the order of ``KINDS``; places count characters."""
    if not text:
        return []
    found = [(s, e, "email") for s, e in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append((*m.span(), "phone"))
    for m in _IBAN.finditer(text):
        if mod97(m[0].replace(" ", "")):
            found.append((*m.span(), "iban"))
    found += [(*m.span(), "ssn") for m in _SSN.finditer(text)]
    scored = []
    for start, end, kind in found:
        before = text[max(0, start - NEAR_CHARACTERS):start].lower()
        score = min(1.0, SCORE[kind] + NEARBY * any(w in before for w in CONTEXT[kind]))
        if kind in BASE_KINDS or score >= ACCEPTED:
            scored.append((start, end, kind, score))
    return sorted(scored, key=lambda s: (s[0], KINDS.index(s[2])))


def mask(text: str | None) -> str | None:
    """The text with every span replaced by its kind, like ``<EMAIL>``.
    Overlapping spans are replaced together, under the first one's kind."""
    if not text:
        return text
    out, at = [], 0
    for start, end, kind, _ in find_spans(text):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """One row per document row with its ``spans``: an array of ``start``,
    ``end`` (exclusive), ``kind`` and ``score``.  Null and empty texts have
    none; nothing is shuffled, so no source or text length is a hot spot."""
    schema = "doc_id long, spans array<struct<start:int,end:int,kind:string,score:double>>"
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()),
                      ("score", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[dict(zip(("start", "end", "kind", "score"), s)) for s in find_spans(t.as_py())]
                    for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(span))], ["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with their personal data masked and ``n_chars``, where
    there is such a column, brought up to date.  All rows stay."""
    masked = F.udf(mask, "string", useArrow=True)(F.col("text"))
    out = documents.withColumn("text", masked)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in out.columns else out


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind and all places."""
    found = find_personal_data(read(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        F.array_max(F.transform("spans", lambda s: s["score"])).alias("top_score"))
