"""Find personal data in texts: patterns propose spans, checks confirm them, nearby words weigh in."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "local_phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-])[0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9.-])")

#: How sure a span of each kind is by its form and checks alone, and what a nearby word adds.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9, "ssn": 0.4, "local_phone": 0.3}
CONTEXT_BONUS = 0.3
CONTEXT_CHARACTERS = 40
CONTEXT = {
    "email": re.compile(r"mail|contact|correo|courriel", re.I),
    "ip": re.compile(r"\b(?:ip|host|server|address|adresse)\b", re.I),
    "card": re.compile(r"card|visa|credit|karte|carte|tarjeta", re.I),
    "phone": re.compile(r"phone|call|\btel|mobil|fax|telefon|téléphone|teléfono", re.I),
    "iban": re.compile(r"iban|account|konto|compte|cuenta", re.I),
    "ssn": re.compile(r"\bssn\b|social security|tax id", re.I),
}
CONTEXT["local_phone"] = CONTEXT["phone"]
#: Kinds that count whatever their score; the others need at least LEAST_SCORE.
CERTAIN_KINDS = ("email", "ip", "card", "phone")
LEAST_SCORE = 0.6


def luhn_valid(digits: str) -> bool:
    """Double every second digit from the right; the sum of all digits must end in 0."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def iban_valid(text: str) -> bool:
    """With the first four characters moved to the end and letters as 10 to 35, the rest by 97 is 1."""
    compact = text.replace(" ", "")
    return 15 <= len(compact) <= 34 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        if domain := _DOMAIN.match(text, at + 1):
            # The longest local part that begins after the previous match.
            start = at
            while start > free and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
                start -= 1
            if start < at:
                free = domain.end()
                yield start, free
        at = text.find("@", max(at + 1, free))


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for run in _DOTTED_NUMBERS.finditer(text):
        numbers, start = run[0].split("."), run.start()
        for k in range(0, len(numbers) - 3, 4):
            four = numbers[k:k + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(n.lstrip("0")) <= 3 and int(n.lstrip("0") or 0) <= 255 for n in four):
                yield start, end
            start = end + 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) by kind in the order of KINDS, then by start; ends are exclusive."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *span) for span in _addresses(text)]
    found += [("card", *m.span()) for m in _CARD.finditer(text)
              if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and luhn_valid(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    found += [("iban", *m.span()) for m in _IBAN.finditer(text) if iban_valid(m[0])]
    found += [("ssn", *m.span()) for m in _SSN.finditer(text)]
    found += [("local_phone", *m.span()) for m in _LOCAL_PHONE.finditer(text)]
    spans = []
    for kind, start, end in found:
        near = text[max(0, start - CONTEXT_CHARACTERS):start] + "\n" + text[end:end + CONTEXT_CHARACTERS]
        score = min(1.0, SCORES[kind] + CONTEXT_BONUS * bool(CONTEXT[kind].search(near)))
        if kind in CERTAIN_KINDS or score >= LEAST_SCORE:
            spans.append((kind, start, end, score))
    return spans


def mask(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    """Put <kind> in place of each span; where spans overlap, the first one names them all."""
    parts, at = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: s[1]):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find e-mail and IP addresses, card, phone, account and social security numbers.

    Card numbers must pass the Luhn check and IBANs the mod-97 check. Social security numbers and
    phone numbers without a country code need a fitting word within 40 characters.

    Returns one row for each row of docs: the id column, spans (kind, start, end, score; in characters,
    ordered by kind and start) and masked (the text with <kind> in place of each span; null stays
    null). Rows with equal ids stay apart, and other columns of docs are ignored.
    """
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = part["text"].to_pylist()
                spans = [find_spans(text or "") for text in texts]
                masked = [text if text is None else mask(text, s) for text, s in zip(texts, spans)]
                rows = [[dict(zip(("kind", "start", "end", "score"), s)) for s in found] for found in spans]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(rows, span_type), pa.array(masked, pa.string())],
                                                 names=["id", "spans", "masked"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return (docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
            .mapInArrow(find, f"id {id_type}, spans array<struct<kind:string,start:int,end:int,score:double>>, masked string")
            .withColumnRenamed("id", id_column))
