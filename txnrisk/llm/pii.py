"""Find personal data in text with Spark's own functions.

A regular expression per kind proposes spans, a validator confirms them
(Luhn for cards, mod 97 for bank accounts, value and length checks for the
rest), and words near a span raise its score.  Kinds whose form alone is proof
are always reported; the others need their score to reach a threshold.

The patterns never go back over what they have read, so a long run of letters
or digits costs no more than any other text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.text import text_of

NEAR = 40  # code points on either side in which a context word counts
CONTEXT_BONUS = 0.3
_BLOCK = 128


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]+", "")


def luhn(digits: Column) -> Column:
    """True if the digits end in a right Luhn check digit."""

    def add(total, place):
        digit = F.substr(digits, -place, F.lit(1))
        return total + F.when(place % 2 == 1, digit).otherwise(F.translate(digit, "0123456789", "0246813579")).cast("int")

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97(account: Column) -> Column:
    """True if an account number without blanks has right check digits (remainder 1, letters counting from 10)."""
    turned = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))

    def add(rest, place):
        code = F.ascii(F.substr(turned, place, F.lit(1)))
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """``proof``: a valid span is reported whatever its score."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    near: str
    proof: bool = True


_LOCAL = r"[A-Za-z0-9._%+-]"
# Countries by the length of their account numbers, so that a span ends where the number does.
_ACCOUNTS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
                    for length, countries in _ACCOUNTS.items())
KINDS = (
    Kind("email", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda span: F.lit(True), 0.9, r"mail|contact|kontakt|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda span: span.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})){3}$"),
         0.6, r"\bip\b|address|host|server|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         lambda span: F.when(F.length(_digits(span)).between(13, 19), luhn(_digits(span))).otherwise(False),
         0.8, r"card|credit|debit|visa|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda span: F.length(_digits(span)).between(9, 15), 0.7, r"phone|call|mobile|\btel|fax|t[eé]l[eé]fon"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{_ACCOUNT})(?![A-Za-z0-9])",
         lambda span: mod97(F.replace(span, F.lit(" "))), 0.9, r"iban|account|bank|konto|compte|cuenta", proof=False),
    Kind("local_phone", r"(?<![0-9+().-]|[0-9]\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
         lambda span: F.lit(True), 0.4, r"phone|call|mobile|\btel|fax|t[eé]l[eé]fon", proof=False),
    Kind("social_security", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda span: ~span.rlike("^(?:000|666|9)|-00-|-0000$"), 0.4, r"ssn|social|security", proof=False),
)
BASE_KINDS = tuple(kind.name for kind in KINDS if kind.proof)


def _sum(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda a, b: a + b)


def _spans(kind: Kind, threshold: float) -> Column:
    """The confirmed spans of a kind, given its matches, the text around them, and their lengths.

    ``before`` holds the summed lengths of whole blocks, so that finding the
    start of a match adds up at most one block.
    """
    found, around, lengths, before = (f"{kind.name}_{part}" for part in ("found", "around", "lengths", "before"))

    def span(match, at):
        block = F.floor(at / _BLOCK).cast("int")
        start = (F.element_at(before, block + 1) + _sum(F.slice(lengths, block * _BLOCK + 1, at % _BLOCK))
                 + F.length(F.element_at(around, at + 1)))
        near = F.concat_ws(" ", F.right(F.element_at(around, at + 1), F.lit(NEAR)),
                           F.left(F.element_at(around, at + 2), F.lit(NEAR)))
        score = F.lit(kind.score) + F.when(F.lower(near).rlike(kind.near), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), (start + F.length(match)).alias("end"),
                        F.least(score, F.lit(1.0)).alias("score"), kind.valid(match).alias("valid"))

    spans = F.filter(F.transform(found, span), lambda s: s["valid"] & (F.lit(kind.proof) | (s["score"] >= threshold)))
    return F.transform(spans, lambda s: s.dropFields("valid"))


def find_personal_data(docs: DataFrame, threshold: float = 0.6) -> DataFrame:
    """``doc_id`` and ``spans`` of each document: an array of ``kind``, ``start``, ``end`` (exclusive) and ``score``.

    Positions count code points.  Spans come kind by kind in the order of
    ``KINDS``, then by start; those of one kind do not overlap.  A null text
    counts as empty.  Every row is looked at by itself, repeated ones too.
    """
    docs = docs.select("doc_id", text_of().alias("text"))
    for stage in (
        lambda k: {"found": F.regexp_extract_all("text", F.lit(k.pattern), 0)},
        lambda k: {"around": F.when(F.size(f"{k.name}_found") > 0, F.split("text", k.pattern, -1))},
        # what lies between the starts of the text around one match and around the next
        lambda k: {"lengths": F.transform(f"{k.name}_found", lambda m, at: F.length(m) + F.length(
            F.element_at(f"{k.name}_around", at + 1)))},
        lambda k: {"sums": F.transform(F.sequence(F.lit(0), F.floor(F.size(f"{k.name}_found") / _BLOCK).cast("int")),
                                       lambda b: _sum(F.slice(f"{k.name}_lengths", b * _BLOCK + 1, _BLOCK)))},
        lambda k: {"before": F.transform(f"{k.name}_sums", lambda _, b: _sum(F.slice(f"{k.name}_sums", F.lit(1), b)))},
    ):
        docs = docs.select("*", *[column.alias(f"{k.name}_{name}") for k in KINDS for name, column in stage(k).items()])
    return docs.select("doc_id", F.concat(*[_spans(kind, threshold) for kind in KINDS]).alias("spans"))
