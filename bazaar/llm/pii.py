"""Personal data in texts: patterns propose, checksums confirm, context scores.

Patterns propose spans of each kind, leftmost first and never overlapping within
a kind.  Card numbers must pass the Luhn test, bank accounts the mod-97 test and
IP addresses have parts up to 255; a proposal that fails is dropped.  Words near
a span that speak for or against its kind then raise or lower its score.

E-mail and IP addresses, cards and international phone numbers are certain
enough to be reported whatever their score.  Bank accounts and phone numbers
without a country code are reported from ``MIN_SCORE`` on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.corpus import fresh_name, read_corpus

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone")
MIN_SCORE = 0.5
CONTEXT_CHARS = 40

#: Score of a confirmed span before its context is read.
START_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.3}
#: Words that speak for a kind, in the languages of the corpus.
SPEAK_FOR = {
    "email": "mail email e-mail contact write kontakt courriel correo",
    "ip": "ip address host server client login adresse dirección",
    "card": "card credit debit visa mastercard payment karte kreditkarte carte tarjeta",
    "phone": "phone tel call mobile fax cell telefon handy téléphone teléfono móvil",
    "iban": "iban bank account transfer konto compte cuenta",
    "local_phone": "phone tel call mobile fax cell telefon handy téléphone teléfono móvil",
}
#: Words that say a number is something else.
SPEAK_AGAINST = "version order invoice serial isbn sku ticket id"
#: Length of a bank account number by country.
IBAN_LENGTH = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27, "BR": 29,
    "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28, "EE": 20, "EG": 29,
    "ES": 24, "FI": 18, "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28,
    "HN": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20,
    "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19,
    "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28, "NL": 18, "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29,
    "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24, "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24,
    "SM": 27, "SO": 23, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
    "YE": 30}

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9][0-9.]*+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![^\W_])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
_IBAN_BY_COUNTRY = {country: re.compile(rf"[A-Z0-9](?: ?[A-Z0-9]){{{length - 1}}}(?![^\W_])")
                    for country, length in IBAN_LENGTH.items()}
_LOCAL_PHONE = re.compile(r"0[0-9]{1,4}[ /-][0-9]+(?:[ -][0-9]+)*+")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)*")


def luhn(digits: str) -> bool:
    """The checksum of payment cards: every second digit from the right counts double."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod_97(account: str) -> bool:
    """The checksum of bank accounts, letters counting as 10 to 35."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Found from each @ outwards, so that long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    for run in _DOTTED.finditer(text):
        if run.group().count(".") >= 3:
            for m in _IP.finditer(text, run.start(), run.end()):
                if all(len(x := part.lstrip("0")) <= 3 and int(x or 0) <= 255 for part in m.groups()):
                    yield m.span()


def cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _NOT_DIGIT.sub("", m.group())) <= 19 and luhn(d):
            yield m.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
            yield m.span()


def bank_accounts(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while begin := _IBAN.search(text, at):
        at = begin.start() + 1
        country = _IBAN_BY_COUNTRY.get(begin.group()[:2])
        m = country.match(text, begin.start()) if country else None
        if m and mod_97(m.group().replace(" ", "")):
            at = m.end()
            yield m.span()


def local_phones(text: str) -> Iterator[tuple[int, int]]:
    for m in _LOCAL_PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", m.group())) <= 12 and not text[max(0, m.start() - 1):m.start()].isalnum():
            yield m.span()


FINDERS = {"email": emails, "ip": ip_addresses, "card": cards, "phone": phones,
           "iban": bank_accounts, "local_phone": local_phones}
_FOR = {kind: frozenset(words.split()) for kind, words in SPEAK_FOR.items()}
_AGAINST = frozenset(SPEAK_AGAINST.split())


def score(text: str, kind: str, start: int, end: int) -> float:
    near = set(_WORD.findall((text[max(0, start - CONTEXT_CHARS):start] + " "
                              + text[end:end + CONTEXT_CHARS]).lower()))
    points = START_SCORE[kind] + 0.3 * bool(near & _FOR[kind]) - 0.3 * bool(near & _AGAINST)
    return round(min(1.0, max(0.0, points)), 2)


def personal_data(text: str | None) -> list[dict]:
    """All spans of a text by start, then kind; positions count characters."""
    text = text or ""
    found: list[tuple[int, int, int]] = []
    for rank, kind in enumerate(KINDS):
        spans = [(start, rank, end) for start, end in FINDERS[kind](text)]
        if kind not in BASE_KINDS:
            spans = [(a, r, b) for a, r, b in spans if score(text, kind, a, b) >= MIN_SCORE
                     and not any(a < y and x < b for x, _, y in found)]
        found += spans
    return [{"kind": KINDS[r], "start": a, "end": b, "score": score(text, KINDS[r], a, b)}
            for a, r, b in sorted(found)]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                             ("score", pa.float64())]))


def pii_spans(text: str | Column) -> Column:
    """Array of (kind, start, end, score) for a text column; null and empty texts have none."""
    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint, score: double>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([personal_data(t.as_py()) for t in texts], _SPANS)

    return find(text)


def redact(docs: DataFrame, min_score: float = 0.0) -> DataFrame:
    """``docs`` with every span of at least ``min_score`` replaced by its kind, as in <email>.
    Where spans overlap, the first is replaced and the rest of the others with it."""
    spans, at = fresh_name(docs, "spans"), fresh_name(docs, "at")
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("done"))

    def replace(acc: Column, s: Column) -> Column:
        fresh = s["start"] >= acc["done"]
        between = F.substring(F.col("text"), (acc["done"] + 1).cast("int"), (s["start"] - acc["done"]).cast("int"))
        return F.struct(F.when(fresh, F.concat(acc["text"], between, F.lit("<"), s["kind"], F.lit(">")))
                        .otherwise(acc["text"]).alias("text"),
                        F.greatest(acc["done"], s["end"]).alias("done"))

    chosen = F.filter(F.col(spans), lambda s: s["score"] >= min_score)
    rest = F.concat(F.col(f"{at}.text"), F.substring(
        F.col("text"), (F.col(f"{at}.done") + 1).cast("int"), F.char_length("text")))
    return (docs.withColumn(spans, pii_spans("text"))
            .withColumn(at, F.aggregate(chosen, start, replace))
            .withColumn("text", F.when(F.size(spans) > 0, rest).otherwise(F.col("text")))
            .drop(spans, at))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data found in every document: counts by kind and all spans."""
    found = read_corpus(spark, base_dir, "documents").select("doc_id", pii_spans("text").alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [F.size(F.array_compact(F.transform(kinds, lambda k: F.when(k == name, k)))).cast("long")
              .alias(f"n_{name}") for name in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"),
                        _joined(F.col("found")).alias("spans"))
