"""All addresses and numbers here are made up for the tests."""

from __future__ import annotations

import random
import re

from bazaar.llm.pii import BASE_KINDS, luhn, mod_97, personal_data, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def confirmed(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in match.split(".")),
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def plain_search(text: str) -> list[tuple[int, str, int]]:
    found = [(m.start(), BASE_KINDS.index(kind), m.end()) for kind, pattern in PATTERNS.items()
             for m in re.finditer(pattern, text) if confirmed(kind, m.group())]
    return [(a, BASE_KINDS[k], b) for a, k, b in sorted(found)]


def test_base_spans_are_those_of_the_plain_patterns():
    rng = random.Random(4)
    parts = ["a.b+c@mail.example.org", "@", "x@y", "x@y.", "10.0.0.1", "300.1.1.1.2.3.4", "1.2.3", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+49 (30) 123456-78", "+1", "+", " ", " ", ".", "-", "7", "00", "é", "😀", "word", "@a.b@c.d"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        got = [(s["start"], s["kind"], s["end"]) for s in personal_data(text) if s["kind"] in BASE_KINDS]
        assert got == plain_search(text), text


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod_97("GB82WEST12345698765432") and not mod_97("GB82WEST12345698765433")


def test_context_moves_the_score():
    def only(text):
        return [(s["kind"], s["score"]) for s in personal_data(text)]

    assert only("call 030 1234567 today") == [("local_phone", 0.6)]
    assert only("order 030 1234567 today") == []
    assert only("server 10.0.0.1") == [("ip", 0.9)] and only("version 10.0.0.1") == [("ip", 0.3)]
    assert only("IBAN GB82 WEST 1234 5698 7654 32.") == [("iban", 1.0)]


def test_bank_accounts_of_all_countries_and_side_by_side():
    accounts = ["DE89370400440532013000", "GB82WEST12345698765432", "RO26BANKABCDEFGH12345678", "HR1210010051863000160",
                "SK3112000000198742637541", "TR330006100519786457841326", "MT84MALT011000012345MTLCAST001S"]
    text = "IBAN AB12 " + " ".join(accounts)
    assert [text[s["start"]:s["end"]] for s in personal_data(text) if s["kind"] == "iban"] == accounts


def test_long_runs_take_no_long_time():
    for text in ("a" * 1_000_000, "1" * 1_000_000, "1." * 500_000, "+1 " * 300_000, "a@" * 500_000, "0 1" * 300_000, "DE12 " * 200_000):
        personal_data(text)


def test_redacted_texts(spark):
    docs = spark.createDataFrame([(1, "😀 write a@b.org or c@d.org."), (2, None), (3, "nothing")], "doc_id bigint, text string")
    assert {r.doc_id: r.text for r in redact(docs).collect()} == {
        1: "😀 write <email> or <email>.", 2: None, 3: "nothing"}
