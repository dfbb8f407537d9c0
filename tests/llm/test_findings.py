"""Credentials and personal data; all numbers, addresses and keys are made up for these tests."""

import random
import re

import numpy as np
import pytest

from txnrisk.llm import pii, secret_scan
from txnrisk.llm.text import span_list


def digits(span):
    return re.sub("[^0-9]", "", span)


def luhn(number):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(number))) % 10 == 0


FORMS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}


def spans_by_definition(text):
    return [(kind, m.start(), m.end()) for kind, (form, valid) in FORMS.items()
            for m in re.finditer(form, text or "") if valid(m[0])]


def found_in(frame):
    return {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in frame.collect()}


def test_personal_data_matches_the_definition(documents):
    rng = random.Random(6)
    parts = ["a.b@mail.example.com", "_x@y.z", "@", ".", "..", "1.2.3.4", "300.1.1.1", "007.1.2.255", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+1 (555) 010-9999", "+12", "+", " ", "é", "\U0001f600", "12", "-", "a@b", "\n", "x"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts += ["a@b.example " * 1000, None, ""]
    found = found_in(pii.find_personal_data(documents(texts)))
    for doc, text in enumerate(texts):
        assert [span for span in found[doc] if span[0] in FORMS] == spans_by_definition(text)


def test_accounts_and_local_numbers(documents):
    texts = ["Pay to GB82 WEST 1234 5698 7654 32 today", "Pay to GB82 WEST 1234 5698 7654 33 today",
             "phone: (555) 010-9999", "code (555) 010-9999"]
    found = found_in(pii.find_personal_data(documents(texts)))
    assert [[span[0] for span in found[i] if span[0] not in FORMS] for i in range(4)] == [["iban"], [], ["local_phone"], []]
    assert texts[0][found[0][-1][1]:found[0][-1][2]] == "GB82 WEST 1234 5698 7654 32"


@pytest.mark.parametrize("account, after", [
    ("DE89 3704 0044 0532 0130 00", " BIC COBADEFFXXX"), ("DE89370400440532013000", " EUR 250"),
    ("NO93 8601 1117 947", " 2 MAI"), ("MT84 MALT 0110 0001 2345 MTLC AST0 01S", " A1"),
])
def test_accounts_end_before_what_follows(documents, account, after):
    found = found_in(pii.find_personal_data(documents([f"IBAN {account}{after}"])))
    assert [span for span in found[0] if span[0] == "iban"] == [("iban", 5, 5 + len(account))]


def test_long_runs_take_linear_time(documents):
    texts = ["a" * 1_000_000, "1" * 1_000_000, "a." * 300_000 + "@", "+" + "-" * 500_000, "1 " * 300_000]
    assert found_in(pii.find_personal_data(documents(texts))) == {i: [] for i in range(len(texts))}


def test_personal_data_odd_rows(odd_documents):
    found = pii.find_personal_data(odd_documents)
    assert found.count() == odd_documents.count()
    assert found.select(span_list(found["spans"]).alias("s")).where("s <> ''").count() == 0
    assert pii.find_personal_data(odd_documents.limit(0)).count() == 0


@pytest.mark.parametrize("text, spans", [
    ('api_key = "abc123def"', [("assign", 0, 20)]),
    ("TOKEN:abcde password=abcdef", [("assign", 12, 27)]),
    ('token=token: "abcdefgh"', []),  # the first match is too short and takes the second keyword with it
    ("AKIA" + "A1" * 8, [("access", 0, 20)]),
    ("x" + "0a" * 12, [("hex", 1, 25)]),
    ("é secret=" + "0a" * 12, [("assign", 2, 33), ("hex", 9, 33)]),
])
def test_rules(text, spans):
    assert secret_scan.rule_spans(text) == spans


def test_network_gradient():
    rng = np.random.default_rng(0)
    network = secret_scan.CharacterNetwork.new(rng)
    codes, labels = rng.integers(0, 128, (6, 96)), np.array([0, 1, 0, 1, 1, 0.0])

    def loss():
        odds = network.forward(codes)[0]
        return float(np.sum(np.logaddexp(0, odds) - labels * odds))

    odds, state = network.forward(codes)
    for parameter, gradient in zip(network.parameters(), network.gradients(1 / (1 + np.exp(-odds)) - labels, state)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before = parameter[at]
        parameter[at] = before + 1e-5
        high = loss()
        parameter[at] = before - 1e-5
        low = loss()
        parameter[at] = before
        assert (high - low) / 2e-5 == pytest.approx(gradient[at], rel=1e-3)


def test_network_finds_keys_that_no_rule_knows(documents):
    rng = random.Random(8)

    def key(n):
        return "".join(rng.choice("0123456789abcdef") for _ in range(n))

    texts = [f"some words here token = {key(40)} and more" for _ in range(150)]
    texts += [f"write to person.{rng.randint(10, 99)}.name{i} about section4.of.chapter{i} now" for i in range(150)]
    docs = documents(texts)
    model = secret_scan.fit(docs)
    fresh = documents([f"deploy with {key(20)} please", "see section7.of.chapter99 again", None])
    kinds = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in secret_scan.find_secrets(fresh, model).collect()}
    assert kinds == {0: ["learned"], 1: [], 2: []}


def test_network_reads_long_candidates_to_their_end(documents):
    """Addresses and keys are made up for this test."""
    rng = random.Random(12)

    def path(n):
        return "/".join(rng.choice(["files", "public", "section4", "photos", "archive2", "pages"]) for _ in range(n))

    def key(n):
        return "".join(rng.choice("0123456789abcdef") for _ in range(n))

    texts = [f"see example.com/{path(12)}/{key(40)} for more" for _ in range(150)]
    texts += [f"see example.com/{path(12)}/v{i} for more" for i in range(150)]
    model = secret_scan.fit(documents(texts))
    fresh = documents([f"see example.com/{path(12)}/{key(20)} please", f"see example.com/{path(12)}/v7 please"])
    kinds = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in secret_scan.find_secrets(fresh, model).collect()}
    assert kinds == {0: ["learned"], 1: []}


def test_rare_findings_are_learned_from_all_documents(documents):
    """Forty keys, made up for this test, in 30,000 documents."""
    rng = random.Random(13)
    texts = [f"part {i} of section{i}.of.chapter{i % 90}" for i in range(30_000)]
    for i in range(0, 30_000, 750):
        texts[i] = "with " + "".join(rng.choice("0123456789abcdef") for _ in range(40))
    model = secret_scan.fit(documents(texts))
    fresh = documents(["with " + "0a1b2c3d4e5f60718293", "part 1 of section5.of.chapter3"])
    assert [len(r["spans"]) for r in secret_scan.find_secrets(fresh, model).orderBy("doc_id").collect()] == [1, 0]


@pytest.mark.parametrize("highest", [0.02, 0.4, 1.0])
def test_threshold_keeps_its_recall_however_low_probabilities_are(highest):
    rng = np.random.default_rng(3)
    findings, others = rng.uniform(0, highest, 400), rng.uniform(0, highest / 2, 4000)
    threshold = secret_scan._threshold(findings, others, 0.95)
    assert 0.95 <= (findings >= threshold).mean() < 0.97


def test_threshold_follows_from_all_candidates(documents, monkeypatch):
    """Keys are made up for this test; a network that has learned nothing mixes them with the others."""
    monkeypatch.setattr(secret_scan, "train", lambda *_: secret_scan.CharacterNetwork.new(np.random.default_rng(4)))
    rng = random.Random(15)
    words = ["".join(rng.choice("abcdefgh0123456789") for _ in range(rng.randint(14, 40))) + "a1" for _ in range(1200)]
    texts = [f"{'token =' if i < 600 else 'about'} {word}" for i, word in enumerate(words)]
    model = secret_scan.fit(documents(texts), max_candidates=60)
    keys = [secret_scan.windows(text, *secret_scan.candidates(text)[0]) for text in texts[:600]]
    assert 0.94 < (model.probability(keys) >= model.threshold).mean() < 0.96


def test_secrets_odd_rows(odd_documents):
    assert secret_scan.fit(odd_documents) is None
    assert secret_scan.find_secrets(odd_documents, None).count() == odd_documents.count()
    empty = odd_documents.limit(0)
    assert secret_scan.find_secrets(empty, secret_scan.fit(empty)).count() == 0
