"""Findings of the secret scan. All credentials here are made up for the test."""

from __future__ import annotations

import random
import re
import string

import pytest

from shoplens.llm.secret_scan import KINDS, find_secrets, identifier_parts, scan_secrets

DOCS = "doc_id long, text string, secrets int"
FORMS = [
    ("assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
     lambda m: len(m[2]) >= 6),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24)]

CODE = """def read_configuration(environment):
    authentication_handler_factory = create_default_handler(environment)
    the authorization_header_prefix_value is read from settings_of_environment
    see the secret documentation at configuration/environment/authentication_handler
"""


def random_value(seed: int, n: int = 32) -> str:
    return "".join(random.Random(seed).choices(string.ascii_letters + string.digits, k=n))


def plain_forms(text: str) -> list[tuple]:
    found = [(m.start(), k, m.end()) for k, (_, pattern, fits) in enumerate(FORMS)
             for m in re.finditer(pattern, text) if fits(m)]
    return [(KINDS[k], start, end) for start, k, end in sorted(found)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    pick = random.Random(1)
    bits = ["token", "password", "API_KEY", "apikey", " ", "=", ": ", '"', "'", "abc", "token=key", "\n", "é漢", "AKIA",
            "AKIA" + "Q7" * 8, "0a" * 12, "deadbeef", "secret", "ſecret=abcdefgh", "x9/Z+", "passwd  =  s3cr3t.v"]
    texts = ["".join(pick.choices(bits, k=12)) for _ in range(150)]
    texts += [None, "", "password:", "token: key: abcdefgh", "f" * 5000, "token=" + "a" * 5000]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    return rows + rows[:3] + [(None, "secret=abcdef", None)]


def test_known_forms_equal_plain_patterns(spark, rows):
    found = scan_secrets(spark.createDataFrame(rows, DOCS).repartition(3))
    got = found.collect()
    assert found.columns == ["doc_id", "text", "secrets"]
    assert sorted(map(str, ((r.doc_id, r.text) for r in got))) == sorted(map(str, ((i, t) for i, t, _ in rows)))
    for r in got:
        assert [tuple(s) for s in r.secrets if s.kind != "novel"] == plain_forms(r.text or "")


def test_random_strings_near_sensitive_words_are_found():
    for seed in range(50):
        value = random_value(seed)
        text = f"{CODE}\nheaders are signed with the bearer {value} of production\n{CODE}"
        at = text.index(value)
        assert find_secrets(text) == [(at, KINDS.index("novel"), at + 32)]


def test_names_and_far_strings_are_left_alone():
    parts = ("authentication", "authorization", "environment", "configuration", "handler", "factory", "default",
             "settings", "documentation", "header", "prefix", "value")
    assert find_secrets(CODE * 3, parts) == []
    assert find_secrets(f"nothing of note {random_value(1)} here", parts) == []
    assert find_secrets(f"the secret\n{random_value(1)}", parts) == []


def test_identifier_parts_are_counted_by_document(spark):
    docs = [(1, "secret userName userName", 0), (2, "user_secret", 0), (3, "no word " + "x" * 300 + " name", 0),
            (4, None, 0)]
    assert identifier_parts(spark.createDataFrame(docs, DOCS), 2) == ["secret", "user"]
    assert identifier_parts(spark.createDataFrame([], DOCS)) == []


def test_scan_of_an_empty_table(spark):
    assert scan_secrets(spark.createDataFrame([], DOCS)).count() == 0
