"""Counts, secrets, personal data and tokens against plain brute-force versions.

All names, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re

import pytest

from tripyard.llm import personal_data, secret_scan, token_counts
from tripyard.llm.quality_rules import text_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = "lorem ipsum dolor sit amet " * 4000

ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "a b c a b c a b c\n\na b c\na b c",
    "No break \x1c here   $5 & more | #",
    "mail a.b+c@x.example.org, @nobody x@y and q@r.s@t.u",
    "10.0.0.255 1.2.3.999 0001.2.3.4 1.2.3.4.5",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 7" + "0" * 30,
    "+1 (555) 010-9999 or +44 20 7946 0000 000 or +1 2",
    "password=hunter22 api-key: x API_KEY='abcdef1234' token = short secret:::no",
    "AKIA" + "Z9" * 9 + " " + "ab12" * 8 + " deadbeef",
    LONG + "password: tail99 +49 30 1234567",
]


def _digest(spans):
    return hashlib.sha256(",".join(spans).encode()).hexdigest()


def _secrets(text):
    patterns = {
        "assign": re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
        ),
        "access": re.compile(r"AKIA[A-Z0-9]+"),
        "hex": re.compile(r"[0-9a-f]+"),
    }
    least = {"assign": 6, "access": 20, "hex": 24}
    found = []
    for k, (kind, pattern) in enumerate(patterns.items()):
        for m in pattern.finditer(text or ""):
            if len(m[2] if kind == "assign" else m[0]) >= least[kind]:
                found.append((m.start(), k, f"{kind}:{m.start()}:{m.end()}"))
    return [s for _, _, s in sorted(found)]


def _personal(text):
    def luhn(digits):
        total = 0
        for k, d in enumerate(reversed(digits)):
            n = int(d) * (1 + k % 2)
            total += n - 9 if n > 9 else n
        return total % 10 == 0

    text = text or ""
    number = lambda m: re.sub(r"[^0-9]", "", m[0])
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(number(m)) <= 19 and luhn(number(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(number(m)) <= 15),
    }
    return [
        f"{kind}:{m.start()}:{m.end()}" for kind, (p, ok) in checks.items() for m in re.finditer(p, text) if ok(m)
    ]


def test_secrets_match_brute_force(documents):
    rows = secret_scan.scan_secrets(documents(list(enumerate(ODD_TEXTS)) + [(1, "")])).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for row in rows:
        expected = _secrets(ODD_TEXTS[row.doc_id])
        assert row.base_sha256 == _digest(expected)
        assert set(expected) <= set(row.spans.split(",")) | {""}
        assert row.n_assign + row.n_access + row.n_hex == len(expected)


def test_copied_values_are_examples_and_own_ones_live(documents):
    copied, own = "password=sample12345", "password=q8w7e6r5t4"
    rows = [(k, copied, "en", f"owner{k}") for k in range(5)] + [(9, own, "en", "owner9"), (10, copied, "en", None)]
    found = {r.doc_id: r for r in secret_scan.scan_secrets(documents(rows)).collect()}
    assert (found[0].n_live, found[0].n_example) == (0, 1)
    assert (found[9].n_live, found[9].n_example) == (1, 0)


def test_a_value_that_one_owner_repeats_everywhere_is_an_example(documents):
    # Made-up values: one in ten documents of one owner, one in nine.
    often, seldom = "password=template4321", "password=k2j3h4g5f6"
    rows = [(k, often if k < 10 else seldom, "en", "owner") for k in range(19)] + [(19, None, "en", "owner")]
    found = {r.doc_id: r for r in secret_scan.scan_secrets(documents(rows), example_repositories=10).collect()}
    assert (found[0].n_live, found[0].n_example, found[0].owners, found[0].repositories) == (0, 1, [1], [10])
    assert (found[18].n_live, found[18].n_example, found[18].owners, found[18].repositories) == (1, 0, [1], [9])
    assert found[19].owners == found[19].repositories == []


def test_a_bare_string_of_one_owner_is_added(documents):
    value = "Zx81Qk22Lm93Pw04Rt55"
    rows = [(1, f"see {value} here", "en", "a")] + [(k, "copied Ab12Cd34Ef56Gh78Ij90", "en", f"o{k}") for k in range(2, 8)]
    found = {r.doc_id: r.spans for r in secret_scan.scan_secrets(documents(rows)).collect()}
    assert found[1] == "bare:4:24"
    assert found[2] == ""


def test_personal_data_matches_brute_force(documents):
    rows = personal_data.scan_personal_data(documents(list(enumerate(ODD_TEXTS)) + [(None, None)])).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for row in rows:
        expected = _personal(ODD_TEXTS[row.doc_id] if row.doc_id is not None else None)
        assert row.base_sha256 == _digest(expected)
        assert set(expected) <= set(row.spans.split(",")) | {""}


def test_a_repeated_number_takes_its_label_along(documents):
    rows = [(k, f"call +1 555 010 {k:04d} now", "en", "a") for k in range(1000, 1060)]
    rows.append((1, "call +1 (555) 010-7777 today. Ask for 010-7777 again", "en", "a"))
    rows += [(k, f"version {k}.2 of part x{k}", "en", "a") for k in range(100, 160)]
    found = {r.doc_id: r.spans for r in personal_data.scan_personal_data(documents(rows)).collect()}
    assert found[1].split(",")[0] == "phone:5:22"
    assert found[1].endswith("phone:38:46")
    assert found[100] == ""


@pytest.mark.parametrize("model", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_token_counts_match_the_library(documents, model):
    path = os.path.join(os.environ["TOKENIZER_DIR"], model)
    texts = [*ODD_TEXTS, "x" * 50_000, "  two  spaces  " * 3000]
    rows = token_counts.with_token_counts(documents(list(enumerate(texts))), path).collect()
    with open(path, "rb") as file:
        count, _ = token_counts.load_counter(file.read(), os.path.splitext(model)[1])
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.n_tokens == count([text])[0]
        assert row.n_bytes == len(text.encode())
        assert row.over_limit == (row.n_tokens > 4096)


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_quality_counts_match_brute_force(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 500 else None
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat, *_ = text_counts(text)
    assert n_words == len(words)
    assert word_chars == sum(map(len, words))
    assert n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
    assert n_dup_lines == len(lines) - len(set(lines))
    assert covered is None or n_repeat == len(covered)
