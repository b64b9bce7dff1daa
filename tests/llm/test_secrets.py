"""The combined automaton against Python's own regular expressions. All secrets here are made up."""

from __future__ import annotations

import random
import re

from cinelake.llm.secrets import RULES, Rule, Scanner, compile_rules, find_secrets


def by_regex(rule: Rule, text: str) -> list:
    pattern = rule.pattern.replace("{24,}", "+") if rule.kind == "hex" else rule.pattern
    least = 24 if rule.kind == "hex" else rule.least
    matches = re.finditer(pattern, text, re.ASCII | (re.I if rule.any_case else 0))
    return [(m.start(), m.end()) for m in matches if len(m[rule.group]) >= least]


def test_spans_equal_leftmost_matches_of_each_rule():
    pick = random.Random(3)
    bits = ["token", "secret", "PassWord", "api_key", "apikey", "passwd", "=", ":", " ", '"', "'", "\n", "AKIA", "A1B2",
            "0123456789abcdef", "beef", "é", "夜", "x", ".", "-----BEGIN RSA PRIVATE KEY-----", "ghp_", "Z" * 20, "eyJ", "-"]
    scanner = Scanner(RULES)
    found = 0
    for _ in range(3000):
        text = "".join(pick.choices(bits, k=pick.randint(0, 25)))
        spans = scanner.spans(text.encode())
        for number, rule in enumerate(RULES):
            mine = [(len(text.encode()[:b].decode()), len(text.encode()[:e].decode())) for b, r, e in spans if r == number]
            assert mine == by_regex(rule, text), (rule.kind, text)
            found += len(mine)
    assert found > 1000


def test_minimal_automaton_is_small():
    same = compile_rules([Rule("a", "ab|cb"), ], anywhere=False)
    assert len(same.steps) // 256 == 4


def test_secrets_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "é token = abcdef0123456789abcdef0123"), (3, "é token = abcdef0123456789abcdef0123"),
            (None, "AKIA" + "Q" * 16), (4, "n " * 50_000 + "secret:'hunter22'")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS secrets", "2 AS kind")
    found = [(r.doc_id, [tuple(s) for s in r.secrets]) for r in find_secrets(docs).collect()]
    both = (3, [("assign", 2, 36), ("hex", 10, 36)])
    assert found == [(1, []), (2, []), both, both, (None, [("access", 0, 20)]), (4, [("assign", 100_000, 100_016)])]
    assert find_secrets(docs.limit(0)).count() == 0
