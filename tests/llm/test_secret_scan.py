"""All credentials in this file are fake test data."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from curbstone.llm import queries
from curbstone.llm.automaton import IDLE_STATE, Automaton
from curbstone.llm.secret_scan import SecretRule, SecretScanner
from tests.llm.corpus import to_multiset, documents


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner()


def reference_spans(rules, text):
    matches = []
    for rule_index, rule in enumerate(rules):
        for match in re.finditer(rule.pattern, text, re.ASCII):
            secret_group = match.re.groupindex.get("secret", 0)
            if len(match[secret_group].encode()) >= rule.min_length:
                span = rule.kind, *match.span(), *match.span(secret_group)
                matches.append((match.start(), rule_index, span))
    return [span for *_, span in sorted(matches)]


def test_single_pass_scan_matches_regex_reference(scanner):
    rng = random.Random(0)
    fragments = [
        *"token Token API_key apikey passwd secret ſecret = = : ' \" . - _ é 😀 @ x".split(),
        *[
            " ",
            " ",
            "\n",
            "AKIA",
            "AKIA",
            "Q7" * 4,
            "ab12" * 3,
            "f" * 11,
            "eyJ",
            ".eyJa.",
            "ghp_",
        ],
        *["Bearer ", "://u:", "-----BEGIN RSA PRIVATE KEY-----", " " * 300],
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(6000)]
    actual = scanner.scan(pa.array(texts))
    assert actual == [reference_spans(scanner.rules, text) for text in texts]
    assert len({span.kind for spans in actual for span in spans}) >= 7


def test_custom_rules_match_regex_reference():
    patterns = ["a*b", "(ab|a)c?", "c{2,3}a", "[^a]{4}", "(?:b(?:ca)+)+?c", "a.*?cc"]
    rules = [SecretRule(pattern, pattern) for pattern in patterns]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aabbcc \n", k=rng.randrange(400))) for _ in range(300)
    ]
    assert SecretScanner(rules).scan(pa.array(texts)) == [
        reference_spans(rules, t) for t in texts
    ]


def test_vectorized_run_matches_sequential_transitions(scanner):
    data = b"x" * 250 + b"token" + b" " * 900 + b"=abcdef " + b"0" * 700 + b" AKIA1"
    states = [IDLE_STATE]
    for byte in data:
        states.append(scanner.automaton.transitions[states[-1], byte])
    assert np.array_equal(scanner.automaton.run(data), states[1:])


def test_equivalent_states_are_merged():
    assert len(Automaton.compile([b"axy|bxy|cxy"]).transitions) == 4


@pytest.mark.parametrize("pattern", [rb"\bkey", rb"(a)\1", b"a(?=b)", b"a*"])
def test_compile_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        Automaton.compile([pattern])


def test_match_below_min_length_is_dropped_but_consumes_input(scanner):
    assert scanner.scan(pa.array(["token=token: abcdefgh", "a" * 23, "a" * 23])) == [
        [],
        [],
        [],
    ]


def test_redaction_changes_only_secrets(spark, scanner):
    rows = [
        (1, f'é token = "{"ab" * 20}", see ftp://bo:hunter22@host'),
        (2, "token: none"),
    ]
    assert to_multiset(
        scanner.redact(documents(spark, rows)).select("doc_id", "text")
    ) == to_multiset(
        [(1, 'é token = "[REDACTED]", see ftp://bo:[REDACTED]@host'), rows[1]]
    )


def test_edge_case_rows_and_empty_input_are_unchanged(scanner, awkward_docs, no_docs):
    assert to_multiset(scanner.redact(awkward_docs)) == to_multiset(awkward_docs)
    assert all(
        spans == [] for (spans,) in awkward_docs.select(scanner.spans("text")).collect()
    )
    assert scanner.redact(no_docs).collect() == []


def test_job_reports_code_point_offsets_at_end_of_long_text(spark, tmp_path):
    text = "😀" * 2_000_000 + f"Secret={'0' * 24} AKIA{'Z' * 16} Bearer {'z' * 24}"
    documents(spark, [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    base_spans = "assign:2000000:2000031,hex:2000007:2000031,access:2000032:2000052"
    assert to_multiset(queries.secret_spans(spark, str(tmp_path))) == to_multiset(
        [
            (
                1,
                1,
                1,
                1,
                sha256(base_spans.encode()).hexdigest(),
                f"{base_spans},bearer:2000053:2000084",
            ),
            (2, 0, 0, 0, sha256().hexdigest(), ""),
        ]
    )
