"""All credentials in this module are fake test data."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from pulsefold.llm import queries, secrets
from pulsefold.llm.secrets import GENERIC_RULES, BlobLedger, Rule, redact, scan_secrets
from tests.builders import make_df, collect_tuples, rows
from tests.llm.corpus import (
    get_executed_plan,
    generate_text,
    read_table_columns,
    texts,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def reference_findings(text: str | None) -> list[tuple[str, int, int]]:
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def collect_findings(scanned_df, key: str) -> list[tuple]:
    collected = collect_tuples(scanned_df.orderBy(key, "text"), key, "findings")
    return [
        (key_value, [tuple(finding.values()) for finding in findings])
        for key_value, findings in collected
    ]


def test_findings_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        ": ",
        " ",
        "abcdef" * 3,
        *"token API_Key ſecret = ' 😀 AKIA 0123456789".split(),
    ]
    records = [(n, "".join(rng.choices(fragments, k=40))) for n in range(300)]
    records += [(300, "token=token: abcdefghij"), (301, "😀 passwd=12345678 " * 20_000)]
    scanned_df = scan_secrets(
        texts(spark, records), BlobLedger(spark, str(tmp_path)), GENERIC_RULES
    )
    assert collect_findings(scanned_df, "doc_id") == [
        (n, reference_findings(text)) for n, text in records
    ]
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(scanned_df))


def test_scans_only_new_blobs_and_rule_versions(spark, tmp_path):
    ledger = BlobLedger(spark, str(tmp_path / "ledger"))
    pin_rule = Rule("pin", "[0-9]{4,}")
    word_rule = Rule("word", "sesame")
    history = [("a@1", "pin 1234"), ("a@2", "clean"), ("copy@1", "pin 1234")]

    def scan(versions, *rules) -> tuple[list, int]:
        scanned_df = scan_secrets(
            make_df(spark, "path string, text string", versions), ledger, rules
        )
        return (
            collect_findings(scanned_df, "path"),
            ledger.entries().agg(F.sum(F.size("rules"))).first()[0],
        )

    initial_findings = [
        ("a@1", [("pin", 4, 8)]),
        ("a@2", []),
        ("copy@1", [("pin", 4, 8)]),
    ]
    assert scan(history, pin_rule, word_rule) == (initial_findings, 4)
    assert scan(history, pin_rule, word_rule) == (initial_findings, 4)
    history.append(("z@1", "sesame 123456"))
    assert scan(history, pin_rule, word_rule) == (
        [*initial_findings, ("z@1", [("word", 0, 6), ("pin", 7, 13)])],
        6,
    )
    actual, blob_rule_count = scan(history, Rule("pin", "[0-9]{6,}"), word_rule)
    assert ([path for path, findings in actual if findings], blob_rule_count) == (
        ["z@1"],
        9,
    )


def test_duplicate_ledger_entries_are_reported_once(spark, tmp_path):
    ledger = BlobLedger(spark, str(tmp_path))
    documents = texts(spark, [(1, "token=abcdefgh")])
    ledger.record(documents, GENERIC_RULES)
    ledger.entries().write.mode("append").parquet(ledger.path)
    assert collect_findings(scan_secrets(documents, ledger), "doc_id") == [
        (1, [("assign", 0, 14)])
    ]


def test_edge_case_rows_known_formats_and_redaction(spark, tmp_path):
    records = [
        (None, f"é😀 token = '{'a1' * 20}' end"),
        (1, None),
        (2, ""),
        *[(3, f"ghp_{'Z' * 36}")] * 2,
        (
            4,
            "a -----BEGIN RSA PRIVATE KEY-----\nTk9UIEEgS0VZ\n-----END RSA PRIVATE KEY----- b",
        ),
        (
            5,
            "xoxb-000-notatoken, eyJub3RoaW5n.eyJub3RoaW5n.bm90aGluZw, db://ada:sesame@host",
        ),
    ]
    documents = with_conflicting_columns(texts(spark, records))
    ledger = BlobLedger(spark, str(tmp_path))
    assert rows(scan_secrets(documents.limit(0), ledger)) == []
    scanned_df = scan_secrets(documents, ledger)
    assert set(scanned_df.columns) == set(documents.columns)
    redacted = redact(F.col("text"), F.col("findings"), "#")
    assert rows(scanned_df, "doc_id", "findings.kind", redacted) == [
        (None, ["assign", "hex"], "é😀 #' end"),
        (1, [], None),
        (2, [], ""),
        *[(3, ["github_token"], "#")] * 2,
        (4, ["private_key"], "a # b"),
        (5, ["slack_token", "web_token", "url_password"], "#, #, db#host"),
    ]


def test_document_secrets_query_matches_reference(spark, data_dir):
    expected = []
    for doc_id, text in read_table_columns(data_dir, "documents", "doc_id", "text"):
        findings = reference_findings(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)
        counts = [
            sum(finding[0] == kind for finding in findings)
            for kind, *_ in REFERENCE_RULES
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert rows(queries.document_secrets(spark, data_dir)) == expected


def test_private_keys_are_fully_redacted(spark, tmp_path):
    def make_pem_block(label: str, *lines: str) -> str:
        return "\n".join([f"-----BEGIN {label}-----", *lines, f"-----END {label}-----"])

    line = "Made+Up/" * 8
    plain_key = make_pem_block("PRIVATE KEY", line, line, "Zz==")
    keys = [
        plain_key,
        plain_key.replace("\n", " "),
        plain_key.replace("\n", r"\r\n"),
        plain_key.replace("\n", '\\n" +\n  "'),
        plain_key[: plain_key.index("\nZz==")],
        make_pem_block(
            "RSA PRIVATE KEY",
            "Proc-Type: 4,ENCRYPTED",
            "DEK-Info: AES-128-CBC,0F",
            "",
            line,
        ),
        make_pem_block(
            "PGP PRIVATE KEY BLOCK", "Version: 1.0", "", *[line] * 20_000, "=ZzZz"
        ),
    ]
    documents = texts(spark, enumerate(f"Before. {key}\nAnd after." for key in keys))
    scanned_df = scan_secrets(documents, BlobLedger(spark, str(tmp_path)))
    redacted = rows(scanned_df, redact(F.col("text"), F.col("findings")))
    assert redacted == [("Before. [SECRET]\nAnd after.",)] * len(keys)


def test_rescan_shuffles_only_new_texts(spark, tmp_path, monkeypatch):
    original_sift, row_counts = secrets.sift, []

    def sift_spy(*args):
        row_counts.append(original_sift(*args).count())
        return original_sift(*args)

    monkeypatch.setattr(secrets, "sift", sift_spy)
    # This password is fake test data.
    records = [(n, f"{generate_text(n, 20)} password=not-real-{n}") for n in range(500)]
    ledger = secrets.BlobLedger(spark, str(tmp_path))
    scans = [
        secrets.scan_secrets(texts(spark, records[:n]), ledger) for n in (497, 497, 500)
    ]
    assert row_counts == [3] and ledger.entries().count() == 500
    assert rows(scans[2], "doc_id", "findings.kind") == [
        (n, ["assign"]) for n in range(500)
    ]
