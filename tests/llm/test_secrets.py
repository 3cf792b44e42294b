"""All credentials in this file are fake and used only for testing."""

import random
import string

import pytest
from pyspark.sql.functions import col

from lakeconform.llm import jobs, jobs_sql, secrets
from lakeconform.llm.spans import redact_spans, span_summary
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents_df, prose
from tests.support import assert_tables_equal, rows, run_sql

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "MADEUP00" * 2


def collect_detected_secrets(spark, texts):
    rows_by_id = collect_by_id(
        secrets.find_secrets(make_documents_df(spark, enumerate(texts)))
    )
    return [
        [(s["kind"], text[s["start"] : s["end"]]) for s in rows_by_id[i]["spans"]]
        for i, text in enumerate(texts)
    ]


def random_key(seed, length):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def test_patterns_use_leftmost_match_and_enforce_min_length(spark):
    cases = {
        f'😀 "Api_Key" : "{HEX}"': [("assign", f'Api_Key" : "{HEX}'), ("hex", HEX)],
        f"{ACCESS} {ACCESS[:-1]} {HEX[:-1]} {HEX.upper()}": [("access", ACCESS)],
        "passwd=12345 PASSWD=123456": [("assign", "PASSWD=123456")],
        "secret=token: abcdefg": [],
        "toKen=abcdefg token\t=abcdefg": [],
    }
    assert collect_detected_secrets(spark, cases) == list(cases.values())


def test_detects_random_strings_in_sensitive_context(spark):
    templates = [
        "Authorization: Bearer {}",
        'PRIVATE_KEY = "{}"',
        "db://admin:{}@host/x",
        "the password is {} and {}",
    ]
    keys = [random_key(seed, 16 + seed % 30) for seed in range(80)]
    texts = [
        f"{prose(i, i)}\n{templates[i % 4].format(key, key)}\n{prose(-i, i)}"
        for i, key in enumerate(keys)
    ]
    detected = [
        ("novel", key) in spans
        for key, spans in zip(keys, collect_detected_secrets(spark, texts), strict=True)
    ]
    assert sum(detected) >= 78


def test_detects_single_case_random_letters_directly_after_sensitive_keyword(spark):
    templates = [
        "the password is {}.",
        '"key": "{}"',
        "Authorization: Bearer {}",
        "db://admin:{}@host",
        "--password {}",
    ]
    keys = [
        "kqzvxhwjdmtrplsn",
        "KQZVXHWJDMTRPLSN",
        "Kqzvxhwjdmtr",
        "wfjqzkxvbhgmdtrplsnycuo",
    ]
    cases = {
        template.format(key): [("novel", key)] for template in templates for key in keys
    }
    cases |= {
        text: []
        for text in (
            "key: authorization",
            "key considerations",
            "the key considerations are these",
        )
    }
    assert collect_detected_secrets(spark, cases) == list(cases.values())


def make_pem_block(body, fields="", line_break="\n"):
    return line_break.join(
        [
            "-----BEGIN RSA PRIVATE KEY-----",
            f"{fields}{body}",
            "-----END RSA PRIVATE KEY-----",
        ]
    )


def test_detects_private_key_body_as_single_span(spark):
    lines = [*(random_key(seed, 64) for seed in range(25)), "c2hvcnQ="]
    body = "\n".join(lines)
    escaped = "\\n".join(lines)
    truncated = "\r\n".join(lines[:2])
    cases = {
        f"{prose(1)}\n{make_pem_block(body)}\n{prose(2)}": body,
        make_pem_block(body, fields="Proc-Type: 4,ENCRYPTED\n\n"): body,
        f'{{"private": "{make_pem_block(escaped, line_break="\\n")}"}}': escaped,
        f"-----BEGIN PRIVATE KEY-----\r\n{truncated}\r\n{prose(3)}": truncated,
    }
    assert collect_detected_secrets(spark, cases) == [
        [("novel", expected)] for expected in cases.values()
    ]


def test_detects_known_token_prefixes_without_sensitive_keyword(spark):
    tokens = [
        f"{prefix}7{random_key(prefix, 35)}"
        for prefix in ("ghp_", "glpat-", "sk-", "xoxb-", "AIza", "eyJ")
    ]
    texts = [f"{prose(i)} {token}. {prose(-i)}" for i, token in enumerate(tokens)]
    assert collect_detected_secrets(spark, texts) == [
        [("novel", token)] for token in tokens
    ]


def test_ignores_identifiers_placeholders_and_strings_outside_sensitive_context(spark):
    benign_texts = [
        "signing_key = load_private_signing_certificate",
        "Authorization: Bearer YOUR_ACCESS_TOKEN_HERE",
        "credentials = DefaultCredentialProvider",
        "the key is xxxxxxxx-xxxx-xxxx-xxxx",
        "def zorblat_quux_frobnicate_v1(): pass\nsort_key = zorblat_quux_frobnicate_v2",
        "key: " + "-" * 300_000,
        "The key to Donaudampfschifffahrt",
        f"image = {random_key(1, 30)}",
        f"key\n{random_key(2, 30)}",
        "ghp_" + "X0" * 18,
        "sk-quuxlearn-frobnicating-pipelines",
        f"task-{random_key(4, 30)}1",
        make_pem_block("\n".join(["X" * 64] * 3)),
        make_pem_block(random_key(5, 64)).replace("RSA PRIVATE", "PUBLIC"),
        "Note: -----BEGIN PRIVATE KEY-----\n" * 20_000,
    ]
    assert collect_detected_secrets(spark, benign_texts) == [[]] * len(benign_texts)


def test_corpus_vocabulary_suppresses_identifiers_but_not_leaked_keys(spark):
    identifier = "zyxgrobble_wumpfjord"
    key = random_key(3, 24)
    assert collect_detected_secrets(spark, [f"key: {identifier}"]) == [
        [("novel", identifier)]
    ]
    actual = collect_detected_secrets(
        spark, [f"key: {identifier}", *[f"zyxgrobble wumpfjord\nkey: {key}"] * 3]
    )
    assert actual == [[], *[[("novel", key)]] * 3]


def test_handles_edge_case_rows_and_very_long_text(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, HEX),
        (20, "token " * 50_000 + HEX),
        (21, HEX),
        (21, HEX),
    ]
    secrets_df = secrets.find_secrets(make_documents_df(spark, docs))
    report = rows(
        secrets_df.select("doc_id", *span_summary(col("spans"), secrets.KINDS)),
        "doc_id",
        "n_hex",
        "spans",
    )
    clean_rows = [(doc_id, 0, "") for doc_id in range(len(EDGE_CASE_TEXTS))]
    assert report == [
        (None, 1, "hex:0:24"),
        *clean_rows,
        (20, 1, "hex:300000:300024"),
        *[(21, 1, "hex:0:24")] * 2,
    ]
    assert rows(secrets.find_secrets(make_documents_df(spark, []))) == []


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        (None, None),
        ("plain", "plain"),
        (f"😀 token={HEX} and {ACCESS}", "😀 # and #"),
        (f"{HEX}!", "#!"),
    ],
)
def test_redacts_overlapping_spans_with_single_mask(spark, text, masked):
    spans_df = make_documents_df(spark, [(1, text)]).withColumn(
        "spans", secrets.secret_spans(col("text"), b"no words")
    )
    assert rows(spans_df.select(redact_spans(col("text"), col("spans"), "#"))) == [
        (masked,)
    ]


def test_job_matches_sql(spark, medium_dir):
    assert_tables_equal(
        jobs.scan_secrets(spark, medium_dir).drop("spans"),
        run_sql(medium_dir, jobs_sql.PATTERN_SECRETS_SQL),
    )
