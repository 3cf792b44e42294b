"""All addresses, numbers and names in this file are synthetic test data."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeconform.llm import crf, jobs, jobs_sql, personal_data, tagger
from lakeconform.llm.personal_data import find_personal_data, find_pattern_spans
from lakeconform.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    collect_records,
    with_clashing_columns,
)
from tests.support import assert_tables_equal, rows, run_sql

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


@pytest.mark.parametrize(
    ("kind", "text", "expected"),
    [
        ("email", "a@b.test_c@d.test x@nodot", ["a@b.test", "_c@d.test"]),
        ("ip", "10.0.0.256 0010.0.0.255.7 1.2.3", ["0010.0.0.255"]),
        ("ip", "999.1.2.3.4 " + "9" * 5_000 + ".1.2.3", []),
        (
            "card",
            "4111 1111-1111 1111, 4111111111111112, 7 4111111111111111",
            ["4111 1111-1111 1111"],
        ),
        (
            "phone",
            "+1 (555) 010-0199. +1234567, +1234567890123456",
            ["+1 (555) 010-0199"],
        ),
    ],
)
def test_invalid_matches_are_dropped_without_rescanning(kind, text, expected):
    assert [
        text[span.start : span.end] for span in find_pattern_spans(kind, text)
    ] == expected


@given(
    st.lists(st.sampled_from(["a", "@", ".", "_", " ", "-", "b.c", "@d"])).map("".join)
)
@settings(deadline=None, database=None, max_examples=500)
def test_optimized_email_scan_matches_plain_regex(text):
    expected = [
        match.span() for match in re.finditer(personal_data.PATTERNS["email"], text)
    ]
    assert [
        (span.start, span.end) for span in find_pattern_spans("email", text)
    ] == expected


def path_scores(emissions, transitions):
    paths = np.array(list(product(range(emissions.shape[1]), repeat=len(emissions))))
    transition_scores = transitions[paths[:, :-1], paths[:, 1:]].sum(1)
    return (
        paths,
        emissions[np.arange(len(emissions)), paths].sum(1) + transition_scores[:, None],
    )


@pytest.mark.parametrize("lead", [0, 5])
def test_crf_decoding_matches_brute_force(lead):
    rng = np.random.default_rng(lead)
    for _ in range(20):
        emissions = rng.normal(size=(4, 3, 100))
        transitions = 2 * rng.normal(size=(3, 3))
        emissions[:, 0] += lead
        paths, totals = path_scores(emissions, transitions)
        assert (
            crf.decode_tags(emissions, transitions).T == paths[totals.argmax(0)]
        ).all()


def test_crf_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = [rng.normal(size=(4, 3, 2)), rng.normal(size=(3, 3))]
    deltas = [1e-6 * rng.normal(size=param.shape) for param in params]

    def loss(emissions, transitions):
        totals = path_scores(emissions, transitions)[1]
        return np.log(np.exp(totals).sum(0)).sum() - totals[[17, 50], [0, 1]].sum()

    gradients = crf.compute_nll_gradients(*params, path_scores(*params)[0][[17, 50]].T)
    loss_delta = loss(*map(np.add, params, deltas)) - loss(*params)
    assert loss_delta == pytest.approx(sum(map(np.vdot, gradients, deltas)), rel=1e-4)


def test_overlapping_windows_are_merged_where_paths_agree():
    stride = tagger.WINDOW - tagger.OVERLAP
    midpoint = tagger.OVERLAP // 2
    paths = np.zeros((2, tagger.WINDOW), np.uint8)
    paths[0, stride + 5 : stride + midpoint + 3] = [1] + [2] * (midpoint - 3)
    merged = tagger.merge_window_paths(
        paths, np.zeros(2, int), np.array([tagger.WINDOW, 100])
    )
    assert merged.tolist() == [*paths[0], *[0] * (100 - tagger.OVERLAP)]


def make_labelled_text(seed, num_prefix_words):
    rng = random.Random(seed)
    kind, value = rng.choice(
        [
            ("badge", f"ID-{rng.randrange(10**6):06d}-{rng.choice('ABCDEF')}"),
            ("phone", f"({rng.randrange(1000):03d}) 555-{rng.randrange(10**4):04d}"),
        ]
    )
    prefix = f"{prose(seed, num_prefix_words, 'xb')} {rng.randrange(3_000)} und "
    return f"{prefix}{value} {prose(-seed, 20, 'xb')}", [
        (kind, len(prefix), len(prefix) + len(value))
    ]


@pytest.fixture(scope="module")
def trained(spark):
    examples = [make_labelled_text(seed, seed % 30) for seed in range(300)] + [
        (None, None),
        ("", []),
        ("plain", None),
    ]
    return tagger.fit_tagger(
        with_clashing_columns(create_local_df(spark, examples, LABELLED_SCHEMA))
    )


def test_tagger_finds_holdout_spans_at_any_window_offset(trained):
    texts, spans = zip(
        *(make_labelled_text(seed, seed % 150) for seed in range(1_000, 1_300)),
        strict=True,
    )
    actual = {(row, *span[:3]) for row, span in trained.spans(pa.array(texts))}
    expected = {(row, *span) for row, (span,) in enumerate(spans)}
    assert len(actual & expected) >= 0.97 * len(actual | expected)


def test_tagger_supplements_patterns_and_finds_no_spans_in_edge_case_texts(
    spark, trained
):
    text = f"{prose(1, 3_000, 'xb')} +1 (010) 555-0199 und (020) 555-0123 zu ID-123456-B gen a@b.test"
    docs = [(None, text), (None, text), *enumerate(EDGE_CASE_TEXTS)]
    records = collect_records(
        find_personal_data(make_documents_df(spark, docs), trained)
    )
    actual = [
        [
            (s["kind"], text[s["start"] : s["end"]], s["by_pattern"])
            for s in row["spans"]
        ]
        for row in records
    ]
    expected = [
        ("email", "a@b.test", True),
        ("phone", "+1 (010) 555-0199", True),
        ("phone", "(020) 555-0123", False),
        ("badge", "ID-123456-B", False),
    ]
    assert actual == [expected] * 2 + [[]] * len(EDGE_CASE_TEXTS)


def test_empty_input_yields_no_spans_or_rows(spark):
    empty_tagger = tagger.fit_tagger(create_local_df(spark, [], LABELLED_SCHEMA))
    assert empty_tagger.spans(pa.array(["ID-123456-B"])) == []
    assert rows(find_personal_data(make_documents_df(spark, []), empty_tagger)) == []


def test_job_matches_sql_and_spans_contain_digit_or_at_sign(spark, medium_dir):
    report = jobs.scan_personal_data(spark, medium_dir).toArrow()
    assert_tables_equal(
        report.drop("spans"), run_sql(medium_dir, jobs_sql.PATTERN_PERSONAL_DATA_SQL)
    )
    texts = dict(
        rows(jobs.read_table(spark, medium_dir, "documents"), "doc_id", "text")
    )
    for doc_id, spans in rows(report, "doc_id", "spans"):
        for start, end in re.findall(r":(\d+):(\d+)", spans):
            assert re.search("[0-9@]", texts[doc_id][int(start) : int(end)])
