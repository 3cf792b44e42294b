import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lakeconform.llm import decontamination, jobs
from lakeconform.llm.decontamination import (
    find_contamination,
    fingerprints,
    build_hamming_index,
    within_radius,
)
from lakeconform.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, mutate_text, prose
from tests.support import calls_to, rows


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def signed(bits):
    return bits - (bits >> 63 << 64)


def bitwise_majority(hashes):
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def test_fingerprint_is_bitwise_majority_of_window(spark):
    rng = random.Random(0)
    windows = [
        [rng.getrandbits(64) for _ in range(width)]
        for width in decontamination.WINDOW_WIDTHS
    ]
    expected = [(len(window), signed(bitwise_majority(window))) for window in windows]
    windows_df = create_local_df(
        spark,
        [(len(window), [*map(signed, window)]) for window in windows],
        "width int, window array<bigint>",
    )
    assert rows(fingerprints(windows_df, 63)) == expected


@pytest.mark.parametrize("radius", [3, 7])
def test_hamming_index_finds_all_fingerprints_within_radius(spark, radius):
    rng = random.Random(radius)
    fingerprint = rng.getrandbits(64)
    probes = [
        (
            i,
            11,
            signed(
                fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), i % 12))
            ),
        )
        for i in range(600)
    ]
    index = build_hamming_index(
        create_local_df(
            spark, [(11, signed(fingerprint))], "width int, fingerprint bigint"
        ),
        radius,
    )
    matches_df = within_radius(
        create_local_df(spark, probes, "probe int, width int, fingerprint bigint"),
        index,
        radius,
    )
    assert set(rows(matches_df, "probe")) == {
        (i,) for i in range(600) if i % 12 <= radius
    }


def test_detects_items_across_lengths_and_offsets(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SEGMENT_WORDS", 50)
    items = [
        (length, prose(length, length, "xc")) for length in (*range(4, 64, 3), 83, 200)
    ]
    docs = [
        (
            1_000 * item_id + offset,
            f"{prose(offset, offset)} {text} {prose(item_id, offset % 3)}",
        )
        for item_id, text in items
        for offset in (0, *range(30, 52))
    ]
    clean_docs = [(-seed, prose(seed, 300, "xc")) for seed in range(1_000, 1_020)]
    actual = rows(
        find_contamination(
            make_documents_df(spark, docs + clean_docs), make_benchmark_df(spark, items)
        )
    )
    assert actual == [
        (doc_id, doc_id // 1_000, 1.0, doc_id % 1_000) for doc_id, _ in docs
    ]


def test_detects_near_matches_but_ignores_fragments_and_shared_phrases(spark):
    words = prose(1, 58, "xb").split()
    preamble = prose(2, 60, "xb")
    items = [
        (0, " ".join(words)),
        *((i, f"{preamble} {prose(i, 9, 'xc')}") for i in range(10, 30)),
    ]
    variants = {
        1: "\n".join(words).upper(),
        2: " | ".join(words),
        3: " ".join([*words[:29], "changed", *words[30:]]),
        4: " ".join([*words[:40], "put", "in", *words[40:]]),
        5: " ".join(words[:40]),
        6: " ".join(sorted(words)),
        7: f"{preamble} {prose(99, 9, 'xc')}",
        8: items[3][1],
    }
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, f"{prose(doc_id, 5_000)} {text} {prose(doc_id)}")
            for doc_id, text in variants.items()
        ],
    )
    actual = rows(
        find_contamination(docs_df, make_benchmark_df(spark, items)),
        "doc_id",
        "item_id",
        "similarity",
    )
    assert actual == [
        (1, 0, 1),
        (2, 0, 1),
        (3, 0, pytest.approx(49 / 54)),
        (4, 0, pytest.approx(50 / 54)),
        (8, 12, 1),
    ]


def brute_force_best_spans(docs, items):
    """Yield the best match for each contaminated (document, item) pair by checking every span."""

    def get_shingles(text):
        words = re.findall(r"[^\W_]+", text.upper())
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    shingled_items = [
        (item_id, set(get_shingles(text)), len(get_shingles(text)) + 4)
        for item_id, text in items
    ]
    item_freq = Counter(
        shingle for _, item_shingles, _ in shingled_items for shingle in item_shingles
    )
    for doc_id, text in docs:
        doc_shingles = get_shingles(text)
        shared_shingles = item_freq.keys() & doc_shingles
        for item_id, item_shingles, length in shingled_items:
            if item_shingles & shared_shingles:
                total_weight, span_size = (
                    sum(1 / item_freq[shingle] for shingle in item_shingles),
                    length + 2 * (length // 4) - 4,
                )
                overlaps = {
                    start: item_shingles & set(doc_shingles[start : start + span_size])
                    for start, shingle in enumerate(doc_shingles)
                    if shingle in item_shingles
                }
                similarity, negated_start = max(
                    (
                        round(
                            sum(1 / item_freq[shingle] for shingle in overlap)
                            / total_weight,
                            9,
                        ),
                        -start,
                    )
                    for start, overlap in overlaps.items()
                )
                if similarity >= 0.8:
                    yield doc_id, item_id, similarity, -negated_start


def test_edited_quotations_match_brute_force_across_lengths_and_offsets(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "SEGMENT_WORDS", 50)
    items = [
        (length, prose(length, length, "xc")) for length in (*range(5, 65), 83, 200)
    ]
    items += [
        (i, f"{prose(2, 30, 'xb')} {prose(i, 1 + i % 12, 'xc')}")
        for i in range(300, 324)
    ]
    rng, texts = random.Random(0), []
    for _, text in items:
        words = text.split()
        for offset in range(21):
            edit_pos = rng.randrange(len(words))
            # These corrupted quotations are synthetic test data.
            quotations = [
                mutate_text(text, 1 + offset % 3, rng.random()).split(),
                words[:edit_pos] + words[edit_pos + 1 :],
                words[:edit_pos]
                + ["more"] * rng.randint(1, len(words) // 2)
                + words[edit_pos:],
                words[:edit_pos] + words[max(edit_pos - 6, 0) :],
                words[edit_pos:] + words[:edit_pos],
                words[edit_pos // 2 :],
            ]
            texts += [
                f"{prose(offset, 30 + offset)} {' '.join(quotation)} {prose(edit_pos, edit_pos)}"
                for quotation in quotations
            ]
    docs = list(enumerate(texts))
    expected = list(brute_force_best_spans(docs, items))
    assert len(docs) / 2 < len({doc_id for doc_id, *_ in expected}) < len(docs)
    actual = rows(
        find_contamination(
            make_documents_df(spark, docs), make_benchmark_df(spark, items)
        )
    )
    assert len(actual) == len(expected)
    assert actual == expected


def test_index_over_broadcast_limit_is_split_and_finds_all_items(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_INDEX_ROWS", 4_000)
    items = [(i, prose(i, 20, "xc")) for i in range(25)]
    docs = [(i, f"{prose(i, i)} {items[i % 25][1]}") for i in range(50)] + [
        (50, prose(50, 200, "xc"))
    ]
    with calls_to(decontamination, "within_radius") as calls:
        actual = rows(
            find_contamination(
                make_documents_df(spark, docs), make_benchmark_df(spark, items)
            )
        )
    assert len(calls) == 3
    assert actual == [(i, i % 25, 1.0, i) for i in range(50)]


def test_handles_edge_case_and_duplicate_rows(spark):
    item = prose(5, 20)
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, item),
        (20, f"{item} {item}"),
        (20, f"{item} {item}"),
    ]
    items = [
        (1, None),
        (2, "?!"),
        (None, item),
        (3, item),
        (3, item),
        (4, item),
        (5, "1, 2"),
    ]
    actual = rows(
        find_contamination(
            make_documents_df(spark, docs), make_benchmark_df(spark, items)
        )
    )
    assert actual == [(3, 5, 1, 0), (20, 3, 1, 0), (20, 4, 1, 0)]


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "some words")]), ([(1, "some words")], [])]
)
def test_empty_input_returns_no_rows(spark, docs, items):
    assert (
        rows(
            find_contamination(
                make_documents_df(spark, docs), make_benchmark_df(spark, items)
            )
        )
        == []
    )


def test_job_agrees_with_naive_search(spark, medium_dir):
    def read_normalized_texts(table_name, id_col):
        texts = rows(
            pq.read_table(f"{medium_dir}/{table_name}.parquet"), id_col, "text"
        )
        return [
            (row_id, f" {' '.join(re.findall(r'[^\W_]+', text.upper()))} ")
            for row_id, text in texts
        ]

    def get_shingles(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    docs = read_normalized_texts("documents", "doc_id")
    items = read_normalized_texts("benchmark", "item_id")
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    }
    actual = set(
        rows(jobs.find_benchmark_leaks(spark, medium_dir), "doc_id", "item_id")
    )
    assert exact_matches and exact_matches <= actual
    for doc_id, item_id in actual:
        item_shingles = get_shingles(dict(items)[item_id])
        assert len(item_shingles & get_shingles(dict(docs)[doc_id])) >= 0.8 * len(
            item_shingles
        )
