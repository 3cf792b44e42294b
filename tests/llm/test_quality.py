import numpy as np
import pytest

from lakeconform.llm import jobs, quality
from lakeconform.llm.additive import fit_additive
from lakeconform.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import rows


def make_labels_df(spark, records):
    return with_clashing_columns(
        create_local_df(spark, records, "doc_id bigint, quality int")
    )


def test_pairwise_term_learns_feature_interaction():
    features = np.random.default_rng(0).normal(size=(6_000, 5))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)) & (
        np.abs(features[:, 0]) < 1.8
    )

    def compute_holdout_accuracy(model):
        return (
            (model.probabilities(model.contributions(features[4_000:])) > 0.5)
            == labels[4_000:]
        ).mean()

    baseline, pairwise = (
        fit_additive(features[:4_000], labels[:4_000], 40, num_pairs, rate=0.1)
        for num_pairs in (0, 1)
    )
    assert pairwise.terms[-1].features == (1, 3)
    assert (
        compute_holdout_accuracy(baseline) < 0.6
        and compute_holdout_accuracy(pairwise) > 0.93
    )


def test_features_are_computed_independently_per_document(spark):
    rows_by_id = collect_by_id(
        quality.extract_text_features(
            make_documents_df(
                spark, enumerate(["Go", "Go go go 42!\nab\nab", None, "ab"])
            )
        )
    )
    features = dict(zip(quality.FEATURES, rows_by_id[1]["features"], strict=True))
    expected = {
        "words": 6,
        "digit_share": 2 / 18,
        "symbol_share": 1 / 18,
        "letterless_word_share": 1 / 6,
        "distinct_word_share": 4 / 6,
        "top_word_share": 2 / 6,
        "stutter_share": 2 / 6,
        "repeated_line_share": 2 / 18,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)
    assert not any(rows_by_id[2]["features"])


def test_holdout_labels_do_not_leak_and_junk_is_detected_anywhere_in_text(spark):
    junk = [
        " ".join(f"{word}$$$" for word in prose(seed).split()) for seed in range(100)
    ]
    docs = [
        *enumerate([*map(prose, range(100)), *junk, *EDGE_CASE_TEXTS]),
        (None, junk[0]),
        (100, junk[0]),
    ]
    docs.append((300, prose(1, 1_000) + " ".join(junk)))
    docs_df = make_documents_df(spark, docs)
    holdout_ids = {
        doc_id for (doc_id,) in rows(docs_df.filter(jobs.held_out(5)), "doc_id")
    }

    def predict(flip_holdout_labels):
        labels = [
            (
                doc_id,
                int((doc_id < 100) != (flip_holdout_labels and doc_id in holdout_ids)),
            )
            for doc_id in range(200)
        ]
        return jobs.predict_quality(
            docs_df,
            make_labels_df(
                spark, [*labels, (None, 1), (200, None), (201, 7), (999, 0)]
            ),
        )

    predictions = rows(predict(False), "doc_id", "predicted", "score")
    assert predictions == rows(predict(True), "doc_id", "predicted", "score")
    assert len(predictions) == len(docs) and all(
        0 < score < 1 for *_, score in predictions
    )
    assert {doc_id for doc_id, predicted, _ in predictions if predicted} - set(
        range(200, 300)
    ) == set(range(100))


@pytest.mark.parametrize(
    ("docs", "expected"), [([], []), ([(1, "text"), (2, None)], [(1, 0.5), (2, 0.5)])]
)
def test_scores_are_neutral_without_labels(spark, docs, expected):
    assert (
        rows(
            quality.score_quality(
                make_documents_df(spark, docs), make_labels_df(spark, [])
            ),
            "doc_id",
            "score",
        )
        == expected
    )


def test_job_meets_holdout_accuracy_threshold(spark, medium_dir):
    predictions_df = jobs.classify_quality(spark, medium_dir).join(
        jobs.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(predicted = quality))")
        .first()[0]
        > 0.95
    )
