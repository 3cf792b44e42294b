import numpy as np
import pytest

from lakeconform.llm import jobs
from lakeconform.llm.language import (
    fit_language_model,
    identify_languages,
    segment_by_language,
)
from lakeconform.llm.recurrent import GRU, LSTM, Network
from lakeconform.runtime import create_local_df
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import rows

LABELLED_SCHEMA = "text string, lang string"


@pytest.mark.parametrize("cell", [GRU, LSTM])
def test_backpropagation_through_time_agrees_with_finite_differences(cell):
    rng = np.random.default_rng(0)
    network = Network(cell, symbols=7, embedding=3, units=4, labels=2)
    network.weights = {
        name: value.astype(np.float64) for name, value in network.weights.items()
    }
    symbols = rng.integers(7, size=(9, 5))
    d_scores = rng.normal(size=(9, 2, 5))
    tape = []
    baseline_scores = network.scores(symbols, tape)
    for name, gradient in network.gradients(symbols, tape, d_scores).items():
        delta = 1e-8 * rng.normal(size=gradient.shape)
        network.weights[name] += delta
        assert np.vdot(
            network.scores(symbols) - baseline_scores, d_scores
        ) == pytest.approx(np.vdot(gradient, delta), rel=1e-4)
        network.weights[name] -= delta


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (prose(seed, 40, lang), lang)
        for lang in SYLLABLES
        for seed in range(200 if lang == "xa" else 20)
    ]
    examples += [(None, "xd"), ("123", "xd"), (prose(0), None)]
    return fit_language_model(
        with_clashing_columns(create_local_df(spark, examples, LABELLED_SCHEMA)),
        steps=60,
    )


def test_identifies_language_of_holdout_texts(spark, model):
    languages = list(SYLLABLES) * 30
    docs_df = make_documents_df(
        spark, [(i, prose(1_000 + i, 5, lang)) for i, lang in enumerate(languages)]
    )
    assert model.languages == tuple(SYLLABLES)
    assert rows(identify_languages(docs_df, model), "doc_id", "lang_pred") == list(
        enumerate(languages)
    )


def test_long_text_probabilities_are_weighted_by_byte_length(spark, model):
    prefix = prose(1, 8_000, "xa")
    suffix = prose(2, 24_000, "xb")
    prediction = collect_by_id(
        identify_languages(make_documents_df(spark, [(1, f"{prefix} {suffix}")]), model)
    )[1]
    prefix_fraction = len(prefix) / len(f"{prefix} {suffix}".encode())
    assert prediction["lang_pred"] == "xb"
    assert dict(prediction["probabilities"]) == pytest.approx(
        {"xa": prefix_fraction, "xb": 1 - prefix_fraction, "xc": 0}, abs=0.03
    )


def test_segments_mixed_text_at_language_boundaries(spark, model):
    parts = [
        prose(1, 3_000, "xc"),
        f"{prose(2, 80, 'xa')} жира {prose(3, 80, 'xa')}",
        prose(4, 60, "xb"),
    ]
    docs = [
        (None, "жира"),
        (None, "жира"),
        (1, None),
        (2, "12 😀"),
        (3, "".join(parts)),
        (4, ""),
    ]
    segments = rows(segment_by_language(make_documents_df(spark, docs), model))
    assert segments[:2] == [(None, 0, 4, "xc")] * 2
    ids, starts, ends, languages = zip(*segments[2:], strict=True)
    assert (ids, languages) == ((3, 3, 3), ("xc", "xa", "xb"))
    assert (*starts, len("".join(parts))) == (0, *ends)
    assert ends == pytest.approx(np.cumsum([*map(len, parts)]), abs=24)
    assert rows(segment_by_language(make_documents_df(spark, []), model)) == []


def test_texts_without_letters_are_undetermined_and_null_and_duplicate_ids_are_preserved(
    spark, model
):
    docs = [
        (1, None),
        (2, ""),
        (3, " 12 😀 _½"),
        (None, "жира"),
        (4, "жира"),
        (4, "жира"),
    ]
    actual = rows(
        identify_languages(make_documents_df(spark, docs), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    score = pytest.approx(actual[0][2], abs=1e-4)
    assert actual == [
        (None, "xc", score),
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        *[(4, "xc", score)] * 2,
    ]
    assert rows(identify_languages(make_documents_df(spark, []), model)) == []


@pytest.mark.parametrize(
    ("examples", "expected"), [([], ("und", 0.0)), ([("ka lo", "xa")], ("xa", 1.0))]
)
def test_training_with_zero_or_one_language(spark, examples, expected):
    model = fit_language_model(create_local_df(spark, examples, LABELLED_SCHEMA))
    assert rows(
        identify_languages(make_documents_df(spark, [(1, "any text")]), model),
        "lang_pred",
        "score",
    ) == [expected]
    assert rows(
        segment_by_language(make_documents_df(spark, [(1, "any text")]), model)
    ) == [(1, 0, 8, "xa")] * len(examples)


def test_job_holdout_accuracy(spark, medium_dir):
    predictions_df = jobs.identify_languages(spark, medium_dir).join(
        jobs.read_table(spark, medium_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        > 0.97
    )
