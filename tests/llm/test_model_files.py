import numpy as np
import pyarrow as pa
import pytest

from lakeconform.llm.additive import fit_additive
from lakeconform.llm.language import LanguageModel
from lakeconform.llm.model_files import load_classifier, save_classifier
from lakeconform.llm.recurrent import GRU, LSTM, PADDING_ID, Network
from lakeconform.llm.tagger import SpanTagger
from tests.llm.corpus import SYLLABLES, prose

TEXTS = pa.array([prose(1, 100, language) for language in SYLLABLES])


def save_and_reload(spark, model, path):
    save_classifier(spark, model, str(path))
    return load_classifier(spark, str(path))


def test_quality_model_round_trip_preserves_scores(spark, tmp_path):
    features = np.random.default_rng(0).normal(size=(500, 3))
    model = fit_additive(
        features, features[:, 0] > features[:, 1], cycles=4, pairs=1, rate=0.1
    )
    before, after = (
        classifier.probabilities(classifier.contributions(features))
        for classifier in (model, save_and_reload(spark, model, tmp_path))
    )
    assert before.tolist() == after.tolist()


def test_language_identifier_round_trip_preserves_probabilities(spark, tmp_path):
    model = LanguageModel(
        ("xa", "xö"), Network(GRU, PADDING_ID + 1, embedding=3, units=4, labels=2)
    )
    reloaded = save_and_reload(spark, model, tmp_path)
    assert reloaded.languages == model.languages
    assert reloaded.probabilities(TEXTS).tolist() == model.probabilities(TEXTS).tolist()


def test_tagger_round_trip_preserves_spans(spark, tmp_path):
    network = Network(LSTM, PADDING_ID + 1, embedding=3, units=4, labels=3)
    model = SpanTagger(
        ("badge",),
        network,
        np.zeros((3, 3), np.float32),
        np.zeros((1, PADDING_ID), np.float32),
    )
    assert (
        save_and_reload(spark, model, tmp_path).spans(TEXTS) == model.spans(TEXTS) != []
    )


def test_rejects_missing_file_unknown_class_and_overwrite(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_classifier(spark, str(tmp_path))
    # Simulate a malicious model file.
    (tmp_path / "classifier.json").write_text('{"class": "Popen", "fields": {}}')
    with pytest.raises(ValueError, match="Popen"):
        load_classifier(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        save_classifier(
            spark, LanguageModel((), Network(GRU, 2, 1, 1, 0)), str(tmp_path)
        )
