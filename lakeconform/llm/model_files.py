"""Save and load fitted classifiers so that the same model can be applied to later corpora.

Models are stored as JSON with full numeric precision. Only allowlisted classes can be deserialized, so loading a file
cannot execute arbitrary code.
"""

from __future__ import annotations

import json
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from lakeconform.llm.additive import AdditiveModel, Term
from lakeconform.llm.language import LanguageModel
from lakeconform.llm.recurrent import GRU, LSTM, Network
from lakeconform.llm.tagger import SpanTagger
from lakeconform.sources.files import Folder

type Classifier = AdditiveModel | LanguageModel | SpanTagger

_MODEL_FILENAME = "classifier.json"
_CLASSES = {
    cls.__name__: cls
    for cls in (AdditiveModel, Term, LanguageModel, SpanTagger, Network, GRU, LSTM)
}


def save_classifier(spark: SparkSession, model: Classifier, path: str) -> None:
    """Save a quality model, language identifier or tagger to a directory on any filesystem. Fail if it already has one."""
    folder = Folder(spark, path)
    if folder.exists(_MODEL_FILENAME):
        raise FileExistsError(f"{folder.path} already holds a classifier")
    folder.write_text(_MODEL_FILENAME, json.dumps(model, default=_plain))


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load the model that ``save_classifier`` wrote to ``path``."""
    if (model_json := Folder(spark, path).read_text(_MODEL_FILENAME)) is None:
        raise FileNotFoundError(f"{path} holds no classifier")
    return json.loads(model_json, object_hook=_restored)


def _plain(value: Any) -> dict[str, Any]:
    if isinstance(value, np.ndarray):
        return {
            "dtype": value.dtype.str,
            "shape": value.shape,
            "values": value.ravel().tolist(),
        }
    if isinstance(value, type):
        return {"class": value.__name__}
    return {"class": type(value).__name__, "fields": vars(value)}


def _restored(plain: dict[str, Any]) -> Any:
    match plain:
        case {"dtype": dtype, "shape": shape, "values": values}:
            return np.array(values, dtype).reshape(shape)
        case {"class": name} if name not in _CLASSES:
            raise ValueError(f"{name} is no part of a classifier")
        case {"class": name, "fields": fields}:
            instance = object.__new__(_CLASSES[name])
            vars(instance).update(
                {
                    key: tuple(value) if type(value) is list else value
                    for key, value in fields.items()
                }
            )
            return instance
        case {"class": name}:
            return _CLASSES[name]
    return plain
