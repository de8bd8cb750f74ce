"""Save and load fitted models, so that later corpus batches are scored with the same model.

Supports ``ToxicityModel``, ``QualityModel``, ``SecretScanner`` and ``Whitening``. Their size is
bounded by their settings, so each is stored as a single JSON file. Loading never executes code from
the file.
"""

import json
from dataclasses import fields, is_dataclass

import numpy as np
from pyspark.sql import SparkSession

from meterloom.sources.filesystem import Folder
from meterloom.sources.results import read_current_results, publish

_FILE_NAME = "model.json"


def save_model(spark: SparkSession, model: object, model_dir: str) -> None:
    """Publish the model as the current version, moving the previous one to ``superseded``."""
    payload = {"kind": type(model).__name__, "model": _serialize(model)}
    with publish(spark, model_dir) as results:
        Folder(spark, results.path).write_text(_FILE_NAME, json.dumps(payload))


def load_model[T](spark: SparkSession, model_class: type[T], model_dir: str) -> T:
    """Load the current model, raising ``ValueError`` if its class is not ``model_class``."""
    payload = json.loads(
        Folder(spark, read_current_results(spark, model_dir).path).read_text(_FILE_NAME)
    )
    if payload["kind"] != model_class.__name__:
        raise ValueError(
            f"{model_dir} holds a {payload['kind']}, not a {model_class.__name__}"
        )
    return _deserialize(model_class, payload["model"])


def _serialize(value: object) -> dict | list | float:
    """Convert a dataclass, array, frozenset of words or number to a JSON-serializable value."""
    if is_dataclass(value):
        return {
            field.name: _serialize(getattr(value, field.name))
            for field in fields(value)
        }
    if isinstance(value, np.ndarray):
        return {"dtype": value.dtype.name, "values": value.tolist()}
    return sorted(value) if isinstance(value, frozenset) else value


def _deserialize[T](cls: type[T], data: dict | list | float) -> T:
    if is_dataclass(cls):
        return cls(
            *(_deserialize(field.type, data[field.name]) for field in fields(cls))
        )
    if cls is np.ndarray:
        return np.array(data["values"], data["dtype"])
    return cls(data)
