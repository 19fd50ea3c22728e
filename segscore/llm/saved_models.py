"""Save and load fitted models as versioned JSON, so that later batches are scored with the same model."""

import json

from pyspark.sql import SparkSession

from segscore.sources import files
from segscore.sources.output import Output, Version
from segscore.sources.tables import iter_search_paths


def save_json(spark: SparkSession, model_dir: str, name: str, content: dict) -> Version:
    """Publish ``<name>.json`` as the latest version in ``model_dir``."""
    with Output(spark, model_dir).new_version() as version:
        version.write_text(f"{name}.json", json.dumps(content))
    return version


def load_json(spark: SparkSession, model_dir: str, name: str) -> dict:
    """Load the latest ``<name>.json`` from ``model_dir``, which may also point to a specific version."""
    for search_path in iter_search_paths(spark, model_dir):
        if files.exists(spark, path := f"{search_path}/{name}.json"):
            return json.loads(files.read_text(spark, path))
    raise FileNotFoundError(f"There is no {name}.json in {model_dir}.")
