import pkgutil
import subprocess
import sys
from importlib import import_module

from pyspark import cloudpickle
from pyspark.sql import functions as F

from segscore.llm import frames, kernels
from tests.llm.corpus import physical_plan


def test_broadcasts_only_tables_within_size_limit(spark, nothing_is_small, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 10_000)
    for width, is_broadcast in ((10, True), (1000, False)):
        lookup_df = frames.broadcast_if_small(
            spark.range(20).withColumn("note", F.lit("x" * width)), F.length("note")
        )
        assert (
            "BroadcastHashJoin" in physical_plan(spark.range(9).join(lookup_df, "id"))
        ) == is_broadcast


def test_kernels_unpickle_without_package_installed(tmp_path):
    modules = [
        import_module(f"{kernels.__name__}.{info.name}")
        for info in pkgutil.iter_modules(kernels.__path__)
    ]
    script = "import pickle, sys; sys.modules['segscore'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(modules),
        cwd=tmp_path,
        check=True,
    )
