"""Tests for generated code size. The JVM does not JIT-compile methods larger than 8,000 bytes."""

import re

from segscore.operators.codebook import Codebook
from segscore.operators.logistic import Regressions
from segscore.session import materialize


def test_scoring_and_stacking_codegen_stays_within_jit_limit(spark, capsys):
    features = [f"feature{i}" for i in range(13)]
    variables = {
        segment: [f"{name}_{segment}" for name in features]
        for segment in ("High", "Low")
    }
    codebook = Codebook(features, "segment", variables, {})
    columns = (
        "if(id = 0, 'High', 'Low') as segment",
        "sequence(0, int(id)) as hot_positions",
    )
    encoded_df = materialize(spark.range(2).selectExpr(*columns))
    for df in (
        Regressions(codebook, dict.fromkeys(variables, [0.5] * 14)).score(encoded_df),
        codebook.stack(encoded_df, "All")[0],
    ):
        df.explain("codegen")
        method_sizes = [
            int(size)
            for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        ]
        assert 0 < max(method_sizes) <= 8000
