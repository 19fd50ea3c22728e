"""Train a PII detector and use it to find and redact PII."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscore.functions.constants import prevent_inlining
from segscore.functions.sql_text import literal
from segscore.llm.pii.arrays import let, prefix_scan
from segscore.llm.pii.boosting import BoostedTrees, Calibration, best_threshold
from segscore.llm.pii.candidates import KINDS, candidates
from segscore.llm.pii.examples import generate_synthetic_examples
from segscore.llm.pii.features import FEATURE_ARRAY, FEATURES
from segscore.llm.saved_models import load_json, save_json
from segscore.sources.output import Version


@dataclass(frozen=True)
class PiiDetector:
    """Boosted-tree classifier for PII candidates, with margin calibration and a probability threshold per kind."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    @classmethod
    def standard(cls, spark: SparkSession) -> "PiiDetector":
        """Fit a detector on synthetic sentences, for use when no labelled documents are available."""
        return cls.fit(generate_synthetic_examples(spark))

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, max_candidates: int = 50_000, beta: float = 2.0
    ) -> "PiiDetector":
        """Fit a detector on rows with a ``text`` and its ground-truth ``spans`` (kind, start, end).

        At most ``max_candidates`` are sampled by hash. Candidates from two thirds of the texts train the trees.
        The rest are held out to calibrate them and to tune each kind's threshold for the best F-beta score,
        so a ``beta`` above 1 favours recall (over-redaction) over precision.
        """
        label_sql = "exists(spans, span -> span.kind = c.kind and span.start = c.start and span.end = c.end)"
        candidates_df = labelled_df.select(
            "text", "spans", F.explode(F.expr(candidates("text"))).alias("c")
        )
        features_df = candidates_df.filter("not c.is_strict").selectExpr(
            "c.kind",
            f"{FEATURE_ARRAY} as features",
            f"coalesce({label_sql}, false) as is_true",
            "pmod(xxhash64(text), 3) = 0 as is_held_out",
            "xxhash64(text, c) as draw",
        )
        sample = features_df.orderBy("draw").limit(max_candidates).collect()
        if len({row.is_held_out for row in sample}) < 2:
            raise ValueError(
                "The labelled texts hold too few candidates to fit and calibrate on."
            )
        kinds, features, labels, is_held_out, _ = map(np.array, zip(*sample))

        trees = BoostedTrees.fit(features[~is_held_out], labels[~is_held_out])
        kinds, margins, labels = (
            kinds[is_held_out],
            trees.margins(features[is_held_out]),
            labels[is_held_out],
        )
        calibration = Calibration.fit(margins, labels)
        probabilities = calibration.probabilities(margins)
        thresholds = {
            kind: best_threshold(
                probabilities[kinds == kind], labels[kinds == kind], beta
            )
            for kind in KINDS
        }
        return cls(trees, calibration, thresholds)

    def save(self, spark: SparkSession, model_dir: str) -> Version:
        """Publish the detector as the latest version in ``model_dir``."""
        state = {
            "trees": self.trees.trees,
            "calibration": self.calibration,
            "thresholds": self.thresholds,
        }
        return save_json(
            spark, model_dir, "pii_detector", {"features": [*FEATURES], **state}
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "PiiDetector":
        """The newest detector that was saved in ``folder``. Fails if it was fitted on other features."""
        state = load_json(spark, model_dir, "pii_detector")
        if state["features"] != [*FEATURES]:
            raise ValueError(
                f"The detector in {model_dir} was fitted on other features; fit it again."
            )
        return cls(
            BoostedTrees.from_lists(state["trees"]),
            Calibration(*state["calibration"]),
            state["thresholds"],
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Add a ``pii`` column with the PII spans found in each full ``text``, sorted by offset.

        A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``probability``, and
        ``is_strict``. Strict spans are well-formed email addresses, IPv4 addresses, card numbers and
        international phone numbers; they are always kept, even when nested. Any other span is kept if it meets its
        threshold and extends past the preceding spans. Spans with equal offsets sort by descending probability.

        A null or empty text has no spans. All rows are preserved, including duplicates. Only ``text`` is read,
        and an existing ``pii`` column is overwritten.
        """
        probability = let(
            "features", FEATURE_ARRAY, self.calibration.sql(self.trees.sql("features"))
        )
        scored = f"""transform({candidates("text")}, c -> named_struct(
            'kind', c.kind, 'start', c.start, 'end', c.end,
            'probability', if(c.is_strict, 1D, {probability}), 'is_strict', c.is_strict))"""
        selected = f"filter({scored}, s -> s.probability >= {literal(self.thresholds, 'map<string, double>')}[s.kind])"
        sortable = f"transform({selected}, s -> struct(s.start, -s.end, not s.is_strict, -s.probability, s as span))"
        deduplicated = "filter(ordered, (s, nth) -> s.is_strict or s.end > coalesce(get(reach, nth - 1), 0))"
        spans = let(
            "ordered",
            f"sort_array({sortable}).span",
            let("reach", _running_max_end("ordered"), deduplicated),
        )
        return docs.withColumn("pii", prevent_inlining(F.expr(spans)))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Run ``find`` and replace each span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

        Null text stays null. The offsets in ``pii`` refer to the original text.
        """
        # Spark scans from the start to find an offset in UTF-8, whereas UTF-32 allows constant-time indexing. The
        # decoder strips one leading byte order mark, so prepend one to each segment.
        prev_end = "coalesce(get(reach, nth - 1), 0)"
        span = "get(pii, nth)"
        gap_length = (
            f"greatest(coalesce({span}.start, int(length(wide) div 4)) - {prev_end}, 0)"
        )
        gap_text = f"decode(concat(X'0000FEFF', substring(wide, 4 * {prev_end} + 1, 4 * {gap_length})), 'UTF-32')"
        placeholder = (
            f"if({span}.end > {prev_end}, concat('[', upper({span}.kind), ']'), '')"
        )
        joined_segments = f"array_join(transform(sequence(0, size(pii)), nth -> concat({gap_text}, {placeholder})), '')"
        redacted = let(
            "wide",
            "encode(text, 'UTF-32')",
            let("reach", _running_max_end("pii"), joined_segments),
        )
        return self.find(docs).withColumn(
            "text", F.expr(f"if(size(pii) = 0, text, {redacted})")
        )


def _running_max_end(spans: str) -> str:
    """Return SQL for the running maximum of the end offsets in ``spans``."""
    return prefix_scan(f"{spans}.end", "greatest({}, {})")
