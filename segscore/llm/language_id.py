"""Language identification using a byte-level bidirectional recurrent network.

The network is trained on a bounded sample of labelled texts. Its weights are then shipped in the task
closure, and each task classifies every byte of every text and averages the probabilities per document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segscore.llm.frames import (
    broadcast_if_small,
    limit_arrow_batch_size,
    unique_column_name,
)
from segscore.llm.kernels.gru import (
    WINDOW_BYTES,
    DirectionWeights,
    Network,
    text_probabilities,
    train,
)
from segscore.llm.kernels.ragged import list_array
from segscore.llm.kernels.spelling import TrigramModel, familiarity, fit_trigram_model
from segscore.llm.saved_models import load_json, save_json
from segscore.operators.ordered import get_top_n_per_group
from segscore.sources.output import Version

UNDETERMINED = "und"
EXCERPT_LENGTH = 4 * WINDOW_BYTES


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its sorted language labels."""

    languages: list[str]
    network: Network | None
    spelling: TrigramModel | None = None

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_per_language: int = 1000,
        max_examples: int = 50_000,
        n_hidden: int | None = None,
        n_updates: int = 500,
        seed: int = 0,
        with_spelling: bool = False,
    ) -> "LanguageModel":
        """Train on the ``text`` and ``lang`` columns of ``labelled_df`` (doc_id, text, lang).

        Samples at most ``max_per_language`` documents per language and ``max_examples`` in total, taking an
        excerpt at a random offset from each. Sampling is hash-based, so the model does not depend on
        partitioning. Rows with a null ``lang`` or no letters are ignored; if no rows remain, the model is
        empty. ``n_hidden`` defaults to two units per language in each direction, clamped to [8, 64].
        ``with_spelling`` also fits the trigram model required by ``keep_known`` on the same sample.
        """
        examples = _stratified_sample(
            labelled_df, max_per_language, max_examples, seed
        ).toArrow()
        if not examples.num_rows:
            return cls([], None)
        languages, class_ids = np.unique(
            examples["lang"].to_numpy(), return_inverse=True
        )
        n_hidden = n_hidden or min(max(2 * len(languages), 8), 64)
        excerpts = examples["excerpt"].combine_chunks()
        spelling = fit_trigram_model(excerpts, class_ids) if with_spelling else None
        return cls(
            languages.tolist(),
            train(excerpts, class_ids, n_hidden, n_updates, seed),
            spelling,
        )

    def save(self, spark: SparkSession, path: str) -> Version:
        """Save the model as the latest version under ``path``."""
        network = [
            [weights.tolist() for weights in direction]
            for direction in self.network or ()
        ]
        spelling = [values.tolist() for values in self.spelling or ()]
        state = {"languages": self.languages, "network": network, "spelling": spelling}
        return save_json(spark, path, "language_model", state)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load the latest model saved under ``path``. Its predictions are identical to the original's."""
        state = load_json(spark, path, "language_model")
        network = [
            DirectionWeights(*(np.array(w, np.float32) for w in direction))
            for direction in state["network"]
        ]
        spelling = (
            TrigramModel(*map(np.array, state["spelling"], (int, float)))
            if state.get("spelling")
            else None
        )
        return cls(state["languages"], tuple(network) or None, spelling)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its ``score`` in [0, 1], and the per-language map ``lang_scores`` to ``docs``.

        Reads only ``text``, without truncation, and requires no shuffle. If a text is null or has no letters,
        or the model is empty, the prediction is ``und`` with score 0 and a null map. Ties go to the language
        that sorts first. All rows are preserved, and existing columns with the output names are overwritten.
        """
        probs_col = unique_column_name(docs, "shares")
        languages = F.lit(self.languages).cast("array<string>")
        max_prob = F.array_max(probs_col)
        outputs = {
            "lang_pred": F.coalesce(
                languages[F.array_position(probs_col, max_prob) - 1],
                F.lit(UNDETERMINED),
            ),
            "score": F.coalesce(max_prob, F.lit(0.0)),
            "lang_scores": F.map_from_arrays(languages, probs_col),
        }
        limit_arrow_batch_size(docs.sparkSession)
        return (
            docs.withColumn(probs_col, F.when(has_letter(), self._probabilities()))
            .withColumns(outputs)
            .drop(probs_col)
        )

    def keep_known(
        self, docs: DataFrame, min_score: float, min_familiarity: float
    ) -> DataFrame:
        """Filter ``docs`` to rows whose ``text`` is in a supported language, dropping gibberish and other languages.

        A text must contain a letter and have a ``score`` of at least ``min_score``. Its trigram familiarity must
        be at least ``min_familiarity`` times the typical value for held-out examples of its predicted language.
        """
        network, spelling = self.network, self.spelling
        if spelling is None:
            raise ValueError(
                "The model must be fitted on labelled texts, with with_spelling=True."
            )

        @F.arrow_udf("boolean")
        def is_known(texts: pa.Array) -> pa.Array:
            probs = text_probabilities(network, texts)
            is_familiar = (
                familiarity(spelling, texts)
                >= min_familiarity * spelling.usual[probs.argmax(axis=1)]
            )
            return pa.array(is_familiar & (probs.max(axis=1) >= min_score))

        limit_arrow_batch_size(docs.sparkSession)
        return docs.filter(has_letter()).filter(is_known("text"))

    def _probabilities(self) -> Column:
        network = self.network
        if network is None:
            return F.lit(None).cast("array<double>")

        @F.arrow_udf("array<double>")
        def language_probabilities(texts: pa.Array) -> pa.Array:
            probs = text_probabilities(network, texts)
            return list_array(probs.ravel(), np.arange(len(probs) + 1) * probs.shape[1])

        # Mark the UDF nondeterministic so Spark does not rerun inference for a downstream filter on its result.
        return language_probabilities.asNondeterministic()("text")


def has_letter() -> Column:
    """Return whether ``text`` contains a Unicode letter."""
    return F.col("text").rlike(r"\p{L}")


def _stratified_sample(
    labelled_df: DataFrame, max_per_language: int, max_examples: int, seed: int
) -> DataFrame:
    """Sample excerpts per language, first downsampling each to about twice its quota to avoid partition skew."""
    labelled_df = labelled_df.select("doc_id", "text", "lang").filter(
        F.col("lang").isNotNull()
    )
    lang_counts = broadcast_if_small(
        labelled_df.groupBy("lang").count(), F.octet_length("lang")
    )
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    is_sampled = F.pmod(F.xxhash64(row_hash), "count") < 2 * max_per_language
    sampled = labelled_df.join(lang_counts, "lang").filter(is_sampled & has_letter())
    start = (
        F.pmod(
            row_hash, F.greatest(F.length("text") - EXCERPT_LENGTH, F.lit(0)) + 1
        ).cast("int")
        + 1
    )
    excerpts = sampled.select(
        "lang",
        row_hash.alias("draw"),
        F.substring("text", start, EXCERPT_LENGTH).alias("excerpt"),
    )
    ranked = get_top_n_per_group(
        excerpts.distinct(), ["lang"], ["draw"], max_per_language
    )
    return ranked.orderBy("place", "lang").limit(max_examples).select("lang", "excerpt")
