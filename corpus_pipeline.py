"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last
preserve the input columns and update ``n_chars`` when ``text`` changes. Each operator documents how it
handles nulls, duplicate rows and ties. All stages accept empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscore.llm.frames import resolve_tokenizer_path
from segscore.llm.jaccard_join import JaccardJoin
from segscore.llm.language_id import LanguageModel, has_letter
from segscore.llm.line_dedup import drop_repeated_lines
from segscore.llm.packing import assemble_sequences, pack_documents
from segscore.llm.pii.detector import PiiDetector
from segscore.llm.queries import BYTE_TOKENIZER
from segscore.session import build_session
from segscore.sources.output import Output, Version, materialize_to_parquet
from segscore.sources.runs import StagedRun
from segscore.sources.tables import read_table, require_table_path

# Low enough to keep documents with long quotations in one or two other languages.
MIN_LANGUAGE_SCORE = 1 / 3
# Most of a document's trigrams must occur in the trained languages, relative to held-out examples of its language.
MIN_TRIGRAM_COVERAGE = 1 / 2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that have no letters, are gibberish, or are not mainly in the labeled languages.

    If no document has a ``lang`` label, there is no training data, so every document with a letter is kept.
    """
    model = LanguageModel.fit(docs, with_spelling=True)
    if not model.languages:
        return docs.filter(has_letter())
    return _restore_passthrough_columns(
        model.keep_known(
            _nest_passthrough_columns(docs), MIN_LANGUAGE_SCORE, MIN_TRIGRAM_COVERAGE
        )
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping each in the first document that contains it, and drop documents that become blank."""
    deduped_df = drop_repeated_lines(_nest_passthrough_columns(docs))
    return _restore_passthrough_columns(
        deduped_df.filter((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per connected component, using a Jaccard threshold of 0.8 on five-word shingles."""
    return JaccardJoin().keep_one_per_component(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with their entity type. No documents are dropped."""
    return _restore_passthrough_columns(
        PiiDetector.standard(spark).redact(_nest_passthrough_columns(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign the pieces to 1,024-token sequences that each preserve the corpus's source mix."""
    return pack_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def publish(
    spark: SparkSession, data_dir: str, output: str, resume: bool = True
) -> Version:
    """Run the pipeline, write one directory per stage under ``output``, and return the final stage's tables.

    The tables are ``pieces``, the ``sequences`` assembled from them, and a ``funnel`` of document and character
    counts after each stage. Rerunning after a failure resumes from the last completed stage.
    """
    *cleaning_stages, (final_name, final_stage) = STAGES
    settings = {
        "min_language_score": MIN_LANGUAGE_SCORE,
        "min_familiarity": MIN_TRIGRAM_COVERAGE,
    }
    staged_run = StagedRun(
        Output(spark, output),
        require_table_path(spark, data_dir, "documents"),
        settings,
        final_name,
        resume,
    )
    docs = read_table(spark, data_dir, "documents")
    stage_stats = [_stage_stats(docs, 0, "input")]
    for stage_no, (name, stage) in enumerate(cleaning_stages, 1):
        docs = staged_run.stage(
            name, lambda out: out.write(documents=stage(spark, docs, data_dir))
        ).read("documents")
        stage_stats.append(_stage_stats(docs, stage_no, name))

    def write_sequences(out: Version) -> None:
        out.write(pieces=final_stage(spark, docs, data_dir))
        out.write(
            sequences=assemble_sequences(out.read("pieces")),
            funnel=reduce(DataFrame.union, stage_stats),
        )

    return staged_run.stage(final_name, write_sequences)


def _stage_stats(docs: DataFrame, stage_no: int, stage_name: str) -> DataFrame:
    """Return one funnel row of document and character counts. Scans ``text`` only if ``n_chars`` is absent."""
    n_chars = F.col("n_chars") if "n_chars" in docs.columns else F.length("text")
    totals_df = docs.agg(
        F.count("*").alias("n_documents"), F.zeroifnull(F.sum(n_chars)).alias("n_chars")
    )
    return totals_df.select(
        F.lit(stage_no).alias("stage_no"), F.lit(stage_name).alias("stage"), "*"
    )


def _nest_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Nest passthrough columns in a ``row`` struct so that operator output columns cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _restore_passthrough_columns(nested_df: DataFrame) -> DataFrame:
    docs = nested_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a table of documents and pack it into training sequences."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "output",
        help="folder for each stage's tables; the sequences go to its folder packing",
    )
    publish(build_session(), **vars(parser.parse_args()))
