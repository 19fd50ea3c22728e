"""Queries that run each corpus operator with its production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segscore.llm.frames import resolve_tokenizer_path
from segscore.llm.html_extraction import extract_main_text
from segscore.llm.jaccard_join import JaccardJoin
from segscore.llm.language_id import LanguageModel
from segscore.llm.license_scan import scan_licenses
from segscore.llm.license_templates import CORE_NAMES
from segscore.llm.line_dedup import drop_repeated_lines
from segscore.llm.packing import pack_documents
from segscore.llm.pii.candidates import KINDS
from segscore.llm.pii.detector import PiiDetector
from segscore.llm.sentence_pieces import PieceCodec
from segscore.llm.vector_search import GraphIndex, exact_top_k
from segscore.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
STRICT_KINDS = ("email", "ip", "card", "phone")
QUANTIZATION_SCALE = 1024


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strict PII span counts by kind, a hash of those spans, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        by_kind = F.flatten(
            F.transform(
                F.lit(list(KINDS)), lambda kind: _filter_by_field(spans, "kind", kind)
            )
        )
        return F.array_join(
            F.transform(
                by_kind, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pii_df = PiiDetector.standard(spark).find(read_table(spark, data_dir, "documents"))
    strict_spans = _filter_by_field(F.col("pii"), "is_strict", True)
    return pii_df.select(
        "doc_id",
        *[
            F.size(_filter_by_field(strict_spans, "kind", kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in STRICT_KINDS
        ],
        F.sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of lines already seen in an earlier document, and a hash of the remaining text."""
    deduplicated = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's core license name positions and labels, all its labels, and its best match score."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    core_matches = F.filter(
        "licenses", lambda match: match["template"] < len(CORE_NAMES)
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(core_matches).cast("long").alias("n_base"),
        F.array_min(core_matches["start"]).cast("long").alias("first_word"),
        F.array_max(core_matches["start"]).cast("long").alias("last_word"),
        format_labels(core_matches).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 10 inner products for every 100th id, with embeddings floored to steps of 1/1024."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(QUANTIZATION_SCALE * value))

    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", F.transform("embedding", quantize)
    )
    return exact_top_k(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.9 on three-word shingles."""
    return JaccardJoin(shingle_words=3, threshold=0.9).components(
        read_table(spark, data_dir, "documents")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 approximate nearest neighbours for every 20th id, using a graph index of all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    return GraphIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    codec = PieceCodec.load(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = codec.encode(read_table(spark, data_dir, "documents"), verify=True)
    return encoded.select(
        "doc_id",
        F.array_size("ids").cast("long").alias("n_tokens"),
        "ids",
        "round_trip",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language; the third of the documents flagged ``held_out`` is excluded from training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents")
    predictions = LanguageModel.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def _filter_by_field(structs: Column, field: str, value: Column | str | bool) -> Column:
    return F.filter(structs, lambda struct: struct[field] == value)
