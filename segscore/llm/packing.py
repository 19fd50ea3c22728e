"""Pack documents into training sequences that each have the same mixture of sources.

Each source is a queue of tokens. Deficit round-robin serves the queues, one round per window, and the
resulting stream is split into full windows. Each task can compute the exact deficits for any round
from a small schedule, so all partitions follow one global round-robin and only the final
sequence needs padding.

To keep the schedule small, minor sources share a single queue. Within it they are also interleaved, each
with its own quantum and deficit. Their totals stay in a DataFrame, so the number of sources is unbounded.
"""

import gc
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segscore.llm.frames import broadcast_if_small, limit_arrow_batch_size
from segscore.llm.kernels.ragged import (
    binary_array,
    offsets_from_counts,
    flat_bytes,
    parent_row_indices,
)
from segscore.llm.kernels.round_robin import Schedule
from segscore.llm.kernels.token_ids import TextEncoder
from segscore.operators.ordered import running_totals
from segscore.sources.output import materialize_to_parquet
from segscore.sources.tables import local_table

WINDOW = 1024
PIECE_SCHEMA = "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
# When no weights are given, the largest sources get dedicated queues and all others use the shared queue.
MAX_DEDICATED_QUEUES = 63
SHARED_QUEUE = 0


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    weights: Mapping[str, float] | None = None,
    other_weight: float = 1.0,
    window: int = WINDOW,
    packet_tokens: int = 16,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, source, text) and assign each token to exactly one sequence of ``window`` tokens.

    Returns one row per document piece: its ``start`` and ``length`` within the document's ``doc_tokens``, its
    ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as little-endian unsigned 32-bit integers.

    ``weights`` are the target proportions per source; unlisted sources share ``other_weight`` in proportion to
    size. By default each source is weighted by its share of the corpus. Queues emit whole packets of
    ``packet_tokens``, so each window is within about one packet per source of the targets, and errors do not
    accumulate. Larger packets give longer pieces. When a source is exhausted, the others take over its share.

    A null or empty text becomes the single token ``eos_token_id``, and a long text spans as many sequences as
    needed. A null source is treated as unlisted. Each source is ordered by doc_id, nulls first, and duplicate
    rows are packed separately. Other columns are ignored, and empty input produces no pieces.
    """
    if min(window, packet_tokens, other_weight, *(weights or {}).values()) <= 0:
        raise ValueError(
            "The window, the packet size and all weights must be positive."
        )
    tokenized, id_type = _tokenize(docs, tokenizer_path)
    sources = sorted(
        _largest_sources(tokenized, packet_tokens / window)
        if weights is None
        else weights
    )
    tokenized = tokenized.withColumn("queue", _queue_index(sources))

    is_mixed = F.min(F.xxhash64("source")) < F.max(F.xxhash64("source"))
    stats = (
        tokenized.groupBy("queue")
        .agg(F.sum("doc_tokens").alias("tokens"), is_mixed.alias("is_mixed"))
        .collect()
    )
    tokens_by_queue = {row.queue: row.tokens for row in stats}
    if not tokens_by_queue:
        return local_table(docs.sparkSession, [], PIECE_SCHEMA)
    token_counts = [tokens_by_queue.get(queue, 0) for queue in range(len(sources) + 1)]
    queue_weights = (
        token_counts if weights is None else [other_weight, *map(weights.get, sources)]
    )
    schedule = Schedule.plan(token_counts, queue_weights, window, packet_tokens)

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, parts = (
                parent_row_indices(batch["parts"].value_lengths().to_numpy()),
                batch["parts"].flatten(),
            )
            starts, lengths, queue_starts = (
                field.to_numpy() for field in parts.flatten()
            )
            pieces = schedule.cut(
                batch["queue"].to_numpy()[row_indices], queue_starts, lengths, window
            )
            pieces = pieces._replace(
                document=row_indices[pieces.document],
                start=starts[pieces.document] + pieces.start,
            )
            id_bytes, byte_offsets = flat_bytes(batch["ids"])
            ids = np.insert(
                id_bytes.view(id_type).astype("<u4"),
                byte_offsets[1:] // id_type.itemsize,
                eos_token_id,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(pieces.document),
                    "source": batch["source"].take(pieces.document),
                    "start": pieces.start,
                    "length": pieces.length,
                    "doc_tokens": batch["doc_tokens"].take(pieces.document),
                    "sequence_id": pieces.place // window,
                    "offset": pieces.place % window,
                    "ids": binary_array(ids, offsets_from_counts(pieces.length)).cast(
                        pa.binary()
                    ),
                }
            )

    source_offsets = _source_token_offsets(tokenized)
    single_part = F.array(
        _part_struct(F.lit(0), F.col("doc_tokens"), F.col("source_start"))
    )
    offsets = source_offsets.select("row_no", "source_start")
    if any(row.is_mixed for row in stats):
        offsets = offsets.join(
            _shared_queue_parts(source_offsets, packet_tokens), "row_no", "left"
        )
        joined = tokenized.join(
            broadcast_if_small(offsets, 40 * F.zeroifnull(F.array_size("parts"))),
            "row_no",
        )
        joined = joined.withColumn("parts", F.coalesce("parts", single_part))
    else:
        joined = tokenized.join(broadcast_if_small(offsets), "row_no").withColumn(
            "parts", single_part
        )
    return joined.mapInArrow(split_into_pieces, PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return one row per sequence with its unpadded length ``n_tokens``, zero-padded ``ids`` and piece ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded = F.rpad(ids, 4 * window, F.lit(b"\0"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        padded.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _tokenize(docs: DataFrame, tokenizer_path: str) -> tuple[DataFrame, np.dtype]:
    """Materialize each document's token ids in the narrowest dtype that fits, so texts are tokenized only once."""
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_config = Path(tokenizer_path).read_text(encoding="utf-8")
    id_type = TextEncoder(tokenizer_config).id_type

    @F.arrow_udf("binary")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(tokenizer_config)
        for texts in batches:
            yield encoder.encode(texts).cast(pa.binary())
        # The Python worker outlives this stage, so release the word cache to free memory for later stages.
        del encoder
        gc.collect()
        pa.default_memory_pool().release_unused()

    encoded = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        token_ids("text").alias("ids"),
    )
    metadata_cols = {
        "doc_tokens": (F.octet_length("ids") / id_type.itemsize).cast("long") + 1,
        "checksum": F.xxhash64("source", "ids"),
        "row_no": F.monotonically_increasing_id(),
    }
    return materialize_to_parquet(encoded.withColumns(metadata_cols)), id_type


def _largest_sources(tokenized: DataFrame, packet_fraction: float) -> list[str]:
    """Return all sources if each can have a dedicated queue, else the largest that get at least a packet per round."""
    sizes = (
        tokenized.filter(F.col("source").isNotNull())
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
    )
    top_sources = (
        sizes.orderBy(F.desc("tokens"), "source")
        .limit(MAX_DEDICATED_QUEUES + 1)
        .collect()
    )
    if len(top_sources) > MAX_DEDICATED_QUEUES:
        min_tokens = packet_fraction * tokenized.agg(F.sum("doc_tokens")).first()[0]
        top_sources = [
            row
            for row in top_sources[:MAX_DEDICATED_QUEUES]
            if row.tokens >= min_tokens
        ]
    return [row.source for row in top_sources]


def _queue_index(sources: list[str]) -> Column:
    """Return the source's 1-based index in ``sources``, or ``SHARED_QUEUE`` if it is not listed."""
    return F.coalesce(
        F.array_position(F.lit(sources).cast("array<string>"), F.col("source")),
        F.lit(SHARED_QUEUE),
    )


def _source_token_offsets(tokenized: DataFrame) -> DataFrame:
    """Compute each row's offset within its source's ``tokens_total``. Large sources are summed across many tasks."""
    order_cols = ["doc_id", "checksum", "row_no"]
    sizes = tokenized.select("queue", "source", "doc_tokens", *order_cols)
    totals = running_totals(
        sizes, ["source"], order_cols, {"tokens": F.col("doc_tokens")}
    )
    return totals.withColumn("source_start", F.col("tokens_upto") - F.col("doc_tokens"))


def _part_struct(start: Column, length: Column, queue_start: Column) -> Column:
    """Build a struct describing a document span that is contiguous in its queue."""
    return F.struct(
        start.cast("long").alias("start"),
        length.alias("length"),
        queue_start.alias("queue_start"),
    )


def _shared_queue_parts(source_offsets: DataFrame, packet_tokens: int) -> DataFrame:
    """Return (row_no, parts) rows that interleave the shared queue's packets in deficit round-robin order.

    Each source's quantum is proportional to its size, so a packet a third of the way through its source is due
    after a third of the rounds. Initial deficits get hash-based jitter to avoid bursts from equal-sized sources.
    """
    doc_start = F.col("source_start")
    total = F.col("tokens_total")
    doc_end = doc_start + F.col("doc_tokens")
    packet_start = F.col("packet_start")
    packet_starts = F.sequence(
        doc_start - doc_start % packet_tokens,
        doc_end - 1,
        F.lit(packet_tokens).cast("long"),
    )
    packets = source_offsets.filter(F.col("queue") == SHARED_QUEUE).withColumn(
        "packet_start", F.explode(packet_starts)
    )
    jitter = (
        F.pmod(F.xxhash64("source"), F.lit(2**32))
        / 2**32
        * F.least(total - packet_start, F.lit(packet_tokens))
    )
    part_start = F.greatest(packet_start, doc_start)
    parts = packets.select(
        "queue",
        "source",
        "row_no",
        ((packet_start + jitter) / total).alias("due"),
        part_start.alias("begin"),
        (part_start - doc_start).alias("start"),
        (F.least(packet_start + packet_tokens, doc_end) - part_start).alias("length"),
    )
    queued = running_totals(
        parts, ["queue"], ["due", "source", "begin"], {"sent": F.col("length")}
    )
    part = _part_struct(
        F.col("start"), F.col("length"), F.col("sent_upto") - F.col("length")
    )
    return queued.groupBy("row_no").agg(
        F.sort_array(F.collect_list(part)).alias("parts")
    )
