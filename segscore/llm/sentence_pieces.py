"""Batched SentencePiece encoding and decoding without a shuffle.

The ``sentencepiece`` library is only used to read the model file. Segmentation uses the batched Viterbi search
in ``kernels.viterbi``, whose vocabulary-sized tables are serialised with the tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from segscore.llm.frames import limit_arrow_batch_size, unique_column_name
from segscore.llm.kernels.viterbi import SPACE_MARK, PieceTable

# Contains an uppercase letter, repeated spaces and a ligature, which common normalisation rules would change.
NORMALISATION_PROBE = " A  ﬁ "
# The search takes the same number of steps however many words are uncached, so combine several Arrow batches.
BATCHES_PER_SEARCH = 4


@dataclass(frozen=True)
class PieceCodec:
    """Encoder and decoder for one SentencePiece vocabulary."""

    table: PieceTable

    @classmethod
    def load(cls, model_path: str) -> "PieceCodec":
        """Load a BPE or unigram model. It must be lossless: byte fallback, a leading space and no normalisation."""
        model = SentencePieceProcessor(model_file=model_path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        preserves_text = model.normalize(
            NORMALISATION_PROBE
        ) == f" {NORMALISATION_PROBE}".replace(" ", SPACE_MARK)
        if not preserves_text or not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{model_path} normalises text or lacks byte fallback.")

        surfaces, scores = [b""] * len(model), {}
        for piece_id in range(len(model)):
            if not any(
                check(piece_id)
                for check in (
                    model.is_byte,
                    model.is_control,
                    model.is_unknown,
                    model.is_unused,
                )
            ):
                surfaces[piece_id] = (
                    model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()
                )
                scores[piece_id] = model.get_score(piece_id)
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        return cls(
            PieceTable(surfaces, scores, byte_ids, model.unk_id(), _is_bpe(model))
        )

    def encode(self, docs: DataFrame, verify: bool = False) -> DataFrame:
        """Add the token ``ids`` of each full ``text`` and, with ``verify``, a ``round_trip`` check column.

        Null text gives null ids and empty text gives an empty array; both pass the round-trip check. Only text
        containing the space marker U+2581 fails it, because the marker decodes to a space. All rows are preserved,
        including duplicates, and existing columns with the output names are overwritten.
        """
        table = self.table

        @F.arrow_udf("ids array<int>, round_trip boolean")
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cache = table.new_cache()
            for texts in map(pa.concat_arrays, batched(batches, BATCHES_PER_SEARCH)):
                ids = table.encode(texts, cache)
                round_trip_ok = (
                    pc.equal(table.decode(ids), texts).fill_null(True)
                    if verify
                    else pa.nulls(len(ids), "bool")
                )
                yield pa.StructArray.from_arrays(
                    [ids, round_trip_ok], ["ids", "round_trip"]
                )

        limit_arrow_batch_size(docs.sparkSession)
        encoded_col = unique_column_name(docs, "encoded")
        output_cols = {
            name: F.col(encoded_col)[name]
            for name in (["ids", "round_trip"] if verify else ["ids"])
        }
        return (
            docs.withColumn(encoded_col, encode_pieces("text"))
            .withColumns(output_cols)
            .drop(encoded_col)
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``text`` column, overwriting any existing column of that name.

        Null ids give null text. Control ids decode to an empty string, a null or out-of-range id decodes to the
        model's unknown token, and an invalid UTF-8 byte decodes to U+FFFD.
        """
        table = self.table

        @F.arrow_udf("string")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return table.decode(id_lists)

        limit_arrow_batch_size(df.sparkSession)
        return df.withColumn("text", decode_pieces("ids"))


def _is_bpe(model: SentencePieceProcessor) -> bool:
    """Return whether ``model`` is a BPE model.

    The library does not expose the model type, but only unigram models support n-best encoding.
    """
    try:
        model.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return True
    return False
