"""Deficit round-robin scheduling over token queues, with random access to any round from any task.

In every round, each queue adds its quantum to its deficit, sends as many whole packets as the deficit covers,
and carries the remainder forward. Until a queue is exhausted, n rounds add n quanta, so the packets sent
and the deficits after any round can be computed from one stored state per *phase*.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from segscore.llm.kernels.ragged import (
    offsets_from_counts,
    concat_ranges,
    parent_row_indices,
)

# Quanta and deficits are fixed-point packet counts with this scale, so all tasks compute identical results.
CREDIT_PER_PACKET = 2**18


class DocumentChunks(NamedTuple):
    """Document chunks in document order. ``place`` is each chunk's offset in the global token stream."""

    document: np.ndarray
    start: np.ndarray
    length: np.ndarray
    place: np.ndarray


def allocate_quanta(weights: np.ndarray, packets_per_round: float) -> np.ndarray:
    """Allocate quanta in proportion to ``weights``, with a minimum of 1 for any positive weight."""
    quanta = np.rint(
        weights / weights.sum() * packets_per_round * CREDIT_PER_PACKET
    ).astype(np.int64)
    return np.maximum(quanta, weights > 0)


@dataclass(frozen=True)
class Schedule:
    """The first round of each phase, with each queue's packets sent, deficit and quantum at that point."""

    queue_tokens: np.ndarray
    packet_tokens: int
    first_round: np.ndarray
    sent: np.ndarray
    deficit: np.ndarray
    quantum: np.ndarray

    @classmethod
    def plan(
        cls,
        tokens: Sequence[int],
        weights: Sequence[float],
        round_tokens: int,
        packet_tokens: int,
    ) -> "Schedule":
        """Schedule queues with the given token counts. An exhausted queue's share is redistributed to the rest."""
        tokens = np.array(tokens, np.int64)
        weights = np.array(weights, float)
        packets = -(-tokens // packet_tokens)
        phases = []
        round_idx = 0
        sent = np.zeros_like(packets)
        deficit = np.zeros_like(packets)
        while (is_active := sent < packets).any():
            quantum = allocate_quanta(weights * is_active, round_tokens / packet_tokens)
            phases.append((round_idx, sent, deficit, quantum))
            credit_needed = (packets - sent) * CREDIT_PER_PACKET - deficit
            n_rounds = int((-(-credit_needed[is_active] // quantum[is_active])).min())
            phase_packets, deficit = np.divmod(
                deficit + n_rounds * quantum, CREDIT_PER_PACKET
            )
            round_idx = round_idx + n_rounds
            sent = np.minimum(sent + phase_packets, packets)
        return cls(tokens, packet_tokens, *map(np.array, zip(*phases)))

    def cut(
        self,
        queues: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        window_size: int,
    ) -> DocumentChunks:
        """Split documents at turn and window boundaries. ``starts`` are their offsets within their ``queues``."""
        first_packet = starts // self.packet_tokens
        n_packets = (starts + lengths - 1) // self.packet_tokens - first_packet + 1
        document, packet = parent_row_indices(n_packets), concat_ranges(
            first_packet, n_packets
        )
        phase, rounds = self._rounds_before(queues[document], packet)
        is_new_turn = (packet == first_packet[document]) | (
            np.diff(self.first_round[phase] + rounds, prepend=-1) != 0
        )
        document, packet, phase, rounds = (
            values[is_new_turn] for values in (document, packet, phase, rounds)
        )

        start = np.maximum(packet * self.packet_tokens - starts[document], 0)
        length = np.diff(
            offsets_from_counts(lengths)[document] + start, append=lengths.sum()
        )
        stream_pos = (
            starts[document]
            + start
            + self._sent_by_others(queues[document], phase, rounds)
        )

        n_windows = (
            (stream_pos + length - 1) // window_size - stream_pos // window_size + 1
        )
        turn = parent_row_indices(n_windows)
        window_start = concat_ranges(stream_pos // window_size, n_windows) * window_size
        begin = np.maximum(stream_pos[turn], window_start)
        end = np.minimum((stream_pos + length)[turn], window_start + window_size)
        return DocumentChunks(
            document[turn], start[turn] + begin - stream_pos[turn], end - begin, begin
        )

    def _rounds_before(
        self, queue: np.ndarray, packet: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phase in which a queue sends a packet, and the rounds already completed in that phase."""
        queue_offsets = offsets_from_counts(self.queue_tokens + 1)[:-1]
        phase_starts = (queue_offsets + self.sent).T.ravel()
        phase = (
            np.searchsorted(phase_starts, queue_offsets[queue] + packet, "right")
            - 1
            - queue * len(self.sent)
        )
        credit_needed = (
            packet + 1 - self.sent[phase, queue]
        ) * CREDIT_PER_PACKET - self.deficit[phase, queue]
        return phase, (credit_needed - 1) // self.quantum[phase, queue]

    def _sent_by_others(
        self, queue: np.ndarray, phase: np.ndarray, rounds: np.ndarray
    ) -> np.ndarray:
        """Count the tokens sent by all other queues before this turn of ``queue``."""
        all_queues = np.arange(len(self.queue_tokens))
        turns = rounds[:, None] + (all_queues < queue[:, None])
        packets = (
            self.sent[phase]
            + (self.deficit[phase] + turns * self.quantum[phase]) // CREDIT_PER_PACKET
        )
        tokens = np.minimum(packets * self.packet_tokens, self.queue_tokens)
        return tokens.sum(axis=1) - tokens[np.arange(len(queue)), queue]
