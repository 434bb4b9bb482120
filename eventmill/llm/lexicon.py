"""A minimal acyclic transducer from words to token ids, stored in one memory-mappable array.

Based on Mihov and Maurel, "Direct construction of minimal acyclic subsequential transducers". Each
arc emits the remaining common output prefix of the words that pass through it, and equivalent
states are merged. Words therefore share suffixes as well as prefixes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from eventmill.llm.words import (
    gather_and_concat_lists,
    to_list_array,
    lengths_to_offsets,
    to_utf8_buffer,
)

# Arcs are labelled with a byte or the end-of-word marker.
END, LABELS = 256, 257
CELL_DTYPE = np.dtype("<i4")


@dataclass(frozen=True)
class Lexicon:
    """Transducer arcs sorted by ``state * LABELS + label``. The start state has the highest id."""

    keys: np.ndarray
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, entries: Mapping[bytes, Sequence[int]]) -> "Lexicon":
        """Build the minimal transducer that maps exactly these words to their token ids."""
        states: dict[tuple, int] = {(): 0}

        def build_state(
            group: list[tuple[bytes, tuple]], depth: int, num_emitted: int
        ) -> int:
            arcs = []
            for label, branch in groupby(
                group, lambda entry: entry[0][depth : depth + 1]
            ):
                branch = list(branch)
                prefix = (
                    commonprefix([ids for _, ids in branch])
                    if branch[1:]
                    else branch[0][1]
                )
                target = build_state(branch, depth + 1, len(prefix)) if label else 0
                arcs.append((label[0] if label else END, target, prefix[num_emitted:]))
            return states.setdefault(tuple(sorted(arcs)), len(states))

        build_state(sorted((word, tuple(ids)) for word, ids in entries.items()), 0, 0)
        arcs = [
            (state, *arc)
            for outgoing_arcs, state in states.items()
            for arc in outgoing_arcs
        ]
        return cls(
            np.array(
                [state * LABELS + label for state, label, _, _ in arcs], CELL_DTYPE
            ),
            np.array([target for _, _, target, _ in arcs], CELL_DTYPE),
            lengths_to_offsets([len(ids) for *_, ids in arcs]).astype(CELL_DTYPE),
            np.fromiter(chain.from_iterable(ids for *_, ids in arcs), CELL_DTYPE),
        )

    @classmethod
    def open(cls, path: str) -> "Lexicon":
        """Memory-map a file in ``to_bytes()`` format. Workers on the same host share its pages."""
        data = np.memmap(path, CELL_DTYPE, "r")
        num_arcs = int(data[0])
        return cls(*np.split(data[1:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]))

    def to_bytes(self) -> bytes:
        """Serialize as the arc count followed by the four arrays."""
        parts = [
            [len(self.keys)],
            self.keys,
            self.targets,
            self.output_offsets,
            self.outputs,
        ]
        return np.concatenate(parts).astype(CELL_DTYPE).tobytes()

    @property
    def states(self) -> int:
        """The number of states."""
        return int(self.keys[-1]) // LABELS + 1 if len(self.keys) else 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Look up a batch of words. Return a known-word mask and token ids (empty if unknown)."""
        data, offsets = to_utf8_buffer(words)
        labels = np.insert(data.astype(CELL_DTYPE), offsets[1:], END)
        offsets = offsets + np.arange(len(offsets))
        matched_arcs = np.full(len(labels), -1)
        positions = offsets[:-1]
        states = np.full(len(words), self.states - 1, CELL_DTYPE)
        while len(positions) and len(self.keys):
            lookup_keys = states * LABELS + labels[positions]
            arcs = np.minimum(
                np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
            )
            has_arc = self.keys[arcs] == lookup_keys
            matched_arcs[positions[has_arc]] = arcs[has_arc]
            is_active = has_arc & (labels[positions] != END)
            positions = positions[is_active] + 1
            states = self.targets[arcs[is_active]]
        is_known = matched_arcs[offsets[1:] - 1] >= 0
        lengths = np.diff(offsets)
        outputs = to_list_array(self.output_offsets, pa.array(self.outputs))
        path = matched_arcs[np.repeat(is_known, lengths)]
        return is_known, gather_and_concat_lists(
            outputs, path, lengths_to_offsets(lengths * is_known)
        )
