"""Wire format primitives shared by Avro and Protobuf, vectorized over Arrow batches.

Spark's Avro and Protobuf modules are optional, and decoding varints with SQL expressions requires
a projection per field. These helpers work column by column in NumPy and never loop over rows.
"""

from __future__ import annotations

import copy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_VARINT_SHIFTS = np.arange(0, 64, 7, dtype=np.uint64)


def build_schema_prefix(schema_id: int | None) -> bytes:
    """Build the schema registry prefix: a zero magic byte followed by the schema id."""
    return b"" if schema_id is None else b"\x00" + schema_id.to_bytes(4, "big")


def integers(column: pa.Array) -> np.ndarray:
    """Convert the column to 64-bit integers, replacing nulls with 0."""
    return column.cast(pa.int64()).fill_null(0).to_numpy()


def varints(values: np.ndarray) -> pa.Array:
    """Encode 64-bit values as unsigned varints: 7-bit groups, least significant first."""
    shifted = values.view(np.uint64)[:, None] >> _VARINT_SHIFTS
    byte_mask = (shifted > 0) | (_VARINT_SHIFTS == 0)
    encoded = np.where(shifted > 127, shifted | 128, shifted)[byte_mask].astype(
        np.uint8
    )
    return _build_binary_array(
        encoded, np.concatenate(([0], byte_mask.sum(axis=1).cumsum()))
    )


def encode_doubles(column: pa.Array) -> pa.Array:
    """Encode each double as eight little-endian IEEE 754 bytes."""
    return column.view(pa.binary(8))


def concat_binary(*parts: pa.Array | bytes) -> pa.Array:
    """Concatenate the parts row by row. The result is null if any part is null."""
    columns = [
        pa.scalar(part) if isinstance(part, bytes) else part for part in (*parts, b"")
    ]
    return pc.binary_join_element_wise(
        *[column.cast(pa.binary()) for column in columns]
    )


class PayloadReader:
    """Vectorized reader that decodes the same field from every payload in a batch.

    ``sound`` is a validity mask of the payloads for which every read so far has succeeded. Values
    returned for the other payloads are undefined.
    """

    def __init__(self, payloads: pa.Array, prefix: bytes):
        self.sound = np.array(pc.starts_with(payloads, prefix).fill_null(False))
        payloads = payloads.cast(pa.large_binary())
        _, offsets, data = payloads.buffers()
        bounds = np.frombuffer(offsets, np.int64)[payloads.offset :][
            : len(payloads) + 1
        ]
        # Pad the buffer so that a read at the end of the last payload stays in bounds.
        self._data = np.concatenate(
            (np.frombuffer(data, np.uint8), np.zeros(8, np.uint8))
        )
        self._position = bounds[:-1]
        self._end = bounds[1:]
        self._advance(len(prefix))

    def has_more(self) -> np.ndarray:
        """Return a mask of the valid payloads that have unread bytes."""
        return self.sound & (self._position < self._end)

    def narrowed(self, selection: np.ndarray) -> PayloadReader:
        """Return a reader over the selected payloads, continuing from their current positions."""
        reader = copy.copy(self)
        reader.sound, reader._end = self.sound[selection], self._end[selection]
        reader._position = self._position[selection]
        return reader

    def varints(self, where: np.ndarray | bool = True) -> np.ndarray:
        """Read the next varint as uint64 from payloads selected by ``where``; others yield 0."""
        values = np.zeros(len(self.sound), np.uint64)
        pending = self.sound & where
        for shift in _VARINT_SHIFTS:
            if not pending.any():
                break
            byte = self._data[self._advance(pending)] * pending
            values |= (byte & 127).astype(np.uint64) << shift
            if shift == _VARINT_SHIFTS[-1]:
                self.sound &= byte <= 1
            pending = self.sound & (byte > 127)
        return values

    def doubles(self) -> np.ndarray:
        """Read the next eight bytes of each payload as a double."""
        return self._data[self._advance(8)[:, None] + np.arange(8)].view("<f8").ravel()

    def chunks(self, lengths: np.ndarray) -> pa.Array:
        """Read the next ``lengths`` bytes of each payload."""
        starts = self._advance(lengths)
        with_gaps = _build_binary_array(
            self._data, np.column_stack((starts, self._position)).ravel()
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2)).cast(pa.binary())

    def _advance(self, lengths: np.ndarray | int) -> np.ndarray:
        """Advance the cursors and return their old positions, invalidating truncated payloads."""
        starts = self._position
        self.sound &= (lengths >= 0) & (lengths <= self._end - starts)
        self._position = starts + lengths * self.sound
        return starts


def _build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
