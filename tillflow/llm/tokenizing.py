"""What token counting and token export share: cutting texts into pieces and remembering them.

A pre-token of the supported tokenizers never reaches from a visible character into the white space
after it. A text can be cut at all such places and its pieces, which recur like words, encoded
alone.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillflow.llm.batches import EncodedWords, hash_strings, utf8_bytes

# The last byte but one of every white-space character beyond ASCII, in UTF-8.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

_MAX_CACHE_BYTES = 96 << 20

_PROBE_TEXT = "It's  a probe,\n\nwith 12 (odd) bits:\tÉté\u00a0 and\r\nan end. \n"


def read_tokenizer(path: str) -> str:
    """The content of a ``tokenizer.json``. A bare file name is looked up in ``$TOKENIZER_DIR``.

    Raises ValueError for a tokenizer whose tokens can span the places where texts are cut.
    """
    folder = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    definition = Path(folder, path).read_text(encoding="utf-8")
    tokenizer = build_tokenizer(definition)
    probe = split_before_spaces(pa.array([_PROBE_TEXT]))
    pieces = probe.spellings.take(probe.codes).to_pylist()
    whole, *parts = tokenizer.encode_batch(
        [_PROBE_TEXT, *pieces], add_special_tokens=False
    )
    added = tokenizer.get_added_tokens_decoder().values()
    if whole.ids != [token for part in parts for token in part.ids] or any(
        token.rstrip or token.content.split() != [token.content] for token in added
    ):
        raise ValueError(
            f"the tokens of {path} can span white space, which is not supported"
        )
    return definition


def build_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer that neither truncates nor pads, and keeps to the one core that a task has."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_before_spaces(texts: pa.Array) -> EncodedWords:
    """Pieces that add up to the texts, cut before each space or LF after a visible character."""
    data, text_starts = utf8_bytes(texts)
    spaces = np.flatnonzero((data[2:] == 0x20) | (data[2:] == 0x0A)) + 2
    before = data[spaces - 1]
    visible = (before > 0x20) & (
        (before < 0x80) | ~np.isin(data[spaces - 2], _UNICODE_SPACE_BYTES)
    )
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[spaces[visible]] = is_cut[text_starts] = True
    cuts = np.flatnonzero(is_cut).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
    )
    return EncodedWords.of(pieces, np.searchsorted(cuts, text_starts))


class StringCache:
    """Remembers a costly function of strings in flat arrays, a third of the size of a dict.

    Strings are found by hash and then compared. A full memo starts afresh.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = _MAX_CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def __call__(self, strings: pa.Array) -> pa.Array:
        """The function's value for each of the distinct ``strings``."""
        held = (self._keys, self._values, self._hashes, self._rows)
        if sum(part.nbytes for part in held) > self._max_bytes:
            self._forget()
        hashes = hash_strings(strings)
        order = np.argsort(hashes)
        hashes = hashes[order]
        strings = strings.take(order)
        places = np.searchsorted(self._hashes, hashes)
        rows = self._rows[np.minimum(places, len(self._rows) - 1)]
        is_new = pc.not_equal(self._keys.take(rows), strings).to_numpy(
            zero_copy_only=False
        )
        if is_new.any():
            new = strings.filter(is_new)
            values = self._compute(new)
            rows[is_new] = len(self._keys) + np.arange(len(new))
            self._keys = pa.concat_arrays([self._keys, new])
            self._values = pa.concat_arrays([self._values, values])
            self._hashes = np.insert(self._hashes, places[is_new], hashes[is_new])
            self._rows = np.insert(self._rows, places[is_new], rows[is_new])
        as_asked = np.empty_like(rows)
        as_asked[order] = rows
        return self._values.take(as_asked)

    def _forget(self) -> None:
        self._keys = pa.array([""])
        self._values = self._compute(self._keys)
        self._hashes = hash_strings(self._keys)
        self._rows = np.zeros(1, np.int32)
