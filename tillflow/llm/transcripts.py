"""Parse plain-text chat transcripts into canonical turns with a hidden Markov model.

Each line has a hidden state: it starts or continues a turn for one role. Its observed features are
assumed conditionally independent given the state, and include the candidate speaker name, whether
that marker matches the transcript's usual format, and whether the line is in a code block. Viterbi
decoding then distinguishes real markers from quoted ones and infers the roles of unknown speakers
from their position in the conversation.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.expressions import ColumnOrName, aggregate, as_column
from tillflow.llm.batches import sanitize_utf8, lengths_to_offsets, apply_text_udf

ROLES = ("user", "assistant", "system", "tool", "unknown")

# A candidate speaker marker: an optional timestamp, then a short name in one of the common formats.
_SPEAKER_NAME_PATTERN = r"([^\W\d_][\w.'-]{0,23}(?: \w{1,16})?)"
_SPEAKER_MARKER_RE = re.compile(
    r"(?:[\[(]?\d{1,2}:\d\d(?::\d\d)?[\])]? +)?"
    rf"(?:\*\*{_SPEAKER_NAME_PATTERN}(?::\*\*|\*\*:)|#+ *{_SPEAKER_NAME_PATTERN}(?::|\s*$)|\[{_SPEAKER_NAME_PATTERN}\]:?|<\|?{_SPEAKER_NAME_PATTERN}\|?>:?"
    rf"|{_SPEAKER_NAME_PATTERN} ?[:>](?=\s|$)) ?"
)
_NAME_HASH_BUCKETS = 4096

# Cardinality of each feature returned by ``_extract_features``.
_FEATURE_SIZES = (_NAME_HASH_BUCKETS + 1, 8, 4, 8, 4)
_FEATURE_OFFSETS = lengths_to_offsets(_FEATURE_SIZES)

# State 2r starts a turn for role r, and state 2r + 1 continues it.
_NUM_STATES = 2 * len(ROLES)
_START_STATE = _NUM_STATES

_TURNS_ARROW_TYPE = pa.list_(
    pa.struct([("role", pa.string()), ("content", pa.string())])
)


class TranscriptModel(NamedTuple):
    """HMM log-probabilities for state transitions (including from the start) and emissions."""

    transitions: np.ndarray
    emissions: np.ndarray

    def turns(self, transcript: str) -> list[tuple[str, str]]:
        """Return the role and content of each turn on the Viterbi path."""
        lines = transcript.split("\n")
        line_numbers, features, marker_ends = _extract_features(lines)
        path = viterbi(self.transitions, self.emissions[features].sum(axis=1))
        turn_starts = [i for i, state in enumerate(path) if state % 2 == 0]
        end_lines = [line_numbers[i] for i in turn_starts[1:]] + [len(lines)]
        return [
            (
                ROLES[path[i] // 2],
                "\n".join(lines[line_numbers[i] : end])[marker_ends[i] :].strip(),
            )
            for i, end in zip(turn_starts, end_lines)
        ]


def fit_transcript_model(
    examples: DataFrame,
    *,
    text_column: str = "transcript",
    turns_column: str = "turn_starts",
) -> TranscriptModel:
    """Fit the HMM from transition and emission counts. Each task emits only a bounded count table.

    ``turns_column`` is an array of each turn's zero-based first ``line`` and its ``role``. A role
    that is null or not in ``ROLES`` maps to ``unknown``. Rows without a transcript or turns are
    ignored, and rows are not deduplicated. With no examples, a transcript parses as one user turn.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(
            (_NUM_STATES + 1 + _FEATURE_OFFSETS[-1], _NUM_STATES), np.int64
        )
        for batch in batches:
            for transcript, turns in zip(batch["transcript"], batch["turns"]):
                line_numbers, features, _ = _extract_features(
                    transcript.as_py().split("\n")
                )
                states = _labelled_states(line_numbers, turns.as_py())
                np.add.at(counts, (np.append(_START_STATE, states)[:-1], states), 1)
                np.add.at(counts, (_NUM_STATES + 1 + features, states[:, None]), 1)
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_indices, "uses": counts.flat[flat_indices]})

    labelled = examples.select(
        sanitize_utf8(text_column).alias("transcript"),
        F.array_compact(turns_column).alias("turns"),
    )
    partial_counts = labelled.filter("size(turns) > 0").mapInArrow(
        count_partition, "cell long, uses long"
    )
    counts = np.zeros((_NUM_STATES + 1 + _FEATURE_OFFSETS[-1], _NUM_STATES))
    for flat_index, total in aggregate(partial_counts, ["cell"], "sum(uses)").collect():
        counts.flat[flat_index] = total
    return TranscriptModel(
        _estimate_transitions(counts[: _NUM_STATES + 1]),
        _estimate_emissions(counts[_NUM_STATES + 1 :]),
    )


def parse_turns(transcript: ColumnOrName, model: TranscriptModel) -> Column:
    """Parse each full transcript into an array of ``role`` and ``content``, without a shuffle.

    Only speaker markers and the whitespace around each turn are removed. A null, empty or blank
    transcript has no turns. Ties between paths are broken by ``ROLES`` order. Rows are parsed
    independently, so duplicates, extra columns and empty input need no special handling.
    """

    def parse_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.turns(text) for text in texts.to_pylist()], _TURNS_ARROW_TYPE
        )

    return apply_text_udf(
        transcript, "array<struct<role: string, content: string>>", lambda: parse_batch
    )


def render_turns(turns: ColumnOrName) -> Column:
    """Render turns as ChatML, escaping control tokens in the content to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        content = F.regexp_replace(
            F.coalesce(turn["content"], F.lit("")), r"<\|(?=\w+\|>)", "< |"
        )
        role = F.coalesce(turn["role"], F.lit(ROLES[-1]))
        return F.concat(
            F.lit("<|im_start|>"), role, F.lit("\n"), content, F.lit("<|im_end|>\n")
        )

    return F.concat_ws("", F.transform(as_column(turns), render_turn))


def _extract_features(lines: list[str]) -> tuple[list[int], np.ndarray, list[int]]:
    """Return the line numbers, features and marker end offsets of the non-blank lines."""
    line_numbers = [
        line_no for line_no, line in enumerate(lines) if line and not line.isspace()
    ]
    markers = [_SPEAKER_MARKER_RE.match(lines[line_no]) for line_no in line_numbers]
    format_counts = Counter(marker.lastindex for marker in markers if marker)
    expected_format = (
        markers[0].lastindex
        if markers and markers[0]
        else max(format_counts, key=format_counts.get, default=0)
    )
    fence_lines = [
        line_no for line_no in line_numbers if lines[line_no].count("```") % 2
    ]
    code_block_lines = {
        n
        for first, last in zip(fence_lines[::2], fence_lines[1::2])
        for n in range(first + 1, last + 1)
    }
    follows_blank = [
        line_no - prev_line_no > 1
        for prev_line_no, line_no in zip([-2, *line_numbers], line_numbers)
    ]
    uses_blank_separators = (
        2
        * sum(
            has_gap for has_gap, marker in zip(follows_blank[1:], markers[1:]) if marker
        )
        >= format_counts.total()
    )

    features, marker_ends = [], []
    for line_no, marker, has_gap in zip(line_numbers, markers, follows_blank):
        content = lines[line_no][marker.end() if marker else 0 :].strip()
        name_hash = (
            zlib.crc32(marker[marker.lastindex].lower().encode()) if marker else -1
        )
        format_code = (
            0
            if not expected_format
            else 1 if not marker else 2 if marker.lastindex == expected_format else 3
        )
        features.append(
            (
                name_hash % _NAME_HASH_BUCKETS if marker else _NAME_HASH_BUCKETS,
                2 * format_code + (line_no in code_block_lines),
                2 * uses_blank_separators + has_gap,
                min(len(content).bit_length() * 2 // 3, 7),
                ".?:".find(content[-1:] or " ") + 1,
            )
        )
        marker_ends.append(marker.end() if marker else 0)
    feature_matrix = np.array(features, np.int64).reshape(-1, len(_FEATURE_SIZES))
    return line_numbers, feature_matrix + _FEATURE_OFFSETS[:-1], marker_ends


def _labelled_states(line_numbers: list[int], turns: list[dict]) -> np.ndarray:
    """Return each line's labelled state. Lines before the first turn form an ``unknown`` turn."""
    role_to_id = {role: i for i, role in enumerate(ROLES)}
    turn_starts = sorted(
        (turn["line"] or 0, role_to_id.get(turn["role"], len(ROLES) - 1))
        for turn in turns
    )
    start_lines, role_ids = np.array([(-1, len(ROLES) - 1), *turn_starts]).T
    turn_indices = np.searchsorted(start_lines, line_numbers, side="right") - 1
    return 2 * role_ids[turn_indices] + (np.diff(turn_indices, prepend=-1) == 0)


def _estimate_transitions(counts: np.ndarray) -> np.ndarray:
    """Estimate smoothed transition log-probabilities.

    Any role may start a turn, but only the current role may continue one.
    """
    from_state, to_state = np.indices(counts.shape)
    prior = np.where(to_state % 2 == 0, 0.1, 1.0 * (from_state // 2 == to_state // 2))
    with np.errstate(divide="ignore"):
        return np.log((counts + prior) / (counts + prior).sum(axis=1, keepdims=True))


def _estimate_emissions(counts: np.ndarray) -> np.ndarray:
    """Estimate smoothed emission log-probabilities.

    Each feature value's frequency in start or continuation lines is multiplied by its lift for each
    role. An unseen value, such as a new speaker name, is neutral across roles.
    """
    log_probs = []
    for feature_counts in np.split(
        counts.reshape(len(counts), len(ROLES), 2), _FEATURE_OFFSETS[1:-1]
    ):
        value_counts = feature_counts.sum(axis=1, keepdims=True)
        role_priors = (feature_counts.sum(axis=0) + 1) / (
            value_counts.sum(axis=0) + len(ROLES)
        )
        role_lift = (feature_counts / role_priors + 1) / (value_counts + 1)
        log_probs.append(
            np.log(
                (value_counts + 0.01) / (value_counts + 0.01).sum(axis=0) * role_lift
            )
        )
    return np.concatenate(log_probs).reshape(counts.shape)


def viterbi(transitions: np.ndarray, log_likelihoods: np.ndarray) -> list[int]:
    """Return the most likely state sequence, given each line's log-likelihood in each state."""
    if not len(log_likelihoods):
        return []
    best_scores = transitions[_START_STATE] + log_likelihoods[0]
    backpointers = []
    for emission_scores in log_likelihoods[1:]:
        candidate_scores = best_scores[:, None] + transitions[:_NUM_STATES]
        backpointers.append(candidate_scores.argmax(axis=0))
        best_scores = candidate_scores.max(axis=0) + emission_scores
    path = [int(best_scores.argmax())]
    for prev_states in reversed(backpointers):
        path.append(int(prev_states[path[-1]]))
    return path[::-1]
