"""Parse raw chat transcripts into role-tagged turns in a canonical format.

Transcripts use many speaker marker styles, refer to speakers by personal names, omit markers, and
quote lines that only look like markers. Each line is therefore treated as an observation of a
hidden Markov model whose states combine a role with whether the line starts or continues a turn.
The model is fitted by counting over labelled transcripts, and Viterbi decoding recovers the turns.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from sectorcast.llm import hmm, ragged
from sectorcast.llm.corpus import to_valid_utf8

# Speaker names associated with each role in the prior, before any training.
ROLE_ALIASES = {
    "user": ("user", "human", "customer", "question", "q"),
    "assistant": ("assistant", "ai", "bot", "agent", "answer", "a"),
    "system": ("system", "instructions"),
}
ROLES = tuple(ROLE_ALIASES)

_SPEAKER_MARKER_PATTERN = re.compile(
    r"(?P<open>#{1,4} |\*\*|\[|<\|?)?(?P<name>[^\W\d_][\w-]{0,19}(?: \w{1,20})?)"
    r"(?P<close>:\*\*|\*\*:|\]:?|\|?>|:)(?: |\Z)"
)
_LINE_BREAK_PATTERN = re.compile(r"\r?\n")
_TURN_START = "<|im_start|>"
_TURN_END = "<|im_end|>"

# State 2r starts a turn of role r, and state 2r + 1 continues one.
_NUM_STATES = 2 * len(ROLES)
# All counts share one matrix with a column per state. Its row sections are the previous state (or
# the start state), then the line features: setting, length, last character and speaker name.
_SECTION_SIZES = {
    "previous": _NUM_STATES + 1,
    "setting": 18,
    "length": 12,
    "ending": 5,
    "name": 4096,
}
_SECTION_OFFSETS = dict(
    zip(
        _SECTION_SIZES, ragged.lengths_to_bounds(list(_SECTION_SIZES.values())).tolist()
    )
)
_NUM_ROWS = sum(_SECTION_SIZES.values())
_NO_NAME_ROW = _NUM_ROWS
# "setting" is a feature cross of how a line's marker relates to the others and what precedes the line.
_UNMARKED, _ODD_STYLE, _NEW_NAME, _LAST_NAME, _NAME_BEFORE_LAST, _EARLIER_NAME = range(
    6
)
_FIRST_LINE, _AFTER_BLANK, _AFTER_TEXT = (6 * index for index in range(3))

_PARSED_TRANSCRIPT_TYPE = pa.struct(
    {
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "rendered": pa.string(),
        "assistant_spans": pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64()})
        ),
    }
)


@dataclass(frozen=True)
class TranscriptModel:
    """HMM start, transition and emission log probabilities, with one column per state."""

    start: np.ndarray
    transition: np.ndarray
    evidence: np.ndarray

    def turns(self, transcript: str) -> list[tuple[str, str]]:
        """Return each turn's role and text, stripped of its marker and surrounding whitespace."""
        lines = _LINE_BREAK_PATTERN.split(transcript)
        line_numbers, bodies, features = _extract_line_features(lines)
        if not line_numbers:
            return []
        path = hmm.viterbi_decode(
            self.start, self.transition, self.evidence[features].sum(1)
        )
        turn_starts = [index for index, state in enumerate(path) if state % 2 == 0]
        end_lines = [*(line_numbers[index] for index in turn_starts[1:]), len(lines)]
        return [
            (
                ROLES[path[start] // 2],
                "\n".join(
                    [bodies[start], *lines[line_numbers[start] + 1 : end]]
                ).strip(),
            )
            for start, end in zip(turn_starts, end_lines)
        ]


def fit_transcript_model(labelled_df: DataFrame) -> TranscriptModel:
    """Fit the HMM from each ``transcript`` and its ``openings`` (zero-based ``line``, ``role``).

    Lines with a null or unknown role are ignored. With empty input the model uses only its priors:
    common speaker names and alternating speakers.
    """
    examples = labelled_df.select(to_valid_utf8("transcript"), "openings").dropna()
    partial_counts = examples.mapInArrow(_count_task, "cell long, n long")
    cells, totals = partial_counts.groupBy("cell").sum("n").toArrow().columns
    counts = _prior_counts()
    counts.flat[cells.to_numpy()] += totals.to_numpy()
    transition_counts, *emission_counts = np.split(
        counts, list(_SECTION_OFFSETS.values())[1:]
    )
    with np.errstate(divide="ignore"):
        log_transitions = np.log(
            transition_counts / transition_counts.sum(1, keepdims=True)
        )
    log_emissions = [
        np.zeros_like(transition_counts),
        *map(_log_witten_bell, emission_counts),
        np.zeros((1, _NUM_STATES)),
    ]
    return TranscriptModel(
        log_transitions[_NUM_STATES],
        log_transitions[:_NUM_STATES],
        np.vstack(log_emissions),
    )


def parse_transcripts(
    transcripts: DataFrame, model: TranscriptModel, output_col: str = "chat"
) -> DataFrame:
    """Parse each row's ``transcript`` into the struct column ``output_col``, replacing it if present.

    The struct holds the ``turns`` (``role``, ``text``), their ``rendered`` form, and the
    ``assistant_spans`` to train on, as code point offsets into the rendered text. A null or blank
    transcript has no turns. Transcripts without markers are still assigned roles, and long ones are
    never truncated. Ties between roles are broken in ``ROLES`` order. Rows are parsed
    independently, so duplicates do not affect the result.
    """

    def parse(texts: pa.Array) -> pa.Array:
        def parse_row(text: pa.Scalar) -> tuple:
            turns = model.turns(text.as_py() or "")
            return turns, *render_turns(turns)

        return pa.array(map(parse_row, texts), _PARSED_TRANSCRIPT_TYPE, size=len(texts))

    parsed = arrow_udf(parse, from_arrow_type(_PARSED_TRANSCRIPT_TYPE))(
        to_valid_utf8("transcript")
    )
    return transcripts.withColumn(output_col, parsed)


def render_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Return the turns as ChatML, and the span of each assistant text including its end token.

    Control tokens inside a text are escaped so that it cannot inject another turn.
    """
    parts, spans, offset = [], [], 0
    for role, text in turns:
        header = f"{_TURN_START}{role}\n"
        body = text.replace("<|im_", "< |im_") + _TURN_END
        if role == "assistant":
            spans.append((offset + len(header), offset + len(header) + len(body)))
        parts.append(f"{header}{body}\n")
        offset += len(parts[-1])
    return "".join(parts), spans


def _hash_name_to_row(name: str) -> int:
    return _SECTION_OFFSETS["name"] + zlib.crc32(name.encode()) % _SECTION_SIZES["name"]


def _extract_line_features(lines: list[str]) -> tuple[list[int], list[str], np.ndarray]:
    """Return the line number, text after any marker, and features of each non-blank line."""
    line_numbers = [
        line_number for line_number, line in enumerate(lines) if line.strip()
    ]
    markers = [
        _SPEAKER_MARKER_PATTERN.match(lines[line_number])
        for line_number in line_numbers
    ]
    style_counts = Counter(
        marker.group("open", "close") for marker in markers if marker
    )
    dominant_style = max(style_counts, key=style_counts.get, default=None)
    bodies = []
    features = []
    last_two_names = (None, None)
    seen_names = set()
    for line_number, marker in zip(line_numbers, markers):
        name = marker["name"].lower() if marker else None
        if not marker or marker.group("open", "close") != dominant_style:
            relation = _ODD_STYLE if marker else _UNMARKED
        else:
            relation_by_name = {
                last_two_names[0]: _NAME_BEFORE_LAST,
                last_two_names[1]: _LAST_NAME,
            }
            relation = relation_by_name.get(
                name, _EARLIER_NAME if name in seen_names else _NEW_NAME
            )
            last_two_names = (last_two_names[1], name)
            seen_names.add(name)
        context = _AFTER_TEXT if lines[line_number - 1].strip() else _AFTER_BLANK
        bodies.append(
            lines[line_number][marker.end() :] if marker else lines[line_number]
        )
        features.append(
            (
                _SECTION_OFFSETS["setting"]
                + relation
                + (context if features else _FIRST_LINE),
                _SECTION_OFFSETS["length"]
                + min(len(bodies[-1]).bit_length(), _SECTION_SIZES["length"] - 1),
                _SECTION_OFFSETS["ending"]
                + ".?!:".find(lines[line_number].rstrip()[-1])
                + 1,
                _hash_name_to_row(name) if marker else _NO_NAME_ROW,
            )
        )
    return line_numbers, bodies, np.array(features, np.int64)


def _count_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((_NUM_ROWS + 1, _NUM_STATES), np.int64)
    for chunk in ragged.iter_chunks(batches, "transcript"):
        for row in chunk.to_pylist():
            line_numbers, _, features = _extract_line_features(
                _LINE_BREAK_PATTERN.split(row["transcript"])
            )
            states = list(_iter_labelled_states(line_numbers, row["openings"]))
            for feature_rows, (prev_state, state) in zip(
                features, pairwise([_NUM_STATES, *states])
            ):
                if state is not None:
                    counts[feature_rows, state] += 1
                    if prev_state is not None:
                        counts[prev_state, state] += 1
    cells = np.flatnonzero(counts[:_NUM_ROWS])
    yield pa.record_batch({"cell": cells, "n": counts.flat[cells]})


def _iter_labelled_states(
    line_numbers: list[int], openings: list[dict | None]
) -> Iterator[int | None]:
    """Yield the labelled state of each given line. A turn starts at its first non-blank line."""
    role_by_line = {
        label["line"]: label["role"]
        for label in openings
        if label and label["line"] is not None
    }
    pending_lines = sorted(role_by_line, reverse=True)
    role = None
    for line_number in line_numbers:
        starts_turn = bool(pending_lines) and pending_lines[-1] <= line_number
        while pending_lines and pending_lines[-1] <= line_number:
            role = role_by_line[pending_lines.pop()]
        yield 2 * ROLES.index(role) + (not starts_turn) if role in ROLES else None


def _prior_counts() -> np.ndarray:
    """Return the prior pseudocounts. A turn can only be continued by the role that started it."""
    counts = np.zeros((_NUM_ROWS, _NUM_STATES))
    counts[: _NUM_STATES + 1, 0::2] = 0.1
    opening_states = {role: 2 * index for index, role in enumerate(ROLES)}
    for role, next_role in (
        ("system", "user"),
        ("user", "assistant"),
        ("assistant", "user"),
    ):
        state = opening_states[role]
        counts[state : state + 2, [state + 1, opening_states[next_role]]] += 2
        counts[
            [_hash_name_to_row(name) for name in ROLE_ALIASES[role]], state
        ] += 10 / len(ROLE_ALIASES[role])
    counts[_NUM_STATES, opening_states["user"]] += 2
    setting_counts = counts[
        _SECTION_OFFSETS["setting"] : _SECTION_OFFSETS["length"]
    ].reshape(3, 6, _NUM_STATES)
    setting_counts[:, _NEW_NAME:, 0::2] += 4
    setting_counts[1:, _UNMARKED, 1::2] += 20
    setting_counts[1:, _ODD_STYLE, 1::2] += 4
    return counts


def _log_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return Witten-Bell smoothed log probabilities.

    States with more distinct observed values reserve more probability mass for unseen ones.
    """
    smoothing_mass = np.count_nonzero(counts, axis=0) + 1
    return np.log(
        (counts + smoothing_mass / len(counts)) / (counts.sum(0) + smoothing_mass)
    )
