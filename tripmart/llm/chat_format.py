"""Plain-text chat transcripts turned into canonical turns.

Transcripts mark speakers in many ways, and some marks are missing. A hidden Markov model whose states are "first line"
and "later line" of each role reads the lines of a transcript; the likeliest path gives the turns and their roles.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.frames import in_small_batches

ROLES = ["system", "user", "assistant"]

# Names that transcripts give to the speakers.
SPEAKER_NAMES = {
    "system": ["system", "instructions", "context"],
    "user": ["user", "human", "question", "q", "customer", "you"],
    "assistant": ["assistant", "ai", "bot", "answer", "a", "agent", "model"],
}

# Added to every count, so that nothing is impossible.
SMOOTHING = 0.1

_ROLE_OF = {name: role for role, names in SPEAKER_NAMES.items() for name in names}
_MARK = re.compile(r"\s*(?:#+\s*|\[|\*\*|<)?(%s)(?:\]|\*\*|>)?\s*(?::|\]|>|$)[:\s]*" % "|".join(_ROLE_OF), re.IGNORECASE)
_PLACES = ["blank", "after blank", "within"]
_FEATURES = [(role, place) for role in [None, *ROLES] for place in _PLACES]

# Two states per role: its first line (even) and its later lines (odd).
_STATES = range(2 * len(ROLES))


def line_features(lines: Sequence[str]) -> list[int]:
    """Per line the role its speaker mark names, if any, and whether it is blank or follows a blank line."""
    out, after_blank = [], True
    for line in lines:
        mark = _MARK.match(line)
        blank = not line.strip()
        place = _PLACES[0 if blank else 1 if after_blank else 2]
        out.append(_FEATURES.index((_ROLE_OF[mark[1].lower()] if mark else None, place)))
        after_blank = blank
    return out


@dataclass
class RoleModel:
    """Log-probabilities of the first state, of state changes and of line features per state."""

    first: list[float]
    change: list[list[float]]
    emit: list[list[float]]

    def states(self, features: Sequence[int]) -> list[int]:
        """The likeliest states (Viterbi); of equal paths the one with the lower states at the end."""
        if not features:
            return []
        scores, back = [self.first[s] + self.emit[s][features[0]] for s in _STATES], []
        for feature in features[1:]:
            best = [max(_STATES, key=lambda b, s=s: scores[b] + self.change[b][s]) for s in _STATES]
            scores = [scores[b] + self.change[b][s] + self.emit[s][feature] for s, b in zip(_STATES, best)]
            back.append(best)
        path = [max(_STATES, key=scores.__getitem__)]
        for best in reversed(back):
            path.append(best[path[-1]])
        return path[::-1]

    def turns(self, transcript: str) -> list[tuple[str, str]]:
        """``(role, text)`` of each turn, without surrounding blank lines and the speaker mark of its own role.

        What looks like another speaker's mark is text: "Answer: 42 was my guess", said by a user, stays whole.
        """
        lines = transcript.split("\n")
        out: list[tuple[str, list[str]]] = []
        for line, feature, state in zip(lines, features := line_features(lines), self.states(features)):
            if state % 2 == 0 or not out:
                marked = _FEATURES[feature][0] == ROLES[state // 2]
                out.append((ROLES[state // 2], [line[_MARK.match(line).end():] if marked else line]))
            else:
                out[-1][1].append(line)
        return [(role, "\n".join(text).strip()) for role, text in out]


def _shares(counts: list[float]) -> list[float]:
    return [log((n + SMOOTHING) / (sum(counts) + SMOOTHING * len(counts))) for n in counts]


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each first state, state change and feature of a state occurs; ``second`` is -1 for a first state."""
    seen: Counter[tuple[str, int, int]] = Counter()
    for batch in batches:
        for lines in batch.column(0).to_pylist():
            known = [line for line in lines or [] if line and line["role"] in ROLES]
            states = [2 * ROLES.index(line["role"]) + (not line["begins"]) for line in known]
            seen.update(("first", state, -1) for state in states[:1])
            seen.update(("change", *pair) for pair in zip(states, states[1:]))
            seen.update(("emit", *pair) for pair in zip(states, line_features([line["line"] or "" for line in known])))
    kinds, states, seconds = zip(*seen) if seen else ((), (), ())
    yield pa.RecordBatch.from_arrays(
        [pa.array(kinds, pa.string()), pa.array(states, pa.int32()), pa.array(seconds, pa.int32()), pa.array(seen.values(), pa.int64())],
        ["kind", "state", "second", "n"])


def train(labelled: DataFrame) -> RoleModel:
    """Fit a model on ``labelled (lines array<struct<line, role, begins>>)``, transcripts with a known role per line.

    Spark counts over all transcripts; about a hundred numbers come to the driver, however many there are.
    """
    in_small_batches(labelled.sparkSession)
    counts = labelled.select("lines").mapInArrow(_count, "kind string, state int, second int, n bigint").groupBy(
        "kind", "state", "second").agg(F.sum("n").alias("n"))
    seen = {(r.kind, r.state, r.second): r.n for r in counts.collect()}

    def table(kind: str, width: int) -> list[list[float]]:
        return [_shares([seen.get((kind, state, second), 0) for second in range(width)]) for state in _STATES]

    first = _shares([seen.get(("first", state, -1), 0) for state in _STATES])
    return RoleModel(first, table("change", len(_STATES)), table("emit", len(_FEATURES)))


def render(turns: Sequence[tuple[str, str]]) -> str:
    """Turns in the canonical form. A turn's own text cannot end it or start another one."""
    return "".join(f"<|{role}|>\n{text.replace('<|', '< |')}\n<|end|>\n" for role, text in turns)


def format_transcripts(transcript: Column, model: RoleModel) -> Column:
    """Struct ``(roles, chat)`` for transcripts: the role of each turn and the canonical text; null gives nulls."""

    @F.arrow_udf("roles array<string>, chat string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [None if text is None else model.turns(text) for text in batch.to_pylist()]
            yield pa.StructArray.from_arrays([
                pa.array([None if turns is None else [role for role, _ in turns] for turns in found], pa.list_(pa.string())),
                pa.array([None if turns is None else render(turns) for turns in found], pa.string()),
            ], ["roles", "chat"])

    return run(transcript)


def canonical_chats(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """``transcripts`` with ``transcript`` replaced by ``roles`` and ``chat``.

    An empty transcript is one empty turn of the likeliest first speaker.
    """
    in_small_batches(transcripts.sparkSession)
    others = [c for c in transcripts.columns if c not in ("transcript", "roles", "chat")]
    found = format_transcripts(F.col("transcript"), model)
    return transcripts.select(*others, found.alias("__found")).select(*others, "__found.roles", "__found.chat")
