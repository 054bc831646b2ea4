"""Roles and turns of chat transcripts, recovered with a hidden Markov model.

Each line that is not blank is an observation: which speaker marker it begins with,
whether a blank line stands before it, and whether it asks a question. Hidden states
say who speaks and whether the line begins a turn. Viterbi's algorithm finds the most
likely states of a whole transcript, so a turn without a marker, or with a wrong one,
is judged by its neighbours. Turns are then written in one canonical form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.llm.frames import evaluated_once, with_result

ROLES = ("system", "user", "assistant")
#: Names that transcripts use for each role.
NAMES = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "question", "customer", "prompter", "q"),
    "assistant": ("assistant", "ai", "bot", "answer", "agent", "model", "a"),
}
_ROLE_OF = {name: i for i, role in enumerate(ROLES) for name in NAMES[role]}
_MARKER = re.compile(
    r"\s*(?:#+\s*|\*\*|\[|<\|?)?(" + "|".join(sorted(_ROLE_OF, key=len, reverse=True)) + r")(?:\*\*|\]|\|?>)?\s*(?::|>|-(?=\s)|\Z)(?:\*\*)?\s*",
    re.IGNORECASE,
)

#: State 2 * role begins a turn, state 2 * role + 1 goes on with it.
_FIRST = np.log([0.3, 1e-9, 0.6, 1e-9, 0.1, 1e-9])
#: Who speaks next, by who spoke: rows and columns in the order of ROLES.
_NEXT = np.array([[0.02, 0.93, 0.05], [0.02, 0.05, 0.93], [0.02, 0.93, 0.05]])
_ENDS = 0.4
#: Marker seen (system, user, assistant, none) by whether a turn begins with its own role's marker.
_OWN_MARKER, _OTHER_MARKER, _NO_MARKER = 0.75, 0.01, 0.23
_GAP = {True: 0.9, False: 0.04}
_ASKS = np.array([0.02, 0.35, 0.1])


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Log-probabilities of moves between states, and of (marker, gap, question) in each state."""
    moves = np.full((6, 6), 1e-12)
    for a in range(6):
        moves[a, ::2] = _ENDS * _NEXT[a // 2]
        moves[a, a | 1] = 1 - _ENDS
    seen = np.empty((4, 2, 2, 6))
    for state in range(6):
        role, begins = state // 2, state % 2 == 0
        for marker in range(4):
            if begins:
                chance = _OWN_MARKER if marker == role else _NO_MARKER if marker == 3 else _OTHER_MARKER
            else:
                chance = 0.97 if marker == 3 else 0.01
            for gap in range(2):
                for asks in range(2):
                    of_gap = _GAP[begins] if gap else 1 - _GAP[begins]
                    of_question = _ASKS[role] if asks else 1 - _ASKS[role]
                    seen[marker, gap, asks, state] = chance * of_gap * of_question
    return np.log(moves), np.log(seen)


_MOVES, _SEEN = _tables()


def viterbi(observed: np.ndarray) -> np.ndarray:
    """The most likely states for log-probabilities of observations (lines x states)."""
    score, came = _FIRST + observed[0], np.empty(observed.shape, np.int8)
    for t in range(1, len(observed)):
        paths = score[:, None] + _MOVES
        came[t] = paths.argmax(0)
        score = paths.max(0) + observed[t]
    states = np.empty(len(observed), np.int8)
    states[-1] = score.argmax()
    for t in range(len(observed) - 1, 0, -1):
        states[t - 1] = came[t, states[t]]
    return states


def parse_turns(text: str | None) -> list[dict[str, str]]:
    """Turns (role, text) of a transcript; none for texts without words."""
    lines, kept, seen, gap = (text or "").split("\n"), [], [], True
    for line in lines:
        if not line.strip():
            gap = True
            continue
        marker = _MARKER.match(line)
        role = _ROLE_OF[marker[1].lower()] if marker else 3
        seen.append(_SEEN[role, int(gap), int(line.rstrip().endswith("?"))])
        kept.append((line, line[marker.end() :] if marker else line))
        gap = False
    turns: list[tuple[int, list[str]]] = []
    for state, (whole, bare) in zip(viterbi(np.array(seen)) if seen else (), kept):
        if state % 2 == 0 or not turns:
            turns.append((state // 2, [bare]))
        else:
            turns[-1][1].append(whole)
    return [{"role": ROLES[role], "text": "\n".join(own).strip()} for role, own in turns]


def render(turns: list[dict[str, str]]) -> str:
    """The canonical form: each turn between marks that name its role."""
    return "".join(f"<|im_start|>{t['role']}\n{t['text']}<|im_end|>\n" for t in turns)


_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def chat_turns(text: Column | str) -> Column:
    """struct(turns, rendered) of each transcript."""

    @F.arrow_udf("struct<turns:array<struct<role:string,text:string>>,rendered:string>")
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            turns = [parse_turns(t) for t in column.to_pylist()]
            fields = [pa.array(turns, _TURNS), pa.array([render(t) for t in turns], pa.string())]
            yield pa.StructArray.from_arrays(fields, ["turns", "rendered"])

    return evaluated_once(parse)(text)


def parse_transcripts(transcripts: DataFrame, text: str = "transcript", result: str = "chat") -> DataFrame:
    """Add struct(turns, rendered) to every transcript; NULL and blank texts have no turns."""
    return with_result(transcripts, result, chat_turns(F.col(text)))
