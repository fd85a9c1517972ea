"""Chat turns from raw transcripts, by a hidden Markov model over their lines.

Transcripts mark speakers in many ways, and not always. Each line shows a
speaker marker or none, and a few features of its own; the hidden state is the
role that speaks and whether the line begins a turn. The likeliest sequence of
states (Viterbi) gives the turns, which are then rendered in one format. How
roles follow each other and what their lines look like is learned from
labelled turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.llm.batches import bounded

ROLES = ["system", "user", "assistant"]
#: Names that transcripts give to each role.
NAMES = {
    "system": "system instructions context",
    "user": "user human customer question q instruction prompter",
    "assistant": "assistant ai bot model answer a response gpt",
}
ROLE_OF = {name: ROLES.index(role) for role, names in NAMES.items() for name in names.split()}
#: A name at the start of a line, in brackets, after signs or before a colon.
MARKER = re.compile(r"\s*(?:(?:#+|\*\*|>)\s*)?(?:[\[<(]\|?\s*([A-Za-z]+)\s*\|?[\])>]\s*:?|([A-Za-z]+)\s*(?:\*\*)?\s*:(?:\*\*)?)\s*|\s*#+\s*([A-Za-z]+)\s*$")
NO_MARKER = len(ROLES)
#: How often a marker is right, where a turn begins with one, and how often a line within a turn looks like one.
RIGHT, MARKED, STRAY = 0.97, 0.9, 0.002
#: What a line looks like: its length (4), whether it ends with a question mark, and whether an empty line is before it.
LOOKS = 16


def marker(line: str) -> tuple[int, int]:
    """The role that a line's marker names, or ``NO_MARKER``, and where the text after it begins."""
    found = MARKER.match(line)
    role = ROLE_OF.get((found[1] or found[2] or found[3]).lower()) if found else None
    return (NO_MARKER, 0) if role is None else (role, found.end())


def look(text: str, after_gap: bool) -> int:
    """The class of a line without its marker."""
    length = sum(len(text) > n for n in (0, 80, 300))
    return length * 4 + text.rstrip().endswith("?") * 2 + after_gap


class TurnModel:
    """State 2r begins a turn of role r, state 2r + 1 continues it. All tables hold logarithms."""

    def __init__(self, next_role: np.ndarray, looks: np.ndarray, lines: np.ndarray):
        """Counts: ``next_role[r, s]`` of role s after r, with the first role in the last row; ``looks[state, class]``
        of lines; ``lines[r]`` of lines beyond the first against turns (two columns)."""
        follow = (next_role + 0.5) / (next_role + 0.5).sum(axis=1, keepdims=True)
        stay = (lines[:, 0] + 0.5) / (lines.sum(axis=1) + 1)
        n = 2 * len(ROLES)
        step = np.zeros((n, n))
        for r in range(len(ROLES)):
            for state in (2 * r, 2 * r + 1):
                step[state, 0::2] = (1 - stay[r]) * follow[r]
                step[state, 2 * r + 1] = stay[r]
        shown = np.full((n, len(ROLES) + 1), STRAY)
        for r in range(len(ROLES)):
            shown[2 * r, : len(ROLES)] = MARKED * (1 - RIGHT) / (len(ROLES) - 1)
            shown[2 * r, [r, NO_MARKER]] = MARKED * RIGHT, 1 - MARKED
            shown[2 * r + 1, NO_MARKER] = 1 - STRAY * len(ROLES)
        begin = np.zeros(n)
        begin[0::2] = follow[-1]
        with np.errstate(divide="ignore"):
            self.begin, self.step, self.shown = np.log(begin), np.log(step), np.log(shown)
        self.looks = np.log((looks + 1) / (looks + 1).sum(axis=1, keepdims=True))

    def states(self, markers: list[int], looks: list[int]) -> list[int]:
        """The likeliest state of each line."""
        seen = (self.shown[:, markers] + self.looks[:, looks]).T
        best, back = self.begin + seen[0], []
        for line in seen[1:]:
            ways = best[:, None] + self.step
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + line
        path = [int(best.argmax())]
        for came in reversed(back):
            path.append(int(came[path[-1]]))
        return path[::-1]

    def turns(self, transcript: str | None) -> list[tuple[str, str]]:
        """Role and text of each turn; none for null and blank transcripts.

        Only the line that begins a turn loses its marker: elsewhere "Answer: 42" or "(a) this" is text.
        """
        lines, starts, markers, gaps, gap = [], [], [], [], False
        for line in (transcript or "").split("\n"):
            if not line.strip():
                gap = bool(lines)
                continue
            role, at = marker(line)
            markers.append(role)
            lines.append(line)
            starts.append(line[at:])
            gaps.append(gap)
            gap = False
        if not lines:
            return []
        found: list[tuple[str, list[str]]] = []
        for state, line, start, gap in zip(self.states(markers, list(map(look, starts, gaps))), lines, starts, gaps):
            if state % 2 == 0 or not found:
                found.append((ROLES[state // 2], [start]))
            else:
                found[-1][1].extend(["", line] if gap else [line])
        return [(role, "\n".join(text).strip()) for role, text in found]


def rendered(turns: list[tuple[str, str]]) -> str:
    """Turns in the canonical format: a header line with the role, the text and an end mark."""
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns)


def learned_model(turns: DataFrame) -> TurnModel:
    """A model from labelled turns (``conv_id``, ``turn``, ``role``, ``text``); other roles and null values are left out.

    Only counts over a fixed number of classes reach the driver.
    """
    held = turns.where(F.col("role").isin(ROLES)).where("conv_id is not null and turn is not null and text is not null")
    before = F.lag("role").over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    next_role = np.zeros((len(ROLES) + 1, len(ROLES)))
    for r in held.select("role", before.alias("before")).groupBy("before", "role").count().collect():
        next_role[ROLES.index(r["before"]) if r["before"] else -1, ROLES.index(r["role"])] += r["count"]
    lines = F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "")
    each = held.select("role", F.posexplode(lines).alias("at", "line"))
    size = F.length("line")
    length = (size > 0).cast("int") + (size > 80).cast("int") + (size > 300).cast("int")
    classes = length * 4 + F.rtrim("line").endswith("?").cast("int") * 2
    looks, more = np.zeros((2 * len(ROLES), LOOKS)), np.zeros((len(ROLES), 2))
    for r in each.groupBy("role", (F.col("at") > 0).alias("later"), classes.alias("look")).count().collect():
        role = ROLES.index(r["role"])
        # Turns say nothing about the empty lines between them: half of the beginnings and few other lines follow one.
        gap = 0.05 if r["later"] else 0.5
        looks[2 * role + r["later"], [r["look"], r["look"] + 1]] += r["count"] * (1 - gap), r["count"] * gap
        more[role, 0 if r["later"] else 1] += r["count"]
    return TurnModel(next_role, looks, more)


def parsed_transcripts(transcripts: DataFrame, model: TurnModel) -> DataFrame:
    """``conv_id``, ``n_turns``, ``roles``, ``texts`` and ``rendered`` of each row with ``conv_id`` and ``text``.

    Null and blank transcripts have no turns. Rows keep a null or repeated
    ``conv_id``; other columns are left out.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in bounded(batches, "text"):
            found = [model.turns(t) for t in run.column("text").to_pylist()]
            columns = [
                pa.array(list(map(len, found)), pa.int32()),
                pa.array([[role for role, _ in turns] for turns in found], pa.list_(pa.string())),
                pa.array([[text for _, text in turns] for turns in found], pa.list_(pa.string())),
                pa.array(list(map(rendered, found)), pa.string()),
            ]
            yield pa.RecordBatch.from_arrays([run.column("conv_id"), *columns], ["conv_id", "n_turns", "roles", "texts", "rendered"])

    return transcripts.select("conv_id", "text").mapInArrow(
        parse, "conv_id long, n_turns int, roles array<string>, texts array<string>, rendered string"
    )
