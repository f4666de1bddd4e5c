"""Chat transcripts as canonical turns, with the speakers recovered by a hidden Markov model.

Raw transcripts mark speakers in many ways, or not at all. Each line is seen as a speaker
marker (if any) plus simple features; the hidden state is the speaker and whether the line
opens a turn. Viterbi's algorithm finds the likeliest states of a stretch of lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybars.llm import blocks

ROLES = ("system", "user", "assistant")
# Names that transcripts give to each speaker.
MARKERS = {
    "system": "system|context",
    "user": "user|human|customer|question|instruction|q",
    "assistant": "assistant|ai|bot|agent|answer|response|a",
}
_MARKER = re.compile(
    r"\s*(?:#+\s*|\*\*|\[|<\|)?(?:" + "|".join(f"(?P<{role}>{names})" for role, names in MARKERS.items()) + r")(?:\s*(?::|\*\*:?|\]:?|\|>)\s*|\s*$)", re.I
)
# Probability that the next line goes on with the turn, and of the next turn's speaker.
GO_ON = 0.6
NEXT = {"": (0.25, 0.7, 0.05), "system": (0.02, 0.9, 0.08), "user": (0.01, 0.04, 0.95), "assistant": (0.01, 0.95, 0.04)}
# Rows of a conversation that are decoded together, and earlier rows read along for context.
STRETCH, CONTEXT = 512, 64


def _evidence(line: str, opens_row: bool) -> tuple[re.Match | None, list[tuple[float, float]]]:
    """The line's marker, and for each role the log likelihood of opening a turn and of going on."""
    marker = _MARKER.match(line)
    said = marker.lastgroup if marker else None
    asks = line.rstrip().endswith("?")
    row = (log(0.8), log(0.2)) if opens_row else (log(0.1), log(0.9))
    found = []
    for role in ROLES:
        begins = 0.2 if said is None else 0.78 if said == role else 0.01
        goes_on = 0.98 if said is None else 0.01
        question = log({"system": 0.02, "user": 0.4, "assistant": 0.1}[role]) if asks else log({"system": 0.98, "user": 0.6, "assistant": 0.9}[role])
        found.append((log(begins) + row[0] + question, log(goes_on) + row[1] + question))
    return marker, found


def decode(lines: list[tuple[str, bool]]) -> list[tuple[str, bool, str]]:
    """Role, whether a turn opens, and the text without its marker, for (line, opens its row)."""
    best = None
    steps, markers = [], []
    for line, opens_row in lines:
        marker, evidence = _evidence(line, opens_row)
        markers.append(marker)
        if best is None:
            scores = [log(NEXT[""][r]) + evidence[r][0] for r in range(3)] + [-1e9] * 3
            origins = [-1] * 6
        else:
            scores, origins = [], []
            for r in range(3):  # states 0 to 2 open a turn, 3 to 5 go on with it
                options = [best[s] + log((1 - GO_ON) * NEXT[ROLES[s % 3]][r]) for s in range(6)]
                origins.append(max(range(6), key=options.__getitem__))
                scores.append(options[origins[-1]] + evidence[r][0])
            for r in range(3):
                origins.append(r if best[r] >= best[r + 3] else r + 3)
                scores.append(best[origins[-1]] + log(GO_ON) + evidence[r][1])
        steps.append(origins)
        best = scores
    out = []
    state = max(range(6), key=best.__getitem__) if lines else 0
    for (line, _), origins, marker in zip(reversed(lines), reversed(steps), reversed(markers)):
        opens = state < 3
        out.append((ROLES[state % 3], opens, line[marker.end() :] if marker and opens else line))
        state = origins[state]
    return out[::-1]


def _rows(stretch: list[dict]) -> Iterator[tuple]:
    """Decode one stretch and join the lines of each turn within a row."""
    lines = [(line, k == 0) for row in stretch for k, line in enumerate((row["text"] or "").split("\n"))]
    decoded = iter(decode(lines))
    for row in stretch:
        parts: list[tuple[str, bool, list[str]]] = []
        for _ in (row["text"] or "").split("\n"):
            role, opens, text = next(decoded)
            if opens or not parts:
                parts.append((role, opens, []))
            parts[-1][2].append(text)
        if not row["context"]:
            for number, (role, opens, texts) in enumerate(parts):
                text = "\n".join(texts).strip()
                yield row["conv_id"], row["position"], number, role, opens, text, (f"<|{role}|>\n" if opens else "") + text


def parse_transcripts(transcripts: DataFrame) -> DataFrame:
    """Turns of raw transcripts: conv_id, position, part, role, opens_turn, text and ``rendered``.

    ``transcripts`` has rows (conv_id, position, text), each some lines of a conversation, in
    the order of position (from 0). A row that holds several turns gives several parts. The
    canonical form of a conversation is its ``rendered`` parts in order, joined by newlines; a
    part that only goes on with a turn has no header.

    Conversations are decoded in stretches of 512 positions, each with the 64 before it as
    context, so one of any length is spread over tasks. A null text is one empty line; a null
    position counts as 0; rows with equal positions are ordered by text; rows without a conv_id
    form one conversation.
    """
    position = F.greatest(F.coalesce(F.col("position").cast("long"), F.lit(0)), F.lit(0))
    rows = transcripts.select(F.col("conv_id").cast("long").alias("conv_id"), position.alias("position"), "text")
    stretch = F.floor(F.col("position") / STRETCH)
    own = rows.select("*", stretch.alias("stretch"), F.lit(False).alias("context"))
    before = rows.where(F.col("position") % STRETCH >= STRETCH - CONTEXT).select("*", (stretch + 1).alias("stretch"), F.lit(True).alias("context"))
    order = ["conv_id", "stretch", "position", "text"]
    rows = own.union(before).repartition(blocks.partitions(rows), "conv_id", "stretch").sortWithinPartitions(*order)
    schema = "conv_id long, position long, part int, role string, opens_turn boolean, text string, rendered string"
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.string(), pa.string()]
    names = [x.split()[0] for x in schema.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        done: list[tuple] = []
        for batch in batches:
            for row in batch.to_pylist():
                if held and (held[-1]["conv_id"], held[-1]["stretch"]) != (row["conv_id"], row["stretch"]):
                    done += _rows(held)
                    held = []
                held.append(row)
            if done:
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*done), kinds)], names)
                done = []
        if done := list(_rows(held)):
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*done), kinds)], names)

    return rows.mapInArrow(parse, schema)
