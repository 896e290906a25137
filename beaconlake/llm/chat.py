"""Conversations as training text: typed content parts, escaped turns and a loss mask.

A turn is written as ``### role: text </turn>`` and a line end. Control strings inside texts get a
backslash in front, as does a backslash, so the text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

from beaconlake.llm.common import limit_batches

PART = "struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
TURN = ("formatted string, loss_start long, loss_end long, "
        "attachments array<struct<place: int, kind: string, uri: string, tokens: long>>, expanded_tokens long")
_OPEN, _CLOSE = "### ", " </turn>\n"
_CONTROL = re.compile(r"\\|###|</turn>|<(?=(?:image|audio|document|other) \d+>)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### ((?:\\.|[^\\:])*): ((?:\\.|[^\\])*?) </turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` with a backslash before each control string and backslash."""
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    """Undoes :func:`escape`."""
    return _ESCAPED.sub(r"\1", text)


class PartFlattener:
    """Visits a turn's parts in order; ``text`` grows by their text or a numbered placeholder.

    Each part that isn't text is recorded in ``attachments`` with its reference and the tokens that its
    placeholder expands to: an image one per ``PATCH`` x ``PATCH`` pixels, audio ``AUDIO_TOKENS`` a second, a document
    ``PAGE_TOKENS`` a page. Missing measures count as one patch, second or page.
    """

    PATCH, AUDIO_TOKENS, PAGE_TOKENS = 28, 25, 1024

    def __init__(self):
        self.text: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict | None) -> None:
        if part:
            getattr(self, f"visit_{part['kind']}", self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        self.text.append(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        self._attach("image", part, math.prod(math.ceil((part[side] or 1) / self.PATCH) for side in ("width", "height")))

    def visit_audio(self, part: dict) -> None:
        self._attach("audio", part, math.ceil((part["seconds"] or 1) * self.AUDIO_TOKENS))

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, (part["pages"] or 1) * self.PAGE_TOKENS)

    def visit_other(self, part: dict) -> None:
        self._attach("other", part, 0)

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        place = len(self.attachments) + 1
        self.attachments.append({"place": place, "kind": kind, "uri": part["uri"], "tokens": int(tokens)})
        self.text.append(f"<{kind} {place}>")


def text_part(text: Column) -> Column:
    """A plain text as a list of one part."""
    none = [F.lit(None) for _ in range(5)]
    return F.array(F.struct(F.lit("text"), text, *none)).cast(f"array<{PART}>")


def format_turn(role: str | None, parts: Iterable[dict | None] | None) -> tuple[str, int, int, list[dict], int]:
    """One turn as training text, the characters that count for the loss (the assistant's text), and its attachments."""
    flat = PartFlattener()
    for part in parts if parts is not None else ():
        flat.visit(part)
    text, name = "".join(flat.text), escape(role or "").replace(":", r"\:")
    start = len(_OPEN) + len(name) + 2
    end = start + (len(text) if role == "assistant" else 0)
    return f"{_OPEN}{name}: {text}{_CLOSE}", start, end, flat.attachments, sum(a["tokens"] for a in flat.attachments)


def format_chats(turns: DataFrame, parts: Column | None = None) -> DataFrame:
    """Formats conversations (``conv_id``, ``turn``, ``role``, ``text``), one row per turn.

    Adds ``formatted``, the loss mask ``loss_start``/``loss_end`` (characters of ``formatted``), ``attachments``
    and ``expanded_tokens``. A conversation's training text is its turns' ``formatted`` in a row, ordered by
    turn (NULL first), then role and text. ``parts`` is a column of typed parts (``PART``) to use in place of
    ``text``. NULL texts, roles and parts are empty; parts of unknown kind become ``<other n>``.
    """
    limit_batches(turns.sparkSession)

    @pandas_udf(TURN)
    def turn(roles: pd.Series, own: pd.Series) -> pd.DataFrame:
        names = ["formatted", "loss_start", "loss_end", "attachments", "expanded_tokens"]
        return pd.DataFrame([format_turn(*row) for row in zip(roles, own, strict=True)], columns=names)

    made = turn("role", text_part(F.col("text")) if parts is None else parts)
    return turns.select("conv_id", "turn", "role", "text", made.alias("made")).select("conv_id", "turn", "role", "text", "made.*")


def read_chats(formatted: DataFrame) -> DataFrame:
    """Reads formatted conversations back: per ``conv_id`` the turns, the text under the loss mask, and digests.

    ``turns_sha256`` covers role, line end, text and line end of each turn; ``loss_sha256`` all text under the
    mask. Conversations pass through in order, turn by turn, so one of any length needs no more memory. Turns
    with a NULL ``conv_id`` are one conversation; an empty table gives no rows.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, state = None, None
        for frame in frames:
            done = []
            for row in frame.itertuples(index=False):
                if state is None or (row.no_id, row.conv_id) != conv:
                    if state:
                        done.append(_summary(conv, state))
                    conv, state = (row.no_id, row.conv_id), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for turn in _TURN.finditer(row.formatted):
                    role, text = unescape(turn[1]), unescape(turn[2])
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                loss = unescape(row.formatted[row.loss_start: row.loss_end])
                state[2] += len(loss)
                state[3].update(loss.encode())
                state[4] += len(row.formatted)
            yield pd.DataFrame(done, columns=names)
        if state:
            yield pd.DataFrame([_summary(conv, state)], columns=names)

    names = ["no_id", "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    order = [F.col("no_id"), F.col("conv_id"), F.col("turn").asc_nulls_first(), "role", "text"]
    # NULL ids travel as a flag, so that pandas keeps all ids as whole numbers.
    keyed = formatted.withColumn("no_id", F.col("conv_id").isNull()).withColumn("conv_id", F.coalesce("conv_id", F.lit(0)))
    rows = keyed.repartition("no_id", "conv_id").sortWithinPartitions(*order)
    read_back = rows.select("no_id", "conv_id", "formatted", "loss_start", "loss_end").mapInPandas(
        read, "no_id boolean, conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return read_back.withColumn("conv_id", F.expr("if(no_id, null, conv_id)")).drop("no_id")


def _summary(conv: tuple[bool, int], state: list) -> tuple:
    return *conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]
