"""Chat transcripts as training text, with a loss mask and multimodal placeholders.

Each message becomes one row of formatted text, so a conversation of any length is never
gathered in one place; its text is that of its rows in order. Control strings begin with
"<|". Inside texts a backslash goes between the two signs, one more than were there, so
no text can end a turn or begin one, and reading back restores it exactly.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
PART_FIELDS = {"kind": "string", "text": "string", "ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
FORMATTED = ("formatted string, loss_spans array<struct<start: int, stop: int>>, "
             "attachments array<struct<kind: string, ref: string, at: int, tokens: long>>")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@dataclass
class PartVisitor:
    """Flattens typed content parts into text and placeholders, in order.

    An attachment leaves one placeholder and a record of its reference, its place in the
    message and the tokens that a model will put in its stead.
    """

    patch: int = 14
    audio_rate: float = 25.0
    page_tokens: int = 1024
    text: str = ""
    learned: bool = False
    loss_spans: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        """Parts of an unknown or null kind count as text."""
        getattr(self, f"visit_{part['kind']}", self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        start = len(self.text)
        self.text += escape(part["text"] or "")
        if self.learned and len(self.text) > start:
            self.loss_spans.append({"start": start, "stop": len(self.text)})

    def visit_image(self, part: dict) -> None:
        sides = [math.ceil((part[side] or 0) / self.patch) for side in ("width", "height")]
        self._attach(part, sides[0] * sides[1])

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * self.audio_rate))

    def visit_document(self, part: dict) -> None:
        self._attach(part, int(part["pages"] or 0) * self.page_tokens)

    def _attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": part["kind"], "ref": part["ref"], "at": len(self.text), "tokens": tokens})
        self.text += f"<|{part['kind']}|>"


def format_message(role: str | None, parts: list[dict] | None, learned_role: str = "assistant") -> PartVisitor:
    visitor = PartVisitor(text=f"{TURN}{escape(role or '')}{BODY}", learned=role == learned_role)
    for part in parts if parts is not None else ():
        visitor.visit(part)
    visitor.text += END
    return visitor


def text_part(text) -> F.Column:
    """A text column as the only part of a message."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"))).cast(
        "array<struct<kind: string, text: string>>")


def format_messages(messages: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                    role_col: str = "role", parts_col: str = "parts") -> DataFrame:
    """Per message: conversation, turn, formatted text, loss_spans and attachments.

    parts_col holds an array of structs with `kind` (text, image, audio or document) and
    what that kind needs of PART_FIELDS. Spans and places are code points into the
    formatted text; spans cover the texts of the assistant. Null roles, texts and parts
    count as empty. Repeated rows stay; other columns are not returned.
    """
    given = messages.select(parts_col).schema[0].dataType.elementType.names
    wanted = F.transform(parts_col, lambda p: F.struct(*[
        (p[name] if name in given else F.lit(None)).try_cast(kind).alias(name) for name, kind in PART_FIELDS.items()]))
    rows = messages.select(F.col(conversation_col).alias("conv"), F.col(turn_col).alias("turn"),
                           F.col(role_col).alias("role"), wanted.alias("parts"))

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [format_message(role, parts) for role, parts in zip(batch["role"], batch["parts"])]
            yield pd.DataFrame({"conv": batch["conv"], "turn": batch["turn"], "formatted": [v.text for v in done],
                                "loss_spans": [v.loss_spans for v in done], "attachments": [v.attachments for v in done]})

    kinds = dict(rows.dtypes)
    return rows.mapInPandas(render, f"conv {kinds['conv']}, turn {kinds['turn']}, {FORMATTED}").select(
        F.col("conv").alias(conversation_col), F.col("turn").alias(turn_col), "formatted", "loss_spans", "attachments")


MESSAGE = re.compile(rf"{re.escape(TURN)}(.*?){re.escape(BODY)}(.*?){re.escape(END)}", re.DOTALL)


class _Reader:
    """Running digests of one conversation; holds no text."""

    def __init__(self) -> None:
        self.turns, self.chars, self.loss_chars = 0, 0, 0
        self.turns_hash, self.loss_hash = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, spans: list[dict]) -> None:
        self.chars += len(formatted)
        for role, body in MESSAGE.findall(formatted):
            self.turns += 1
            self.turns_hash.update(f"{unescape(role)}\n{unescape(body)}\n".encode())
        for span in spans:
            text = unescape(formatted[span["start"]:span["stop"]])
            self.loss_chars += len(text)
            self.loss_hash.update(text.encode())

    def row(self, conversation) -> tuple:
        return (conversation, self.turns, self.turns_hash.hexdigest(), self.loss_chars, self.loss_hash.hexdigest(), self.chars)


def read_back(formatted: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """What the formatted text of each conversation says, for comparison with its source.

    Columns: conversation, n_turns, turns_sha256 (role, line feed, text, line feed per
    turn), loss_chars and loss_sha256 (all text under the loss mask), formatted_chars.
    Messages are read in the order of turn, null first, ties by their text. A digest
    depends on the order of all its input, so one task reads a conversation, message by
    message, whatever its length.
    """
    kind = dict(formatted.dtypes)[conversation_col]
    rows = (formatted.select(F.col(conversation_col).alias("conv"), F.col(turn_col).alias("turn"), "formatted", "loss_spans")
            .repartition("conv").sortWithinPartitions("conv", "turn", "formatted")
            .select(F.col("conv").isNull().alias("no_conv"), "conv", "formatted", "loss_spans"))
    names = ["conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, reader = None, None
        for batch in batches:
            done = []
            for no_conv, conv, text, spans in batch.itertuples(index=False):
                conv = None if no_conv else conv
                if reader is None or conv != current:
                    if reader is not None:
                        done.append(reader.row(current))
                    current, reader = conv, _Reader()
                reader.add(text, spans)
            yield pd.DataFrame(done, columns=names).astype({"conv": object})
        if reader is not None:
            yield pd.DataFrame([reader.row(current)], columns=names).astype({"conv": object})

    return rows.mapInPandas(digest, f"conv {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long").withColumnRenamed("conv", conversation_col)
