"""Lay conversations out as training windows of bounded length.

Prefix sums of the turns' token counts decide where each window ends, always between turns.
A window opens with the conversation's system turn and as many earlier turns as the history
budget holds.  The loss mask covers each assistant text once, in the window where it is new.

    <|im_start|>role
    text<|im_end|>

A backslash is written before every backslash, and between ``<`` and ``|``, so that no text
can form a control string, and unescaping gives back the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_outliers.session import ship_package

BUDGET = 2048
HISTORY = 512
_TOKENS = re.compile(r"\w+|[^\w\s]")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_WINDOW = "conv_id long, window long, text string, repeated long, targets array<struct<start:long,end:long>>"
_WINDOW_ROWS = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("repeated", pa.int64()), ("targets", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text)


@dataclass
class _Conversation:
    """What is needed of one conversation while its turns stream by."""

    conv_id: int
    budget: int
    history: int
    system: list[tuple[str, str, int]] = field(default_factory=list)
    past: list[tuple[str, str, int]] = field(default_factory=list)  # turns that history may repeat
    fresh: list[tuple[str, str, int]] = field(default_factory=list)
    size: int = 0
    window: int = 0

    def add(self, role: str, text: str) -> Iterator[dict]:
        """Take the next turn; yields the open window if this turn no longer fits."""
        turn = (role, text, len(_TOKENS.findall(text)) + 4)
        if self.fresh and self.size + turn[2] > self.budget:
            yield self.close()
        if not self.fresh:
            self.repeat = self._repeat(turn[2])
            self.size = sum(t[2] for t in self.repeat)
        self.fresh.append(turn)
        self.size += turn[2]

    def _repeat(self, coming: int) -> list[tuple[str, str, int]]:
        """The system turn and the latest whole turns that fit beside the coming one."""
        room = min(self.history, self.budget - coming - sum(t[2] for t in self.system))
        upto = np.cumsum([0, *(t[2] for t in self.past)])
        return self.system + self.past[int(np.searchsorted(upto, upto[-1] - max(0, room))) :]

    def close(self) -> dict:
        parts, targets, at = [], [], 0
        for k, (role, text, _) in enumerate(self.repeat + self.fresh):
            head, body = f"<|im_start|>{escape(role).replace('\n', '\\n')}\n", escape(text)
            if role == "assistant" and k >= len(self.repeat):
                targets.append({"start": at + len(head), "end": at + len(head) + len(body)})
            parts += [head, body, "<|im_end|>\n"]
            at += len(head) + len(body) + len("<|im_end|>\n")
        row = {"conv_id": self.conv_id, "window": self.window, "text": "".join(parts), "repeated": len(self.repeat), "targets": targets}
        if not self.window and self.fresh[0][0] == "system":
            self.system = self.fresh[:1]
            self.fresh = self.fresh[1:]
        self.past = (self.past + self.fresh)[-self.history :]
        upto = np.cumsum([0, *(t[2] for t in self.past)])
        self.past = self.past[int(np.searchsorted(upto, upto[-1] - self.history)) :]
        self.fresh, self.window = [], self.window + 1
        return row


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """``conv_id, window, text, repeated, targets`` of all conversations.

    ``turns`` holds ``conv_id, turn, role, text``; null role or text counts as empty, and
    rows with equal turns go by role and text.  ``repeated`` turns open the window, and
    ``targets`` are the loss mask as code point ranges.  A turn longer than the budget is
    never cut: it gets a window to itself, with the system turn.  Conversations stream
    through a task turn by turn, so memory holds one window, however long they are.  Rows of
    a conversation stay together and in order.
    """
    ship_package(turns.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if now is None or conv_id != now.conv_id:
                    rows += [now.close()] if now else []
                    now = _Conversation(conv_id, budget, history)
                rows += now.add(role, text)
            yield pa.RecordBatch.from_pylist(rows, _WINDOW_ROWS)
        if now:
            yield pa.RecordBatch.from_pylist([now.close()], _WINDOW_ROWS)

    plain = turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = plain.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, _WINDOW)


def conversation_digests(windows: DataFrame, in_order: bool = False) -> DataFrame:
    """Read formatted windows back: what each conversation says and what is learned from it.

    Repeated turns are skipped.  ``in_order`` spares a shuffle, and holds only for windows straight from
    `format_conversations`, not for those saved and read again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            rows = []
            for w in batch.to_pylist():
                if now is None or w["conv_id"] != now["conv_id"]:
                    rows += [_finish(now)] if now else []
                    now = {"conv_id": w["conv_id"], "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0, "loss_sha256": hashlib.sha256(), "formatted_chars": 0}
                for role, text in _TURN.findall(w["text"])[w["repeated"] :]:
                    now["turns_sha256"].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                    now["n_turns"] += 1
                for target in w["targets"]:
                    learned = unescape(w["text"][target["start"] : target["end"]])
                    now["loss_sha256"].update(learned.encode())
                    now["loss_chars"] += len(learned)
                now["formatted_chars"] += len(w["text"])
            yield pa.RecordBatch.from_pylist(rows, kind)
        if now:
            yield pa.RecordBatch.from_pylist([_finish(now)], kind)

    kind = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    if not in_order:
        windows = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return windows.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _finish(row: dict) -> dict:
    return {k: v.hexdigest() if k.endswith("sha256") else v for k, v in row.items()}
