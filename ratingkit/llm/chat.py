"""Conversations as training text in windows of a limited number of tokens.

Each turn is written between control strings, which are escaped inside texts so that the text can be
read back. Running sums of turn tokens decide where a window ends; windows begin and end between
turns. Later windows repeat the system turn and as much recent history as its own limit allows.
Repeated turns are context only: each assistant text is a training target once, in the window where
it first appears.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.scratch import small_batches
from ratingkit.llm.token_counts import PrefixCounts

WINDOW = "conv_id long, window int, text string, targets array<struct<start:int,end:int>>, n_tokens long, n_repeated int"
DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

# The first character of each control string of this template and of others in wide use, where the
# rest follows. A backslash goes after it, and backslashes of the text are doubled.
_CONTROL = re.compile(r"<(?=\||/?s>|</?SYS>>)|\|(?=>)|\[(?=/?INST\])")
_ESCAPED = re.compile(r"\\(\\?)")
_TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0] + "\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> str:
    return f"<|{escape(role)}|>\n{escape(text)}<|end|>\n"


@dataclass
class Turn:
    role: str
    text: str
    tokens: int

    def target(self, start: int) -> dict[str, int] | None:
        """Where the turn's own text lies if the turn begins at ``start`` and is to be learned."""
        if self.role != "assistant":
            return None
        return {"start": start + len("<|assistant|>\n"), "end": start + len(self.text) - len("<|end|>\n")}


@dataclass
class Conversation:
    """Cuts one conversation into windows while its turns arrive, holding a window and its history."""

    conv_id: int | None
    budget: int
    history: int
    window: int = 0
    total: int = 0
    begun: int = 0
    system: Turn | None = None
    fresh: list[Turn] = field(default_factory=list)
    past: deque[Turn] = field(default_factory=deque)
    repeats_system: bool = True

    def add(self, turn: Turn) -> Iterator[tuple]:
        context = sum(t.tokens for t in self.context())
        if self.fresh and self.total + turn.tokens - self.begun > self.budget - context:
            yield self.close()
        if not self.fresh:
            self.make_room(turn)
        if not self.total and turn.role == "system":
            self.system = turn
        self.fresh.append(turn)
        self.total += turn.tokens

    def make_room(self, turn: Turn) -> None:
        """Repeat less before a window's first new turn if the window would exceed the budget: the
        oldest history goes first, the system turn last."""
        while self.past and sum(t.tokens for t in self.context()) + turn.tokens > self.budget:
            self.past.popleft()
        self.repeats_system = sum(t.tokens for t in self.context()) + turn.tokens <= self.budget

    def context(self) -> list[Turn]:
        return ([self.system] if self.system and self.window and self.repeats_system else []) + list(self.past)

    def close(self) -> tuple:
        repeated, start, targets = self.context(), 0, []
        for k, turn in enumerate(repeated + self.fresh):
            if k >= len(repeated) and (target := turn.target(start)):
                targets.append(target)
            start += len(turn.text)
        turns = repeated + self.fresh
        row = (self.conv_id, self.window, "".join(t.text for t in turns), targets, sum(t.tokens for t in turns), len(repeated))
        self.past.extend(t for t in self.fresh if t is not self.system)
        while sum(t.tokens for t in self.past) > self.history:
            self.past.popleft()
        self.fresh, self.begun, self.window, self.repeats_system = [], self.total, self.window + 1, True
        return row


def chat_windows(turns: DataFrame, tokenizer: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """Windows of conversations given as rows of conv_id, turn, role and text.

    Returns conv_id, window (from 0), text, targets (spans of the text to learn, code points, end
    exclusive), n_tokens and n_repeated, the number of turns at the start that an earlier window has.
    ``budget`` limits a window's tokens, of which ``history`` may go to repeated turns besides the
    system turn. Before a long turn less is repeated, so that the window keeps to the budget. A turn that
    is longer than the budget is kept whole in a window of its own.

    Null roles and texts count as empty, rows without a conv_id form one conversation, and turns with
    the same number follow each other by role and text. The windows of a conversation are neighbouring
    rows, in order, and only one window and its history are held in memory.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in small_batches(batches, "text"):
            roles = batch.column("role").to_pylist()
            texts = [format_turn(r, t) for r, t in zip(roles, batch.column("text").to_pylist(), strict=True)]
            tokens = PrefixCounts(pa.array(texts, pa.large_string()), tokenizer).totals()
            for conv, role, text, n in zip(batch.column("conv_id").to_pylist(), roles, texts, tokens, strict=True):
                if current is None or current.conv_id != conv:
                    rows += [current.close()] if current else []
                    current = Conversation(conv, budget, history)
                rows += current.add(Turn(role, text, int(n)))
            yield _batch(rows, WINDOW)
            rows = []
        if current:
            yield _batch([current.close()], WINDOW)

    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    return (turns.select(F.col("conv_id").cast("long"), "turn", *text).repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(cut, WINDOW))


_KINDS = {
    WINDOW: pa.schema([("conv_id", pa.int64()), ("window", pa.int32()), ("text", pa.string()),
                       ("targets", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("n_tokens", pa.int64()), ("n_repeated", pa.int32())]),
    DIGEST: pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                       ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]),
}


def _batch(rows: list[tuple], kind: str) -> pa.RecordBatch:
    schema = _KINDS[kind]
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a window."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation say, for comparison with their source.

    Needs the row order of ``chat_windows``. Returns conv_id, n_turns, turns_sha256 (role and text of
    each turn, each followed by a line feed), loss_chars and loss_sha256 (all targets, unescaped and
    joined) and formatted_chars.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list = []

        def done() -> list[tuple]:
            return [(held[0], held[1], held[2].hexdigest(), held[3], held[4].hexdigest(), held[5])] if held else []

        for batch in batches:
            rows = []
            for window in batch.to_pylist():
                if not window["window"]:
                    rows += done()
                    held[:] = [window["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(window["text"])[window["n_repeated"]:]:
                    held[1] += 1
                    held[2].update(f"{role}\n{text}\n".encode())
                for target in window["targets"]:
                    learned = unescape(window["text"][target["start"]:target["end"]])
                    held[3] += len(learned)
                    held[4].update(learned.encode())
                held[5] += len(window["text"])
            yield _batch(rows, DIGEST)
        yield _batch(done(), DIGEST)

    return windows.mapInArrow(read, DIGEST)
