"""Chat formatting through a template that is treated as a black box.

A conversation is rendered one turn longer each time. What a render adds to the
one before is the turn's span; probing the turn with other texts shows where in
the span its text stands. A template whose render changes what came before
rewrites history: it has no fixed spans and is reported instead.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from hashlib import sha256
from os.path import commonprefix
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
_CONTROL = re.compile(r"<(\\*)(\|(?:start|text|end)\|>)")
_ESCAPED = re.compile(r"<\\(\\*)(\|(?:start|text|end)\|>)")
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END) + "\n", re.DOTALL)


def escape(text: str) -> str:
    r"""Put one more backslash into every control string: ``<|end|>`` becomes ``<\|end|>``."""
    return _CONTROL.sub(r"<\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1\2", text)


def marked_turns(turns: Sequence[Turn]) -> str:
    """The production template: ``<|start|>role<|text|>text<|end|>`` and a line break for each turn."""
    return "".join(f"{START}{escape(role)}{TEXT}{escape(text)}{END}\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """Roles and texts back from what ``marked_turns`` wrote."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class Rendered(NamedTuple):
    """``spans``: start and end of every turn's text; none if the template rewrites history."""

    formatted: str
    spans: list[tuple[int, int]]
    rewrites_history: bool


def render(turns: Sequence[Turn], template: Template = marked_turns) -> Rendered:
    before, spans = template([]), []
    for n, (role, _) in enumerate(turns):
        now = template(turns[: n + 1])
        probes = [template([*turns[:n], (role, probe)]) for probe in ("", "a", "b")]
        if not all(x.startswith(before) for x in (now, *probes)):
            return Rendered(template(turns), [], True)
        start = len(before) + len(commonprefix([p[len(before) :] for p in probes[1:]]))
        spans.append((start, len(now) - (len(probes[0]) - start)))
        before = now
    return Rendered(before, spans, False)


def format_conversations(
    turns: DataFrame, template: Template = marked_turns, learn: tuple[str, ...] = ("assistant",),
    conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """One row per conversation: id, ``formatted``, ``loss_spans`` and ``rewrites_history``.

    ``loss_spans`` holds start and end, in characters, of the texts whose role
    is in ``learn``; the loss is taken there. Turns follow ``turn`` (null
    first), then role and text; repeated rows are kept. A null role or text is
    empty, and rows with a null id form one conversation. Other columns are
    ignored.
    """
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    ordered = turns.select(F.col(conversation), said.alias("said")).groupBy(conversation).agg(F.sort_array(F.collect_list("said")).alias("turns"))

    @F.pandas_udf("formatted string, loss_spans array<struct<start:bigint,end:bigint>>, rewrites_history boolean")
    def rendered(conversations: pd.Series) -> pd.DataFrame:
        rows = []
        for rows_of_turns in conversations:
            spoken = [(t["role"], t["text"]) for t in rows_of_turns]
            done = render(spoken, template)
            loss = [{"start": a, "end": b} for (who, _), (a, b) in zip(spoken, done.spans) if who in learn]
            rows.append((done.formatted, loss, done.rewrites_history))
        return pd.DataFrame(rows, columns=["formatted", "loss_spans", "rewrites_history"])

    return ordered.select(conversation, rendered("turns").alias("r")).select(conversation, "r.*")


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Digests of what can be read back from the formatted conversations.

    ``turns_sha256`` covers role and text of every turn, a line break after
    each; ``loss_chars`` and ``loss_sha256`` the unescaped text under the loss.
    """
    @F.pandas_udf("n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
    def digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, loss in zip(texts, spans):
            turns = read_turns(text)
            learned = "".join(unescape(text[s["start"] : s["end"]]) for s in loss)
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            rows.append((len(turns), sha256(said.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select(conversation, digest("formatted", "loss_spans").alias("d")).select(conversation, "d.*")
