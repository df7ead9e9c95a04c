"""Formatting conversations as training text, with the spans a model learns from."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.template import compile_template

#: ``#`` and ``<`` begin every control string, so neither stands unescaped in a text.
TEMPLATE = (
    "{% for turn in turns %}### {{ turn.role | escape }}: "
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}</turn>\n{% endfor %}"
)
_TURN = re.compile(r"### ((?:[^\\#<:]|\\.)*): ((?:[^\\#<]|\\.)*)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    r"""The text with a backslash before each ``\``, ``#``, ``<`` and ``:``."""
    return re.sub(r"[\\#<:]", r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a conversation, read back from its formatted text."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at {at}")
        turns.append((unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def format_conversations(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per conversation: ``conv_id``, ``text`` and ``spans``, the ``(start, stop)`` in code points to learn.

    ``conversations`` has a row per turn: ``conv_id``, ``turn``, ``role`` and ``text``.
    Turns go in order of ``turn``, null first, then of role and text; a turn stored
    twice appears twice.  Null roles and texts count as empty, and turns without a
    ``conv_id`` form one conversation of their own.
    """
    turn = F.struct(
        "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def render(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run = compile_template(template, {"escape": escape})
        for frame in frames:
            rows = [run({"turns": [{"role": t["role"], "text": t["text"]} for t in turns]}) for turns in frame["turns"]]
            yield pd.DataFrame(
                {
                    "conv_id": frame["conv_id"],
                    "text": [text for text, _ in rows],
                    "spans": [[{"start": a, "stop": b} for a, b in spans] for _, spans in rows],
                }
            )

    return turns.mapInPandas(render, "conv_id long, text string, spans array<struct<start: long, stop: long>>")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back: counts and SHA-256 digests of what the output holds.

    ``turns_sha256`` covers role, newline, text and newline of every turn;
    ``loss_chars`` and ``loss_sha256`` the text to learn, unescaped.
    """

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sha = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        for frame in frames:
            turns = [read_turns(text) for text in frame["text"]]
            learned = ["".join(unescape(text[s["start"] : s["stop"]]) for s in spans) for text, spans in zip(frame["text"], frame["spans"], strict=True)]
            yield pd.DataFrame(
                {
                    "conv_id": frame["conv_id"],
                    "n_turns": [len(t) for t in turns],
                    "turns_sha256": [sha("".join(f"{role}\n{text}\n" for role, text in t)) for t in turns],
                    "loss_chars": [len(t) for t in learned],
                    "loss_sha256": [sha(t) for t in learned],
                    "formatted_chars": [len(t) for t in frame["text"]],
                }
            )

    return format_conversations(conversations).mapInPandas(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
