"""Chat formatting: rebuild conversations from event logs and render them for training."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.session import ship_package

START, END = "<|im_start|>", "<|im_end|>"
#: The role whose messages a model learns to write.
LEARNED = "assistant"


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, turn, message, role, text): the final messages of event logs.

    ``events`` has conv_id, turn, message, seq, kind, role and text. ``message`` names a
    message within its turn. In order of ``seq``, a ``delta`` adds its text to the message;
    ``start``, ``edit`` and ``regenerate`` replace all that the message held before. The
    role is that of the latest event that has one. Null texts are empty.

    Logs are partitioned by conversation and, within it, by message, as events never reach
    beyond their message: a conversation that holds a third of all events is spread out.
    """
    log = F.array_sort(F.collect_list(F.struct("seq", "kind", "role", "text")))
    rows = events.groupBy("conv_id", "turn", "message").agg(log.alias("log"))
    first = F.coalesce(F.array_max(F.transform(
        "log", lambda e, i: F.when(e["kind"] != "delta", i + 1))), F.lit(1))
    kept = F.slice("log", first, F.size("log"))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    return rows.select(
        "conv_id", "turn", "message",
        F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
        F.array_join(F.transform(kept, lambda e: F.coalesce(e["text"], F.lit(""))), "")
        .alias("text"))


def escape(text: Column) -> Column:
    """Text in which no control string can occur: ``<|`` gets a backslash in between.

    Backslashes that already stand there are kept and one is added, so taking one away
    restores the text.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(messages: DataFrame) -> DataFrame:
    """``formatted`` for every message, with the span that counts for the training loss.

    ``loss_start`` and ``loss_end`` are character offsets into ``formatted`` around an
    assistant's text; they are equal where nothing is learned. A conversation's training
    text is its messages' ``formatted`` in order of turn and message.
    """
    role = F.regexp_replace(F.regexp_replace(escape(F.col("role")), r"\\", r"\\\\"), "\n", r"\\n")
    head = F.concat(F.lit(START), role, F.lit("\n"))
    body = escape(F.col("text"))
    learned = F.when(F.col("role") == LEARNED, F.length(body)).otherwise(F.lit(0))
    return messages.select(
        "conv_id", "turn", "message", F.concat(head, body, F.lit(END + "\n")).alias("formatted"),
        F.length(head).alias("loss_start"), (F.length(head) + learned).alias("loss_end"))


def read_back(formatted: str) -> tuple[str, str]:
    """Role and text of one rendered message."""
    role, text = formatted[len(START):-len(END) - 1].split("\n", 1)
    plain = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
    return unescape(plain), unescape(text)


def summarise(rendered: DataFrame) -> DataFrame:
    """One row per conversation with lengths and digests of what its training text says.

    All values are read back from ``formatted``. Messages stream through in order, one at a
    time, so a conversation of any length needs no more memory than its longest message.
    """
    ship_package(rendered.sparkSession)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, done = None, []
        for frame in frames:
            conv = frame["conv_id"].astype("object").where(frame["conv_id"].notna(), None)
            for key, formatted, a, b in zip(conv, frame["formatted"], frame["loss_start"],
                                            frame["loss_end"]):
                if now is None or now[0] != key:
                    done += [now] if now else []
                    now = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_back(formatted)
                learned = unescape(formatted[a:b])
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                now[3] += len(learned)
                now[4].update(learned.encode("utf-8", "surrogatepass"))
                now[5] += len(formatted)
            yield table(done)
            done = []
        yield table([now] if now else [])

    def table(rows: list) -> pd.DataFrame:
        return pd.DataFrame(
            [(None if c is None else int(c), n, t.hexdigest(), m, s.hexdigest(), f)
             for c, n, t, m, s, f in rows],
            columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                     "formatted_chars"]).astype({"conv_id": "Int64"})

    ordered = rendered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "message")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInPandas(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
             "loss_sha256 string, formatted_chars long")


def format_conversations(events: DataFrame) -> DataFrame:
    """Event logs to rendered messages."""
    return render(fold_events(events))
