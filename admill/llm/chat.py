"""Chat transcripts rendered once per participant, with that participant as the assistant.

A conversation thus teaches every voice in it: the others appear as named
users, and the mask marks the words that the model is to learn.
"""
from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admill.operators.sequence import number_rows

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Name of a speaker whose role is missing; such turns are context only.
UNKNOWN = "unknown"


def _safe(text: str) -> str:
    """Text that cannot open or close a turn: a marker inside it gets a space after its first character."""
    return text.replace("<|im_", "< |im_")


def render(messages: list[tuple[str | None, str | None]], speaker: str, context: int = 0) -> tuple[str, list[tuple[int, int]]]:
    """The dialogue (role, text) as seen by ``speaker``, and the character spans to learn.

    The speaker's turns have the role ``assistant``, instructions keep the role
    ``system``, and all others are users with their name. A span covers a turn
    of the speaker's text and its closing marker; the first ``context`` messages have none.
    """
    parts, at, spans = [], 0, []
    for i, (role, text) in enumerate(messages):
        own = role == speaker
        name = _safe(role or UNKNOWN).replace("\n", " ")
        head = OPEN + ("assistant" if own else "system" if role == "system" else f"user name={name}") + "\n"
        body = _safe(text or "") + CLOSE
        if own and i >= context:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "\n"]
        at += len(head) + len(body) + 1
    return "".join(parts), spans


def perspectives(conversations: DataFrame, max_messages: int = 1_000, overlap: int = 100) -> DataFrame:
    """One row per conversation, participant and part: conv_id, speaker, part, messages, text and learn_spans.

    ``conversations`` has (conv_id, turn, role, text). Every role but
    ``system`` and a missing one is a participant. Messages go by turn, missing
    turns last, ties by role and text; repeated rows are spoken twice.
    Conversations of more than ``max_messages`` go on in further parts, so no
    task holds an endless one. A further part opens with the instructions given
    so far, each once, and the last ``overlap`` messages before it; they are
    context, neither learnt again nor counted in ``messages``. Every part has a
    row for every participant of the conversation. A conversation in which
    nobody takes part has no row.
    """
    rows = conversations.select("conv_id", "turn", "role", "text")
    order = [F.col("conv_id"), F.col("turn").asc_nulls_last(), F.col("role"), F.col("text")]
    numbered = number_rows(rows, order, "n")
    system = F.col("role") == "system"
    # Distinct roles and instructions first, so that a long conversation gathers no more than these.
    said = numbered.groupBy("conv_id", "role", F.when(system, F.col("text")).alias("text")).agg(F.min("n").alias("n"), F.max("n").alias("last"))
    whole = said.groupBy("conv_id").agg(
        F.min("n").alias("first"), F.max("last").alias("last"),
        F.sort_array(F.collect_set(F.when(~system & (F.col("role") != ""), F.col("role")))).alias("speakers"),
        F.sort_array(F.collect_list(F.when(system, F.struct("n", "role", "text")))).alias("instructions"),
    )
    # Conversations without an id belong together like any others.
    placed = numbered.alias("m").join(whole.alias("w"), F.col("m.conv_id").eqNullSafe(F.col("w.conv_id"))).select(
        "m.*", "speakers", "instructions", F.expr("n - first").alias("at"), F.expr(f"cast((last - first) div {max_messages} as int)").alias("last_part")
    )
    part = F.expr(f"cast(at div {max_messages} as int)")
    repeated = (F.col("at") % max_messages >= max_messages - overlap) & (part < F.col("last_part")) & ~F.coalesce(system, F.lit(False))
    # The first message of a part brings what the part has to know of the whole conversation.
    opening = F.when(
        F.col("at") % max_messages == 0,
        F.struct("n", "speakers", F.filter("instructions", lambda i: i["n"] < F.col("n")).alias("instructions")),
    )
    dealt = placed.select("conv_id", "n", "role", "text", "at", opening.alias("opening"), F.explode(F.when(repeated, F.array(part, part + 1)).otherwise(F.array(part))).alias("part"))
    own_opening = F.when(F.col("at") >= F.col("part").cast("long") * max_messages, F.col("opening"))
    parts = dealt.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("n", "role", "text"))).alias("said"), F.first(own_opening, ignorenulls=True).alias("opening")
    )
    kind = rows.schema["conv_id"].dataType.simpleString()
    return parts.mapInArrow(
        _render_parts,
        f"conv_id {kind}, speaker string, part int, messages int, text string, learn_spans array<struct<start: int, end: int>>",
    )


def _render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        kinds = [batch.column(0).type, pa.string(), pa.int32(), pa.int32(), pa.string(), spans_type]
        names = ["conv_id", "speaker", "part", "messages", "text", "learn_spans"]
        out = []
        for conv_id, part, said, opening in zip(*(c.to_pylist() for c in batch.columns)):
            known = opening["instructions"] + [m for m in said if m["n"] < opening["n"]]
            known.sort(key=lambda m: m["n"])
            messages = [(m["role"], m["text"]) for m in known + [m for m in said if m["n"] >= opening["n"]]]
            for speaker in opening["speakers"]:
                text, spans = render(messages, speaker, len(known))
                out.append((conv_id, speaker, part, len(messages) - len(known), text, [{"start": a, "end": b} for a, b in spans]))
        yield pa.record_batch([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], names)
