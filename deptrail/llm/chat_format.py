"""Chat formatting of turns with typed content parts.

A turn's content is a list of parts: text, or an image, audio clip or document
given by reference. Each part is flattened in order: text is escaped, anything
else leaves a placeholder and an attachment entry with the tokens it expands
to. Turns are wrapped in control strings. Escaping puts a backslash behind
every character that can begin one, so no text can imitate a control string,
and `unescaped` gives back exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"
PART = ("struct<kind:string,text:string,ref:string,width:int,height:int,"
        "seconds:double,pages:int>")
#: Tokens an attachment expands to: per image patch, second of audio and document page.
PATCH_PIXELS, AUDIO_TOKENS, PAGE_TOKENS = 28, 25, 1024


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])\\", "$1")


def text_part(text: Column) -> Column:
    """Content of one text part."""
    return F.array(F.from_json(F.lit("{}"), PART).withField("text", text))


def _expanded(part: Column) -> Column:
    """Tokens of a part that is not text; unknown sizes count as nothing."""
    patches = F.ceil(part["width"] / PATCH_PIXELS) * F.ceil(part["height"] / PATCH_PIXELS)
    return F.coalesce(F.when(part["kind"] == "image", patches)
                      .when(part["kind"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS))
                      .when(part["kind"] == "document", part["pages"] * PAGE_TOKENS),
                      F.lit(0)).cast("long")


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def _flattened(part: Column) -> Column:
    text = F.coalesce(part["text"], F.lit(""))
    return F.when(_is_text(part), escaped(text)).otherwise(F.concat(F.lit("<|"), escaped(part["kind"]),
                                                                    F.lit("|>")))


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, content).

    `content` is an array of PART structs. Returns conv_id, `formatted`,
    `loss_spans` (per turn under the loss mask: its place among the turns, and
    start and length of its content in code points, counted from the turn's
    control string), `attachments` (in the order of their placeholders: kind,
    ref, tokens) and `expanded_tokens`, their sum.

    Turns are in the order of `turn`; equal ones in that of role, then text.
    Null text, role and content count as empty, a part without a kind is text,
    and turns with a null conv_id form one conversation. Repeated rows are
    turns of their own. An empty table gives an empty result.
    """
    role = escaped(F.coalesce("role", F.lit("")))
    content = F.array_join(F.transform(F.coalesce("content", F.array().cast(f"array<{PART}>")),
                                       _flattened), "")
    attached = F.transform(F.filter("content", lambda part: ~_is_text(part)),
                           lambda part: F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"),
                                                 _expanded(part).alias("tokens")))
    rows = turns.select("conv_id", F.struct(
        "turn", role.alias("role"), content.alias("content"),
        (F.col("role").eqNullSafe(trained_role)).alias("trained"),
        F.coalesce(attached, F.array().cast("array<struct<kind:string,ref:string,tokens:bigint>>"))
        .alias("attachments")).alias("said"))
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    head = F.lit(len(TURN) + len(CONTENT))
    spans = F.transform("said", lambda t, i: F.when(t["trained"], F.struct(
        i.alias("turn"), (head + F.char_length(t["role"])).alias("start"),
        F.char_length(t["content"]).alias("length"))))
    attachments = F.flatten(F.transform("said", lambda t: t["attachments"]))
    return chats.select(
        "conv_id",
        F.array_join(F.transform("said", lambda t: F.concat(
            F.lit(TURN), t["role"], F.lit(CONTENT), t["content"], F.lit(END))), "").alias("formatted"),
        F.filter(spans, F.isnotnull).alias("loss_spans"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda sum_, a: sum_ + a["tokens"])
        .alias("expanded_tokens"))


def _marked_turns(formatted: Column) -> Column:
    """Each turn's text behind its first control string."""
    return F.slice(F.split(formatted, r"<\|turn\|>"), 2, 1 << 30)


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat: an array of (role, text), with placeholders left in."""
    def parts(turn: Column) -> Column:
        cut = F.split(F.substring_index(turn, END, 1), r"<\|content\|>")
        return F.struct(unescaped(cut[0]).alias("role"), unescaped(cut[1]).alias("text"))

    return F.transform(_marked_turns(formatted), parts)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    turns = _marked_turns(formatted)
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(
        F.substring(turns[s["turn"]], s["start"] - len(TURN) + 1, s["length"]))), "")
