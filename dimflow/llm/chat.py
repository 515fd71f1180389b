"""Chat formatting with attachments, in DataFrame functions only.

A turn's content is a list of typed parts. Formatting visits them in order:
text is escaped, and an image, audio clip or document becomes a placeholder,
with its reference and the number of tokens it will expand to recorded next to
the text. A conversation is formatted as

    <|role|>user<|text|>Hello<|end|><|role|>assistant<|text|>Hi<|end|>

Every control string starts with ``<|``. Inside roles and joined texts a backslash is
put between the two characters (and one more where some are already there), so
no text can forge a turn, and removing one backslash restores it exactly.

The output keeps the string in segments, each flagged whether it is trained
on; the flagged ones are the texts of assistant turns. Rows of a conversation
are ordered by turn, equal turns by role and text. Null roles, texts and part
lists count as empty; a null conversation id is a conversation of its own.
Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"

# Tokens that one unit of an attachment expands to: an image tile, a second of audio, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 600}

PART = "struct<kind:string,text:string,ref:string,units:bigint>"


def escaped(text: Column) -> Column:
    """``text`` without any control string; :func:`unescaped` reverses it."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def text_part(text: Column) -> Column:
    """A single text part."""
    none = F.lit(None)
    return F.struct(F.lit("text").alias("kind"), text.alias("text"), none.alias("ref"), none.alias("units")).cast(PART)


def _segment(text: Column, trained: Column) -> Column:
    return F.struct(text.alias("text"), trained.alias("trained"))


def flattened(parts: Column, trained: Column) -> Column:
    """The segments of a list of parts: texts, and a placeholder for each attachment.

    Texts that follow each other are escaped as one, so that no control string
    can be put together from several parts. Placeholders are never trained on.
    """
    untrained = F.lit(False)
    step = lambda done, open_: F.struct(done.alias("done"), open_.alias("open"))
    close = lambda seen: F.concat(seen["done"], F.array(_segment(escaped(seen["open"]), trained)))

    def visit(seen: Column, part: Column) -> Column:
        placeholder = F.concat(F.lit("<|"), part["kind"], F.lit("|>"))
        attached = step(F.concat(close(seen), F.array(_segment(placeholder, untrained))), F.lit(""))
        told = step(seen["done"], F.concat(seen["open"], F.coalesce(part["text"], F.lit(""))))
        return F.when(part["kind"].isin(*UNIT_TOKENS), attached).otherwise(told)

    nothing = step(F.array().cast("array<struct<text:string,trained:boolean>>"), F.lit(""))
    return F.aggregate(F.coalesce(parts, F.array().cast(f"array<{PART}>")), nothing, visit, close)


def attachments(parts: Column) -> Column:
    """The attachments among ``parts`` in order: kind, reference and expanded tokens."""
    size = F.create_map(*[F.lit(x) for pair in UNIT_TOKENS.items() for x in pair])
    held = F.filter(F.coalesce(parts, F.array().cast(f"array<{PART}>")), lambda p: p["kind"].isin(*UNIT_TOKENS))
    return F.transform(
        held,
        lambda p: F.struct(
            p["kind"].alias("kind"),
            p["ref"].alias("ref"),
            (F.coalesce(p["units"], F.lit(1)) * F.try_element_at(size, p["kind"])).cast("long").alias("tokens"),
        ),
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``segments`` (text, trained) and ``attachments``.

    ``turns`` has conv_id, turn, role and ``parts`` (an array of :data:`PART`).
    The formatted conversation is the text of all segments, joined.
    """
    head = F.concat(F.lit("<|role|>"), escaped(F.col("role")), F.lit("<|text|>"))
    trained = F.coalesce(F.col("role") == TRAINED_ROLE, F.lit(False))
    untrained = F.lit(False)
    body = F.concat(
        F.array(_segment(head, untrained)),
        flattened(F.col("parts"), trained),
        F.array(_segment(F.lit("<|end|>"), untrained)),
    )
    turn = F.struct("turn", "role", body.alias("body"), attachments(F.col("parts")).alias("attachments"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select(
        "conv_id",
        F.flatten(F.col("turns.body")).alias("segments"),
        F.flatten(F.col("turns.attachments")).alias("attachments"),
    )


_ATTACHED = rf"<\|({'|'.join(UNIT_TOKENS)})\|>"


def parsed_turns(text: Column) -> Column:
    """The turns of a formatted conversation: role, text, and the attachments' kinds and places in the text.

    The text holds no placeholders, so a text that reads like one stays a text.
    """
    turns = F.split(text, r"<\|role\|>")
    halves = lambda turn: F.split(F.regexp_replace(turn, r"<\|end\|>$", ""), r"<\|text\|>")
    texts = lambda turn: F.transform(F.split(halves(turn)[1], _ATTACHED), unescaped)
    before = lambda turn, i: F.length(F.array_join(F.slice(texts(turn), F.lit(1), i + 1), ""))
    return F.transform(
        F.slice(turns, F.lit(2), F.size(turns)),
        lambda turn: F.struct(
            unescaped(halves(turn)[0]).alias("role"),
            F.array_join(texts(turn), "").alias("text"),
            F.transform(
                F.regexp_extract_all(halves(turn)[1], F.lit(_ATTACHED), 1),
                lambda kind, i: F.struct(kind.alias("kind"), before(turn, i).alias("at")),
            ).alias("attachments"),
        ),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain text conversations and describe each as read back from the result."""
    turns = conversations.select("conv_id", "turn", "role", F.array(text_part(F.col("text"))).alias("parts"))
    made = formatted_conversations(turns).select(
        "conv_id",
        F.array_join(F.col("segments.text"), "").alias("formatted"),
        F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescaped(s["text"])).alias("trained"),
    )
    read = made.select(
        "conv_id",
        parsed_turns(F.col("formatted")).alias("turns"),
        F.array_join("trained", "").alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
