"""Chat formatting of messages with typed content parts.

Template of a turn: ``<|turn|>role<|text|>content<|end|>``.  Control strings in
roles and texts get a backslash behind their first character (``<|`` becomes
``<\\|``, and ``<\\|`` becomes ``<\\\\|``), so markers stay unique and the text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PLACEHOLDERS = ("image", "audio", "document")
PART = "struct<kind:string,text:string,ref:string,tokens:bigint>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """The part list of a message that is plain text; null counts as empty."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("long").alias("tokens")))


def _attached(part: Column) -> Column:
    """Whether a part stands for something outside the message: all but text are, and text that refers to something."""
    return F.coalesce(part["kind"] != "text", F.lit(False)) | part["ref"].isNotNull()


def _visit(part: Column) -> Column:
    """What a part adds to the message: the placeholder of an attachment, then its escaped text."""
    known = (F.when(part["kind"] == kind, F.lit(f"<|{kind}|>")) for kind in PLACEHOLDERS)
    return F.concat(F.when(_attached(part), F.coalesce(*known, F.lit("<|attachment|>"))).otherwise(""),
                    escape(F.coalesce(part["text"], F.lit(""))))


def format_chats(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 parts: str = "parts") -> DataFrame:
    """One row per conversation: formatted text, loss spans, attachments and expanded tokens.

    ``parts`` is an array of (kind, text, ref, tokens).  Images, audio,
    documents and parts of any other kind than text become ordered placeholders,
    each followed by the part's text if it has any; ``attachments`` lists their kind, ref
    and tokens in that order, and ``expanded_tokens`` sums the tokens they stand
    for.  ``loss_spans`` holds start (from 1) and length of each assistant
    content.  Turns are ordered by number, null first, equal numbers by role and
    content.  Null roles and parts are empty.
    """
    items = F.coalesce(F.col(parts), F.array().cast(f"array<{PART}>"))
    attached = F.filter(items, _attached)
    said = F.coalesce(F.col(role), F.lit(""))
    rows = messages.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), said.alias("role"),
        F.array_join(F.transform(items, _visit), "").alias("content"),
        F.transform(attached, lambda part: F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"),
                                                    F.coalesce(part["tokens"], F.lit(0)).alias("tokens"))).alias("attached"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    rows = rows.withColumn("head", head)
    chats = rows.groupBy("conversation").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "content", "head", "attached"))).alias("turns"))
    start = F.struct(F.lit(1).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def walk(state: Column, said: Column) -> Column:
        begin, size = state["at"] + F.length(said["head"]), F.length(said["content"]).cast("long")
        span = F.array(F.struct(begin.alias("start"), size.alias("length")))
        return F.struct((begin + size + len(END)).alias("at"),
                        F.when(said["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    attachments = F.flatten(F.transform("turns", lambda said: said["attached"]))
    return chats.select(
        F.col("conversation").alias(conversation),
        F.array_join(F.transform("turns", lambda said: F.concat(said["head"], said["content"], F.lit(END))), "").alias("formatted"),
        F.aggregate("turns", start, walk)["spans"].alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda total, part: total + part["tokens"]).alias("expanded_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: array of (role, text)."""
    pieces = F.filter(F.split(formatted, r"<\|turn\|>"), lambda piece: piece != "")
    return F.transform(pieces, lambda piece: F.struct(
        unescape(F.substring_index(piece, TEXT, 1)).alias("role"),
        unescape(F.regexp_replace(F.substring_index(piece, TEXT, -1), r"<\|end\|>\z", "")).alias("text")))


def read_loss(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(spans, lambda span: unescape(F.substring(formatted, span["start"].cast("int"), span["length"].cast("int"))))


def digest_chats(messages: DataFrame) -> DataFrame:
    """Counts and digests of conversations, read back from their formatted text."""
    chats = format_chats(messages.withColumn("parts", text_part(F.col("text"))))
    turns, loss = F.col("turns"), F.array_join("loss", "")
    return (
        chats.withColumn("turns", read_turns(F.col("formatted")))
        .withColumn("loss", read_loss(F.col("formatted"), F.col("loss_spans")))
        .select("conv_id", F.size(turns).cast("long").alias("n_turns"),
                F.sha2(F.array_join(F.transform(turns, lambda said: F.concat(said["role"], F.lit("\n"), said["text"], F.lit("\n"))), ""),
                       256).alias("turns_sha256"),
                F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                F.length("formatted").cast("long").alias("formatted_chars")))
