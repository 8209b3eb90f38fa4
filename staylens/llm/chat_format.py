"""Chats as training text: turns with typed content become one string with control marks, and can be read back.

A turn's content is a list of parts: text, image, audio or document.  A visitor has a method for each kind, which says
what stands for the part in the text and how many tokens a model puts there.  Attachments keep their reference and
their order.  Parts are set apart by a line feed.

The control marks all start with ``<|``.  Where a role or text holds ``<|``, a backslash comes between the two characters
(and one more where backslashes already stand there), so nobody can write a mark into a chat, and reading restores
every text exactly.  Only what the assistant says is learned: the mask tells where its texts stand.

Odd input: a null role, text or list of parts counts as empty; a part of an unknown kind is an attachment without tokens;
rows that repeat a turn are all formatted, one after the other; a conversation of more than a block of turns goes on in the
next row; extra columns are left out; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.turns import in_order

START, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
PART = {"kind": "string", "text": "string", "ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


class PartVisitor:
    """What stands for each kind of part, and the number of tokens that a model puts in its place.

    Subclass it for a model that counts differently or takes other kinds; a method's name is the kind."""

    kinds = ("text", "image", "audio", "document")
    patch, audio_rate, page_tokens = 28, 25, 1000  # pixels a side for an image token, tokens a second, tokens a page

    def text(self, part: Column) -> tuple[Column, Column]:
        return escape(F.coalesce(part["text"], F.lit(""))), F.lit(0)

    def image(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|image|>"), F.ceil(part["width"] / self.patch) * F.ceil(part["height"] / self.patch)

    def audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|audio|>"), F.ceil(part["seconds"] * self.audio_rate)

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|document|>"), part["pages"] * self.page_tokens

    def visit(self, part: Column) -> Column:
        """``shown``, ``tokens``, ``kind`` and ``ref`` of a part."""
        shown, tokens = F.lit("<|attachment|>"), F.lit(0).cast("long")
        for kind in self.kinds:
            text, count = getattr(self, kind)(part)
            shown = F.when(part["kind"] == kind, text).otherwise(shown)
            tokens = F.when(part["kind"] == kind, F.coalesce(count.cast("long"), F.lit(0))).otherwise(tokens)
        return F.struct(shown.alias("shown"), tokens.alias("tokens"), part["kind"].alias("kind"), part["ref"].alias("ref"))


def text_part(text: Column) -> Column:
    """A list of parts that holds only ``text``."""
    given = {"kind": F.lit("text"), "text": text}
    return F.array(F.struct(*(given.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in PART.items())))


def format_chats(turns: DataFrame, visitor: PartVisitor | None = None, learned: str = "assistant") -> DataFrame:
    """Each conversation of ``turns`` (``conv_id``, ``turn``, ``role`` and ``content``, a list of parts) as one string.

    Columns: ``conv_id``, ``block`` (to put the rows of a very long conversation in order), ``chat``, ``mask`` (``start`` and
    ``length`` of each learned text), ``attachments`` (``kind``, ``ref`` and ``tokens``, in the order of their marks)."""
    visitor = visitor or PartVisitor()
    content = F.when(F.col("content").isNull(), text_part(F.lit(""))).otherwise(F.col("content"))
    rows = turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), content.alias("content"))
    placed = in_order(rows.withColumn("tie", F.xxhash64("content")), tie="tie")
    parts = placed.select("conv_id", "block", "place", (F.col("role") == learned).alias("learned"),
                          F.concat(F.lit(START), escape(F.col("role")), F.lit(BODY)).alias("head"), F.transform("content", visitor.visit).alias("parts"))
    chats = parts.withColumn("chat", F.concat("head", F.array_join("parts.shown", "\n"), F.lit(END)))

    place = Window.partitionBy("conv_id", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    chats = chats.withColumn("start", F.coalesce(F.sum(F.char_length("chat")).over(place), F.lit(0)) + F.char_length("head"))

    def span(part: Column, i: Column) -> Column:
        before = F.aggregate(F.slice("parts", F.lit(1), i), F.col("start"), lambda at, p: at + F.char_length(p["shown"]) + 1)
        return F.struct(F.when(F.col("learned") & (part["kind"] == "text"), before).alias("start"), F.char_length(part["shown"]).alias("length"))

    mask = F.filter(F.transform("parts", span), lambda s: s["start"].isNotNull())
    attachments = F.transform(F.filter("parts", lambda p: ~p["kind"].eqNullSafe(F.lit("text"))), lambda p: F.struct(p["kind"], p["ref"], p["tokens"]))
    turn = F.struct("place", "chat", mask.alias("mask"), attachments.alias("attachments"))
    blocks = chats.groupBy("conv_id", "block").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return blocks.select("conv_id", "block", F.array_join("turns.chat", "").alias("chat"), F.flatten("turns.mask").alias("mask"),
                         F.flatten("turns.attachments").alias("attachments"))


def read_turns(chats: DataFrame) -> DataFrame:
    """The turns that ``chat`` holds: ``conv_id``, ``block``, ``at``, ``role`` and ``text``, with their control strings restored."""
    turns = chats.select("conv_id", "block", F.posexplode(F.split("chat", END.replace("|", r"\|"))).alias("at", "turn")).where("turn != ''")
    role = F.substring_index(F.substring("turn", len(START) + 1, 1 << 30), BODY, 1)
    return turns.select("conv_id", "block", "at", unescape(role).alias("role"), unescape(F.substring_index("turn", BODY, -1)).alias("text"))


def read_learned(chats: DataFrame) -> DataFrame:
    """The texts under the mask: ``conv_id``, ``block``, ``at`` and ``text``."""
    spans = chats.select("conv_id", "block", "chat", F.posexplode("mask").alias("at", "span"))
    return spans.select("conv_id", "block", "at", unescape(F.substring("chat", F.col("span.start") + 1, F.col("span.length"))).alias("text"))
