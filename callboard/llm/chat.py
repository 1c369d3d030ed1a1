"""Chat formatting: turns of typed content parts become one marked-up text per conversation.

A visitor turns every content part into text: text parts are escaped, image,
audio and document parts become a placeholder, and the attachment behind each
placeholder is recorded with the number of tokens it expands to. A turn reads

    <|im_start|>role\\ncontent<|im_end|>\\n

Control strings inside texts are escaped reversibly: between ``<`` and ``|``
one backslash is added to those already there, so no text can open or close a
turn. ``read_turns`` gets roles and texts back from the formatted text alone.

Nulls and odd rows: null texts, roles and parts count as empty; rows without
conv_id form one conversation; rows that share a turn number are ordered by
role and content; repeated rows are repeated turns. A conversation is written
as one value, so it has to fit into a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
PART_TYPE = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``; ``unescape`` undoes it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    for char, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(char), F.lit(code))
    return role


def _unescape_role(role: Column) -> Column:
    for char, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(char))
    return role


class PartVisitor:
    """What each kind of content part contributes: its text and its expanded token count.

    One method per kind; each gets the part (a struct column of ``PART_TYPE``)
    and returns the pair (text, tokens). Text parts have null tokens: they are
    no attachments, and their text is escaped once neighbours are joined. A kind without a method counts as a document.
    """

    kinds = ("text", "image", "audio")

    def __init__(self, patch: int = 28, audio_tokens_per_second: float = 25.0, tokens_per_page: int = 800):
        self.patch = patch
        self.audio_rate = audio_tokens_per_second
        self.page_tokens = tokens_per_page

    def text(self, part: Column) -> tuple[Column, Column]:
        return F.coalesce(part["text"], F.lit("")), F.lit(None).cast("long")

    def image(self, part: Column) -> tuple[Column, Column]:
        across = F.ceil(F.coalesce(part["width"], F.lit(0)) / self.patch)
        down = F.ceil(F.coalesce(part["height"], F.lit(0)) / self.patch)
        return F.lit("<|image|>"), (across * down).cast("long")

    def audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|audio|>"), F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * self.audio_rate).cast("long")

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|document|>"), (F.coalesce(part["pages"], F.lit(0)) * self.page_tokens).cast("long")

    def visit(self, part: Column) -> Column:
        """Struct of text, kind, uri and tokens for a part of any kind."""
        text, tokens = self.document(part)
        for kind in self.kinds:
            own_text, own_tokens = getattr(self, kind)(part)
            text = F.when(part["kind"] == kind, own_text).otherwise(text)
            tokens = F.when(part["kind"] == kind, own_tokens).otherwise(tokens)
        return F.struct(
            text.alias("text"), part["kind"].alias("kind"), part["uri"].alias("uri"), tokens.alias("tokens")
        )


def _content(seen: Column) -> Column:
    """The parts' texts in one; neighbouring text parts are joined before they are escaped.

    A control string that is spread over several parts is thus escaped too.
    """
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    add = lambda all_, part: F.when(
        part["tokens"].isNull(), F.struct(all_["done"].alias("done"), F.concat(all_["open"], part["text"]).alias("open"))
    ).otherwise(F.struct(F.concat(all_["done"], escape(all_["open"]), part["text"]).alias("done"), F.lit("").alias("open")))
    return F.aggregate(seen, start, add, lambda all_: F.concat(all_["done"], escape(all_["open"])))


def text_part(text: Column) -> Column:
    """A turn's plain text as its only content part."""
    names = [field.split(":") for field in PART_TYPE[7:-1].split(",")]
    given = {"kind": F.lit("text"), "text": text}
    return F.array(F.struct(*[given.get(n, F.lit(None)).cast(t).alias(n) for n, t in names]))


def format_conversations(turns: DataFrame, visitor: PartVisitor | None = None, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows of conv_id, turn, role and parts (array of ``PART_TYPE``).

    Returns conv_id, formatted, n_turns, loss (array of start and length, in
    code points of ``formatted``: the contents of ``loss_role`` turns),
    attachments (array of position, kind, uri, tokens in reading order) and
    n_attachment_tokens.
    """
    visitor = visitor or PartVisitor()
    parts = F.filter(F.coalesce("parts", F.array().cast(f"array<{PART_TYPE}>")), lambda p: p.isNotNull())
    seen = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.transform(parts, visitor.visit).alias("seen"),
    )
    written = seen.select(
        "conv_id",
        "turn",
        "role",
        _content(F.col("seen")).alias("content"),
        F.filter("seen", lambda p: p["tokens"].isNotNull()).alias("files"),
        F.concat(F.lit(TURN_START), _escape_role(F.col("role")), F.lit("\n")).alias("head"),
    ).withColumn("turn_text", F.concat("head", "content", F.lit(TURN_END + "\n")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content", F.xxhash64("files"))
    placed = written.select(
        "*",
        F.row_number().over(order).alias("position"),
        (F.sum(F.length("turn_text")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("turn_text")).alias(
            "offset"
        ),
    )
    rows = F.array_sort(
        F.collect_list(
            F.struct(
                "position",
                "turn_text",
                "files",
                (F.col("role") == loss_role).alias("learn"),
                (F.col("offset") + F.length("head")).alias("start"),
                F.length("content").cast("long").alias("length"),
            )
        )
    )
    files = F.flatten(
        F.transform(
            "rows",
            lambda r: F.transform(
                r["files"],
                lambda f: F.struct(
                    r["position"].alias("position"), f["kind"].alias("kind"), f["uri"].alias("uri"), f["tokens"].alias("tokens")
                ),
            ),
        )
    )
    return (
        placed.groupBy("conv_id")
        .agg(rows.alias("rows"))
        .select(
            "conv_id",
            F.array_join(F.transform("rows", lambda r: r["turn_text"]), "").alias("formatted"),
            F.size("rows").cast("long").alias("n_turns"),
            F.transform(F.filter("rows", lambda r: r["learn"]), lambda r: F.struct(r["start"], r["length"])).alias("loss"),
            files.alias("attachments"),
        )
        .withColumn("n_attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, f: n + f["tokens"]))
    )


def read_turns(formatted: Column) -> Column:
    """Array of role and text, read back from a formatted conversation (placeholders stay as they are)."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda s: s != "")

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        start = F.length(head) + 2
        text = F.substring(piece, start, F.length(piece) - start + 1 - len(TURN_END + "\n"))
        return F.struct(_unescape_role(head).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, turn)


def round_trip(turns: DataFrame) -> DataFrame:
    """Format plain-text turns (conv_id, turn, role, text) and digest what reads back from the result."""
    done = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = done.select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))).alias("learnt"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("learnt", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
