"""Chat records of many layouts, formatted as one training text per record.

A record's schema fingerprint is a hash of its nested field paths.  Each known
layout is declared by an example record and says where its turns are; records
whose fingerprint equals the example's are read that way.  The turns are then
written with marked borders, and the spans a model should learn from (the
assistants' texts) are listed beside the text.

Control strings inside texts get a backslash after their ``<``, which is taken
away again on reading, so no text can open or close a turn.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
_SCALAR = r": [A-Z_]+(\(\d+, ?\d+\))?(?=[,>])"
_TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Where a record layout keeps its turns.

    Either ``turns`` lists ``(role, path)`` for fields that hold one text
    each, or ``items`` is the path of a list whose entries have a ``role``
    and a ``text`` field; ``renamed`` maps its role names to canonical ones.
    """

    example: str
    turns: tuple[tuple[str, str], ...] = ()
    items: str = ""
    role: str = "role"
    text: str = "content"
    renamed: dict[str, str] = field(default_factory=dict)

    def read(self, record: Column) -> Column:
        if self.turns:
            return F.array(*[
                F.struct(
                    F.lit(role).alias("role"),
                    F.coalesce(F.variant_get(record, path, "string"), F.lit("")).alias("text"),
                )
                for role, path in self.turns
            ])
        listed = F.variant_get(record, self.items, f"array<struct<`{self.role}`:string,`{self.text}`:string>>")

        def turn(entry: Column) -> Column:
            role = F.coalesce(entry[self.role], F.lit(""))
            for name, canonical in self.renamed.items():
                role = F.when(entry[self.role] == name, F.lit(canonical)).otherwise(role)
            return F.struct(role.alias("role"), F.coalesce(entry[self.text], F.lit("")).alias("text"))

        return F.transform(listed, turn)


LAYOUTS = (
    Layout('{"messages": [{"role": "", "content": ""}]}', items="$.messages"),
    Layout('{"messages": []}', items="$.messages"),
    Layout(
        '{"conversations": [{"from": "", "value": ""}]}', items="$.conversations", role="from", text="value",
        renamed={"human": "user", "gpt": "assistant"},
    ),
    Layout('{"prompt": "", "completion": ""}', turns=(("user", "$.prompt"), ("assistant", "$.completion"))),
    Layout('{"instruction": "", "output": ""}', turns=(("user", "$.instruction"), ("assistant", "$.output"))),
    Layout(
        '{"system": "", "instruction": "", "output": ""}',
        turns=(("system", "$.system"), ("user", "$.instruction"), ("assistant", "$.output")),
    ),
)


def schema_fingerprint(record: Column) -> Column:
    """Hash of a variant's nested field paths, whatever the types of its values."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), _SCALAR, ":"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(
    records: DataFrame, id_col: str = "conv_id", record_col: str = "record", layouts: tuple[Layout, ...] = LAYOUTS,
) -> DataFrame:
    """Return ``(id, fingerprint, formatted, loss_spans)``, one row per input row.

    ``record_col`` holds JSON text.  ``loss_spans`` lists ``start, end`` of
    the assistants' texts in code points of ``formatted``.  Null texts and
    roles count as empty; line breaks in roles become spaces.  Records that
    are null, not JSON or of no known layout keep their fingerprint (null when
    there is none) and have a null text.
    """
    # Generators between the steps keep each one from being worked out more than once.
    parsed = records.select(
        F.col(id_col).alias("id"), F.explode(F.array(F.try_parse_json(F.col(record_col)))).alias("record")
    )
    marked = parsed.select("id", F.explode(F.array(F.struct("record", schema_fingerprint(F.col("record")).alias("mark")))))
    turns = F.lit(None).cast(_TURNS)
    for layout in layouts:
        known = schema_fingerprint(F.parse_json(F.lit(layout.example)))
        turns = F.when(F.col("col.mark") == known, layout.read(F.col("col.record"))).otherwise(turns)
    written = F.transform(turns, lambda t: F.struct(
        F.concat(F.lit(START), F.translate(t["role"], "\r\n", "  "), F.lit("\n")).alias("head"),
        escape(t["text"]).alias("body"), (t["role"] == "assistant").alias("learn"),
    ))
    ready = marked.select("id", F.col("col.mark").alias("mark"), F.explode(F.array(written)).alias("turns"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def advance(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            (end + len(END)).alias("at"),
            F.when(turn["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    return ready.select(
        F.col("id").alias(id_col), F.col("mark").alias("fingerprint"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.aggregate("turns", empty, advance)["spans"].alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted text, with control strings restored."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        F.substring(F.substring_index(part, "\n", 1), len(START) + 1, 1 << 30).alias("role"),
        unescape(F.substring(part, F.length(F.substring_index(part, "\n", 1)) + 2, F.lit(1 << 30))).alias("text"),
    ))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss spans, joined, with control strings restored."""
    return F.array_join(F.transform(
        loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))
    ), "")


def summarize_chats(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Sizes and digests of formatted chats, read back from the formatted text.

    Columns: the id, ``n_turns``, ``turns_sha256`` (each turn's role and text,
    every one followed by a line break), ``loss_chars`` and ``loss_sha256`` of
    the text to learn from, and ``formatted_chars``.
    """
    read = formatted.select(id_col, "formatted", F.explode(F.array(F.struct(
        read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    ))).alias("back"))
    listing = F.array_join(F.transform("back.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        id_col, F.size("back.turns").cast("long").alias("n_turns"), F.sha2(listing, 256).alias("turns_sha256"),
        F.length("back.loss").cast("long").alias("loss_chars"), F.sha2("back.loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
