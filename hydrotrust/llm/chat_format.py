"""Formats chats of many record layouts as one kind of training text, with a loss mask.

A record's fingerprint is a hash of its nested field paths.  It selects the
declared layout, which says where roles and texts are found; no record is tried
against one layout after another.  Texts of any content are safe: control
strings inside them are escaped, and :func:`read_chats` gives every turn back.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class One:
    """A turn with a fixed role; texts at several paths are joined by an empty line, empty ones left out."""

    role: str
    paths: tuple[str, ...]


@dataclass(frozen=True)
class Each:
    """A turn for every item of the list at ``path``; ``names`` translates roles."""

    path: str
    role: str
    text: str
    names: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Layout:
    """Records that have the fields of ``sample`` (JSON), and the turns they hold."""

    name: str
    sample: str
    turns: tuple[One | Each, ...]


LAYOUTS = (
    Layout("messages", '{"messages": [{"role": "", "content": ""}]}', (Each("$.messages", "role", "content"),)),
    Layout("from and value", '{"conversations": [{"from": "", "value": ""}]}',
           (Each("$.conversations", "from", "value", {"human": "user", "gpt": "assistant"}),)),
    Layout("prompt", '{"prompt": "", "completion": ""}', (One("user", ("$.prompt",)), One("assistant", ("$.completion",)))),
    Layout("system prompt", '{"system": "", "prompt": "", "completion": ""}',
           (One("system", ("$.system",)), One("user", ("$.prompt",)), One("assistant", ("$.completion",)))),
    Layout("instruction", '{"instruction": "", "input": "", "output": ""}',
           (One("user", ("$.instruction", "$.input")), One("assistant", ("$.output",)))),
)


@dataclass(frozen=True)
class Template:
    """How a turn is written: ``start`` role ``message`` text ``end``.

    ``reserved`` lists further strings that a tokenizer or another template takes
    for controls.  Every control string begins with a character that none of them
    has elsewhere, so two of them never overlap.
    """

    start: str = "<|start|>"
    message: str = "<|message|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
    trained: tuple[str, ...] = ("assistant",)

    def controls(self) -> re.Pattern[str]:
        """Any control string, with any number of backslashes after its first character."""
        controls = {self.start, self.message, self.end, *self.reserved}
        firsts = {c[0] for c in controls}
        if any(ch in firsts for c in controls for ch in c[1:]):
            raise ValueError("a control string has the first character of another one inside")
        return re.compile("|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in sorted(controls)))


TURNS = "array<struct<role: string, text: string>>"
CHAT = "struct<text: string, loss: array<struct<start: int, end: int>>>"
READ = f"struct<turns: {TURNS}, trained: string>"

# The same types for the rows that Python returns.
ARROW_TURNS = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
ARROW_CHAT = pa.struct({"text": pa.string(), "loss": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))})
ARROW_READ = pa.struct({"turns": ARROW_TURNS, "trained": pa.string()})


def field_paths(record: Column) -> Column:
    """The nested fields of a variant, in alphabetical order, whatever their values; NULL for NULL."""
    return F.regexp_replace(F.schema_of_variant(record), r"(?<=: |ARRAY<)[A-Z_]+(\(\d+,\d+\))?(?=[,>])", "")


def _turns(record: Column, layout: Layout) -> Column:
    parts = []
    for turn in layout.turns:
        if isinstance(turn, Each):
            parts.append(_listed_turns(record, turn))
        else:
            texts = F.array(*[F.try_variant_get(record, path, "string") for path in turn.paths])
            parts.append(F.array(_turn(F.lit(turn.role), F.array_join(F.filter(texts, lambda text: text != ""), "\n\n"))))
    return F.concat(*parts)


def _listed_turns(record: Column, each: Each) -> Column:
    items = F.try_variant_get(record, each.path, f"array<struct<`{each.role}`: string, `{each.text}`: string>>")
    turns = F.transform(items, lambda item: _turn(_named(item[each.role], each.names), item[each.text]))
    return F.coalesce(turns, F.array().cast(TURNS))


def _named(role: Column, names: Mapping[str, str]) -> Column:
    for name, meaning in names.items():
        role = F.when(role == name, meaning).otherwise(role)
    return role


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def canonical_turns(records: DataFrame, record: str = "record", layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Adds ``layout``, the name of the record's layout, and ``turns`` with ``role`` and ``text`` of each turn.

    ``record`` names a column with one JSON object per row.  Missing roles and
    texts are empty.  A record that is no JSON or has other fields than every
    declared layout has neither; :func:`unknown_layouts` lists those.  Columns
    named ``layout`` or ``turns`` are replaced; all others stay.
    """
    parsed = F.try_parse_json(F.col(f"`{record}`"))
    fingerprint = F.xxhash64(field_paths(parsed))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in layouts:
        # The sample's fingerprint is a constant of the plan.
        same = fingerprint == F.xxhash64(field_paths(F.parse_json(F.lit(layout.sample))))
        name, turns = F.when(same, layout.name).otherwise(name), F.when(same, _turns(parsed, layout)).otherwise(turns)
    return records.withColumns({"layout": name, "turns": turns})


def unknown_layouts(records: DataFrame, record: str = "record", layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Field paths that no layout declares, and how many records have them."""
    unknown = canonical_turns(records, record, layouts).where("layout is null")
    return unknown.groupBy(field_paths(F.try_parse_json(F.col(f"`{record}`"))).alias("fields")).count()


def _by_row(work: Callable, column: pa.Array, kind: pa.DataType) -> pa.Array:
    """``work`` applied to every value of a column; NULL stays NULL."""
    return pa.array([None if value is None else work(value) for value in (v.as_py() for v in column)], kind)


def format_chats(chats: DataFrame, template: Template = Template()) -> DataFrame:
    """Adds ``chat``: the formatted ``text`` of ``turns`` and the ranges of it that training learns from.

    Ranges count code points and cover the texts of trained roles, without their
    control strings.  No turns give an empty text; NULL turns give NULL.
    """
    controls = template.controls()

    def escape(text: str) -> str:
        return controls.sub(lambda found: found[0][0] + "\\" + found[0][1:], text)

    def write(turns: list[dict]) -> dict:
        pieces, loss, place = [], [], 0
        for turn in turns:
            head = template.start + escape(turn["role"]) + template.message
            text = escape(turn["text"])
            if turn["role"] in template.trained:
                loss.append({"start": place + len(head), "end": place + len(head) + len(text)})
            pieces += [head, text, template.end]
            place += len(head) + len(text) + len(template.end)
        return {"text": "".join(pieces), "loss": loss}

    @F.arrow_udf(CHAT)
    def written(turns: pa.Array) -> pa.Array:
        return _by_row(write, turns, ARROW_CHAT)

    return chats.withColumn("chat", written("turns"))


def read_chats(chats: DataFrame, template: Template = Template()) -> DataFrame:
    """Adds ``read``: the ``turns`` that the text of ``chat`` was written from, and all ``trained`` text."""
    controls = template.controls()

    def plain(text: str) -> str:
        return controls.sub(lambda found: found[0][0] + found[0][1:].replace("\\", "", 1), text)

    def read(chat: dict) -> dict:
        turns = []
        for piece in chat["text"].split(template.start)[1:]:
            role, _, text = piece.partition(template.message)
            turns.append({"role": plain(role), "text": plain(text.removesuffix(template.end))})
        trained = [plain(chat["text"][span["start"] : span["end"]]) for span in chat["loss"]]
        return {"turns": turns, "trained": "".join(trained)}

    @F.arrow_udf(READ)
    def read_back(chats: pa.Array) -> pa.Array:
        return _by_row(read, chats, ARROW_READ)

    return chats.withColumn("read", read_back("chat"))
