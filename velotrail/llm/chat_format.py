"""Chat data of many layouts as training text, with the parts a model is to learn.

Records come as JSON, laid out by whoever collected them: a prompt and its completion, an
instruction and its output, a list of messages. The nested paths of a record's fields are
hashed, and this fingerprint selects the declarative mapping that turns the record into
canonical turns (role and text).

A template then writes each turn between marks. Strings that a tokenizer could take for
marks are escaped wherever a text holds them, so a text can neither end its turn nor start
another one, and reading back gives the text as it was. Only what an assistant says is
under the loss mask.

One row is one turn: a conversation is its rows' texts one after the other, so a
conversation of any length is never held whole.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain, combinations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.llm.storage import small_batches

LEARNED = "assistant"
OTHER_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Turn:
    """A turn whose text is the field ``text``; who speaks is fixed (``role``), or the field ``role_at``.

    Fields of nested objects are joined by dots, and ``[]`` stands for every element of a list.
    """

    text: str
    role: str | None = None
    role_at: str | None = None


@dataclass(frozen=True)
class Layout:
    """Turns in order; fields in ``optional`` may be missing and then give no turn."""

    turns: tuple[Turn, ...]
    optional: tuple[str, ...] = ()

    def fields(self) -> list[str]:
        return [f for t in self.turns for f in (t.text, t.role_at) if f]

    def fingerprints(self) -> Iterator[int]:
        """One for every choice of optional fields."""
        needed = set(self.fields()) - set(self.optional)
        for chosen in chain.from_iterable(combinations(self.optional, n) for n in range(len(self.optional) + 1)):
            yield fingerprint(needed | set(chosen))


LAYOUTS = (
    Layout((Turn("system", "system"), Turn("prompt", "user"), Turn("completion", "assistant")), optional=("system",)),
    Layout((Turn("system", "system"), Turn("prompt", "user"), Turn("response", "assistant")), optional=("system",)),
    Layout((Turn("system", "system"), Turn("instruction", "user"), Turn("input", "user"), Turn("output", "assistant")), optional=("system", "input")),
    Layout((Turn("text", role_at="role"),)),
    Layout((Turn("content", role_at="role"),)),
    Layout((Turn("messages[].content", role_at="messages[].role"),)),
    Layout((Turn("conversations[].value", role_at="conversations[].from"),)),
    Layout((Turn("messages[].content.text", role_at="messages[].author.role"),)),
)


def fingerprint(paths: set[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(sorted(paths)))


def paths_of(value, at: str = "") -> Iterator[str]:
    """The nested paths of all fields that hold a text, number or null."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from paths_of(inner, f"{at}.{name}" if at else name)
    elif isinstance(value, list):
        for inner in value:
            yield from paths_of(inner, f"{at}[]")
    else:
        yield at


def _values(record, path: str) -> list:
    """What stands at ``path``, an entry for each list element."""
    found = [record]
    for name in re.findall(r"\[\]|[^.\[\]]+", path):
        found = [x for v in found for x in (v or [])] if name == "[]" else [v.get(name) if isinstance(v, dict) else None for v in found]
    return found


class Reader:
    """Canonical turns of records, by the fingerprints of ``layouts``. Fields that no layout names don't count."""

    def __init__(self, layouts: Sequence[Layout] = LAYOUTS):
        self.known = {f for layout in layouts for f in layout.fields()}
        self.layouts = {f: layout for layout in layouts for f in layout.fingerprints()}

    def turns(self, record: str | None) -> list[tuple[str, str]] | None:
        """(role, text) in order; None if the record is no JSON object or of no known layout."""
        try:
            value = json.loads(record or "")
        except ValueError:
            return None
        present = self.known.intersection(paths_of(value)) if isinstance(value, dict) else set()
        if (layout := self.layouts.get(fingerprint(present))) is None:
            return None
        out = []
        for turn in layout.turns:
            if turn.text in present:
                texts = _values(value, turn.text)
                roles = _values(value, turn.role_at) if turn.role_at else [turn.role] * len(texts)
                out += [(OTHER_NAMES.get(r, r) if isinstance(r, str) else "", t if isinstance(t, str) else "" if t is None else json.dumps(t)) for r, t in zip(roles, texts)]
        return out


@dataclass(frozen=True)
class Template:
    """Marks around a turn: ``start``, the role, a line break, the text, ``end``. ``control`` has all strings that tokenizers may treat as marks."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    control: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "<unk>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    def escape(self, text: str) -> str:
        """``text`` with one more backslash after the first character of every control string, escaped ones included."""
        return _escapes(self)[0].sub(lambda m: m[0][0] + "\\" + m[0][1:], text)

    def unescape(self, text: str) -> str:
        return _escapes(self)[1].sub(lambda m: m[0][0] + m[0][2:], text)

    def write(self, role: str, text: str) -> tuple[str, int, int]:
        """A turn, and where in it the text begins and how long it is, in characters."""
        head = self.start + self.escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        body = self.escape(text)
        return head + body + self.end, len(head), len(body)

    def read(self, turn: str) -> tuple[str, str]:
        """Role and text of a turn that ``write`` made."""
        role, text = turn[len(self.start):len(turn) - len(self.end)].split("\n", 1)
        return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], self.unescape(role)), self.unescape(text)


@cache
def _escapes(template: Template) -> tuple[re.Pattern, ...]:
    """Control strings with any number of backslashes after the first character, and with at least one."""
    return tuple(re.compile("|".join(re.escape(c[0]) + number + re.escape(c[1:]) for c in template.control)) for number in (r"\\*", r"\\+"))


FORMATTED = pa.schema([("id", pa.int64()), ("pos", pa.int64()), ("part", pa.int64()), ("formatted", pa.string()), ("loss_start", pa.int64()), ("loss_chars", pa.int64())])


def format_chats(records: DataFrame, template: Template = Template(), layouts: Sequence[Layout] = LAYOUTS,
                 id_col: str = "conv_id", pos_col: str = "pos", record_col: str = "record") -> DataFrame:
    """One row per turn: ``id_col``, ``pos_col``, ``part`` (the turn within its record), ``formatted``, ``loss_start``, ``loss_chars``.

    A conversation's training text is its ``formatted`` in order of ``pos_col`` and ``part``.
    The characters from ``loss_start`` on, ``loss_chars`` of them, are to be learned; other
    roles than the assistant's have null and 0. A null text is an empty one, a null role an
    empty name. Records that are null, no JSON object or of an unknown layout give one row
    with ``formatted`` null. An empty table gives an empty result; other columns are not read.
    """
    small_batches(records)
    reader = Reader(layouts)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for name, pos, record in zip(*(c.to_pylist() for c in batch.columns)):
                turns = reader.turns(record)
                out += [(name, pos, 0, None, None, 0)] if turns is None else []
                for part, (role, text) in enumerate(turns or []):
                    formatted, start, length = template.write(role, text)
                    out.append((name, pos, part, formatted, *((start, length) if role == LEARNED else (None, 0))))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out) if out else [[]] * 6, FORMATTED)], schema=FORMATTED)

    picked = records.select(F.col(id_col).cast("long").alias("id"), F.col(pos_col).cast("long").alias("pos"), F.col(record_col).alias("record"))
    return picked.mapInArrow(rows, "id long, pos long, part long, formatted string, loss_start long, loss_chars long").withColumnsRenamed({"id": id_col, "pos": pos_col})


def read_back(formatted: DataFrame, template: Template = Template(), id_col: str = "conv_id", pos_col: str = "pos") -> DataFrame:
    """One row per conversation of ``format_chats``: what its text holds, as digests.

    ``turns_sha256`` is taken over the role, a line break, the text and a line break of each
    turn; ``loss_sha256`` over the text under the loss mask, of ``loss_chars`` characters
    before escaping. A conversation passes through in order, turn by turn; rows without text
    count as no turn.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sums, turns, learned = None, None, None, None

        def settled() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"id": now, "n_turns": sums[0], "turns_sha256": turns.hexdigest(), "loss_chars": sums[1], "loss_sha256": learned.hexdigest(), "formatted_chars": sums[2]}])

        for batch in batches:
            for name, text, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                if sums is None or name != now:
                    if sums is not None:
                        yield settled()
                    now, sums, turns, learned = name, [0, 0, 0], hashlib.sha256(), hashlib.sha256()
                if text is None:
                    continue
                role, said = template.read(text)
                turns.update(f"{role}\n{said}\n".encode())
                masked = "" if start is None else template.unescape(text[start:start + length])
                learned.update(masked.encode())
                sums = [sums[0] + 1, sums[1] + len(masked), sums[2] + len(text)]
        if sums is not None:
            yield settled()

    ordered = formatted.repartition(id_col).sortWithinPartitions(id_col, F.col(pos_col).asc_nulls_last(), "part", "formatted")
    return ordered.select(id_col, "formatted", "loss_start", "loss_chars").mapInArrow(
        rows, "id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long").withColumnRenamed("id", id_col)
