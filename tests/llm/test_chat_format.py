"""Chat records of every layout, formatted and read back. All turns are made up for these tests."""

import json
import random

from velotrail.llm.chat_format import LAYOUTS, Layout, Reader, Template, Turn, format_chats, read_back


def test_any_text_comes_back():
    template, draw = Template(), random.Random(2)
    parts = [*template.control, "\\", "\n", "<", "<|im_", "end|>", "[", "/INST]", "<\\s>", "x", "é🙂"]
    for _ in range(3000):
        role, text = ("".join(draw.choices(parts, k=draw.randrange(8))) for _ in range(2))
        turn, start, length = template.write(role, text)
        assert template.read(turn) == (role, text) and template.unescape(turn[start:start + length]) == text
        inside = turn[len(template.start):-len(template.end)]
        assert not any(c in inside for c in template.control)


def test_layouts_give_the_same_turns():
    asked, told = "What is it?", "A test.\nNothing more."
    records = [
        {"prompt": asked, "completion": told}, {"completion": told, "id": 7, "prompt": asked}, {"instruction": asked, "output": told, "meta": {"source": "x"}},
        {"messages": [{"role": "user", "content": asked}, {"role": "assistant", "content": told}]},
        {"conversations": [{"from": "human", "value": asked}, {"from": "gpt", "value": told}]},
        {"messages": [{"author": {"role": "user"}, "content": {"text": asked}}, {"author": {"role": "assistant"}, "content": {"text": told}}]},
    ]
    reader = Reader()
    assert all(reader.turns(json.dumps(r)) == [("user", asked), ("assistant", told)] for r in records)
    assert reader.turns(json.dumps({"instruction": asked, "input": "this", "output": None})) == [("user", asked), ("user", "this"), ("assistant", "")]
    assert all(reader.turns(r) is None for r in (None, "", "[1]", "{", '{"prompt": "a", "role": "b"}', '{"title": "a"}'))
    fingerprints = [f for layout in LAYOUTS for f in layout.fingerprints()]
    assert len(fingerprints) == len(set(fingerprints))
    own = Reader([Layout((Turn("question", "user"), Turn("answers[].text", "assistant")))])
    assert own.turns(json.dumps({"question": asked, "answers": [{"text": "a"}, {"text": "b"}]})) == [("user", asked), ("assistant", "a"), ("assistant", "b")]


def test_conversations(spark):
    """A missing position comes last, an unreadable record adds nothing, repeated rows count, and a column has the name of a result."""
    message = lambda role, text: json.dumps({"role": role, "text": text})
    long = "word </s> " * 50_000
    rows = [(1, 1, message("assistant", "two")), (1, 0, message("user", "one")), (1, None, message("assistant", long)), (1, 2, "{broken"), (2, 0, None),
            (3, 0, message(None, None)), (4, 0, message("user", "again")), (4, 0, message("user", "again"))]
    records = spark.createDataFrame([(*r, "kept") for r in rows], "conv_id long, pos long, record string, formatted string").repartition(3)
    formatted = format_chats(records)
    got = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in read_back(formatted).collect()}
    assert got == {1: (3, 3 + len(long)), 2: (0, 0), 3: (1, 0), 4: (2, 0)}
    assert formatted.filter("formatted is null").count() == 2
    assert read_back(format_chats(records.limit(0))).count() == 0
