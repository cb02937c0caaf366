"""Chat records of many layouts, and texts with control strings; all conversations are made up for the tests."""

import hashlib
import json
import random

from pyspark.sql import functions as F

from linkgraph.llm.chats import canonical_turns, conversation_digests, escape, format_turns, read_turns, unescape

RECORDS = [
    {"role": "user", "text": "Hi", "lang": "en"},
    {"role": "tool", "content": {"ok": True}},
    {"messages": [{"role": "user", "content": "Hi"}, {"role": "assistant", "content": None}], "id": 5},
    {"messages": [{"role": "user", "content": [{"type": "text", "text": "A"}, {"type": "text", "text": "B"}]}]},
    {"conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Yes"}]},
    {"system": "Be brief", "conversations": [{"from": "human", "value": "Hi"}]},
    {"instruction": "Add", "input": "", "output": "3"},
    {"instruction": "Add", "input": "1 2", "output": "3"},
    {"question": "Why?", "answer": "So."},
]
# The second record's content is an object, whose fields no layout names.
TURNS = [
    [("user", "Hi")], None, [("user", "Hi"), ("assistant", "")], [("user", "A\n\nB")],
    [("user", "Hi"), ("assistant", "Yes")], [("system", "Be brief"), ("user", "Hi")],
    [("user", "Add"), ("assistant", "3")], [("user", "Add\n\n1 2"), ("assistant", "3")], [("user", "Why?"), ("assistant", "So.")],
]


def test_layouts_are_recognised(spark):
    unknown = ['{"title": "none"}', "[1, 2]", "no json", None, '{"messages": []}', '"text"']
    table = spark.createDataFrame([(i, 0, record) for i, record in enumerate([*map(json.dumps, RECORDS), *unknown])], "id long, position int, record string")
    found = {}
    for row in canonical_turns(table).orderBy("id", "place").collect():
        found.setdefault(row["id"], []).append((row["role"], row["text"]) if row["layout"] else None)
    assert [found[i] if found[i] != [None] else None for i in range(len(RECORDS))] == TURNS
    assert all(found[len(RECORDS) + i] == [None] for i in range(len(unknown)))


def test_conversations_are_read_back(spark):
    draw = random.Random(4)
    parts = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "\\", "<", "[", "\n", "|>", "n", "é", "𝄞", "", "user"]
    turns = {}
    for conversation in range(60):
        for turn in range(draw.choice([1, 2, 5, 300]) if conversation else 3000):
            role = draw.choice(["user", "assistant", "assistant", None, "".join(draw.choices(parts, k=3))])
            turns[conversation, turn] = role, draw.choice([None, "".join(draw.choices(parts, k=draw.randint(0, 9)))])
    rows = spark.createDataFrame([(*key, *value) for key, value in turns.items()], "id long, position long, role string, text string").repartition(7)
    records = rows.select("id", "position", F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"}).alias("record"))
    formatted = format_turns(canonical_turns(records))
    assert formatted.where(r"formatted rlike '^<.im_start.>[^\n]*\n(?s:.*)<.im_end.>\n$'").count() == len(turns)
    assert formatted.where("instr(substring(formatted, 2), '<|im_start|>') > 0 or instr(formatted, '[INST]') > 0").isEmpty()
    found = {row["id"]: row for row in conversation_digests(formatted).collect()}
    for conversation in range(60):
        said = [(role or "", text or "") for (key, _), (role, text) in turns.items() if key == conversation]
        learned = "".join(text for role, text in said if role == "assistant")
        row = found[conversation]
        assert (row["n_turns"], row["loss_chars"]) == (len(said), len(learned))
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in said).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert conversation_digests(format_turns(canonical_turns(records.limit(0)))).count() == 0
    assert read_turns(formatted).where("role = 'assistant' and learned <> text or role <> 'assistant' and learned <> ''").isEmpty()


def test_escaping_is_reversible(spark):
    texts = spark.createDataFrame([("</s>",), ("<\\/s>",), ("<\\\\|x|> <|x|>",), ("<<s>>",), ("[[INST]",), ("a < b",)], "text string")
    row = texts.select(escape(F.col("text")).alias("safe"), "text").select("safe", "text", unescape(F.col("safe")).alias("back")).collect()
    assert [r["back"] for r in row] == [r["text"] for r in row]
    assert row[0]["safe"] == "<\\/s>" and row[5]["safe"] == "a < b"
