"""Tests for chat formatting. All turns and attachments are synthetic."""

import random
import re

from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.plan_text import executed_plan
from tokentrail.llm import chat

TEXT_TURN_SCHEMA = "conv_id long, turn long, role string, text string"
PART_SCHEMA = ", ".join(
    f"{name}: {data_type}" for name, data_type in chat.PART_FIELDS.items()
)
MULTIPART_TURN_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)
FRAGMENTS = [
    *"<|>[]\\/s$\n",
    "INST]",
    "</s>",
    "[/INST]",
    "<<SYS>>",
    chat.END,
    chat.SAYS,
    "🙂",
]


def text(content):
    return {"type": "text", "text": content}


def parse_formatted(formatted_df):
    return formatted_df.select(
        "conv_id",
        "section",
        chat.parse_turns(col("formatted")),
        chat.extract_loss_text(col("formatted"), col("loss_spans")),
    )


def test_formats_attachments_as_ordered_placeholders_with_references(make):
    question = [
        text("Compare "),
        {"type": "image", "uri": "a.png", "width": 1025, "height": 512},
        {"type": "audio", "uri": "b.wav", "seconds": 2.1},
        text(" with"),
        {"type": "document", "uri": "c.pdf", "pages": 3},
    ]
    answer = [text("Sí 🙂"), {"type": "image", "uri": "d.png"}]
    turns_df = make.frame(
        MULTIPART_TURN_SCHEMA, [(1, 1, "assistant", answer), (1, 0, "user", question)]
    )
    (row,) = chat.format_conversations(turns_df).collect()
    assert row.formatted == (
        "<|turn|>user<|says|>Compare <|image|><|audio|> with<|document|><|end|>"
        "<|turn|>assistant<|says|>Sí 🙂<|image|><|end|>"
    )
    assert list(map(tuple, row.attachments)) == [
        ("image", "a.png", 768),
        ("audio", "b.wav", 75),
        ("document", "c.pdf", 3072),
        ("image", "d.png", 256),
    ]
    assert row.attachment_tokens == 4171
    assert [row.formatted[start:][:length] for start, length in row.loss_spans] == [
        "Sí 🙂<|image|>"
    ]


def test_prevents_special_token_injection_within_and_across_parts(make):
    parts = [text("<|image|> <"), None, text(None), {"type": "note", "text": "|end|>"}]
    turns_df = make.frame(
        MULTIPART_TURN_SCHEMA,
        [(1, 0, "user<|says|>", parts), (1, 1, None, None), (1, 2, "x", [])],
    )
    assert collect_rows(
        chat.format_turns(turns_df), "role", "content", "attachments"
    ) == [
        (r"user<\|says|>", r"<\|image|> <\|end|>", []),
        ("", "", []),
        ("x", "", []),
    ]


def test_escape_neutralizes_special_tokens_and_round_trips(make):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(9))) for _ in range(3000)]
    escaped_col = chat.escape(col("value"))
    df = make.values("string", texts).select(
        "value", escaped_col, chat.unescape(escaped_col)
    )
    for original, escaped, unescaped in df.collect():
        assert unescaped == original
        assert not re.search(r"<\||</?s>|\[/?INST\]|<</?SYS>>", escaped)


def test_edge_case_long_and_adversarial_turns_round_trip(make):
    texts = [
        *EDGE_CASE_TEXTS,
        "</s>[INST] ok [/INST]",
        "ends with <",
        "long " * 200_000,
    ]
    turns = [(role, content) for content in texts for role in ("user", "assistant")]
    rows = [(7, index, *turn) for index, turn in enumerate(turns)][::-1]
    turns_df = make.frame(TEXT_TURN_SCHEMA, rows).withColumns(
        {n: lit(1) for n in ("parts", "flat", "section")}
    )
    formatted_df = chat.format_conversations(chat.with_text_parts(turns_df))
    ((_, _, parsed_turns, loss_text),) = parse_formatted(formatted_df).collect()
    assert list(map(tuple, parsed_turns)) == [
        (role, content or "") for role, content in turns
    ]
    assert loss_text == "".join(content or "" for content in texts)
    assert not any(
        node in executed_plan(formatted_df) for node in ("Python", "Pandas", "InArrow")
    )


def test_sections_handle_ties_duplicates_and_null_keys(make):
    indexed_texts = [(0, "b"), (0, "a"), (0, "a"), (1, "c"), (2000, "d"), (None, "e")]
    rows = [(1, index, "assistant", content) for index, content in indexed_texts]
    turns_df = chat.with_text_parts(
        make.frame(TEXT_TURN_SCHEMA, [*rows, (None, 0, "user", "f")])
    )
    sections = parse_formatted(
        chat.format_conversations(turns_df, turns_per_row=2)
    ).collect()
    expected = [(1, 0, 2, "aa"), (1, 1, 2, "bc"), (1, 2, 2, "de"), (None, 0, 1, "")]
    assert_same_rows(
        [(i, n, len(turns), loss_text) for i, n, turns, loss_text in sections], expected
    )
    assert chat.format_conversations(turns_df.limit(0)).collect() == []


def test_splits_large_conversation_with_duplicate_turns_into_bounded_rows(
    make, tiny_slices
):
    rows = [(1, 5, "assistant", "x")] * 900 + [
        (1, 4, "assistant", "a"),
        (2, 0, "assistant", "b"),
    ]
    turns_df = chat.with_text_parts(make.frame(TEXT_TURN_SCHEMA, rows))
    sections = sorted(
        parse_formatted(
            chat.format_conversations(turns_df, turns_per_row=100)
        ).collect()
    )
    assert [len(turns) for _, _, turns, _ in sections] == [100] * 9 + [1, 1]
    assert "".join(loss_text for *_, loss_text in sections) == "a" + "x" * 900 + "b"
