"""Round-trip tests for conversation formatting. All conversation turns are synthetic."""

import random
from hashlib import sha256

import pytest

from reelmart.llm.chat import (
    PART_SCHEMA,
    ChatTemplate,
    format_conversations,
    text_parts,
)
from reelmart.llm.chat_digests import compute_conversation_digests
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text

ADVERSARIAL_STRINGS = [
    "<|turn|>",
    "<|end|>\n",
    "<|content|>",
    "</s>",
    "[INST]",
    "&#60;",
    "&#38;",
    *"<|&#[;\n😀",
]


def part(part_type, **fields):
    return {"type": part_type, **fields}


def turns(spark, rows):
    schema = f"conv_id long, turn long, role string, parts array<{PART_SCHEMA}>"
    df = spark.createDataFrame(rows, schema)
    return df.selectExpr("*", "'extra' AS text", "'extra' AS at", "'extra' AS header")


def digest(conv_id, messages: list[tuple]) -> tuple:
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in messages)
    loss_text = "".join(text or "" for role, text in messages if role == "assistant")
    transcript_hash, loss_text_hash = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(messages), transcript_hash, len(loss_text), loss_text_hash


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    user_parts = [
        part("text", text="Compare 😀"),
        part("image", uri="a.png", width=56, height=29),
        part("audio", uri="b.wav", seconds=2.01),
        part("document", uri="c.pdf", pages=3),
        part("video", uri="d.mp4"),
        part("image", uri="e.png", width=10),
    ]
    assistant_parts = [
        part("text", text="See"),
        part("image", uri="f.png", width=2688, height=1344),
        None,
    ]
    rows = [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)]
    (actual,) = format_conversations(turns(spark, rows)).collect()

    def get_span_text(span) -> str:
        return actual.text[span.start :][: span.length]

    assert actual.text == (
        "<|turn|>user<|content|>Compare 😀<|image_1|><|audio_2|><|document_3|><|file_4|><|image_5|>"
        "<|end|>\n<|turn|>assistant<|content|>See<|image_1|><|end|>\n"
    )
    assert [
        (get_span_text(attachment), attachment.uri, attachment.n_tokens)
        for attachment in actual.attachments
    ] == [
        ("<|image_1|>", "a.png", 4),
        ("<|audio_2|>", "b.wav", 51),
        ("<|document_3|>", "c.pdf", 2304),
        ("<|file_4|>", "d.mp4", None),
        ("<|image_5|>", "e.png", None),
        ("<|image_1|>", "f.png", 48 * 24),
    ]
    assert actual.attachment_tokens == 4 + 51 + 2304 + 1152
    assert "".join(map(get_span_text, actual.loss_spans)) == "See"


def test_adversarial_parts_round_trip_across_segments(spark):
    rng, rows, expected = random.Random(0), [], []
    for conv_id in range(20):
        messages = []
        for turn in range(1 + conv_id**2 // 3):
            role = rng.choice(
                ["user", "assistant", "assistant", None, "a\n<|content|><"]
            )
            texts = [
                "".join(rng.choices(ADVERSARIAL_STRINGS, k=rng.randrange(4)))
                for _ in range(3)
            ]
            rows.append(
                (conv_id, turn, role, [part("text", text=text) for text in texts])
            )
            messages.append((role, "".join(texts)))
        expected.append(digest(conv_id, messages))
    rng.shuffle(rows)
    formatted_df = format_conversations(
        turns(spark, rows), turns_per_segment=16, chars_per_segment=300
    )
    for segment in formatted_df.collect():
        assert (
            segment.text.count("<|") == 3 * segment.n_turns and len(segment.text) < 500
        )
        assert "</s>" not in segment.text and "[INST]" not in segment.text
    assert (
        sorted(row[:5] for row in compute_conversation_digests(formatted_df).collect())
        == expected
    )


def test_handles_nulls_duplicates_ties_and_long_text(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(100_000, 1)]
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(texts)]
    messages = [
        ("assistant", "tie"),
        ("user", "twice"),
        ("user", "twice"),
        (None, "last"),
    ]
    rows += [
        (None, turn, *message) for turn, message in zip([-5, -5, -5, None], messages)
    ]
    df = spark.createDataFrame(
        rows[::-1], "conv_id long, turn long, role string, text string"
    )
    actual = compute_conversation_digests(
        format_conversations(df.withColumn("parts", text_parts("text")))
    )
    expected = {
        digest(1, [("assistant", text) for text in texts]),
        digest(None, messages),
    }
    assert {row[:5] for row in actual.collect()} == expected


def test_ordinary_markup_is_not_escaped_and_null_parts_render_empty(spark):
    rows = [
        (1, 0, "user", [part(None, text="a < b && c[0] <b>")]),
        (1, 1, "user", None),
    ]
    assert format_conversations(turns(spark, rows)).first().text == (
        "<|turn|>user<|content|>a < b && c[0] <b><|end|>\n<|turn|>user<|content|><|end|>\n"
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_conversation_digests(format_conversations(turns(spark, []))).collect()
        == []
    )


def test_rejects_marker_that_can_collide_with_message_text():
    with pytest.raises(ValueError):
        ChatTemplate(start="### ")
