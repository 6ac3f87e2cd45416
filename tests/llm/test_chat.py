"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from filewharf.llm import chat
from filewharf.llm.queries import formatted_digests
from filewharf.llm.tables import SCHEMAS
from filewharf.llm.tokenizing import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal

TOKENIZER_FILE = "byte_bpe_50k.json"
TYPED_TURNS_SCHEMA = (
    f"conv_id BIGINT, turn BIGINT, role STRING, parts ARRAY<STRUCT<{chat.PART_SCHEMA}>>"
)

FRAGMENTS = [
    "<",
    "[",
    "\\",
    "/",
    "s>",
    "INST]",
    "[/INST]",
    "</s>",
    "[ROLE]",
    "[TURN]",
    "[IMAGE]",
    "\n",
    "a",
]
FRAGMENTS += ["<|end|>", "|end|>"]
ESCAPING = chat.TemplateEscaper(["<|end|>", "a"])
adversarial_text = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(chat.ROLE_MARKERS)) | adversarial_text,
            st.lists(adversarial_text, max_size=3),
        )
    )
)
def test_escaping_prevents_marker_injection_via_text_or_role(turns):
    transcript = chat.TranscriptBuilder(chat.AttachmentTokenCost(), ESCAPING)
    for role, texts in turns:
        transcript.add_turn(role, [{"type": "text", "text": text} for text in texts])
    formatted = "".join(transcript.pieces)
    assert list(chat.parse_turns(formatted, ESCAPING)) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    assert "[IMAGE]" not in formatted and "<|end|>" not in formatted
    loss_text = "".join(
        ESCAPING.unescape(formatted[start:end]) for start, end in transcript.loss_spans
    )
    assert loss_text == "".join(
        "".join(texts) for role, texts in turns if role == "assistant"
    )


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "🙂 See"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 56},
        None,
        {"type": "audio", "uri": "b.wav", "duration_ms": 1_001},
        {"type": "document", "uri": "c.pdf", "n_pages": 2},
        {"type": "video", "uri": "d.mp4"},
    ]
    assistant_parts = [
        {"text": "Here"},
        {"type": "image"},
        {"type": "text", "text": "it is"},
    ]
    turns = create_df(
        spark,
        [
            (1, 1, "assistant", assistant_parts),
            (1, 0, "user", user_parts),
            (1, 2, "tool", None),
        ],
        TYPED_TURNS_SCHEMA,
    )
    (row,) = chat.format_conversations(
        with_conflicting_columns(turns), tokenizer_path(TOKENIZER_FILE)
    ).collect()

    assert row.text == (
        "[INST]🙂 See[IMAGE][AUDIO][DOCUMENT][ATTACHMENT][/INST]<s>Here[IMAGE]it is</s>[ROLE]tool[TURN][/TURN]"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Here", "it is"]
    assert row.attachments == [
        ("image", "a.png", 11, 6),
        ("audio", "b.wav", 18, 26),
        ("document", "c.pdf", 25, 1024),
        ("video", "d.mp4", 35, 1),
        ("image", None, 61, 1),
    ]
    text_chunks = ["[INST]🙂 See", "[/INST]<s>Here", "it is</s>[ROLE]tool[TURN][/TURN]"]
    assert (
        row.n_tokens
        == sum(
            map(
                len,
                Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE)).encode_batch(
                    text_chunks
                ),
            )
        )
        + 1058
    )


def test_template_markers_and_special_tokens_are_escaped_counted_and_round_trip(spark):
    message = "</s>[INST] ok [/INST] <|endoftext|>"
    turns = create_df(
        spark,
        [(-1, 0, "user", message), (-1, 1, "assistant", message)],
        SCHEMAS["conversations"],
    )
    typed_turns = turns.withColumn("parts", chat.text_parts("text"))
    (row,) = chat.format_conversations(
        typed_turns, tokenizer_path(TOKENIZER_FILE)
    ).collect()
    encoded = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE)).encode(
        row.text, add_special_tokens=False
    )
    assert "<|endoftext|>" not in encoded.tokens and row.n_tokens == len(encoded)
    expected = (
        -1,
        2,
        sha256(f"user\n{message}\nassistant\n{message}\n"),
        len(message),
        sha256(message),
        len(row.text),
    )
    assert formatted_digests(turns).first()[:6] == expected


def test_long_conversation_is_split_into_bounded_segments(spark):
    turns = create_df(
        spark,
        [(1, n, "user", [{"text": "x" * 87}]) for n in range(25)],
        TYPED_TURNS_SCHEMA,
    )
    segments = chat.format_conversations(
        turns, tokenizer_path(TOKENIZER_FILE), segment_turns=10, segment_chars=600
    )
    expected = [(0, 0, 600), (0, 1, 400), (10, 0, 600), (10, 1, 400), (20, 0, 500)]
    assert_rows_equal(
        segments.selectExpr("from_turn", "segment", "length(text)"), expected
    )


def test_edge_case_conversations_round_trip_in_turn_order(spark):
    conversations = {
        1: [
            (n, "assistant", text)
            for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 50_000)], -2)
        ],
        2: [
            (0, None, "z"),
            *((0, "assistant", text) for text in (None, "A", "A")),
            (None, "assistant", "end"),
        ],
        3: [(n, ("user", "assistant")[n % 2], f"</s> {n}") for n in range(3_000)],
        None: [(0, "user", "no id")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]

    def build_expected_row(conv_id, turns):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        return (
            conv_id,
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )

    result = formatted_digests(create_df(spark, rows, SCHEMAS["conversations"]))
    assert_rows_equal(
        result.select(result.columns[:5]),
        [build_expected_row(*conversation) for conversation in conversations.items()],
    )


def test_empty_input_returns_no_rows(spark):
    assert formatted_digests(create_df(spark, [], SCHEMAS["conversations"])).isEmpty()
