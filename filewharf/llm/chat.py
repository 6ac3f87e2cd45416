"""Format multimodal conversations whose turns contain text, image, audio and document parts.

Each turn is rendered as its role's opening marker, its parts in order, and the closing marker. An
attachment is replaced by a placeholder and recorded with its URI and expanded token count. In text
parts, any substring matching a marker or tokenizer special token is escaped with a backslash after its
first character. This prevents text from closing its turn or injecting an attachment or control token,
and lets the turns be parsed back losslessly.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filewharf.llm.tasks import Batches, chunk_by_size, map_partitions, iter_rows
from filewharf.llm.tokenizing import Encoder, broadcast_encoder, get_special_tokens

PART_SCHEMA = "type STRING, text STRING, uri STRING, width INT, height INT, duration_ms BIGINT, n_pages INT"
SEGMENT_SCHEMA = """
    conv_id BIGINT, from_turn BIGINT, segment INT, text STRING, n_tokens BIGINT,
    loss_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>,
    attachments ARRAY<STRUCT<type: STRING, uri: STRING, position: BIGINT, n_tokens: BIGINT>>"""
DIGEST_SCHEMA = """
    conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING,
    formatted_chars BIGINT, n_tokens BIGINT, n_attachments BIGINT"""

SEGMENT_TURNS = 1024
TRAINED_ROLE = "assistant"
ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    TRAINED_ROLE: ("<s>", "</s>"),
}
# For any other role, the role name is written between the first two markers.
FALLBACK_ROLE_MARKERS = ("[ROLE]", "[TURN]", "[/TURN]")
PLACEHOLDERS = {
    "image": "[IMAGE]",
    "audio": "[AUDIO]",
    "document": "[DOCUMENT]",
    "other": "[ATTACHMENT]",
}

_TURN_MARKERS = [
    marker
    for markers in (*ROLE_MARKERS.values(), FALLBACK_ROLE_MARKERS)
    for marker in markers
]
_TURN_MARKER = re.compile(f"({'|'.join(map(re.escape, _TURN_MARKERS))})")
_PLACEHOLDER = re.compile("|".join(map(re.escape, PLACEHOLDERS.values())))
_ROLE_BY_OPENING_MARKER = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}


class TemplateEscaper:
    """Reversibly escapes template control strings and any ``special_tokens`` of at least two characters."""

    def __init__(self, special_tokens: Iterable[str] = ()):
        controls = [
            control
            for control in (*_TURN_MARKERS, *PLACEHOLDERS.values(), *special_tokens)
            if len(control) > 1
        ]
        first_chars = re.escape("".join(sorted({control[0] for control in controls})))
        tail_pattern = "|".join(
            rf"(?<={re.escape(control[0])})\\*{re.escape(control[1:])}"
            for control in controls
        )
        self._needs_escape, self._escaped = (
            re.compile(f"([{first_chars}])(?={tail_pattern}){suffix}")
            for suffix in ("", r"\\")
        )

    def escape(self, text: str) -> str:
        return self._needs_escape.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1", text)


def text_parts(text: str | Column) -> Column:
    """Build the ``parts`` array for a text-only turn."""
    values = {"type": F.lit("text"), "text": F.coalesce(text, F.lit(""))}
    fields = StructType.fromDDL(PART_SCHEMA)
    return F.array(
        F.struct(
            *(
                values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                for f in fields
            )
        )
    )


@dataclass(frozen=True)
class AttachmentTokenCost:
    """Model-specific parameters that determine the token count of an attachment."""

    patch_pixels: int = 28
    audio_ms_per_token: int = 40
    tokens_per_page: int = 512


class TranscriptBuilder:
    """Accumulates formatted text, loss spans and attachments by visiting each turn's parts in order."""

    def __init__(self, token_cost: AttachmentTokenCost, escaper: TemplateEscaper):
        self.n_chars = 0
        self.pieces = []
        self.loss_spans = []
        self.attachments = []
        self._expansion = token_cost
        self._escaping = escaper
        self._pending = []
        self._is_trained = False

    def add_turn(self, role: str, parts: Iterable[dict | None]) -> None:
        opening, closing = ROLE_MARKERS.get(role, FALLBACK_ROLE_MARKERS[1:])
        self._is_trained = role == TRAINED_ROLE
        if role not in ROLE_MARKERS:
            self._control(FALLBACK_ROLE_MARKERS[0])
            self._pending.append(role)
        self._control(opening)
        for part in filter(None, parts):
            getattr(self, f"visit_{part['type'] or 'text'}", self.visit_other)(part)
        self._control(closing)

    def visit_text(self, part: dict) -> None:
        self._pending.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        patch_counts = (
            math.ceil((part[dim] or 0) / self._expansion.patch_pixels)
            for dim in ("width", "height")
        )
        self._attach("image", part, math.prod(patch_counts))

    def visit_audio(self, part: dict) -> None:
        self._attach(
            "audio",
            part,
            math.ceil((part["duration_ms"] or 0) / self._expansion.audio_ms_per_token),
        )

    def visit_document(self, part: dict) -> None:
        self._attach(
            "document", part, (part["n_pages"] or 0) * self._expansion.tokens_per_page
        )

    def visit_other(self, part: dict) -> None:
        self._attach("other", part, 1)

    def _attach(self, kind: str, part: dict, n_tokens: int) -> None:
        placeholder = PLACEHOLDERS[kind]
        n_tokens = max(n_tokens, 1)
        self._control(placeholder)
        self.attachments.append(
            (part["type"], part["uri"], self.n_chars - len(placeholder), n_tokens)
        )

    def _control(self, control: str) -> None:
        # Escape adjacent text parts together, since a marker could span the boundary between them.
        text = self._escaping.escape("".join(self._pending))
        if text and self._is_trained:
            self.loss_spans.append((self.n_chars, self.n_chars + len(text)))
        self._pending.clear()
        self.pieces += [text, control]
        self.n_chars += len(text) + len(control)


def _build_transcripts(
    turns: Iterator[tuple],
    builder_factory: Callable[[], TranscriptBuilder],
    segment_chars: int,
) -> Iterator[tuple]:
    for group_key, group_turns in groupby(turns, lambda turn: turn[:2]):
        transcript = builder_factory()
        segment_ids = count()
        for *_, role, parts in group_turns:
            if transcript.n_chars >= segment_chars:
                yield (*group_key, next(segment_ids)), transcript
                transcript = builder_factory()
            transcript.add_turn(role, parts or [])
        yield (*group_key, next(segment_ids)), transcript


def _build_segment_rows(
    transcripts: Iterator[tuple], encoder: Encoder
) -> Iterator[tuple]:
    for batch in chunk_by_size(transcripts, lambda entry: entry[1].n_chars):
        texts = ["".join(transcript.pieces) for _, transcript in batch]
        split_texts = list(map(_PLACEHOLDER.split, texts))
        encoded = encoder.encode(
            pa.array(chain.from_iterable(split_texts), pa.large_string())
        )
        for (key, transcript), text, fragments in zip(batch, texts, split_texts):
            n_tokens = sum(map(len, islice(encoded, len(fragments)))) + sum(
                n for *_, n in transcript.attachments
            )
            yield *key, text, n_tokens, transcript.loss_spans, transcript.attachments


def _segment_start_turn(segment_turns: int) -> Column:
    return F.col("turn") - F.pmod("turn", F.lit(segment_turns))


def find_split_conversations(
    turns: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Return the ``conv_id`` of each conversation that ``format_conversations`` may split across tasks."""
    partition_keys = turns.select(
        "conv_id", _segment_start_turn(segment_turns)
    ).distinct()
    return (
        partition_keys.groupBy("conv_id").count().filter("count > 1").select("conv_id")
    )


def format_conversations(
    turns: DataFrame,
    tokenizer_file: str,
    token_cost: AttachmentTokenCost = AttachmentTokenCost(),
    segment_turns: int = SEGMENT_TURNS,
    segment_chars: int = 1 << 18,
) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, parts), where ``parts`` is an array of ``PART_SCHEMA`` structs.

    Each output row has the formatted ``text``, the ``loss_spans`` of assistant text as code point offsets,
    the ``attachments``, and ``n_tokens``, the token count with attachments expanded. A row holds a whole
    conversation unless its turn numbers cross a multiple of ``segment_turns`` or it exceeds
    ``segment_chars``. In that case it is split at turn boundaries into segments ordered by ``from_turn``
    (nulls last) and ``segment``, which may be processed by several tasks.

    Turns are sorted by ``turn`` (nulls last), then by role and parts; duplicate rows are separate turns.
    A null role or text is treated as empty, null parts are skipped, and a null part type defaults to text.
    An attachment of unknown type or size counts as one token. Rows with a null ``conv_id`` form one
    conversation. Extra columns are dropped regardless of name, and empty input returns an empty result.
    """
    get_encoder = broadcast_encoder(turns.sparkSession, tokenizer_file)
    builder_factory = partial(
        TranscriptBuilder,
        token_cost,
        TemplateEscaper(get_special_tokens(tokenizer_file)),
    )

    def format_partition(batches: Batches) -> Iterator[tuple]:
        return _build_segment_rows(
            _build_transcripts(iter_rows(batches), builder_factory, segment_chars),
            get_encoder(),
        )

    from_turn = _segment_start_turn(segment_turns).alias("from_turn")
    sorted_turns = (
        turns.select(
            "conv_id",
            from_turn,
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            "parts",
        )
        .repartition("conv_id", "from_turn")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "parts")
    )
    return map_partitions(sorted_turns.drop("turn"), format_partition, SEGMENT_SCHEMA)


def parse_turns(text: str, escaper: TemplateEscaper) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped content of each turn in a formatted ``text``."""
    fragments = _TURN_MARKER.split(text)
    for before, marker, after in zip(fragments[::2], fragments[1::2], fragments[2::2]):
        if marker in _ROLE_BY_OPENING_MARKER:
            yield _ROLE_BY_OPENING_MARKER[marker], escaper.unescape(after)
        elif marker == FALLBACK_ROLE_MARKERS[1]:
            yield escaper.unescape(before), escaper.unescape(after)


def _digest_conversation(
    conv_id: int | None, segments: Iterable[tuple], escaper: TemplateEscaper
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = n_chars = n_tokens = n_attachments = 0
    for _, text, loss_spans, segment_tokens, segment_attachments in segments:
        for role, content in parse_turns(text, escaper):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in loss_spans:
            loss_text = escaper.unescape(text[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        n_chars = n_chars + len(text)
        n_tokens = n_tokens + segment_tokens
        n_attachments = n_attachments + segment_attachments
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        n_chars,
        n_tokens,
        n_attachments,
    )


def compute_conversation_digests(
    segments: DataFrame, tokenizer_file: str, gather: bool = True
) -> DataFrame:
    """Parse formatted conversations and return the totals and SHA-256 digests of each.

    ``turns_sha256`` hashes role, newline, content, newline for every turn, and ``loss_sha256`` hashes the
    unescaped text in the loss spans. SHA-256 is sequential, so all segments of a conversation are streamed
    through a single task in order. Pass ``gather=False`` to skip the shuffle when ``segments`` comes
    directly from ``format_conversations`` and ``find_split_conversations`` reports none of its conversations.
    """
    escaper = TemplateEscaper(get_special_tokens(tokenizer_file))

    def digest_partition(batches: Batches) -> Iterator[tuple]:
        return (
            _digest_conversation(*conversation, escaper)
            for conversation in groupby(iter_rows(batches), lambda row: row[0])
        )

    if gather:
        segments = segments.repartition("conv_id")
        segments = segments.sortWithinPartitions(
            "conv_id", F.asc_nulls_last("from_turn"), "segment"
        )
    digest_input = segments.select(
        "conv_id",
        "text",
        "loss_spans",
        "n_tokens",
        F.size("attachments").alias("n_attachments"),
    )
    return map_partitions(digest_input, digest_partition, DIGEST_SCHEMA)
