"""Chat formatting for training data, with text, images, audio and documents as typed content parts.

Each turn is rendered as its role's opening marker, its parts in order, and a closing marker. Text is escaped so that
it cannot be parsed as a marker. Non-text parts are rendered as placeholders and recorded with the number of tokens
that the model's encoder will expand them to.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Opening and closing markers by role. Other roles open with their name between ROLE_MARKERS and close with OTHER_END.
TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE_MARKERS, OTHER_END = ("[ROLE]", "[/ROLE]"), "[/TURN]"
PLACEHOLDERS = {"image": "[IMAGE]", "audio": "[AUDIO]", "document": "[DOCUMENT]"}
CONTROL_STRINGS = (
    "<s>",
    *sum(TURN_MARKERS.values(), ()),
    *ROLE_MARKERS,
    OTHER_END,
    *PLACEHOLDERS.values(),
)

TURNS_PER_ROW = 1024

_OUTPUT_BATCH_ROWS = 256
_FORMATTED_SCHEMA = """section bigint, piece int, n_turns bigint, formatted string,
    loss_spans array<struct<start bigint, end bigint>>,
    attachments array<struct<type string, uri string, start bigint, n_tokens bigint>>, attachment_tokens bigint"""

_ESCAPE_PATTERN = re.compile("|".join(map(re.escape, ("\\", *CONTROL_STRINGS))))
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class AttachmentTokenConfig:
    """Token count settings for attachments. ``unsized_tokens`` applies when the size is unknown or not positive."""

    patch_pixels: int = 28
    tokens_per_second: float = 25
    tokens_per_page: int = 1024
    unsized_tokens: int = 256


def format_conversations(
    turns: DataFrame,
    parts: Column | None = None,
    token_config: AttachmentTokenConfig = AttachmentTokenConfig(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Format conversations from rows of ``conv_id``, ``turn`` and ``role``. Other columns are dropped.

    ``parts`` is an array of structs with a ``type`` and any of ``text``, ``uri``, ``width``, ``height``, ``seconds``
    and ``pages``; it defaults to the ``text`` column as a single part. A missing type is treated as text and an
    unknown type as a document. Null roles, texts and parts are treated as empty. Turns are sorted by ``turn`` (nulls
    last), then by role and content. Duplicate rows are kept, and all rows with a null ``conv_id`` form one
    conversation. Text is never truncated, and empty input produces empty output.

    Each output row has ``conv_id``, ``n_turns``, the ``formatted`` text, the ``loss_spans`` covering assistant
    text, the ``attachments`` in placeholder order, and their total ``attachment_tokens``. Offsets are in code points
    and ends are exclusive. A row holds at most ``turns_per_row`` turns: conversations are partitioned by ``section``,
    a range of that many turn numbers, and a section with duplicate turn numbers may span several rows, numbered by
    ``piece``. Concatenate the rows in ``section``, ``piece`` order to reconstruct the full conversation.
    """
    if parts is None:
        parts = F.array(F.struct(F.make_valid_utf8("text").alias("text")))
    role = F.coalesce("role", F.lit("")).alias("role")
    turns = turns.select(
        "conv_id",
        section(turns_per_row).alias("section"),
        "turn",
        role,
        parts.alias("parts"),
    )
    schema = StructType(
        [turns.schema["conv_id"], *StructType.fromDDL(_FORMATTED_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def format_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (conv_id, section_id), section_rows in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            for piece, piece_rows in enumerate(_batched(section_rows, turns_per_row)):
                formatter = TurnFormatter(token_config)
                for row in piece_rows:
                    formatter.add_turn(row["role"], parse_parts(row["parts"]))
                yield {
                    "conv_id": conv_id,
                    "section": section_id,
                    "piece": piece,
                } | formatter.result()

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(rows, arrow_schema)
            for rows in _batched(format_pieces(batches), _OUTPUT_BATCH_ROWS)
        )

    sort_cols = ("conv_id", "section", F.asc_nulls_last("turn"), "role", "parts")
    return (
        turns.repartition("conv_id", "section")
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(format_partition, schema)
    )


def section(turns_per_row: int = TURNS_PER_ROW) -> Column:
    """Return the section number for a row's ``turn``. Null turns go at the end of section 0."""
    return F.coalesce(F.floor(F.col("turn") / turns_per_row), F.lit(0))


def escape(text: str) -> str:
    """Insert a backslash after the first character of each control string, and double existing backslashes."""
    return _ESCAPE_PATTERN.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    """Remove the backslashes added by ``escape``."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped content of each turn in a formatted text. Placeholders are left in the content."""
    position = 0

    def read_until(marker: str) -> str:
        nonlocal position
        start, end = position, formatted.index(marker, position)
        position = end + len(marker)
        return unescape(formatted[start:end])

    while position < len(formatted):
        for role, (opening, closing) in TURN_MARKERS.items():
            if formatted.startswith(opening, position):
                read_until(opening)
                yield role, read_until(closing)
                break
        else:
            read_until(ROLE_MARKERS[0])
            yield read_until(ROLE_MARKERS[1]), read_until(OTHER_END)


@dataclass(frozen=True)
class TextPart:
    text: str

    def accept(self, visitor: TurnFormatter) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class ImagePart:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: TurnFormatter) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class AudioPart:
    uri: str | None
    seconds: float | None

    def accept(self, visitor: TurnFormatter) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class DocumentPart:
    uri: str | None
    pages: int | None

    def accept(self, visitor: TurnFormatter) -> None:
        visitor.visit_document(self)


ContentPart = TextPart | ImagePart | AudioPart | DocumentPart


def parse_parts(records: list[dict | None] | None) -> Iterator[ContentPart]:
    """Parse a turn's parts. Adjacent texts are merged so that control strings split across them are still escaped."""
    for is_text, group in groupby(
        filter(None, records or ()), lambda record: record.get("type") in (None, "text")
    ):
        if is_text:
            yield TextPart("".join(record.get("text") or "" for record in group))
            continue
        for record in group:
            if record["type"] == "image":
                yield ImagePart(
                    record.get("uri"), record.get("width"), record.get("height")
                )
            elif record["type"] == "audio":
                yield AudioPart(record.get("uri"), record.get("seconds"))
            else:
                yield DocumentPart(record.get("uri"), record.get("pages"))


class TurnFormatter:
    """Content part visitor that renders turns and records their loss spans and attachments."""

    def __init__(self, token_config: AttachmentTokenConfig) -> None:
        self._expansion = token_config
        self._written: list[str] = []
        self._length = self._n_turns = 0
        self._learned = False
        self._loss_spans: list[dict] = []
        self._attachments: list[dict] = []

    def add_turn(self, role: str, parts: Iterable[ContentPart]) -> None:
        """Append one turn to the output."""
        opening, closing = TURN_MARKERS.get(role) or (
            escape(role).join(ROLE_MARKERS),
            OTHER_END,
        )
        self._learned = role == "assistant"
        self._write(opening)
        for part in parts:
            part.accept(self)
        self._write(closing)
        self._n_turns += 1

    def result(self) -> dict:
        """Return the accumulated output, keyed by column name."""
        return {
            "n_turns": self._n_turns,
            "formatted": "".join(self._written),
            "loss_spans": self._loss_spans,
            "attachments": self._attachments,
            "attachment_tokens": sum(
                attachment["n_tokens"] for attachment in self._attachments
            ),
        }

    def visit_text(self, part: TextPart) -> None:
        start = self._length
        self._write(escape(part.text))
        if self._learned and part.text:
            self._loss_spans.append({"start": start, "end": self._length})

    def visit_image(self, part: ImagePart) -> None:
        patch_cols, patch_rows = (
            math.ceil(_size_or_zero(pixels) / self._expansion.patch_pixels)
            for pixels in (part.width, part.height)
        )
        self._attach("image", part.uri, patch_cols * patch_rows)

    def visit_audio(self, part: AudioPart) -> None:
        self._attach(
            "audio",
            part.uri,
            math.ceil(_size_or_zero(part.seconds) * self._expansion.tokens_per_second),
        )

    def visit_document(self, part: DocumentPart) -> None:
        self._attach(
            "document",
            part.uri,
            math.ceil(_size_or_zero(part.pages)) * self._expansion.tokens_per_page,
        )

    def _attach(self, part_type: str, uri: str | None, n_tokens: int) -> None:
        n_tokens = n_tokens or self._expansion.unsized_tokens
        self._attachments.append(
            {"type": part_type, "uri": uri, "start": self._length, "n_tokens": n_tokens}
        )
        self._write(PLACEHOLDERS[part_type])

    def _write(self, text: str) -> None:
        self._written.append(text)
        self._length += len(text)


def _size_or_zero(value: float | None) -> float:
    """Return the size as a float, or 0 if it is missing or out of range."""
    return float(value) if value is not None and 0 < value < 2**24 else 0


def _batched(items: Iterator[dict], size: int) -> Iterator[list[dict]]:
    return iter(lambda: list(islice(items, size)), [])
