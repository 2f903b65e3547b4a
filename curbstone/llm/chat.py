"""Formats conversations as token IDs with a loss mask.

Each turn is rendered as ``<turn>`` role ``<text>`` text ``</turn>``. Role and text are tokenized
separately, and the three markers are inserted as special token IDs, so no token crosses a segment
boundary and content can never produce a marker ID. Marker strings in content are also
backslash-escaped, keeping the decoded text unambiguous for tools that re-tokenize it.
"""

import base64
import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbstone.llm.batches import bounds, list_lengths, map_slices
from curbstone.llm.documents import nulls_last, empty_if_null
from curbstone.llm.ordering import with_stable_row_id, with_prefix_sum
from curbstone.operators.lookup import Lookup

# Pre-tokenization regex applied before byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The tokenizer fails on very long runs of one character, so text is encoded in chunks. Where
# possible, a chunk ends between a word and the following space, which leaves token IDs unchanged.
_CHUNK_PATTERN = re.compile(r".{1,8192}(?:\Z|(?<=\S)(?= ))|.{1,8192}", re.DOTALL)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_SEGMENTS_PER_TURN, _TEXT_SEGMENT = 5, 3
_TURN_OVERHEAD_BYTES = 64
_TURN_ORDER = ["turn", "role", "opening", "digest"]
_DIGEST_BATCH_ROWS = 10_000
_DIGEST_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, n_tokens bigint
"""


@dataclass(frozen=True)
class ChatTemplate:
    """Special tokens and loss mask settings for chat formatting.

    `markers` holds the turn-start, text-start and turn-end tokens. Loss is computed on the text of
    `trained_roles` turns, and on their turn-end token if `train_on_end` is set.
    """

    markers: tuple[str, str, str] = ("<turn>", "<text>", "</turn>")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False

    def __post_init__(self):
        if (
            len(
                {
                    marker
                    for marker in self.markers
                    if len(marker) > 1 and "\\" not in marker
                }
            )
            != 3
        ):
            raise ValueError(
                "give three different markers of several characters, without \\"
            )

    def escape(self, text: str) -> str:
        """Double each backslash and insert one after the first character of each marker."""
        text = text.replace("\\", "\\\\")
        for marker in self.markers:
            while marker in text:
                text = text.replace(marker, f"{marker[0]}\\{marker[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        """Undo `escape`."""
        return _ESCAPE_PATTERN.sub(r"\1", text)


class ChatFormatter:
    """Applies a chat template using a byte-level BPE vocabulary from a ``tiktoken`` rank file.

    The markers are assigned the three IDs after the highest vocabulary ID.
    """

    def __init__(
        self,
        ranks_path: str,
        template: ChatTemplate = ChatTemplate(),
        split_pattern: str = SPLIT_PATTERN,
    ):
        self.template = template
        self._definition = (
            Path(ranks_path).read_bytes(),
            split_pattern,
            template.markers,
        )

    @property
    def encoding(self) -> tiktoken.Encoding:
        """The ``tiktoken`` encoding, with the markers registered as special tokens."""
        return _load_encoding(*self._definition)

    @property
    def marker_ids(self) -> list[int]:
        """The special token IDs of the template's markers."""
        return [
            self.encoding.encode_single_token(marker)
            for marker in self.template.markers
        ]

    def format(self, turns_df: DataFrame, part_bytes: int = 4 * 2**20) -> DataFrame:
        """Build ``input_ids`` and ``loss_mask`` for each conversation in `turns_df`.

        Requires ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Each
        conversation produces one row with a null ``part``, unless it exceeds `part_bytes`. In that
        case it is split at turn boundaries into rows of roughly that size with ascending ``part``,
        which are assembled in separate tasks.

        Turns are sorted by ``turn``, nulls last, with role and text as tiebreakers. Duplicate rows
        are kept as repeated turns. A null role or text is treated as empty, rows with a null
        ``conv_id`` form one conversation, and empty input returns no rows.
        """
        role = empty_if_null("role")
        text = empty_if_null("text")
        keyed_df = turns_df.select(
            F.struct("conv_id").alias("key"),
            nulls_last("turn").alias("turn"),
            role.alias("role"),
            F.substring(text, 1, 16).alias("opening"),
            F.xxhash64(text).alias("digest"),
            text.alias("text"),
            (F.octet_length(role) + F.octet_length(text) + _TURN_OVERHEAD_BYTES).alias(
                "bytes"
            ),
        )
        sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER, "text")))
        parts_df = (
            _with_part_index(keyed_df, part_bytes)
            .groupBy("key", "part")
            .agg(sorted_turns.alias("turns"), F.sum("bytes").alias("bytes"))
        )
        return map_slices(
            parts_df.select("key.conv_id", "part", "turns.role", "turns.text", "bytes"),
            self._assemble,
            "conv_id bigint, part bigint, input_ids array<int>, loss_mask array<boolean>",
            row_bytes=lambda batch: batch["bytes"].to_numpy(),
        )

    def read_back(self, formatted_df: DataFrame) -> DataFrame:
        """Decode the output of `format` into ``turns``, ``loss_text`` and ``rendered`` text."""
        return map_slices(
            formatted_df.select("conv_id", "part", "input_ids", "loss_mask"),
            self._disassemble,
            """
            conv_id bigint, part bigint, n_tokens bigint,
            turns array<struct<role: string, text: string>>, loss_text string, rendered string
            """,
            row_bytes=lambda batch: 4 * list_lengths(batch["input_ids"]),
        )

    def _assemble(self, batch: pa.RecordBatch) -> list:
        encoding = self.encoding

        def encode(content: str) -> list[int]:
            chunks = _CHUNK_PATTERN.findall(self.template.escape(content))
            return list(chain.from_iterable(map(encoding.encode_ordinary, chunks)))

        roles, texts = (batch[name].flatten().to_pylist() for name in ("role", "text"))
        turn_start, text_start, turn_end = self.marker_ids
        segments = [
            segment
            for role, text in zip(roles, texts, strict=True)
            for segment in (
                [turn_start],
                encode(role),
                [text_start],
                encode(text),
                [turn_end],
            )
        ]
        offsets = bounds([len(segment) for segment in segments])
        ids = np.fromiter(chain.from_iterable(segments), np.int32, offsets[-1])

        loss_turns = np.flatnonzero(
            [role in self.template.trained_roles for role in roles]
        )
        loss_segments = loss_turns * _SEGMENTS_PER_TURN + _TEXT_SEGMENT
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        mask_deltas[offsets[loss_segments]] += 1
        mask_deltas[offsets[loss_segments + 1 + self.template.train_on_end]] -= 1
        mask = np.cumsum(mask_deltas[:-1]) > 0

        row_offsets = offsets[bounds(list_lengths(batch["role"])) * _SEGMENTS_PER_TURN]
        list_arrays = (
            pa.ListArray.from_arrays(row_offsets, values) for values in (ids, mask)
        )
        return [batch["conv_id"], batch["part"], *list_arrays]

    def _disassemble(self, batch: pa.RecordBatch) -> list:
        encoding = self.encoding
        min_marker_id = min(self.marker_ids)

        def decode(ids: np.ndarray) -> str:
            return self.template.unescape(encoding.decode(ids.tolist()))

        turns, loss_texts, rendered = [], [], []
        for row_ids, row_mask in zip(
            batch["input_ids"], batch["loss_mask"], strict=True
        ):
            ids = row_ids.values.to_numpy()
            offsets = np.flatnonzero(ids >= min_marker_id).reshape(-1, 3)
            turns.append(
                [
                    (decode(ids[a + 1 : b]), decode(ids[b + 1 : c]))
                    for a, b, c in offsets
                ]
            )
            loss_texts.append(
                decode(ids[row_mask.values.to_numpy(zero_copy_only=False)])
            )
            rendered.append(encoding.decode(ids.tolist()))
        n_tokens = list_lengths(batch["input_ids"])
        return [batch["conv_id"], batch["part"], n_tokens, turns, loss_texts, rendered]


def compute_conversation_digests(decoded_df: DataFrame) -> DataFrame:
    """Compute per-conversation checksums and counts for reconciliation with the source.

    Takes the output of `ChatFormatter.read_back`. ``turns_sha256`` hashes each turn's role and
    text, both newline-terminated, and ``loss_sha256`` hashes all text selected by the loss mask.
    Text is shuffled only for multi-part conversations, which are hashed one part at a time.
    """

    def hash_if_unsplit(text: Column) -> Column:
        return F.when(F.isnull("part"), F.sha2(text, 256)).otherwise(text)

    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    parts_df = decoded_df.select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        hash_if_unsplit(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss_text").alias("loss_chars"),
        hash_if_unsplit(F.col("loss_text")).alias("loss_sha256"),
        F.length("rendered").alias("formatted_chars"),
        "n_tokens",
    )
    schema = to_arrow_schema(StructType.fromDDL(_DIGEST_SCHEMA))

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        merged = (
            _merge_digest_parts(parts)
            for _, parts in groupby(rows, itemgetter("conv_id"))
        )
        while batch_rows := list(islice(merged, _DIGEST_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(merge_parts, _DIGEST_SCHEMA)


def _merge_digest_parts(parts: Iterator[dict]) -> dict:
    first = next(parts)
    if first["part"] is None:
        return first
    digests = {name: hashlib.sha256() for name in ("turns_sha256", "loss_sha256")}
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_tokens"), 0)
    for part in chain([first], parts):
        for name, digest in digests.items():
            digest.update(part[name].encode())
        totals = {name: total + part[name] for name, total in totals.items()}
    return (
        first | totals | {name: digest.hexdigest() for name, digest in digests.items()}
    )


def _with_part_index(df: DataFrame, part_bytes: int) -> DataFrame:
    """Add ``part`` from each turn's start offset, or null if its conversation fits in one part."""
    sizes_df = df.groupBy("key").agg(F.sum("bytes").alias("bytes"))
    oversized_keys = Lookup.computed(
        sizes_df.where(F.col("bytes") > part_bytes).select("key")
    )
    unsplit_df = df.withColumn("part", F.lit(None).cast("bigint"))
    if oversized_keys.is_empty:
        return unsplit_df
    turns_df = with_stable_row_id(
        oversized_keys.join_to(df, ["key"], "left_semi"), "row"
    )
    offsets_df = with_prefix_sum(
        turns_df, "before", "bytes", [*_TURN_ORDER, "row"], by=["key"]
    )
    split_df = offsets_df.select(
        *df.columns, F.expr(f"before DIV {part_bytes:d}").alias("part")
    )
    return oversized_keys.join_to(unsplit_df, ["key"], "left_anti").unionByName(
        split_df
    )


@lru_cache(maxsize=1)
def _load_encoding(
    rank_file: bytes, split_pattern: str, markers: Sequence[str]
) -> tiktoken.Encoding:
    lines = map(bytes.split, rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    special_tokens = {
        marker: id_ for id_, marker in enumerate(markers, max(ranks.values()) + 1)
    }
    return tiktoken.Encoding(
        "chat",
        pat_str=split_pattern,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
