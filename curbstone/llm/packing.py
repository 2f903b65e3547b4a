"""Pack documents into training sequences so that similar documents share a context window.

Each document's tokens are counted using feature hashing. The count vector is projected to a few
dimensions and mapped to a Hilbert key. Documents are concatenated in key order, and the resulting
token stream is split into fixed-length sequences. Only the last sequence can be shorter.
"""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.llm.batches import bounds, byte_lengths, map_slices, expand_run_lengths
from curbstone.llm.documents import empty_if_null
from curbstone.llm.hilbert import hilbert_keys
from curbstone.llm.ordering import with_stable_row_id, with_prefix_sum
from curbstone.llm.tokenizing import shared_encoder

_DIMENSIONS, _GRID_BITS = 4, 15
_BUCKET_BITS = 10
_BUCKETS = 2**_BUCKET_BITS
# 2 ** 32 divided by the golden ratio, for multiplicative hashing.
_HASH_FACTOR = np.uint32(2654435769)
_TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = """
    doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,
    offset bigint, curve_key bigint, ids binary
"""


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    separate_repeats: bool = False,
) -> DataFrame:
    """Tokenize documents, append `end_id`, and split into pieces that fill sequences without gaps.

    A piece holds ``length`` of its document's ``doc_tokens`` token ids, beginning at ``start``, and
    is placed at ``offset`` in sequence ``sequence_id``. Its ``ids`` are little-endian unsigned
    32-bit integers. Texts are tokenized once and token ids are shuffled once; only keys are sorted.

    A null or empty text yields only `end_id`, and a long text spans multiple sequences. Ties in the
    Hilbert key are broken by ``doc_id``, which may be null. Duplicate rows are all packed, adjacent
    by default. With `separate_repeats` they go in successive passes over the curve, so that a model
    cannot copy one from another. Other columns are ignored, and empty input returns no pieces.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = shared_encoder(definition)
    if not 0 <= end_id < encoder.size or sequence_length < 1:
        raise ValueError(
            "end_id must be in the vocabulary, and sequence_length positive"
        )
    tokenized_df = map_slices(
        docs.select("doc_id", empty_if_null("text").alias("text")),
        partial(_tokenize_with_hilbert_keys, definition, end_id),
        "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary",
        row_bytes=lambda batch: byte_lengths(batch["text"]) + _BUCKETS,
    )
    indexed_df = with_stable_row_id(
        tokenized_df.withColumn("digest", F.xxhash64("ids")), "row"
    )

    keys_df = indexed_df.drop("ids")
    order_by = ["curve_key", "doc_id", "digest"]
    if separate_repeats:
        keys_df = runtime.checkpoint(
            with_prefix_sum(keys_df, "lap", F.lit(1), ["row"], by=order_by)
        )
        order_by = ["lap", *order_by]
    positions_df = with_prefix_sum(
        keys_df, "position", "doc_tokens", [*order_by, "row"]
    )
    return map_slices(
        indexed_df.drop("digest").join(positions_df.select("row", "position"), "row"),
        partial(_cut, encoder.id_type, sequence_length),
        _PIECE_SCHEMA,
        row_bytes=lambda batch: byte_lengths(batch["ids"]),
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate pieces from `pack_documents` into one ``input_ids`` row per ``sequence_id``.

    ``doc_ids`` and ``offsets`` mark where each piece starts, for building attention masks, and
    ``n_tokens`` is the unpadded length. A short sequence is padded unless its length is a power
    of two.
    """

    def concat_and_pad(batch: pa.RecordBatch) -> list:
        sequences = []
        for parts in batch["ids"].to_pylist():
            ids = np.frombuffer(b"".join(parts), _TOKEN_ID_DTYPE).astype(np.int32)
            pad_length = 0 if len(ids).bit_count() == 1 else sequence_length - len(ids)
            sequences.append(np.pad(ids, (0, pad_length), constant_values=pad_id))
        return [*batch.columns[:-1], sequences]

    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    return map_slices(
        grouped_df.select(
            "sequence_id", "n_tokens", "parts.doc_id", "parts.offset", "parts.ids"
        ),
        concat_and_pad,
        """
        sequence_id bigint, n_tokens bigint, doc_ids array<bigint>, offsets array<bigint>,
        input_ids array<int>
        """,
        row_bytes=lambda batch: batch["n_tokens"].to_numpy() * _TOKEN_ID_DTYPE.itemsize,
    )


def _tokenize_with_hilbert_keys(
    definition: str, end_id: int, batch: pa.RecordBatch
) -> list:
    encoder = shared_encoder(definition)
    end_token = np.array(end_id, encoder.id_type).tobytes()
    ids = pc.binary_join_element_wise(encoder.encode(batch["text"]), end_token, b"")
    lengths = byte_lengths(ids) // encoder.id_type.itemsize
    return [
        batch["doc_id"],
        _document_hilbert_keys(_flatten_token_ids(ids, encoder.id_type), lengths),
        lengths,
        ids,
    ]


def _document_hilbert_keys(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute each document's Hilbert key from the concatenated token ids and document lengths."""
    buckets = ids * _HASH_FACTOR >> (32 - _BUCKET_BITS)
    flat_indices = np.repeat(np.arange(len(lengths)) * _BUCKETS, lengths) + buckets
    counts = np.bincount(flat_indices, minlength=len(lengths) * _BUCKETS).reshape(
        -1, _BUCKETS
    )
    # The square root keeps frequent tokens from dominating. Rounding to integers makes the sums
    # exact, so a document's key does not depend on its batch.
    vectors = np.rint(16 * np.sqrt(counts))
    projection = np.random.RandomState(0).choice([-1.0, 1.0], (_BUCKETS, _DIMENSIONS))
    points = vectors @ projection / np.linalg.norm(vectors, axis=1, keepdims=True)
    # The coordinates are roughly standard normal; the logistic function maps them onto the grid.
    return hilbert_keys((2**_GRID_BITS - 1) // (1 + np.exp(-points)), _GRID_BITS)


def _cut(id_type: np.dtype, sequence_length: int, batch: pa.RecordBatch) -> list:
    """Split each document into pieces at the sequence boundaries of the token stream."""
    doc_starts = batch["position"].to_numpy()
    sizes = batch["doc_tokens"].to_numpy()
    first_seq = doc_starts // sequence_length
    last_seq = (doc_starts + sizes - 1) // sequence_length
    doc_idx, piece_idx = expand_run_lengths(last_seq - first_seq + 1)
    seq_ids = first_seq[doc_idx] + piece_idx
    starts = np.maximum(doc_starts[doc_idx], seq_ids * sequence_length)
    lengths = (
        np.minimum((doc_starts + sizes)[doc_idx], (seq_ids + 1) * sequence_length)
        - starts
    )
    buffers = bounds(lengths) * _TOKEN_ID_DTYPE.itemsize, _flatten_token_ids(
        batch["ids"], id_type
    ).astype(_TOKEN_ID_DTYPE)
    return [
        batch["doc_id"].take(doc_idx),
        starts - doc_starts[doc_idx],
        lengths,
        sizes[doc_idx],
        seq_ids,
        starts % sequence_length,
        batch["curve_key"].take(doc_idx),
        pa.Array.from_buffers(
            pa.large_binary(), len(doc_idx), [None, *map(pa.py_buffer, buffers)]
        ),
    ]


def _flatten_token_ids(ids: pa.Array, id_type: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(ids.to_pylist()), id_type)
