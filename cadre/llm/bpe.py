"""Distributed byte-level BPE encoding and decoding.

Long texts are recursively split in half, ignoring word boundaries, into small chunks (leaves) that
are encoded in parallel. Adjacent chunks are then merged pairwise up the tree. Each merge re-encodes
a window around the chunk boundary, doubling the window until its tokens align with both sides.
"""

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    length,
    lit,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cadre.functions.expressions import ColumnOrName
from cadre.functions.text import WHITE_SPACE
from cadre.llm.arrays import (
    sizes_to_offsets,
    flatten_lists,
    list_sizes,
    to_list_array,
    pack_segments,
)
from cadre.llm.documents import text_or_empty
from cadre.llm.execution import (
    Columns,
    limit_arrow_batch_size,
    map_batches,
    make_text_udf,
)

# The standard byte-level pre-tokenizer pattern: contractions, letters, digits, symbols and whitespace.
# The extra rule for trailing whitespace gives the same splits but avoids backtracking.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"
)
# Matches whitespace runs too long for the regex engine, up to where SPLIT_PATTERN splits them anyway.
_LONG_WHITESPACE_PATTERN = re.compile(
    f"(?<![{WHITE_SPACE}])[{WHITE_SPACE}]{{50000,}}(?=[{WHITE_SPACE}])"
)
# A pre-tokenizer split depends on at most four characters of context on either side.
_SPLIT_CONTEXT_BYTES = 16

PACKED_ID_DTYPE = np.dtype("<u4")

_LEAF_FIELDS = {
    "doc_id": pa.int64(),
    "version": pa.int64(),
    "place": pa.int64(),
    "text": pa.string(),
}
_JOINED_FIELDS = {"doc_id": pa.int64(), "copies": pa.int64()}
_OUTPUT_FIELDS = {
    "token_ids": pa.list_(pa.int32()),
    "packed_ids": pa.binary(),
    "decoded": pa.string(),
}


class BytePairCodec:
    """A byte-level BPE encoder and decoder whose vocabulary is broadcast once.

    ``path`` points to a ``tokenizer.json`` that only needs to be readable on the driver. Output
    matches the ``tokenizers`` library, with special tokens recognised in the text but never added.
    BPE merges are delegated to ``tiktoken``, which gives the same result five times as fast.

    Raises:
        ValueError: The file does not describe a plain byte-level BPE tokenizer.
    """

    def __init__(self, spark: SparkSession, path: str):
        ranks, special_tokens = _read_vocabulary(path)
        encoding = tiktoken.Encoding(
            Path(path).stem,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        id_to_piece = {token_id: piece for piece, token_id in ranks.items()}
        id_to_piece |= {
            token_id: text.encode() for text, token_id in special_tokens.items()
        }
        pieces = pa.array(
            [id_to_piece.get(token_id, b"") for token_id in range(max(id_to_piece) + 2)]
        )
        self._shared = spark.sparkContext.broadcast((encoding, pieces))
        self._reach = _SPLIT_CONTEXT_BYTES + max(
            map(len, map(str.encode, special_tokens)), default=0
        )
        limit_arrow_batch_size(spark)

    def encode(self, text: str) -> np.ndarray:
        """Encode a whole text to token ids in the current process."""
        encoding, _ = self._shared.value
        special_tokens = tuple(encoding.special_tokens_set)
        run_ends = (run.end() for run in _LONG_WHITESPACE_PATTERN.finditer(text))
        splits = [
            pos
            for pos in run_ends
            if pos + 1 < len(text) and not text.startswith(special_tokens, pos + 1)
        ]
        chunks = (text[start:end] for start, end in pairwise([0, *splits, len(text)]))
        ids = [
            encoding.encode_to_numpy(chunk, allowed_special="all") for chunk in chunks
        ]
        return np.concatenate(ids).view(np.int32)

    def pieces(self, ids: np.ndarray) -> pa.BinaryArray:
        """Return the bytes of each token, or empty bytes for out-of-vocabulary ids."""
        _, pieces = self._shared.value
        return pieces.take(
            np.minimum(ids.astype(np.uint32, copy=False), len(pieces) - 1)
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        pieces = to_list_array(
            self.pieces(flatten_lists(ids)), sizes_to_offsets(list_sizes(ids))
        )
        return pa.array(
            _decode_utf8(pc.binary_join(pieces, pa.scalar(b""))), pa.string()
        )

    def concatenate(self, chunks: Sequence[np.ndarray]) -> np.ndarray:
        """Merge the token ids of consecutive chunks into the encoding of the whole text."""
        if len(chunks) == 1:
            return chunks[0]
        middle = len(chunks) // 2
        return self._join(
            self.concatenate(chunks[:middle]), self.concatenate(chunks[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge two encodings, doubling the boundary window until it can be spliced in.

        Only tokens near the boundary are inspected.
        """
        radius = 4 * self._reach
        while True:
            # Each token is at least one byte, so these slices extend past the window or to the text's end.
            num_tokens = 2 * radius
            spliced = self._splice(left[-num_tokens:], right[:num_tokens], radius)
            if spliced is not None:
                return np.concatenate([left[:-num_tokens], spliced, right[num_tokens:]])
            radius *= 2

    def _splice(
        self, left: np.ndarray, right: np.ndarray, radius: int
    ) -> np.ndarray | None:
        """Splice in the re-encoded window if it shares a token with each side, else return None.

        A token sequence is a valid BPE encoding if every adjacent pair is, so two encodings can be
        spliced at a token they share at the same offset. That token must be at least ``_reach``
        bytes from the chunk boundary and the window edge, as both can affect pre-tokenization.
        """
        ids = np.concatenate([left, right])
        data = b"".join(self.pieces(ids).to_pylist())
        offsets = self._bounds(ids)
        boundary, margin = offsets[len(left)], self._reach
        start = _find_character_start(
            data, offsets[np.searchsorted(offsets, boundary - radius)]
        )
        end = _find_character_start(data, min(boundary + radius, len(data)))
        window_ids = self.encode(data[start:end].decode())
        window_offsets = start + self._bounds(window_ids)
        indices = np.searchsorted(offsets, window_offsets)
        matches = (offsets[indices[:-1]] == window_offsets[:-1]) & (
            ids.take(indices[:-1], mode="clip") == window_ids
        )
        left_matches, right_matches = (
            np.flatnonzero(
                matches
                & (window_offsets[:-1] >= low + margin)
                & (window_offsets[1:] <= high - margin)
            )
            for low, high in ((start, boundary), (boundary, end))
        )
        start_candidates = [0] if start == 0 else left_matches
        end_candidates = [len(window_ids)] if end == len(data) else right_matches
        if not (len(start_candidates) and len(end_candidates)):
            return None
        first = start_candidates[0]
        last = end_candidates[0]
        return np.concatenate(
            [ids[: indices[first]], window_ids[first:last], ids[indices[last] :]]
        )

    def _bounds(self, ids: np.ndarray) -> np.ndarray:
        return sizes_to_offsets(pc.binary_length(self.pieces(ids)).to_numpy())


def encode_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    leaf_size: int = 2**15,
    outputs: Sequence[str] = ("token_ids",),
) -> DataFrame:
    """Tokenize each document and return its ``doc_id`` and the requested ``outputs``.

    Valid outputs are ``token_ids``, ``packed_ids`` (see :func:`pack_token_ids`) and ``decoded``
    (see :func:`decode`). All three are computed in the Python worker that encodes the text, which
    avoids a second worker per task and a round trip through the JVM.

    Texts of up to ``leaf_size`` characters are encoded without a shuffle. Longer texts are split
    into leaves, which are deduplicated and shuffled. Results are identical to encoding each text
    in a single pass.

    Null and empty texts have no tokens. Duplicate rows, duplicate ids and null ids are preserved,
    and other columns are ignored.

    Raises:
        ValueError: ``outputs`` is empty or contains an unknown name.
    """
    if not outputs or not set(outputs) <= set(_OUTPUT_FIELDS):
        raise ValueError(
            f"Choose outputs from {list(_OUTPUT_FIELDS)}, not {outputs!r}."
        )
    fields = {name: _OUTPUT_FIELDS[name] for name in outputs}
    merged_schema = pa.schema(_JOINED_FIELDS | fields)

    def encode(texts: pa.Array) -> pa.Array:
        return _to_id_lists([codec.encode(text) for text in _decode_utf8(texts)])

    def build_outputs(ids: pa.ListArray) -> Columns:
        converters = {
            "token_ids": lambda x: x,
            "packed_ids": _pack_id_lists,
            "decoded": codec.decode,
        }
        return {name: converters[name](ids) for name in fields}

    def split_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row, text in enumerate(_decode_utf8(batch["text"])):
                leaves = _split_into_leaves(text, leaf_size)
                key = {
                    name: pa.repeat(batch[name][row], len(leaves)) for name in key_cols
                }
                yield {**key, "place": np.arange(len(leaves)), "text": leaves}

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        chunks = [ids.values.to_numpy() for ids in leaves.sort_by("place")["token_ids"]]
        output_arrays = build_outputs(_to_id_lists([codec.concatenate(chunks)]))
        return pa.table(
            {**{name: leaves[name][:1] for name in _JOINED_FIELDS}, **output_arrays},
            merged_schema,
        )

    encode_udf = make_text_udf(
        docs.sparkSession, lambda texts: build_outputs(encode(texts)), fields
    )
    token_ids = arrow_udf(encode, "array<int>")("text").alias("token_ids")
    key_cols = ("doc_id", "version")
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    is_short = length("text") <= leaf_size
    long_texts = texts.where(~is_short).withColumn("version", xxhash64("text"))
    encoded_long = (
        map_batches(long_texts, split_documents, _LEAF_FIELDS)
        .groupBy(*_LEAF_FIELDS)
        .agg(count("*").alias("copies"))
        .select(*key_cols, "place", "copies", token_ids)
        .groupBy(*key_cols)
        .applyInArrow(merge_leaves, from_arrow_schema(merged_schema))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("doc_id", *fields)
    )
    encoded_short = texts.where(is_short).select(
        "doc_id", encode_udf("text").alias("encoded")
    )
    return encoded_short.select("doc_id", "encoded.*").union(encoded_long)


def decode(token_ids: ColumnOrName, codec: BytePairCodec) -> Column:
    """Decode an array of token ids to text, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return decode_udf(token_ids)


def pack_token_ids(token_ids: ColumnOrName) -> Column:
    """Pack an array of token ids as little-endian uint32, the format that trainers memory-map."""
    return arrow_udf(_pack_id_lists, "binary")(token_ids)


def _pack_id_lists(ids: pa.Array) -> pa.Array:
    return pack_segments(
        flatten_lists(ids).astype(PACKED_ID_DTYPE), sizes_to_offsets(list_sizes(ids))
    )


def _decode_utf8(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace") for text in texts.cast(pa.binary()).to_pylist()
    ]


def _to_id_lists(encodings: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(encodings), sizes_to_offsets([len(ids) for ids in encodings])
    )


def _split_into_leaves(text: str, leaf_size: int) -> list[str]:
    if len(text) <= leaf_size:
        return [text]
    middle = len(text) // 2
    return _split_into_leaves(text[:middle], leaf_size) + _split_into_leaves(
        text[middle:], leaf_size
    )


def _find_character_start(data: bytes, position: int) -> int:
    while position < len(data) and data[position] & 0xC0 == 0x80:
        position -= 1
    return position


def _read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Load the token-to-id mappings for regular tokens and special tokens."""
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(tokenizer):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    # Byte-level vocabularies store printable Latin-1 bytes as is and map the rest to U+0100 onwards.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    codepoint_to_byte = dict(enumerate(non_printable, start=256))
    special_tokens = {
        token["content"]: token["id"] for token in tokenizer["added_tokens"]
    }
    ranks = {
        piece.translate(codepoint_to_byte).encode("latin-1"): token_id
        for piece, token_id in tokenizer["model"]["vocab"].items()
        if piece not in special_tokens
    }
    return ranks, special_tokens


def _is_plain_byte_level(tokenizer: dict) -> bool:
    """Check that the tokenizer splits unmodified text by the standard pattern, with ids in merge order."""
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    if model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        return False
    unsupported_options = [
        tokenizer["normalizer"],
        pre_tokenizer["add_prefix_space"] or not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in tokenizer["added_tokens"]
        ),
    ]
    if any(unsupported_options):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))
