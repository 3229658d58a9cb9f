"""Document scoring by cross-entropy difference between target and background language models.

Follows Moore and Lewis, "Intelligent Selection of Language Model Training Data" (2010). Both models
are word bigram models with a shared vocabulary and absolute discounting. They are also matched in
size: the background is trained on every document, then its counts are scaled down to the target's
size. Without scaling, it would memorize any text that has a duplicate in the corpus.

The bigram count table grows with the corpus, so it is never broadcast or collected. Documents are
grouped into *blocks*. Each block's distinct bigrams and their counts are shuffled to hash
*buckets*, which return the corpus totals. This pre-aggregation limits even the most frequent bigram
to one entry per block.

The vocabulary grows with the target and is also a distributed table. Only its *common* words are
broadcast. Token ids and totals for *rare* words are joined to each block, so the cutoff does not
affect scores. Only bigrams with an unresolved token, the block's *patch*, are shuffled for the
token lookup.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
)

from cadre.errors import CadreError
from cadre.llm import arrays
from cadre.llm.documents import mark_target
from cadre.llm.execution import BATCH_BYTES, BROADCAST_ROWS, Columns, map_batches, stage
from cadre.llm.frequencies import Occurrences, count_symbols, sum_by_symbol
from cadre.llm.words import WordBatch
from cadre.operators.ranking import with_distributed_rank
from cadre.session import get_shuffle_partitions
from cadre.sources.scratch import work_folder

# Token 0 ends a document and is the context of its first word. Token 1 is the unknown word.
_UNKNOWN, _RESERVED = 1, 2
# Placeholder for a token id that is resolved later by the rare-word lookup.
_PENDING_TOKEN = -1
_FILTER_CELLS = 2**20
_TOKENS_PER_BUCKET = 2**21
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_MULTIPLIER = np.uint64(pow(int(_ODD_MULTIPLIER), -1, 2**64))

_MODELS = ("target", "background")
_WORD_COUNT_FIELDS = {"word": pa.int64(), "count": pa.int64()}
_BLOCK_FIELDS = {
    "doc_ids": pa.list_(pa.int64()),
    "in_target": pa.list_(pa.bool_()),
    "tokens": pa.binary(),
    "pending": pa.binary(),
    "patch": pa.binary(),
}
_LOOKUP_FIELDS = {"block": pa.int64(), "word": pa.int64()}
_TOKEN_USAGE_FIELDS = {
    "block": pa.int64(),
    "token": pa.int64(),
    **dict.fromkeys(_MODELS, pa.int64()),
}
_ROUTING_FIELDS = {"block": pa.int64(), "is_patch": pa.bool_(), "bucket": pa.int64()}
# Bigrams and counts are shuffled as binary. Floats are half the size of longs and cannot overflow.
_BIGRAM, _COUNT = np.dtype("<u8"), np.dtype("<f4")
_WORD, _TOKEN = np.dtype("<i8"), np.dtype("<i4")
_COUNT_FIELDS = dict.fromkeys(_MODELS, pa.binary())
_DISCOUNT_TYPE = pa.struct(
    {"context": pa.int32(), **dict.fromkeys(_MODELS, pa.float32())}
)
_REQUEST_FIELDS = {**_ROUTING_FIELDS, "bigrams": pa.binary(), **_COUNT_FIELDS}
_RESPONSE_FIELDS = {
    **_ROUTING_FIELDS,
    "discounts": pa.list_(_DISCOUNT_TYPE),
    **_COUNT_FIELDS,
}
_TOKEN_TOTAL_COLUMNS = [
    f"{model}_{total}" for total in ("count", "freed") for model in _MODELS
]
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, target_loss double, background_loss double"
)


@dataclass(frozen=True)
class BigramConfig:
    """Configuration shared by the target and background models.

    Attributes:
        min_count: Minimum number of occurrences in the target for a word to enter the vocabulary.
            Out-of-vocabulary words are counted and scored as the unknown word.
        discount: Amount subtracted from each bigram count and redistributed by unigram frequency.
    """

    min_count: int = 2
    discount: float = 0.7


def score_documents(
    docs: DataFrame, target_ids: DataFrame, config: BigramConfig = BigramConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` per row.

    The target model is trained on the documents whose ``doc_id`` is in ``target_ids``, and the
    background model on all documents. Losses are mean bits per token. The score is target loss
    minus background loss, so lower is closer to the target. Scoring is leave-one-out: a row's own
    counts are excluded so that the models do not favour their training data. Counts from its
    duplicates remain, so deduplicate first: a text with a duplicate in the target scores far better
    than comparable texts.

    A document's tokens are its words plus an end token, so a null or empty text has one token.
    Duplicate rows are each counted and returned. If the target is empty, both models are uniform
    and every score is 0. Other columns are ignored.
    """
    spark = docs.sparkSession
    flagged_docs = mark_target(docs, target_ids)
    with work_folder(spark) as work_dir:
        vocabulary, vocab_size = _build_vocabulary(
            flagged_docs.where("in_target").select("text"), config, work_dir
        )
        n_common = min(vocab_size, _RESERVED + BROADCAST_ROWS)
        common_words = vocabulary.where(col("token") < n_common)
        rare_words = vocabulary.where(col("token") >= n_common)
        tokenized = stage(_tokenize(flagged_docs, common_words, rare_words), work_dir)
        blocks = tokenized.drop("pending", "patch")
        patches = stage(_build_patches(tokenized, rare_words), work_dir)
        chunks = blocks.unionByName(patches, allowMissingColumns=True)
        unigram_counts = count_symbols(
            chunks, partial(_iter_token_occurrences, common=n_common), n_common + 1
        )
        n_target_tokens, n_corpus_tokens = n_tokens = tuple(
            int(counts.sum()) for counts in unigram_counts
        )
        scales = (1.0, n_target_tokens / max(n_corpus_tokens, 1))
        shape = _ModelDimensions(
            vocab_size, n_common, n_tokens, scales, config.discount
        )
        responses = stage(
            _compute_bigram_totals(chunks, shape, n_corpus_tokens), work_dir
        )
        discounts = responses.select(inline("discounts"))
        discount_totals = sum_by_symbol(
            discounts.where(col("context") < n_common), n_common
        )
        common_totals_bc = spark.sparkContext.broadcast(
            [totals[:n_common] for totals in (*unigram_counts, *discount_totals)]
        )

        def score_block(row: pa.Table, lookups: pa.Table) -> pa.Table:
            request_order = [("is_patch", "ascending"), ("bucket", "ascending")]
            bigram_totals = lookups.filter(lookups["bucket"].is_valid()).sort_by(
                request_order
            )
            rare_totals = lookups.filter(lookups["token"].is_valid()).sort_by("token")
            token_totals = [
                np.concatenate([common_totals, rare_totals[name].to_numpy()])
                for common_totals, name in zip(
                    common_totals_bc.value, _TOKEN_TOTAL_COLUMNS
                )
            ]
            block = _TokenBlock(row, lookups["patch"].drop_null())
            return block.losses(
                bigram_totals, shape, token_totals[:2], token_totals[2:]
            )

        lookups_by_block = (
            responses.where("block is not null")
            .drop("discounts")
            .unionByName(patches, allowMissingColumns=True)
            .unionByName(
                _compute_rare_token_totals(patches, discounts, n_common),
                allowMissingColumns=True,
            )
            .groupBy("block")
        )
        losses = stage(
            blocks.groupBy("block")
            .cogroup(lookups_by_block)
            .applyInArrow(score_block, _SCORES_SCHEMA)
        )
    return losses.withColumn("score", col("target_loss") - col("background_loss"))


def _build_vocabulary(
    texts: DataFrame, config: BigramConfig, folder: str
) -> tuple[DataFrame, int]:
    """Return a table mapping ``word`` hashes to ``token`` ids, and the vocabulary size.

    Token ids are assigned in order of descending frequency.
    """

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in arrays.split_batches(batches, BATCH_BYTES):
            words, counts = np.unique(
                WordBatch(batch["text"]).hashes(), return_counts=True
            )
            yield {"word": words.view(np.int64), "count": counts}

    word_counts = (
        map_batches(texts, count_words, _WORD_COUNT_FIELDS)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    words = stage(word_counts.where(col("count") >= config.min_count), folder)
    vocab_size = _RESERVED + words.count()
    if vocab_size > np.iinfo(_TOKEN).max:
        raise CadreError(f"{vocab_size:,} token types cannot be numbered in 32 bits.")
    ranked_words = with_distributed_rank(words, [desc("count"), "word"])
    return (
        ranked_words.select("word", (col("place") + (_RESERVED - 1)).alias("token")),
        vocab_size,
    )


def _tokenize(
    flagged_docs: DataFrame, common_words: DataFrame, rare_words: DataFrame
) -> DataFrame:
    """Tokenize documents into one row of packed tokens per block.

    The result must be staged immediately, because block ids are nondeterministic. ``pending`` holds
    the hashes of possible rare words, in text order. ``patch`` holds the contexts, tokens and
    target flags of the bigrams that contain such a word.
    """
    common_hashes = common_words.toArrow().sort_by("token")["word"].to_numpy()
    vocab_bc = flagged_docs.sparkSession.sparkContext.broadcast(
        (pd.Index(common_hashes), _BloomFilter(rare_words))
    )

    def tokenize_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        common_index, rare_filter = vocab_bc.value
        for batch in arrays.split_batches(batches, BATCH_BYTES * 5 // 4):
            words = WordBatch(batch["text"])
            hashes = words.hashes().view(np.int64)
            word_ids = common_index.get_indexer(hashes) + _RESERVED
            unmatched_idx = np.flatnonzero(word_ids == _UNKNOWN)
            pending_idx = unmatched_idx[rare_filter.may_hold(hashes[unmatched_idx])]
            word_ids[pending_idx] = _PENDING_TOKEN
            tokens = np.insert(word_ids, words.bounds[1:], 0)
            patch_idx = np.flatnonzero(_is_pending_bigram(tokens))
            in_target = np.repeat(
                batch["in_target"].to_numpy(zero_copy_only=False), words.counts + 1
            )
            patch = np.stack(
                [tokens[patch_idx - 1], tokens[patch_idx], in_target[patch_idx]]
            )
            yield {
                "doc_ids": arrays.to_list_array(
                    batch["doc_id"].cast(pa.int64()), [0, len(batch)]
                ),
                "in_target": arrays.to_list_array(batch["in_target"], [0, len(batch)]),
                "tokens": _compress_tokens(tokens),
                "pending": [hashes[pending_idx].astype(_WORD).tobytes()],
                "patch": _compress_tokens(patch),
            }

    return map_batches(flagged_docs, tokenize_partition, _BLOCK_FIELDS).withColumn(
        "block", monotonically_increasing_id()
    )


class _BloomFilter:
    """Fixed-size Bloom filter used to skip lookups for most words that are absent from a table.

    It has no false negatives. False positives cost an extra lookup and increase as it fills up.
    """

    def __init__(self, words: DataFrame):
        bitmask = expr("bit_or(shiftleft(1L, int(shiftrightunsigned(word, 58))))")
        cell_masks = (
            words.groupBy(pmod("word", lit(_FILTER_CELLS))).agg(bitmask).toArrow()
        )
        self.cells = np.zeros(_FILTER_CELLS, np.int64)
        self.cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return (self.cells[hashes % len(self.cells)] >> ((hashes >> 58) & 63)) & 1 == 1


def _build_patches(tokenized: DataFrame, rare_words: DataFrame) -> DataFrame:
    """Return each ``block`` that has pending words, and its ``patch`` with token ids resolved."""

    def emit_lookup_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for row in _rows(batches):
            words = pd.unique(arrays.unpack_segments(row["pending"], _WORD))
            yield {"block": np.full(len(words), row["block"][0].as_py()), "word": words}

    def resolve_patch(row: pa.Table, matches: pa.Table) -> pa.Table:
        pending_hashes = arrays.unpack_segments(row["pending"], _WORD)
        match_idx = pd.Index(matches["word"].to_numpy()).get_indexer(pending_hashes)
        # Out-of-vocabulary words get index -1, which selects the appended unknown token.
        tokens = np.append(matches["token"].to_numpy(), _UNKNOWN)[match_idx]
        patch = _decompress_tokens(row["patch"])
        # Each word appears twice: it starts one bigram and ends another.
        patch[patch == _PENDING_TOKEN] = np.tile(tokens, 2)
        return pa.table({"block": row["block"], "patch": _compress_tokens(patch)})

    unresolved = tokenized.select("block", "pending", "patch").where(
        length("pending") > 0
    )
    matches = map_batches(
        unresolved.drop("patch"), emit_lookup_keys, _LOOKUP_FIELDS
    ).join(rare_words, "word")
    cogrouped = unresolved.groupBy("block").cogroup(matches.groupBy("block"))
    return cogrouped.applyInArrow(resolve_patch, "block bigint, patch binary")


def _is_pending_bigram(tokens: np.ndarray) -> np.ndarray:
    """Return whether the bigram ending at each token contains a pending word."""
    is_pending = tokens == _PENDING_TOKEN
    return is_pending | np.roll(is_pending, 1)


def _compress_tokens(tokens: np.ndarray) -> list[bytes]:
    return [zstandard.compress(tokens.astype(_TOKEN).tobytes(), 1)]


def _decompress_tokens(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(column[0].as_py()), _TOKEN).astype(
        np.int64
    )


@dataclass(frozen=True)
class _ModelDimensions:
    """Dimensions and parameters of the target and background models.

    Attributes:
        size: Vocabulary size, including reserved tokens.
        common: Number of token types whose totals are broadcast. Ids at or above this are rare.
        n_tokens: Number of training tokens for each model.
        scales: Scale factor applied to each model's counts.
        discount: Absolute discount that both models subtract from each bigram count.
    """

    size: int
    common: int
    n_tokens: tuple[int, int]
    scales: tuple[float, float]
    discount: float

    def bigrams(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Encode token pairs in the high bits of an integer using an invertible hash.

        Buckets are ranges of these hashes, so they are balanced and preserve hash order.
        """
        pair_ids = (contexts * self.size + tokens).view(np.uint64)
        return (pair_ids * _ODD_MULTIPLIER) << self._spare_bits

    def contexts(self, bigrams: np.ndarray) -> np.ndarray:
        """Decode the context (first token) of each hashed bigram."""
        pair_ids = (bigrams.view(np.uint64) * _INVERSE_MULTIPLIER) >> self._spare_bits
        return pair_ids.view(np.int64) // self.size

    @property
    def _spare_bits(self) -> int:
        return 64 - (self.size * self.size).bit_length()


class _TokenBlock:
    """A deserialized row of the blocks table. Without its patch, some tokens may be pending."""

    def __init__(
        self, row: pa.Table | pa.RecordBatch, patch: pa.ChunkedArray | None = None
    ):
        self.doc_ids = row["doc_ids"][0].values
        self.tokens = _decompress_tokens(row["tokens"])
        self.in_patch = _is_pending_bigram(self.tokens)
        if patch:
            self.tokens[self.in_patch] = _decompress_tokens(patch).reshape(3, -1)[1]
        self.contexts = np.roll(self.tokens, 1)
        self.sizes = np.diff(np.flatnonzero(self.tokens == 0), prepend=-1)
        self.in_target = np.repeat(arrays.flatten_lists(row["in_target"]), self.sizes)

    def bigram_places(self, shape: _ModelDimensions) -> np.ndarray:
        """Return the index, in count request order, of the bigram ending at each token.

        Request order is the sorted distinct bigrams outside the patch, followed by those inside it.
        """
        bigrams, inverse = np.unique(
            shape.bigrams(self.contexts, self.tokens), return_inverse=True
        )
        chunks = (inverse[~self.in_patch], inverse[self.in_patch])
        request_order = np.concatenate(
            [np.flatnonzero(np.bincount(chunk)) for chunk in chunks]
        )
        positions = np.empty(len(bigrams), np.int64)
        positions[request_order] = np.arange(len(request_order))
        return positions[inverse]

    def losses(
        self,
        bigram_totals: pa.Table,
        shape: _ModelDimensions,
        words: list,
        discount_totals: list,
    ) -> pa.Table:
        """Compute each document's mean leave-one-out loss under both models.

        For each model, ``bigram_totals`` holds the total counts of the block's bigrams, ``words``
        the unigram counts, and ``discount_totals`` the mass discounted per context token. The last
        two list all common tokens followed by the block's rare tokens, in id order.
        """
        token_idx = self.tokens.copy()
        is_rare = self.tokens >= shape.common
        token_idx[is_rare] = (
            shape.common + np.unique(token_idx[is_rare], return_inverse=True)[1]
        )
        context_idx = np.roll(token_idx, 1)
        doc_idx = arrays.sizes_to_segment_ids(self.sizes)
        bigram_idx = self.bigram_places(shape)
        _, doc_bigram_counts = _count_within_documents(doc_idx, bigram_idx)
        token_groups, doc_token_counts = _count_within_documents(doc_idx, self.tokens)
        context_groups = np.roll(token_groups, 1)
        doc_context_counts = np.roll(doc_token_counts, 1)
        columns = {"doc_id": self.doc_ids, "n_tokens": self.sizes}
        training_masks = (self.in_target, True)
        models = zip(
            _MODELS,
            shape.scales,
            shape.n_tokens,
            words,
            discount_totals,
            training_masks,
        )
        for (
            model,
            scale,
            n_tokens,
            unigram_counts,
            context_discounts,
            in_training,
        ) in models:
            unigram_probs = (
                scale * (unigram_counts[token_idx] - in_training * doc_token_counts) + 1
            )
            unigram_probs /= (
                scale * (n_tokens - in_training * self.sizes[doc_idx]) + shape.size
            )
            bigram_counts = arrays.unpack_segments(bigram_totals[model], _COUNT)[
                bigram_idx
            ].astype(float)
            adjusted_counts = scale * np.maximum(
                bigram_counts - in_training * doc_bigram_counts, 0
            )
            discounts = np.minimum(adjusted_counts, shape.discount)
            discount_deltas = (
                np.minimum(scale * bigram_counts, shape.discount) - discounts
            ) / doc_bigram_counts
            # Add one pseudo-count so a context unique to this document backs off to the unigram model.
            doc_discounts = np.bincount(context_groups, discount_deltas)[context_groups]
            backoff_mass = 1 + np.maximum(
                context_discounts[context_idx] - doc_discounts, 0
            )
            context_counts = 1 + scale * (
                unigram_counts[context_idx] - in_training * doc_context_counts
            )
            token_losses = -np.log2(
                (adjusted_counts - discounts + backoff_mass * unigram_probs)
                / context_counts
            )
            columns[f"{model}_loss"] = np.bincount(doc_idx, token_losses) / self.sizes
        return pa.table(columns)


@dataclass(frozen=True)
class _BigramChunk:
    """Either the patch bigrams or the non-patch bigrams of one block."""

    block: int
    is_patch: bool
    contexts: np.ndarray
    tokens: np.ndarray
    in_target: np.ndarray


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(row_idx, 1) for batch in batches for row_idx in range(len(batch))
    )


def _iter_bigram_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[_BigramChunk]:
    for row in _rows(batches):
        block_id = row["block"][0].as_py()
        if row["patch"][0].is_valid:
            contexts, tokens, target_flags = _decompress_tokens(row["patch"]).reshape(
                3, -1
            )
            yield _BigramChunk(block_id, True, contexts, tokens, target_flags == 1)
        else:
            block = _TokenBlock(row)
            columns = (block.contexts, block.tokens, block.in_target)
            yield _BigramChunk(
                block_id, False, *(column[~block.in_patch] for column in columns)
            )


def _iter_token_occurrences(
    batches: Iterable[pa.RecordBatch], common: int
) -> Occurrences:
    """Yield tokens and target flags. Rare tokens map to ``common``, used only for overall totals."""
    return (
        (np.minimum(chunk.tokens, common), chunk.in_target)
        for chunk in _iter_bigram_chunks(batches)
    )


def _compute_rare_token_totals(
    patches: DataFrame, discounts: DataFrame, common: int
) -> DataFrame:
    """Compute the corpus-wide ``_TOKEN_TOTAL_COLUMNS`` for each rare ``token`` in each ``block``."""

    def count_rare_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in _iter_bigram_chunks(batches):
            is_rare = chunk.tokens >= common
            tokens, inverse = np.unique(chunk.tokens[is_rare], return_inverse=True)
            yield {
                "block": np.full(len(tokens), chunk.block),
                "token": tokens,
                "target": np.bincount(
                    inverse[chunk.in_target[is_rare]], minlength=len(tokens)
                ),
                "background": np.bincount(inverse),
            }

    def sum_by_token(df: DataFrame, suffix: str) -> DataFrame:
        sum_exprs = (
            F.sum(model).cast("double").alias(f"{model}_{suffix}") for model in _MODELS
        )
        return df.groupBy("token").agg(*sum_exprs)

    block_counts = map_batches(patches, count_rare_tokens, _TOKEN_USAGE_FIELDS)
    rare_discounts = discounts.where(col("context") >= common).withColumnRenamed(
        "context", "token"
    )
    totals = sum_by_token(block_counts, "count").join(
        sum_by_token(rare_discounts, "freed"), "token"
    )
    return block_counts.select("block", "token").join(totals, "token")


def _count_within_documents(
    doc_idx: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group items by document and value, and return each item's group id and group size."""
    _, group_ids, counts = np.unique(
        (doc_idx << 32) | items, return_inverse=True, return_counts=True
    )
    return group_ids, counts[group_ids]


def _compute_bigram_totals(
    chunks: DataFrame, shape: _ModelDimensions, n_tokens: int
) -> DataFrame:
    """Compute both models' total counts for each chunk's bigrams, one row per chunk and bucket.

    Rows with a null block hold the discounted mass per context. There is one such row per task for
    common contexts, and one per bucket for rare contexts.

    Each task reads a bucket's rows twice: first to aggregate counts, then to look up the totals.
    Spark's sort buffers the rows between passes, spilling to disk if needed, so the task only keeps
    one bucket's distinct bigrams in memory. Buckets are assigned to tasks round-robin, because
    hash-partitioning so few keys would cause heavy skew.
    """
    n_partitions = get_shuffle_partitions(chunks.sparkSession)
    n_buckets = n_partitions * (1 + n_tokens // (n_partitions * _TOKENS_PER_BUCKET))

    def emit_count_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in _iter_bigram_chunks(batches):
            hashes = shape.bigrams(chunk.contexts, chunk.tokens)
            bigrams, inverse = np.unique(hashes, return_inverse=True)
            bucket_ids = ((bigrams >> 32) * n_buckets >> 32).view(np.int64)
            offsets = arrays.find_run_offsets(bucket_ids)
            counts = np.bincount(inverse, chunk.in_target), np.bincount(inverse)
            yield {
                "block": np.full(len(offsets) - 1, chunk.block),
                "is_patch": np.full(len(offsets) - 1, chunk.is_patch),
                "bucket": bucket_ids[offsets[:-1]],
                "bigrams": arrays.pack_segments(bigrams.astype(_BIGRAM), offsets),
                **_pack_counts(counts, offsets),
            }

    two_pass_requests = (
        map_batches(chunks, emit_count_requests, _REQUEST_FIELDS)
        .repartitionById(n_partitions, (col("bucket") % n_partitions).cast("int"))
        .withColumn("asking", explode(lit([False, True])))
        .sortWithinPartitions("bucket", "asking")
    )
    return map_batches(
        two_pass_requests,
        partial(_aggregate_count_requests, shape=shape),
        _RESPONSE_FIELDS,
    )


def _pack_counts(counts: Iterable[np.ndarray], offsets: np.ndarray) -> Columns:
    return {
        model: arrays.pack_segments(values.astype(_COUNT), offsets)
        for model, values in zip(_MODELS, counts)
    }


def _aggregate_count_requests(
    batches: Iterable[pa.RecordBatch], shape: _ModelDimensions
) -> Iterator[Columns]:
    common_discounts = np.zeros((len(_MODELS), shape.common))
    for (_, is_lookup), group in groupby(_stretches(batches), key=itemgetter(0)):
        bucket_batches = (batch for _, batch in group)
        if not is_lookup:
            bigrams, totals = _sum_counts(bucket_batches)
            contexts = shape.contexts(bigrams)
            is_rare = contexts >= shape.common
            discounts = np.minimum(
                np.array(shape.scales)[:, None] * totals, shape.discount
            )
            for context_discounts, amounts in zip(common_discounts, discounts):
                np.add.at(context_discounts, contexts[~is_rare], amounts[~is_rare])
            rare_contexts, inverse = np.unique(contexts[is_rare], return_inverse=True)
            yield _build_discounts_row(
                rare_contexts,
                (np.bincount(inverse, amounts[is_rare]) for amounts in discounts),
            )
            continue
        for batch in bucket_batches:
            bigram_idx = np.searchsorted(
                bigrams, arrays.unpack_segments(batch["bigrams"], _BIGRAM)
            )
            offsets = (
                arrays.sizes_to_offsets(pc.binary_length(batch["bigrams"]))
                // _BIGRAM.itemsize
            )
            routing_cols = {name: batch[name] for name in _ROUTING_FIELDS} | {
                "discounts": [None] * len(batch)
            }
            yield {
                **routing_cols,
                **_pack_counts((counts[bigram_idx] for counts in totals), offsets),
            }
    seen_contexts = np.flatnonzero(common_discounts.any(axis=0))
    yield _build_discounts_row(seen_contexts, common_discounts[:, seen_contexts])


def _build_discounts_row(
    contexts: np.ndarray, amounts: Iterable[np.ndarray]
) -> Columns:
    fields = [
        contexts.astype(np.int32),
        *(values.astype(np.float32) for values in amounts),
    ]
    discounts = arrays.to_list_array(
        pa.StructArray.from_arrays(fields, type=_DISCOUNT_TYPE), [0, len(contexts)]
    )
    return dict.fromkeys(_RESPONSE_FIELDS, [None]) | {"discounts": discounts}


def _stretches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches into runs of equal ``(bucket, asking)`` and yield each run with its key."""
    for batch in batches:
        bucket_ids = batch["bucket"].to_numpy()
        is_lookup = batch["asking"].to_numpy(zero_copy_only=False)
        for start, end in pairwise(arrays.find_run_offsets(bucket_ids, is_lookup)):
            yield (bucket_ids[start], is_lookup[start]), batch[start:end]


def _sum_counts(
    bucket_batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a bucket's sorted distinct bigrams and their total counts in each model."""

    def merge_counts(tables: list[list[np.ndarray]]) -> list[np.ndarray]:
        bigrams, *counts = map(np.concatenate, zip(*tables))
        unique_bigrams, inverse = np.unique(bigrams, return_inverse=True)
        return [unique_bigrams, *(np.bincount(inverse, values) for values in counts)]

    tables, n_unmerged = [], 0
    for batch in bucket_batches:
        counts = (arrays.unpack_segments(batch[model], _COUNT) for model in _MODELS)
        tables.append([arrays.unpack_segments(batch["bigrams"], _BIGRAM), *counts])
        n_unmerged += len(tables[-1][0])
        if n_unmerged > _TOKENS_PER_BUCKET:
            tables, n_unmerged = [merge_counts(tables)], 0
    bigrams, *totals = merge_counts(tables)
    return bigrams, totals
