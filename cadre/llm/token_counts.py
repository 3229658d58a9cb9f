"""Count greedy WordPiece tokens in linear time without materializing them.

The automaton implements LinMaxMatch from Song et al., "Fast WordPiece Tokenization" (2021), with
each list of failure pops replaced by its length.
"""

from collections import defaultdict, deque
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from cadre.llm.arrays import segment_sums
from cadre.llm.execution import Columns, make_text_udf
from cadre.llm.words import WordBatch

# Node ids are multiples of 256, so node + byte uniquely identifies an edge.
_CONTINUING, _INITIAL = 0, 256
_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
_COUNT_FIELDS = {
    "n_words": pa.int64(),
    "n_tokens": pa.int64(),
    "n_unknown_words": pa.int64(),
}


@dataclass(frozen=True)
class WordPieces:
    """A vocabulary of UTF-8 encoded word-initial and continuation pieces.

    If ``initial`` contains the empty piece, it adds one token when no other initial piece matches.
    """

    initial: frozenset[bytes]
    continuing: frozenset[bytes]

    @classmethod
    def from_list(
        cls, pieces: Iterable[str], continuation_prefix: str = "##"
    ) -> "WordPieces":
        """Parse ``vocab.txt`` lines, where ``continuation_prefix`` marks continuation pieces."""
        initial, continuing = set(), set()
        for piece in filter(None, pieces):
            if piece.startswith(continuation_prefix) and piece != continuation_prefix:
                continuing.add(piece.removeprefix(continuation_prefix).encode())
            else:
                initial.add(piece.encode())
        return cls(frozenset(initial), frozenset(continuing))

    @classmethod
    def from_sentencepiece(cls, path: str) -> "WordPieces":
        """Load a SentencePiece vocabulary, treating byte-fallback tokens as continuation pieces."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        initial, continuing = set(), set()
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                continuing.add(bytes([int(piece.strip("<>"), 16)]))
            elif piece.startswith(_WORD_START):
                initial.add(piece.removeprefix(_WORD_START).encode())
            elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
                continuing.add(piece.encode())
        return cls(frozenset(initial), frozenset(continuing))


def count_tokens(docs: DataFrame, pieces: WordPieces) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown_words`` for each row.

    Words are tokenized left to right, longest match first. A word that cannot be tokenized counts
    as one unknown token; there is no maximum word length. Null and blank texts have zero counts,
    duplicate rows are preserved, and other columns are ignored. Runs in one scan with no shuffle.
    """
    automaton = _WordPieceAutomaton(pieces)
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        (automaton.edges, automaton.failures)
    )

    def count_batch(texts: pa.Array) -> Columns:
        words = WordBatch(texts)
        encoded = words.strings().dictionary_encode()
        edges, failures = broadcast_tables.value
        piece_counts = [
            _count_pieces(word, edges, failures)
            for word in encoded.dictionary.to_pandas()
        ]
        tokens_per_word = np.array(piece_counts, np.int64)[encoded.indices.to_numpy()]
        return {
            "n_words": words.counts,
            "n_tokens": segment_sums(np.maximum(tokens_per_word, 1), words.bounds),
            "n_unknown_words": segment_sums(tokens_per_word == 0, words.bounds),
        }

    count_udf = make_text_udf(docs.sparkSession, count_batch, _COUNT_FIELDS)
    return docs.select("doc_id", count_udf("text").alias("counts")).select(
        "doc_id", "counts.*"
    )


class _WordPieceAutomaton:
    """Tries of word-initial and continuation pieces, with failure links for unmatched bytes.

    Attributes:
        edges: Maps ``node + byte`` to the child node.
        failures: Maps a node to its failure link (the node for the suffix left after popping the
            longest matching pieces) and the number of pieces popped. Absent if they cannot be popped.
    """

    def __init__(self, pieces: WordPieces):
        self.edges: dict[int, int] = {}
        self.failures: dict[int, tuple[int, int]] = {}
        self._children: dict[int, list[tuple[int, int]]] = defaultdict(list)
        # Build the continuation trie first, because all failure links point into it.
        tries = {_CONTINUING: pieces.continuing - {b""}, _INITIAL: pieces.initial}
        for root, vocabulary in tries.items():
            for piece in sorted(vocabulary):
                self.failures[self._insert(root, piece)] = (_CONTINUING, 1)
            self._link_failures(root)

    def _insert(self, node: int, piece: bytes) -> int:
        for byte in piece:
            if node + byte not in self.edges:
                self.edges[node + byte] = _INITIAL + 256 * (len(self.edges) + 1)
                self._children[node].append((byte, self.edges[node + byte]))
            node = self.edges[node + byte]
        return node

    def _link_failures(self, root: int) -> None:
        queue = deque([root])
        while queue:
            parent = queue.popleft()
            for byte, child in self._children[parent]:
                queue.append(child)
                node, total_pops = parent, 0
                while child not in self.failures and node in self.failures:
                    node, num_pops = self.failures[node]
                    total_pops += num_pops
                    if node + byte in self.edges:
                        self.failures[child] = (self.edges[node + byte], total_pops)


def _count_pieces(
    word: bytes, edges: dict[int, int], failures: dict[int, tuple[int, int]]
) -> int:
    """Count a word's pieces in a single pass, returning 0 if it cannot be tokenized."""
    node, count = _INITIAL, 0
    for byte in word:
        while (child := edges.get(node + byte)) is None:
            if node not in failures:
                return 0
            node, num_pops = failures[node]
            count += num_pops
        node = child
    while node in failures:
        node, num_pops = failures[node]
        count += num_pops
    return count if node == _CONTINUING else 0
