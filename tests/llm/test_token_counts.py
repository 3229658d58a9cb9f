"""Test the automaton's token counts against greedy longest-match tokenization."""

import random

import pytest

from cadre.llm.queries import WORD_PIECES_FILE, resolve_tokenizer_path
from cadre.llm.token_counts import WordPieces, count_tokens
from tests.llm.support import make_edge_case_rows, sort_rows, documents, words


def greedy_token_counts(text, vocab):
    """Return word, token and unknown-word counts using a brute-force longest-match search."""
    max_piece_length = max(map(len, vocab.initial | vocab.continuing))

    def count_pieces(word):
        count, offset, candidates = 0, 0, vocab.initial
        while offset < len(word):
            sizes = range(min(max_piece_length, len(word) - offset), -1, -1)
            size = next(
                (size for size in sizes if word[offset : offset + size] in candidates),
                None,
            )
            if size is None:
                return 0
            count, offset, candidates = count + 1, offset + size, vocab.continuing
        return count

    piece_counts = [count_pieces(word.encode()) for word in words(text)]
    return (
        len(piece_counts),
        sum(max(n, 1) for n in piece_counts),
        piece_counts.count(0),
    )


def test_counts_match_hand_computed_example(spark):
    vocab = WordPieces.from_list(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    rows = enumerate(["abcdz", "abcdx abcdy", "abcd", "b", "##b"])
    assert sort_rows(count_tokens(documents(spark, rows), vocab).collect()) == [
        (0, 1, 4, 0),
        (1, 2, 4, 0),
        (2, 1, 1, 1),
        (3, 1, 1, 1),
        (4, 1, 1, 1),
    ]


@pytest.mark.parametrize("seed", range(4))
def test_random_overlapping_pieces_match_greedy_tokenization(spark, seed):
    rng = random.Random(seed)

    def random_string(max_length):
        return "".join(rng.choices("abé", k=rng.randint(1, max_length)))

    vocab = WordPieces.from_list(
        rng.choice(["", "##", "##"]) + random_string(5) for _ in range(60)
    )
    rows = [
        (doc_id, " ".join(random_string(12) for _ in range(5))) for doc_id in range(400)
    ]
    expected = [(doc_id, *greedy_token_counts(text, vocab)) for doc_id, text in rows]
    assert sort_rows(
        count_tokens(documents(spark, rows), vocab).collect()
    ) == sort_rows(expected)


def test_sentencepiece_vocabulary_handles_edge_case_rows(spark):
    vocab = WordPieces.from_sentencepiece(resolve_tokenizer_path(WORD_PIECES_FILE))
    expected = [
        (doc_id, *greedy_token_counts(text, vocab))
        for doc_id, text in make_edge_case_rows()
    ]
    assert sort_rows(
        count_tokens(documents(spark, make_edge_case_rows()), vocab).collect()
    ) == sort_rows(expected)
    assert not any(unknown_count for *_, unknown_count in expected)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), WordPieces.from_list([])).collect() == []
