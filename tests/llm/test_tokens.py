"""Packing and token counts against the public tokenizer and a plain search over segmentations."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from quarry.llm.packing import pack_documents, solve_configurations
from quarry.llm.token_counts import BYTE_SCORE, WORD_START, count_tokens, piece_tables, token_counts, unigram_pieces

TEXTS = [None, "", " ", "  two  spaces \n\n here ", "don't we'll\tgo", "été  x  y", "a <|endoftext|> b", "word " * 3000, "x" * 5000]


def test_packed_pieces_hold_the_tokens_of_every_document(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    rows = pack_documents(docs, folder).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for doc_id, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own[:-1])]).tolist()
        assert all(r.length == 1024 for r in own[1:])
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [at for at, _ in own] == np.cumsum([0, *(n for _, n in own[:-1])]).tolist()
        assert sum(n for _, n in own) <= 1024
    assert pack_documents(docs.limit(0), folder).count() == 0


def test_configurations_use_every_piece_in_few_sequences():
    counts = np.bincount(np.random.default_rng(2).integers(1, 1025, 20_000), minlength=1025)
    used, sequences = Counter(), 0
    for pattern, times in solve_configurations(counts):
        assert sum(length * n for length, n in pattern.items()) <= 1024
        sequences += times
        used.update({length: n * times for length, n in pattern.items()})
    assert used == Counter(dict(enumerate(counts.tolist())))
    assert sequences <= 1.02 * (counts * np.arange(1025)).sum() / 1024


def test_trie_counts_equal_a_plain_search():
    pieces = unigram_pieces(os.environ["TOKENIZER_DIR"])

    def plain(word: bytes) -> tuple[float, int]:
        word = WORD_START + word
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = [(best[end - 1][0] + BYTE_SCORE, best[end - 1][1] + 1)]
            options += [(best[i][0] + pieces[word[i:end]], best[i][1] + 1) for i in range(end) if word[i:end] in pieces]
            best.append(max(options, key=lambda option: option[0]))
        return best[-1]

    words = sorted(w.encode() for w in {"the", "then", "there", "theatre", "café", "你好", "x" * 70, "Unbelievable!", "a"})
    assert count_tokens(words, piece_tables(pieces)).tolist() == [plain(word)[1] for word in words]


def test_token_counts_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, " "), (3, "the the\nthe"), (None, "the")], "doc_id bigint, text string")
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts(docs, os.environ["TOKENIZER_DIR"]).collect()}
    assert found == {1: (0, 0), 2: (0, 0), 3: (3, 3), None: (1, 1)}
