"""Token counts of documents under a unigram model, without tokenizing every word.

The distinct words of a slice of documents form a trie. Forward scores are
computed once per trie node, level by level, so a prefix shared by many words
costs one computation; each word's token count is stored at its last node.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.words import ODD, BYTE_VALUES, span_hashes, text_slices, word_spans

#: Stands before every word in the vocabulary.
WORD_START = "▁".encode()
#: Score of a byte that no piece covers.
BYTE_SCORE = -20.0
INVERSE = np.uint64(pow(int(ODD), -1, 2**64))


def unigram_pieces(folder: str) -> dict[bytes, float]:
    """Pieces of the public 32k vocabulary with log probabilities.

    The vocabulary lists pieces by falling frequency, without the
    frequencies; they are taken to fall as one over the rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    ids = [i for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    total = np.log(np.sum(1 / np.arange(1, len(ids) + 1)))
    return {model.id_to_piece(i).encode(): float(-np.log(rank) - total) for rank, i in enumerate(ids, 1)}


def piece_tables(pieces: dict[bytes, float]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length in bytes, the sorted hashes of its pieces and their scores."""
    tables = {}
    for size in sorted({len(piece) for piece in pieces}):
        own = [piece for piece in pieces if len(piece) == size]
        codes = np.frombuffer(b"".join(own), np.uint8).reshape(len(own), size)
        hashes = (BYTE_VALUES[codes] * _powers(ODD, size)).sum(1, dtype=np.uint64)
        order = np.argsort(hashes)
        tables[size] = hashes[order], np.array([pieces[piece] for piece in own])[order]
    return tables


def _powers(base: np.uint64, size: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(size - 1, 0), base)]))[:size]


def count_tokens(words: list[bytes], tables: dict[int, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Tokens of the best segmentation of each word; ``words`` are distinct and sorted."""
    marked = [WORD_START + word for word in words]
    data = np.frombuffer(b"".join(marked), np.uint8)
    lengths = np.array([len(word) for word in marked])
    begin = np.cumsum(lengths) - lengths
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * _powers(ODD, len(data)))])
    down = _powers(INVERSE, len(data) + 1)

    result = np.zeros(len(words), np.int64)
    longest = max(tables)
    active = np.arange(len(words))
    scores, tokens = [np.zeros(len(words))], [np.zeros(len(words), np.int64)]  # by word, of the last levels
    for depth in range(1, int(lengths.max(initial=0)) + 1):
        still = lengths[active] >= depth
        active = active[still]
        scores, tokens = [x[still] for x in scores[-longest:]], [x[still] for x in tokens[-longest:]]
        end = begin[active] + depth
        prefix = (sums[end] - sums[begin[active]]) * down[begin[active]]
        new = np.concatenate([[True], prefix[1:] != prefix[:-1]])  # sorted words of one node stand together
        node, first = np.cumsum(new) - 1, np.flatnonzero(new)
        best, used = scores[-1][first] + BYTE_SCORE, tokens[-1][first] + 1
        for size, (hashes, values) in tables.items():
            if size > depth:
                break
            start = end[first] - size
            part = (sums[end[first]] - sums[start]) * down[start]
            at = np.minimum(np.searchsorted(hashes, part), len(hashes) - 1)
            score = np.where(hashes[at] == part, scores[-size][first] + values[at], -np.inf)
            better = score > best
            best, used = np.where(better, score, best), np.where(better, tokens[-size][first] + 1, used)
        scores.append(best[node])
        tokens.append(used[node])
        done = lengths[active] == depth
        result[active[done]] = tokens[-1][done]
    return result


def _counts(folder: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = piece_tables(unigram_pieces(folder))
        for rows, texts in text_slices(batches, 12_000_000):
            raw = b"\n".join(texts)
            data = np.frombuffer(raw, np.uint8)
            starts, ends = word_spans(data)
            codes, distinct = pd.factorize(span_hashes(data, starts, ends))
            firsts = np.zeros(len(distinct), np.int64)
            firsts[codes[::-1]] = np.arange(len(codes))[::-1]
            words = [raw[a:b] for a, b in zip(starts[firsts].tolist(), ends[firsts].tolist())]
            order = np.array(sorted(range(len(words)), key=words.__getitem__), np.int64)
            tokens = np.zeros(len(words), np.int64)
            tokens[order] = count_tokens([words[i] for i in order], tables)
            borders = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
            upto = np.concatenate([[0], np.cumsum(tokens[codes])])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(borders)), pa.array(np.diff(upto[borders]))], ["doc_id", "n_words", "n_tokens"]
            )

    return run


def token_counts(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for every row; no text leaves its task.

    Words are runs outside ASCII white space, each with a word-start mark; a
    byte outside the vocabulary counts as one token. A null or empty text has
    no tokens. Repeated rows and rows without doc_id are counted like others.
    """
    return docs.select("doc_id", "text").mapInArrow(_counts(tokenizer_dir), "doc_id bigint, n_words bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Unigram token counts of all documents."""
    return token_counts(spark.read.parquet(f"{tables}/documents.parquet"), os.environ["TOKENIZER_DIR"])
