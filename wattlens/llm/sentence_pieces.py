"""SentencePiece encoding and decoding with a Viterbi pass that words with a common beginning share.

A text is cut into marked words ("▁word").  The distinct ones are sorted, so
that going through them is a depth-first walk of their prefix tree, and the
forward pass over a word starts where it departs from the word before.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wattlens.llm.text_batches import PieceCodes, held_in_worker, ragged_positions, slices, sum_runs
from wattlens.session import table_path

#: Distinct words a task remembers before it starts afresh; bounds memory, not results.
MAX_WORDS = 1_000_000

MARK = "▁"


class SharedPrefixViterbi:
    """The best division of words into scored pieces.

    With ``merging`` false, that is the division with the highest sum of
    scores (a unigram model).  With ``merging`` true the scores are merge
    priorities (a BPE model): a path may only put two pieces side by side if
    merging their characters leaves exactly these two, and one path to each
    position passes, the one that merging the whole word gives.
    """

    def __init__(self, scores: dict[str, float], merging: bool):
        self.scores, self.merging = scores, merging
        #: The score of every ending of a piece, None if it is no piece itself.
        self.endings = {p[i:]: scores.get(p[i:]) for p in scores for i in range(len(p))}
        self.lowest = min(scores.values(), default=0.0) - 10
        self.adjacent = functools.lru_cache(1 << 20)(self._adjacent)

    def _adjacent(self, left: str, right: str) -> bool:
        return self._merge(left + right) == [p for p in (left, right) if p]

    def _merge(self, text: str) -> list[str]:
        pieces = list(text)
        while True:
            joined = [self.scores.get(a + b, -np.inf) for a, b in zip(pieces, pieces[1:])]
            best = max(joined, default=-np.inf)
            if best == -np.inf:
                return pieces
            at = joined.index(best)
            pieces[at:at + 2] = [pieces[at] + pieces[at + 1]]

    def divide(self, words: list[str]) -> Iterator[list[str]]:
        """The pieces of each word; a character that no piece holds stands alone.  ``words`` must be sorted."""
        before, best, last = "", [0.0], [""]
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:], last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                self._step(word, end, best, last)
            before, at, pieces = word, len(word), []
            while at:
                pieces.append(last[at])
                at -= len(last[at])
            yield pieces[::-1]

    def _step(self, word: str, end: int, best: list[float], last: list[str]) -> None:
        """Extend the forward scores and last pieces to the prefix of length ``end``."""
        top, piece, endings, adjacent = -np.inf, word[end - 1], self.endings, self.adjacent
        for start in range(end - 1, -1, -1):
            ending = word[start:end]
            if ending not in endings:
                break
            score = endings[ending]
            if score is None:
                continue
            if self.merging:
                if adjacent(last[start], ending):
                    top, piece = best[start] + score, ending
                    break
            elif best[start] + score > top:
                top, piece = best[start] + score, ending
        best.append(top if top > -np.inf else best[end - 1] + self.lowest)
        last.append(piece)


class PieceCoder:
    """Encodes and decodes texts with the pieces of a SentencePiece model file."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        every = range(model.vocab_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in every]
        self.ids = {model.id_to_piece(i): i for i in every if not special[i]}
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in every if model.is_byte(i)}
        self.unknown = model.unk_id()
        scores = {p: model.get_score(i) for p, i in self.ids.items()}
        # Merge priorities are whole numbers, log probabilities are not.
        self.viterbi = SharedPrefixViterbi(scores, merging=all(s == int(s) for s in scores.values()))
        in_bytes = {i: bytes([b]) for b, i in self.bytes.items()}
        self.decoded = [in_bytes.get(i, b"" if special[i] else model.id_to_piece(i).replace(MARK, " ").encode()) for i in every]
        self._forget()

    def _forget(self) -> None:
        # A word's mark joins the characters after it, so a run of spaces stays with the word that it leads.
        self.codes = PieceCodes(r"(?<=[^ ▁]) ", lambda text: "  " not in text and MARK not in text and text[:1] != " ")
        self.flat = np.zeros(0, np.int32)
        self.start = self.length = np.zeros(0, np.int64)

    def _ids(self, piece: str) -> list[int]:
        found = self.ids.get(piece)
        if found is not None:
            return [found]
        return [self.bytes.get(b, self.unknown) for b in piece.encode("utf-8", "replace")] if self.bytes else [self.unknown]

    def _learn(self, pieces: list) -> None:
        words = ["" if p == ("",) else MARK + (p[0] if isinstance(p, tuple) else p).replace(" ", MARK) for p in pieces]
        order = sorted(range(len(words)), key=words.__getitem__)
        length, start, ids = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), []
        for i, division in zip(order, self.viterbi.divide([words[i] for i in order]), strict=True):
            start[i] = len(ids)
            for piece in division:
                ids += self._ids(piece)
            length[i] = len(ids) - start[i]
        self.start = np.concatenate([self.start, start + len(self.flat)])
        self.length = np.concatenate([self.length, length])
        self.flat = np.concatenate([self.flat, np.array(ids, np.int32)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all the texts, one after the other, and the number of each."""
        if len(self.codes) > MAX_WORDS:
            self._forget()
        known = len(self.codes)
        codes = [self.codes.of(t) for t in texts]
        self._learn(self.codes.since(known))
        words = np.concatenate(codes)
        length = self.length[words]
        ids = self.flat[ragged_positions(self.start[words], length)]
        return ids, sum_runs(length, np.fromiter(map(len, codes), np.int64, len(codes)))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.decoded.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode_pieces(docs: DataFrame, model_file: str, keep: list[str], text_column: str = "text") -> DataFrame:
    """The columns ``keep`` with ``piece_ids`` of each whole text and ``restored``, whether decoding them gives the text back.

    A null or empty text has no pieces.  The character ▁ stands for a space
    in the model and is restored as one.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = held_in_worker(model_file, lambda: PieceCoder(model_file))
        for batch in slices(batches, "_text"):
            texts = [t or "" for t in batch.column("_text").to_pylist()]
            ids, size = coder.encode(texts)
            offsets = np.concatenate([[0], np.cumsum(size)])
            flat = ids.tolist()
            restored = [coder.decode(flat[a:b]) == t.replace(MARK, " ") for t, a, b in zip(texts, offsets, offsets[1:])]
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), lists, pa.array(restored)],
                                             [*keep, "piece_ids", "restored"])

    rows = docs.select(*keep, F.col(text_column).alias("_text"))
    schema = docs.select(*keep, F.array().cast("array<int>").alias("piece_ids"), F.lit(True).alias("restored")).schema
    return rows.mapInArrow(encode, schema)


def piece_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    return encode_pieces(spark.read.parquet(table_path(data_dir, "documents")), piece_model(), ["doc_id"])
