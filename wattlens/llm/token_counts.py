"""Token counts of whole texts under a byte-level BPE vocabulary.

Counting needs no token ids, only how many symbols are left when no merge
applies.  The pre-tokens of many texts are held as one ragged array, and in
each round every sequence applies its lowest-ranked pair at the same time.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.llm.text_batches import byte_level_pieces, slices, sum_runs, with_space
from wattlens.session import table_path

#: How byte-level BPE splits a text into pre-tokens.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

#: Distinct pieces a task remembers before it starts afresh; bounds memory, not results.
MAX_PIECES = 800_000


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: printable
    Latin-1 bytes stand for themselves, the others for the characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def _shifted(flags: np.ndarray) -> np.ndarray:
    """Whether the flag before each place is set."""
    out = np.zeros_like(flags)
    out[1:] = flags[:-1]
    return out


class SymbolCounter:
    """Counts the symbols that byte-level BPE leaves of each byte sequence."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary = spec["model"]["vocab"]
        self.specials = [t["content"] for t in spec["added_tokens"]]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.byte_symbol = np.array([vocabulary[c] for c in byte_characters()], np.int64)
        self.width = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.never = len(pairs)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], self.never)

    def count(self, sequences: list[bytes]) -> np.ndarray:
        """Symbols left of each sequence once no pair of neighbours can merge."""
        size = np.fromiter(map(len, sequences), np.int64, len(sequences))
        left_over = size.copy()
        symbol = self.byte_symbol[np.frombuffer(b"".join(sequences), np.uint8)]
        owner = np.repeat(np.arange(len(sequences)), size)
        # rank[i] belongs to the pair of symbol i and its right neighbour.
        rank = np.full(len(symbol), self.never)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inside] = self._ranks(symbol[inside], symbol[inside + 1])
        while len(symbol):
            start = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            length = np.diff(np.r_[start, len(owner)])
            lowest = np.minimum.reduceat(rank, start)
            left_over[owner[start]] = length
            live = np.repeat(lowest < self.never, length)
            merge = (rank == np.repeat(lowest, length))[live]
            symbol, owner, rank = symbol[live], owner[live], rank[live]
            # In a run such as "aaaa" neighbouring pairs overlap: take every other one, from the left.
            at = np.arange(len(merge))
            run_start = np.maximum.accumulate(np.where(merge & ~_shifted(merge), at, 0))
            merge &= (at - run_start) % 2 == 0
            symbol[merge] = self.merged[rank[merge]]
            keep = ~_shifted(merge)
            symbol, owner, rank, merge = symbol[keep], owner[keep], rank[keep], merge[keep]
            changed = np.flatnonzero(merge)
            rank[changed] = self.never
            pair = np.union1d(changed, changed[changed > 0] - 1)
            pair = pair[pair < len(owner) - 1]
            pair = pair[owner[pair] == owner[pair + 1]]
            rank[pair] = self._ranks(symbol[pair], symbol[pair + 1])
        return left_over


class TokenCounter:
    """Token counts of texts, tokenizing each distinct piece of text once."""

    def __init__(self, tokenizer_file: str):
        self.symbols = SymbolCounter(tokenizer_file)
        self.special = regex.compile("|".join(map(regex.escape, self.symbols.specials)) or r"(?!)")
        self._forget()

    def _forget(self) -> None:
        self.codes = byte_level_pieces()
        self.tokens = np.zeros(0, np.int64)

    def _count_pieces(self, pieces: list[str]) -> np.ndarray:
        """Each special string is one token; what lies between is split into pre-tokens."""
        words: dict[str, int] = {}
        found, per_piece = [], np.zeros(len(pieces), np.int64)
        specials = np.zeros(len(pieces), np.int64)
        for i, piece in enumerate(pieces):
            before = len(found)
            parts = self.special.split(piece) if "<" in piece else [piece]
            specials[i] = len(parts) - 1
            for part in parts:
                found += [words.setdefault(w, len(words)) for w in PRE_TOKEN.findall(part)]
            per_piece[i] = len(found) - before
        if not words:
            return specials
        counts = self.symbols.count([w.encode("utf-8", "replace") for w in words])
        return specials + sum_runs(counts[np.array(found, np.int64)], per_piece)

    def count(self, texts: list[str]) -> np.ndarray:
        if len(self.codes) > MAX_PIECES:
            self._forget()
        known = len(self.codes)
        codes = [self.codes.of(t) for t in texts]
        fresh = self.codes.since(known)
        step = 50_000
        self.tokens = np.concatenate([self.tokens] + [
            self._count_pieces([with_space(p) for p in fresh[i:i + step]]) for i in range(0, len(fresh), step)])
        return sum_runs(self.tokens[np.concatenate(codes)], np.fromiter(map(len, codes), np.int64, len(codes)))


_COUNTERS: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                 text_column: str = "text", max_tokens: int = 1024) -> DataFrame:
    """Bytes and tokens of each text, and whether it exceeds ``max_tokens``.

    A null text counts as empty: 0 bytes, 0 tokens.  Repeated rows and null
    ids are kept, one result row for each input row; other columns are
    ignored.  The counts are those of the tokenizer file itself without
    added special tokens; a special string inside a text is one token.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker process serves many tasks; what it learned of the vocabulary is kept.
        counter = _COUNTERS.setdefault(tokenizer_file, None) or TokenCounter(tokenizer_file)
        _COUNTERS[tokenizer_file] = counter
        for batch in slices(batches):
            counts = counter.count([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                ["id", "n_bytes", "n_tokens"])

    text = F.col(text_column)
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(counted, f"id {kind}, n_bytes long, n_tokens long").select(
        F.col("id").alias(id_column), "n_bytes", "n_tokens",
        (F.col("n_tokens") > max_tokens).alias("over_limit"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, to plan a training budget and find texts over the context length."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(table_path(data_dir, "documents")), tokenizer)
