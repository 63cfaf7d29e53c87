"""Byte-level BPE encoding and decoding with an Aho-Corasick automaton.

A text is split by the vocabulary's pattern. Each piece is read as Latin-1, so
that one character stands for one byte, and the automaton's trie gives the longest
token at a position. The encoder tries that one first, then shorter ones, and
steps back where it cannot go on. Two neighbouring tokens may stand together only if merging
their joined bytes gives the same two tokens again; a sequence whose neighbours
all may is exactly what the merges would produce, and it is the only one.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
CACHED_PIECES = 500_000


class ByteEncoder:
    """Encodes and decodes with one vocabulary of byte ranks."""

    def __init__(self, ranks: bytes, pattern: str) -> None:
        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        self.bytes_of = {int(rank): base64.b64decode(token) for token, rank in pairs}
        self.ids = {token.decode("latin-1"): i for i, token in self.bytes_of.items()}
        self.pieces = regex.compile(pattern)
        self.longest = max(map(len, self.ids))
        self.automaton = ahocorasick.Automaton()
        self.shorter: dict[str, str] = {}  # token -> the longest token that it starts with
        valid = {token for token in self.ids if self.merge(token) == [token]}
        for token in sorted(valid, key=len):
            best = ""
            for end in range(1, len(token) + 1):
                start = token[:end]
                if start == token:
                    self.shorter[token] = best
                best = start if start in valid else best
                self.automaton.add_word(start, best)
        self.together: dict[tuple[str, str], bool] = {}
        self.known: dict[str, array] = {}
        self.tokens = pa.array([self.bytes_of.get(i) for i in range(max(self.bytes_of) + 1)],
                               pa.binary())

    def merge(self, piece: str) -> list[str]:
        """The merges as defined: join the lowest-ranked neighbours, again and again."""
        parts = list(piece)
        while len(parts) > 1:
            rank, i = min((self.ids.get(a + b, 1 << 60), i)
                          for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether the merges leave ``left`` and ``right`` as they are; remembered."""
        if len(self.together) >= CACHED_PIECES:
            self.together.clear()
        fits = self.together[left, right] = self.merge(left + right) == [left, right]
        return fits

    def encode_piece(self, piece: str) -> list[int]:
        raw = piece.encode("utf-8", "replace").decode("latin-1")
        if raw in self.ids:
            return [self.ids[raw]]
        automaton, together, shorter = self.automaton, self.together, self.shorter
        path: list[str] = []
        stuck = set()
        at, size, last = 0, len(raw), ""
        token = automaton.get(raw[:automaton.longest_prefix(raw[:self.longest])])
        while True:
            while token:
                if at + len(token) not in stuck:
                    fits = not last or together.get((last, token))
                    if fits or fits is None and self.compatible(last, token):
                        break
                token = shorter[token]
            if token:
                path.append(token)
                at += len(token)
                if at == size:
                    break
                last = token
                ahead = raw[at:at + self.longest]
                token = automaton.get(ahead[:automaton.longest_prefix(ahead)])
            else:
                stuck.add(at)
                token = path.pop()
                at -= len(token)
                last = path[-1] if path else ""
                token = shorter[token]
        return [self.ids[token] for token in path]

    def encode(self, text: str) -> array:
        known, found = self.known, array("i")
        for piece in self.pieces.findall(text):
            try:
                found += known[piece]
            except KeyError:
                if len(known) >= CACHED_PIECES:
                    known.clear()
                ids = array("i", self.encode_piece(piece))
                if len(piece) <= 64:
                    known[piece] = ids
                found += ids
        return found

    def encode_all(self, texts: pa.Array) -> pa.Array:
        coded = [self.encode(text.as_py() or "") for text in texts]
        ends = np.cumsum([0, *map(len, coded)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                        pa.array(np.frombuffer(b"".join(coded), np.int32)))

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of every list of ids: all tokens in a row, cut at the lists' ends."""
        tokens = self.tokens.take(ids.flatten())
        ends = np.cumsum(np.append(0, np.asarray(ids.value_lengths())))
        cuts = np.frombuffer(tokens.buffers()[1], np.int32, len(tokens) + 1)[ends]
        return pa.Array.from_buffers(pa.binary(), len(ids),
                                     [None, pa.py_buffer(cuts.tobytes()), tokens.buffers()[2]])


@lru_cache(maxsize=2)
def _encoder(ranks: bytes, pattern: str) -> ByteEncoder:
    return ByteEncoder(ranks, pattern)


def read_ranks(path: str | None = None) -> bytes:
    """A vocabulary file's content: base64 token and rank per line.

    ``path`` defaults to byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR. The
    file is read once by the Spark driver; executors get its content.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"),
              "rb") as file:
        return file.read()


def _mapped(df: DataFrame, source: str, target: str, kind: str, ranks: bytes,
            pattern: str, method: str) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = getattr(_encoder(shared.value, pattern), method)
        for batch in rows:
            # Few rows at a time: a batch of long texts stays small.
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                made = apply(part.column(part.schema.get_field_index(source)))
                kept = [i for i, name in enumerate(part.schema.names) if name != target]
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in kept] + [made],
                    [part.schema.names[i] for i in kept] + [target])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != target]
    return df.mapInArrow(batches, ", ".join([*fields, f"{target} {kind}"]))


def encode_texts(docs: DataFrame, ranks: bytes, pattern: str = PATTERN,
                 column: str = "text") -> DataFrame:
    """Adds ``ids``, the token ids of the whole text, without special tokens.

    Ids are those of the plain merges applied to each match of ``pattern``. A
    NULL or empty text has no ids. An existing column ``ids`` is replaced.
    """
    return _mapped(docs, column, "ids", "array<int>", ranks, pattern, "encode_all")


def decode_ids(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for."""
    return _mapped(docs, "ids", "decoded", "binary", ranks, PATTERN, "decode_all")


def token_digest(docs: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """Per document: its token count and digests of its ids and of the decoded bytes."""
    ranks = ranks or read_ranks()
    coded = decode_ids(encode_texts(docs.select("doc_id", "text"), ranks).drop("text"), ranks)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
