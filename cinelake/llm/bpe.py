"""Byte-pair encoding of whole texts by a depth-first walk over the trie of their words.

A greedy merge of a word can be read off its prefixes: the tokens of a word are the only split in
which each neighbouring pair, merged on its own, stays that pair. So the last token of a prefix
follows from the last tokens of shorter prefixes, and words that begin alike share that work.
Distinct words in sorted order are their trie in depth-first order; one path of it is in memory.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.llm.words import in_slices

ROWS_AT_ONCE = 2000
ROWS_SENT = 200
REMEMBERED = 500_000

CHUNK = regex.compile(r"[^\p{White_Space}]+")
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in vocabulary files of byte-level encodings."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Encoder:
    """Encodes text by the merges of a tokenizer file with a suffix that marks the end of a word."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            stored = json.load(file)
        self.vocab = stored["model"]["vocab"]
        self.end = stored["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.rank = {tuple(m): i for i, m in enumerate(stored["model"]["merges"])}
        self.token = {i: t for t, i in self.vocab.items()}
        #: every ending of a token, with the token's id where the ending is a whole token
        self.endings = {t[at:]: -1 for t in self.vocab for at in range(len(t))} | self.vocab
        self.letters = byte_letters()
        self.stays: dict[tuple[int, int], bool] = {}
        self.split_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.ids: dict[str, bytes] = {}
        self.packed = {i: i.to_bytes(4, "little") for i in self.token}
        names = self.token | {i: t for t, i in self.special.items()}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)])

    def __getstate__(self) -> dict:
        return self.__dict__ | {"stays": {}, "ids": {}}

    def merge(self, token: str) -> list[str]:
        """Apply the merges to one string, lowest rank first and leftmost among equals."""
        body, end = (token[: -len(self.end)], self.end) if token.endswith(self.end) else (token, "")
        parts = [*body[:-1], body[-1:] + end]
        while len(parts) > 1:
            rank, at = min((self.rank.get(p, len(self.rank)), i) for i, p in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == len(self.rank):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, before: int, token: int) -> bool:
        """Whether the token can follow the other (-1: begin a word) in a merged word."""
        pair = [self.token[t] for t in (before, token) if t >= 0]
        fits = self.stays[before, token] = self.merge("".join(pair)) == pair
        return fits

    def _last(self, word: str, size: int, end: str, path: list[tuple[int, int]]) -> tuple[int, int]:
        """Last token of the word's prefix of that size, and where it begins."""
        at, endings, stays = size - 1, self.endings, self.stays
        while at >= 0:
            token = endings.get(word[at:size] + end)
            if token is None:
                break
            if token >= 0:
                before = path[at][0]
                known = stays.get((before, token))
                if known or known is None and self.fits(before, token):
                    return token, at
            at -= 1
        raise ValueError(f"no token ends {word[:size]!r}")

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Token ids of each distinct word, given in the letters that stand for its bytes."""
        path, previous, out, packed = [(-1, 0)], "", {}, self.packed
        for word in sorted(words):
            shared = len(os.path.commonprefix([previous[:-1], word[:-1]]))
            del path[shared + 1 :]
            for size in range(shared + 1, len(word)):
                path.append(self._last(word, size, "", path))
            token, at = self._last(word, len(word), self.end, path)
            coded = [packed[token]]
            while at:
                token, at = path[at]
                coded.append(packed[token])
            out[word], previous = b"".join(reversed(coded)), word
        return out

    def pieces(self, chunk: str) -> list[str]:
        """Words of a run without white space, normalised, in the letters for their bytes."""
        if chunk.isascii() and chunk.isalpha():
            return [chunk.lower()]
        text = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        return [p.encode().decode("latin-1").translate(self.letters) for p in PIECE.findall(text)]

    def learn(self, chunks: set[str]) -> None:
        """Encode the runs that aren't remembered yet, all in one walk."""
        if len(self.ids) > REMEMBERED:
            self.ids = {c: self.ids[c] for c in chunks.intersection(self.ids)}
        if len(self.stays) > REMEMBERED:
            self.stays = {}
        new = {c: self.pieces(c) for c in chunks.difference(self.ids)}
        words = self.encode_words({p for pieces in new.values() for p in pieces})
        for chunk, pieces in new.items():
            self.ids[chunk] = words[pieces[0]] if len(pieces) == 1 else b"".join([words[p] for p in pieces])

    def runs(self, text: str | None) -> list[str]:
        """Runs without white space; special tokens stand alone, marked by a line break."""
        if not text or "<|" not in text or not self.split_special.search(text):
            return CHUNK.findall(text or "")
        own, at = [], 0
        for found in self.split_special.finditer(text):
            own += [*CHUNK.findall(text[at : found.start()]), found[0] + "\n"]
            self.ids[own[-1]] = self.special[found[0]].to_bytes(4, "little")
            at = found.end()
        return own + CHUNK.findall(text[at:])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text, as little-endian 32-bit integers."""
        distinct: set[str] = set()
        for text in texts:
            distinct.update(self.runs(text))
        self.learn(distinct)
        # split again: the runs of all texts together would take many times their size
        return [b"".join(map(self.ids.__getitem__, self.runs(text))) for text in texts]

    def decode(self, ids: list[bytes]) -> pa.Array:
        """The tokens of each text, joined by spaces."""
        tokens = pa.array(np.frombuffer(b"".join(ids), "<u4"))
        ends = pa.array(np.cumsum([0, *map(len, ids)]) // 4, pa.int64())
        return pc.binary_join(pa.LargeListArray.from_arrays(ends, self.names.take(tokens)), " ")


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (binary, little-endian 32-bit token ids) and ``decoded`` (string).

    Whole texts are encoded; a null or empty text has no tokens and decodes to an empty one. Rows
    and other columns stay as they are; columns of those two names are replaced. The file is read
    once, by the driver.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_file))
    docs = docs.drop("ids", "decoded")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for rows in in_slices(batches, ROWS_AT_ONCE):
            coded = encoder.encode(rows.column(text_at).to_pylist())
            for at in range(0, len(coded), ROWS_SENT):
                part, ids = rows.slice(at, ROWS_SENT), coded[at : at + ROWS_SENT]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(ids, pa.binary()), encoder.decode(ids).cast(pa.string())],
                    [*part.schema.names, "ids", "decoded"],
                )

    text_at = docs.columns.index(text)
    added = [T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())]
    schema = T.StructType([*docs.schema.fields, *added])
    return docs.mapInArrow(encode, schema)


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of each document and SHA-256 digests of its ids and its decoded text."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    coded = encode_texts(docs.select("doc_id", "text"), os.path.join(folder, "word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(spark.read.parquet(f"{raw_dir}/documents.parquet"))
