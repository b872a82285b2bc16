"""SentencePiece encoding and decoding on the `tokenizers` library.

The model file is read directly and rebuilt: its normaliser, the mark for
spaces, the scores or merges of its pieces and the bytes that stand in for
unknown characters. Ids equal those of the `sentencepiece` library, against
which words can be checked on the way.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

MARK = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protobuf message; unknown fields are the caller's to skip."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = number()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, number()
        else:
            size = number() if kind == 2 else {1: 8, 5: 4}[kind]
            yield tag >> 3, data[at : at + size]
            at += size


@dataclass
class SentencePieceModel:
    """What a model file says about encoding."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    trim_spaces: bool = True

    @classmethod
    def read(cls, path: str) -> SentencePieceModel:
        model = cls()
        with open(path, "rb") as file:
            content = file.read()
        for name, value in _fields(content):
            if name == 1:
                piece = dict(_fields(value))
                score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
                model.pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
            elif name == 2:
                trainer = dict(_fields(value))
                model.kind = trainer.get(3, UNIGRAM)
                model.byte_fallback = bool(trainer.get(35, 0))
                if trainer.get(24):
                    raise ValueError("models with spaces as suffixes are not supported")
            elif name == 3:
                rules = dict(_fields(value))
                model.charsmap = rules.get(2, b"")
                model.dummy_prefix, model.trim_spaces = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        if model.kind not in (UNIGRAM, BPE) or any(kind == USER_DEFINED for _, _, kind in model.pieces):
            raise ValueError("only unigram and BPE models without user-defined symbols are supported")
        return model

    def normalizer(self) -> normalizers.Normalizer:
        steps: list[normalizers.Normalizer] = []
        if self.charsmap:
            steps.append(normalizers.Precompiled(self.charsmap))
        if self.trim_spaces:
            steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
        return normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])

    def tokenizer(self) -> Tokenizer:
        ids = {piece: i for i, (piece, _, _) in enumerate(self.pieces)}
        unknown = next(i for i, (_, _, kind) in enumerate(self.pieces) if kind == UNKNOWN)
        if self.kind == UNIGRAM:
            # Control pieces are never found in texts, so they get names that no text has.
            scores = [(f"\0{i}" if kind == CONTROL else piece, score) for i, (piece, score, kind) in enumerate(self.pieces)]
            return Tokenizer(models.Unigram(scores, unknown, self.byte_fallback))
        merges = []
        for piece, score, kind in self.pieces:
            if kind == NORMAL:
                halves = ((piece[:i], piece[i:]) for i in range(1, len(piece)))
                merges += [(-score, ids[a], ids[b], a, b) for a, b in halves if a in ids and b in ids]
        merges.sort()
        return Tokenizer(
            models.BPE(
                ids, [(a, b) for *_, a, b in merges], unk_token=self.pieces[unknown][0], fuse_unk=True,
                byte_fallback=self.byte_fallback,
            )
        )


    def bytes_of_pieces(self) -> list[bytes]:
        """What each id stands for in a text."""
        return [
            bytes([int(piece[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL
            else " ⁇ ".encode() if kind == UNKNOWN else piece.replace(MARK, " ").encode()
            for piece, _, kind in self.pieces
        ]


class Decoder:
    """Turns ids into text, with one table of bytes."""

    def __init__(self, model: SentencePieceModel):
        self.bytes_of, self.dummy_prefix = model.bytes_of_pieces(), model.dummy_prefix

    def decode(self, ids: bytes) -> str:
        """The text of ids; without the space that encoding put before it."""
        text = b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I"))).decode(errors="replace")
        return text[1:] if self.dummy_prefix and text[:1] == " " else text


class SentencePieceText(Decoder):
    """Encodes and decodes texts with a model file.

    Where no piece goes on after a space mark that follows other characters,
    a text's ids are those of its words in a row. Then each distinct word is
    encoded once and remembered, new ones together on several threads. With
    `verify`, every new word is also encoded by the `sentencepiece` library,
    and a difference is an error. Words are forgotten once they take about
    `remembered` bytes.
    """

    def __init__(self, path: str, verify: bool = False, remembered: int = 1 << 25):
        self.model = SentencePieceModel.read(path)
        super().__init__(self.model)
        self.normalizer, self.tokenizer = self.model.normalizer(), self.model.tokenizer()
        normal = [piece for piece, _, kind in self.model.pieces if kind == NORMAL]
        self.by_word = not any(MARK in piece.lstrip(MARK) for piece in normal)
        #: A line break is a piece of its own in such models, so it can stand between words that are encoded in one go.
        #: Without an id of its own, it looks like any unknown character.
        own = self.model.byte_fallback or "\n" in normal
        self.breaks = self.by_word and own and not any("\n" in piece and len(piece) > 1 for piece in normal)
        if self.breaks:
            self.tokenizer.pre_tokenizer = pre_tokenizers.Split("\n", "isolated")
            self.line_break = self.tokenizer.encode("\n", add_special_tokens=False).ids
        alone = "\n" if self.breaks else ""
        self.parts = re.compile(f"{MARK}+[^{MARK}{alone}]*|[^{MARK}{alone}]+" + "|\n" * self.breaks)
        self.newline = self._whole(["\n"])[0]
        self.known: dict[str, bytes] = {}
        self.used, self.remembered = 0, remembered
        self.reference = None
        if verify:
            import sentencepiece

            with open(path, "rb") as file:
                content = file.read()
            # words come normalised: a second normaliser message, merged into the first, neither adds nor trims spaces
            self.reference = sentencepiece.SentencePieceProcessor(model_proto=content + b"\x1a\x04\x18\0\x20\0" * self.by_word)
            if self.by_word:
                self._check(["\n"], [self.newline])

    def normalized(self, text: str) -> str:
        text = self.normalizer.normalize_str(text)
        return MARK + text if text and self.model.dummy_prefix else text

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of words without line breaks, many in one text at a time."""
        if not self.breaks or len(self.line_break) != 1:
            return self._whole(words)
        out: list[bytes] = []
        for ids in self._whole(["\n".join(words[i : i + 1000]) for i in range(0, len(words), 1000)]):
            at = [-1, *np.flatnonzero(np.frombuffer(ids, "<u4") == self.line_break[0]).tolist(), len(ids) // 4]
            out += [ids[4 * a + 4 : 4 * b] for a, b in pairwise(at)]
        return out

    def _check(self, texts: list[str], ids: list[bytes]) -> None:
        for text, mine, theirs in zip(texts, ids, self.reference.encode(texts, num_threads=1), strict=True):
            if mine != array("I", theirs).tobytes():
                raise ValueError(f"ids differ from the sentencepiece library's: {text[:80]!r}")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        whole = [self.normalized(text) for text in texts]
        if not self.by_word:
            ids = self._whole(whole)
            if self.reference is not None:
                self._check(texts, ids)
            return ids
        split = [self.parts.findall(text) for text in whole]
        if self.used > self.remembered:
            self.known.clear()
            self.used = 0
        new = list({part for parts in split for part in parts} - self.known.keys() - {"\n"})
        found = self._words(new)
        self.known.update(zip(new, found, strict=True))
        self.used += sum(map(len, new)) + sum(map(len, found)) + 200 * len(new)  # with what Python adds to each
        self.known["\n"] = self.newline
        if self.reference is not None:
            self._check(new, [self.known[x] for x in new])
        return [b"".join(map(self.known.__getitem__, parts)) for parts in split]


_loaded: dict[tuple[str, bool], SentencePieceText] = {}


def _text(path: str, verify: bool) -> SentencePieceText:
    if (path, verify) not in _loaded:
        _loaded[path, verify] = SentencePieceText(path, verify)
    return _loaded[path, verify]


def encode_texts(docs: DataFrame, model: str, verify: bool = False, decoded: bool = False) -> DataFrame:
    """`doc_id` and `ids` (little-endian unsigned 32-bit numbers) of every text.

    With `decoded`, `text` is what the ids decode to, in the same pass. A null
    text has no ids, like an empty one. Other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _text(model, verify)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = encoder.encode([x or "" for x in part.column(1).to_pylist()])
                columns = {"doc_id": part.column(0), "ids": pa.array(ids, pa.binary())}
                if decoded:
                    columns["text"] = pa.array(map(encoder.decode, ids), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(encode, "doc_id long, ids binary" + ", text string" * decoded)


def decode_texts(encoded: DataFrame, model: str) -> DataFrame:
    """`doc_id`, `ids` and `text` of the ids that `encode_texts` gave."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(SentencePieceModel.read(model))
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = [decoder.decode(x or b"") for x in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Encode the table `documents` with piece_bpe_32k.model of the folder TOKENIZER_DIR, and decode it again.

    Returns `doc_id`, `n_ids`, the `ids` themselves, their CRC-32 and a digest
    of the text decoded from them, after checking all distinct words against
    the sentencepiece library.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(spark.read.parquet(f"{tables}/documents.parquet"), model, verify=True, decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_ids"), F.crc32("ids").alias("ids_crc32"), "ids",
        F.sha2("text", 256).alias("text_sha256"),
    )
