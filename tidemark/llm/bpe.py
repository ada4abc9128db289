"""Byte-level BPE as a streaming transducer, and its decoder.

The merge list bounds how far to the right a text can still change a token
(:func:`sufficient_lookahead`).  A piece longer than the window is therefore
merged window by window: a token is emitted once that many bytes follow it, so
memory stays constant however long the piece is.  Pieces are the parts between
which no merge ever happens (words with their leading space, numbers, signs,
white space); short ones fit one window and are remembered.

Token ids travel as binary: unsigned 32-bit integers, little-endian.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidemark.llm.words import slices

# How byte-level tokenizers cut a text into pieces.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
SPACE = re.compile(r"(?<=\S) (?=\S)")
SEGMENT = 1 << 18
REMEMBERED = 350_000

# A pair's entry holds its rank above 32 bits of the merged token's id.
MERGED = (1 << 32) - 1
NEVER = 1 << 62


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others take the code
    points from 256 on in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def sufficient_lookahead(merges: Iterable[tuple[int, int, int]], widths: dict[int, int]) -> int:
    """Bytes that must follow a position before the cuts left of it are final.

    ``merges`` are (left, right, merged) in order of rank, ``widths`` the bytes
    of each token.  What follows the text seen so far can only reach leftwards
    through merges of rising rank, each of which takes in the token to the left
    of one already affected.  ``reach`` is the farthest that such a chain gets.
    """
    reach = dict.fromkeys(widths, 0)
    for left, right, merged in merges:
        reach[left] = max(reach[left], reach[right] + widths[left])
        reach[merged] = max(reach[merged], reach[left])
    return max(reach.values(), default=0) + max(widths.values(), default=0)


class Tokenizer(dict):
    """Maps what follows a single space to its packed token ids; built from a tokenizer's JSON.

    Only byte-level BPE without normalizer or added prefix space is accepted.
    """

    def __init__(self, raw: str):
        super().__init__()
        self.pieces: dict[str, bytes] = {}
        spec = json.loads(raw)
        kind, split = spec["model"], spec["pre_tokenizer"] or {}
        if kind["type"] != "BPE" or split.get("type") != "ByteLevel" or spec["normalizer"] or split["add_prefix_space"]:
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        alphabet, vocabulary = byte_alphabet(), kind["vocab"]
        to_bytes = lambda token: bytes(alphabet[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = {i: to_bytes(t) for t, i in vocabulary.items() if t not in self.special}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = [0] * 256
        for char, byte in alphabet.items():
            self.byte_ids[byte] = vocabulary[char]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in kind["merges"]]
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.ranks = {(a, b): rank << 32 | ab for rank, (a, b, ab) in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges, {i: len(b) for i, b in self.token_bytes.items()})
        self.window = 8 * self.lookahead
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")

    def merge(self, data: bytes) -> list[int]:
        """Tokens of one window: the pair of lowest rank merges first, from the left."""
        ids, rank = [self.byte_ids[b] for b in data], self.ranks.get
        if len(ids) > 48:
            return self._merge_linked(ids)
        ranks = [rank(pair, NEVER) for pair in pairwise(ids)]
        while ranks and (best := min(ranks)) < NEVER:
            i = ranks.index(best)
            ids[i : i + 2] = [best & MERGED]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), NEVER)
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), NEVER)
        return ids

    def _merge_linked(self, ids: list[int]) -> list[int]:
        """The same for a longer window: a heap of pairs over a linked list of tokens."""
        size, rank = len(ids), self.ranks.get
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        heap = [(found, i) for i, pair in enumerate(pairwise(ids)) if (found := rank(pair))]
        heapify(heap)
        while heap:
            best, i = heappop(heap)
            j = after[i]
            if ids[i] < 0 or j == size or rank((ids[i], ids[j])) != best:
                continue  # a neighbour has merged meanwhile
            ids[i], ids[j] = best & MERGED, -1
            k = after[i] = after[j]
            if k < size:
                before[k] = i
                if found := rank((ids[i], ids[k])):
                    heappush(heap, (found, i))
            if (h := before[i]) >= 0 and (found := rank((ids[h], ids[i]))):
                heappush(heap, (found, h))
        return [token for token in ids if token >= 0]

    def stream(self, data: bytes) -> Iterator[int]:
        """Tokens of a piece of any length, each emitted once the lookahead behind it is known."""
        at = 0
        while at + self.window < len(data):
            end = at + self.window - self.lookahead
            start = at
            for token in self.merge(data[at : at + self.window]):
                if at + len(self.token_bytes[token]) > end:
                    break
                yield token
                at += len(self.token_bytes[token])
            if at == start:
                raise AssertionError("a window holds more than one token")
        yield from self.merge(data[at:])

    def _piece(self, piece: str) -> bytes:
        """Packed ids of one piece."""
        if piece[0] == " " and not piece[1:2].isspace() and len(piece) > 1:
            return self[piece[1:]]
        if found := self.pieces.get(piece):
            return found
        packed = self._merged(piece)
        if len(piece) <= 64:
            self.pieces[piece] = packed
        return packed

    def _merged(self, piece: str) -> bytes:
        data = piece.encode()
        ids = self.merge(data) if len(data) <= self.window else list(self.stream(data))
        return pack(f"<{len(ids)}I", *ids)

    def __missing__(self, part: str) -> bytes:
        """Only single pieces are remembered: words with signs are many, and soon put together from them."""
        pieces = PIECES.findall(" " + part)
        if len(pieces) > 1:
            return b"".join(map(self._piece, pieces))
        packed = self._merged(pieces[0])
        if len(part) <= 64:
            self[part] = packed
        return packed

    def forget(self) -> None:
        """Give back the memory of all that is remembered."""
        self.clear()
        self.pieces.clear()

    def _plain(self, text: str) -> Iterator[bytes]:
        """Packed ids of a text without special tokens, segment by segment.

        A single space between two words always begins a piece, so the parts
        between such spaces are encoded apart.
        """
        at = 0
        while at < len(text):
            cut = SPACE.search(text, at + SEGMENT)
            end = cut.start() if cut else len(text)
            first, *parts = SPACE.split(text[at:end])
            if max(len(self), len(self.pieces)) > REMEMBERED:
                self.forget()
            # Every segment but the first starts with the space at its cut.
            yield b"".join(map(self._piece, PIECES.findall(first)))
            yield b"".join(map(self.__getitem__, parts))
            at = end

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text. Strings of special tokens become those tokens."""
        out, at = [], 0
        for found in self.specials.finditer(text):
            out += self._plain(text[at : found.start()])
            out.append(np.array([self.special[found[0]]], dtype="<u4").tobytes())
            at = found.end()
        return b"".join([*out, *self._plain(text[at:] if at else text)])

    def decode(self, packed: bytes, step: int = 1 << 16) -> str:
        """The text of packed ids; bytes that are no UTF-8 become replacement characters.

        The state between steps is at most the three bytes of an unfinished character.
        """
        ids, machine = np.frombuffer(packed, dtype="<u4"), codecs.getincrementaldecoder("utf-8")("replace")
        parts = [
            machine.decode(b"".join(map(self.token_bytes.__getitem__, ids[i : i + step].tolist())))
            for i in range(0, len(ids), step)
        ]
        return "".join([*parts, machine.decode(b"", final=True)])


@lru_cache(maxsize=2)
def tokenizer(raw: str) -> Tokenizer:
    """The tokenizer of a JSON text, built once per Python process."""
    return Tokenizer(raw)


def _read(path: str):
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """Encode every text: ``doc_id``, ``n_tokens`` (long) and ``tokens`` (packed ids).

    One row per input row, repeated rows and null ids included.  A null or empty
    text has no tokens.  Other columns are not carried.  With ``decoded`` the column
    ``text`` holds what the tokens decode to; a task then needs one Python process
    for both ways.  The driver reads ``tokenizer_file`` and sends it to the tasks.
    """
    raw = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_file))
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(raw.value)
        for part in (p for b in batches for p in slices(b, "text")):
            packed = [own.encode(t or "") for t in part.column("text").to_pylist()]
            columns = {
                "doc_id": part.column("doc_id"),
                "n_tokens": pa.array([len(p) // 4 for p in packed], pa.int64()),
                "tokens": pa.array(packed, pa.binary()),
            }
            if decoded:
                columns["text"] = pa.array(map(own.decode, packed), pa.string())
            yield pa.record_batch(columns)
        own.forget()  # the process lives on and serves other jobs

    return rows.mapInArrow(encode, "doc_id long, n_tokens long, tokens binary" + ", text string" * decoded)


def decode_documents(encoded: DataFrame, tokenizer_file: str, keep: tuple[str, ...] = ("doc_id", "n_tokens")) -> DataFrame:
    """Turn packed ids in ``tokens`` back into ``text``, carrying the columns ``keep`` and ``tokens``.

    Null tokens give an empty text.
    """
    raw = encoded.sparkSession.sparkContext.broadcast(_read(tokenizer_file))
    rows = encoded.select(*keep, "tokens")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(raw.value)
        for part in (p for b in batches for p in slices(b, "tokens")):
            texts = pa.array([own.decode(t or b"") for t in part.column("tokens").to_pylist()], pa.string())
            yield pa.record_batch([*part.columns, texts], [*part.schema.names, "text"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(decode, f"{fields}, text string")
