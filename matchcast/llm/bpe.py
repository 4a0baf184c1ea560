"""Exact byte-level BPE in linear time, without replaying the merges.

A token sequence is what the merges would give exactly when every two
neighbours are compatible: no earlier merge joins bytes across their border.
The encoder takes the longest token that starts at each place (one
Aho-Corasick pass finds them all), keeps it if it is compatible with the token
before it, else tries its next shorter prefix, and steps back when none is
left. Places proved to be dead ends are never entered twice, so the work grows
with the length of the text.
"""

from __future__ import annotations

import hashlib
import json
import re

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from matchcast.llm.columns import with_results

#: Unicode white space (Python's \s also takes in four control characters).
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the white space before it; no token crosses such a border.
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
WORD = re.compile(f"[^{SPACE}]+")
PIECE = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Entries of a memo before it starts anew; bounds the memory of a worker.
MEMO = 400_000


def byte_characters() -> dict[str, int]:
    """The characters that stand for the 256 bytes in a vocabulary file:
    visible Latin-1 characters for themselves, others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder of one vocabulary file (its JSON text).

    Only the text is sent to the workers; each builds its tables once.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self._build()

    def __getstate__(self):
        return self.definition

    def __setstate__(self, definition):
        self.__init__(definition)

    def _build(self) -> None:
        spec = json.loads(self.definition)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("not a byte-level BPE vocabulary")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        byte = byte_characters()
        raw = lambda token: bytes(byte[c] for c in token).decode("latin-1")
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added_pattern = re.compile("(" + "|".join(
            re.escape(t) for t in sorted(self.added, key=len, reverse=True)) + ")") if self.added else None
        vocab = {t: i for t, i in model["vocab"].items() if t not in self.added}

        self.pair_rank: dict[tuple[int, int], int] = {}
        self.rank: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (vocab[left], vocab[right]), vocab[left + right]
            self.pair_rank[pair] = rank
            if whole not in self.rank:
                self.rank[whole], self.parts[whole] = rank, pair
        spelled = {i: raw(t) for t, i in vocab.items()}
        for i, text in spelled.items():
            if len(text) == 1:
                self.rank[i] = -1
        # a token that merges of its own bytes would not form never occurs
        self.tokens = {spelled[i]: i for i, rank in self.rank.items()
                       if rank < 0 or not self._crossed(*self.parts[i], rank)}
        if sum(len(t) == 1 for t in self.tokens) != 256:
            raise ValueError("the vocabulary lacks some bytes")
        self.size = {i: len(t) for t, i in self.tokens.items()}
        self.spelled = spelled
        self.matcher = ahocorasick.Automaton()
        for text, i in self.tokens.items():
            self.matcher.add_word(text, i)
        self.matcher.make_automaton()

        # all tokens end to end, and where each begins
        by_id = {i: t.encode("latin-1") for i, t in spelled.items()}
        by_id |= {i: t.encode() for t, i in self.added.items()}
        lengths = np.zeros(max(by_id) + 2, np.int64)
        for i, text in by_id.items():
            lengths[i + 1] = len(text)
        self.offsets = np.cumsum(lengths)
        self.bytes = np.frombuffer(b"".join(by_id[i] for i in sorted(by_id)), np.uint8)
        self._compatible: dict[tuple[int, int], bool] = {}
        self._shorter: dict[int, int | None] = {}
        self._chunks: dict[str, bytes] = {}

    def _crossed(self, left: int, right: int, limit: float) -> bool:
        """Whether a merge ranked before `limit` joins bytes of both tokens.

        Undoes the merges that formed the two tokens, latest first, and looks
        at the parts that touch the border: their own merge comes about if it
        ranks before the merges that use them up within their tokens.
        """
        rank, parts, pair_rank = self.rank, self.parts, self.pair_rank
        left_until = right_until = limit
        while True:
            joined = pair_rank.get((left, right))
            # of equal merges the one further left comes first
            if joined is not None and joined < left_until and joined <= right_until:
                return True
            a, b = rank[left], rank[right]
            if a < 0 and b < 0:
                return False
            if a > b:
                left_until, left = a, parts[left][1]
            else:
                right_until, right = b, parts[right][0]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the merges leave the two tokens side by side."""
        known = self._compatible.get((left, right))
        if known is None:
            if len(self._compatible) >= MEMO:
                self._compatible.clear()
            known = self._compatible[left, right] = not self._crossed(left, right, float("inf"))
        return known

    def shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of this one."""
        if token not in self._shorter:
            text = self.spelled[token]
            self._shorter[token] = next(
                (self.tokens[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.tokens), None)
        return self._shorter[token]

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece, given as bytes in Latin-1."""
        if piece in self.tokens:
            return [self.tokens[piece]]
        size, end = self.size, len(piece)
        longest = [0] * end
        for last, token in self.matcher.iter(piece):
            longest[last + 1 - size[token]] = token
        alive = bytearray(b"\1") * (end + 1)
        found: list[int] = []
        at, token = 0, longest[0]
        while at < end:
            after = at + size[token]
            if alive[after] and (not found or self.compatible(found[-1], token)):
                found.append(token)
                at = after
                token = longest[at] if at < end else 0
                continue
            token = self.shorter(token)
            while token is None:
                alive[at] = 0
                token = found.pop()
                at -= size[token]
                token = self.shorter(token)
        return found

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = [i for piece in PIECE.findall(chunk) for i in self.encode_piece(piece.encode().decode("latin-1"))]
        packed = np.array(ids, "<u4").tobytes()
        if len(self._chunks) >= MEMO:
            self._chunks.clear()
        if len(chunk) <= 64:
            self._chunks[chunk] = packed
        return packed

    def _encode_plain(self, text: str) -> bytes:
        known, encode = self._chunks.get, self._encode_chunk
        return b"".join([known(c) or encode(c) for c in CHUNK.findall(text)])

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        if self.added_pattern is None or not self.added_pattern.search(text):
            return self._encode_plain(text)
        return b"".join(
            self.added[part].to_bytes(4, "little") if part in self.added else self._encode_plain(part)
            for part in self.added_pattern.split(text) if part)

    def decode(self, packed: bytes) -> str:
        """Text of packed ids; bytes that are not UTF-8 become U+FFFD."""
        ids = np.frombuffer(packed, "<u4").astype(np.int64)
        if not len(ids):
            return ""
        starts = self.offsets[ids]
        lengths = self.offsets[ids + 1] - starts
        ends = np.cumsum(lengths)
        places = np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])
        return self.bytes[places].tobytes().decode("utf-8", "replace")


def load_codec(spark, vocabulary: str):
    """The codec of a vocabulary file, shared with all executors (about 2 MB)."""
    with open(vocabulary, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(BytePairCodec(file.read()))


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add `ids`, each text's ids as little-endian unsigned 32-bit integers.

    Null and empty texts get no ids (empty binary). Other columns stay.
    """
    codec = load_codec(df.sparkSession, vocabulary)
    return with_results(df, text, lambda texts: [[codec.value.encode(t) for t in texts]], [(ids, T.BinaryType())])


def decode_ids(df: DataFrame, vocabulary: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add `text`, decoded from packed ids; null and empty ids give an empty text."""
    codec = load_codec(df.sparkSession, vocabulary)
    return with_results(df, ids, lambda rows: [[codec.value.decode(r or b"") for r in rows]], [(text, T.StringType())])


def round_trip_digests(df: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Encode and decode each text in one pass and replace it by digests.

    `n_tokens` counts the ids, `ids_sha256` and `decoded_sha256` are digests of
    the packed ids and of the decoded text. Null counts as an empty text.
    """
    codec = load_codec(df.sparkSession, vocabulary)

    def digests(texts: list) -> list[list]:
        rows = []
        for value in texts:
            packed = codec.value.encode(value)
            decoded = codec.value.decode(packed).encode()
            rows.append((len(packed) // 4, hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        return [list(c) for c in zip(*rows)] if rows else [[], [], []]

    added = [("n_tokens", T.LongType()), ("ids_sha256", T.StringType()), ("decoded_sha256", T.StringType())]
    return with_results(df, text, digests, added).drop(text)
