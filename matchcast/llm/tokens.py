"""Token ids by vocabularies whose words end at white space."""

from __future__ import annotations

import json
import os
from struct import pack
from unicodedata import is_normalized

import regex
from tokenizers import Tokenizer

from matchcast.llm.bpe import SPACE, WORD, byte_characters

#: Words remembered before the memory starts anew, and of what length at most.
MEMO, LONGEST = 1_000_000, 40
#: Characters at which str.split() parts words though they are no white space.
CONTROLS = "\x1c\x1d\x1e\x1f"


class WordTokenizer:
    """Tokenizes texts word by word and remembers the words it has seen.

    For vocabularies that drop white space, where the ids of a text are those of
    its words one after another. Workers get the file's text and load it once.
    A new word mostly goes straight to the vocabulary's merges, after the
    lower-casing and splitting that the file asks for; words with special
    tokens and rare letter forms go through the whole tokenizer.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.tokenizer = None

    def __getstate__(self):
        return self.definition

    def __setstate__(self, definition):
        self.__init__(definition)

    def _load(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(self.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenize = self.tokenizer.model.tokenize
        self.known: dict[str, bytes] = {}
        spec = json.loads(self.definition)
        steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
        splits = [s["type"] for s in spec["pre_tokenizer"]["pretokenizers"]]
        self.special = [t["content"] for t in spec["added_tokens"]]
        if (steps != ["NFC", "Replace", "Lowercase"] or splits != ["Split", "ByteLevel"] or any(t.isalpha() for t in self.special)):
            raise ValueError("the vocabulary prepares its texts in another way")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(pattern.replace(r"\s", SPACE)).findall
        self.spelling = {b: c for c, b in byte_characters().items()}

    def _encode_word(self, word: str) -> bytes:
        ascii_only = word.isascii()
        plain = ascii_only or (is_normalized("NFC", word) and "\u03a3" not in word)
        if not plain or not word.isalpha() and any(t in word for t in self.special):
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        else:
            low, ids = word.lower(), []
            for piece in (low,) if low.isalpha() else self.split(low):  # letters alone are one piece
                if not (ascii_only and piece.isprintable()):
                    piece = piece.encode().decode("latin-1").translate(self.spelling)
                ids += [t.id for t in self.tokenize(piece)]
        packed = pack(f"<{len(ids)}I", *ids)
        if len(self.known) >= MEMO:
            self.known.clear()
        if len(word) <= LONGEST:
            self.known[word] = packed
        return packed

    def largest_id(self) -> int:
        if self.tokenizer is None:
            self._load()
        return max(self.tokenizer.get_vocab().values())

    def encode(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids of a text; none for null."""
        if self.tokenizer is None:
            self._load()
        text = text or ""
        words = WORD.findall(text) if any(c in text for c in CONTROLS) else text.split()
        known, new = self.known.get, self._encode_word
        return b"".join([known(w) or new(w) for w in words])


def load_tokenizer(spark, vocabulary: str):
    """The tokenizer of a vocabulary file, shared with all executors (about 2 MB)."""
    with open(vocabulary, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(WordTokenizer(file.read()))
