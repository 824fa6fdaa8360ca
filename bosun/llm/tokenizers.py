"""Token ids and token counts of whole texts, given by a public tokenizer's file.

The file is read once on the driver and broadcast (a few megabytes, fixed), so
every task uses the same version and needs no copy of its own. ``.json`` files
go to the ``tokenizers`` library and ``.model`` files to ``sentencepiece``.

Both libraries spend most of their time on words they have met before. Where a
vocabulary never joins text across white space, the ids of a text are those of
its words in a row, so each task remembers the words it has encoded.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from array import array

from pyspark.sql import SparkSession

from bosun.llm.words import Memory

_ASCII_PIECES = re.compile(r"[a-z]+|[0-9]|[^a-z0-9]+")
# str.split() takes these for white space, the tokenizer's \s does not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


class TokenizerFile:
    """A tokenizer's file, its version digest, and the encoder that tasks build from it."""

    _encoders: dict = {}

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            content = file.read()
        self.pieces = path.endswith(".model")
        self.version = hashlib.sha256(content).hexdigest()
        self.content = spark.sparkContext.broadcast(content)

    def encoder(self):
        """The encoder of this Python process, built at its first use."""
        if self.version not in self._encoders:
            kind = PieceEncoder if self.pieces else JsonEncoder
            self._encoders[self.version] = kind(self.content.value)
        return self._encoders[self.version]


class JsonEncoder:
    """Ids as little-endian unsigned 32-bit bytes, without special tokens being added."""

    def __init__(self, content: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        spec = json.loads(content)
        self.tokenizer = Tokenizer.from_str(content.decode())
        self.model = self.tokenizer.model
        self.byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.by_word = _drops_white_space(spec)
        self.words = Memory(self._word)

    def encode(self, text: str) -> bytes:
        if not self.by_word or any(c in text for c in _SEPARATORS):
            return self._whole(text)
        return b"".join(map(self.words.__getitem__, text.split()))

    def count(self, text: str) -> int:
        return len(self.encode(text)) // 4

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        """Letters and plain punctuation skip the normaliser, which would leave them as they are."""
        low = word.lower()
        if low.isascii():
            if "'" in low or "<|" in low or not low.isprintable():
                return self._whole(word)
            pieces = _ASCII_PIECES.findall(low)
        else:
            core = low.rstrip(".,!?;:")
            if not (core.isalpha() and "Σ" not in word and unicodedata.is_normalized("NFC", word)):
                return self._whole(word)
            pieces = [self.byte_level.pre_tokenize_str(core)[0][0]]
            if len(core) < len(low):
                pieces.append(low[len(core):])
        return array("I", [t.id for p in pieces for t in self.model.tokenize(p)]).tobytes()


def _drops_white_space(spec: dict) -> bool:
    """True if the tokenizer lower-cases and keeps only runs of letters, digits or other signs."""
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
    split = steps[0]
    lower = "Lowercase" in [n.get("type") for n in (spec.get("normalizer") or {}).get("normalizers", [])]
    pattern = (split.get("pattern") or {}).get("Regex", "")
    return (lower and split.get("behavior") == "Removed" and bool(split.get("invert"))
            and pattern.endswith(r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
            and all(t["special"] and not t["normalized"] for t in spec.get("added_tokens", [])))


class PieceEncoder:
    """Counts of sentencepiece ids, without begin or end tokens."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=content)
        pieces = (self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size()))
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)
        self.words = Memory(self._whole)

    def count(self, text: str) -> int:
        words = text.split(" ")
        # Runs of spaces have pieces of their own, and the library writes a space as this sign.
        if not self.by_word or "" in words or "▁" in text:
            return self._whole(text)
        return sum(map(self.words.__getitem__, words))

    def _whole(self, text: str) -> int:
        return len(self.processor.encode(text, num_threads=1))
