"""Tokenizer wrapper that encodes a text word by word and remembers words it has met."""

import functools
import json
import re
from array import array
from codecs import charmap_decode
from collections.abc import Callable
from itertools import count

import regex
from tokenizers import Tokenizer

#: Finds a character from U+0300 on. Below it, normal forms change nothing and lower-casing is one character at a time.
BEYOND_LATIN = re.compile("[^\\x00-\\u02ff]").search

#: Byte-level tokenizers spell each byte as a letter: itself if it prints, else the next one from U+0100 on.
_unprinted = count(256)
BYTE_LETTERS = "".join([chr(b) if chr(b).isprintable() and b != 32 else chr(next(_unprinted)) for b in range(256)])


class WordEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit integers.

    The ids equal those of ``Tokenizer.encode(text, add_special_tokens=False)``. A tokenizer
    that cuts the text into pieces by a pattern and drops white space gives each word the same
    ids wherever it stands, so a word is encoded once and then looked up. Other tokenizers
    encode each text as a whole.

    ``remember`` bounds the words held in memory. Words met later are encoded each time, and
    once those are twice as many the memory starts afresh.
    """

    def __init__(self, path: str, remember: int = 600_000):
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        self.whole = Tokenizer.from_file(path)
        self.specials = [t["content"] for t in config["added_tokens"]]
        self.known = _Known(self.encode_word, remember)
        steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        self.by_word = (
            [s.get("type") for s in steps] == ["Split", "ByteLevel"]
            and steps[0]["behavior"] == "Removed"
            and steps[0]["invert"]
            and not steps[1]["add_prefix_space"]
            and not any(c.isspace() for s in self.specials for c in s)
            and not self.whole.encode("a \n\t b", add_special_tokens=False).ids[2:]
        )
        if self.by_word:
            self.tokenize = self.whole.model.tokenize
            normalizer = self.whole.normalizer
            self.normalize = normalizer.normalize_str if normalizer else str
            self.lowers = normalizer is not None and normalizer.normalize_str("aZ'É") == "az'é"
            self.pieces = regex.compile(steps[0]["pattern"]["Regex"]).findall
            self.keeps_letters = self.pieces("aé汉z") == ["aé汉z"]

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``, four bytes each; none for a null text."""
        if not text:
            return b""
        if not self.by_word:
            return _packed(self.whole.encode(text, add_special_tokens=False).ids)
        if self.lowers and not BEYOND_LATIN(text):
            lower = text.lower()
            # Lower-casing must not turn other text into a special token.
            if not any(s in lower for s in self.specials):
                text = lower
        return b"".join(map(self.known.__getitem__, text.replace("\n", " ").split(" ")))

    def encode_word(self, word: str) -> bytes:
        """The ids of a text without blanks, by the tokenizer."""
        # Which characters are letters differs between versions of Unicode, and newer ones lie beyond Latin.
        if BEYOND_LATIN(word) or "<" in word and any(s in word for s in self.specials):
            return _packed(self.whole.encode(word, add_special_tokens=False).ids)
        plain = word.lower() if self.lowers else self.normalize(word)
        pieces = [plain] if self.keeps_letters and plain.isalpha() else self.pieces(plain)
        ids = []
        for piece in pieces:
            letters = piece if piece.isascii() and piece.isprintable() else charmap_decode(piece.encode("utf-8"), "strict", BYTE_LETTERS)[0]
            ids += [t.id for t in self.tokenize(letters)]
        return _packed(ids)


class _Known(dict):
    """Ids of words, filled in as words are asked for."""

    def __init__(self, encode_word: Callable[[str], bytes], remember: int):
        self.encode_word, self.remember, self.unheld = encode_word, remember, 0

    def __missing__(self, word: str) -> bytes:
        ids = self.encode_word(word)
        if len(self) < self.remember:
            self[word] = ids
        else:
            self.unheld += 1
            if self.unheld > 2 * self.remember:
                self.clear()
                self.unheld = 0
        return ids


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per process and tokenizer file, so that tasks share what it remembers."""
    return WordEncoder(path)
