"""Token ids from public vocabularies, fast enough for whole corpora."""

from __future__ import annotations

import json
import re
from array import array

import numpy as np

# words whose ids a Python worker remembers: about 200 MB
REMEMBERED = 1_000_000
# precomposed Latin letters, each of which has one lower-case letter
LATIN = "A-Za-zÀ-ÖØ-öø-įı-ňŊ-ž"
MARKS = r"!-/:-@\[-`{-~"
PLAIN = re.compile(rf"[\t\n\r 0-9{LATIN}{MARKS}]*")
# contractions, words, single digits and runs of marks, as the vocabulary's own pattern has them
TOKENS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LATIN}]+|[0-9]|[{MARKS}]+")


class WordEndVocabulary:
    """A lower-case byte-level BPE whose last tokens of words end with ``</w>``.

    Merging in the order of ranks is what tiktoken does, many times faster than
    the tokenizer itself, so texts of Latin letters, digits and ASCII marks go
    through it, with a zero byte as the word end.  Other texts go to the
    tokenizer.  The ids are the same either way."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        # byte-level vocabularies write printable bytes as themselves and the others from U+0100 on
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        special = {x["content"] for x in content["added_tokens"]}
        ranks = {
            bytes(byte_of[c] for c in token.removesuffix("</w>")) + b"\0" * token.endswith("</w>"): number
            for token, number in content["model"]["vocab"].items() if token not in special
        }
        self._special = [*special]
        self._latin = tiktoken.Encoding("latin-words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if PLAIN.fullmatch(text) and not any(s in text for s in self._special):
            found = TOKENS.findall(text.lower())
            ids = self._latin.encode_ordinary("\0".join([*found, ""]))
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()


class PieceVocabulary:
    """A SentencePiece vocabulary that encodes each distinct word once."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self._model.is_byte(i) for i in range(self._model.get_piece_size())])
        self._known: dict[str, bytes] = {}

    def prepare(self, texts: list[list[str]]) -> None:
        """Learn the words of many texts at once, and forget old ones first when there are too many."""
        known = self._known
        if len(known) > REMEMBERED:
            known.clear()
        new = list({w for words in texts for w in words if w not in known})
        for word, ids in zip(new, self._model.encode(new, num_threads=1)):
            known[word] = array("I", ids).tobytes()

    def encode(self, words: list[str]) -> np.ndarray:
        """Ids of prepared words."""
        return np.frombuffer(b"".join(map(self._known.__getitem__, words)), np.uint32)


_loaded: dict[str, WordEndVocabulary | PieceVocabulary] = {}


def vocabulary(path: str) -> WordEndVocabulary | PieceVocabulary:
    """The vocabulary of a .json or .model file, kept for a worker's next tasks."""
    if path not in _loaded:
        _loaded[path] = PieceVocabulary(path) if path.endswith(".model") else WordEndVocabulary(path)
    return _loaded[path]
