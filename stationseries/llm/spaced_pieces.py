"""Cut texts where tokenizers cut them anyway, so that equal pieces need to be encoded only once."""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

_BESIDE_A_SPACE = re.compile(r" \s|\s ").search
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)").split
_WHITE_SPACE = re.compile(r"\s").search
SPACE_CHARACTER = "Ġ"


def cut_at_spaces(text: str) -> list[str]:
    """Cut a text at each single space between two other characters; the spaces are left out.

    Vocabularies whose tokens hold a space only at their start have a token boundary before each of these
    spaces. So the tokens of a text are those of its first piece, followed by those of each other piece with
    its space.
    """
    return _BETWEEN_WORDS(text) if _BESIDE_A_SPACE(text) or text[:1].isspace() or text[-1:].isspace() else text.split(" ")


def id_type_of(vocabulary_size: int) -> np.dtype:
    """The smallest little-endian unsigned integers that hold all ids."""
    return np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")


class ByteLevelEncoder:
    """A byte-level tokenizer that treats its special tokens' strings as ordinary text, and packs ids as id_type."""

    #: A call of the tokenizer takes longer than encoding a word, so words are encoded in rows of this length.
    ROW = 20

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        names = [self.tokenizer.id_to_token(number) for number in range(self.tokenizer.get_vocab_size())]
        self.id_type = id_type_of(len(names))
        self.led_by_space = np.array([name.startswith(SPACE_CHARACTER) for name in names])

    def pack(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.id_type).tobytes()

    def pack_after_space(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of each distinct piece with a space before it."""
        found = {piece: self.pack(" " + piece) for piece in pieces if not piece or _WHITE_SPACE(piece)}
        words = [piece for piece in pieces if piece not in found]
        rows = [" " + " ".join(words[at:at + self.ROW]) for at in range(0, len(words), self.ROW)]
        ids = np.array([i for row in self.tokenizer.encode_batch_fast(rows, add_special_tokens=False) for i in row.ids], self.id_type)
        # The first token of each word starts with its space, and no other one does.
        bounds = (np.append(np.flatnonzero(self.led_by_space[ids]), len(ids)) * self.id_type.itemsize).tolist()
        packed = ids.tobytes()
        found.update(zip(words, [packed[a:b] for a, b in zip(bounds, bounds[1:])], strict=True))
        return found
