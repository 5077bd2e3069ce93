"""Byte-level BPE token ids of texts."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np

#: White space with the word that follows it.  Byte-level BPE never joins a word to the white space after it,
#: so the ids of a text are those of its pieces, one after the other.
PIECE = re.compile(r"\s*\S+|\s+")

#: Python takes these separators for white space and the tokenizers do not; such texts are encoded whole.
ODD_SPACE = re.compile("[\x1c-\x1f]")

#: Pieces remembered by one encoder; it starts afresh when they are more.
MOST_PIECES = 1_000_000

ID_TYPE = np.dtype("<u4")


#: How texts fall into words before any tokens are merged.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WholeEncoder:
    """Encodes texts as the tokenizer does: the strings of special tokens in them stand for these tokens.

    The ids come from the vocabulary's merge ranks, a file beside the tokenizer's, which takes half the time.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(os.path.splitext(tokenizer_file)[0] + ".tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.ranks = Encoding("ranks", pat_str=WORD, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        try:
            ids = self.ranks.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # white space without end is too much for the pattern
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.asarray(ids, ID_TYPE).tobytes()


@lru_cache(maxsize=2)
def whole_encoder(tokenizer_file: str) -> WholeEncoder:
    """One encoder per Python worker."""
    return WholeEncoder(tokenizer_file)


class Encoder:
    """Encodes ordinary text: the strings of special tokens have no special meaning in it.

    Words seen before come from a dictionary.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        pieces = [[text] if ODD_SPACE.search(text) else PIECE.findall(text) for text in texts]
        if len(self.known) > MOST_PIECES:
            self.known = {}
        new = list(set().union(*pieces) - self.known.keys())
        for piece, encoding in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[piece] = np.array(encoding.ids, ID_TYPE).tobytes()
        return [b"".join(map(self.known.__getitem__, own)) for own in pieces]

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> Encoder:
    """One encoder per Python worker, which keeps its pieces from task to task."""
    return Encoder(tokenizer_file)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def in_batches(texts: list[str], characters: int = 1 << 20):
    """Consecutive slices of ``texts`` of about so many characters; a longer text is alone."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > characters:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
