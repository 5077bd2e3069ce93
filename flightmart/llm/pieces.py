"""SentencePiece ids of whole texts by a table of last tokens, and texts of ids.

In byte-pair encoding, the tokens of a text's prefix are fixed once its last token is known: what comes before that
token is encoded as if it stood alone.  Every prefix has exactly one last token, the one that ends there, is encoded
as itself, and stays apart from the last token of the prefix before it.  An automaton finds the tokens that end at
each place, a test of two neighbours picks the right one, and the ids are read off from the end to the start.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.tokens import in_batches

#: Stands for a space in the vocabulary.
SPACE = "▁"

#: Letters with their marks, single digits, or signs, each with the spaces before them.
PARTS = re.compile(f"{SPACE}*(?:(?:[^\\W\\d_²]|[\u0300-\u1fff])+|(?:[^\\w\\s{SPACE}\u0300-\u1fff]|[_\r²])+|[^{SPACE}])|{SPACE}+")

#: Parts that one worker remembers; it starts afresh when they are more.
MOST_KNOWN = 1_000_000

ID_TYPE = np.dtype("<i4")

# a byte that is no part of a character becomes one replacement character
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceCoder:
    """Encodes and decodes with a byte-pair vocabulary that spells unknown characters in bytes."""

    def __init__(self, model_file: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        names = [model.id_to_piece(i) for i in range(len(model))]
        special = {i for i in range(len(model)) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.ids = {name: np.array([i], ID_TYPE).tobytes() for i, name in enumerate(names) if i not in special}
        self.scores = {name: model.get_score(i) for i, name in enumerate(names) if i not in special}
        self.byte_ids = {int(names[i][3:5], 16): np.array([i], ID_TYPE).tobytes() for i in special if model.is_byte(i)}
        self.spelled = [model.decode([i]).encode() if i in special else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        for i in filter(model.is_byte, special):
            self.spelled[i] = bytes([int(names[i][3:5], 16)])
        self.starts_word = [name.startswith(SPACE) for name in names]
        self.endings = ahocorasick.Automaton()
        for name in self.ids:
            self.endings.add_word(name, (name, len(name), {}))  # with what may come before it, as far as tested
        self.endings.make_automaton()
        # where no token goes on from a word to what follows it, texts fall into parts that are encoded alone
        self.parts = PARTS if all(len(PARTS.findall(name)) == 1 for name in self.ids) else re.compile("(?s).+")
        self.known: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text by their definition: the best pair of neighbours is joined until none is left."""
        tokens = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(tokens, tokens[1:])) if a + b in self.scores]
            if not pairs:
                return tokens
            i = min(pairs)[1]
            tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]

    def part_ids(self, part: str) -> bytes:
        last = [""] * (len(part) + 1)  # the last token of every prefix, if the vocabulary has it
        for i, (token, length, fits) in self.endings.iter(part):
            if last[i + 1]:
                continue
            start = i + 1 - length
            before = last[start] or part[start - 1 : start]
            if before not in fits:
                # whether the two are the tokens of the text that they make together
                fits[before] = self.merged(before + token) == [t for t in (before, token) if t]
            if fits[before]:
                last[i + 1] = token
        ids, end = [], len(part)
        while end:
            token = last[end]
            ids.append(self.ids[token] if token else b"".join(self.byte_ids[byte] for byte in part[end - 1].encode()))
            end -= len(token) or 1
        return b"".join(reversed(ids))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        if len(self.known) > MOST_KNOWN:
            self.known = {}
        found = []
        for text in texts:
            parts = self.parts.findall(SPACE + text.replace(" ", SPACE)) if text else []
            for part in set(parts).difference(self.known):
                self.known[part] = self.part_ids(part)
            found.append(b"".join(map(self.known.__getitem__, parts)))
        return found

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.spelled.__getitem__, ids)).decode(errors="each_byte")
        return text[1:] if ids and self.starts_word[ids[0]] else text


@lru_cache(maxsize=2)
def piece_coder(model_file: str) -> PieceCoder:
    """One coder per Python worker, which keeps what it found from task to task."""
    return PieceCoder(model_file)


def default_model() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(docs: DataFrame, model_file: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, ids``: the token ids of every whole text, without begin and end.

    A null text is empty and has no ids.  Every row gives one, also where document ids repeat or are null; other
    columns are not read, and an empty table gives an empty one.
    """
    path = model_file or default_model()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in in_batches(texts):
                ids = piece_coder(path).encode(texts[part])
                ends = np.cumsum([0, *map(len, ids)]) // ID_TYPE.itemsize
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), ID_TYPE)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], lists], ["doc_id", "ids"])

    return docs.select(F.col(id_column).cast("long"), F.coalesce(text_column, F.lit(""))).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, ids, text``: adds the text that the ids spell.  Without ids it is empty."""
    path = model_file or default_model()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [piece_coder(path).decode(ids.as_py() or []) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder encoded and decoded again: its number of ids, and digests of ids and text."""
    coded = decode_ids(encode_texts(spark.read.parquet(f"{folder}/documents.parquet")))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )
