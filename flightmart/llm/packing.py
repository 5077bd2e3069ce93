"""Best-fit packing: documents as token pieces, put together into sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from flightmart.llm.tokens import ID_TYPE, default_tokenizer, in_batches, whole_encoder

SEQUENCE_LENGTH = 1024
END_ID = 2

#: Pieces that are packed together; what does not fill its sequence is packed again with the next ones.
BLOCK_PIECES = 100_000

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    longest: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``doc_id, piece, start, length, ids``: the ids of every text and an end id, cut where longer than ``longest``.

    All pieces but a document's first have the full length.  ``ids`` holds little-endian unsigned 32-bit
    numbers.  The string of a special token in a text stands for that token.  A null text is empty and gives a piece with the end id alone.  Every input row gives its pieces,
    also where ids repeat.  Other columns are not read.
    """
    path, end = tokenizer_file or default_tokenizer(), np.array([end_id], ID_TYPE).tobytes()
    width = longest * ID_TYPE.itemsize

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for part in in_batches(texts):
                rows = []
                for doc_id, ids in zip(doc_ids[part], map(whole_encoder(path).encode, texts[part])):
                    ids += end
                    first = (len(ids) - 1) % width + 1
                    cuts = [0, *range(first, len(ids) + 1, width)]
                    rows += [(doc_id, i, a // ID_TYPE.itemsize, (b - a) // ID_TYPE.itemsize, ids[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col(id_column).cast("long"), F.coalesce(text_column, F.lit(""))).mapInArrow(cut, PIECES)


class Bins:
    """Sequences under construction, found by the room they have left."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.items: list[list[int]] = []  # positions in ``lengths``
        self.room: list[int] = []
        self.with_room: list[set[int]] = [set() for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set when some bin has room r

    def _list(self, b: int, listed: bool) -> None:
        room = self.room[b]
        if listed:
            self.with_room[room].add(b)
            self.rooms |= 1 << room
        else:
            self.with_room[room].discard(b)
            if not self.with_room[room]:
                self.rooms &= ~(1 << room)

    def change(self, b: int, lengths: list[int], out: tuple[int, ...] = (), into: tuple[int, ...] = ()) -> None:
        self._list(b, False)
        for item in out:
            self.items[b].remove(item)
            self.room[b] += lengths[item]
        for item in into:
            self.items[b].append(item)
            self.room[b] -= lengths[item]
        if self.items[b]:
            self._list(b, True)

    def best_fit(self, length: int) -> int | None:
        """A bin with the least room that is enough."""
        enough = self.rooms >> length << length
        return min(self.with_room[(enough & -enough).bit_length() - 1]) if enough else None

    def add(self, item: int, lengths: list[int]) -> None:
        b = self.best_fit(lengths[item])
        if b is None:
            b = len(self.items)
            self.items.append([])
            self.room.append(self.capacity)
        self.change(b, lengths, into=(item,))


def pack(lengths: list[int], capacity: int = SEQUENCE_LENGTH) -> list[list[int]]:
    """Bins of positions in ``lengths`` whose sums do not exceed ``capacity``, as few as the search finds.

    Best fit, longest first, gives the start.  While there are more bins than the total needs, the emptiest
    bin gives pieces to others: it moves one, exchanges one for a shorter one, or two for one that is shorter
    than both together.  Every step makes a fuller bin fuller, so the sum of squared fills grows and the search
    ends; a bin that runs empty is saved, and the next emptiest has its turn.  The first that cannot be emptied is
    the last to be tried, as the others hold more.
    """
    bins = Bins(capacity)
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        bins.add(item, lengths)
    needed, used = -(-sum(lengths) // capacity), len(bins.items)
    for source in sorted(range(used), key=lambda b: (-bins.room[b], b)):
        while used > needed and bins.items[source] and _give(bins, source, lengths):
            pass
        if bins.items[source]:
            break
        used -= 1
    return [items for items in bins.items if items]


def _give(bins: Bins, source: int, lengths: list[int]) -> bool:
    """One step of the local search; False when no step from ``source`` makes a fuller bin fuller."""
    bins._list(source, False)  # not a target of its own
    own = sorted(bins.items[source], key=lambda i: (-lengths[i], i))
    offers = [(i,) for i in own] + [(a, b) for n, a in enumerate(own) for b in own[n + 1 :]]
    found = None
    for offer in offers[: len(own)]:
        target = bins.best_fit(lengths[offer[0]])
        if target is not None and bins.room[target] < bins.room[source] + lengths[offer[0]]:
            found = target, offer, ()
            break
    rooms = [r for r in range(1, bins.capacity) if bins.rooms >> r & 1 and r <= bins.room[source]] if not found else []
    for room in reversed(rooms):
        for target in sorted(bins.with_room[room]):
            for back in bins.items[target]:
                for offer in offers:
                    gain = sum(lengths[i] for i in offer) - lengths[back]
                    if 0 < gain <= room:
                        found = target, offer, (back,)
                        break
                if found:
                    break
            if found:
                break
        if found:
            break
    bins._list(source, True)
    if found:
        target, offer, back = found
        bins.change(source, lengths, out=offer, into=back)
        bins.change(target, lengths, out=back, into=offer)
    return bool(found)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with ``doc_id, piece, length`` and any other columns.

    The pieces of a sequence follow each other without gaps from offset 0.  Each task packs its share of the
    pieces block by block, and takes what did not fill its sequence into the next block.  A piece longer than
    ``capacity`` is an error.
    """
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def packed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_id = TaskContext.get().partitionId() << 40
        waiting: list[pd.DataFrame] = []

        def close(last: bool) -> Iterator[pd.DataFrame]:
            nonlocal next_id, waiting
            block = pd.concat(waiting, ignore_index=True)
            lengths = block["length"].tolist()
            if lengths and max(lengths) > capacity:
                raise ValueError(f"a piece has {max(lengths)} tokens and a sequence only {capacity}")
            bins = pack(lengths, capacity)
            # the fullest are final; at most half of the block waits, so memory stays bounded
            bins.sort(key=lambda items: -sum(lengths[i] for i in items))
            final = len(bins) if last else max(len(bins) // 2, sum(sum(lengths[i] for i in b) == capacity for b in bins))
            chosen = [i for items in bins[:final] for i in items]
            sizes = [len(items) for items in bins[:final]]
            out = block.iloc[chosen].copy()
            length = out["length"].to_numpy()
            before = length.cumsum() - length
            firsts = np.cumsum([0, *sizes])[:-1]
            out["sequence_id"] = np.repeat(np.arange(next_id, next_id + final), sizes)
            out["offset"] = before - np.repeat(before[firsts], sizes) if len(out) else before
            next_id += final
            waiting = [block.iloc[[i for items in bins[final:] for i in items]]]
            yield out

        for frame in frames:
            waiting.append(frame)
            if sum(map(len, waiting)) >= BLOCK_PIECES:
                yield from close(last=False)
        if waiting:
            yield from close(last=True)

    # in a fixed order, so that a task that runs again packs alike
    return pieces.repartition("doc_id", "piece").sortWithinPartitions("doc_id", "piece", "length").mapInPandas(packed, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder packed into sequences, with a checksum of each piece's ids."""
    pieces = token_pieces(spark.read.parquet(f"{folder}/documents.parquet"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
