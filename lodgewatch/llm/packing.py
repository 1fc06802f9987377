"""Pack tokenised documents into training sequences using bounded-space best-fit bin packing.

Each task keeps a fixed number of sequences open. A piece is added to the open sequence with the tightest fit; if none
has room, the fullest is emitted (Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best is Better than First",
2001). The input documents are never shuffled. Only the leftovers (sequences still open when a task ends) are. They are
repacked by progressively fewer tasks, each leaving one sequence open, until they fit in a single task.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgewatch.llm.batches import binary_array, sizes_to_offsets, split_text_batches
from lodgewatch.llm.stages import checkpoint_table
from lodgewatch.llm.tokens import (
    ID_TYPE,
    TOKEN_SLICE_BYTES,
    broadcast_tokenizer,
    get_worker_encoder,
)
from lodgewatch.operators.combine import union_all

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PACKED_SCHEMA = (
    ", ".join(f"{name} bigint" for name in _NUMERIC_COLUMNS)
    + ", ids binary, leftover boolean"
)


class PackingSettings(NamedTuple):
    """Packing configuration: sequence length, open sequences per task and leftover sequences per merge task.

    If a sequence would be emitted with more than `max_padding` free tokens, it is first filled with a prefix of the
    piece that did not fit. Set `max_padding` to `capacity` to never split a document that fits in one sequence.
    """

    capacity: int = 2048
    open_sequences: int = 64
    max_padding: int = 16
    separator_id: int = 1
    leftovers_per_task: int = 512


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["_Piece", "_Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


@dataclass
class _Sequence:
    free: int
    pieces: list[_Piece] = field(default_factory=list)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenise and pack `docs` (doc_id, text), returning one row per document piece.

    Every token, including each document's trailing separator, belongs to exactly one piece. A row contains the doc_id,
    the piece's `start` and `length` within the document's `doc_tokens`, its `sequence_id`, its `offset` in that
    sequence, and its token `ids` as little-endian unsigned 32-bit integers.

    A null or empty text produces only the separator, and a long text is split into as many pieces as needed. Duplicate
    rows and null ids are packed like any other row. Ties for best fit go to the least recently updated sequence. Other
    columns are ignored, and an empty input produces an empty result.
    """
    if settings.leftovers_per_task < 2:
        raise ValueError("A merging task must take at least two leftovers.")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    levels = [
        checkpoint_table(
            texts.mapInArrow(
                partial(_pack_texts, tokenizer=tokenizer, settings=settings),
                _PACKED_SCHEMA,
            ),
            "packed",
        )
    ]
    while num_leftovers := levels[-1].filter("leftover AND offset = 0").count():
        num_tasks = -(-num_leftovers // settings.leftovers_per_task)
        leftovers = levels[-1].filter("leftover")
        repartitioned = (
            leftovers.repartition(num_tasks, "sequence_id")
            if num_tasks > 1
            else leftovers.repartition(1)
        )
        merge = partial(
            _merge_leftovers, settings=settings, level=len(levels), last=num_tasks == 1
        )
        levels.append(
            checkpoint_table(
                repartitioned.sortWithinPartitions("sequence_id", "offset").mapInArrow(
                    merge, _PACKED_SCHEMA
                ),
                "merged",
            )
        )
    return union_all(levels).filter("NOT leftover").drop("leftover")


def build_padded_sequences(
    pieces: DataFrame, capacity: int = PackingSettings().capacity, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its `ids`, unpadded `length` and the `piece_lengths` for an attention mask.

    A sequence is padded to `capacity` unless its length is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    target_bytes = (
        F.when(F.bit_count("length") == 1, F.col("length")).otherwise(capacity)
        * ID_TYPE.itemsize
    )
    padded_ids = F.rpad(
        ids, target_bytes.cast("int"), F.lit(np.array(padding_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "length",
        F.col("pieces.length").alias("piece_lengths"),
    )


class _Packer:
    """Best-fit packer for a single task, with open sequences sorted fullest first.

    Sequence ids combine the merge level, the partition id and a counter.
    """

    def __init__(self, settings: PackingSettings, level: int):
        self._settings = settings
        self._ids = count((level << 57) | (TaskContext.get().partitionId() << 32))
        self._open: list[_Sequence] = []
        self._closed: list[_Sequence] = []

    def add(self, piece: _Piece) -> None:
        capacity, max_open_sequences, max_padding, *_ = self._settings
        while len(piece.ids):
            best_fit_index = bisect_left(
                self._open, len(piece.ids), key=lambda sequence: sequence.free
            )
            if best_fit_index < len(self._open):
                piece = self._fill(self._open.pop(best_fit_index), piece)
            elif len(piece.ids) >= capacity or len(self._open) < max_open_sequences:
                piece = self._fill(_Sequence(capacity), piece)
            elif self._open[0].free > max_padding:
                piece = self._fill(self._open.pop(0), piece)
            else:
                self._closed.append(self._open.pop(0))

    def compact(self) -> None:
        """Repack the open sequences one at a time, so that only the last can be significantly underfilled."""
        pieces = [piece for sequence in self._open for piece in sequence.pieces]
        self._open, self._settings = [], self._settings._replace(open_sequences=1)
        for piece in pieces:
            self.add(piece)

    def take_closed(self) -> pa.RecordBatch:
        closed_sequences, self._closed = self._closed, []
        return self._rows(closed_sequences, leftover=False)

    def take_open(self, leftover: bool) -> pa.RecordBatch:
        open_sequences, self._open = self._open, []
        return self._rows(open_sequences, leftover)

    def _fill(self, sequence: _Sequence, piece: _Piece) -> _Piece:
        """Append as much of the piece as fits to the sequence and return the remainder."""
        head, remainder = piece.cut(min(sequence.free, len(piece.ids)))
        sequence.pieces.append(head)
        sequence.free -= len(head.ids)
        if sequence.free:
            insort(self._open, sequence, key=lambda seq: seq.free)
        else:
            self._closed.append(sequence)
        return remainder

    def _rows(self, sequences: list[_Sequence], leftover: bool) -> pa.RecordBatch:
        rows, ids = [], [np.empty(0, ID_TYPE)]
        for sequence, sequence_id in zip(sequences, self._ids):
            offset = 0
            for piece in sequence.pieces:
                rows.append(
                    (
                        piece.doc_id,
                        piece.start,
                        len(piece.ids),
                        piece.doc_tokens,
                        sequence_id,
                        offset,
                    )
                )
                ids.append(piece.ids)
                offset += len(piece.ids)
        numeric_batch = pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(dict.fromkeys(_NUMERIC_COLUMNS, pa.int64())))
        )
        packed_ids = binary_array(
            sizes_to_offsets([piece_ids.nbytes for piece_ids in ids[1:]]),
            np.concatenate(ids),
        )
        return numeric_batch.append_column("ids", packed_ids).append_column(
            "leftover", pa.array(np.full(len(rows), leftover))
        )


def _pack_texts(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast, settings: PackingSettings
) -> Iterator[pa.RecordBatch]:
    encoder = get_worker_encoder(tokenizer)
    packer = _Packer(settings, level=0)
    for batch in split_text_batches(batches, TOKEN_SLICE_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], settings.separator_id)
        offsets = (offsets + np.arange(len(offsets))).tolist()
        for doc_id, start, stop in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            packer.add(_Piece(doc_id, stop - start, 0, ids[start:stop].copy()))
        yield packer.take_closed()
    yield packer.take_open(leftover=True)


def _merge_leftovers(
    batches: Iterable[pa.RecordBatch], settings: PackingSettings, level: int, last: bool
) -> Iterator[pa.RecordBatch]:
    packer = _Packer(settings, level)
    for batch in batches:
        for row in batch.to_pylist():
            packer.add(
                _Piece(
                    row["doc_id"],
                    row["doc_tokens"],
                    row["start"],
                    np.frombuffer(row["ids"], ID_TYPE),
                )
            )
        yield packer.take_closed()
    packer.compact()
    yield packer.take_closed()
    yield packer.take_open(leftover=not last)
