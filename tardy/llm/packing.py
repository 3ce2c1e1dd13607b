"""Packing of tokenised documents into fixed-length training sequences.

Documents become token pieces no longer than a sequence; bounded-space online best-fit places them:
a fixed number of sequences is open at a time, kept in a bitset keyed by free space, a piece goes
where the least space would remain, and the fullest open sequence closes first.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm.batches import batch_of, ddl, documents, id_and_text, slices_of, stored, texts_of
from tardy.llm.byte_pairs import RANK_FILE, read_ranks
from tardy.llm.pieces import SPLIT

LONG_BLANK = re.compile(r"\s{10000}")
WHOLE = r"(?s).+"
CAPACITY = 2048
END_ID = 0
OPEN_SEQUENCES = 4096
PIECES_PER_TASK = 200_000
PIECE_COLUMNS = {"doc_id": "bigint", "piece": "int", "start": "bigint", "length": "bigint",
                 "ids": "binary"}
PLACE_COLUMNS = {"number": "bigint", "sequence_id": "bigint", "offset": "bigint"}


@cache
def encoding(folder: str, pattern: str) -> tiktoken.Encoding:
    """Merge ranks with a split pattern; kept by the Python worker for its next tasks."""
    return tiktoken.Encoding("corpus", pat_str=pattern, special_tokens={},
                             mergeable_ranks=read_ranks(os.path.join(folder, RANK_FILE)))


def token_ids(text: str, folder: str) -> bytes:
    """Ids of a text, without special tokens, as little-endian unsigned 32-bit integers."""
    if not LONG_BLANK.search(text):
        return array("I", encoding(folder, SPLIT.pattern).encode_ordinary(text)).tobytes()
    # The library's matcher overflows on such runs, so the text is split here.
    encode = encoding(folder, WHOLE).encode_ordinary
    return b"".join([array("I", encode(word)).tobytes() for word in SPLIT.findall(text)])


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY, tokenizer_dir: str | None = None,
                 with_ids: bool = True) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id, piece, start, length, ids_crc32[, ids]``.

    A document is its text's ids, without special tokens, then END_ID; a null or empty text is
    END_ID alone. Only longer documents are cut: the first piece takes what is left over, all
    others are full. ``ids`` are little-endian unsigned 32-bit integers.
    """
    columns = {k: v for k, v in PIECE_COLUMNS.items() if k != "ids"} | {"ids_crc32": "bigint"}
    columns |= {"ids": "binary"} if with_ids else {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
        end = array("I", [END_ID]).tobytes()
        for batch in (part for whole in batches for part in slices_of(whole, 1)):
            out = {name: [] for name in columns}
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                ids = token_ids(text, folder) + end
                total = len(ids) // 4
                cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                for i, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[4 * start:4 * stop]
                    row = (doc_id, i, start, stop - start, zlib.crc32(part), part)
                    for name, value in zip(columns, row):
                        out[name].append(value)
            yield batch_of(columns, out)

    return id_and_text(docs, id_col, text_col).mapInArrow(run, ddl(columns))


class OpenSequences:
    """Open sequences by free space; bit ``f`` of ``spaces`` is set if one has ``f`` tokens free."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.spaces, self.count, self.made = 0, 0, 0
        self.by_space: dict[int, list[int]] = {}

    def take(self, space: int) -> int:
        """Remove and return an open sequence with just this much space."""
        sequences = self.by_space[space]
        sequence = sequences.pop()
        if not sequences:
            self.spaces &= ~(1 << space)
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece: the open sequence that it fills best, else a new one."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self.take(space)
        else:
            if self.count == self.limit:
                self.take((self.spaces & -self.spaces).bit_length() - 1)
            space, sequence = self.capacity, self.made
            self.made += 1
        if space > length:
            self.by_space.setdefault(space - length, []).append(sequence)
            self.spaces |= 1 << (space - length)
            self.count += 1
        return sequence, self.capacity - space


def pack(pieces: DataFrame, length_col: str = "length", capacity: int = CAPACITY,
         open_sequences: int = OPEN_SEQUENCES, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    Each task packs a random share of the pieces, longest first, so short ones fill the gaps; the
    number of tasks follows the number of pieces, so few sequences stay part-filled. Lengths must
    be between 1 and ``capacity``. Other columns pass through; none pieces give no rows.

    Pieces are stored and numbered; only numbers and lengths go through the packing tasks, in an
    order without ties, so a task that runs again packs the same way.
    """
    rows = stored(pieces.select(F.struct(*[pieces[c] for c in pieces.columns]).alias("row"),
                                pieces[length_col].cast("int").alias("length"),
                                F.monotonically_increasing_id().alias("number")))
    tasks = max(1, -(-rows.count() // pieces_per_task))
    share = F.pmod(F.xxhash64("number"), F.lit(tasks)).cast("int")
    dealt = (rows.select("number", "length", share.alias("task")).repartition(tasks, "task")
             .sortWithinPartitions("task", F.desc("length"), "number"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, space = None, None
        for batch in batches:
            placed = {"sequence_id": [], "offset": []}
            for length, number in zip(batch.column("length").to_pylist(),
                                      batch.column("task").to_pylist()):
                if number != task:
                    task, space = number, OpenSequences(capacity, open_sequences)
                sequence, offset = space.place(length)
                placed["sequence_id"].append((task << 40) + sequence)
                placed["offset"].append(offset)
            yield batch_of(PLACE_COLUMNS, {"number": batch.column("number"), **placed})

    return (rows.join(dealt.mapInArrow(run, ddl(PLACE_COLUMNS)), "number")
            .select("row.*", "sequence_id", "offset"))


def pack_documents(docs: DataFrame, with_ids: bool = True) -> DataFrame:
    """Token pieces of ``docs`` and their places in training sequences."""
    return pack(token_pieces(docs, with_ids=with_ids))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2,048 tokens."""
    return pack_documents(documents(spark, data_dir), with_ids=False)
