"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside each task.

Spark deals the documents out; a task gathers the distinct words of its texts, and one recursive
query contracts them all together: the token positions of every word join the merge table, the
word's leftmost pair of lowest rank becomes one token, and so on until no pair of the word merges.
Decoding joins ids to the vocabulary and concatenates by position in an ordered aggregate.
"""

from __future__ import annotations

import base64
import os
from functools import cache
from itertools import accumulate

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm.batches import documents, id_and_text, map_batches, texts_of
from tardy.llm.pieces import WordTable

RANK_FILE = "byte_bpe_50k.tiktoken"
COLUMNS = {"doc_id": "bigint", "ids": "binary", "decoded": "binary"}

# A pair's key is its merged rank in the high half; adding the position makes the smallest key of
# a word its leftmost pair of lowest rank.
CONTRACT_SQL = """
WITH RECURSIVE step(word, tokens, live) AS (
    SELECT word, tokens, true FROM words
    UNION ALL
    SELECT step.word,
           CASE WHEN best IS NULL THEN tokens
                ELSE tokens[:(best & 4294967295) - 1] || [(best >> 32)::INTEGER]
                     || tokens[(best & 4294967295) + 2:] END,
           best IS NOT NULL
    FROM step LEFT JOIN (
        SELECT word, min(key + position) AS best
        FROM (
            SELECT word, generate_subscripts(tokens[2:], 1) AS position,
                   (unnest(tokens[:-2])::BIGINT << 32) + unnest(tokens[2:]) AS pair
            FROM step WHERE live
        ) AS positions
        JOIN merges USING (pair)
        GROUP BY word
    ) AS lowest ON lowest.word = step.word
    WHERE live
)
SELECT tokens FROM step WHERE NOT live ORDER BY word
"""

DECODE_SQL = """
SELECT text_no, string_agg(spelled, '' ORDER BY position) AS spelled
FROM (SELECT text_no, unnest(ids) AS id, generate_subscripts(ids, 1) AS position FROM encoded)
JOIN vocabulary USING (id)
GROUP BY text_no
"""


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def merge_table(ranks: dict[bytes, int]) -> list[tuple[int, int, int]]:
    """(first, second, merged) token ranks: the two parts each longer token is merged from."""
    merges = []
    for token, rank in ranks.items():
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            pairs = [(ranks.get(a + b, rank), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            best, i = min(pairs)
            if best >= rank:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            merges.append((ranks[parts[0]], ranks[parts[1]], rank))
    return merges


class BytePairs:
    """Encode words and decode ids with the ranks in a file."""

    def __init__(self, rank_path: str):
        ranks = read_ranks(rank_path)
        self.single = [ranks[bytes([b])] for b in range(256)]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        merges = merge_table(ranks)
        self.load("merges", "pair BIGINT, key BIGINT",
                  {"pair": [(a << 32) + b for a, b, _ in merges],
                   "key": [merged << 32 for _, _, merged in merges]})
        self.load("vocabulary", "id INTEGER, spelled VARCHAR",
                  {"id": list(ranks.values()), "spelled": [t.decode("latin-1") for t in ranks]})

    def load(self, name: str, columns: str, values: dict) -> None:
        self.db.register("given", pa.table(values))
        self.db.execute(f"CREATE TABLE {name} ({columns})")
        self.db.execute(f"INSERT INTO {name} SELECT * FROM given")
        self.db.unregister("given")

    def encode(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        single = self.single.__getitem__
        tokens = pa.array([list(map(single, w.encode())) for w in words], pa.list_(pa.int32()))
        self.db.register("words", pa.table({"word": pa.array(range(len(words)), pa.int64()),
                                            "tokens": tokens}))
        found = self.db.sql(CONTRACT_SQL).to_arrow_table()["tokens"].combine_chunks()
        return split_lists(found)

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """Bytes that each sequence of ids stands for."""
        offsets = pa.array([0, *accumulate(len(x) // 4 for x in ids)], pa.int32())
        flat = pa.Array.from_buffers(pa.int32(), offsets[-1].as_py(),
                                     [None, pa.py_buffer(b"".join(ids))])
        self.db.register("encoded", pa.table({"text_no": pa.array(range(len(ids)), pa.int64()),
                                              "ids": pa.ListArray.from_arrays(offsets, flat)}))
        out = [b""] * len(ids)
        for text_no, spelled in self.db.sql(DECODE_SQL).fetchall():
            out[text_no] = spelled.encode("latin-1")
        return out


def split_lists(lists: pa.ListArray) -> list[bytes]:
    """The 32-bit values of each list as bytes."""
    offsets = [4 * x for x in lists.offsets.to_pylist()]
    data = lists.values.cast(pa.int32()).to_numpy().astype("<i4").tobytes()
    return [data[a:b] for a, b in zip(offsets, offsets[1:])]


def rank_path(folder: str | None) -> str:
    """The rank file in ``folder``, by default the one TOKENIZER_DIR names where the task runs."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


@cache
def word_values(path: str) -> WordTable:
    """Ids and decoded bytes of words; kept by the Python worker for its next tasks."""
    pairs = BytePairs(path)

    def look_up(words: list[str]) -> list[list[bytes]]:
        ids = pairs.encode(words)
        return [ids, pairs.decode(ids)]

    return WordTable(look_up, kinds=2)


def encode_and_decode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer_dir: str | None = None) -> DataFrame:
    """One row per input row: ``doc_id``, ``ids`` and ``decoded``.

    ``ids`` holds the text's token ids as little-endian unsigned 32-bit integers, without special
    tokens; ``decoded`` the bytes those ids stand for. Null and empty texts give empty values,
    repeated rows repeated results; other columns are not read. Distinct words are encoded
    and decoded once and a text's values are put together in order.
    """
    def make():
        table = word_values(rank_path(tokenizer_dir))

        def step(batch: pa.RecordBatch) -> dict:
            ids, decoded = table.values(texts_of(batch))
            return {"doc_id": batch.column("doc_id"), "ids": ids, "decoded": decoded}
        return step

    return map_batches(id_and_text(docs, id_col, text_col), COLUMNS, make)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of tokens and the SHA-256 of its ids and of the decoded bytes."""
    found = encode_and_decode(documents(spark, data_dir))
    return found.select("doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
