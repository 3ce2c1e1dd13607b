"""Language identification with language-bitmask n-gram filters.

The filters of all languages are Bloom filters over the same hash positions, stored sliced by bit:
a position holds one mask with a bit for each language. Looking an n-gram up is the AND of its
positions' masks and returns every language that contains it. Per text the set bits are counted
for each language, corrected for the filters' false positives, and the largest share decides.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.llm.batches import (batch_of, ddl, documents, id_and_text, map_batches, remainder,
                               slices_of, texts_of)

UNKNOWN = "und"
GRAM = 4
POSITIONS = 1 << 20
HASHES = 2
# An n-gram enters a language's filter if it makes up this share of the language's n-grams, and if
# no other language has it this many times as often.
MIN_SHARE = 2e-6
MAX_RATIO = 8.0
MAX_TRAINING_ROWS = 40_000
# A text with this many n-grams is in no learned language if a smaller share of them is known.
MIN_EVIDENCE = 50
MIN_FAMILIAR = 0.1
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
GRAM_COLUMNS = {"lang": "string", "gram": "bigint", "n": "bigint"}
COLUMNS = {"doc_id": "bigint", "lang_pred": "string", "score": "double"}


@cache
def letter_table() -> np.ndarray:
    """For each code point: true if it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def grams_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of lower-case texts, the text each belongs to, and which texts have letters.

    Anything but a letter counts as a blank, and so does what lies before and after a text; n-grams
    of fewer than two letters are left out.
    """
    texts = [t.lower() for t in texts]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    blocks = sizes + 1 + GRAM  # a blank before each text and enough after it to end its n-grams
    starts = np.cumsum(blocks) - blocks
    codes = np.frombuffer("".join([f"\0{t}{GRAM * chr(0)}" for t in texts])
                          .encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = letter_table()[codes]
    codes = np.where(letters, codes, 0).astype(np.uint64)
    n = len(codes) - GRAM + 1
    gram = np.zeros(n, np.uint64)
    count = np.zeros(n, np.uint8)
    for i in range(GRAM):
        gram = gram * np.uint64(0x100000001B3) + codes[i:i + n]
        count += letters[i:i + n]
    owner = np.repeat(np.arange(len(texts)), blocks)[:n]
    keep = (count >= 2) & (np.arange(n) <= np.repeat(starts + sizes, blocks)[:n])
    return gram[keep], owner[keep], np.add.reduceat(letters.astype(np.int64), starts) > 0


def positions(gram: np.ndarray, size: int) -> list[np.ndarray]:
    shift = np.uint64(64 - size.bit_length() + 1)
    return [((gram ^ (gram >> np.uint64(29))) * np.uint64(m)) >> shift for m in MULTIPLIERS[:HASHES]]


def gram_counts(rows: DataFrame) -> DataFrame:
    """Count the n-grams of each language (``lang, text`` to ``lang, gram, n``)."""
    def run(batches):
        for batch in (part for whole in batches for part in slices_of(whole, 1)):
            langs, texts = np.array(batch.column("lang").to_pylist(), object), texts_of(batch)
            gram, owner, _ = grams_of(texts)
            for lang in sorted(set(langs)):
                values, n = np.unique(gram[langs[owner] == lang], return_counts=True)
                yield batch_of(GRAM_COLUMNS, {"lang": [lang] * len(n),
                                              "gram": values.view(np.int64), "n": n})

    return rows.mapInArrow(run, ddl(GRAM_COLUMNS)).groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class LanguageFilters:
    """Bit-sliced Bloom filters: ``masks[position, word]`` has a bit for each language."""

    def __init__(self, languages: list[str], slots: pa.Table | None, size: int = POSITIONS):
        self.languages = languages
        self.masks = np.zeros((max(1, -(-len(languages) // 64)), size), np.uint64)
        if slots:
            word, position, mask = (slots.column(c).to_numpy() for c in ("word", "position", "mask"))
            self.masks[word, position] = mask.view(np.uint64)
        filled = [((self.masks[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean()
                  for i in range(len(languages))]
        self.false_positives = np.array(filled) ** HASHES

    def shares(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: each language's corrected share of n-grams, their number, any letters."""
        gram, owner, has_letter = grams_of(texts)
        places = positions(gram, self.masks.shape[1])
        total = np.bincount(owner, minlength=len(texts))
        found = np.zeros((len(texts), len(self.languages)))
        for word, masks in enumerate(self.masks):
            mask = masks[places[0]]
            for more in places[1:]:
                mask &= masks[more]
            for i in range(64 * word, min(64 * word + 64, len(self.languages))):
                bit = (mask >> np.uint64(i % 64)) & np.uint64(1)
                found[:, i] = np.bincount(owner, weights=bit, minlength=len(texts))
        wrong = np.minimum(self.false_positives, 0.999)
        return np.maximum((found / np.maximum(total, 1)[:, None] - wrong) / (1 - wrong), 0), total, has_letter

    def decide(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language of each text and its part of all languages' shares."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        shares, _, has_letter = self.shares(texts)
        names = [self.languages[best] if ok else UNKNOWN
                 for best, ok in zip(shares.argmax(axis=1), has_letter)]
        part = shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1e-12)
        return names, np.where(has_letter, np.clip(part, 0, 1), 0.0)

    def familiar(self, texts: list[str]) -> np.ndarray:
        """Which texts are in a learned language, or too short to tell but with letters."""
        shares, total, has_letter = self.shares(texts)
        return has_letter & ((total < MIN_EVIDENCE) | (shares.max(axis=1) >= MIN_FAMILIAR))


def train_filters(rows: DataFrame, lang_col: str = "lang", text_col: str = "text",
                  id_col: str = "doc_id", max_rows: int = MAX_TRAINING_ROWS) -> LanguageFilters:
    """Fit the filters on labelled rows.

    At most about ``max_rows`` rows of each language are read, chosen by a hash of their id; the
    filters themselves have a fixed size. Rows without language, text or id are left out.
    """
    rows = rows.select(rows[lang_col].cast("string").alias("lang"),
                       rows[text_col].cast("string").alias("text"),
                       rows[id_col].cast("bigint").alias("doc_id")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilters([], None)
    share = F.lit(0.0)
    for lang in languages:
        share = F.when(F.col("lang") == lang, min(1.0, max_rows / sizes[lang])).otherwise(share)
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    counts = gram_counts(chosen.select("lang", "text"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = (counts.join(F.broadcast(totals), "lang")  # one row for each language
             .select("gram", "lang", (F.col("n") / F.col("total")).alias("rate"))
             .where(F.col("rate") >= MIN_SHARE))
    kept = (rates.groupBy("gram").agg(F.collect_list(F.struct("lang", "rate")).alias("in"),
                                      F.max("rate").alias("most"))
            .select("gram", "most", F.inline("in")).where(F.col("rate") * MAX_RATIO > F.col("most")))
    index = {lang: i for i, lang in enumerate(languages)}

    def make():
        def step(batch: pa.RecordBatch) -> dict:
            gram = np.asarray(batch.column("gram")).view(np.uint64)
            langs = [index[x] for x in batch.column("lang").to_pylist()]
            return {"position": np.concatenate(positions(gram, POSITIONS)).astype(np.int64),
                    "language": np.tile(np.array(langs, np.int64), HASHES)}
        return step

    slots = map_batches(kept.select("gram", "lang"),
                        {"position": "bigint", "language": "bigint"}, make)
    masks = slots.groupBy("position", F.expr("language div 64").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(language % 64)))").alias("mask"))
    return LanguageFilters(languages, masks.toArrow())  # POSITIONS rows for 64 languages at most


def identify(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, lang_pred, score``.

    ``und`` with score 0 where the text is null, empty or has no letter, or where nothing was
    learned. Ties go to the first language by name. ``score`` is the winner's part of the shares
    of all languages, 0 if no n-gram is known. Columns other than id and text are never read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def make():
        model = shared.value

        def step(batch: pa.RecordBatch) -> dict:
            names, scores = model.decide(texts_of(batch))
            return {"doc_id": batch.column("doc_id"), "lang_pred": names, "score": scores}
        return step

    return map_batches(id_and_text(docs, id_col, text_col), COLUMNS, make)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = documents(spark, data_dir, "doc_id", "text", "lang")
    held_out = remainder("doc_id", 4) == 2
    filters = train_filters(docs.where(~held_out))
    return (identify(docs, filters)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred",
                    "score"))


def with_known_language(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose text is in a language; all columns stay as they are.

    Learns from the rows' own ``lang``. Texts without a letter go, and so do those whose n-grams
    no learned language contains; texts too short to tell stay. Where no row has a ``lang``, all
    rows stay.
    """
    filters = train_filters(docs)
    if not filters.languages:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    text_at = docs.columns.index("text")

    def run(batches):
        for whole in batches:
            for batch in slices_of(whole, text_at):
                texts = [t or "" for t in batch.column(text_at).to_pylist()]
                if texts:
                    yield batch.filter(pa.array(shared.value.familiar(texts)))

    return docs.mapInArrow(run, docs.schema)
