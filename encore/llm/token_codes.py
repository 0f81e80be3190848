"""Token ids in directly addressable codes.

An id is cut into chunks of `CHUNK_BITS`. The lowest chunks of all ids form the first level; the
next chunks of those ids that have one form the second level, and so on. On every level a bitmap
says which entries go on, and a rank directory counts its ones up to every 64th entry. So the
place of an id's next chunk is one directory entry plus the ones in part of one machine word, and
any token can be read without decoding its neighbours.

A corpus is stored as segments of about `SEGMENT_TOKENS` ids in ascending document order, one
row of an uncompressed Parquet table each.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from encore.llm.words import map_texts, text_slices
from encore.session import fresh_work_dir
from encore.tables import read_table

CHUNK_BITS = 8
RANK_STEP = 64
SEGMENT_TOKENS = 1 << 20
MAX_CACHED_WORDS = 400_000
END_OF_DOCUMENT = 1
SEGMENT_SCHEMA = ("part int, segment int, doc_ids binary, doc_starts binary, n_tokens long, "
                  "chunks array<binary>, more array<binary>, ranks array<binary>")
# Stands for a missing doc_id; such documents come last.
NO_ID = -2**63
DOC_SCHEMA = "part int, segment int, doc_id long, at long, n_tokens long, ids_crc32 long"


class TextEncoder:
    """Ids of whole texts from a tokenizer that never joins words across ASCII white space.

    Words that come again are looked up instead of encoded again. When more than
    `MAX_CACHED_WORDS` are known, only those of the texts at hand stay; this changes no result.
    Where the tokenizer's model takes a Latin word in one piece, new words go to it directly.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        for text in ("the end of the day", "A b\n\n c.  D"):
            apart = [i for word in text.split() for i in self.tokenizer.encode(word, add_special_tokens=False).ids]
            if self.tokenizer.encode(text, add_special_tokens=False).ids != apart:
                raise ValueError(f"{tokenizer_file} does not encode words on their own")
        self.known: dict[bytes, bytes] = {b"": b""}
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        lower = {c: self.tokenizer.normalizer.normalize_str(c) if self.tokenizer.normalizer else c
                 for c in map(chr, range(0x250)) if c.isalpha()}
        letters = {c: spell(n)[0][0] for c, n in lower.items() if n.isalpha()}
        self.spelling = str.maketrans(letters)
        probe = "".join(letters)
        whole = self.tokenizer.encode(probe, add_special_tokens=False).ids
        self.letters = set(letters) if self._model_ids(probe) == whole else set()

    def _model_ids(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word.translate(self.spelling))]

    def _word(self, word: bytes) -> bytes:
        got = self.known.get(word)
        if got is None:
            text = word.decode()
            stem = text.rstrip(".,!?;:")
            if self.letters.issuperset(stem) and stem:
                # Marks after a letter are a piece of their own.
                got = np.array(self._model_ids(stem), dtype="<u4").tobytes() if len(stem) == len(text) else \
                    self._word(stem.encode()) + self._word(text[len(stem):].encode())
            else:
                got = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
            self.known[word] = got
        return got

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers; null is empty."""
        split = [(t or "").encode().split() for t in texts]
        words = set().union(*split)
        for word in words.difference(self.known):
            self._word(word)
        out = [b"".join(map(self.known.__getitem__, of_text)) for of_text in split]
        if len(self.known) > MAX_CACHED_WORDS:
            self.known = {w: self.known[w] for w in words}
        return out


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder that all tasks of a worker process share."""
    return TextEncoder(tokenizer_file)


def pack(ids: np.ndarray) -> dict[str, list[bytes]]:
    """Chunks, continuation bitmap and rank directory of every level."""
    levels: dict[str, list[bytes]] = {"chunks": [], "more": [], "ranks": []}
    rest = ids.astype(np.uint32)
    while True:
        levels["chunks"].append((rest & ((1 << CHUNK_BITS) - 1)).astype(np.uint8).tobytes())
        rest = rest >> CHUNK_BITS
        goes_on = rest > 0
        bits = np.packbits(goes_on, bitorder="little")
        counts = np.add.reduceat(goes_on.astype(np.uint32), np.arange(0, len(rest), RANK_STEP)) if len(rest) else rest
        levels["more"].append(bits.tobytes())
        levels["ranks"].append(np.append(0, np.cumsum(counts)[:-1]).astype("<u4").tobytes())
        rest = rest[goes_on]
        if not len(rest):
            return levels


def take(levels: dict[str, list[bytes]], positions: np.ndarray) -> np.ndarray:
    """The ids at `positions` of a packed segment, in that order."""
    out = np.zeros(len(positions), dtype=np.uint32)
    asked, at = np.arange(len(positions)), np.asarray(positions, dtype=np.int64)
    for depth, (chunks, more, ranks) in enumerate(zip(levels["chunks"], levels["more"], levels["ranks"])):
        out[asked] |= np.frombuffer(chunks, np.uint8)[at].astype(np.uint32) << np.uint32(CHUNK_BITS * depth)
        words = np.frombuffer(more + bytes(-len(more) % 8), "<u8")
        word, bit = words[at >> 6], (at & 63).astype(np.uint64)
        goes_on = (word >> bit) & np.uint64(1) > 0
        if not goes_on.any():
            break
        asked, at, word, bit = asked[goes_on], at[goes_on], word[goes_on], bit[goes_on]
        earlier = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        at = np.frombuffer(ranks, "<u4")[at >> 6].astype(np.int64) + earlier
    return out


def _segments(tokenizer_file: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = text_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()
        ids: list[bytes] = []
        docs: list[int | None] = []
        size = 0

        def segment() -> pa.RecordBatch:
            starts = np.cumsum([0, *map(len, ids)]) // 4
            row = {"part": part, "segment": number, "n_tokens": int(starts[-1]),
                   "doc_ids": np.array(docs, dtype="<i8").tobytes(), "doc_starts": starts.astype("<i8").tobytes()}
            return pa.RecordBatch.from_pylist([row | pack(np.frombuffer(b"".join(ids), "<u4"))], schema=_SEGMENT_ARROW)

        for batch in batches:
            texts = batch.column("text")
            for lo, hi in text_slices(texts):
                for doc, got in zip(batch.column("doc_id").slice(lo, hi - lo).to_pylist(),
                                    encoder.encode(texts.slice(lo, hi - lo).to_pylist())):
                    ids.append(got + end)
                    docs.append(doc)
                    size += len(got) // 4 + 1
                    if size >= SEGMENT_TOKENS:
                        yield segment()
                        number, size = number + 1, 0
                        ids, docs = [], []
        if docs:
            yield segment()
    return encode


_BLOBS = pa.list_(pa.binary())
_SEGMENT_ARROW = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.binary()),
                            ("doc_starts", pa.binary()), ("n_tokens", pa.int64()), ("chunks", _BLOBS),
                            ("more", _BLOBS), ("ranks", _BLOBS)])


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_OF_DOCUMENT) -> None:
    """Encode every whole text of `docs` (doc_id, text) and write its ids and `end_id` under `folder`.

    Documents lie in ascending doc_id order; those that repeat an id lie next to each other, and
    those without one come last. A null text is empty. A tokenizer whose ids for a word depend on
    the words around it is refused.
    """
    order = F.col("doc_id").asc_nulls_last()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(order).sortWithinPartitions(order, "text")
    rows = rows.withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    (map_texts(rows, _segments(tokenizer_file, end_id), SEGMENT_SCHEMA)
     .write.option("compression", "none").parquet(folder))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            ids = take(row, np.arange(row["n_tokens"])).astype("<u4")
            starts = np.frombuffer(row["doc_starts"], "<i8")
            n = len(starts) - 1
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([row["part"]] * n, pa.int32()), "segment": pa.array([row["segment"]] * n, pa.int32()),
                "doc_id": np.frombuffer(row["doc_ids"], "<i8"), "at": starts[:-1], "n_tokens": np.diff(starts),
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts[:-1], starts[1:])], pa.int64())})


def describe_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: doc_id, start among all ids, n_tokens, and the CRC-32 of its ids."""
    segments = spark.read.parquet(folder)
    sizes = segments.groupBy("part", "segment").agg(F.sum("n_tokens").alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", before(Window.orderBy("part")).alias("first"))
    starts = (sizes.withColumn("within", before(Window.partitionBy("part").orderBy("segment"))).join(parts, "part")
              .select("part", "segment", (F.col("first") + F.col("within")).alias("first")))
    return (segments.mapInArrow(_documents, DOC_SCHEMA).join(starts, ["part", "segment"])
            .select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), (F.col("first") + F.col("at")).alias("start"),
                    "n_tokens", "ids_crc32"))


def _document_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, segment, ids, starts in zip(*(c.to_pylist() for c in batch.columns)):
            ids, starts = np.frombuffer(ids, "<i8"), np.frombuffer(starts, "<i8")
            yield pa.RecordBatch.from_pydict({
                "part": np.full(len(ids), part, np.int32), "segment": np.full(len(ids), segment, np.int32),
                "doc_id": ids, "first": starts[:-1], "size": np.diff(starts)})


def _take_asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            doc_ids, positions, at = (np.array([a[k] for a in row["asked"]], np.int64) for k in ("doc_id", "position", "at"))
            yield pa.RecordBatch.from_pydict({"doc_id": doc_ids, "position": positions, "id": take(row, at).astype(np.int64)})


def read_tokens(spark: SparkSession, folder: str, asked: DataFrame) -> DataFrame:
    """The ids at given places of stored documents: doc_id, position and id per row of `asked`.

    `asked` has doc_id and position (from 0, the end mark included); places that do not exist are
    left out. Only files that hold an asked document are read, and no other token is decoded.
    """
    segments = spark.read.parquet(folder)
    places = (segments.select("part", "segment", "doc_ids", "doc_starts")
              .mapInArrow(_document_places, "part int, segment int, doc_id long, first long, size long"))
    wanted = (asked.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("position").cast("long").alias("position"))
              .join(places, "doc_id").filter("position >= 0 and position < size")
              .withColumn("at", F.col("first") + F.col("position")))
    # An id is a few bytes, and a segment's places are dealt in lists of bounded length.
    lists = (wanted.groupBy("part", "segment", F.expr(f"at div {SEGMENT_TOKENS // 16}").alias("stretch"))
             .agg(F.collect_list(F.struct("doc_id", "position", "at")).alias("asked")))
    kept = fresh_work_dir(spark, "asked")
    lists.write.parquet(kept)
    lists = spark.read.parquet(kept)
    parts = [r["part"] for r in lists.select("part").distinct().collect()]
    return (segments.filter(F.col("part").isin(parts)).select("part", "segment", "chunks", "more", "ranks")
            .join(lists, ["part", "segment"]).select("asked", "chunks", "more", "ranks")
            .mapInArrow(_take_asked, "doc_id long, position long, id long"))


def corpus_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def store_tokens_job(spark: SparkSession, tables: str) -> DataFrame:
    folder = fresh_work_dir(spark, "tokens")
    write_tokens(read_table(spark, tables, "documents"), folder, corpus_tokenizer())
    return describe_tokens(spark, folder)
