"""Store the token ids of a corpus in compressed files that can be decoded from many places at once.

A folder written here holds, below the folder `tokens`, files of coded blocks; `frequencies`, the table of how
often each id occurs that all blocks share; and `documents`, which tells where each document's ids are.

A token file is a row of independent blocks and then its checkpoints: for each block the offset at which it
begins, its bytes' CRC-32 and its number of ids. The last 8 bytes hold the number of checkpoints. A block holds
the states of its lanes (64 bits each) and then its words (32 bits each); all numbers are little-endian.
"""

from __future__ import annotations

import math
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from stationseries.llm.entropy_code import LANES, EntropyCode, scale_frequencies
from stationseries.llm.spaced_pieces import ByteLevelEncoder, cut_at_spaces, id_type_of
from stationseries.session import save_round

BLOCK_IDS = 1 << 16
#: Blocks that are coded together.
GROUPED_BLOCKS = 32
CHECKPOINT = np.dtype([("offset", "<u8"), ("crc32", "<u4"), ("ids", "<u4")])


class TextEncoder(ByteLevelEncoder):
    """Encodes whole texts and ends each with end_id. It remembers most_pieces pieces, then starts over."""

    def __init__(self, path: str, end_id: int, most_pieces: int = 500_000) -> None:
        super().__init__(path)
        self.end, self.most_pieces = np.array(end_id, self.id_type).tobytes(), most_pieces
        self.known: dict[str, bytes] = {}

    def pack_texts(self, texts: list[str]) -> list[bytes]:
        cut = [cut_at_spaces(text) for text in texts]
        if len(self.known) > self.most_pieces:
            self.known.clear()
        self.known.update(self.pack_after_space(list(set().union(*cut).difference(self.known))))
        known = self.known.__getitem__
        return [self.pack(first) + b"".join(map(known, others)) + self.end for first, *others in cut]


@lru_cache(maxsize=1)
def _encoder(file_name: str, end_id: int) -> TextEncoder:
    return TextEncoder(SparkFiles.get(file_name), end_id)


def encode_texts(docs: DataFrame, tokenizer_path: str, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """The columns id and ids: each text's packed ids. One more row of each task holds its counts of all ids."""
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)
    id_type = docs.schema[id_column].dataType
    schema = pa.schema([("id", to_arrow_type(id_type)), ("ids", pa.binary()), ("counts", pa.list_(pa.int64()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name, end_id)
        counts = np.zeros(len(encoder.led_by_space), np.int64)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                packed = encoder.pack_texts([text or "" for text in part["text"].to_pylist()])
                counts += np.bincount(np.frombuffer(b"".join(packed), encoder.id_type), minlength=len(counts))
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(packed, pa.binary()), pa.nulls(len(part), schema.field("counts").type)], schema=schema)
        yield pa.RecordBatch.from_pylist([{"counts": counts}], schema)

    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(encode, f"id {id_type.simpleString()}, ids binary, counts array<long>"))


def total_counts(encoded: DataFrame) -> np.ndarray:
    """How often each id of the vocabulary occurs."""
    # At most one row for each id of the vocabulary.
    rows = (encoded.where("counts IS NOT NULL").select(F.posexplode("counts").alias("token", "n")).groupBy("token")
            .agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(len(rows), np.int64)
    for row in rows:
        counts[row["token"]] = row["n"]
    return counts


class _TokenFile:
    """Writes ids to one file, and codes a group of blocks whenever enough ids are there."""

    def __init__(self, folder: str, name: str, code: EntropyCode, id_type: np.dtype) -> None:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        self.file = store.open_output_stream(f"{path}/{name}")
        self.code, self.id_type, self.waiting, self.n_waiting, self.offset = code, id_type, [], 0, 0
        self.checkpoints: list[tuple[int, int, int]] = []

    def add(self, packed: bytes) -> None:
        self.waiting.append(packed)
        self.n_waiting += len(packed) // self.id_type.itemsize
        if self.n_waiting >= GROUPED_BLOCKS * BLOCK_IDS:
            ids = np.frombuffer(b"".join(self.waiting), self.id_type)
            whole = len(ids) // BLOCK_IDS * BLOCK_IDS
            for at in range(0, whole, GROUPED_BLOCKS * BLOCK_IDS):
                self._write(ids[at:min(whole, at + GROUPED_BLOCKS * BLOCK_IDS)].reshape(-1, BLOCK_IDS), BLOCK_IDS)
            self.waiting, self.n_waiting = [ids[whole:].tobytes()], len(ids) - whole

    def _write(self, blocks: np.ndarray, size: int) -> None:
        for states, words in self.code.encode(blocks):
            content = states.astype("<u8").tobytes() + words.astype("<u4").tobytes()
            self.checkpoints.append((self.offset, zlib.crc32(content), size))
            self.offset += self.file.write(content)

    def close(self) -> None:
        ids = np.frombuffer(b"".join(self.waiting), self.id_type)
        for at in range(0, len(ids), BLOCK_IDS):
            own = ids[at:at + BLOCK_IDS]
            # The last id fills up the last step; the checkpoint tells how many ids count.
            self._write(np.pad(own, (0, -len(own) % LANES), mode="edge")[None], len(own))
        self.file.write(np.array(self.checkpoints, CHECKPOINT).tobytes() + len(self.checkpoints).to_bytes(8, "little"))
        self.file.close()


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text", file_ids: int = 8 << 20) -> None:
    """Encode all texts, append end_id to each, and write the ids in ascending order of the id column.

    folder must be new, and every executor must reach it. A null text counts as empty. Special tokens are not
    added, and their strings in texts are ordinary text. Rows with equal ids stay together in any order, each
    with its own ids; null ids come first. Other columns of docs are ignored. A file holds about file_ids ids.
    A task that is run again writes a new file, and `documents` names only the files of finished tasks.
    """
    spark = docs.sparkSession
    encoded = save_round(encode_texts(docs, tokenizer_path, end_id, id_column, text_column))
    counts = total_counts(encoded)
    frequencies = scale_frequencies(counts)
    id_type = id_type_of(len(counts))
    spark.createDataFrame([(i, int(frequencies[i])) for i in np.flatnonzero(frequencies).tolist()],
                          "token long, frequency long").coalesce(1).write.parquet(f"{folder}/frequencies")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}"
        file, at = None, 0
        for batch in batches:
            if not len(batch):
                continue
            file = file or _TokenFile(f"{folder}/tokens", name, EntropyCode(frequencies), id_type)
            texts = batch["ids"].to_pylist()
            for packed in texts:
                file.add(packed)
            sizes = np.array([len(packed) // id_type.itemsize for packed in texts], np.int64)
            starts = at + np.cumsum(sizes) - sizes
            at += int(sizes.sum())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([name] * len(batch)), pa.array(starts), pa.array(sizes)],
                                             names=["id", "file", "start_in_file", "n_tokens"])
        if file:
            file.close()

    files = max(1, math.ceil(counts.sum() / file_ids))
    texts = encoded.where("counts IS NULL").select("id", "ids")
    written = save_round(texts.repartitionByRange(files, "id", F.xxhash64("ids")).sortWithinPartitions("id")
                         .mapInArrow(write, f"id {texts.schema['id'].dataType.simpleString()}, file string, start_in_file long, n_tokens long"))
    totals = written.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    # One row for each file; their names begin with their places in the order.
    before = totals.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before"))
    (written.join(before, "file").select(F.col("id").alias(id_column), (F.col("before") + F.col("start_in_file")).alias("start"),
                                         "n_tokens", "file", "start_in_file")
     .repartitionByRange(files, "start").sortWithinPartitions("start").write.parquet(f"{folder}/documents"))


def _read_ids(folder: str, name: str, first: int, last: int, code: EntropyCode) -> np.ndarray:
    """The ids of a file from place first up to place last, decoded from the blocks that hold them."""
    store, path = fs.FileSystem.from_uri(f"{folder}/tokens/{name}")
    with store.open_input_file(path) as file:
        size = file.size()
        n_blocks = int.from_bytes(file.read_at(8, size - 8), "little")
        ends = size - 8 - n_blocks * CHECKPOINT.itemsize
        checkpoints = np.frombuffer(file.read_at(n_blocks * CHECKPOINT.itemsize, ends), CHECKPOINT)
        chosen = range(first // BLOCK_IDS, (last - 1) // BLOCK_IDS + 1)
        offsets = [*checkpoints["offset"].tolist(), ends]
        content = file.read_at(offsets[chosen.stop] - offsets[chosen.start], offsets[chosen.start])
    blocks = []
    for block in chosen:
        own = content[offsets[block] - offsets[chosen.start]:offsets[block + 1] - offsets[chosen.start]]
        if zlib.crc32(own) != checkpoints["crc32"][block]:
            raise ValueError(f"block {block} of token file {name} is damaged")
        blocks.append((np.frombuffer(own[:8 * LANES], "<u8"), np.frombuffer(own[8 * LANES:], "<u4")))
    in_last = int(checkpoints["ids"][chosen.stop - 1])
    whole = len(blocks) - (in_last < BLOCK_IDS)
    parts = [code.decode(blocks[at:min(whole, at + GROUPED_BLOCKS)], BLOCK_IDS).ravel() for at in range(0, whole, GROUPED_BLOCKS)]
    if whole < len(blocks):
        parts.append(code.decode(blocks[whole:], in_last + -in_last % LANES).ravel())
    before = chosen.start * BLOCK_IDS
    return np.concatenate(parts)[first - before:last - before]


def read_token_files(spark: SparkSession, folder: str, id_column: str = "doc_id", most_ids: int = 1 << 21) -> DataFrame:
    """Read what write_token_files wrote: for each document its id, start, n_tokens and ids.

    start is the number of ids of all documents before it, ids holds little-endian unsigned 32-bit integers.
    Each task reads only the blocks of its documents, for about most_ids ids or one document at a time.
    """
    rows = spark.read.parquet(f"{folder}/frequencies").collect()  # at most one row for each id of the vocabulary
    frequencies = np.zeros(max((row["token"] for row in rows), default=-1) + 1, np.int64)
    for row in rows:
        frequencies[row["token"]] = row["frequency"]
    documents = spark.read.parquet(f"{folder}/documents")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = EntropyCode(frequencies)
        for batch in batches:
            names, starts, sizes = (batch[c].to_pylist() for c in ("file", "start_in_file", "n_tokens"))
            at = 0
            while at < len(batch):
                to = at + 1
                # Documents that follow each other in a file are decoded together.
                while (to < len(batch) and names[to] == names[at] and starts[to] == starts[to - 1] + sizes[to - 1]
                       and starts[to] + sizes[to] - starts[at] <= most_ids):
                    to += 1
                ids = _read_ids(folder, names[at], starts[at], starts[to - 1] + sizes[to - 1], code)
                own = [ids[a - starts[at]:a - starts[at] + n].astype("<u4").tobytes() for a, n in zip(starts[at:to], sizes[at:to])]
                part = batch.slice(at, to - at)
                yield pa.RecordBatch.from_arrays([part["id"], part["start"], part["n_tokens"], pa.array(own, pa.binary())],
                                                 names=["id", "start", "n_tokens", "ids"])
                at = to

    id_type = documents.schema[id_column].dataType.simpleString()
    return (documents.withColumnRenamed(id_column, "id")
            .mapInArrow(read, f"id {id_type}, start long, n_tokens long, ids binary").withColumnRenamed("id", id_column))
