"""Token ids of documents in flat binary files that training jobs can map into memory.

Documents are dealt into shards by ranges of doc_id.  A shard has three files of
little-endian integers: ``.bin`` holds the ids of its documents one after the
other, each closed by an end id (16 bits an id if the vocabulary allows it,
otherwise 32), ``.idx`` the 64-bit offset of each document and of the end, and
``.doc`` the 64-bit doc_ids.  Offsets count ids within the shard; the shard's
base, the number of ids in all shards before it, is a prefix sum over shards.

Every task attempt writes files of its own, and only those of attempts that
Spark accepts are listed in the table of shards, so lost executors and repeated
tasks leave no gap and no double.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaycast.llm.storage import shared_folder, stored
from delaycast.llm.words import slices
from delaycast.session import work_path

#: A space before another character than white space always begins a token, so texts can be cut there.
SPACE, OTHER_SPACE = re.compile(r" (?=\S)"), re.compile(r" (?!\S)")
#: Pieces to remember, about 150 bytes each; longer ones hardly come again.
REMEMBERED, SHORT = 700_000, 12


class Encoder:
    """Token ids as bytes; recurring pieces between spaces are encoded once.

    A piece that begins a text has a space before it here, and all others have
    lost theirs.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer)
        self.tokenizer.encode_special_tokens = True  # names of special tokens in a text are plain text
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        texts = [piece[1:] if piece[:1] == " " else " " + piece for piece in pieces]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        flat = np.fromiter(chain.from_iterable(ids), dtype=self.kind).tobytes()
        ends = [0, *accumulate(len(i) * self.kind.itemsize for i in ids)]
        return dict(zip(pieces, [flat[a:b] for a, b in pairwise(ends)], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [SPACE.split(t) if OTHER_SPACE.search(t) else t.split(" ") for t in texts]
        for pieces in split:
            pieces[0] = " " + pieces[0]
        found = [list(map(self.known.get, pieces)) for pieces in split]
        new = self._encode_pieces(list({p for pieces, ids in zip(split, found, strict=True) if None in ids for p, i in zip(pieces, ids, strict=True) if i is None}))
        if len(self.known) < REMEMBERED:  # frequent pieces come early
            self.known.update((piece, ids) for piece, ids in new.items() if len(piece) <= SHORT)
        return [b"".join([new[p] if i is None else i for p, i in zip(pieces, ids, strict=True)] if None in ids else ids)
                for pieces, ids in zip(split, found, strict=True)]


@lru_cache(maxsize=1)
def encoder_of(tokenizer: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs."""
    return Encoder(tokenizer)


def _mapped(system, path: str, kind: str) -> np.ndarray:
    local = system.type_name == "local"
    source = pa.memory_map(path) if local else system.open_input_file(path)
    return np.frombuffer(source.read_buffer(), dtype=kind)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write all texts in ascending doc_id order; returns the shards: shard, width, n_docs, n_tokens, base.

    ``docs`` has ``doc_id`` and ``text``; null texts count as empty and get just
    the end id.  Documents without a doc_id come first.  ``folder`` has to be
    open to all executors.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = shared_folder(folder)
        shard, encoder = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}", None
        sizes, ids = [np.zeros(1, np.int64)], []
        for batch in batches:
            for part in slices(batch, "text"):
                if encoder is None:
                    encoder = encoder_of(tokenizer)
                    end = np.array([end_id], dtype=encoder.kind).tobytes()
                    system.create_dir(root, recursive=True)
                    out = system.open_output_stream(f"{root}/{shard}.bin")
                encoded = [ids + end for ids in encoder.encode(part.column("text").fill_null("").to_pylist())]
                out.write(b"".join(encoded))
                sizes.append(np.array([len(e) for e in encoded]) // encoder.kind.itemsize)
                ids.append(part.column("doc_id").fill_null(-1).to_numpy())
        if encoder is not None:
            out.close()
            offsets = np.cumsum(np.concatenate(sizes))
            for name, values in (("idx", offsets.astype("<u8")), ("doc", np.concatenate(ids).astype("<i8"))):
                with system.open_output_stream(f"{root}/{shard}.{name}") as side:
                    side.write(values.tobytes())
            yield pa.RecordBatch.from_pydict({"shard": [shard], "width": [encoder.kind.itemsize], "n_docs": [len(offsets) - 1], "n_tokens": [int(offsets[-1])]})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = stored(rows.mapInArrow(run, "shard string, width long, n_docs long, n_tokens long"), "shards")
    before = Window.partitionBy(F.lit(0)).orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return stored(shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))), "shards")


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """Read documents back: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 (of 32-bit ids)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = shared_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                ids = _mapped(system, f"{root}/{row['shard']}.bin", f"<u{row['width']}")
                offsets = _mapped(system, f"{root}/{row['shard']}.idx", "<u8").astype(np.int64)
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(_mapped(system, f"{root}/{row['shard']}.doc", "<i8")), pa.array(offsets[:-1] + row["base"]),
                    pa.array(np.diff(offsets)), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = shards.repartition(F.xxhash64("shard"))
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write a new set of token files in the shared folder and return its documents as read back."""
    folder = work_path(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, folder, tokenizer), folder)
