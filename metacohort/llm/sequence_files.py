"""Token ids in Arrow stream files of equal-length sequences.

``input_ids`` and ``mask`` are fixed-size lists, so the sequences of a record
batch lie in memory as one block: a mapped file gives any sequence without
copying or decoding.  Documents follow each other through the sequences; the
``documents`` column names those that begin in a sequence, and the mask is
false for the padding after a file's last document.  Ids take two bytes where
the vocabulary allows, masks a bit.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metacohort.llm.pieces import PieceStore, in_groups
from metacohort.llm.shared_files import create, open_file
from metacohort.llm.text import read_table
from metacohort.session import fresh_scratch_path
from metacohort.sources.scratch import materialize

END_ID = 2
LENGTH = 2048
ROWS = 64  # sequences in a record batch

_WS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Cuts a text only where byte-level BPE tokenizers cut it too: between white space and
#: words (which carry one space), and after letters that an ASCII sign or digit follows.
_PIECE = re.compile(rf"[{_WS}]?[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[\x00-@\[-`{{-\x7f]|\Z)|[{_WS}]?[^{_WS}]+|[{_WS}]+(?=[{_WS}][^{_WS}])|[{_WS}]+")


def schema(length: int, small: bool) -> pa.Schema:
    """``small``: ids fit in two bytes."""
    document = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
    return pa.schema([("input_ids", pa.list_(pa.uint16() if small else pa.uint32(), length)), ("mask", pa.list_(pa.bool_(), length)), ("documents", pa.list_(document))])


def cutter(whole: list[str]) -> Callable[[str], list[str]]:
    """Cuts texts into pieces that can be encoded one by one; strings in ``whole`` are pieces of their own."""
    if not whole:
        return _PIECE.findall
    kept = re.compile("(" + "|".join(re.escape(t) for t in sorted(whole, key=len, reverse=True)) + ")")
    return lambda text: [p for k, part in enumerate(kept.split(text)) for p in ([part] if k % 2 else _PIECE.findall(part))]


@lru_cache(maxsize=2)
def _store(tokenizer_file: str) -> tuple[PieceStore, Callable[[str], list[str]], bool]:
    """A store of encoded pieces, what cuts texts into them, and whether all ids fit in two bytes: once per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    store = PieceStore(lambda pieces: (e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)))
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    return store, cutter(added), tokenizer.get_vocab_size() <= 65_536


class SequenceWriter:
    """Packs documents into sequences of ``length`` ids and writes them in batches."""

    def __init__(self, stream, length: int = LENGTH, rows: int = ROWS, small: bool = False):
        self.length, self.rows, self.schema = length, rows, schema(length, small)
        self.kind = np.uint16 if small else np.uint32
        self.out = pa.ipc.new_stream(stream, self.schema)
        self.waiting: list[np.ndarray] = []
        self.documents: list[tuple] = []
        self.n = self.written = 0  # ids so far, and those in full sequences written

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id, self.n, len(ids)))
        self.waiting.append(ids)
        self.n += len(ids)
        if self.n - self.written >= self.length * self.rows:
            self._write((self.n - self.written) // self.length)

    def _write(self, sequences: int) -> None:
        ids = np.concatenate(self.waiting).astype(self.kind)
        size, rest = sequences * self.length, len(ids)
        block, mask = np.zeros(size, self.kind), np.zeros(size, bool)
        block[: min(rest, size)], mask[:rest] = ids[:size], True
        here = [d for d in self.documents if d[1] < self.written + size]
        row = [(d[1] - self.written) // self.length for d in here]
        offsets = np.searchsorted(row, np.arange(sequences + 1)).astype(np.int32)
        named = pa.array([dict(zip(("doc_id", "start", "n_tokens"), d)) for d in here], self.schema.field("documents").type.value_type)
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (block, mask)]
        batch = pa.record_batch([*columns, pa.ListArray.from_arrays(pa.array(offsets), named)], schema=self.schema)
        for k in range(0, sequences, self.rows):
            self.out.write_batch(batch.slice(k, self.rows))
        self.waiting, self.documents = [ids[size:]], self.documents[len(here) :]
        self.written += size

    def close(self) -> None:
        if self.n > self.written:
            self._write(-(-(self.n - self.written) // self.length))
        self.out.close()


class SequenceFile:
    """Random access to the sequences of one file."""

    def __init__(self, path: str):
        self.batches = [b for b in pa.ipc.open_stream(open_file(path))]
        self.ends = np.cumsum([b.num_rows for b in self.batches])

    def __len__(self) -> int:
        return int(self.ends[-1]) if self.batches else 0

    def __getitem__(self, k: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Ids and mask of sequence ``k``, as views of the file's memory."""
        if not 0 <= k < len(self):
            raise IndexError(k)
        b = int(np.searchsorted(self.ends, k, side="right"))
        batch, row = self.batches[b], k - (int(self.ends[b - 1]) if b else 0)
        return batch.column(0)[row].values.to_numpy(), batch.column(1)[row].values


def write_sequences(docs: DataFrame, tokenizer_file: str, length: int = LENGTH) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``; null: empty) into files, in ascending ``doc_id`` order.

    Returns a row per file: ``path`` and ``start``, the number of ids in the
    files before it.  Repeated rows are written each time; a null ``doc_id``
    comes first; other columns are ignored.  A special token spelt out in a
    text gets its own id, as the tokenizer gives it.
    """
    folder = fresh_scratch_path(docs.sparkSession, "sequences")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (store, cut, small), path, writer = _store(tokenizer_file), None, None
        for f in frames:
            ids = iter(f["doc_id"].astype("Int64").array)
            for texts in in_groups(f["text"].tolist()):
                if writer is None:
                    path, stream = create(folder, ".arrow")
                    writer = SequenceWriter(stream, length, small=small)
                for tokens in store.lookup([cut(t) for t in texts]):
                    doc_id = next(ids)
                    writer.add(None if doc_id is pd.NA else int(doc_id), np.append(tokens, np.int32(END_ID)))
        if writer is not None:
            writer.close()
            stream.close()
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "path": [path], "n": [writer.n]})

    ordered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).orderBy("doc_id")
    written = materialize(ordered.mapInPandas(write, "part int, path string, n long"), "sequence_files")
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # a row per file
    return written.select("path", F.coalesce(before, F.lit(0)).alias("start"))


def read_documents(files: DataFrame) -> DataFrame:
    """Every document in ``files`` (``path``, ``start``): its place, size and checksum over all files."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for path, base in zip(f["path"], f["start"]):
                open_docs: list[list] = []  # documents that go on: id, start, tokens, tokens left, checksum
                for batch in pa.ipc.open_stream(open_file(path)):
                    ids = batch.column(0).flatten().to_numpy().astype(np.uint32)
                    open_docs += [[d["doc_id"], d["start"], d["n_tokens"], d["n_tokens"], 0] for d in batch.column(2).flatten().to_pylist()]
                    at, done = 0, 0
                    for d in open_docs:
                        part = ids[at : at + d[3]]
                        d[4] = zlib.crc32(part, d[4])
                        d[3] -= len(part)
                        at += len(part)
                        if d[3]:
                            break
                        done += 1
                    yield pd.DataFrame(
                        [(d[0], base + d[1], d[2], d[4]) for d in open_docs[:done]], columns=["doc_id", "start", "n_tokens", "ids_crc32"]
                    ).astype("Int64")
                    open_docs = open_docs[done:]

    spread = files.repartition(max(1, files.count()), "path")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to sequence files and describe each document as read back."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_documents(write_sequences(read_table(spark, tables_dir, "documents"), tokenizer_file))
