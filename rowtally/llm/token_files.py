"""Token ids of a corpus as flat binary files that training jobs map into memory.

A corpus is a folder of parts in ascending document order.  Part ``p`` has
``p.ids`` (unsigned 16-bit ids, or 32-bit for large vocabularies), ``p.offsets``
(64-bit: where each document begins in the part, and the end) and ``p.docs``
(64-bit document ids).  The counts of the parts are summed up in order, which
gives each part the number of documents and ids before it.
"""

from __future__ import annotations

import uuid
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtally.llm.tokenize import word_tokenizer
from rowtally.llm.words import in_slices

# Documents read at once.
_GROUP = 1000
# Stands for a missing document id in the files.
_NO_ID = np.iinfo(np.int64).min
_WRITTEN = "part string, documents long, tokens long, first_doc long"
_READ = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


class Part(NamedTuple):
    """A part of a corpus and what lies before it."""

    name: str
    documents: int
    first_document: int
    first_token: int


class TokenCorpus(NamedTuple):
    """A written corpus: its folder, the type of its ids and its parts in order."""

    folder: str
    id_type: str
    parts: list[Part]


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def mapped_numbers(folder: str, name: str, kind: str) -> np.ndarray:
    """The numbers in a file: mapped into memory on a mounted folder, else read."""
    store, path = _store(folder)
    if store.get_file_info(f"{path}/{name}").size == 0:
        return np.zeros(0, dtype=kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", dtype=kind, mode="r")
    with store.open_input_file(f"{path}/{name}") as f:
        return np.frombuffer(f.read_buffer(), dtype=kind)


def write_numbers(folder: str, name: str, numbers: np.ndarray) -> None:
    """Write numbers to a file that appears when it is complete."""
    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    own = f"{path}/writing-{uuid.uuid4().hex}"
    with store.open_output_stream(own) as out:
        out.write(numbers.tobytes())
    store.move(own, f"{path}/{name}")


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, *, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 1) -> TokenCorpus:
    """Tokenise every text, close it with ``end_id`` and write the corpus to ``folder`` (a path or URI that all tasks reach).

    Documents are dealt to parts by ranges of their id and sorted there.  A task
    writes under a name of its own and renames its files when they are complete,
    so a repeated task leaves no broken part.  Null and empty texts are a lone
    ``end_id``; rows without an id come first.
    """
    source = Path(tokenizer_file).read_text(encoding="utf-8")
    definition = docs.sparkSession.sparkContext.broadcast(source)
    id_type = "<u2" if max(word_tokenizer(source).size, end_id + 1) <= 1 << 16 else "<u4"

    def run(batches):
        tokenizer = word_tokenizer(definition.value)
        store, path = _store(folder)
        store.create_dir(path, recursive=True)
        name, own = f"part-{TaskContext.get().partitionId():06d}", f"{path}/writing-{uuid.uuid4().hex}"
        sizes, doc_ids = [0], []
        with store.open_output_stream(f"{own}.ids") as out:
            for batch in in_slices(batches, 1):
                doc_ids.append(batch.column(0).fill_null(_NO_ID).to_numpy())
                for ids in tokenizer.encode(batch.column(1)):
                    out.write(np.append(ids, np.uint32(end_id)).astype(id_type).tobytes())
                    sizes.append(len(ids) + 1)
        if not doc_ids:
            store.delete_file(f"{own}.ids")
            return
        doc_ids, offsets = np.concatenate(doc_ids), np.cumsum(sizes, dtype="<i8")
        for kind, numbers in (("offsets", offsets), ("docs", doc_ids.astype("<i8"))):
            with store.open_output_stream(f"{own}.{kind}") as out:
                out.write(numbers.tobytes())
        for kind in ("offsets", "docs", "ids"):
            store.move(f"{own}.{kind}", f"{path}/{name}.{kind}")
        yield pa.RecordBatch.from_pydict({"part": [name], "documents": [len(doc_ids)], "tokens": [int(offsets[-1])],
                                          "first_doc": [int(doc_ids[0])]})

    written = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(run, _WRITTEN).collect())
    written.sort(key=lambda r: r.first_doc)
    documents = accumulate((r.documents for r in written), initial=0)
    tokens = accumulate((r.tokens for r in written), initial=0)
    return TokenCorpus(folder, id_type, [Part(r.part, r.documents, d, t)
                                         for r, d, t in zip(written, documents, tokens, strict=False)])


def read_token_files(spark: SparkSession, corpus: TokenCorpus) -> DataFrame:
    """The documents of a written corpus: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, whatever the files hold.
    """
    folder, id_type, parts = corpus

    def run(batches):
        for batch in batches:
            for k in batch.column(0).to_pylist():
                part = parts[k]
                ids = mapped_numbers(folder, f"{part.name}.ids", id_type)
                offsets = mapped_numbers(folder, f"{part.name}.offsets", "<i8")
                doc_ids = mapped_numbers(folder, f"{part.name}.docs", "<i8")
                for begin in range(0, part.documents, _GROUP):
                    at = offsets[begin:begin + _GROUP + 1]
                    docs = doc_ids[begin:begin + _GROUP]
                    wide = [ids[a:b].astype("<u4").tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs, mask=docs == _NO_ID), pa.array(at[:-1] + part.first_token),
                         pa.array(np.diff(at)), pa.array(wide, pa.binary())], schema=_READ)

    return (spark.range(0, len(parts), 1, max(1, len(parts)))
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary"))
