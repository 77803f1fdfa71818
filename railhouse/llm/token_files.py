"""Read and write token ids compressed with a single corpus-wide Huffman code.

A token folder contains ``code.json``, with the block size and each id's code length, and Parquet
files under ``documents``. These have one row per document, sorted by id across files: ``doc_id``,
``start`` (the number of preceding tokens), ``n_tokens``, ``checkpoints`` and ``bits``. This allows
random access to any document, and to any block within a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.llm.arrays import from_binary, map_chunks, iter_chunks
from railhouse.llm.huffman import ID_TYPE, HuffmanCode, compute_code_lengths
from railhouse.llm.running_totals import with_exclusive_prefix_sum
from railhouse.scratch import materialize_as_table
from railhouse.sources.files import Location

_CODE_FILE, _DOCUMENTS = "code.json", "documents"
_INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint"


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(0, np.int64)
    for batch in batches:
        for chunk in iter_chunks(batch["ids"]):
            ids, _ = from_binary(batch["ids"][chunk], ID_TYPE)
            counts = np.bincount(ids, minlength=len(totals))
            counts[: len(totals)] += totals
            totals = counts
    seen_ids = np.flatnonzero(totals)
    yield pa.record_batch({"id": seen_ids, "uses": totals[seen_ids]})


def _collect_token_counts(tokens: DataFrame) -> np.ndarray:
    """Count each token id across all documents. The collect is bounded by the vocabulary size."""
    partial_counts = tokens.select("ids").mapInArrow(
        _count_ids, "id bigint, uses bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    ids = totals["id"].to_numpy()
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals["uses"].to_numpy()
    return counts


def write_token_files(
    tokens: DataFrame, path: str, *, max_code_length: int = 20, block_size: int = 256
) -> None:
    """Write the ``doc_id`` and ``ids`` columns returned by ``tokenize`` to a new token folder.

    The code is optimal for the corpus token counts, subject to a limit of ``max_code_length`` bits
    per id, which bounds the decoder's table size. Rows are encoded before their single shuffle.
    The code file is written last, so its presence marks the folder as complete.

    Null ``ids`` are treated as empty. Null document ids sort first, and rows with duplicate
    document ids are all written, ordered by a hash of their token ids. Empty input produces a
    folder that reads back as empty. Other columns are ignored.
    """
    ids = F.coalesce("ids", F.lit(b"")).alias("ids")
    df = tokens.select(F.col("doc_id").cast("bigint"), ids)
    n_tokens = (F.octet_length("ids") / np.dtype(ID_TYPE).itemsize).cast("bigint")
    with_counts = df.withColumns({"n_tokens": n_tokens, "lot": F.xxhash64("ids")})
    staged = materialize_as_table(with_counts, compression="zstd")
    code = HuffmanCode(
        compute_code_lengths(_collect_token_counts(staged), max_code_length), block_size
    )

    encoded_type = "struct<checkpoints: array<bigint>, bits: binary>"
    encoded = staged.withColumn(
        "coded", map_chunks(F.col("ids"), lambda: code.encode, encoded_type)
    )
    docs = encoded.select("doc_id", "n_tokens", "lot", "coded.*")
    with_offsets = with_exclusive_prefix_sum(
        docs, "start", F.col("n_tokens"), "doc_id", F.col("lot")
    )

    folder = Location(tokens.sparkSession, path)
    with_offsets.drop("lot").write.parquet((folder / _DOCUMENTS).path)
    (folder / _CODE_FILE).write_note(
        {"block_size": block_size, "lengths": code.lengths.tolist()}
    )


def read_token_files(
    spark: SparkSession, path: str, where: Column | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and decoded ``ids``.

    The ``where`` predicate may reference the first three columns. It is pushed down to the file
    scan, so non-matching documents are not decoded.
    """
    folder = Location(spark, path)
    metadata = (folder / _CODE_FILE).read_note()
    code = HuffmanCode(np.array(metadata["lengths"], np.int64), metadata["block_size"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch[chunk] for chunk in iter_chunks(batch["bits"])):
                ids = code.decode(rows["n_tokens"], rows["checkpoints"], rows["bits"])
                yield rows.drop_columns(["checkpoints", "bits"]).append_column(
                    "ids", ids
                )

    reader = spark.read.schema(
        f"{_INDEX_SCHEMA}, checkpoints array<bigint>, bits binary"
    )
    encoded = reader.parquet((folder / _DOCUMENTS).path)
    filtered = encoded if where is None else encoded.where(where)
    return filtered.mapInArrow(decode, f"{_INDEX_SCHEMA}, ids binary")
