"""SentencePiece encoding, as a max-plus parallel scan, and decoding. Token ids match the SentencePiece library.

Text is split into chunks at fixed offsets, even mid-word. The state at a chunk boundary is the piece that covers
the preceding character. Each chunk yields a transfer matrix of best scores between its entry and exit states. The
max-plus product of these matrices is associative, so a tree reduction finds the best path's state at every
boundary, and each chunk is then backtracked independently. This spreads a very large document across many tasks.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor

from ridetide.llm.piece_lattice import Lattice
from ridetide.llm.piece_model import PieceModel
from ridetide.llm.tables import pack_columns, save_result, unpack_columns
from ridetide.llm.words import code_points, decoded, slice_batches

# At this batch size, most words are duplicates and need no separate lattice search.
_SLICE_BYTES = 4 << 20


def encode(
    docs: DataFrame,
    model: PieceModel,
    carry: Sequence[str] = ("doc_id",),
    chunk_chars: int = 1 << 15,
) -> DataFrame:
    """Return each row's ``carry`` columns and the ``token_ids`` of its full text, without BOS or EOS tokens.

    Null or empty text yields no tokens. Rows are identified by position, so document ids may be null or duplicated.
    The result does not depend on ``chunk_chars``, except in how a unigram model breaks ties between best paths.
    """
    if chunk_chars < 2 * model.lengths.max():
        raise ValueError("A chunk must have room for two of the longest pieces.")
    df = docs.select(
        pack_columns(carry).alias("row"), F.coalesce("text", F.lit("")).alias("text")
    )
    is_one_chunk = F.octet_length("text") <= chunk_chars

    # Single-chunk documents have known entry and exit states, so they are encoded without a shuffle.
    short_docs = _with_token_ids(df.filter(is_one_chunk), model, normalise=True)
    chunks = _with_token_ids(
        _align_chunks_to_pieces(df.filter(~is_one_chunk), model, chunk_chars),
        model,
        normalise=False,
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk", "token_ids")))
    long_docs = chunks.groupBy("doc").agg(
        F.first("row", True).alias("row"), F.flatten(sorted_chunks["token_ids"])
    )
    return unpack_columns(short_docs.union(long_docs.drop("doc")), "row", "token_ids")


def decode(token_ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text using native Spark expressions. A null array decodes to null.

    Control ids decode to an empty string, null and out-of-range ids to the unknown piece, and invalid UTF-8 to U+FFFD.
    Decoding inverts encoding up to the model's normalisation, which treats U+2581 as a space.
    """
    surfaces = F.split(
        F.lit(",".join(surface.hex() for surface in model.surfaces)), ","
    )
    pieces = F.transform(token_ids, lambda token_id: F.get(surfaces, token_id))
    hex_text = F.array_join(pieces, "", model.surfaces[model.unknown].hex())
    text = F.make_valid_utf8(F.unhex(hex_text).cast("string"))
    return F.regexp_extract(text, r"(?s)\A ?(.*)", 1) if model.adds_blank else text


def viterbi_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state at each boundary, including both ends, on the best path through the transfer matrices."""
    levels = [list(matrices)]
    while len(level := levels[-1]) > 1:
        levels.append(
            [
                reduce(_max_plus_matmul, level[i : i + 2])
                for i in range(0, len(level), 2)
            ]
        )
    states = [0, 0]
    for level in reversed(levels[:-1]):
        level_states = [0]
        for i, (entry_state, exit_state) in zip(
            range(0, len(level), 2), pairwise(states)
        ):
            if i + 1 < len(level):
                level_states.append(
                    int(np.argmax(level[i][entry_state] + level[i + 1][:, exit_state]))
                )
            level_states.append(exit_state)
        states = level_states
    return states


def _max_plus_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def _align_chunks_to_pieces(
    df: DataFrame, model: PieceModel, chunk_chars: int
) -> DataFrame:
    """Return ``(row, doc, chunk, text)`` chunks, with each boundary moved to the end of its piece on the best path."""
    schema = StructType.fromDDL("doc long, chunk int, text string, start int, end int")
    schema.add("row", df.schema["row"].dataType.toNullable())
    indexed_df = df.withColumn("doc", F.monotonically_increasing_id())
    # Materialise the chunks before any shuffle to keep the generated document ids stable.
    chunks = save_result(
        indexed_df.mapInArrow(
            partial(_split_into_chunks, model=model, chunk_chars=chunk_chars), schema
        )
    )
    chunks = chunks.repartition("doc", "chunk")

    schema = "doc long, chunk int, matrix array<double>, overhangs array<int>"
    matrices = chunks.mapInArrow(
        partial(_compute_transfer_matrices, model=model), schema
    )
    states = matrices.groupBy("doc").applyInArrow(
        _resolve_chunk_boundaries, "doc long, chunk int, skip int, overhang int"
    )
    start = F.col("start") + F.col("skip")
    text = F.substring("text", start + 1, F.col("end") + F.col("overhang") - start)
    return chunks.join(states, ["doc", "chunk"]).select(
        "row", "doc", "chunk", text.alias("text")
    )


def _with_token_ids(df: DataFrame, model: PieceModel, normalise: bool) -> DataFrame:
    schema = StructType(df.drop("text").schema.fields).add(
        "token_ids", ArrayType(IntegerType())
    )
    return df.mapInArrow(
        partial(_encode_batches, model=model, normalise=normalise), schema
    )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], model: PieceModel, chunk_chars: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into ``text[start:end]`` chunks, with overlap on both sides for pieces that cross a boundary."""
    normaliser = SentencePieceProcessor(model_proto=model.serialized)
    overlap = int(model.lengths.max())
    for batch in slice_batches(batches):
        for row, text in enumerate(map(normaliser.normalize, decoded(batch["text"]))):
            bounds = np.array(
                [
                    0,
                    *range(chunk_chars, len(text) - 2 * overlap, chunk_chars),
                    len(text),
                ],
                np.int32,
            )
            offsets, n_chunks = np.maximum(bounds[:-1] - overlap, 0), len(bounds) - 1
            yield pa.record_batch(
                {
                    "doc": pa.repeat(batch["doc"][row], n_chunks),
                    "chunk": np.arange(n_chunks, dtype=np.int32),
                    "text": [
                        text[offset : end + overlap]
                        for offset, end in zip(offsets, bounds[1:])
                    ],
                    "start": bounds[:-1] - offsets,
                    "end": bounds[1:] - offsets,
                    "row": batch["row"].take(pa.array([row] + [None] * (n_chunks - 1))),
                }
            )


def _compute_transfer_matrices(
    batches: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    lattice = Lattice(model)

    # Cache the worst case: a long run of one character has the most states and no forced split, but identical chunks.
    @lru_cache(maxsize=32)
    def summarise_chunk(
        text: str, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        points = code_points(text)
        _, overhangs = lattice.boundary_states(points, end)
        return lattice.transfer_matrix(points, start, end).ravel(), overhangs.astype(
            np.int32
        )

    for batch in slice_batches(batches):
        summaries = map(
            summarise_chunk,
            decoded(batch["text"]),
            batch["start"].to_pylist(),
            batch["end"].to_pylist(),
        )
        matrices, overhangs = zip(*summaries)
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "chunk": batch["chunk"],
                "matrix": matrices,
                "overhangs": overhangs,
            }
        )


def _resolve_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    """Compute each chunk's entry and exit overhang from one document's matrices (only a few values per chunk)."""
    chunks = chunks.sort_by("chunk")
    overhangs = chunks["overhangs"].to_pylist()
    matrices = [
        flat.values.to_numpy().reshape(-1, len(exits))
        for flat, exits in zip(chunks["matrix"], overhangs)
    ]
    selected = np.array(
        [
            0,
            *(
                exits[state]
                for exits, state in zip(overhangs, viterbi_states(matrices)[1:])
            ),
        ],
        np.int32,
    )
    return pa.table(
        {
            "doc": chunks["doc"],
            "chunk": chunks["chunk"],
            "skip": selected[:-1],
            "overhang": selected[1:],
        }
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], model: PieceModel, normalise: bool
) -> Iterator[pa.RecordBatch]:
    lattice = Lattice(model)
    preprocess = (
        SentencePieceProcessor(model_proto=model.serialized).normalize
        if normalise
        else str
    )
    for batch in slice_batches(batches, _SLICE_BYTES):
        paths = lattice.best_paths(
            [preprocess(text) for text in decoded(batch["text"])]
        )
        yield batch.drop_columns("text").append_column("token_ids", paths)
