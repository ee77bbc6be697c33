"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. An n-gram is encoded by rotating its letter vectors by
position and binding (multiplying) them. N-gram vectors are bundled (summed) into a text profile, and profiles into
a language prototype. The predicted language is the one whose prototype has the highest cosine similarity to the
text's profile.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridetide.llm.tables import pack_columns, unpack_columns
from ridetide.llm.words import code_points, decoded, mix, slice_batches

UNDETERMINED = "und"

# Caps the number of prototypes, since every task holds them all in memory. More labels indicate bad data.
MAX_LANGUAGES = 2000

_NGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class HypervectorSpace:
    """Hypervector encoder with a given dimensionality (a multiple of 64) and n-gram length."""

    dimensions: int = 2048
    gram: int = 3

    def letter_vectors(self, letters: np.ndarray) -> np.ndarray:
        """Return a +1/-1 vector per code point. Hashing keeps them consistent across tasks without a lookup table."""
        hashes = mix(
            mix(letters)[:, None] + np.arange(self.dimensions // 64, dtype=np.uint64)
        )
        return 1 - 2 * np.unpackbits(hashes.astype("<u8").view(np.uint8), axis=1).view(
            np.int8
        )

    def bundle(
        self, texts: list[str], group_ids: np.ndarray, n_groups: int
    ) -> np.ndarray:
        """Return the integer-valued sum of the text profiles in each group.

        An n-gram's weight grows by one each time its count in a text doubles, so repeated n-grams do not dominate.
        Bundling is linear: each distinct n-gram is bound once, and one matrix product adds it to all its texts.
        """
        alphabet, ngram_letters, text_idx, ngram_ids, counts = self._count_grams(texts)
        vectors = self.letter_vectors(alphabet)
        rotated = [
            np.roll(vectors, self.gram - 1 - pos, axis=1) for pos in range(self.gram)
        ]
        weights = np.frexp(counts)[1]

        sums = np.zeros((n_groups, self.dimensions))
        for start in range(0, len(ngram_letters), _NGRAM_BATCH_SIZE):
            letter_ids = ngram_letters[start : start + _NGRAM_BATCH_SIZE]
            ngram_vectors = rotated[0][letter_ids[:, 0]]
            for pos in range(1, self.gram):
                ngram_vectors *= rotated[pos][letter_ids[:, pos]]
            batch_slice = slice(
                *np.searchsorted(ngram_ids, [start, start + len(letter_ids)])
            )
            row_idx, batch_groups = pd.factorize(group_ids[text_idx[batch_slice]])
            group_weights = np.bincount(
                row_idx * len(letter_ids) + ngram_ids[batch_slice] - start,
                weights[batch_slice],
                len(batch_groups) * len(letter_ids),
            )
            sums[batch_groups] += group_weights.reshape(len(batch_groups), -1).astype(
                np.float32
            ) @ ngram_vectors.astype(np.float32)
        return sums

    def _count_grams(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Return the alphabet, each distinct n-gram's letter ids, and ``(text, n-gram, count)`` sorted by n-gram.

        Texts are lowercased and padded with a space at both ends. Each run of non-letters collapses to one space.
        """
        padded = [f" {text.lower()} " for text in texts]
        char_codes = code_points("".join(padded))
        unique_codes = np.flatnonzero(np.bincount(char_codes))
        alphabet = np.array(
            [0x20, *(code for code in unique_codes if chr(code).isalpha())]
        )
        code_to_letter_id = np.zeros(unique_codes[-1] + 1, np.int32)
        code_to_letter_id[alphabet] = np.arange(len(alphabet))

        letter_ids, lengths = code_to_letter_id[char_codes], np.array(
            [len(text) for text in padded]
        )
        keep_mask = (letter_ids > 0) | (np.roll(letter_ids, 1) > 0)
        keep_mask[np.cumsum(lengths) - lengths] = True
        letter_ids, text_idx = (
            letter_ids[keep_mask],
            np.repeat(np.arange(len(texts), dtype=np.int32), lengths)[keep_mask],
        )

        end_text_idx = text_idx[self.gram - 1 :]
        starts = np.flatnonzero(text_idx[: len(end_text_idx)] == end_text_idx)
        shape = (len(alphabet),) * self.gram
        ngram_ids, ngram_codes = pd.factorize(
            np.ravel_multi_index(
                [letter_ids[starts + pos] for pos in range(self.gram)], shape
            )
        )
        pair_keys, counts = np.unique(
            ngram_ids * len(texts) + text_idx[starts], return_counts=True
        )
        return (
            alphabet,
            np.column_stack(np.unravel_index(ngram_codes, shape)),
            pair_keys % len(texts),
            pair_keys // len(texts),
            counts,
        )


@dataclass(frozen=True)
class LanguagePrototypes:
    """One prototype vector per language, aligned with the sorted ``languages``."""

    space: HypervectorSpace
    languages: tuple[str, ...]
    vectors: np.ndarray

    @property
    def chance_score(self) -> float:
        """Cosine similarity that unrelated vectors rarely reach by chance (three standard deviations)."""
        return 3 / self.space.dimensions**0.5


def is_held_out(doc_id: Column, n_folds: int = 4, holdout_fold: int = 2) -> Column:
    """Return whether a document is in the holdout fold, by the CRC-32 of its id as a string. Null for a null id."""
    return F.crc32(doc_id.cast("string")) % n_folds == holdout_fold


def fit_prototypes(
    labelled_docs: DataFrame, space: HypervectorSpace = HypervectorSpace()
) -> LanguagePrototypes:
    """Fit one prototype per ``lang`` from the full ``text`` of its rows. Rows with no label or no letters are ignored.

    Each task pre-aggregates its rows, so only one vector per task and language is shuffled.
    """
    training_rows = labelled_docs.select("lang", "text").dropna()
    partial_sums = training_rows.mapInArrow(
        partial(_sum_language_vectors, space=space), "lang string, vector array<long>"
    )
    exploded = partial_sums.select(
        "lang", F.posexplode("vector").alias("place", "value")
    )
    sums = exploded.groupBy("lang", "place").agg(F.sum("value").alias("value"))

    table = sums.limit(MAX_LANGUAGES * space.dimensions + 1).toArrow()
    if table.num_rows > MAX_LANGUAGES * space.dimensions:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values.")
    table = table.sort_by([("lang", "ascending"), ("place", "ascending")])
    languages = tuple(table["lang"].unique().to_pylist())
    return LanguagePrototypes(
        space,
        languages,
        table["value"].to_numpy().reshape(len(languages), space.dimensions),
    )


def identify_languages(
    docs: DataFrame, prototypes: LanguagePrototypes, carry: list[str] | None = None
) -> DataFrame:
    """Return the ``carry`` columns (default: all) plus ``lang_pred`` and ``score`` (cosine similarity clipped at 0).

    Predictions depend only on ``text``, so duplicate rows get the same result. Ties go to the language that sorts
    first. The result is ``und`` with a score of 0 if the text is null or has no letters, or if no languages were fit.
    """
    carry = carry or docs.columns
    packed = docs.select(pack_columns(carry).alias("row"), *({"text"} - set(carry)))
    schema = (
        StructType([packed.schema["row"]])
        .add("lang_pred", "string")
        .add("score", "double")
    )
    return unpack_columns(
        packed.mapInArrow(partial(_score_languages, prototypes=prototypes), schema),
        "row",
        "lang_pred",
        "score",
    )


def _sum_language_vectors(
    batches: Iterator[pa.RecordBatch], space: HypervectorSpace
) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in slice_batches(batches):
        labels = batch["lang"].dictionary_encode()
        sums = space.bundle(
            decoded(batch["text"]), labels.indices.to_numpy(), len(labels.dictionary)
        )
        for language, vector in zip(
            labels.dictionary.to_pylist(), sums.astype(np.int64)
        ):
            totals[language] = totals.get(language, 0) + vector
    for language, vector in totals.items():
        if vector.any():
            yield pa.record_batch({"lang": [language], "vector": [vector]})


def _score_languages(
    batches: Iterator[pa.RecordBatch], prototypes: LanguagePrototypes
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([*prototypes.languages, UNDETERMINED])
    unit_vectors = prototypes.vectors / np.linalg.norm(
        prototypes.vectors.astype(float), axis=1, keepdims=True
    )
    # When text is a passthrough column, it is sent only once, inside the row struct.
    batches = (
        (
            batch
            if "text" in batch.column_names
            else batch.append_column("text", batch["row"].field("text"))
        )
        for batch in batches
    )
    # A profile is far larger than a short text, so limit each chunk by row count as well as by bytes.
    chunks = (
        batch.slice(offset, 1024)
        for batch in slice_batches(batches)
        for offset in range(0, len(batch), 1024)
    )
    for chunk in chunks:
        profiles = prototypes.space.bundle(
            decoded(chunk["text"]), np.arange(len(chunk)), len(chunk)
        )
        norms = np.linalg.norm(profiles, axis=1)
        similarities = np.column_stack(
            [
                profiles @ unit_vectors.T / np.maximum(norms, 1)[:, None],
                np.full(len(chunk), -2),
            ]
        )
        best_idx = np.where(norms > 0, similarities.argmax(axis=1), len(unit_vectors))
        scores = similarities.max(axis=1).clip(0, 1).round(9)
        yield pa.record_batch(
            {"row": chunk["row"], "lang_pred": labels.take(best_idx), "score": scores}
        )
