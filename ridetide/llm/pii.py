"""PII detection using validated regex patterns, plus a skip-chain CRF for entities with no fixed format.

The CRF labels names, secrets, national phone numbers and ID numbers from their context. Skip edges link similar
tokens across a document, so one mention with a context cue ("Dr. Okafor") also labels the mentions without one.
"""

from collections.abc import Iterator
from functools import partial
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetide.llm import skip_chain
from ridetide.llm.pii_examples import generate_filler_text, inject_synthetic_pii
from ridetide.llm.pii_tokens import LABELS, Tokens
from ridetide.llm.tables import select_id_and_text
from ridetide.llm.words import decoded, slice_batches

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_pattern: boolean, confidence: double>>"

# Minimum document frequency of a feature within a shard. Prevents the model from memorising individual values.
_MIN_TEXTS = 3


def train_crf(
    docs: DataFrame, sample_size: int = 1600, max_chars: int = 3000, n_shards: int = 4
) -> skip_chain.SkipChainCrf:
    """Train the CRF on ``sample_size`` documents of at most ``max_chars`` characters, with synthetic PII injected.

    Documents are sampled by hash and provide examples of the corpus's non-PII text; a smaller corpus is padded
    with filler text. Each shard is trained in one task and the weights are averaged (Mann et al., 2009).
    """
    fraction = min(1.0, 8 * sample_size / max(docs.count(), 1))
    candidates = select_id_and_text(docs).withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 12)
    )
    candidates = candidates.where(
        (F.col("draw") < fraction * 2**52) & F.length("text").between(200, max_chars)
    )
    sample = (
        candidates.select("draw", "text").distinct().orderBy("draw").limit(sample_size)
    )
    sharded = sample.withColumn("shard", F.col("draw") % n_shards).unionByName(
        docs.sparkSession.range(n_shards).toDF("shard"), allowMissingColumns=True
    )
    # An explicit partition count stops AQE from coalescing these few rows into a single partition.
    shard_weights = (
        sharded.repartition(16 * n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _fit_shard(shard, sample_size // n_shards),
            "is_pair boolean, key long, label long, weight double",
        )
    )
    averaged = (
        shard_weights.groupBy("is_pair", "key", "label")
        .agg((F.sum("weight") / n_shards).alias("weight"))
        .toArrow()
    )
    averaged = averaged.sort_by(
        [(name, "ascending") for name in ("is_pair", "key", "label")]
    )

    weights = averaged["weight"].to_numpy().astype(np.float32).reshape(-1, len(LABELS))
    keys, is_pair = (
        averaged[name].to_numpy()[:: len(LABELS)] for name in ("key", "is_pair")
    )
    pairwise = weights[is_pair].reshape(-1, len(LABELS), len(LABELS))
    return skip_chain.SkipChainCrf(
        pd.Index(keys[~is_pair]), weights[~is_pair], pairwise
    )


def detect_pii(
    docs: DataFrame, field: skip_chain.SkipChainCrf, min_confidence: float = 0.7
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (end-exclusive code point offsets), sorted by start and kind.

    All ``pii_patterns`` matches are included and flagged ``by_pattern``. The CRF adds runs of tokens outside those
    matches whose label has a marginal probability of at least ``min_confidence``. Each document is labelled in full
    and independently, so duplicate rows get the same spans. Null text yields no spans.
    """
    detect_spans = partial(_detect_spans, field=field, min_confidence=min_confidence)
    return select_id_and_text(docs).mapInArrow(
        detect_spans, f"doc_id long, spans {SPANS_TYPE}"
    )


def _fit_shard(shard: pa.Table, n_texts: int) -> pa.Table:
    rng = Random(shard["shard"][0].as_py())
    base_texts = sorted(decoded(shard["text"].drop_null()))
    base_texts += [generate_filler_text(rng) for _ in range(n_texts - len(base_texts))]
    texts, injected_spans = zip(
        *[inject_synthetic_pii(base_text, rng) for base_text in base_texts]
    )

    tokens = Tokens(pa.array(texts))
    spans = [
        (LABELS.index(label), doc_offset + start, doc_offset + end)
        for doc_offset, doc_spans in zip(tokens.words.bounds, injected_spans)
        for label, start, end in doc_spans
    ]
    labels = tokens.labels_of(np.vstack([*spans, tokens.found]))[tokens.nodes]
    features = tokens.graph.features
    occurrences = pd.DataFrame(
        {
            "key": features.ravel(),
            "text": tokens.words.owner[tokens.nodes].repeat(features.shape[1]),
        }
    )
    doc_freq = occurrences.groupby("key")["text"].nunique()
    crf = skip_chain.fit(
        tokens.graph, labels, len(LABELS), doc_freq.index[doc_freq >= _MIN_TEXTS]
    )

    weights = np.vstack([crf.unary, *crf.pairwise])
    row, label = np.indices(weights.shape).reshape(2, -1)
    keys = np.append(crf.keys, np.arange(len(weights) - len(crf.keys)))
    flat_weights = weights.ravel().astype(float)
    return pa.table(
        {
            "is_pair": row >= len(crf.keys),
            "key": keys[row],
            "label": label,
            "weight": flat_weights,
        }
    )


def _detect_spans(
    batches: Iterator[pa.RecordBatch],
    field: skip_chain.SkipChainCrf,
    min_confidence: float,
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        tokens = Tokens(batch["text"])
        crf_spans, confidence = _decode_label_spans(
            tokens, field.marginals(tokens.graph), min_confidence
        )
        label, start, end = np.vstack([tokens.found, crf_spans]).T
        order = np.lexsort([label, start])

        # Convert byte offsets to code point offsets by subtracting the preceding UTF-8 continuation bytes.
        bounds, continuations = tokens.words.bounds, np.flatnonzero(
            tokens.words.data & 0xC0 == 0x80
        )
        row = np.searchsorted(bounds, start, "right") - 1
        doc_offset, start, end = (
            pos - np.searchsorted(continuations, pos)
            for pos in (bounds[row], start, end)
        )
        spans = {
            "kind": pa.array(LABELS).take(label),
            "start": start - doc_offset,
            "end": end - doc_offset,
            "by_pattern": np.arange(len(label)) < len(tokens.found),
            "confidence": np.append(np.ones(len(tokens.found)), confidence),
        }
        sorted_spans = pa.StructArray.from_arrays(
            list(spans.values()), list(spans)
        ).take(order)
        spans_per_doc = pa.ListArray.from_arrays(
            np.searchsorted(row[order], np.arange(len(batch) + 1)), sorted_spans
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans_per_doc})


def _decode_label_spans(
    tokens: Tokens, marginals: np.ndarray, min_confidence: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(label, start, end)`` and the minimum confidence for each run of adjacent tokens with the same label."""
    confidence = marginals.max(axis=0)
    label = np.where(
        (confidence >= min_confidence) & (tokens.matched[tokens.nodes] == 0),
        marginals.argmax(axis=0),
        0,
    )
    src, dst = tokens.graph.edges[0]
    continues_run = np.zeros(len(label) + 1, bool)
    continues_run[dst] = label[src] == label[dst]
    first = np.flatnonzero(~continues_run[:-1])
    last = np.flatnonzero(~continues_run[1:])
    starts = tokens.words.starts[tokens.nodes]
    ends = tokens.words.ends[tokens.nodes]
    runs = np.column_stack([label[first], starts[first], ends[last]])
    return (
        runs[label[first] > 0],
        np.minimum.reduceat(confidence, first)[label[first] > 0],
    )
