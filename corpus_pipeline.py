"""Corpus preprocessing pipeline: language ID, line and near-duplicate removal, source mixing and tokenisation.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return only the columns of the documents table,
dropping any extra input columns. See the operators in ``ridetide.llm`` for null, tie and duplicate row handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.llm import language_id, mixing, sentence_pieces, tables
from ridetide.llm.jaccard_join import drop_near_duplicates
from ridetide.llm.jobs import load_default_piece_model
from ridetide.llm.line_dedup import dedup_lines

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that score below chance for every labelled language, and fill in missing labels.

    Documents with no letters are also dropped. If no document is labelled, only the letter filter is applied.
    """
    docs = docs.select(*COLUMNS)
    prototypes = language_id.fit_prototypes(docs)
    if not prototypes.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    identified_df = language_id.identify_languages(docs, prototypes).filter(
        F.col("score") >= prototypes.chance_score
    )
    return identified_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *COLUMNS
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence. Drop documents that become blank as a result."""
    deduped_df = dedup_lines(docs.select(*COLUMNS)).filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    )
    return deduped_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *COLUMNS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the smallest id in each group."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample sources in proportion to the square root of their size, and interleave them in that ratio."""
    docs = docs.select(*COLUMNS)
    targets = mixing.compute_temperature_targets(docs)
    mixed_df = mixing.mix_sources(docs, targets, sum(targets.values()))
    return mixed_df.filter("selected").orderBy("position").select(*COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``token_ids``. Sort by ``position`` to restore the mixing order."""
    indexed_df = tables.with_stored_position(docs, COLUMNS)
    encoded_df = sentence_pieces.encode(
        indexed_df, load_default_piece_model(), carry=indexed_df.drop("text").columns
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet for the next."""
    docs = tables.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = tables.save_result(stage(spark, docs, sf_dir))
    return docs
