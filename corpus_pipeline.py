"""Prepare a text corpus for training: clean, deduplicate, redact, mix and tokenise.

Each stage takes (spark, docs, data folder) and returns a DataFrame; all but the last keep the columns
of ``docs``. ``run`` writes every stage's result below the shared checkpoint folder and reads it back
for the next, so that a lost executor costs no more than the stage it worked on.

Rows with nulls, empty texts and repeated ids pass through; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe.llm import frames, mixing, pieces, pii, simhash, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents whose toxicity reaches ``toxicity.TOXIC_SCORE``; learns from all labels."""
    model = toxicity.fit(docs, frames.read_table(spark, data_dir, "labels"))
    name, = frames.unused(docs, "toxicity")
    return toxicity.score(docs, model, name).where(F.col(name) < toxicity.TOXIC_SCORE).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of three-word shingles differ in up to three bits."""
    return simhash.without_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in the order of a training mix with evened-out source shares.

    Files are not read back in the order they were written in, so ``mix_slot`` and ``mix_place`` keep it.
    """
    return mixing.with_mix_place(docs).orderBy("mix_slot", "mix_place")


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of the texts; sorting by ``mix_slot`` and ``mix_place`` gives the order of the mix."""
    return pieces.encoded(docs, pieces.default_model()).select(
        "doc_id", "source", "mix_slot", "mix_place", "piece_ids", "restored")


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_duplicates", drop_near_duplicates),
    ("redact_personal_data", redact_personal_data),
    ("mix_sources", mix_sources),
    ("encode_pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = frames.read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = frames.stored(stage(spark, docs, data_dir), name)
    return docs
