"""Turns raw documents into packed training sequences.

Documents pass through ``STAGES`` in order. Every stage works on all that the
one before kept, and its result is written before the next begins, so a lost
executor or a stopped job never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import jaccard, language, packing, quality
from eventlens.llm.shared import stored, table


def _keep(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Whole rows of ``docs`` whose id is in ``kept``."""
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be determined, as they hold no letters.

    Null and empty texts go. If no document has a known language, all texts with letters stay.
    """
    profiles = language.learn_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _keep(docs, language.identify(docs, profiles).where(F.col("lang_pred") != language.UNDETERMINED))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are unlikely to be good, by a model of the labelled ones.

    Without labels of both kinds the model is undecided and every document stays.
    """
    model = quality.learn_quality(docs, table(spark, folder, "labels"))
    return _keep(docs, quality.score_texts(docs, model).where("score >= 0.3"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of the smallest id in each group of near duplicates.

    Texts without words are alike to none and stay.
    """
    return _keep(docs, jaccard.group_similar(docs).where("doc_id = component_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens into sequences of at most 1024.

    Longer documents are cut; every document ends with the token 2. No documents give no rows.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
