"""Prepare a corpus for training: clean it, drop copies, mix its sources and pack it.

``STAGES`` lists (name, function); each function takes ``(spark, docs, folder)`` and returns
a DataFrame. ``run`` applies them in order to the folder's documents and keeps what each
stage returns as a table in the shared checkpoint folder, so a lost executor never costs
more than the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routewise.llm.common import read_parquet
from routewise.llm.exact_dedup import drop_duplicates
from routewise.llm.mixing import mix_documents
from routewise.llm.packing import pack_documents
from routewise.llm.quality import keep_good_documents
from routewise.llm.queries import cycling_weights, packed_pieces, tokenizer_path, trained_quality_model
from routewise.llm.simhash import drop_near_duplicates
from routewise.sources.scratch import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score is at least a half."""
    return keep_good_documents(docs, trained_quality_model(spark, folder))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs, words=4, max_bits=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as the mix takes them: repeated, whole, in part, or not at all."""
    return mix_documents(docs, cycling_weights, share=1.5, most_repeats=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packed_pieces(pack_documents(docs, tokenizer_path()))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed pieces of the documents in ``folder``."""
    docs = read_parquet(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
