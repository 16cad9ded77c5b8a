"""The document operators applied to a folder of tables with production settings.

Each function takes ``(spark, folder)``, where the folder holds ``documents.parquet``,
``pages.parquet`` and ``labels.parquet``, and returns one lazy DataFrame. Tokenizer files
are read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.llm.common import read_parquet
from routewise.llm.edit_fingerprints import fingerprint_edits
from routewise.llm.exact_dedup import duplicate_groups
from routewise.llm.license_scan import scan_licences
from routewise.llm.mixing import mix_sources
from routewise.llm.packing import pack_documents
from routewise.llm.quality import QualityModel, fit_quality, labelled_sample, score_quality
from routewise.llm.secret_scan import SECRET_RULES, find_secrets
from routewise.llm.simhash import near_duplicates
from routewise.llm.token_counts import count_tokens
from routewise.llm.url_rules import judge_urls
from routewise.sources.scratch import new_output_path

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
TOKEN_LIMIT = 1024


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def cycling_weights(sources: DataFrame) -> DataFrame:
    """Weights 3, 1, 2, repeating, over the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return sources.withColumn("weight", F.element_at(F.array(F.lit(3.0), F.lit(1.0), F.lit(2.0)), place % 3 + 1))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to a mix of 1.5 times the corpus, no source above twice its size."""
    mix = mix_sources(read_parquet(spark, folder, "documents"), cycling_weights, share=1.5, most_repeats=2)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The crawl rule that decides each page's url, and its verdict."""
    return judge_urls(read_parquet(spark, folder, "pages"), URL_RULES)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the equal text that stays."""
    return duplicate_groups(read_parquet(spark, folder, "documents"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in each document."""
    return scan_licences(read_parquet(spark, folder, "documents"))


def in_training_part(doc_id: Column) -> Column:
    """Two thirds of the documents by a checksum of their id; the rest is held out."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(3)) != 1


def trained_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """The model for ``labels.quality``, learnt without the held-out third."""
    labels = read_parquet(spark, folder, "labels").where(in_training_part(F.col("doc_id")))
    documents = read_parquet(spark, folder, "documents")
    return fit_quality(labelled_sample(documents, labels.select("doc_id", F.col("quality").alias("label"))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, and the label it predicts."""
    scored = score_quality(read_parquet(spark, folder, "documents"), trained_quality_model(spark, folder))
    return scored.select(
        "doc_id", (~in_training_part(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in each document, with counts by kind and a digest of all places.

    Scans into a new ledger, so every content of the folder is scanned in this run.
    """
    found = find_secrets(read_parquet(spark, folder, "documents"), new_output_path(spark, "secret-ledger"))
    spans = F.array_join(
        F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(rule.kind) for rule in SECRET_RULES], spans.alias("spans")).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("spans", 256).alias("base_sha256"), "spans"
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1024 tokens."""
    counts = count_tokens(read_parquet(spark, folder, "documents"), tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def edit_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, compared with an edited form and with the next document."""
    return fingerprint_edits(read_parquet(spark, folder, "documents"))


def packed_pieces(packed: DataFrame) -> DataFrame:
    """Pieces with a checksum in place of their ids."""
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 1024 tokens."""
    return packed_pieces(pack_documents(read_parquet(spark, folder, "documents"), tokenizer_path()))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies it belongs to."""
    found = near_duplicates(read_parquet(spark, folder, "documents"), words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
