"""From raw documents to packed training sequences, in stages that are each written before the next.

Every stage takes (spark, docs, tables_dir) and works on all that the one before kept.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from areascope.llm import exact_dedup, language, packing, secrets, simhash
from areascope.llm.queries import held_out
from areascope.session import load_table, materialize


def known_language(spark, docs, tables_dir):
    """Drop documents in which no language is found; those in several languages stay."""
    labelled = load_table(spark, tables_dir, "documents").where(~held_out(F.col("doc_id")))
    whole = docs.select(F.struct(*docs.columns).alias("_row"), "text")
    found = language.identify(whole, language.fit(labelled), "_row")
    return found.where(F.col("lang_pred") != language.UNKNOWN).select("doc_id.*")


def one_of_equal_texts(spark, docs, tables_dir):
    """Keep one document of those with equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def one_of_near_duplicates(spark, docs, tables_dir):
    """Keep the first document of every group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def secrets_masked(spark, docs, tables_dir):
    """Replace secrets in the texts; every document stays."""
    return secrets.mask_secrets(docs)


def packed(spark, docs, tables_dir):
    """Pack the remaining documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_of_equal_texts),
    ("near duplicates", one_of_near_duplicates),
    ("secrets", secrets_masked),
    ("packing", packed),
]


def run(spark, tables_dir):
    """All stages over the table ``documents``; returns the packed pieces."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"stage-{name.replace(' ', '-')}")
    return docs
