"""The corpus operators applied to whole tables, with results as digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from areascope.llm import (collocations, exact_dedup, infill, language, lexicon, lines, packing, phrases, repetition, secrets,
                           simhash, suffixes, warc)
from areascope.session import load_table, scratch_path


def exact_duplicates(spark, tables_dir):
    """Which copy of every text stays, for all documents."""
    return exact_dedup.exact_duplicates(load_table(spark, tables_dir, "documents"))


def secret_spans(spark, tables_dir):
    """Secrets found in every document: counts per form, all spans, and a digest of the spans of known forms."""
    found = secrets.find_secrets(load_table(spark, tables_dir, "documents"))
    said = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "entropy")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(said(base), 256).alias("base_sha256"),
                        said(F.col("spans")).alias("spans"))


def near_duplicates(spark, tables_dir):
    """Groups of documents with nearly equal SimHash fingerprints."""
    return simhash.near_duplicates(load_table(spark, tables_dir, "documents"))


def packed_sequences(spark, tables_dir):
    """Every document's tokens packed into sequences of at most 1024 tokens, each piece as a digest."""
    return packing.pack_documents(load_table(spark, tables_dir, "documents"), digests=True)


def repetition_rules(spark, tables_dir):
    """Word counts and repetition of every document, and whether it is kept."""
    return repetition.repetition_rules(load_table(spark, tables_dir, "documents"))


def held_out(doc_id) -> Column:
    """Whether a document is left out of training, to measure accuracy on."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def languages(spark, tables_dir):
    """The main language of every document, by a model trained on the documents not held out."""
    docs = load_table(spark, tables_dir, "documents")
    model = language.fit(docs.where(~held_out(F.col("doc_id"))))
    return language.identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                                                 "lang_pred", "score")


def encoded_documents(spark, tables_dir):
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    return lexicon.encode_documents(load_table(spark, tables_dir, "documents"), digests=True)


def archived_pages(spark, tables_dir):
    """All pages written to web archives and read back, without their payloads."""
    archives = warc.write_archives(load_table(spark, tables_dir, "pages"), scratch_path(spark, "web-archives"))
    return warc.read_archives(archives, payloads=False).drop("url")


def repeated_phrases(spark, tables_dir):
    """What stays of every document without the phrases that an earlier document has too."""
    return phrases.drop_repeated_phrases(load_table(spark, tables_dir, "documents"), digests=True)


def repeated_strings(spark, tables_dir):
    """What stays of every document without the byte strings that an earlier document has too."""
    return suffixes.drop_repeated_strings(load_table(spark, tables_dir, "documents"), digests=True)


def repeated_lines(spark, tables_dir):
    """What stays of every document without the lines that several documents have."""
    marked = lines.keep_bitmaps(load_table(spark, tables_dir, "documents"), with_text=True)
    return marked.select("doc_id", "n_lines", "n_dropped",
                         F.sha2(lines.kept_lines(F.col("text"), F.col("keep")), 256).alias("kept_sha256"))


def infilled_documents(spark, tables_dir):
    """Every document cut and reordered for fill-in-middle training, with digests of the result and of the text restored."""
    found = infill.fill_in_middle(load_table(spark, tables_dir, "documents"))
    text = infill.restored(F.col("form"), F.col("output"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(text, 256).alias("restored_sha256"))


def phrase_collocations(spark, tables_dir):
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(load_table(spark, tables_dir, "documents"))
