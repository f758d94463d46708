"""Corpus jobs over a folder of tables, with production parameters: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigaudit.llm import (balanced_sharding, exact_dedup, importance_resampling, jaccard_join, language_id,
                          phrase_mining, pii_sanitiser, piece_transducer, repeated_passages, sequence_packing, source_mixing,
                          vector_search)
from sigaudit.sources.tables import read_table

#: The vocabulary file, in the folder that TOKENIZER_DIR names, whose pieces language models share.
PIECE_MODEL = "piece_bpe_32k.model"
#: The tokenizer file there whose tokens fill training sequences.
WORD_TOKENIZER = "word_bpe_49k.json"


def piece_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def importance_sample_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its weight towards documents labelled good, and whether the sample keeps it.

    The sample is as large a share of the corpus as good documents are of the labelled ones.
    """
    labels = read_table(spark, data_dir, "labels")
    good = F.col("quality") == 1
    share = labels.agg(F.avg(F.coalesce(good, F.lit(False)).cast("int"))).first()[0]
    return importance_resampling.resample_by_importance(
        read_table(spark, data_dir, "documents"), labels.filter(good), 1.0 if share is None else share)


def exact_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def byte_balanced_shards_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot; shards are nearly equal in bytes (``law`` is ``bytes``)."""
    shards = balanced_sharding.shard_documents(read_table(spark, data_dir, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words that the weighted mix takes from it."""
    return source_mixing.mix_sources(read_table(spark, data_dir, "documents"))


def fitted_languages(docs: DataFrame, model_file: str | None = None) -> language_id.SegmentationModel:
    """Language models learned from the documents that are not held out."""
    pieces = language_id.vocabulary_pieces(model_file or piece_model_file())
    return language_id.fit_languages(docs.filter(~held_out()), pieces)


def held_out():
    """Whether a document is kept from the fitting of language models, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, predicted from its text alone."""
    docs = read_table(spark, data_dir, "documents")
    found = language_id.identify_languages(docs, fitted_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def similar_texts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return jaccard_join.join_similar_texts(read_table(spark, data_dir, "documents"))


def nearest_vectors_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the highest inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", vector_search.quantised(F.col("embedding")).alias("vector"))
    return vector_search.top_inner_products(vectors, F.pmod("vec_id", F.lit(20)) == 0)


def encoded_documents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, and whether decoding them gives its text again."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = piece_transducer.encode_documents(docs, piece_model_file(), decode=True)
    return decoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), piece_transducer.restores_text().alias("restored"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's identifiers by kind, all spans with the terms that disclose them, and the text without them."""
    found = pii_sanitiser.find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in pii_sanitiser.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii_sanitiser.written_spans(F.col("spans")), 256).alias("base_sha256"),
                        pii_sanitiser.written_spans(F.concat("spans", "terms")).alias("spans"), "clean_text")


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's bytes without the passages that earlier documents have."""
    return repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents")).drop("kept_text")


def packed_sequences_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their place in a training sequence and a checksum of their tokens."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    pieces = sequence_packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def phrase_collocations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words come together most above chance."""
    return phrase_mining.mine_collocations(read_table(spark, data_dir, "documents"))
