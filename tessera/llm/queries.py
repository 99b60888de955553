"""Jobs over a folder of Parquet tables, one per operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, bpe_backtracking, embedding_dedup, fingerprints, lexical_search, licences, line_dedup, near_duplicates, packing, quality, token_counts, toxicity, whitening
from tessera.llm.labelled import labelled_sample
from tessera.session import cut_lineage, output_dir
from tessera.sources.tables import read_table

#: Labelled rows that a classifier is fitted on.
FIT_ROWS = 8000
MIN_QUALITY = 0.7
MIN_TOXICITY = 0.3


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str = "doc_id") -> Column:
    """The quarter of documents whose labels are never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as sequences of power-of-two length, with a checksum of each one's ids.

    The sequences themselves are in the files that the result reads, one folder per length.
    """
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packing.write_length_buckets(pieces, output_dir(spark, "packing")).select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", F.lit(0).cast("long").alias("offset"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that spread over many sources, and how many it lost."""
    cleaned = line_dedup.remove_widespread_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "removed_lines")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and the next document are.

    The edited copy's second half is the beginning of the next document in descending order of id; the last is
    followed by the first, and a single one by itself. Null texts are empty. Repeated rows each give a row. If an id has
    several texts, the one with the smallest hash stands for it as next document. Rows without id have no place in the order and are left out.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    wanted = fingerprints.following(docs, "doc_id").join(
        docs.groupBy(F.col("doc_id").alias("id")).agg(F.max(half).alias("half")), "id")
    heads = docs.join(wanted, F.col("doc_id") == F.col("next_id")).groupBy("id", "next_id") \
        .agg(F.min_by(F.left("text", "half"), F.xxhash64("text")).alias("head"))
    edited = F.concat(F.left("text", n_chars - half), F.left("head", half))
    texts = docs.join(heads, F.col("doc_id") == F.col("id")).select("doc_id", "next_id", "text", edited.alias("edited"))
    prints = cut_lineage(texts.select(
        "doc_id", "next_id", n_chars.cast("long").alias("n_chars"), F.xxhash64("text").alias("hash"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprints.fingerprint(F.col("text")).alias("fingerprint"),
        fingerprints.fingerprint(F.col("edited")).alias("edited_fingerprint")))
    following = prints.groupBy(F.col("doc_id").alias("next_id")).agg(F.min_by("fingerprint", "hash").alias("next_fingerprint"))
    return prints.join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    sample = labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality", ~held_out(), FIT_ROWS, ["n_chars"])
    scored = quality.score_quality(docs, quality.learn_quality(sample, ["n_chars"]), ["n_chars"])
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def stated_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents state, as a whole or in lines of their own."""
    known = spark.createDataFrame(licences.known_licences(), "licence string, text string")
    return licences.scan_licences(read_table(spark, data_dir, "documents"), known)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of five-word shingles and its group of near duplicates."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    encoded = bpe.encode_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates of the same label and their group."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unigram tokens of every document, and the score of its best segmentation."""
    vocabulary = token_counts.load_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    sample = labelled_sample(docs, read_table(spark, data_dir, "labels"), "toxic", ~held_out(), FIT_ROWS)
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(sample))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= MIN_TOXICITY).cast("int").alias("predicted"))


def multilingual_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document in the multilingual vocabulary, with digests of its ids and decoded bytes."""
    encoded = bpe_backtracking.encode_documents(read_table(spark, data_dir, "documents"),
                                                tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item's words best."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=20)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading 32 whitened components of every embedding."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", whitening.fixed_point("embedding").alias("vector"))
    return whitening.whiten(vectors, "vec_id", "vector", n_components=32)
