"""Jobs over a folder of tables: each applies one operator of this package to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import (alignment, bpe, class_lm, infilling, languages, ngram_join, packing, prefix_counts, quality,
                        token_files, toxicity, vector_join, vector_search)
from adlens.llm.classes import stored
from adlens.session import table_path, work_path

TOKEN_LIMIT = 1024
#: Scores from which a document counts as good and as toxic.
GOOD, TOXIC = 0.3, 0.5


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and whether it is over 1,024."""
    counted = prefix_counts.prefix_token_counts(documents(spark, tables_dir).select("doc_id", "text"), bpe.SharedBpe(spark))
    n_tokens = prefix_counts.tokens_in_prefix(F.col("prefix_tokens"), F.size("prefix_tokens")).cast("long")
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          n_tokens.alias("n_tokens"), (n_tokens > TOKEN_LIMIT).alias("over_limit"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = bpe.SharedBpe(spark)
    coded = bpe.encode(documents(spark, tables_dir).select("doc_id", "text"), vocabulary).drop("text")
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return bpe.decode(coded, vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document rearranged for filling in the middle, and of the text restored from that."""
    made = infilling.restore(infilling.fill_in_middle(documents(spark, tables_dir).select("doc_id", "text")).drop("text"))
    return made.select("doc_id", "infilling.n", "infilling.form", "infilling.prefix_chars", "infilling.middle_chars",
                       F.sha2("infilling.output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary line up in every document, and how typical that is."""
    both = alignment.SharedTokenizers(spark)
    aligned = alignment.align(documents(spark, tables_dir).select("doc_id", "text"), both).select("doc_id", "alignment.*")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = alignment.link_support(stored(aligned.withColumn("groups", digest), "alignment"), both)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.col("groups").alias("groups_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document, or piece of a long one, in sequences of at most 1,024 tokens."""
    return packing.pack(documents(spark, tables_dir), bpe.SharedBpe(spark), width=TOKEN_LIMIT)


def token_sequence_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as Arrow files of equal-length sequences and list what the files hold."""
    files = token_files.write_sequences(documents(spark, tables_dir), bpe.SharedBpe(spark),
                                        work_path(spark, "sequences"))
    return token_files.read_documents(files)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and class of every document by the Jaccard similarity of its word 5-grams."""
    return ngram_join.ngram_join(documents(spark, tables_dir))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding among those of its label, from a cosine of 0.98."""
    found = vector_join.vector_join(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return found.select("vec_id", "n_links", F.col("class_id").alias("component_id"), "kept")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches, by quantised inner product, of every 20th embedding among all others."""
    return vector_search.top_k(spark.read.parquet(table_path(tables_dir, "embeddings")), F.col("vec_id") % 20 == 0)


def held_out(parts: int) -> Column:
    """Whether a document is kept from training: the checksum of its id is divisible by ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 0


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a class-based model of nine tenths of them."""
    docs = documents(spark, tables_dir)
    model = class_lm.ClassModel(docs.where(~held_out(10)).select("text"))
    scored = model.score(docs)
    return scored.select("doc_id", held_out(10).alias("held_out"), *scored.columns[1:])


def training_labels(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    """The labels to learn from: those of documents that are not held out."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return labels.where(~held_out(5)).select("doc_id", F.col(column).alias("label"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; from 0.3 it counts as good."""
    scored = quality.score_quality(documents(spark, tables_dir).select("doc_id", "text"), training_labels(spark, tables_dir, "quality"))
    return scored.select("doc_id", held_out(5).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"), "statistics")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; from 0.5 it counts as toxic."""
    scored = toxicity.score_toxicity(documents(spark, tables_dir).select("doc_id", "text"), training_labels(spark, tables_dir, "toxic"))
    return scored.select("doc_id", held_out(5).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document and all that it mixes, learned from about three quarters of the labelled ones."""
    docs = documents(spark, tables_dir)
    unseen = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.LanguageModel(docs.where(~unseen))
    return model.identify(docs.select("doc_id", "text")).select(
        "doc_id", unseen.alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.share").alias("score"), "language.mixture")
