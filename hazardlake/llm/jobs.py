"""Jobs that run the corpus operators on a folder of Parquet tables with production parameters.

The input tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``conversations``
(conv_id, turn, role, text). Jobs that train a model hold out a fixed fold of the documents for
evaluation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from hazardlake.llm import (
    chat_template,
    decontamination,
    language_id,
    language_model,
    near_duplicates,
    neighbours,
    packing,
    quality,
    reply_trees,
    substring_dedup,
    token_counts,
)
from hazardlake.llm.encoding import Encoder

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
REPORTED_QUANTILES = (0.0, 0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 0.999, 1.0)
REPORTED_LIMITS = tuple(2**power for power in range(7, 18))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _create_encoder(tokenizer_dir: str | None) -> Encoder:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Encoder(os.path.join(folder, VOCABULARY_FILE), by_word=True)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` (CRC-32 of its string form); false if null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def token_length_histogram(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count documents by token length, with totals, quantiles and each context limit's cost."""
    docs = read_table(spark, folder, "documents")
    histogram = token_counts.compute_length_histogram(
        docs, _create_encoder(tokenizer_dir)
    )
    suffix_sums = token_counts.with_suffix_sums(histogram)
    return token_counts.build_length_report(
        suffix_sums, REPORTED_QUANTILES, REPORTED_LIMITS
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), count=20
    )


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on two thirds of the labels and return ``score`` and ``predicted`` per document."""
    held_out = _in_fold(1, 3)
    scores = quality.fit(docs, labels.filter(~held_out)).score(docs)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return classify_quality(docs, labels)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score log probability and perplexity with a trigram model trained on 6/7 of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, 7)
    model = language_model.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(
        docs, decontamination.find_matches(docs, benchmark)
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    docs = read_table(spark, folder, "documents")
    return substring_dedup.clean_texts(docs, substring_dedup.find_passages(docs))


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as ChatML, with the text spans used for the training loss."""
    turns = read_table(spark, folder, "conversations")
    return reply_trees.format_branches(reply_trees.turns_to_trees(turns))


def format_with_checksums(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and checksum the parsed turns and loss text."""
    parsed_df = chat_template.parse_conversations(
        reply_trees.format_branches(reply_trees.turns_to_trees(turns))
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    loss_text = array_join("loss_texts", "")
    return parsed_df.select(
        col("tree_id").alias("conv_id"),
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        length("text").cast("bigint").alias("formatted_chars"),
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences and return each piece's position and token id checksum."""
    pieces = packing.pack_documents(
        docs, _create_encoder(tokenizer_dir), END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences that each match the corpus's source mix."""
    return pack_with_checksums(read_table(spark, folder, "documents"), tokenizer_dir)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact and near duplicates into classes and flag one document per class to ``keep``."""
    classes = near_duplicates.find_duplicate_classes(
        read_table(spark, folder, "documents")
    )
    return classes.withColumn("keep", col("doc_id") == col("class_id"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using prototypes trained on 4/5 of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, 5)
    predictions = language_id.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
