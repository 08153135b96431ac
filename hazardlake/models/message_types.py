"""Classify emergency messages by disaster type from their text."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    log1p,
    lower,
    max_by,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
)

from hazardlake.functions.periods import day_of
from hazardlake.operators.skew import lookup_join
from hazardlake.session import checkpoint, checkpoint_and_coalesce

# The catch-all label "other", which is uninformative and excluded from training.
MISCELLANEOUS = "기타"
# Laplace smoothing: the pseudocount added to every (word, type) pair.
SMOOTHING = 1.0


def _explode_distinct_words(texts: DataFrame, *keep_columns: str) -> DataFrame:
    """Tokenize each text into one row per distinct word, ignoring the bracketed sender tag."""
    text = lower(regexp_replace("content", r"^\s*\[[^\]]*\]", ""))
    words = array_distinct(regexp_extract_all(text, lit(r"\p{L}+"), 0))
    return texts.select(*keep_columns, explode(words).alias("word"))


def _train_naive_bayes(training: DataFrame, type_counts: DataFrame) -> DataFrame:
    """Return the naive Bayes scoring terms for each observed (``word``, ``type``) pair.

    ``evidence`` is added to the type's log ``prior``, and ``cost`` is the normalization term
    subtracted for each in-vocabulary word. ``first`` flags exactly one row per word.
    """
    counts = _explode_distinct_words(training, "type").groupBy("type", "word").count()
    is_first = col("type") == F.min("type").over(Window.partitionBy("word"))
    counts = checkpoint_and_coalesce(counts.withColumn("first", is_first))
    vocabulary_size = counts.select(count_if("first")).scalar()
    type_stats = (
        counts.groupBy("type")
        .agg(F.sum("count").alias("words"))
        .join(type_counts, "type")
    )
    return lookup_join(
        counts, checkpoint_and_coalesce(type_stats), ["type"], ["word"]
    ).select(
        "word",
        "type",
        "first",
        log1p(col("count") / SMOOTHING).alias("evidence"),
        log("messages").alias("prior"),
        log(col("words") / SMOOTHING + vocabulary_size).alias("cost"),
    )


def predict_message_types(messages: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on labelled messages before ``cutoff_date`` and return ``predicted_type`` for the rest.

    The model is bag-of-words naive Bayes. It is kept as a DataFrame of observed (word, type) pairs
    and applied with one skew-aware join, so neither the vocabulary nor the list of types has to
    fit on one machine. Each distinct text is scored once, against the types it shares a word
    with. Texts with no in-vocabulary words fall back to the most frequent type.
    """
    label = col("disaster_type")
    is_train = (
        (label != MISCELLANEOUS) & (day_of("first_seen_at") < cutoff_date)
    ).eqNullSafe(True)
    messages = checkpoint(
        messages.dropna(subset=["content"]).select(
            "office_id", "sn", "disaster_type", "content", is_train.alias("teaches")
        )
    )
    training = messages.filter("teaches").select(label.alias("type"), "content")
    # Identify each text by its hash to avoid shuffling the full text once per word.
    to_predict = messages.filter("NOT teaches").withColumn(
        "text_id", sha2("content", 256)
    )

    type_counts = training.groupBy("type").agg(count("*").alias("messages"))
    tokens = _explode_distinct_words(
        to_predict.select("text_id", "content").distinct(), "text_id"
    )
    known_word_count = F.sum("known").over(Window.partitionBy("text_id"))
    score = col("prior") + col("evidence") - known_word_count * col("cost")
    predictions = (
        lookup_join(
            tokens, _train_naive_bayes(training, type_counts), ["word"], ["text_id"]
        )
        .groupBy("text_id", "type", "prior", "cost")
        .agg(F.sum("evidence").alias("evidence"), count_if("first").alias("known"))
        .withColumn("score", F.round(score, 9))
        .groupBy("text_id")
        .agg(max_by("type", struct("score", "type")).alias("type"))
    )
    most_frequent = type_counts.select(
        max_by("type", struct("messages", "type"))
    ).scalar()
    return (
        to_predict.join(predictions, "text_id", "left")
        .withColumn("predicted_type", coalesce("type", most_frequent))
        .select("office_id", "sn", "disaster_type", "predicted_type")
    )
