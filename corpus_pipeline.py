"""Filter toxic documents, deduplicate, decontaminate and tokenize a training corpus.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory.
All stages except the last preserve the columns of ``documents``, regardless of their names.

Null and empty texts pass every filter but count as duplicates of each other. Duplicate rows are
reduced to one. A row with a null ID can be dropped as toxic or contaminated, but cannot be ordered
by ID, so it is never deduplicated or trimmed. Empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py --tables FOLDER --output FOLDER``.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tallyport.llm import decontamination, queries, simhash, substrings, toxicity
from tallyport.runtime import session_builder
from tallyport.steps import Steps
from tallyport.storage import exists

log = logging.getLogger("tallyport.corpus")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    scored_df = toxicity.score_toxicity(
        _pack_columns(docs), queries.toxicity_model(spark, sf_dir)
    )
    return _unpack_columns(scored_df.where(col("score") < queries.TOXICITY_THRESHOLD))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings seen in earlier documents, dropping documents that lose all their words."""
    trimmed_df = substrings.remove_repeats(_pack_columns(docs)).where(
        "n_words = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("n_removed") > 0, length).otherwise(col("row.n_chars"))
        trimmed_df = trimmed_df.withColumn(
            "row", col("row").withField("n_chars", n_chars)
        )
    return _unpack_columns(trimmed_df)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    benchmark_df = queries.read_table(spark, sf_dir, "benchmark")
    contamination_df = decontamination.find_contamination(
        _pack_columns(docs), benchmark_df
    )
    return _unpack_columns(decontamination.drop_contaminated(contamination_df))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with digests of the IDs and the decoded text."""
    return queries.token_round_trip(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, checkpointing each result to the shared directory.

    Each checkpoint is deleted once the next stage finishes, so at most two exist at a time.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    steps = Steps()
    for name, stage in STAGES:
        docs = steps.advance(stage(spark, docs, sf_dir))
        if log.isEnabledFor(logging.INFO):
            log.info("%s left %d documents", name, docs.count())
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the token IDs, logging the document count after each stage."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "--tables", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = session_builder("tallyport-corpus").getOrCreate()
    if exists(spark, args.output):
        parser.error(f"{args.output} already exists")
    run(spark, args.tables).write.parquet(args.output)


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the rest in a ``row`` struct to avoid overwrites."""
    row = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", row.alias("row"))


def _unpack_columns(docs: DataFrame) -> DataFrame:
    return docs.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


if __name__ == "__main__":
    main()
