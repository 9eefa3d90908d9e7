"""Predefined jobs that run the corpus operators on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, ...), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and ``labels`` (doc_id, toxic). The SQL constants are equivalent DuckDB queries.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    isnull,
    length,
    lit,
    lower,
    lpad,
    raise_error,
    sha2,
    size,
    substring_index,
    when,
)

from tallyport.llm import (
    byte_bpe,
    decontamination,
    language_model,
    licenses,
    quality,
    simhash,
    substrings,
    token_counts,
    toxicity,
    warc,
)
from tallyport.runtime import scratch_folder

TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those over the 1,024-token context limit."""
    rules = token_counts.read_merge_rules(tokenizer_file("byte_bpe_50k.json"))
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), rules)
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM payloads
"""


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC and read back each record's metadata. Corrupt records fail the job."""
    pages = read_table(spark, folder, "pages")
    records = warc.read_archives(warc.write_archives(pages, scratch_folder(spark)))
    headers = col("headers")
    id_type = pages.schema["page_id"].dataType
    is_revisit = headers["warc-type"] == "revisit"
    content_length = col("http_headers")["content-length"].cast("long")
    corruption_error = raise_error(concat_ws(": ", "path", "offset", "error"))
    return records.where(
        when(isnull("error"), True).otherwise(corruption_error)
    ).select(
        headers[warc.PAGE_ID_FIELD].cast(id_type).alias("page_id"),
        when(is_revisit, content_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        headers["warc-type"].alias("record_type"),
        headers[warc.REVISITED_ID_FIELD].cast(id_type).alias("refers_to"),
    )


UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'), ''))
        AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT sum(c) FROM counts) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT sum(c) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _assign_fold(7).eqNullSafe(2)
    )
    model = language_model.fit_language_model(docs.where("NOT held_out"))
    scores = language_model.score_texts(docs, model, keep=["doc_id", "held_out"])
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected licenses, their locations and whether any restricts use."""
    notices = col("notices")
    return licenses.scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        concat_ws(",", "licenses").alias("licenses"),
        size(notices).cast("long").alias("n_notices"),
        array_contains(notices["terms"], "restricted").alias("restricted"),
        notices,
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT *, if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a digest of what remains."""
    return substrings.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", substrings.words_digest().alias("kept_sha256")
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, is_item
    FROM (SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text, true AS is_item FROM benchmark)
), items AS (
    SELECT item_id, words, least(len(words), 13) AS n FROM texts WHERE is_item AND len(words) > 0
), item_windows AS (
    SELECT item_id, unnest([array_to_string(words[i:i + n - 1], ' ')
        FOR i IN range(1, len(words) - n + 2)]) AS passage
    FROM items
), places AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place
        ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM texts WHERE NOT is_item)
), doc_windows AS (
    SELECT doc_id, place, n, array_to_string(ahead[:n], ' ') AS passage
    FROM places JOIN (SELECT DISTINCT n FROM items) ON n <= len(ahead)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + n)) AS hit
    FROM doc_windows JOIN item_windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE NOT is_item)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark overlap, matching items and contamination flag."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


BASE_QUALITY_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(whole, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
        unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered
        FROM (FROM windows QUALIFY count(c) OVER (PARTITION BY doc_id, a, b, c) > 1))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the default quality rules. ``base_failed`` flags short or repetitive documents."""
    base_failed = arrays_overlap("failed_rules", lit(["n_words", "repeat_word_ratio"]))
    return quality.judge_quality(read_table(spark, folder, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the folder's labels, holding out one of five folds."""
    labels = (
        read_table(spark, folder, "labels")
        .select("doc_id", "toxic")
        .where(_assign_fold(5) != 0)
    )
    return toxicity.fit_toxicity(read_table(spark, folder, "documents"), labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and the offsets of its toxic spans."""
    docs = read_table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity_model(spark, folder)).select(
        "doc_id",
        _assign_fold(5).eqNullSafe(0).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_spans",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ids, with digests of the ids and the decoded bytes."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return byte_bpe.round_trip(docs, ranks).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, and return digests for verifying both steps."""
    return token_round_trip(read_table(spark, folder, "documents")).drop("token_ids")
