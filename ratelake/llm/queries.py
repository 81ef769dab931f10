"""Predefined queries that each run one operator with standard settings on a corpus directory.

The directory contains Parquet tables named `<table>.parquet`: `documents` (doc_id, text), `labels`
(doc_id, quality), `benchmark` (item_id, text), `embeddings` (vec_id, embedding) and `pages`
(page_id, url).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm import (
    bpe,
    decontamination,
    embeddings,
    exact,
    quality,
    repeats,
    sharding,
    simhash,
    spelling,
    token_counts,
    urls,
    whitening,
)
from ratelake.llm.codec import resolve_tokenizer_path

QUALITY_THRESHOLD = 0.7
WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.tiktoken"

URL_RULES = (
    urls.UrlRule("allow", "com", "/"),
    urls.UrlRule("block", "example.com", "/en/"),
    urls.UrlRule("allow", "www.example.com", "/en/"),
    urls.UrlRule("block", "net", "/es/"),
    urls.UrlRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout split reserved for model evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_quality_model(
    spark: SparkSession, data_dir: str, documents: DataFrame
) -> quality.QualityModel:
    """Fit a quality model on `documents`, excluding the labels in the holdout split."""
    labels = read_table(spark, data_dir, "labels")
    return quality.fit(documents, labels.filter(~is_held_out(F.col("doc_id"))))


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return decontamination.split_items(read_table(spark, data_dir, "benchmark"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges (cosine similarity >= 0.95), connected component and keep flag."""
    return embeddings.find_near_duplicates(read_table(spark, data_dir, "embeddings"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and connected component at Hamming distance <= 4."""
    components = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report what it matches."""
    documents = read_table(spark, data_dir, "documents")
    return decontamination.find_leaks(documents, load_benchmark_items(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's coverage by repeats of at least 400 bytes, and a hash of the rest.

    The last three columns also account for shorter repeats of more than 50 words: `repeated` flags
    documents with a repeated passage, `passages` holds the byte ranges, and `text` is the text with
    those passages removed.
    """
    documents = read_table(spark, data_dir, "documents")
    return repeats.cut_repeats(documents, min_length=400, min_words=51).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
        (F.size("passages") > 0).alias("repeated"),
        "passages",
        "text",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of similar byte size, co-locating exact duplicates."""
    documents = read_table(spark, data_dir, "documents")
    return sharding.assign_shards(
        documents, sharding.link_exact_duplicates(documents)
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word-end BPE token count and hashes of the ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    token_ids_str = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.encode(
        documents, resolve_tokenizer_path(WORD_BPE), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(token_ids_str, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training without the holdout labels.

    `fitted` is false if there were too few labels, in which case the scores are not meaningful.
    """
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(spark, data_dir, documents)
    return quality.score(documents, model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        F.lit(model.fitted).alias("fitted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using `URL_RULES` and the default vocabulary."""
    return urls.classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def paragraph_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count byte-level BPE tokens per paragraph, based on the encoding of the full document."""
    documents = read_table(spark, data_dir, "documents")
    return token_counts.count_by_section(documents, resolve_tokenizer_path(BYTE_BPE))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word with at least six letters and five occurrences to its canonical spelling."""
    documents = read_table(spark, data_dir, "documents")
    return spelling.group_variants(spelling.split_words(documents, min_length=6))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact duplicate group, ignoring whitespace."""
    return exact.find_duplicates(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 32 whitened components of each vector, one row per vector and component.

    Vectors are first quantised to integers with a step of 1/64 and an offset of 1,000,000.
    `deviation` is the exact squared distance from their mean, multiplied by the square of the
    vector count `n`.
    """
    quantized = whitening.quantize(F.col("embedding"), scale=64, offset=1_000_000)
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    result = whitening.whiten(vectors, components=32)
    exploded = whitening.with_deviation(result.rows).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    )
    explained_variance = F.lit(result.model.explained.tolist()).cast("array<double>")
    return exploded.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(result.model.weight).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained_variance, "place").alias("explained"),
        F.lit(result.identity_error).alias("identity_error"),
    )
