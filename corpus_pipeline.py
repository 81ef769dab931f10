"""Convert raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes a session, the output of the previous stage, and the corpus directory containing
the `labels` and `benchmark` tables. All stages but the last preserve their input columns,
regardless of name. Every stage processes texts of any length without truncation and accepts an
empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.llm import bpe, decontamination, quality, queries, repeats, simhash
from ratelake.llm.codec import resolve_tokenizer_path
from ratelake.llm.frames import store
from ratelake.session import create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank ones.

    Duplicate rows and null ids get no special handling. If the documents lack labels for either
    class, all non-blank documents are kept and an `UnfittedModelWarning` is issued.
    """
    model = queries.fit_quality_model(spark, sf_dir, docs)
    return quality.filter_by_quality(docs, model, queries.QUALITY_THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest id in each group within Hamming distance 4.

    Duplicate rows form one group, as do null and blank texts. Null ids sort last. Copies with more
    than a few edits exceed the distance threshold and are handled by the next stage.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of over 50 words or at least 400 bytes, and update `n_chars`.

    A text sharing 80% of its five-word shingles with an earlier one is dropped entirely, leaving
    the earlier one intact. Passages are removed at word boundaries, and the document where a text
    first appears never loses most of it. Null, empty and unrepeated texts are unchanged, and
    duplicate rows are either all kept or all dropped.
    """
    trimmed = repeats.trim_passages(docs)
    if "n_chars" not in trimmed.columns:
        return trimmed
    length = F.length("text").cast(trimmed.schema["n_chars"].dataType)
    return trimmed.withColumn("n_chars", F.coalesce(length, "n_chars"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item.

    Null and empty texts are kept. Duplicate rows and null ids get no special handling.
    """
    return decontamination.drop_contaminated(
        docs, queries.load_benchmark_items(spark, sf_dir)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens`, `token_ids` and the `decoded` text.

    Null and empty texts produce no tokens. Duplicate rows and null ids are preserved.
    """
    return bpe.encode(docs, resolve_tokenizer_path(queries.WORD_BPE), with_decoded=True)


STAGES = [
    ("quality", filter_quality),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the `documents` table in `sf_dir`, writing each result as Parquet.

    Results are written to the shared folder, and each is deleted once the next has been written.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_folder = None
    for _, stage in STAGES:
        folder = create_scratch_folder(spark)
        docs = store(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
