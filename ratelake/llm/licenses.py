"""Detect each file's license from its own notice, falling back to the nearest license file.

Notices are matched by cosine similarity of sparse TF-IDF vectors (see `notices`). Document
frequencies are computed over all files, so terms that are common in the corpus are down-weighted.
Inheritance is resolved by joining each directory's ancestors to directories with a license file.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.llm.batches import map_rows
from ratelake.llm.frames import store
from ratelake.llm.license_templates import LicenseTemplate, default_templates
from ratelake.llm.notices import LicenseMatcher, extract_terms
from ratelake.operators.skew import salted_lookup

# Matches license file names such as LICENSE, MIT-LICENSE, LICENSE-GPL-2.0.txt and COPYING.LESSER.
_SHORT_NAME = "(a?gpl|lgpl|lesser|lib|mit|bsd|apache|mpl)"
LICENSE_FILE_PATTERN = (
    rf"(?i)(^|/)({_SHORT_NAME}[-_])?(un)?(licen[sc]e|copying)\d?"
    rf"(([-_]|\.\d|\.{_SHORT_NAME})[^/.]*+)*+(\.(txt|md|rst))?$"
)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.75,
    id_col: str = "doc_id",
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `path`, `license`, `similarity`, `origin`, `license_path` and `disputed`
    for each input file.

    A notice is detected anywhere in the text. Its `origin` is `header`, or `license_file` for files
    named like LICENSE or COPYING. SPDX tags are trusted without validation. Other files take the
    license of the nearest enclosing directory with a license file (origin `inherited`), or get
    origin `none` and nulls. "All rights reserved" in a header applies only if nothing is inherited.

    Ambiguous notices and license files that match no template are reported as NOASSERTION, which
    blocks inheritance from higher directories. Among multiple notices or license files, the one
    with the most matched text wins, then the most similar, then the last by name. `license_path`
    is the file the license came from. An inherited license is `disputed` if another license file in
    that file's directory disagrees.

    Null and empty texts have no notice, texts are never truncated, and a null path inherits
    nothing. Duplicate rows and null ids are preserved, and other columns are ignored. `templates`
    defaults to `default_templates()` and is shipped to the executors with the job.
    """
    templates = default_templates() if templates is None else templates
    df = files.select(
        F.col(id_col).alias("doc_id"),
        F.col(path_col).alias("path"),
        F.col(text_col).cast("binary").alias("data"),
    ).withColumn(
        "is_license_file",
        F.coalesce(F.col("path").rlike(LICENSE_FILE_PATTERN), F.lit(False)),
    )
    matcher = LicenseMatcher(templates, _compute_idf(df, templates), threshold)
    output_schema = "evidence double, similarity double, license string"
    passthrough_cols = ["doc_id", "path", "is_license_file"]
    scanned_df = store(
        map_rows(
            df,
            matcher,
            ["data", "is_license_file"],
            output_schema,
            keep=passthrough_cols,
        )
    )

    own_license = F.struct(
        "evidence", "similarity", "license", F.col("path").alias("license_path")
    )
    own_license = own_license.withField("disputed", F.lit(False))
    # Directory paths have a trailing slash; the root is the empty string.
    scanned_df = scanned_df.withColumns(
        {"own": own_license, "directory": F.regexp_extract("path", r"(?s)\A(.*/)", 1)}
    )
    declared_df = (
        scanned_df.filter("is_license_file")
        .groupBy("directory")
        .agg(
            F.max("own")
            .withField("disputed", F.min("license") != F.max("license"))
            .alias("above")
        )
    )
    inherited_df = _resolve_inherited_licenses(
        scanned_df.select("directory").distinct(), declared_df
    )
    joined_df = salted_lookup(
        scanned_df,
        ["directory"],
        "path",
        lambda keys: keys.join(inherited_df, "directory"),
    )

    is_grant = F.col("is_license_file") | (F.col("evidence") > 0)
    has_own_license = F.col("license").isNotNull() & (
        is_grant | F.col("above").isNull()
    )
    resolved_license = F.when(has_own_license, F.col("own")).otherwise(F.col("above"))
    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(has_own_license, "header")
        .when(F.col("above").isNotNull(), "inherited")
        .otherwise("none")
    )
    return joined_df.select(
        "doc_id",
        "path",
        resolved_license["license"].alias("license"),
        resolved_license["similarity"].alias("similarity"),
        origin.alias("origin"),
        resolved_license["license_path"].alias("license_path"),
        resolved_license["disputed"].alias("disputed"),
    )


def _compute_idf(
    df: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[bytes, float]:
    """Compute the IDF of template terms, counting each file and license family as one document."""
    family_terms = {
        (t.family, term) for t in templates for term in extract_terms(t.text.encode())
    }
    family_counts = Counter(term for _, term in family_terms)
    vocabulary = frozenset(family_counts)

    # Emit an empty sentinel term for every file, so its count is the total number of files.
    def extract_vocabulary_terms(data: bytes | None) -> tuple[list[bytes]]:
        return ([b"", *vocabulary.intersection(extract_terms(data))],)

    terms_df = map_rows(
        df, extract_vocabulary_terms, ["data"], "words array<binary>"
    ).select(F.explode("words").alias("word"))
    file_counts = Counter(
        {
            bytes(term): count
            for term, count in terms_df.groupBy("word").count().collect()
        }
    )
    num_docs = file_counts[b""] + len({template.family for template in templates})
    return {
        term: math.log1p(num_docs / (file_counts[term] + family_counts[term]))
        for term in vocabulary
    }


def _resolve_inherited_licenses(
    directories_df: DataFrame, declared_df: DataFrame
) -> DataFrame:
    """Return, as `above`, the license declared by each directory or else its nearest ancestor."""
    depths = F.sequence(F.lit(0), F.regexp_count("directory", F.lit("/")))
    ancestors_df = directories_df.select("directory", F.explode(depths).alias("depth"))
    prefix = F.concat(F.expr("substring_index(directory, '/', depth)"), F.lit("/"))
    ancestors_df = ancestors_df.withColumn(
        "ancestor", F.when(F.col("depth") > 0, prefix).otherwise("")
    )
    declared_df = declared_df.withColumnRenamed("directory", "ancestor")
    return (
        salted_lookup(
            ancestors_df,
            ["ancestor"],
            "directory",
            lambda keys: keys.join(declared_df, "ancestor"),
        )
        .filter(F.col("above").isNotNull())
        .groupBy("directory")
        .agg(F.max_by("above", "depth").alias("above"))
    )
