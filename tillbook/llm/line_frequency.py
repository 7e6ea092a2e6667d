"""Boilerplate removal based on each line's document frequency within a host."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import with_lookup_columns, document_key, sanitized_text
from tillbook.operators.joins import skew_aware_join
from tillbook.storage.scratch import stage


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for removing boilerplate lines and flagging documents with too little text left.

    A line is removed if it appears in more than ``max_share`` of its host's documents, or in more
    than ``max_documents`` of them. Lines in at most ``always_allowed`` documents are always kept,
    which protects small hosts. A document with removed lines is flagged ``depleted`` if it retains
    less than ``min_kept_share`` of its characters, or fewer than ``min_kept_chars``.

    If a text is duplicated many times within a host, all its lines exceed the thresholds and every
    copy is flagged. With ``copies_count_once``, identical texts count as one document and are left
    for downstream deduplication.
    """

    max_share: float = 0.005
    max_documents: int = 100
    always_allowed: int = 5
    min_kept_share: float = 0.3
    min_kept_chars: int = 80
    copies_count_once: bool = False


def normalise_line(line: Column) -> Column:
    """Lowercase a line, replace each number with 0, and collapse and trim whitespace."""
    collapsed = F.regexp_replace(line, r"[\x09-\x0D]\s*| \s+", " ")
    return F.trim(F.regexp_replace(F.lower(collapsed), "[0-9]+", "0"))


def remove_frequent_lines(
    docs_df: DataFrame,
    host: Column,
    thresholds: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Remove boilerplate lines from ``text``, and add ``n_removed_lines`` and ``depleted``.

    Lines are split on line feeds and compared by the 64-bit hash of their normalised form. Counts
    are exact and cover all documents; only hashes are shuffled to compute them. Counting and
    joining of frequent lines is spread across tasks to avoid skew.

    A line counts once per document. Duplicate rows count as one document and all get the same
    result. Null hosts are grouped together. Blank lines are kept. Null and empty texts are left
    unchanged and are not flagged ``depleted``. Other columns are passed through.
    """
    key = document_key(host)
    lines_df = stage(_explode_and_hash_lines(docs_df, key, host))
    boilerplate_df = skew_aware_join(
        lines_df,
        _find_frequent_lines(lines_df, thresholds),
        ["host", "line"],
        "semi",
        nulls_match=True,
    )
    removals_df = (
        boilerplate_df.select("key", "position", "chars", "text_chars")
        .distinct()
        .groupBy("key", "text_chars")
        .agg(
            F.collect_list("position").alias("positions"), F.sum("chars").alias("lost")
        )
    )
    min_chars = F.greatest(
        F.col("text_chars") * thresholds.min_kept_share,
        F.lit(thresholds.min_kept_chars),
    )
    is_depleted = (F.col("text_chars") - F.col("lost") < min_chars).alias("depleted")

    def build_output_columns(removal: Column) -> dict[str, Column]:
        return {
            "text": F.when(removal.isNull(), F.col("text")).otherwise(
                _remove_lines_at(removal["positions"])
            ),
            "n_removed_lines": F.coalesce(
                F.array_size(removal["positions"]), F.lit(0)
            ).cast("long"),
            "depleted": F.coalesce(removal["depleted"], F.lit(False)),
        }

    lookup_df = removals_df.select(
        "key", F.struct("positions", is_depleted).alias("fact")
    )
    return with_lookup_columns(docs_df, key, lookup_df, build_output_columns)


def _explode_and_hash_lines(docs_df: DataFrame, key: Column, host: Column) -> DataFrame:
    texts_df = docs_df.select(
        key.alias("key"), host.alias("host"), sanitized_text().alias("text")
    )
    return (
        texts_df.withColumn("text_chars", F.length("text"))
        .select("*", F.posexplode(F.split("text", "\n")).alias("position", "raw"))
        .filter(F.col("raw").rlike(r"\S"))
        .withColumn("line", F.xxhash64(normalise_line(F.col("raw"))))
        .withColumn("chars", F.length("raw") + 1)
        .drop("text", "raw")
    )


def _find_frequent_lines(
    lines_df: DataFrame, thresholds: BoilerplateThresholds
) -> DataFrame:
    doc_count = F.count_distinct(
        "key.content" if thresholds.copies_count_once else "key"
    )
    host_counts_df = lines_df.groupBy("host").agg(doc_count.alias("host_documents"))
    candidates_df = (
        lines_df.groupBy("host", "line")
        .agg(doc_count.alias("documents"))
        .filter(F.col("documents") > thresholds.always_allowed)
    )
    max_doc_count = F.least(
        F.col("host_documents") * thresholds.max_share, F.lit(thresholds.max_documents)
    )
    return (
        skew_aware_join(candidates_df, host_counts_df, ["host"], nulls_match=True)
        .filter(F.col("documents") > max_doc_count)
        .select("host", "line")
    )


def _remove_lines_at(positions: Column) -> Column:
    """Remove the lines at ``positions`` from ``text``, in time linear in the text length."""

    def join_remaining_lines(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(kept_positions, lambda position: F.get(lines, position)), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per line.
    return F.transform(F.array(F.split(sanitized_text(), "\n")), join_remaining_lines)[
        0
    ]
