"""Rule-based quality filtering: per-document text metrics, then cross-document line frequency."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import filter_documents, sanitized_text
from tillbook.llm.line_frequency import BoilerplateThresholds, remove_frequent_lines

TEXT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Characters that are common in markup and spam, and rare in prose.
_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 8


def compute_text_metrics(text: bytes) -> tuple[int, ...]:
    """Compute the ``TEXT_METRICS`` of a UTF-8 text, splitting words on ASCII whitespace.

    The metrics count, in order: words, code points in those words, symbols, non-blank lines that
    duplicate an earlier line, and words covered by any eight-word window that occurs more than once.
    """
    words = text.split()
    line_counts = Counter(line for line in text.split(b"\n") if line.strip())
    return (
        len(words),
        len(b"".join(words).decode()),
        len(text) - len(text.translate(None, _SYMBOLS)),
        line_counts.total() - len(line_counts),
        _count_words_in_repeated_windows(words),
    )


def _count_words_in_repeated_windows(words: list[bytes]) -> int:
    # Identical windows share a code. Factorizing pairs of adjacent windows doubles the width.
    codes, uniques = pd.factorize(np.array(words, dtype=object))
    width = 1
    while width < _WINDOW_WORDS and len(uniques) < len(codes):
        codes, uniques = pd.factorize(codes[:-width] * len(uniques) + codes[width:])
        width *= 2
    if len(uniques) == len(codes):
        return 0
    starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    return _WINDOW_WORDS + int(np.minimum(np.diff(starts), _WINDOW_WORDS).sum())


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    *,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Evaluate the quality rules on each row and strip per-host boilerplate lines from ``text``.

    Adds the ``TEXT_METRICS`` of the original text; ``base_failed`` for texts that are too short or
    too repetitive; the columns from ``remove_frequent_lines``; and ``kept`` for documents that are
    neither ``base_failed`` nor ``depleted``. A text exactly at a threshold passes.

    Null or empty texts have all-zero metrics and fail, and long texts are not truncated. Duplicate
    rows get the same result, null ids get no special handling, and null hosts form one group. Other
    columns pass through unless an added column overwrites them. Empty input returns no rows.
    """
    metrics_type = pa.struct([(name, pa.int64()) for name in TEXT_METRICS])

    @F.arrow_udf(", ".join(f"{name} long" for name in TEXT_METRICS))
    def text_metrics_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_text_metrics(text.as_py()) for text in texts], metrics_type
        )

    metrics = text_metrics_udf(sanitized_text().cast("binary"))
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    metrics_df = docs.withColumns(
        {name: metrics[name] for name in TEXT_METRICS}
    ).withColumn("base_failed", (F.col("n_words") < min_words) | is_repetitive)
    cleaned_df = remove_frequent_lines(metrics_df, F.col(host), limits)
    return cleaned_df.withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))


def filter_by_quality_rules(
    docs: DataFrame, host: str = "source", **settings
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, unchanged except for the cleaned text."""

    def apply_rules(df: DataFrame) -> DataFrame:
        return apply_quality_rules(df, host, **settings)

    return filter_documents(docs, ["doc_id", "text", host], apply_rules, F.col("kept"))
