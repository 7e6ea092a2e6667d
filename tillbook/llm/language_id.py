"""Language identification by cross-parsing, based on Ziv and Merhav (1993).

A text is parsed greedily into the longest phrases that occur in a language's training text. With c
phrases and m training bytes, c * log(m) estimates the text's cross entropy under that language.
The language with the lowest normalised phrase count is predicted.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import rebatch_by_size, byte_lengths, lengths_to_offsets
from tillbook.llm.frames import top_n_per_group, sample_per_label, sanitized_text
from tillbook.llm.suffix_automaton import (
    PADDING,
    Transitions,
    build_automaton,
    count_phrases,
)

UNDETERMINED = "und"
STRIP_BYTES = 512

_PASSAGE_CHARS = 100
_BATCH_BYTES = 4 * 2**20


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton per language."""

    automata: dict[str, Transitions]


def normalise_letters(text: Column) -> Column:
    """Lowercase the words and surround them with single spaces; empty if there are no letters."""
    padded = F.concat(F.lit(" "), F.lower(text), F.lit(" "))
    words = F.regexp_replace(padded, r"(?! [\p{L}\p{M}])[^\p{L}\p{M}]+", " ")
    return F.when(text.rlike(r"\p{L}"), words).otherwise("")


def fit_language_model(
    labelled_df: DataFrame,
    *,
    texts_per_language: int = 500,
    passages_per_language: int = 1000,
    max_languages: int = 128,
) -> LanguageModel:
    """Build an automaton per language from rows of ``text`` and ``lang``.

    Sampling is bounded and deterministic. Up to ``texts_per_language`` distinct texts are sampled
    by hash and split into 100-character passages, of which ``passages_per_language`` are sampled.
    Each automaton then takes about 3 MB. Rows with a null language or no letters are skipped.
    """
    valid_df = labelled_df.select(
        F.col("lang").cast("string").alias("label"), sanitized_text().alias("text")
    ).filter(F.col("text").rlike(r"\p{L}"))
    _, texts_df = sample_per_label(valid_df, texts_per_language, max_languages)
    passages = F.regexp_extract_all(
        normalise_letters(F.col("text")), F.lit(f".{{1,{_PASSAGE_CHARS}}}"), 0
    )
    passages_df = texts_df.select(
        "label", F.explode(passages).alias("passage")
    ).distinct()
    sample_df = top_n_per_group(
        passages_df, ["label"], [F.xxhash64("passage")], passages_per_language
    )

    def fit_automaton(group: pa.Table) -> pa.Table:
        text = "\n".join(group.sort_by("rank")["passage"].to_pylist())
        edges = np.stack(build_automaton(text.encode()))
        return pa.table({"label": group["label"][:1], "edges": [edges.tobytes()]})

    rows = (
        sample_df.groupBy("label")
        .applyInArrow(fit_automaton, "label string, edges binary")
        .collect()
    )
    return LanguageModel(
        {
            label: Transitions(*np.frombuffer(edges, np.int32).reshape(3, -1))
            for label, edges in rows
        }
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, a softmax over the normalised phrase counts.

    The full text is parsed. A phrase boundary is forced every ``STRIP_BYTES`` bytes for all
    languages, so that parsing can be vectorised across the segments of a long text. Ties are broken
    by language name. Texts that are null or have no letters get ``UNDETERMINED`` with score 0, as
    do all texts if the model has no languages.

    Requires no shuffle and preserves all rows, including duplicates and null ids. Other columns are
    passed through unless an output column has the same name. Empty input gives empty output.
    """
    languages = sorted(model.automata)
    if not languages:
        return docs_df.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )
    sc = docs_df.sparkSession.sparkContext
    broadcast_automata = sc.broadcast(
        [tuple(model.automata[name]) for name in languages]
    )

    @F.arrow_udf("lang_pred string, score double")
    def cross_parse(texts: pa.Array) -> pa.Array:
        automata = [Transitions(*edges) for edges in broadcast_automata.value]
        batches = rebatch_by_size(
            [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
        )
        phrase_counts = np.hstack(
            [_normalised_phrase_counts(automata, batch["text"]) for batch in batches]
        )
        has_letters = byte_lengths(texts) > 0
        lang_pred = np.where(
            has_letters, np.array(languages)[phrase_counts.argmin(axis=0)], UNDETERMINED
        )
        score = has_letters / np.exp(phrase_counts.min(axis=0) - phrase_counts).sum(
            axis=0
        )
        return pa.StructArray.from_arrays([lang_pred, score], ["lang_pred", "score"])

    prediction = cross_parse(normalise_letters(sanitized_text()).cast("binary"))
    return docs_df.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _normalised_phrase_counts(
    automata: list[Transitions], texts: pa.ChunkedArray
) -> np.ndarray:
    """Count phrases per language and text, normalised for each language's training data size."""
    n_segments = -(-byte_lengths(texts) // STRIP_BYTES)
    texts_with_sizes = zip(texts.to_pylist(), n_segments * STRIP_BYTES)
    padded = b"".join(
        text.ljust(size, bytes([PADDING])) for text, size in texts_with_sizes
    )
    segments = np.ascontiguousarray(
        np.frombuffer(padded, np.uint8).reshape(-1, STRIP_BYTES).T
    )
    counts = [
        np.diff(
            lengths_to_offsets(count_phrases(edges, segments))[
                lengths_to_offsets(n_segments)
            ]
        )
        for edges in automata
    ]
    # The edge count is proportional to the length of a language's training text.
    log_sizes = np.log([len(edges.sources) for edges in automata])
    return np.array(counts) * (log_sizes / log_sizes.max())[:, None]
