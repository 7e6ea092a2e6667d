"""Synthetic texts for the corpus operator tests. Some are intentionally malformed."""

import random
from itertools import accumulate, product

from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "en": "th er an ing ed st wh ou ly the".split(),
    "de": "sch ei ung keit ver zu ß ü ach en".split(),
    "fr": "é è eau oi que ment ç elle aux en".split(),
    "es": "ción ñ ado ue os ll rr ez í que".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "a",
    "two words",
    "  leading and trailing  ",
    "wide" + " " * 40 + "gap\n \n\r\nnext \t line",
    "the marker ▁ itself▁ ▁▁twice▁",
    "no\u00a0break \u2003 em\u3000 wide\x85 next\x1c \x0b\x0c",
    "ÀÉÎ İstanbul ΟΔΟΣ ǅ e\u0301 \u0301",
    "日本語のテキストには空白がない😀😀 🏳️‍🌈",
    "\x00nul\x00 \ufffd \ufeff <s> </s> <unk> <|endoftext|> <0x41>",
    "it's 12,345.67 #*$%&|<>",
    "x" * 20_000,
]

text_strategy = st.text(alphabet="abAé  \n\r\t▁\u00a0.^1'日😀", max_size=30)

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """
    key fact content label draw rank score predicted kept depleted base_failed n_words host line
    position chars block rows layout shard ids n_tokens n_bytes fingerprint component_id first rate
    copies word bucket domain lang_pred features row query path rule verdict _key _KEY_ _fact _copy
    _own0 _right__key
""".split()


def generate_text(seed, n_words: int, lang: str = "en") -> str:
    """Generate text in a synthetic language with a Zipf-like word distribution."""
    vocabulary = [
        "".join(parts)
        for n in (1, 2, 3)
        for parts in product(SYLLABLES[lang], repeat=n)
    ]
    cum_weights = list(accumulate(1 / rank for rank in range(3, len(vocabulary) + 3)))
    return " ".join(
        random.Random(f"{seed} {lang}").choices(
            vocabulary, cum_weights=cum_weights, k=n_words
        )
    )


def generate_low_quality_text(seed: int, lang: str = "en") -> str:
    """Generate text corrupted in one of four ways, selected by ``seed``."""
    words = generate_text(seed, 60, lang).split()
    corrupted_variants = [
        [word.upper() + "!!" for word in words],
        [word + "#$%"[i % 3] * 3 for i, word in enumerate(words)],
        [word for word in words[:12] for _ in range(5)],
        [f"{word} |" for word in words],
    ]
    return " ".join(corrupted_variants[seed % 4])


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with edge-case and very long texts, duplicate rows and ids, and null ids."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 40) for seed in range(8)),
        generate_text("long", 60_000),
    ]
    duplicate_row = (-5, generate_text("repeated", 30))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (-5, "other"),
        (None, "no id"),
        (None, None),
    ]


def make_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text, lang, source) tuples. Omitted trailing fields are null."""
    return make_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df):
    extra_columns = [
        name
        for name in (*CONFLICTING_COLUMNS, "odd name.with`dot")
        if name not in df.columns
    ]
    return df.select("*", *(F.lit("own").alias(name) for name in extra_columns))
