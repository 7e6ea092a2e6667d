"""Read CSV files of any size in parallel input splits, even if they contain multiline fields.

A task cannot know whether its split starts inside a quoted field, so it computes the quote state
at the end of each line for both cases. One summary row per split then resolves the actual start
state, and only the lines spanned by a quoted field are reassembled.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.operators.joins import skew_aware_join
from tillbook.sources.csv_grammar import (
    can_close_quote,
    ends_inside_quotes,
    split_fields,
)
from tillbook.sources.files import read_in_batches, relative_path
from tillbook.storage.filesystem import Folder
from tillbook.storage.scratch import stage

_FILE = ["src_file"]
_SPLIT = ["src_file", "split"]
_IS_PART = "continues OR continued"


def scan_records(
    spark: SparkSession, location: str, names: str
) -> tuple[DataFrame, DataFrame]:
    """Read raw CSV records from the files under ``location`` that match the glob ``names``.

    Returns header fields as (``src_file``, ``header``) and data as (``src_file``, ``record``).
    """
    folder = Folder(spark, location).require()
    raw_lines = read_in_batches(spark, folder, partial(_lines, spark, folder, names))
    lines = _with_continuation_flags(raw_lines)
    merged = stage(_merge_continuations(lines.filter(_IS_PART), _SPLIT))
    # At most two partial records remain per split, so one task can merge those of a whole file.
    complete = [df.filter(f"NOT ({_IS_PART})") for df in (lines, merged)]
    combined = (
        complete[0]
        .unionByName(complete[1])
        .unionByName(_merge_continuations(merged.filter(_IS_PART), _FILE))
    )

    record = F.regexp_replace("text", r"\r\z", "").alias("record")
    records = combined.filter(~F.col("text").isin("", "\r")).select(
        *_FILE, "place", record
    )
    headers = stage(
        records.groupBy(_FILE).agg(F.min(F.struct("place", "record")).alias("first"))
    )
    joined = skew_aware_join(
        records, headers.select(*_FILE, F.col("first.place").alias("top")), _FILE
    )
    return (
        headers.select(*_FILE, split_fields(F.col("first.record")).alias("header")),
        joined.filter("place > top").select(*_FILE, "record"),
    )


def _lines(
    spark: SparkSession, folder: Folder, names: str, locations: list[str]
) -> DataFrame:
    """Read each line with its position and its ending quote state for both start states."""
    scan = spark.read.text(
        locations, lineSep="\n", pathGlobFilter=names, recursiveFileLookup=True
    )
    split_offset = F.col("_metadata.file_block_start").alias("split")
    text = F.col("value")
    return scan.select(
        relative_path(folder).alias("src_file"),
        split_offset,
        F.struct(split_offset, F.monotonically_increasing_id().alias("line")).alias(
            "place"
        ),
        text.alias("text"),
        ends_inside_quotes(text, starts_quoted=False).alias("if_plain"),
        ends_inside_quotes(text, starts_quoted=True).alias("if_quoted"),
    )


def _with_continuation_flags(lines: DataFrame) -> DataFrame:
    """Flag whether each line ``continues`` the previous one and is ``continued`` by the next."""
    lines = stage(_accumulate_quote_state(lines, _SPLIT))
    split_summaries = lines.groupBy(_SPLIT).agg(
        F.max("place").alias("place"),
        *(
            F.max_by(name, "place.line").alias(name)
            for name in ("if_plain", "if_quoted")
        ),
        F.max(F.when(can_close_quote(F.col("text")), F.col("place"))).alias(
            "last_quote"
        ),
    )
    split_states = _accumulate_quote_state(split_summaries, _FILE).select(
        *_SPLIT,
        F.col("before_if_plain").alias("starts_quoted"),
        F.max("last_quote").over(Window.partitionBy(_FILE)).alias("last_quote"),
    )

    def resolve_quote_state(prefix: str) -> Column:
        return F.expr(f"if(starts_quoted, {prefix}if_quoted, {prefix}if_plain)")

    # Treat a quote that is never closed as a literal character.
    return skew_aware_join(lines, stage(split_states), _SPLIT).select(
        *_SPLIT,
        "place",
        "text",
        (resolve_quote_state("before_") & F.expr("place <= last_quote")).alias(
            "continues"
        ),
        (resolve_quote_state("") & F.expr("place < last_quote")).alias("continued"),
    )


def _accumulate_quote_state(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """Make ``if_plain`` and ``if_quoted`` cumulative from the start of each group.

    Each row preserves, toggles or resets the quote state. The state after a row is therefore the
    value of the latest reset, inverted once for each toggle since. The ``before_`` columns hold
    the corresponding state at the start of the row.
    """
    window = _ordered_window(group_cols)
    flipped = F.count_if(F.expr("if_plain AND NOT if_quoted")).over(window) % 2 == 1
    reset = F.when(F.expr("if_plain = if_quoted"), F.expr("if_plain <> flipped"))
    rows = rows.withColumn("flipped", flipped).withColumn(
        "base", F.last(reset, True).over(window)
    )
    initial = {"if_plain": False, "if_quoted": True}
    after = {
        name: F.expr(f"coalesce(base, {state}) <> flipped")
        for name, state in initial.items()
    }
    before = {
        f"before_{name}": F.lag(name, 1, initial[name]).over(window) for name in initial
    }
    return rows.withColumns(after).withColumns(before).drop("flipped", "base")


def _merge_continuations(parts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Concatenate each partial record with its continuations within the same group."""
    sorted_parts = F.sort_array(F.collect_list(F.struct("place", "text")))
    return (
        parts.withColumn(
            "record", F.count_if(~F.col("continues")).over(_ordered_window(group_cols))
        )
        .groupBy(*group_cols, "record")
        .agg(
            F.min("place").alias("place"),
            F.array_join(sorted_parts["text"], "\n").alias("text"),
            F.bool_and("continues").alias("continues"),
            F.bool_and("continued").alias("continued"),
        )
        .withColumn("split", F.col("place.split"))
        .drop("record")
    )


def _ordered_window(partition_cols: list[str]) -> WindowSpec:
    return Window.partitionBy(partition_cols).orderBy("place")
