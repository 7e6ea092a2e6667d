"""Parse order files, each containing a single JSON array of order documents.

Spark's JSON reader does not expose a document's position in its file, which deduplication needs to
find the first occurrence, and it rejects a whole document on a single type mismatch. Files are
therefore parsed once into variant values and then cast field by field.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillbook.functions.orders import is_paid, rejected_item_count
from tillbook.functions.text import parse_decimal, parse_integer
from tillbook.schemas import (
    ARRIVAL_ORDER,
    INT,
    ITEM,
    ORDER_HEADER,
    PRICE,
    RAW_ORDERS,
    TEXT,
    struct,
)
from tillbook.session import session_setting
from tillbook.sources.files import FileKind
from tillbook.storage.scratch import stage

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DOCUMENT_AS_TEXT = struct(
    ORDER_HEADER, items=ArrayType(struct(**dict.fromkeys(ITEM.names, TEXT)))
)


def transform_order_elements(
    files: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Eagerly parse the order files, apply ``transform`` to their elements and stage the result.

    ``transform`` receives one (src_file, readable, src_pos, element) row per element. A file is
    readable if it is exactly one valid JSON array. An unreadable file or empty array yields one row
    with a null element. One task explodes each file, then the elements are rebalanced across tasks.
    """
    # With this setting a duplicate key keeps its last value; without it the file is unreadable.
    with session_setting(
        files.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    ):
        return stage(transform(_explode_json_arrays(files).hint("rebalance")))


def _explode_json_arrays(files: DataFrame) -> DataFrame:
    # The parser ignores anything after the first value. To detect trailing content, append a
    # checksum as a sentinel, which is only reached if it directly follows the array.
    checksum = F.hash("content")
    wrapped_json = F.concat(
        F.lit("["), "content", F.lit(",["), checksum.cast(TEXT), F.lit("]]")
    )
    parsed_df = files.filter(FileKind.ORDERS.matches()).select(
        F.col("path").alias("src_file"),
        checksum.alias("checksum"),
        F.from_json(wrapped_json, "array<array<variant>>", _STRICT_JSON).alias("parts"),
    )
    sentinel = F.try_variant_get(F.get(F.get("parts", 1), 0), "$", "int")
    elements = F.when(sentinel == F.col("checksum"), F.get("parts", 0))
    return (
        parsed_df.select(
            "src_file", elements.isNotNull().alias("readable"), elements.alias("all")
        )
        .select(
            "src_file", "readable", F.posexplode_outer("all").alias("index", "element")
        )
        .withColumn("src_pos", F.col("index").cast("bigint") + 1)
        .drop("index")
    )


def parse_order_files(files: DataFrame) -> DataFrame:
    """Parse each array element as an order; ``is_document`` flags those that are order documents.

    Quantities and prices may be quoted. Unparseable values become null.
    """
    return transform_order_elements(files, _parse_order_elements)


def _parse_order_elements(elements: DataFrame) -> DataFrame:
    document = F.try_variant_get("element", "$", _DOCUMENT_AS_TEXT.simpleString())
    return elements.withColumn("document", document).select(
        *ARRIVAL_ORDER,
        "readable",
        F.isnotnull("document").alias("is_document"),
        *(f"document.{name}" for name in ORDER_HEADER.names),
        F.transform("document.items", _parse_item).alias("items"),
    )


def documents(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed elements that are order documents, in the raw orders schema."""
    return parsed_df.filter("is_document").select(*RAW_ORDERS.names)


def unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return the ``path`` of each order file that is not a single valid JSON array."""
    return parsed_df.filter("NOT readable").select(F.col("src_file").alias("path"))


def summarize_order_files(parsed_df: DataFrame) -> DataFrame:
    """Count each file's documents, paid documents, and rejected items in paid documents."""
    return parsed_df.groupBy(F.col("src_file").alias("path"), "readable").agg(
        F.count_if("is_document").alias("documents"),
        F.count_if(is_paid()).alias("paid_documents"),
        F.sum(F.when(is_paid(), rejected_item_count()).otherwise(0)).alias(
            "rejected_items"
        ),
    )


def flatten_documents(raw_orders: DataFrame) -> DataFrame:
    """Explode items into rows numbered from 1. An order without items yields one row numbered 0."""
    items = raw_orders.select("*", F.posexplode_outer("items").alias("index", "item"))
    position = F.coalesce(F.col("index") + 1, F.lit(0))
    return items.select(
        *ARRIVAL_ORDER, position.alias("item_pos"), *ORDER_HEADER.names, "item.*"
    )


def _parse_item(item: Column) -> Column:
    return F.struct(
        item.sku.alias("sku"),
        parse_integer(item.qty, INT).alias("qty"),
        parse_decimal(item.unit_price, PRICE, exponent=True).alias("unit_price"),
    )
