"""Profile input files before loading: schema inference and data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import narrowest_type, parse_as
from tillbook.schemas import CSV_COLUMNS, ITEM, ORDER_HEADER, TEXT, struct
from tillbook.sources.csv_files import parse_csv_files, split_header_and_records
from tillbook.sources.csv_grammar import split_fields
from tillbook.sources.files import FileKind, file_name, folder_name, is_csv_file
from tillbook.sources.order_files import transform_order_elements
from tillbook.storage.scratch import stage

_JSON_OBJECT_TYPE = "map<string,variant>"
_JSON_TYPE_BY_FIRST_CHARACTER = {
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "[": "array",
    "{": "object",
}


def infer_csv_schemas(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column of each customer or refund file."""
    values = (
        split_header_and_records(files.filter(is_csv_file()))
        .select("path", "header", F.explode_outer("records").alias("record"))
        .withColumn("fields", split_fields(F.col("record")))
        .select(
            "path", "fields", F.posexplode_outer("header").alias("index", "column_name")
        )
        .dropna(subset="index")
        .withColumn("value", F.nullif(F.get("fields", "index"), F.lit("")))
    )
    value = F.col("value")
    return values.groupBy(
        "path", (F.col("index") + 1).alias("position"), "column_name"
    ).agg(
        narrowest_type(value).alias("inferred_type"),
        F.count(value).alias("filled"),
    )


def unreadable_csv_values(files: DataFrame) -> DataFrame:
    """Return values that parse to null, per file and column, with their count in ``records``."""
    typed_fields = [field for field in CSV_COLUMNS if field.dataType != TEXT]
    raw_records = parse_csv_files(
        files.filter(is_csv_file()), struct(**{f.name: TEXT for f in typed_fields})
    )
    values = raw_records.unpivot(
        "src_file", [field.name for field in typed_fields], "column_name", "value"
    )
    parse_failure_conditions = [
        F.when(
            F.col("column_name") == f.name,
            parse_as(F.col("value"), f.dataType).isNull(),
        )
        for f in typed_fields
    ]
    return (
        stage(values)
        .filter(F.isnotnull("value") & F.coalesce(*parse_failure_conditions))
        .groupBy(F.col("src_file").alias("path"), "column_name", "value")
        .agg(F.count("*").alias("records"))
    )


def infer_order_schema(files: DataFrame) -> DataFrame:
    """Infer the fields and JSON types of orders and items, flagging those the schema declares."""
    return transform_order_elements(files, _extract_field_types)


def _extract_field_types(elements: DataFrame) -> DataFrame:
    order = F.try_variant_get("element", "$", _JSON_OBJECT_TYPE)
    items = F.try_variant_get("element", "$.items", f"array<{_JSON_OBJECT_TYPE}>")
    objects = F.concat(F.array(order), F.coalesce(items, F.array()))
    level = F.when(F.col("index") == 0, "order").otherwise("item")
    field = F.col("field")
    is_declared = F.when(F.col("level") == "item", field.isin(ITEM.names)).otherwise(
        field.isin(*ORDER_HEADER.names, "items")
    )
    return (
        elements.select("src_file", F.posexplode(objects).alias("index", "object"))
        .select(
            "src_file",
            level.alias("level"),
            F.explode("object").alias("field", "value"),
        )
        .groupBy("level", "field", _infer_json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("src_file").alias("files"),
        )
        .withColumn("declared", is_declared)
    )


def audit_input_folders(files: DataFrame) -> DataFrame:
    """Report each folder's present and missing files, and whether it is ``ready`` to load."""
    is_order_file = FileKind.ORDERS.matches()
    expected_order_file_count = (
        files.filter(is_order_file).agg(F.count_distinct(file_name())).scalar()
    )
    file_stats = files.groupBy(folder_name().alias("folder")).agg(
        F.bool_or(FileKind.CUSTOMERS.matches()).alias("has_customers"),
        F.bool_or(FileKind.REFUNDS.matches()).alias("has_refunds"),
        F.count_if(is_order_file).alias("order_files"),
        F.count_if(~is_order_file & ~is_csv_file()).alias("other_files"),
        F.count_distinct(F.when(is_order_file, file_name())).alias("order_names"),
    )

    content_stats = transform_order_elements(files, _summarize_folder_contents)
    audit_columns = {
        "missing_order_files": expected_order_file_count - F.col("order_names"),
        "ready": F.expr(
            "has_customers AND has_refunds AND unreadable_files = 0 AND documents > 0"
        ),
    }
    folder_stats = file_stats.join(content_stats, "folder", "left").fillna(0)
    return folder_stats.withColumns(audit_columns).drop("order_names")


def _summarize_folder_contents(elements: DataFrame) -> DataFrame:
    is_document = F.try_variant_get(
        "element", "$", "struct<order_id:string>"
    ).isNotNull()
    return (
        elements.groupBy(F.col("src_file").alias("path"), "readable")
        .agg(F.count_if(is_document).alias("documents"))
        .groupBy(folder_name().alias("folder"))
        .agg(
            F.count_if(~F.col("readable")).alias("unreadable_files"),
            F.count_if(F.col("readable") & (F.col("documents") == 0)).alias(
                "empty_files"
            ),
            F.sum("documents").alias("documents"),
        )
    )


def _infer_json_type(value: Column) -> Column:
    map_literals = (
        F.lit(text) for pair in _JSON_TYPE_BY_FIRST_CHARACTER.items() for text in pair
    )
    json_type = F.try_element_at(
        F.create_map(*map_literals), F.substring(F.to_json(value), 1, 1)
    )
    return F.coalesce(json_type, F.lit("number"))
