"""Load the warehouse while enforcing its key and NOT NULL constraints.

Unlike a database, Parquet tables do not enforce constraints. Each row is therefore validated
before it is written, and is either stored or quarantined with the first rule it violates.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.operators import cleaning
from tillbook.operators.joins import skew_aware_join
from tillbook.operators.shaping import with_date
from tillbook.plans.history import reset_history
from tillbook.sinks.warehouse import ORDERS_CLEAN, REFUNDS, TableSpec, Warehouse
from tillbook.storage.scratch import scratch_scope, stage

log = logging.getLogger(__name__)

# Each rejected row is stored in full, in a struct column named after its target table.
QUARANTINE = TableSpec(
    "quarantine",
    schemas.struct(
        table_name=schemas.TEXT,
        rule=schemas.TEXT,
        orders_clean=schemas.ORDERS_CLEAN,
        refunds=schemas.struct(schemas.REFUNDS, delivered_time=schemas.TEXT),
    ),
)


def validate_orders(orders: DataFrame) -> DataFrame:
    """Add a ``rule`` column with the first rule each clean order violates, or null if valid."""
    rule = F.when(F.isnull("order_id"), "null_order_id").when(
        F.isnull("channel"), "null_channel"
    )
    return orders.withColumn("rule", rule)


def validate_refunds(refunds: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Add a ``rule`` column with the first rule each refund violates, or null if valid.

    Among otherwise valid rows sharing a ``refund_id``, only the smallest absolute amount passes, as
    in the duplicate refunds report. Equal amounts are ranked by earliest time, then other columns.
    """
    order_ids = stored_orders.select("order_id", F.lit(True).alias("has_order"))
    rule = (
        F.when(F.isnull("order_id"), "null_order_id")
        .when(F.isnull("amount"), "null_amount")
        .when(F.isnull("has_order"), "no_stored_order")
    )
    # Materialize so that the generated IDs that distinguish identical rows stay stable.
    validated = stage(
        skew_aware_join(refunds, order_ids, ["order_id"], "left").withColumns(
            {"rule": rule, "row": F.monotonically_increasing_id()}
        )
    )
    sort_key = F.struct(
        F.abs("amount"),
        "amount",
        F.isnull("created_at"),
        "created_at",
        "order_id",
        "reason",
        "row",
    )
    valid_refunds = validated.filter("rule IS NULL")
    retained_row_ids = valid_refunds.groupBy("refund_id").agg(
        F.min(sort_key)["row"].alias("real_row")
    )
    duplicate_rule = F.when(F.col("row") != F.col("real_row"), "duplicate_refund_id")
    return (
        skew_aware_join(
            validated, retained_row_ids, ["refund_id"], "left", nulls_match=True
        )
        .withColumn("rule", F.coalesce("rule", duplicate_rule))
        .drop("has_order", "row", "real_row")
    )


def load_with_constraints(
    raw_orders: DataFrame,
    customers: DataFrame,
    refunds: DataFrame,
    warehouse: Warehouse,
) -> dict[tuple[str, str], int]:
    """Overwrite ``orders_clean``, ``refunds`` and ``quarantine`` in a single load.

    Returns row counts by table and outcome, where the outcome is 'stored' or the violated rule.
    """
    with scratch_scope(warehouse.spark):
        clean_orders = cleaning.apply_dedup_policy(
            cleaning.with_totals_and_validity(raw_orders), customers
        )
        validated_orders = stage(validate_orders(with_date(clean_orders)))
        dated_refunds = with_date(
            refunds.withColumn("delivered_time", F.col("created_at").cast("string"))
        )
        validated_refunds = stage(
            validate_refunds(dated_refunds, validated_orders.filter("rule IS NULL"))
        )

        counts, rejected = {}, []
        with warehouse.loading():
            reset_history(warehouse, possible=False)
            for spec, df in (
                (ORDERS_CLEAN, validated_orders),
                (REFUNDS, validated_refunds),
            ):
                table = warehouse.table(spec)
                counts[spec.name, "stored"] = table.replace_all(
                    df.filter("rule IS NULL")
                )
                record = F.struct(*QUARANTINE.schema[spec.name].dataType.names).alias(
                    spec.name
                )
                table_name = F.lit(spec.name).alias("table_name")
                rejected.append(
                    df.filter("rule IS NOT NULL").select(table_name, "rule", record)
                )
            quarantine = warehouse.table(QUARANTINE)
            quarantine.replace(
                rejected[0].unionByName(rejected[1], allowMissingColumns=True)
            )

    violation_counts = quarantine.read().groupBy("table_name", "rule").count().collect()
    counts |= {(name, rule): count for name, rule, count in violation_counts}
    log.info("Rows by table and outcome: %s", counts)
    return counts
