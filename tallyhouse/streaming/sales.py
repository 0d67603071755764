"""Streaming jobs for daily sales, order line matching and pending purchase orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import as_double
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.merges import increment_totals, cached, filter_new_keys
from tallyhouse.operators.versions import get_latest_records
from tallyhouse.sales.lines import discount_amount, with_subcategory
from tallyhouse.sales.statuses import PENDING
from tallyhouse.sources.store import Store, StoredTable, id_range_partition
from tallyhouse.streaming.job import StreamJob

DAILY_SALES = StoredTable(
    name="daily_sales",
    schema="day date, name string, qty_item bigint, total_sales decimal(38,4), total_cost decimal(38,8)",
    key=("day", "name"),
    partition_by="year(day)",
)

_LINE_COLUMNS = [
    "salesorderdetailid",
    "salesorderid",
    "productid",
    "orderqty",
    "modifieddate",
]
_HEADER_COLUMNS = ["salesorderid", "customerid", "territoryid", "status"]

HEADERS = StoredTable(
    name="headers",
    schema="salesorderid bigint, customerid bigint, territoryid bigint, status bigint",
    key=("salesorderid",),
    partition_by=id_range_partition("salesorderid"),
)

UNMATCHED_LINES = StoredTable(
    name="waiting_lines",
    schema="salesorderdetailid bigint, salesorderid bigint, productid bigint, orderqty bigint,"
    " modifieddate timestamp_ntz",
    key=("salesorderdetailid",),
    partition_by=HEADERS.partition_by,
)

MATCHED_LINES = StoredTable(
    name="matched_lines",
    schema=f"{UNMATCHED_LINES.schema}, customerid bigint, territoryid bigint, status bigint",
    key=("salesorderdetailid",),
    partition_by=HEADERS.partition_by,
)

REVISIONS = StoredTable(
    name="revisions",
    schema="purchaseorderid bigint, revisionnumber bigint, vendorid bigint, status bigint, totaldue decimal(18,4)",
    key=("purchaseorderid", "revisionnumber"),
    partition_by=id_range_partition("purchaseorderid"),
)

VENDOR_BACKLOG = StoredTable(
    name="vendor_backlog",
    schema="vendorid bigint, order_cnt bigint, priced_cnt bigint, value decimal(38,4)",
    key=("vendorid",),
    partition_by=id_range_partition("coalesce(vendorid, 0)"),
)


def subcategory_sales_job(
    product: DataFrame, subcategory: DataFrame, special_offer: DataFrame
) -> StreamJob:
    """Build a job that sums units, sales and discount cost by day and subcategory name. Lines are not deduplicated."""

    def merge(store: Store, lines: DataFrame) -> None:
        lines = lines.withColumn("day", F.to_date("modifieddate"))
        deltas = (
            with_subcategory(lines, product, subcategory)
            .join(special_offer, "specialofferid", "left")
            .withColumns(
                {
                    "qty_item": "orderqty",
                    "total_sales": "linetotal",
                    "total_cost": discount_amount(),
                }
            )
        )
        increment_totals(store, DAILY_SALES, deltas, DAILY_SALES.partitions_of(lines))

    def read_result(store: Store) -> DataFrame:
        return store.read(DAILY_SALES).withColumns(
            {name: as_double(name) for name in ("total_sales", "total_cost")}
        )

    columns = [
        "productid",
        "specialofferid",
        "orderqty",
        "unitprice",
        "linetotal",
        "modifieddate",
    ]
    return StreamJob({"order_detail": columns}, merge, read_result)


def lines_and_headers(order_detail: DataFrame, order_header: DataFrame) -> DataFrame:
    """Union both streams with an ``is_header`` flag, so that each micro-batch processes them together."""
    lines = order_detail.select(*_LINE_COLUMNS, F.lit(False).alias("is_header"))
    headers = order_header.select(*_HEADER_COLUMNS, F.lit(True).alias("is_header"))
    return lines.unionByName(headers, allowMissingColumns=True)


def match_lines(store: Store, arrivals: DataFrame) -> None:
    """Join new and previously unmatched lines to their headers. Lines without a header are buffered indefinitely.

    Only orders in the current batch can produce new matches, so no other stored headers or matches are shuffled.
    """
    partitions = HEADERS.partitions_of(arrivals)
    order_ids = arrivals.select("salesorderid").distinct()
    # Literal bounds allow predicate pushdown, so Parquet statistics can skip most of a partition.
    in_id_range = F.col("salesorderid").between(
        *arrivals.agg(F.min("salesorderid"), F.max("salesorderid")).first()
    )

    batch_headers = arrivals.filter("is_header").select(_HEADER_COLUMNS)
    store.append(
        HEADERS,
        filter_new_keys(
            batch_headers,
            store.read(HEADERS, partitions).filter(in_id_range),
            HEADERS.key,
        ),
    )

    unmatched_lines = store.read(UNMATCHED_LINES, partitions)
    lines = (
        arrivals.filter(~F.col("is_header"))
        .select(_LINE_COLUMNS)
        .union(unmatched_lines)
        .distinct()
    )
    stored_headers = (
        store.read(HEADERS, partitions)
        .filter(in_id_range)
        .join(order_ids, "salesorderid", "left_semi")
    )
    with cached(
        skew_aware_join(
            lines,
            stored_headers.withColumn("found", F.lit(True)),
            "salesorderid",
            "left",
        )
    ) as joined_df:
        existing_matches = store.read(MATCHED_LINES, partitions).filter(in_id_range)
        store.append(
            MATCHED_LINES,
            filter_new_keys(
                joined_df.filter("found"), existing_matches, MATCHED_LINES.key
            ),
        )
        store.replace(
            UNMATCHED_LINES, partitions, joined_df.filter(F.col("found").isNull())
        )


LINE_MATCH_JOB = StreamJob(
    inputs={"order_detail": _LINE_COLUMNS, "order_header": _HEADER_COLUMNS},
    prepare=lines_and_headers,
    merge=match_lines,
    result=lambda store: store.read(MATCHED_LINES),
)


def merge_purchase_revisions(store: Store, revisions: DataFrame) -> None:
    """Update each order to its latest revision and apply the resulting deltas to the vendor totals.

    The revisions table is append-only, so write volume is proportional to batch size.
    """
    stored_revisions = store.read(REVISIONS, REVISIONS.partitions_of(revisions))
    new_revisions, _ = store.append(REVISIONS, _get_latest_revisions(revisions))
    prior_revisions = stored_revisions.join(
        new_revisions, "purchaseorderid", "left_semi"
    )
    with cached(
        _compute_backlog_delta(prior_revisions, -1).union(
            _compute_backlog_delta(prior_revisions.union(new_revisions), +1)
        )
    ) as deltas:
        increment_totals(
            store,
            VENDOR_BACKLOG,
            deltas,
            VENDOR_BACKLOG.partitions_of(deltas),
            keep=F.col("order_cnt") > 0,
        )


def _get_latest_revisions(revisions: DataFrame) -> DataFrame:
    return get_latest_records(revisions, ["purchaseorderid"], "revisionnumber")


def _compute_backlog_delta(revisions: DataFrame, sign: int) -> DataFrame:
    """Return the pending orders' contribution to each vendor's totals, or its retraction if ``sign`` is negative."""
    pending_orders = _get_latest_revisions(revisions).filter(F.col("status") == PENDING)
    aggregates = {
        "order_cnt": F.count("*"),
        "priced_cnt": F.count("totaldue"),
        "value": F.sum("totaldue"),
    }
    return pending_orders.groupBy("vendorid").agg(
        *((sign * expr).alias(name) for name, expr in aggregates.items())
    )


def vendor_backlog(store: Store) -> DataFrame:
    """Return the count and value of pending orders per vendor. The value is null if no order has an amount."""
    value = F.when(F.col("priced_cnt") > 0, as_double("value"))
    return store.read(VENDOR_BACKLOG).select(
        "vendorid", "order_cnt", value.alias("value")
    )


PENDING_PURCHASES_JOB = StreamJob(
    inputs={
        "purchase_order": [
            "purchaseorderid",
            "revisionnumber",
            "vendorid",
            "status",
            "totaldue",
        ]
    },
    merge=merge_purchase_revisions,
    result=vendor_backlog,
)
