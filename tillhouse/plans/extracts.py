"""Incremental extraction of the rows that changed in a time window.

An order-item pair counts as changed if either row was modified in the window. A join with an OR condition
would shuffle both tables in full and fan out across row versions. Instead, the window filter is pushed down
to one key scan per table to find the affected order IDs. Their ranges are pushed down to a single full-row
scan, and a bitmap of the IDs filters out the remaining history before any shuffle. Each side is then joined
to the other side aggregated to one row per join key.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    bool_or,
    col,
    collect_set,
    explode,
    isnotnull,
)

from tillhouse.operators.joins import KeyFilter, skew_join, look_up, prefilter_by_keys
from tillhouse.operators.ranges import TimeSlices, TimeWindow
from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import RawTables
from tillhouse.sources.storage import checkpointed


def touched_order_ids(
    orders: DataFrame, items: DataFrame, window: TimeWindow
) -> DataFrame:
    """Return the ``order_id`` of every order and item row modified in the window, including duplicates."""
    return (
        items.filter(window.contains())
        .select("order_id")
        .union(orders.filter(window.contains()).select("id"))
    )


def _checkpoint_touched_order_ids(
    orders: DataFrame, items: DataFrame, window: TimeWindow
) -> DataFrame:
    return checkpointed(touched_order_ids(orders, items, window))


def _candidates(
    orders: DataFrame, items: DataFrame, window: TimeWindow
) -> tuple[DataFrame, DataFrame]:
    order_id_filter = KeyFilter(
        _checkpoint_touched_order_ids(orders, items, window), "order_id"
    )
    return order_id_filter.narrow(orders, "id"), order_id_filter.narrow(
        items, "order_id"
    )


def _materialize_candidates(
    orders: DataFrame, items: DataFrame, window: TimeWindow
) -> tuple[DataFrame, ...]:
    checkpoint_tasks = {
        index: partial(checkpointed, df)
        for index, df in enumerate(_candidates(orders, items, window))
    }
    return tuple(run_concurrently(orders.sparkSession, checkpoint_tasks).values())


def _filter_changed_pairs(
    left_df: DataFrame,
    left_key: str,
    right_df: DataFrame,
    right_key: str,
    window: TimeWindow,
) -> DataFrame:
    change_flags_df = right_df.groupBy(right_key).agg(
        bool_or(window.contains()).alias("partner_changed")
    )
    joined_df = skew_join(left_df, left_key, change_flags_df, right_key)
    return (
        joined_df.filter(window.contains() | col("partner_changed"))
        .select(*left_df.columns)
        .distinct()
    )


def _filter_changed_pairs_by_slice(
    left_df: DataFrame,
    left_key: str,
    right_df: DataFrame,
    right_key: str,
    slices: TimeSlices,
) -> DataFrame:
    # The set collected per key stays small because it is bounded by the number of slices.
    changed_slices_df = right_df.groupBy(right_key).agg(
        collect_set(slices.number_of()).alias("partner_slices")
    )
    slice_no = explode(array_append("partner_slices", slices.number_of()))
    joined_df = skew_join(left_df, left_key, changed_slices_df, right_key).select(
        slice_no.alias("slice_no"), *left_df.columns
    )
    return joined_df.filter(isnotnull("slice_no")).distinct()


def changed_items(orders: DataFrame, items: DataFrame, window: TimeWindow) -> DataFrame:
    """Return distinct item rows that have an order, where the item row or any version of the order changed."""
    orders, items = _candidates(orders, items, window)
    return _filter_changed_pairs(items, "order_id", orders, "id", window)


def changed_orders(
    orders: DataFrame, items: DataFrame, window: TimeWindow
) -> DataFrame:
    """Return distinct order rows that have items, where the order row or any of its items changed."""
    orders, items = _candidates(orders, items, window)
    return _filter_changed_pairs(orders, "id", items, "order_id", window)


def changed_items_by_slice(
    orders: DataFrame, items: DataFrame, slices: TimeSlices
) -> DataFrame:
    """Compute ``changed_items`` for every slice in one scan, with ``slice_no`` as the first column."""
    orders, items = _candidates(orders, items, slices.window)
    return _filter_changed_pairs_by_slice(items, "order_id", orders, "id", slices)


def changed_orders_by_slice(
    orders: DataFrame, items: DataFrame, slices: TimeSlices
) -> DataFrame:
    """Compute ``changed_orders`` for every slice in one scan, with ``slice_no`` as the first column."""
    orders, items = _candidates(orders, items, slices.window)
    return _filter_changed_pairs_by_slice(orders, "id", items, "order_id", slices)


def changed_pairs(
    orders: DataFrame, items: DataFrame, window: TimeWindow
) -> tuple[DataFrame, DataFrame]:
    """Compute ``changed_orders`` and ``changed_items`` from shared scans."""
    orders, items = _materialize_candidates(orders, items, window)
    return (
        _filter_changed_pairs(orders, "id", items, "order_id", window),
        _filter_changed_pairs(items, "order_id", orders, "id", window),
    )


def changed_pairs_by_slice(
    orders: DataFrame, items: DataFrame, slices: TimeSlices
) -> tuple[DataFrame, DataFrame]:
    """Compute ``changed_orders_by_slice`` and ``changed_items_by_slice`` from shared scans."""
    orders, items = _materialize_candidates(orders, items, slices.window)
    return (
        _filter_changed_pairs_by_slice(orders, "id", items, "order_id", slices),
        _filter_changed_pairs_by_slice(items, "order_id", orders, "id", slices),
    )


def narrowed_to(raw: RawTables, window: TimeWindow) -> RawTables:
    """Filter out most order and item history, preserving the changed pairs for any subrange of the window."""
    return RawTables(
        raw.customers, *_materialize_candidates(raw.orders, raw.items, window)
    )


def touched_order_items(
    orders: DataFrame, items: DataFrame, window: TimeWindow
) -> DataFrame:
    """Return all item rows of the affected orders, including unchanged items and duplicates."""
    return look_up(
        items,
        "order_id",
        _checkpoint_touched_order_ids(orders, items, window),
        "order_id",
    )


def touched_orders(
    orders: DataFrame, items: DataFrame, window: TimeWindow
) -> DataFrame:
    """Return every version of each affected order, whether or not it has items."""
    return look_up(
        orders, "id", _checkpoint_touched_order_ids(orders, items, window), "order_id"
    )


def customers_for_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the customer rows for ``orders``. Customers have no timestamp, so changes are inferred from orders."""
    return look_up(
        customers,
        "id",
        checkpointed(orders.select("customer_id").distinct()),
        "customer_id",
    )


def customers_by_slice(customers: DataFrame, sliced_orders: DataFrame) -> DataFrame:
    """Return the distinct customer rows for each slice's orders, with ``slice_no`` as the first column."""
    customer_ids_df = sliced_orders.select("slice_no", "customer_id").distinct()
    candidates_df = prefilter_by_keys(customers, "id", sliced_orders, "customer_id")
    return (
        skew_join(candidates_df, "id", customer_ids_df, "customer_id")
        .select("slice_no", *customers.columns)
        .distinct()
    )
