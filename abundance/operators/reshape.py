"""Reshaping: community matrices (long to wide and back), missing-value fills,
lookup transposition and ordered row numbering."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from abundance.session import shared_dir

NA_NAME = "NA"


def column_name(value) -> str:
    """Matrix column name of a taxon code; a missing code becomes ``NA``."""
    return NA_NAME if value is None else str(value)


def plain_code(name: str) -> str:
    """The code that a column stands for, without the number of a repeated listing."""
    return re.sub(r"_[0-9]+$", "", name)


def pivot_values(long: DataFrame, names_from: str, order_by: Sequence[Column] | None = None,
                 max_columns: int | None = None) -> list:
    """The distinct values of ``names_from`` in column order.

    By default codes are ordered as text with the missing code last.  Only
    the code list reaches the driver, never fact rows.  More than
    ``max_columns`` values are an error, if that is given.
    """
    distinct = long.select(names_from).distinct()
    order = order_by or [F.col(names_from).asc_nulls_last()]
    rows = distinct.orderBy(*order).collect()
    if max_columns is not None and len(rows) > max_columns:
        raise ValueError(f"more than {max_columns} distinct {names_from} values; stay long")
    return [r[0] for r in rows]


def pivot_wider(
    long: DataFrame,
    ids: Sequence[str],
    names_from: str,
    values_from: str,
    values: list | None = None,
    on_collision: str = "raise",
    order_within: str | None = None,
    cell_format=None,
    fill: str | None = None,
    row_order: str | None = None,
) -> DataFrame:
    """Long to wide without aggregation: one row per ``ids``, one column per
    value of ``names_from``, absent cells NULL (or ``fill``).

    A cell that would receive two values fails the job when the result is
    computed (``on_collision='raise'``), or holds all values as an array
    ordered by ``order_within`` (``on_collision='list'``).  ``cell_format``
    maps a cell value to its final form (such as text) once per cell, in long
    form.  With ``row_order``, rows come out sorted by the ids' first value
    and then by the smallest ``row_order`` of the row's cells.
    """
    if values is None:
        values = pivot_values(long, names_from)
    keyed = long.withColumn("__name", F.coalesce(F.col(names_from).cast("string"), F.lit(NA_NAME)))
    cell_keys = [*ids, "__name"]
    extra = [F.min(row_order).alias("__order")] if row_order else []
    if on_collision == "raise":
        msg = F.concat(F.lit("matrix cell holds more than one value: "),
                       F.to_json(F.struct(*[F.col(c) for c in cell_keys])))
        value = F.when(F.count(F.lit(1)) > 1, F.raise_error(msg)).otherwise(F.first(values_from))
        cells = keyed.groupBy(*cell_keys).agg(value.alias("__value"), *extra)
    elif on_collision == "list":
        order = order_within or values_from
        listed = F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(order).alias("k"),
                                                 F.col(values_from).alias("v")))),
            lambda x: x["v"],
        )
        cells = keyed.groupBy(*cell_keys).agg(listed.alias("__value"), *extra)
    else:
        raise ValueError("on_collision must be 'raise' or 'list'")
    if cell_format is not None:
        cells = cells.withColumn("__value", cell_format(F.col("__value")))
    names = [column_name(v) for v in values]
    wide = spread(cells, ids, "__name", "__value", names, fill=fill,
                  order_col="__order" if row_order else None)
    if row_order:
        wide = wide.orderBy(F.col(ids[0]).asc_nulls_last(), F.col("__order").asc_nulls_last()) \
            .drop("__order")
    return wide


def spread(cells: DataFrame, ids: Sequence[str], name_col: str, value_col: str,
           names: Sequence[str], fill: str | None = None,
           order_col: str | None = None) -> DataFrame:
    """Cells with at most one row per (``ids``, name) to one column per name.

    Each name has a place.  A row gathers its cells by place, fills the gaps between
    them with NULL, and columns read the resulting array at their place.  So the
    work per row grows with its columns, not with their square.  ``order_col`` keeps
    the smallest value of that cell column per row, under the same name.
    """
    extra = [F.min(order_col).alias(order_col)] if order_col else []
    places = cells.sparkSession.range(1).select(
        F.posexplode(F.array(*[F.lit(n) for n in names]).cast("array<string>")).alias("__place", "__column"))
    placed = cells.join(places, F.col(name_col) == F.col("__column"), "left")
    entry = F.when(F.col("__place").isNotNull(), F.struct(F.col("__place").alias("place"), F.col(value_col).alias("value")))
    rows = placed.groupBy(*ids).agg(
        F.array_sort(F.collect_list(entry), lambda a, b: a["place"] - b["place"]).alias("__cells"), *extra)
    missing = F.lit(None).cast(cells.schema[value_col].dataType)

    def with_gap(cell, i):
        before = F.coalesce(F.get("__cells", i - 1)["place"], F.lit(-1))
        return F.concat(F.array_repeat(missing, cell["place"] - before - 1), F.array(cell["value"]))

    keep = [F.col(f"`{c}`") for c in ids] + ([F.col(order_col)] if order_col else [])
    whole = rows.select(*keep, F.flatten(F.transform("__cells", with_gap)).alias("__row"))

    def cell(i, n):
        c = F.get("__row", F.lit(i))
        return (F.coalesce(c, F.lit(fill)) if fill is not None else c).alias(n)

    return whole.select(*keep, *[cell(i, n) for i, n in enumerate(names)])


def fill_zero(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace NULL and NaN by 0 in numeric columns (all numeric ones by
    default); text and date columns are left as they are."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
               T.DoubleType, T.DecimalType)
    targets = cols or [f.name for f in df.schema.fields if isinstance(f.dataType, numeric)]
    fractional = {f.name for f in df.schema.fields
                  if isinstance(f.dataType, (T.FloatType, T.DoubleType))}
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in targets:
            if f.name in fractional:
                c = F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)
            else:
                c = F.coalesce(c, F.lit(0).cast(f.dataType))
        out.append(c.alias(f.name))
    return df.select(*out)


def fill_blank(df: DataFrame, blank: str = " ") -> DataFrame:
    """Every column as text, with ``blank`` in place of a missing value."""
    return df.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(blank)).alias(c)
                       for c in df.columns])


def pivot_longer(wide: DataFrame, ids: Sequence[str], names_to: str, values_to: str) -> DataFrame:
    """Wide to long over every non-id column, keeping missing cells."""
    rest = [F.col(f"`{c}`") for c in wide.columns if c not in ids]
    return wide.unpivot(list(ids), rest, names_to, values_to)


def transpose_with_header(
    table: DataFrame,
    code: str,
    attributes: Sequence[str],
    order: str | None = None,
    on_repeat: str = "raise",
) -> DataFrame:
    """Turn a lookup sideways: one row per attribute (``position`` keeps the
    given order), one column per code.  Every code becomes a column, observed
    or not; a missing code is named ``NA``.

    A code listed more than once has no single column.  ``on_repeat='raise'``
    fails when the result is computed; ``on_repeat='suffix'`` keeps every
    listing as its own column, named ``code``, ``code_2``, ... in the order of
    the attribute values.  ``order`` names a column fixing the column order
    (default: the code text, missing code last).  A lookup is a bounded
    dimension, so its code list is read on the driver to name the columns.
    """
    sort_key = order or code
    base = F.coalesce(F.col(code).cast("string"), F.lit(NA_NAME))
    listing = table.select(
        base.alias("__base"),
        F.col(sort_key).alias("__sort"),
        *[F.col(a).cast("string").alias(a) for a in attributes],
    )
    if on_repeat == "suffix":
        w = Window.partitionBy("__base").orderBy(*[F.col(a).asc_nulls_last() for a in attributes])
        n = F.row_number().over(w)
        listing = listing.withColumn(
            "__code", F.when(n == 1, F.col("__base")).otherwise(F.concat_ws("_", "__base", n))
        )
    elif on_repeat == "raise":
        listing = listing.withColumn("__code", F.col("__base"))
    else:
        raise ValueError("on_repeat must be 'raise' or 'suffix'")
    heads = (listing.groupBy("__code").agg(F.min("__sort").alias("__sort"))
             .orderBy(F.col("__sort").asc_nulls_last(), F.col("__code")).collect())
    names = [r["__code"] for r in heads]
    attr_pos = F.create_map(*[x for i, a in enumerate(attributes) for x in (F.lit(a), F.lit(i + 1))])
    long = listing.select("__code", *attributes).unpivot(
        "__code", list(attributes), "attribute", "value"
    )
    msg = F.concat(F.lit("code listed more than once: "), F.col("__code"))
    cells = long.groupBy("attribute", "__code").agg(
        F.when(F.count(F.lit(1)) > 1, F.raise_error(msg).cast("string"))
        .otherwise(F.first("value")).alias("value")
    )
    wide = spread(cells, ["attribute"], "__code", "value", names)
    wide = wide.withColumn("position", attr_pos[F.col("attribute")])
    return wide.select("position", "attribute", *[F.col(f"`{n}`") for n in names])


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  expand: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Number rows 1..n in ``order`` without gathering them in one task.

    ``expand`` may turn each sorted row into several, which are numbered instead.
    They are neither sorted nor stored.  It must keep rows in place, so it can't
    group, sort or join, except with a broadcast table.

    The rows are range-partitioned and sorted by Spark and the sorted result
    is checkpointed, so partitions are stable.  One job counts each partition;
    only those counts (one row per partition) reach the driver, which turns
    them into offsets.  A row's number is then its partition's offset plus its
    place in the partition: a projection over the checkpoint, with no join.
    """
    shared_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).checkpoint(eager=True)
    rows = expand(sorted_df)
    tagged = rows.select(
        "*", F.spark_partition_id().alias("__wp_pid"),
        F.monotonically_increasing_id().alias("__wp_mid"),
    )
    sizes = sorted(
        (r[0], r[1], r[2])
        for r in tagged.groupBy("__wp_pid")
        .agg(F.count(F.lit(1)), F.min("__wp_mid"))
        .collect()
    )
    shift, seen = [], 0
    for pid, n, first in sizes:
        shift += [F.lit(pid), F.lit(seen - first + 1)]
        seen += n
    if not shift:
        return rows.select(F.lit(None).cast("long").alias(name), *[F.col(f"`{c}`") for c in rows.columns])
    pos = (F.col("__wp_mid") + F.create_map(*shift)[F.col("__wp_pid")]).cast("long")
    return tagged.select(pos.alias(name), *[F.col(f"`{c}`") for c in rows.columns])
