"""Order-dependent operators built on a distributed running sum.

Spark plans a window without ``partitionBy`` as a single task. ``running_sums``
instead lets Spark range-partition the rows by the full sort key (group columns,
then order columns, which must end in a unique key), so a tied score or a hot
group is split like any other range. The partitions are written with their
numbers. Each then runs its own window, and the totals of earlier partitions of
the same group are added as offsets. The ranges only balance the work: the sums
are exact wherever they lie.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tarifflow.runtime import output_path, small_side, write_table

ROWS_PER_BUCKET = 1_000_000
MIN_ROWS_PER_BUCKET = 5_000


def bucket_count(spark, rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Buckets for ``rows``: about ``rows_per_bucket`` each, but enough to keep every core busy.

    Buckets never hold fewer than ``MIN_ROWS_PER_BUCKET`` rows, so tiny inputs stay in one task.
    """
    by_size = math.ceil(rows / max(1, rows_per_bucket))
    by_cores = min(spark.sparkContext.defaultParallelism, math.ceil(rows / MIN_ROWS_PER_BUCKET))
    return max(1, by_size, by_cores)


def running_sums(df: DataFrame, order_by: list[str], values: dict[str, Column | str],
                 group_by: list[str] | None = None, with_totals: bool = False,
                 rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``cum_<name>``: the running sum of each value within ``group_by`` along ``order_by``.

    The running sum includes the row itself. ``order_by`` must be a total
    order within each group (end it with a unique key), and neither grouping
    nor ordering columns may be NULL or NaN. ``with_totals`` also adds
    ``total_<name>``, the group total, on every row. ``df`` is read once; its rows
    are written to the shared work folder in order.
    """
    group_by = list(group_by or [])
    vals = {name: (F.col(v) if isinstance(v, str) else v) for name, v in values.items()}
    base = df.withColumns({f"_v_{n}": c for n, c in vals.items()}).persist(StorageLevel.MEMORY_AND_DISK)
    path = output_path(df.sparkSession, "ordered")
    try:
        buckets = bucket_count(df.sparkSession, base.count(), rows_per_bucket)
        write_table(base.repartitionByRange(buckets, *group_by, *order_by).withColumn("_bucket", F.spark_partition_id()), path)
    finally:
        base.unpersist()
    bucketed = df.sparkSession.read.parquet(path)
    part = ["_bucket"] + group_by
    frame = (Window.partitionBy(*part).orderBy(*order_by)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = bucketed.withColumns({f"_local_{n}": F.sum(f"_v_{n}").over(frame) for n in vals})

    totals = bucketed.groupBy(*part).agg(*[F.sum(f"_v_{n}").alias(f"_bt_{n}") for n in vals])
    earlier = (Window.partitionBy(*group_by).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    offset_cols = {f"_off_{n}": F.coalesce(F.sum(f"_bt_{n}").over(earlier), F.lit(0))
                   for n in vals}
    if with_totals:
        whole = Window.partitionBy(*group_by)
        offset_cols.update({f"_gt_{n}": F.sum(f"_bt_{n}").over(whole) for n in vals})
    offsets = totals.withColumns(offset_cols).drop(*[f"_bt_{n}" for n in vals])
    # Without groups there is one row per bucket.
    offsets = small_side(offsets) if group_by else F.broadcast(offsets)

    cond = [local[c].eqNullSafe(offsets[c]) for c in part]
    joined = local.join(offsets, cond, "inner")
    out_cols = [local[c] for c in df.columns]
    out_cols += [(F.col(f"_local_{n}") + F.col(f"_off_{n}")).alias(f"cum_{n}") for n in vals]
    if with_totals:
        out_cols += [F.col(f"_gt_{n}").alias(f"total_{n}") for n in vals]
    return joined.select(*out_cols)


def row_positions(df: DataFrame, order_by: list[str], group_by: list[str] | None = None,
                  name: str = "position", with_count: bool = False) -> DataFrame:
    """Number rows from 1 along ``order_by`` within ``group_by`` (a distributed row_number)."""
    out = running_sums(df, order_by, {"_one": F.lit(1).cast("long")}, group_by,
                       with_totals=with_count)
    out = out.withColumnRenamed("cum__one", name)
    if with_count:
        out = out.withColumnRenamed("total__one", f"{name}_count")
    return out


def weighted_deciles(df: DataFrame, score: str, weight: str, key: str, n: int = 10,
                     name: str = "decile", group_by: list[str] | None = None) -> DataFrame:
    """Buckets 1..n of about equal total weight along ascending (score, key).

    ``decile = ceil(n * cw / W)`` held in [1, n], with cw the running weight
    including the row and W the total; a heavy row can make a bucket be skipped.
    """
    out = running_sums(df, [score, key], {"_w": F.col(weight)}, group_by, with_totals=True)
    raw = F.ceil(F.lit(float(n)) * F.col("cum__w") / F.col("total__w"))
    decile = F.least(F.greatest(raw, F.lit(1)), F.lit(n)).cast("int")
    return out.withColumn(name, decile).drop("cum__w", "total__w")


LIFT_COLUMNS = ["decile", "exposure", "actual_loss", "pred_loss", "actual_pp", "pred_pp",
                "actual_lift", "pred_lift"]


def lift_table(df: DataFrame, actual_rate: str, pred_rate: str, exposure: str, key: str,
               n: int = 10, group_by: list[str] | None = None) -> DataFrame:
    """Exposure-weighted lift table by deciles of the predicted rate.

    Rows with exposure not above 0 are left out. Each lift divides by its own
    portfolio rate, so the table shows ranking, not overall price level.
    """
    group_by = list(group_by or [])
    rows = (df.where(F.col(exposure) > 0)
            .select(*group_by, key, F.col(exposure).alias("_e"),
                    F.col(actual_rate).alias("_ya"), F.col(pred_rate).alias("_yp"))
            .withColumns({"_la": F.col("_ya") * F.col("_e"), "_lp": F.col("_yp") * F.col("_e")}))
    dec = weighted_deciles(rows, "_yp", "_e", key, n, group_by=group_by)
    by_decile = dec.groupBy(*group_by, "decile").agg(
        F.sum("_e").alias("exposure"), F.sum("_la").alias("actual_loss"),
        F.sum("_lp").alias("pred_loss"))
    whole = Window.partitionBy(*group_by)
    port_a = F.sum("actual_loss").over(whole) / F.sum("exposure").over(whole)
    port_p = F.sum("pred_loss").over(whole) / F.sum("exposure").over(whole)
    out = by_decile.withColumns({
        "actual_pp": F.col("actual_loss") / F.col("exposure"),
        "pred_pp": F.col("pred_loss") / F.col("exposure"),
    }).withColumns({
        "actual_lift": F.try_divide(F.col("actual_pp"), port_a),
        "pred_lift": F.try_divide(F.col("pred_pp"), port_p),
    })
    return out.select(*group_by, *LIFT_COLUMNS)


LORENZ_COLUMNS = ["point", "IDpol", "y", "b", "p", "r", "p_dist", "l_dist"]


def lorenz_curve(df: DataFrame, loss: str, baseline: str, premium: str, key: str,
                 group_by: list[str] | None = None, with_origin: bool = True) -> DataFrame:
    """Ordered Lorenz curve: rows sorted by p / b (ties by key) with cumulative shares.

    ``p_dist`` is the running share of the baseline premium, ``l_dist`` that
    of the loss; both include the row. Rows with a missing loss, baseline or
    premium are dropped. A baseline of 0 sorts its rows last. The origin
    point 0 is prepended to each group.
    """
    group_by = list(group_by or [])
    rows = (df.select(*group_by, F.col(key).alias("IDpol"), F.col(loss).cast("double").alias("y"),
                      F.col(baseline).cast("double").alias("b"),
                      F.col(premium).cast("double").alias("p"))
            .dropna(subset=["y", "b", "p"]))
    rows = rows.withColumns({
        "r": F.try_divide(F.col("p"), F.col("b")),
        "_zero_b": (F.col("b") == 0).cast("int"),
    }).withColumn("_r", F.coalesce(F.col("r"), F.lit(0.0)))
    cum = running_sums(rows, ["_zero_b", "_r", "IDpol"],
                       {"b": F.col("b"), "y": F.col("y"), "n": F.lit(1).cast("long")},
                       group_by, with_totals=True)
    curve = cum.select(
        *group_by, F.col("cum_n").alias("point"), "IDpol", "y", "b", "p", "r",
        F.try_divide(F.col("cum_b"), F.col("total_b")).alias("p_dist"),
        F.try_divide(F.col("cum_y"), F.col("total_y")).alias("l_dist"))
    if not with_origin:
        return curve
    if group_by:
        origin = curve.select(*group_by).distinct()
    else:
        origin = curve.sparkSession.range(1).select()
    zero = F.lit(0.0)
    origin = origin.select(*group_by, F.lit(0).cast("long").alias("point"),
                           F.lit(None).cast("long").alias("IDpol"), zero.alias("y"),
                           zero.alias("b"), zero.alias("p"), zero.alias("r"),
                           zero.alias("p_dist"), zero.alias("l_dist"))
    return origin.unionByName(curve)


def gini_indices(df: DataFrame, loss: str, baseline: str, premium: str, key: str, weights: dict[str, str | None],
                 group_by: list[str] | None = None) -> DataFrame:
    """Ordered Gini indices ``1 - sum (L_i + L_(i-1)) (P_i - P_(i-1))`` from the origin, from one sort.

    ``weights`` names each index and its weight, such as the exposure: each row's loss and baseline count that many
    times. The order of the rows is the same for all.

    With Y the running loss, the trapezoid sum equals ``sum (2 Y_i - y_i) b_i / (sum y * sum b)``. Each task adds
    this up over its range of the sorted rows; the loss of earlier ranges is added afterwards. An index is NULL
    when its total loss or total baseline is 0.
    """
    group_by = list(group_by or [])
    weighted = [F.lit(1.0) if w is None else F.coalesce(F.col(w).cast("double"), F.lit(0.0)) for w in weights.values()]
    rows = (df.select(*group_by, F.col(key).alias("_key"), F.col(loss).cast("double").alias("_y"),
                      F.col(baseline).cast("double").alias("_b"), F.col(premium).cast("double").alias("_p"),
                      *(w.alias(f"_w{i}") for i, w in enumerate(weighted)))
            .dropna(subset=["_y", "_b", "_p"]))
    # NaN sorts last, as rows without a baseline should.
    rows = rows.withColumn("_r", F.when(F.col("_b") == 0, F.lit(float("nan"))).otherwise(F.col("_p") / F.col("_b")))
    ordered = rows.repartitionByRange("_r", "_key").sortWithinPartitions("_r", "_key").select(
        *group_by, "_y", "_b", *(f"_w{i}" for i in range(len(weights))), F.spark_partition_id().alias("_part"))
    sums = [f"_{kind}{i}" for i in range(len(weights)) for kind in ("ty", "tb", "area")]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, part, types = {}, None, None
        for batch in batches:
            if not len(batch):
                continue
            types, part = [c.type for c in batch.columns[:len(group_by)]], batch.columns[-1][0].as_py()
            y, b, *w = (c.to_numpy() for c in batch.columns[len(group_by):-1])
            code = np.zeros(len(batch), np.int64)
            for column in batch.columns[:len(group_by)]:
                levels = column.dictionary_encode("encode")
                code = np.unique(code * len(levels.dictionary) + levels.indices.to_numpy(), return_inverse=True)[1]
            order = np.argsort(code, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(code[order])) + 1):
                group = tuple(c[own[0]].as_py() for c in batch.columns[:len(group_by)])
                total = found.setdefault(group, np.zeros(1 + len(sums)))
                total[0] += len(own)
                for i, weight in enumerate(w):
                    yw, bw = y[own] * weight[own], b[own] * weight[own]
                    before, at = total[1 + 3 * i], slice(1 + 3 * i, 4 + 3 * i)
                    total[at] += yw.sum(), bw.sum(), ((2.0 * (before + np.cumsum(yw)) - yw) * bw).sum()
        if found:
            columns = [pa.array(values, kind) for values, kind in zip(zip(*found), types)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([part] * len(found), pa.int32()), *map(pa.array, np.array(list(found.values())).T)],
                names=[*group_by, "_part", "_n", *sums])

    fields = [ordered.schema[c] for c in group_by] + [StructField("_part", IntegerType())]
    parts = ordered.mapInArrow(add_up, StructType(fields + [StructField(c, DoubleType()) for c in ("_n", *sums)]))
    earlier = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumns({f"_area{i}": F.col(f"_area{i}") + 2.0 * F.col(f"_tb{i}") * F.coalesce(
        F.sum(f"_ty{i}").over(earlier), F.lit(0.0)) for i in range(len(weights))})
    per_group = parts.groupBy(*group_by).agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("policies"),
                                             *(F.sum(c).alias(c) for c in sums))
    return per_group.select(*group_by, "policies", *(
        F.when((F.col(f"_ty{i}") != 0) & (F.col(f"_tb{i}") != 0),
               F.lit(1.0) - F.col(f"_area{i}") / (F.col(f"_ty{i}") * F.col(f"_tb{i}"))).alias(name)
        for i, name in enumerate(weights)))


def gini_index(df: DataFrame, loss: str, baseline: str, premium: str, key: str,
               group_by: list[str] | None = None, weight: str | None = None) -> DataFrame:
    """The ordered Gini index ``gini`` and the number of ``policies``; see :func:`gini_indices`."""
    return gini_indices(df, loss, baseline, premium, key, {"gini": weight}, group_by)
