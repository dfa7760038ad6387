"""Relational operators: lookups, keys, dedup, grouping, ordering and unions.

Scale notes
-----------
* Lookups are broadcast only after :func:`fits` has proven a row bound on
  them; past the bound the same join runs as a shuffle join.
* Dedup counts the keys first; rows whose key occurs once stay where they are.  The others are
  aggregated as a struct (``min``/``max``), combined map-side before the shuffle, so a key holding
  a large share of the rows never lands whole in one task.  The surviving row is deterministic, which keeps reruns identical.
* Dense ids are numbered inside range buckets and offset by the sizes of
  earlier buckets; nothing is pulled into a single partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.session import materialize

# Default bound for broadcasting a lookup: rows, not bytes, because lookups are narrow.
BROADCAST_MAX_ROWS = 2_000_000
# Number of copies a hot key is split into when a join side is too big to broadcast.
DEFAULT_SALT = 32


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Rows are counted where they are read; none are sent to another task.
    """
    return df.count() <= max_rows


def small_or_none(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame | None:
    """``broadcast(df)`` when its row count is proven below ``max_rows``, else None."""
    return F.broadcast(df) if fits(df, max_rows) else None


def unique_lookup(lookup: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key value; when a key repeats, all values come from one row (the smallest).

    Lookups are small, so this is a single aggregation of the row as a struct.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if not [c for c in lookup.columns if c not in keys]:
        return lookup.select(*keys).distinct()
    return _pick_one(lookup, keys, None)


def enrich_lookup(
    fact: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    columns: Mapping[str, str],
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Copy ``{lookup column: new name}`` onto every fact row by key (``UPDATE ... FROM``).

    The lookup is made unique first, so the fact's row count never changes;
    unmatched rows and NULL keys get NULLs.  Keys compare exactly.
    """
    side = unique_lookup(lookup.select(lookup_key, *columns.keys()), lookup_key).select(
        F.col(lookup_key).alias("__lookup_key"), *[F.col(s).alias(t) for s, t in columns.items()]
    )
    small = small_or_none(side, max_broadcast_rows)
    joined = fact.join(
        small if small is not None else side,
        fact[fact_key] == F.col("__lookup_key"),
        "left",
    )
    return joined.drop("__lookup_key")


def resolve_foreign_key(
    child: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    id_col: str,
    default: int = 0,
    drop_keys: bool = False,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Attach the dimension id matching the child's natural key, ``default`` when none.

    A NULL key part never matches.  The dimension is made unique on ``keys``
    so the child keeps its row count.
    """
    dim = unique_lookup(dimension.select(*keys, id_col), list(keys)).select(
        *[F.col(k).alias(f"__dim_{k}") for k in keys], F.col(id_col).alias("__dim_id")
    )
    small = small_or_none(dim, max_broadcast_rows)
    cond = None
    for k in keys:
        c = child[k] == F.col(f"__dim_{k}")
        cond = c if cond is None else cond & c
    joined = child.join(small if small is not None else dim, cond, "left")
    out = joined.withColumn(id_col, F.coalesce(F.col("__dim_id"), F.lit(default)).cast("int"))
    out = out.drop("__dim_id", *[f"__dim_{k}" for k in keys])
    return out.drop(*keys) if drop_keys else out


def salted_join(
    big: DataFrame,
    other: DataFrame,
    big_keys: Sequence[Column],
    other_keys: Sequence[Column],
    how: str = "inner",
    salt: int = DEFAULT_SALT,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Equi-join on computed key expressions that survives hot keys.

    When ``other`` is proven small it is broadcast and ``big`` is never
    shuffled.  Otherwise every ``big`` row gets a salt, by a hash of the row, in
    ``[0, salt)`` and ``other`` is replicated once per salt value, so a key
    holding a third of ``big`` is spread over ``salt`` tasks.  Only joins that keep no
    unmatched row of ``other`` are possible, since ``other`` is replicated.
    """
    if how.replace("_", "").lower() not in ("inner", "left", "leftouter", "leftsemi", "semi", "leftanti", "anti"):
        raise ValueError(f"a salted join can't be {how!r}")
    left = big.withColumns({f"__k{i}": k for i, k in enumerate(big_keys)})
    right = other.withColumns({f"__r{i}": k for i, k in enumerate(other_keys)})
    n = len(big_keys)
    small = small_or_none(right, max_broadcast_rows)
    if small is not None:
        cond = [F.col(f"__k{i}") == F.col(f"__r{i}") for i in range(n)]
        joined = left.join(small, cond, how)
    else:
        left = left.withColumn("__salt", F.pmod(F.xxhash64(*big.columns), F.lit(salt)).cast("int"))
        right = right.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
        cond = [F.col(f"__k{i}") == F.col(f"__r{i}") for i in range(n)]
        joined = left.join(right, cond + [left["__salt"] == right["__salt"]], how)
        joined = joined.drop(left["__salt"]).drop(right["__salt"])
    return joined.drop(*[f"__k{i}" for i in range(n)], *[f"__r{i}" for i in range(n)])


def group_count(df: DataFrame, keys: Sequence[str], column: str, name: str = "n") -> DataFrame:
    """Count non-NULL ``column`` values per group, so an all-NULL group reports 0."""
    return df.groupBy(*keys).agg(F.count(F.col(column)).alias(name))


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of the chosen columns; NULL equals NULL."""
    return df.select(*columns).distinct()


def _pick_one(df: DataFrame, keys: list[str], latest_by: Column | None) -> DataFrame:
    """One row per key by aggregating the whole row as a struct (min, or max by ``latest_by``)."""
    rest = [c for c in df.columns if c not in keys]
    fields = [F.col(c) for c in rest]
    if latest_by is None:
        row = F.min(F.struct(*fields))
    else:
        row = F.max(F.struct(latest_by.alias("__latest"), *fields))
    picked = df.groupBy(*keys).agg(row.alias("__row"))
    return picked.select(*[F.col(c) if c in keys else F.col("__row")[c].alias(c) for c in df.columns])


def by_repetition(df: DataFrame, keys: Sequence[str], max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose key occurs once, and rows whose key may occur more often.

    Only the keys are shuffled for it, and repeated ones are sent to every task.  With more than
    ``max_broadcast_rows`` of those, all rows are in the second part.  NULL equals NULL.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1")
    repeated = materialize(counts.select(*(F.col(k).alias(f"__repeated_{k}") for k in keys)))
    small = small_or_none(repeated, max_broadcast_rows)
    if small is None:
        return df.filter(F.lit(False)), df
    same = reduce(Column.__and__, [df[k].eqNullSafe(F.col(f"__repeated_{k}")) for k in keys])
    return df.join(small, same, "left_anti"), df.join(small, same, "left_semi")


def dedup_by_key(df: DataFrame, keys: Sequence[str] | None = None, latest_by: Column | None = None) -> DataFrame:
    """Keep one row per key value, all of its values from one input row.

    Without keys, one row per distinct full row.  With keys, the surviving
    row is the smallest (by all other columns) or, given ``latest_by``, the
    one with the largest ``latest_by`` value (NULL counts as oldest), ties
    broken by the largest row.  NULL keys form one group.

    Only rows of repeated keys are sorted and shuffled (see :func:`by_repetition`).  Rows of a key
    are combined before the shuffle, so a key holding a third of the rows sends at most one row per task.
    """
    if not keys:
        return df.distinct()
    keys = list(keys)
    if not [c for c in df.columns if c not in keys]:
        return df.select(*keys).distinct()
    single, repeated = by_repetition(df, keys)
    return single.unionByName(_pick_one(repeated, keys, latest_by))


def surrogate_key(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str = "id",
    buckets: int | None = None,
    distinct: bool = True,
) -> DataFrame:
    """Dense ids 1, 2, ... in ascending key order (strings by their bytes).

    With ``distinct`` (the default) the ids number the distinct non-NULL
    key combinations and the result is ``(id, *keys)``.  Without it every row
    of ``df`` gets its own id, NULL keys sort last, and all columns are kept;
    identical rows get consecutive ids.

    The rows are range-partitioned on the keys plus a row tiebreak (so even
    a long run of equal keys is split over several buckets), checkpointed
    once so both passes see the same buckets, numbered within each bucket and
    shifted by the total size of the earlier buckets.  The ids depend only on
    the key values, so a rerun over the same data gives the same ids.
    """
    keys = list(keys)
    spark = df.sparkSession
    if distinct:
        not_null = F.lit(True)
        for k in keys:
            not_null = not_null & F.col(k).isNotNull()
        base = df.select(*keys).filter(not_null).distinct()
    else:
        base = df
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(k).asc_nulls_last() for k in keys] + [F.col("__tie").asc()]
    ranged = materialize(
        base.withColumn("__tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *order)
        .withColumn("__bucket", F.spark_partition_id())
    )
    sizes = ranged.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__size"))
    # One row per bucket, so this window is bounded by the bucket count.
    offsets = sizes.select(
        "__bucket",
        F.coalesce(
            F.sum("__size").over(
                Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__offset"),
    )
    numbered = ranged.withColumn(
        "__rn", F.row_number().over(Window.partitionBy("__bucket").orderBy(*order))
    )
    # One row per bucket: bounded by the bucket count.
    out = numbered.join(F.broadcast(offsets), "__bucket")
    rest = keys if distinct else base.columns
    return out.select((F.col("__offset") + F.col("__rn")).cast("int").alias(id_col), *rest)


def top_k(df: DataFrame, measure: str, k: int, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``measure`` (NULLs never win), ties by ``tiebreak``.

    Plans as a per-partition top-k followed by a merge of at most
    ``k * partitions`` rows, with no full sort.
    """
    order = [F.col(measure).desc_nulls_last()] + [F.col(t).asc_nulls_last() for t in tiebreak]
    return df.filter(F.col(measure).isNotNull()).orderBy(*order).limit(k)


def order_columns(order: Sequence[tuple[str, str]]) -> list[Column]:
    """Sort columns where NULL sorts as the largest value (last ascending, first descending)."""
    cols = []
    for name, direction in order:
        if direction.lower() in ("asc", "ascending"):
            cols.append(F.col(name).asc_nulls_last())
        elif direction.lower() in ("desc", "descending"):
            cols.append(F.col(name).desc_nulls_first())
        else:
            raise ValueError(f"unknown sort direction {direction!r}")
    return cols


def sort_limit(df: DataFrame, order: Sequence[tuple[str, str]], n: int) -> DataFrame:
    """Sort on several keys in mixed directions, NULL as largest, and keep ``n`` rows."""
    return df.orderBy(*order_columns(order)).limit(n)


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Stack batches by column name, keeping duplicates; missing columns become NULL."""
    batches = list(batches)
    if not batches:
        raise ValueError("union_batches needs at least one batch")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


def count_before(df: DataFrame, order: str, amount: Column, name: str, span: int = 10_000) -> DataFrame:
    """Add ``name``, the sum of ``amount`` over all rows that come before each row by the whole number ``order``.

    Rows are cut into ranges of ``span`` numbers.  Each range is summed up by itself and takes over the total of the
    earlier ones, of which there is one row per range.
    """
    here = Window.partitionBy("__range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumns({"__range": F.floor(F.col(order) / span), "__amount": amount})
    ranges = rows.groupBy("__range").agg(F.sum("__amount").alias("__total"))
    ranges = ranges.select("__range", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__earlier"))
    summed = rows.withColumn("__here", F.coalesce(F.sum("__amount").over(here), F.lit(0)))
    return summed.join(ranges, "__range").select(*df.columns, (F.col("__earlier") + F.col("__here")).alias(name))
