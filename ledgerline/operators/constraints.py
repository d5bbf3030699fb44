"""Declared constraints as validation jobs.

Spark's Parquet tables do not enforce NOT NULL, lengths, primary, unique or
foreign keys, so each rule is a job that returns its violations. Key checks
are grouped counts; partial aggregation collapses a hot key map-side before
the shuffle, so one key holding a large share of the rows does not overload a
task. Foreign-key checks are anti joins against the dimension.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import char_length
from ledgerline.operators.joins import join_dimension
from ledgerline.session import checkpoint_root
from ledgerline.sources.schema import TableSpec


def column_rules(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """(column, rule, broken) for every declared column rule; NULL breaks no length or range rule."""
    rules = [(c, "not_null", F.col(c).isNull()) for c in spec.required]
    rules += [(c, "max_length", char_length(c) > n) for c, n in spec.max_length.items()]
    rules += [(c, "range", ~F.col(c).between(lo, hi)) for c, (lo, hi) in spec.value_range.items()]
    return rules


def column_rule_breaks(df: DataFrame, spec: TableSpec, key_cols: list[str]) -> DataFrame:
    """One row per (key, column_name, rule) broken; repeated rows give one row."""
    flags = F.array(
        *[
            F.when(broken, F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule")))
            for c, r, broken in column_rules(spec)
        ]
    )
    return (
        df.select(*key_cols, F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("b"))
        .select(*key_cols, "b.column_name", "b.rule")
        .distinct()
    )


def any_rule_broken(spec: TableSpec) -> Column:
    """True for a row breaking at least one column rule of ``spec``."""
    return reduce(lambda a, b: a | b, [F.coalesce(x, F.lit(False)) for _, _, x in column_rules(spec)])


def column_rule_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per column rule: rule_name ('<rule>:<column>') and violations, in one pass."""
    rules = column_rules(spec)
    counts = df.agg(
        *[F.count_if(F.coalesce(b, F.lit(False))).alias(f"r{i}") for i, (_, _, b) in enumerate(rules)]
    )
    stack = ", ".join(f"'{r}:{c}', r{i}" for i, (c, r, _) in enumerate(rules))
    return counts.selectExpr(f"stack({len(rules)}, {stack}) AS (rule_name, violations)")


def key_groups(df: DataFrame, cols: list[str]) -> DataFrame:
    """Row count per distinct key value (NULLs group together)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))


def primary_key_breaks(df: DataFrame, cols: list[str]) -> DataFrame:
    """Key values that are NULL (in any part) or held by more than one row."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return (
        key_groups(df, cols)
        .withColumn(
            "reason",
            F.when(any_null, F.lit("null")).when(F.col("occurrences") > 1, F.lit("repeated")),
        )
        .where(F.col("reason").isNotNull())
    )


def unique_breaks(df: DataFrame, key: Column, key_name: str) -> DataFrame:
    """Values of ``key`` held by two or more rows (NULLs form one group)."""
    return (
        df.groupBy(key.alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(key_name).alias("key_name"), "key_value", "occurrences")
    )


def key_violation_count(df: DataFrame, keys: list[Column], null_breaks: bool) -> DataFrame:
    """One row, ``violations``: rows whose key is shared with another row (or NULL, for a primary key)."""
    named = [k.alias(f"k{i}") for i, k in enumerate(keys)]
    groups = df.groupBy(*named).agg(F.count(F.lit(1)).alias("n"))
    is_null = reduce(lambda a, b: a | b, [F.col(f"k{i}").isNull() for i in range(len(keys))])
    broken = (F.col("n") > 1) | is_null if null_breaks else F.col("n") > 1
    return groups.agg(F.coalesce(F.sum(F.when(broken, F.col("n"))), F.lit(0)).cast("bigint").alias("violations"))


def near_repeats(df: DataFrame, column: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` another row holds too, and by rare chance a few more.

    A 64-bit number stands for each value, so long texts such as GUIDs are not moved. Group the
    result by ``column`` to be exact; it is small unless values repeat. ``df`` is read twice.
    """
    checkpoint_root(df.sparkSession)
    number = F.xxhash64(column)
    met = df.groupBy(number.alias("__number")).agg(F.count("*").alias("__n")).where("__n > 1").select("__number").checkpoint()
    return join_dimension(df.withColumn("__number", number), met, "__number", "left_semi").drop("__number")


def foreign_key_breaks(
    fact: DataFrame, keys: list[tuple[str, str, DataFrame, str]], row_id: str
) -> DataFrame:
    """Fact rows whose non-NULL key value has no dimension row, for several keys at once.

    ``keys`` holds (constraint name, fact column, dimension, dimension column). The
    distinct values of all keys are collected in one pass (partial aggregation
    collapses hot customers and products before the shuffle) and compared with
    the dimensions; a second pass flags the rows that hold a missing value.
    ``fact`` should be stored, as it is read twice.
    """
    values = F.explode(
        F.array(*[F.struct(F.lit(name).alias("constraint_name"), F.col(c).cast("bigint").alias("key_value")) for name, c, _, _ in keys])
    )
    used = fact.select(row_id, values.alias("k")).select(row_id, "k.*").where(F.col("key_value").isNotNull())
    known = reduce(
        DataFrame.unionByName,
        [dim.select(F.lit(name).alias("constraint_name"), F.col(c).cast("bigint").alias("key_value")) for name, _, dim, c in keys],
    )
    key = ["constraint_name", "key_value"]
    missing = used.select(*key).distinct().join(known, key, "left_anti")
    return join_dimension(used, missing, key, "left_semi").select(row_id, *key)


def id_and_number_violations(df: DataFrame, id_col: str = "sales_order_id") -> DataFrame:
    """One row: ``primary_key`` and ``unique_number`` violation counts from one grouping.

    The order number ('SO' + id) is one-to-one with a non-NULL id, and every
    NULL id gets the same error text, so its repeats follow from the id's:
    rows in repeated ids, plus the NULL-id rows when there are two or more.
    A primary key also counts every NULL-id row. One shuffle serves both.
    """
    groups = key_groups(df, [id_col])
    is_null = F.col(id_col).isNull()
    n = F.col("occurrences")
    sums = groups.agg(
        F.coalesce(F.sum(F.when((n > 1) & ~is_null, n)), F.lit(0)).alias("repeated"),
        F.coalesce(F.sum(F.when(is_null, n)), F.lit(0)).alias("nulls"),
    )
    return sums.select(
        (F.col("repeated") + F.col("nulls")).cast("bigint").alias("primary_key"),
        (F.col("repeated") + F.when(F.col("nulls") > 1, F.col("nulls")).otherwise(0))
        .cast("bigint")
        .alias("unique_number"),
    )
