"""Data-quality checks over landing tables, reported as DataFrames.

Row rules of one table (not-null counts, user conditions) are folded into a single
aggregation, so a table is scanned once however many rules it has. A uniqueness rule
is a grouped count on its column with partial aggregation before the shuffle.
Reports are small (one row per rule); a gate collects them and raises a typed error
before anything is written.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from partnerbook.functions import null_like, order_day

NOT_NULL = "not_null"
UNIQUE = "unique"
KNOWN_RULES = (NOT_NULL, UNIQUE)
RULE_REPORT_COLUMNS = ("table_name", "column_name", "rule", "violations", "passed")
RULE_REPORT_SCHEMA = (
    "table_name string, column_name string, rule string, violations bigint, passed boolean, position int"
)


@dataclass(frozen=True)
class CustomRule:
    """A user rule: rows of ``table`` must satisfy the SQL ``condition``.

    A row violates the rule when the condition is false or NULL.
    """

    name: str
    table: str
    condition: str


class ValidationFailed(Exception):
    """A gated load found failed rules; ``report`` holds one dict per rule."""

    def __init__(self, table: str, report: list[dict], rows: int):
        failed = [r for r in report if not r["passed"]]
        super().__init__(f"{len(failed)} rule(s) failed on {table}: {failed}")
        self.table = table
        self.report = report
        self.rows = rows


def _long(df: DataFrame, pairs: list[tuple[str, str, Column]], keys: tuple[str, ...]) -> DataFrame:
    """One aggregation over ``df`` turned into one row per (label..., count) pair."""
    if not pairs:
        return None
    agg = df.agg(*[expr.alias(f"v{i}") for i, (_, _, expr) in enumerate(pairs)])
    stacked = F.array(
        *[
            F.struct(F.lit(a).alias(keys[0]), F.lit(b).alias(keys[1]), F.col(f"v{i}").alias("violations"))
            for i, (a, b, _) in enumerate(pairs)
        ]
    )
    return agg.select(F.inline(stacked))


def not_null_counts(df: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """Violations of the not-null rule per column, from one scan of the table."""
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = [(table, c, F.count_if(null_like(c, types[c]))) for c in columns]
    return _long(df, pairs, ("table_name", "column_name"))


def repeated_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Distinct values present on more than one row (NULL counts as a value)."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .agg(
            F.count(F.lit(1)).alias("repeated_values"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("repeated_rows"),
        )
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            "repeated_values",
            "repeated_rows",
        )
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null-like values in every column of every table."""
    frames = [not_null_counts(df, name, df.columns) for name, df in tables.items()]
    return _union(frames).withColumn("passed", F.col("violations") == 0)


def repeated_values_of(tables: Mapping[str, DataFrame], columns: Iterable[tuple[str, str]]) -> DataFrame:
    """Repeated values and the rows carrying them for many (table, column) pairs at once.

    The checked columns of all tables are unpivoted into one (table, column, value)
    frame and counted in a single grouped aggregation; a value is compared by its
    text, which is exact for the id and name columns. Every pair gets a row, with
    zeros when nothing repeats.
    """
    columns = list(columns)
    cells = _union([_cells(tables[t], t, [c]) for t, c in columns])
    repeats = (
        cells.groupBy("table_name", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .groupBy("table_name", "column_name")
        .agg(F.count(F.lit(1)).alias("repeated_values"), F.sum("n").cast("bigint").alias("repeated_rows"))
    )
    spark = next(iter(tables.values())).sparkSession
    pairs = spark.createDataFrame(columns, "table_name string, column_name string")
    return pairs.join(repeats, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        F.coalesce("repeated_values", F.lit(0)).cast("bigint").alias("repeated_values"),
        F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"),
    )


def check_unique(tables: Mapping[str, DataFrame], columns: Iterable[tuple[str, str]]) -> DataFrame:
    """Whether each (table, column) can serve as a unique key."""
    return repeated_values_of(tables, columns).withColumn("passed", F.col("repeated_values") == 0)


def run_rules(tables: Mapping[str, DataFrame], rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Run (table, column, rule) rules; unknown rule names are ignored.

    Returns one row per rule with ``violations`` and ``passed``; no rules give no rows.
    Not-null rules of one table share a single aggregation.
    """
    rules = [r for r in rules if r[2] in KNOWN_RULES]
    if not rules:
        return SparkSession.active().createDataFrame([], RULE_REPORT_SCHEMA)
    order = {r: i for i, r in enumerate(rules)}
    frames = []
    for table in dict.fromkeys(t for t, _, _ in rules):
        cols = [c for t, c, k in rules if t == table and k == NOT_NULL]
        if cols:
            frames.append(not_null_counts(tables[table], table, cols).withColumn("rule", F.lit(NOT_NULL)))
    unique = [(t, c) for t, c, k in rules if k == UNIQUE]
    if unique:
        frames.append(
            repeated_values_of(tables, unique)
            .select("table_name", "column_name", F.col("repeated_values").alias("violations"))
            .withColumn("rule", F.lit(UNIQUE))
        )
    position = F.create_map(
        *[x for (t, c, k), i in order.items() for x in (F.lit(f"{t}.{c}.{k}"), F.lit(i))]
    )
    return (
        _union(frames)
        .withColumn("passed", F.col("violations") == 0)
        .withColumn("position", position[F.concat_ws(".", "table_name", "column_name", "rule")])
        .select(*RULE_REPORT_COLUMNS, "position")
    )


def check_custom_rule(tables: Mapping[str, DataFrame], rules: Iterable[CustomRule]) -> DataFrame:
    """Violations of user rules; rules on the same table share one scan."""
    rules = list(rules)
    frames = []
    for table in dict.fromkeys(r.table for r in rules):
        mine = [r for r in rules if r.table == table]
        pairs = [(r.name, table, F.count_if(~F.coalesce(F.expr(r.condition), F.lit(False)))) for r in mine]
        frames.append(_long(tables[table], pairs, ("rule_name", "table_name")))
    return _union(frames).withColumn("passed", F.col("violations") == 0)


def orphan_references(
    tables: Mapping[str, DataFrame], references: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Rows whose id points at no row of the referenced table (NULLs are not orphans).

    Child values are counted per value before the anti join, so the join moves one row
    per distinct value, not one per child row.
    """
    frames = []
    for child, column, parent in references:
        values = (
            tables[child].where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        )
        parent_ids = tables[parent].select(column).distinct()
        frames.append(
            values.join(parent_ids, column, "left_anti").agg(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count(F.lit(1)).alias("orphan_values"),
            )
        )
    return _union(frames)


def _cells(df: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """One row per (table, column, value as text) of ``df``, with whether it is text."""
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    cells = F.array(
        *[
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.lit(c in text).alias("is_text"),
                F.col(c).cast("string").alias("value"),
            )
            for c in columns
        ]
    )
    return df.select(F.inline(cells))


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column: rows, nulls, exact distinct non-null values and text lengths.

    All tables are unpivoted to (table, column, value) and counted per distinct value
    first, so repeated values collapse before the shuffle; every figure then comes
    from that grouped form in one more small aggregation. Values are compared as text,
    which keeps distinctness for the integer, decimal, date and timestamp columns.
    """
    counted = (
        _union([_cells(df, name, df.columns) for name, df in tables.items()])
        .groupBy("table_name", "column_name", "is_text", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    length = F.when(F.col("is_text"), F.char_length("value"))
    figures = counted.groupBy("table_name", "column_name").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("value").alias("distinct_values"),
        F.min(length).cast("int").alias("min_length"),
        F.max(length).cast("int").alias("max_length"),
    )
    # An empty table has no cells, yet its columns are listed.
    columns = [(name, column) for name, df in tables.items() for column in df.columns]
    listed = SparkSession.active().createDataFrame(columns, "table_name string, column_name string")
    return listed.join(figures, ["table_name", "column_name"], "left").fillna(
        0, ["row_count", "null_count", "distinct_values"]
    )


def duplicate_deliveries(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Landing files carrying exact repeated rows, a sign of a file delivered twice."""
    frames = []
    for name, df in tables.items():
        frames.append(
            df.groupBy(*df.columns)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .groupBy("source_file")
            .agg(
                F.sum(F.col("copies") - 1).cast("bigint").alias("repeated_rows"),
                F.count(F.lit(1)).alias("distinct_rows_affected"),
            )
            .withColumn("table_name", F.lit(name))
        )
    return _union(frames).select("table_name", "source_file", "repeated_rows", "distinct_rows_affected")


# Written forms of an order date, tested in this order.
DATE_FORMS = (
    ("null", "order_date IS NULL"),
    ("empty", "trim(order_date) = ''"),
    ("date", r"order_date RLIKE '^\\d{4}-\\d{2}-\\d{2}$'"),
    ("date_time", r"order_date RLIKE '^\\d{4}-\\d{2}-\\d{2}[ T].+'"),
    ("day_first", r"order_date RLIKE '^\\d{2}/\\d{2}/\\d{4}$'"),
)


def order_date_audit(order_headers: DataFrame) -> DataFrame:
    """Count each written form of the order date and how many give a usable day."""
    form = None
    for name, test in DATE_FORMS:
        cond = F.expr(test)
        form = F.when(cond, F.lit(name)) if form is None else form.when(cond, F.lit(name))
    form = form.otherwise(F.lit("other"))
    return (
        order_headers.select(form.alias("form"), order_day("order_date").alias("day"))
        .groupBy("form")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count("day").alias("usable_rows"),
            F.min("day").alias("min_day"),
            F.max("day").alias("max_day"),
        )
    )
