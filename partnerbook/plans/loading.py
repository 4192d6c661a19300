"""Loading landing tables into the raw zone, validated and partitioned by their spec."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerbook.functions import null_like, order_day
from partnerbook.operators.quality import NOT_NULL, UNIQUE, ValidationFailed, repeated_values_of
from partnerbook.plans.specs import LANDING_SPECS, TableSpec
from partnerbook.plans.warehouse import Warehouse
from partnerbook.sources.delimited import list_landing_files, read_delimited

log = logging.getLogger(__name__)

REPORT_FIELDS = ("table_name", "column_name", "rule", "violations", "passed")


@dataclass
class LoadResult:
    """Outcome of loading one table: rows read, one report entry per rule, written or not."""

    table: str
    rows_read: int
    report: list[dict] = field(default_factory=list)
    written: bool = False

    @property
    def rules_failed(self) -> int:
        return sum(1 for r in self.report if not r["passed"])


def validate(df: DataFrame, spec: TableSpec) -> tuple[int, list[dict]]:
    """Row count and every rule's result: the declared rules in order, then the user's checks.

    The row count, all not-null rules and all checks come from one aggregation, and all unique
    rules from one grouped count. The report is small (one entry per rule) and
    returned to the driver so that a gate can stop the load before anything is written.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    not_null = [c for c, rule in spec.rules if rule == NOT_NULL]
    unique = [c for c, rule in spec.rules if rule == UNIQUE]
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(null_like(c, types[c])).alias(f"nn_{i}") for i, c in enumerate(not_null)],
        *[
            F.count_if(F.coalesce(check.violation(F.col(c)), F.lit(True))).alias(f"check_{i}")
            for i, (c, check) in enumerate(spec.checks)
        ],
    ).first()
    nn_violations = {c: counts[f"nn_{i}"] for i, c in enumerate(not_null)}
    uq_violations = {}
    if unique:
        found = repeated_values_of({spec.name: df}, [(spec.name, c) for c in unique]).collect()
        uq_violations = {r.column_name: r.repeated_values for r in found}
    report = []
    for column, rule in spec.rules:
        if rule == NOT_NULL:
            violations = nn_violations[column]
        elif rule == UNIQUE:
            violations = uq_violations[column]
        else:
            continue
        report.append(
            {"table_name": spec.name, "column_name": column, "rule": rule, "violations": int(violations),
             "passed": violations == 0}
        )
    for i, (column, check) in enumerate(spec.checks):
        violations = int(counts[f"check_{i}"])
        report.append(
            {"table_name": spec.name, "column_name": column, "rule": check.name, "violations": violations,
             "passed": bool(check.passes(violations, int(counts["rows"])))}
        )
    return int(counts["rows"]), report


def with_partition(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the spec's partition column and keep the column it is derived from."""
    if spec.partition is None:
        return df
    source, kind = spec.partition
    if kind == "date":
        return df.withColumn(spec.partition_column, order_day(F.col(source).cast("string")))
    return df.withColumn(spec.partition_column, F.col(source).cast("string"))


def load_table(
    warehouse: Warehouse, df: DataFrame, spec: TableSpec, gate: bool = True, append: bool = False
) -> LoadResult:
    """Validate ``df`` by its spec and write it to the raw zone.

    With the gate on, a failed rule raises ``ValidationFailed`` carrying the report and
    nothing is written. The default write replaces the table; ``append`` adds rows.
    """
    rows, report = validate(df, spec)
    result = LoadResult(spec.name, rows, report)
    if gate and result.rules_failed:
        raise ValidationFailed(spec.name, report, rows)
    out = with_partition(df, spec)
    if append:
        warehouse.append(out, warehouse.raw, spec.name, spec.partition_column)
    else:
        warehouse.replace(out, warehouse.raw, spec.name, spec.partition_column)
    result.written = True
    return result


def read_landing_file(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read one landing file: Parquet as typed, delimited text as text columns."""
    if path.endswith((".csv", ".psv", ".txt")):
        return read_delimited(spark, path, spec.delimiter)
    return spark.read.parquet(path)


def initial_load(
    spark: SparkSession,
    warehouse: Warehouse,
    landing_folder: str,
    gate: bool = True,
    specs: Iterable[TableSpec] = LANDING_SPECS,
) -> list[LoadResult]:
    """Create the zones and load every landing file that has a spec into the raw zone.

    A file with no spec is skipped with a warning. With the gate on, a table whose
    rules fail is reported and not written, and the other tables still load. The
    report of every rule is kept as a table next to the zones.
    """
    warehouse.create_zones()
    by_name = {spec.name: spec for spec in specs}
    results = []
    for name, path in list_landing_files(spark, landing_folder):
        spec = by_name.get(name)
        if spec is None:
            log.warning("no load spec for %s; skipped", path)
            continue
        df = read_landing_file(spark, path, spec)
        try:
            results.append(load_table(warehouse, df, spec, gate=gate))
        except ValidationFailed as failed:
            log.warning("%s", failed)
            results.append(LoadResult(spec.name, failed.rows, failed.report, written=False))
    save_validation_report(spark, warehouse, results)
    return results


def validation_report_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/reports/validation"


def save_validation_report(spark: SparkSession, warehouse: Warehouse, results: list[LoadResult]) -> None:
    """Keep every rule's result of a load as a Parquet table beside the zones."""
    rows = [tuple(r[k] for k in REPORT_FIELDS) for res in results for r in res.report]
    schema = "table_name string, column_name string, rule string, violations bigint, passed boolean"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(validation_report_path(warehouse))


def load_summary(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    """One row per loaded table: rows read, rules run and failed, written."""
    rows = [(r.table, r.rows_read, len(r.report), r.rules_failed, r.written) for r in results]
    schema = "table_name string, rows_read bigint, rules_run bigint, rules_failed bigint, written boolean"
    return spark.createDataFrame(rows, schema)


def rule_report(spark: SparkSession, report: list[dict]) -> DataFrame:
    """A load's rule report as a DataFrame, in rule order."""
    rows = [(r["column_name"], r["rule"], r["violations"], r["passed"]) for r in report]
    return spark.createDataFrame(rows, "column_name string, rule string, violations bigint, passed boolean")


def load_report(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    """One row per table and rule of a load, with whether the table was written."""
    rows = [(*(r[k] for k in REPORT_FIELDS), result.written) for result in results for r in result.report]
    schema = "table_name string, column_name string, rule string, violations bigint, passed boolean, written boolean"
    return spark.createDataFrame(rows, schema)
