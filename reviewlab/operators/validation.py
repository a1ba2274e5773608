"""Data-quality checks of the feature table against a declarative contract.

Report rows share one schema: (check, column, severity, n_rows, passed).
Schema findings come from ``DataFrame.schema`` (metadata only). All data
counters are computed in a single aggregation pass, however many checks run,
and unpivoted into report rows inside Spark; only the contract's few rows
reach the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlab.functions import labels, text

log = logging.getLogger(__name__)

# Contract kinds and the Spark types each accepts.
KIND_TYPES = {
    "string": (T.StringType,),
    "integer": (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    "float": (T.FloatType, T.DoubleType),
}

# Placeholder text an exporter writes when a reviewer left a side blank.
PLACEHOLDERS = {"Positive_Review": "No Positive", "Negative_Review": "No Negative"}

# Inclusive bounds of a valid Reviewer_Score.
SCORE_FLOOR = 2.5
SCORE_CEILING = 10.0

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

FINDING_SCHEMA = T.StructType(
    [
        T.StructField("ord", T.IntegerType()),
        T.StructField("finding", T.StringType()),
        T.StructField("column", T.StringType()),
    ]
)


class ContractError(ValueError):
    """A contract version that is absent or declares an unknown kind."""


def contract_summary(contracts: DataFrame) -> DataFrame:
    """Per contract version: column count, columns of unknown kind, validity."""
    known = F.col("kind").isin(*KIND_TYPES)
    unknown = F.array_sort(
        F.collect_list(F.when(~known, F.struct("position", "column_name")))
    )
    return contracts.groupBy("contract_version").agg(
        F.count(F.lit(1)).cast("int").alias("n_columns"),
        F.transform(unknown, lambda s: s["column_name"]).alias("unknown_kind_columns"),
    ).withColumn("valid", F.size("unknown_kind_columns") == 0)


@dataclass(frozen=True)
class Contract:
    version: str
    columns: tuple[tuple[str, str], ...]  # (column_name, kind) in position order

    def names(self) -> list[str]:
        return [c for c, _ in self.columns]


def load_contract(contracts: DataFrame, version: str = "v1") -> Contract:
    """The columns of one contract version, in position order.

    Raises ContractError when the version is absent or has an unknown kind,
    so an invalid contract can never be used for checking.
    """
    rows = (
        contracts.where(F.col("contract_version") == version)
        .select("column_name", "kind", "position")
        .distinct()
        .orderBy("position", "column_name")
        .collect()
    )
    if not rows:
        raise ContractError(f"contract version {version!r} not found")
    bad = [r.column_name for r in rows if r.kind not in KIND_TYPES]
    if bad:
        raise ContractError(f"contract {version!r} has columns of unknown kind: {bad}")
    return Contract(version, tuple((r.column_name, r.kind) for r in rows))


def schema_findings(
    schema: T.StructType, contract: Contract, key_columns: Iterable[str] = ("review_id",)
) -> list[tuple[int, str, str]]:
    """(ord, finding, column): missing, then unexpected, then mistyped; names exact."""
    present = {f.name: f.dataType for f in schema.fields}
    declared = dict(contract.columns)
    keys = set(key_columns)
    findings = [("missing", c) for c in contract.names() if c not in present]
    findings += [
        ("unexpected", f.name) for f in schema.fields if f.name not in declared and f.name not in keys
    ]
    findings += [
        ("mistyped", c)
        for c, kind in contract.columns
        if c in present and not isinstance(present[c], KIND_TYPES[kind])
    ]
    return [(i + 1, finding, column) for i, (finding, column) in enumerate(findings)]


def check_schema(
    spark: SparkSession,
    features: DataFrame,
    contract: Contract,
    key_columns: Iterable[str] = ("review_id",),
) -> DataFrame:
    """Every missing, unexpected and mistyped column as a numbered finding."""
    return spark.createDataFrame(
        schema_findings(features.schema, contract, key_columns), FINDING_SCHEMA
    )


@dataclass(frozen=True)
class _Counter:
    check: str
    column: str
    severity: str
    expr: Column  # aggregate giving n_rows
    error: bool  # passed is n_rows == 0 (else always passed)


def data_counters(columns: Iterable[str]) -> list[_Counter]:
    """The data checks that apply to a table with these columns, in report order."""
    cols = set(columns)
    out: list[_Counter] = []
    for column, placeholder in PLACEHOLDERS.items():
        if column in cols:
            hit = text.strip(column) == F.lit(placeholder)
            out.append(_Counter("placeholder", column, "warning", F.count_if(hit), False))
    if "Reviewer_Score" in cols:
        s = F.col("Reviewer_Score")
        missing = s.isNull() | F.isnan(s)
        out.append(_Counter("score_missing", "Reviewer_Score", "error", F.count_if(missing), True))
        out.append(
            _Counter(
                "score_below_floor", "Reviewer_Score", "error",
                F.count_if(~missing & (s < F.lit(SCORE_FLOOR))), True,
            )
        )
        out.append(
            _Counter(
                "score_above_ceiling", "Reviewer_Score", "error",
                F.count_if(~missing & (s > F.lit(SCORE_CEILING))), True,
            )
        )
    if "full_review" in cols:
        blank = text.strip("full_review") == F.lit("")
        out.append(_Counter("empty_full_review", "full_review", "warning", F.count_if(blank), False))
    if "sentiment" in cols:
        inside = F.coalesce(F.col("sentiment").isin(*labels.SENTIMENT_LABELS), F.lit(False))
        out.append(
            _Counter("label_outside_domain", "sentiment", "error", F.count_if(~inside), True)
        )
    return out


def class_counters(columns: Iterable[str]) -> list[_Counter]:
    if "sentiment" not in set(columns):
        return []
    return [
        _Counter(f"class_{lab}", "sentiment", "info", F.count_if(F.col("sentiment") == lab), False)
        for lab in labels.SENTIMENT_LABELS
    ]


def report_from_totals(
    totals: DataFrame,
    counters: list[_Counter],
    schema_rows: list[tuple[str, str]] = (),
    verdict: bool = False,
) -> DataFrame:
    """Unpivot a one-row table of counter totals (``_c0``, ``_c1``...) into report rows.

    ``schema_rows`` are (check, column) error findings known from the schema.
    With ``verdict`` a final row counts failed error rows (findings, not data
    rows) and passes exactly when there are none.
    """
    entries: list[Column] = []
    failed_terms: list[Column] = [F.lit(len(schema_rows)).cast("long")]
    for check, column in schema_rows:
        entries.append(
            F.struct(
                F.lit(check).alias("check"), F.lit(column).alias("column"),
                F.lit("error").alias("severity"), F.lit(None).cast("long").alias("n_rows"),
                F.lit(False).alias("passed"),
            )
        )
    for i, c in enumerate(counters):
        n = F.col(f"_c{i}").cast("long")
        passed = (n == 0) if c.error else F.lit(True)
        if c.error:
            failed_terms.append(F.when(n > 0, F.lit(1)).otherwise(F.lit(0)).cast("long"))
        entries.append(
            F.struct(
                F.lit(c.check).alias("check"), F.lit(c.column).alias("column"),
                F.lit(c.severity).alias("severity"), n.alias("n_rows"), passed.alias("passed"),
            )
        )
    if verdict:
        n_failed = sum(failed_terms[1:], failed_terms[0])
        entries.append(
            F.struct(
                F.lit("verdict").alias("check"), F.lit(None).cast("string").alias("column"),
                F.lit("info").alias("severity"), n_failed.alias("n_rows"),
                (n_failed == 0).alias("passed"),
            )
        )
    if not entries:
        return totals.sparkSession.createDataFrame([], REPORT_SCHEMA)
    return totals.select(F.inline(F.array(*entries))).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in REPORT_SCHEMA.fields]
    )


def _report_from_counters(
    df: DataFrame,
    counters: list[_Counter],
    schema_rows: list[tuple[str, str]] = (),
    verdict: bool = False,
) -> DataFrame:
    """One aggregation over ``df`` for every counter, unpivoted to report rows."""
    if counters:
        totals = df.agg(*[c.expr.alias(f"_c{i}") for i, c in enumerate(counters)])
    else:
        totals = df.sparkSession.range(1).select(F.lit(0).alias("_none"))
    return report_from_totals(totals, counters, schema_rows, verdict)


def check_placeholders(features: DataFrame) -> DataFrame:
    counters = [c for c in data_counters(features.columns) if c.check == "placeholder"]
    return _report_from_counters(features, counters)


def check_score_range(features: DataFrame) -> DataFrame:
    counters = [c for c in data_counters(features.columns) if c.check.startswith("score_")]
    return _report_from_counters(features, counters)


def check_empty_review(features: DataFrame) -> DataFrame:
    counters = [c for c in data_counters(features.columns) if c.check == "empty_full_review"]
    return _report_from_counters(features, counters)


def check_label_domain(features: DataFrame) -> DataFrame:
    counters = [c for c in data_counters(features.columns) if c.check == "label_outside_domain"]
    return _report_from_counters(features, counters)


def class_distribution(features: DataFrame, sentiment: str = "sentiment") -> DataFrame:
    """Exactly one row per allowed label with its count and share of all rows.

    The denominator holds every row (null and unknown labels too); an empty
    table gives 0 for both columns instead of dividing by zero.
    """
    counts = [
        F.count_if(F.col(sentiment) == lab).alias(f"_n_{lab}") for lab in labels.SENTIMENT_LABELS
    ]
    totals = features.agg(*counts, F.count(F.lit(1)).alias("_total"))
    pairs = ", ".join(f"'{lab}', `_n_{lab}`" for lab in labels.SENTIMENT_LABELS)
    stacked = totals.select(
        F.expr(f"stack({len(labels.SENTIMENT_LABELS)}, {pairs}) as (sentiment, n_rows)"), "_total"
    )
    pct = F.when(F.col("_total") == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * F.col("n_rows") / F.col("_total")
    )
    return stacked.select("sentiment", F.col("n_rows").cast("long").alias("n_rows"), pct.alias("pct"))


_FINDING_CHECK = {
    "missing": "missing_column",
    "unexpected": "unexpected_column",
    "mistyped": "mistyped_column",
}


def validation_report(
    features: DataFrame,
    contract: Contract,
    key_columns: Iterable[str] = ("review_id",),
) -> DataFrame:
    """Schema findings, data checks, class counts and a verdict row, in one pass."""
    findings = schema_findings(features.schema, contract, key_columns)
    schema_rows = [(_FINDING_CHECK[f], col) for _, f, col in findings]
    counters = data_counters(features.columns) + class_counters(features.columns)
    return _report_from_counters(features, counters, schema_rows, verdict=True)


def log_report(rows: list) -> bool:
    """Log every error and warning of a collected report; return the verdict."""
    passed = True
    for r in rows:
        if r["check"] == "verdict":
            passed = bool(r["passed"])
        elif r["severity"] == "error" and not r["passed"]:
            log.error("%s on %s: %s rows", r["check"], r["column"], r["n_rows"])
        elif r["severity"] == "warning" and r["n_rows"]:
            log.warning("%s on %s: %s rows", r["check"], r["column"], r["n_rows"])
    return passed
