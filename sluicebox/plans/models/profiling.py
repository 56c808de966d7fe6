"""Column profiling and data test suggestions for the silver layer."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    sqrt,
    when,
)

from sluicebox.functions.conditions import first_matching_label
from sluicebox.registry import job
from sluicebox.schemas import MONEY, SILVER, TIME
from sluicebox.sources.tables import read_table

# Ids are excluded: they are ever-increasing identifiers, so a range check is meaningless.
RANGE_COLUMNS = ("total_price", "paid_amount", "stock_quantity")
CATEGORICAL_COLUMNS = ("shop_id", "final_status_score")
NUMERIC_COLUMNS = ("order_id", "cust_id", *RANGE_COLUMNS, *CATEGORICAL_COLUMNS)

_COMMON_NUMERIC_TYPE = "decimal(21,2)"


@job
def profile_silver_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column per batch, to show when nulls or out-of-range values appear."""
    value, row_count = col("value"), col("count")
    return (
        read_table(spark, data_dir, SILVER)
        .select(
            "batch_id",
            *(col(name).cast(_COMMON_NUMERIC_TYPE) for name in NUMERIC_COLUMNS),
        )
        .unpivot("batch_id", NUMERIC_COLUMNS, "column_name", "value")
        .groupBy("batch_id", "column_name", "value")
        .count()
        .groupBy("batch_id", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
            count(value).alias("distinct_count"),
            F.sum(when(value < 0, row_count).otherwise(0)).alias("negative_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


class CandidateCheck(NamedTuple):
    """A candidate data test. A row fails it if the SQL expression ``condition`` is false."""

    kind: str
    subject: str
    condition: str


@job
def suggest_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    training_share: float = 0.5,
    tolerance: float = 0.02,
) -> DataFrame:
    """Infer data tests from the earlier (training) batches and evaluate them on the later batches.

    The layer contains dirty data, so a test is suggested if its training failure rate is at most
    ``tolerance``. Its ``verdict`` is HOLDS if no later row fails it, DEGRADED if the failure rate
    increases by a statistically significant amount, and STABLE if it does not.
    """
    versions = read_table(spark, data_dir, SILVER)
    min_batch_id, max_batch_id = versions.agg(
        F.min("batch_id"), F.max("batch_id")
    ).first()
    is_training = (
        lit(False)
        if min_batch_id is None
        else col("batch_id")
        <= min_batch_id + int((max_batch_id - min_batch_id) * training_share)
    )
    training_df = versions.where(is_training)
    candidates = [
        *_structural_candidates(SILVER.columns),
        *_range_candidates(training_df, tolerance),
        *_accepted_value_candidates(training_df, tolerance),
    ]
    suggestions = _evaluate_candidates(versions, candidates, is_training).where(
        (col("training_rows") > 0)
        & (col("training_failures") <= tolerance * col("training_rows"))
    )
    return suggestions.withColumn("verdict", _classify_failure_rate_change())


def _structural_candidates(columns: Mapping[str, str]) -> Iterator[CandidateCheck]:
    for name in columns:
        yield CandidateCheck("not_null", name, f"{name} IS NOT NULL")
    for data_type in (MONEY, TIME):
        for left, right in permutations(
            [name for name in columns if columns[name] == data_type], 2
        ):
            yield CandidateCheck(
                "cross_column", f"{left},{right}", f"{left} <= {right}"
            )


def _range_candidates(
    training_df: DataFrame, tolerance: float
) -> Iterator[CandidateCheck]:
    """Yield range checks whose bounds exclude ``tolerance / 4`` of the values at each tail."""
    quantiles = [tolerance / 4, 1 - tolerance / 4]
    bounds_row = training_df.agg(
        *(percentile_approx(name, quantiles).alias(name) for name in RANGE_COLUMNS)
    ).first()
    for name, bounds in bounds_row.asDict().items():
        if bounds:
            yield CandidateCheck(
                "range", name, f"{name} BETWEEN {bounds[0]} AND {bounds[1]}"
            )


def _accepted_value_candidates(
    training_df: DataFrame, tolerance: float
) -> Iterator[CandidateCheck]:
    """Yield checks that accept values found in at least ``tolerance / 4`` of the rows, which bounds the list size."""
    value_counts = (
        training_df.unpivot([], CATEGORICAL_COLUMNS, "name", "value")
        .where("value IS NOT NULL")
        .groupBy("name", "value")
        .count()
    )
    frequent_values = value_counts.where(
        col("count") >= tolerance / 4 * training_df.select(count("*")).scalar()
    )
    for name, values in sorted(
        frequent_values.groupBy("name").agg(sort_array(collect_list("value"))).collect()
    ):
        yield CandidateCheck(
            "accepted_values", name, f"{name} IN ({', '.join(map(str, values))})"
        )


def _evaluate_candidates(
    versions: DataFrame, candidates: Sequence[CandidateCheck], is_training: Column
) -> DataFrame:
    """Count each candidate's non-null outcomes and failures, separately for the training and later batches."""
    # Most rows share the same pass/fail pattern, so pre-aggregate by pattern before exploding.
    outcomes = array(*(expr(candidate.condition) for candidate in candidates))
    pattern_counts = versions.groupBy(
        is_training.alias("earlier"), outcomes.alias("outcomes")
    ).count()
    count_conditions = {
        "training_rows": "earlier AND passes IS NOT NULL",
        "training_failures": "earlier AND NOT passes",
        "later_rows": "NOT earlier AND passes IS NOT NULL",
        "later_failures": "NOT earlier AND NOT passes",
    }
    candidate_fields = lit([list(candidate) for candidate in candidates])[col("number")]
    return (
        pattern_counts.select("*", posexplode("outcomes").alias("number", "passes"))
        .groupBy("number")
        .agg(
            *(
                expr(f"sum(if({condition}, count, 0))").alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .select(
            *(
                candidate_fields[index].alias(name)
                for index, name in enumerate(CandidateCheck._fields)
            ),
            *count_conditions,
        )
    )


def _classify_failure_rate_change() -> Column:
    """Classify the change in failure rate using a two-proportion z-test at three standard errors."""
    pooled_rate = expr(
        "(training_failures + later_failures) / (training_rows + later_rows)"
    )
    standard_error = sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * expr("1 / training_rows + try_divide(1, later_rows)")
    )
    rate_increase = expr(
        "try_divide(later_failures, later_rows) - training_failures / training_rows"
    )
    verdicts = {
        "UNTESTED": col("later_rows") == 0,
        "HOLDS": col("later_failures") == 0,
        "DEGRADED": rate_increase > 3 * standard_error,
    }
    return first_matching_label(verdicts, "STABLE")
