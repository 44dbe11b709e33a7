"""Rule-based segmentation: marketing segments by score, and the RFM grid."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.clock import DEFAULT_AS_OF
from patronlens.functions.dates import epoch_day
from patronlens.functions.expressions import case_by_threshold, literal
from patronlens.functions.numbers import round_for_comparison, cast_money, money_sum
from patronlens.models.catalog import Models
from patronlens.operators.frames import (
    select_in_order,
    derive,
    explode_rows,
    aggregate_by,
)
from patronlens.operators.running import cumulative_counts
from patronlens.sources.readers import SEGMENT_TABLE

_NUM_RFM_GRADES = 5
_RFM_METRICS = {
    "r_grade": epoch_day("last_order_date"),
    "f_grade": "total_orders",
    "m_grade": "total_revenue",
}


def segment_assignment(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Assign each active customer to the lowest-ID segment whose score ranges match."""
    return _assign_segments(Models(spark, data_dir, as_of))


def segment_distribution(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize customers and revenue per marketing segment, including unmatched customers.

    Active customers who match no segment are grouped under a null segment. ``contested`` counts
    those who also match a higher-ID segment, showing where the manually maintained ranges overlap.
    """
    segments = aggregate_by(
        _assign_segments(Models(spark, data_dir, as_of), "total_revenue"),
        ["segment_id", "segment_name"],
        customers="count(*)",
        contested="count_if(matching_segments > 1)",
        total_revenue=money_sum("total_revenue"),
        avg_customer_value_score="avg(customer_value_score)",
        avg_churn_risk_score="avg(churn_risk_score)",
    )
    # The unpartitioned window is safe: there is only one row per segment.
    return derive(segments, customer_share="customers / sum(customers) OVER ()")


def _assign_segments(models: Models, *extra_columns: str) -> DataFrame:
    """Return active customers with their scores, profile ``extra_columns`` and assigned segment.

    Segment bounds are integers, so each score can be bucketed into a cell: either an exact integer
    or the open interval between two adjacent integers. Segments are precomputed for every pair of
    cells, which replaces a range join with a broadcast lookup of at most 201 x 201 rows.
    """
    score_columns = {
        "value_cell": "customer_value_score",
        "churn_cell": "churn_risk_score",
    }
    profile_columns = ["customer_id", *score_columns.values(), *extra_columns]
    customers = derive(
        models.profile([*profile_columns, "is_active"]).filter("is_active"),
        **{
            cell: f"int(floor({round_for_comparison(score)}) + ceil({round_for_comparison(score)}))"
            for cell, score in score_columns.items()
        },
    )

    def explode_cells(min_score: str, max_score: str) -> str:
        return f"explode(filter(sequence(0, 200), cell -> cell / 2 BETWEEN {min_score} AND {max_score}))"

    segment_cells = derive(
        models[SEGMENT_TABLE],
        value_cell=explode_cells("value_score_min", "value_score_max"),
        churn_cell=explode_cells("0", "churn_risk_max"),
        channels="split(activation_channels, '[|]')",
    )
    segment_columns = ("segment_id", "segment_name", "recommended_action", "channels")
    segment_lookup = aggregate_by(
        segment_cells,
        list(score_columns),
        fitting="count(*)",
        first=f"min(struct({', '.join(segment_columns)}))",
    )
    return select_in_order(
        customers.join(F.broadcast(segment_lookup), list(score_columns), "left"),
        [*profile_columns, "matching_segments", *segment_columns],
        matching_segments="coalesce(fitting, 0)",
        **{name: f"first.{name}" for name in segment_columns},
    )


def rfm_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade buyers into recency, frequency and monetary quintiles, and summarize each grid cell.

    Grades are exact and tied values get the same grade. To avoid a global sort, the lower bound of
    each grade (at most 15 values) is collected first and then applied to every buyer as a literal.
    """
    profile = Models(spark, data_dir).profile(
        ["last_order_date", "total_orders", "total_revenue"], reused=True
    )
    buyers = profile.filter("last_order_date IS NOT NULL")
    metric_values = explode_rows(
        buyers,
        [],
        [
            {"measure": literal(name), "value": cast_money(expr)}
            for name, expr in _RFM_METRICS.items()
        ],
    )
    ranked = cumulative_counts(metric_values, ["measure"], "value").withColumn(
        "buyers", buyers.groupBy().count().scalar()
    )
    graded = derive(ranked, grade=f"1 + ({_NUM_RFM_GRADES} * rows_below) div buyers")
    lower_bounds = aggregate_by(
        graded, ["measure", "grade"], least="min(value)"
    ).collect()

    def grade_expr(measure: str) -> str:
        thresholds = sorted(
            (row.least, row.grade) for row in lower_bounds if row.measure == measure
        )
        return case_by_threshold(
            _RFM_METRICS[measure], ">=", dict(reversed(thresholds)), 1
        )

    return aggregate_by(
        derive(buyers, **{measure: grade_expr(measure) for measure in _RFM_METRICS}),
        list(_RFM_METRICS),
        customers="count(*)",
        total_revenue=money_sum("total_revenue"),
        avg_total_orders="avg(total_orders)",
    )
