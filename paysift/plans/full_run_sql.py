"""DuckDB SQL equivalent of the ``paysift.plans.full_run`` result."""

from paysift.plans import networks_sql, reporting_sql
from paysift.queries import campaigns_sql, features_sql, fraud_sql, quality_sql
from paysift.queries.shared_sql import union_all

RAW_TO_REPORTS_RUN = union_all(
    f"SELECT '{stage}' AS stage_name, '{name}' AS output_name, count(*) AS row_count FROM ({query})"
    for stage, name, query in [
        *(("clean", name, query) for name, query in quality_sql.CLEANED_TABLES.items()),
        ("features", "relationship_score", features_sql.RELATIONSHIP_SCORE),
        (
            "features",
            "transaction_frequency_metrics",
            features_sql.TRANSACTION_FREQUENCY_METRICS,
        ),
        ("features", "promotion_exploitation", campaigns_sql.PROMOTION_EXPLOITATION),
        ("features", "transaction_scaled", features_sql.TRANSACTION_SCALED),
        ("reports", "suspicious_pairs", fraud_sql.SUSPICIOUS_PAIRS),
        ("reports", "monthly_fraud_report", reporting_sql.MONTHLY_FRAUD_REPORT),
        ("reports", "promo_misuse_report", reporting_sql.PROMO_MISUSE_REPORT),
        ("rings", "fraud_edge_list", networks_sql.FRAUD_EDGE_LIST),
        ("rings", "fraud_ring_analysis", networks_sql.FRAUD_RING_ANALYSIS),
    ]
)
