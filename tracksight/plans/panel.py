"""Account-panel jobs: loading, gap checks, churn labels, features, reports.

The raw table ``account_snapshots`` is the panel as exported: text dates,
blank rows, repeats, accounts with missing months.  "Loaded" means blank
rows dropped and dates parsed; "labelled" means gap accounts removed, next
month's equity and the churn label added, and only eligible rows kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tracksight.operators import panel as P
from tracksight.operators.cohorts import cohort_retention
from tracksight.operators.panel_quality import quality_report, repair_panel
from tracksight.operators.profiling import (
    categorical_profile, column_nonzero_means, column_totals, rate_per_group, rows_per_value,
    top_value_shares, top_values,
)
from tracksight.operators.splitting import chronological_split, nearest_share_split
from tracksight.session import fresh_workspace
from tracksight.sources.parquet import read_table

SNAPSHOTS = "account_snapshots"


def loaded_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.load_panel(read_table(spark, data_dir, SNAPSHOTS))


def labelled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.prepare_panel(loaded_panel(spark, data_dir))


def latest_rows(panel: DataFrame) -> DataFrame:
    """Rows at the latest snapshot date of the whole panel (not each account's)."""
    latest = panel.select(F.max(P.SNAPSHOT)).scalar()
    return panel.where(F.col(P.SNAPSHOT) == latest)


# --------------------------------------------------------------------- jobs


def load_account_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded panel: blank rows dropped, the four date texts parsed."""
    return loaded_panel(spark, data_dir)


def find_gap_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with holes or repeated months, with their row and date counts."""
    return P.find_gap_accounts(loaded_panel(spark, data_dir))


def exclude_gap_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded row of accounts with an id and no gap in their history."""
    return P.exclude_gap_accounts(loaded_panel(spark, data_dir))


def churn_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's equity and the churn label on every row of gap-free accounts."""
    labelled = P.labelled_without_gaps(loaded_panel(spark, data_dir))
    return labelled.select(P.ACCOUNT, P.SNAPSHOT, P.EQUITY, P.NEXT_EQUITY, P.TARGET)


def prepare_panel(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the labelled panel as a Parquet table and return it read back.

    Reading the written table cuts the lineage: the features and models that
    follow start from stored rows instead of recomputing the windows, and a
    lost executor only costs the tasks of the current stage.
    """
    path = out_path or fresh_workspace(spark, "labelled_panel")
    labelled_panel(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def prepare_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled churn panel, written as a Parquet table and read back."""
    return prepare_panel(spark, data_dir)


def account_history_job(spark: SparkSession, data_dir: str,
                        account_id: str | None = None) -> DataFrame:
    """One account's history with next-month equity and label.

    Without an ``account_id`` the smallest id of the panel is shown.
    """
    loaded = loaded_panel(spark, data_dir)
    wanted = F.lit(account_id) if account_id is not None else \
        loaded.select(F.min(P.ACCOUNT)).scalar()
    one = loaded.where(F.col(P.ACCOUNT) == wanted)
    return P.add_churn_labels(one).select(P.ACCOUNT, P.SNAPSHOT, P.EQUITY, P.NEXT_EQUITY, P.TARGET)


def latest_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded rows at the latest snapshot date of the whole panel."""
    return latest_rows(loaded_panel(spark, data_dir))


def churn_rate_by_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, churners and churn rate per snapshot date of the labelled panel."""
    return rate_per_group(labelled_panel(spark, data_dir), P.SNAPSHOT, F.col(P.TARGET) == 1)


def label_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per churn class of the labelled panel."""
    return rows_per_value(labelled_panel(spark, data_dir), P.TARGET)


def holdings_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total equity per product type at the latest snapshot date."""
    return column_totals(latest_rows(loaded_panel(spark, data_dir)), P.HOLDING_COLUMNS)


def holdings_nonzero_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean non-zero equity per product type at the latest snapshot date."""
    return column_nonzero_means(latest_rows(loaded_panel(spark, data_dir)), P.HOLDING_COLUMNS)


def categorical_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null count, distinct values and top value of each account attribute."""
    return categorical_profile(loaded_panel(spark, data_dir), P.TEXT_COLUMNS)


def top_value_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 values of each account attribute with counts and shares."""
    return top_value_shares(loaded_panel(spark, data_dir), P.TEXT_COLUMNS, 20)


def top_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent countries at the latest snapshot date."""
    return top_values(latest_rows(loaded_panel(spark, data_dir)), "country", 10)


def panel_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled panel with 84 lags, 28 averages and two recency columns."""
    df, _, _ = P.panel_features(labelled_panel(spark, data_dir))
    return df


def panel_moving_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-row averages of the 28 activity columns per labelled row."""
    df, catalog, _ = P.panel_features(labelled_panel(spark, data_dir))
    return df.select(P.ACCOUNT, P.SNAPSHOT, *catalog.average_names())


def recency_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from last position opening and last login to each snapshot."""
    labelled = labelled_panel(spark, data_dir)
    rec = P.recency_columns()
    return labelled.select(P.ACCOUNT, P.SNAPSHOT, *[c.alias(n) for n, c in rec.items()])


def chronological_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: rows, cumulative share and split of the labelled panel."""
    return chronological_split(labelled_panel(spark, data_dir), P.SNAPSHOT) \
        .select(P.SNAPSHOT, "rows", "cumulative_share", "split")


def nearest_share_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: rows, cumulative share and split, cut at the nearest shares."""
    return nearest_share_split(labelled_panel(spark, data_dir), P.SNAPSHOT) \
        .select(P.SNAPSHOT, "rows", "cumulative_share", "split")


def panel_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values, dates yet to come and outliers of every panel column."""
    return quality_report(loaded_panel(spark, data_dir))


def repair_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repaired panel with the number of changed cells, written as a table and read back."""
    path = fresh_workspace(spark, "repaired_panel")
    repair_panel(loaded_panel(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each starting cohort that still holds at least 25 in equity, by month."""
    return cohort_retention(loaded_panel(spark, data_dir))
