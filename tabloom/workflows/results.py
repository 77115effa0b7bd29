"""Store model results keyed by title, and build leaderboards and reports from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.runtime.frames import create_local_dataframe
from tabloom.sources.keyed_table import KeyedTable

# Algorithms to compare, listed in tie-breaking order.
ALGORITHMS = (
    "logistic_regression",
    "random_forest",
    "decision_tree",
    "extra_trees",
    "extreme_gradient_boosting",
    "light_gradient_boosting_machine",
)
TUNED_SUFFIX = "_tuned"
TIE_DECIMALS = 9


class ResultNotFoundError(LookupError):
    """Raised when no result has been saved under the requested title."""


class ResultStore:
    """Stores one result per title. Saving upserts by title and leaves other results unchanged."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._table = KeyedTable(spark, folder, ["title"])

    def save(self, results_df: DataFrame, order_by: str | None = None) -> None:
        """Upsert rows by ``title``. Rows with the same title are applied in ``order_by`` order."""
        self._table.upsert(results_df, order_by=order_by)

    def load(self, titles: Sequence[str] | None = None) -> DataFrame:
        """Load the results for ``titles`` (all by default), ignoring titles that have no result."""
        if not self._table.exists():
            raise ResultNotFoundError(
                f"No result has been saved in {self._table.folder}"
            )
        results_df = self._table.read()
        return (
            results_df
            if titles is None
            else results_df.where(F.col("title").isin(*titles))
        )

    def report(self, title: str) -> DataFrame:
        """Return one row per class with its metrics, its confusion matrix row and the model's overall scores."""
        result_df = self.load([title])
        if result_df.isEmpty():
            raise ResultNotFoundError(f"No result is titled {title!r}")
        per_class_df = result_df.select(
            "title", "pr_auc", "roc_auc", "accuracy", "confusion", F.inline("report")
        )
        return per_class_df.selectExpr(
            *[
                "class_id",
                "title",
                "pr_auc",
                "roc_auc",
                "accuracy",
                "precision",
                "recall",
                "f1",
                "support",
            ],
            "confusion[class_id] AS confusion_row",
        )

    def ranking(
        self, metric: str = "pr_auc", algorithms: Sequence[str] = ALGORITHMS
    ) -> DataFrame:
        """Rank saved default and tuned results in ``place`` (1 is best). Ties prefer tuned, then list order."""
        rank_window = Window.orderBy(
            F.round(metric, TIE_DECIMALS).desc(), F.desc("tuned"), "list_place"
        )
        # An unpartitioned window is safe because there are at most two rows per algorithm.
        return (
            self._variants(algorithms)
            .where("n IS NOT NULL")
            .withColumn("place", F.row_number().over(rank_window))
        )

    def best_title(
        self, metric: str = "pr_auc", algorithms: Sequence[str] = ALGORITHMS
    ) -> str:
        """Return the title of the top result in :meth:`ranking`."""
        best_row = self.ranking(metric, algorithms).where("place = 1").first()
        if best_row is None:
            raise ResultNotFoundError(f"None of {list(algorithms)} has a saved result")
        return best_row.title

    def leaderboard(
        self,
        metrics: Sequence[str] = ("pr_auc", "roc_auc"),
        algorithms: Sequence[str] = ALGORITHMS,
    ) -> DataFrame:
        """Return each algorithm's default and tuned scores per metric, ranked from worst to best.

        Each metric is ranked by the variant (default or tuned) that has its best overall score.
        """
        scores_df = self._variants(algorithms).unpivot(
            ["algorithm", "list_place", "tuned"], metrics, "metric", "score"
        )
        pivoted_df = scores_df.groupBy("metric", "algorithm", "list_place").agg(
            F.expr("max(if(tuned, null, score)) AS default_score"),
            F.expr("max(if(tuned, score, null)) AS tuned_score"),
        )
        default = F.round("default_score", TIE_DECIMALS)
        tuned = F.round("tuned_score", TIE_DECIMALS)
        window = Window.partitionBy("metric")
        ranked_by = F.when(
            F.max(default).over(window) > F.max(tuned).over(window), "default"
        ).otherwise("tuned")
        sort_key = F.when(F.col("ranked_by") == "default", default).otherwise(tuned)
        rank = F.row_number().over(
            window.orderBy(sort_key.asc_nulls_first(), "list_place")
        )
        return (
            pivoted_df.withColumn("ranked_by", ranked_by)
            .withColumn("place", rank)
            .drop("list_place")
        )

    def _variants(self, algorithms: Sequence[str]) -> DataFrame:
        """Left join each algorithm's default and tuned titles to their results, leaving nulls where none is saved."""
        variants = [
            (algorithm + suffix, algorithm, bool(suffix), position)
            for position, algorithm in enumerate(algorithms)
            for suffix in ("", TUNED_SUFFIX)
        ]
        variants_df = create_local_dataframe(
            self.spark,
            variants,
            "title string, algorithm string, tuned boolean, list_place int",
        )
        return variants_df.join(
            self.load([title for title, *_ in variants]), "title", "left"
        )
