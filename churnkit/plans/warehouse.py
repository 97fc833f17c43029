"""The retention warehouse as one lazily built plan.

``RetentionWarehouse`` reads the three inputs, enforces their keys, and derives
features, scores, revenue at risk and the reports from a single shared feature
pass. Every attribute is a DataFrame built on first use, so a job pays only for
what it asks for and Catalyst prunes unused columns down to the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import schemas
from churnkit.config import DEFAULT_CONFIG, RetentionConfig
from churnkit.operators import features as feat
from churnkit.operators import keys, reports, risk, scoring
from churnkit.session import checkpointed
from churnkit.sources.inputs import load_raw_inputs


class RetentionWarehouse:
    """Lazy derivations over one set of raw inputs (position-tagged, not yet enforced)."""

    def __init__(
        self,
        spark: SparkSession,
        raw: dict[str, DataFrame],
        cfg: RetentionConfig = DEFAULT_CONFIG,
        pin_layers: bool = True,
        enforced: bool = False,
    ):
        self.spark = spark
        self.raw = raw
        self.cfg = cfg
        # True when ``raw`` already is a key-enforced clean layer.
        self.enforced = enforced
        # Features feed several consumers (bounds, thresholds, scores, reports);
        # pinning them to the shared checkpoint folder computes the expensive
        # pass over orders and events once and survives executor loss.
        self.pin_layers = pin_layers

    def _pin(self, df: DataFrame) -> DataFrame:
        return checkpointed(df) if self.pin_layers else df

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        fmt: str = "parquet",
        cfg: RetentionConfig = DEFAULT_CONFIG,
        pin_layers: bool = True,
    ) -> "RetentionWarehouse":
        """Inputs stored as ``<folder>/users_clean.<fmt>`` and so on."""
        return cls(spark, load_raw_inputs(spark, folder, fmt), cfg, pin_layers)

    def as_of(self, days_back: int) -> "RetentionWarehouse":
        """The same warehouse seen ``days_back`` days before the snapshot date.

        Orders and events dated after the cut-off are left out, so every
        feature, bound and score is computed as it would have been then. Undated
        rows stay, as they count without a cut-off too.
        """
        cutoff = self.snapshot.select(F.date_sub("snapshot_date", days_back).alias("_cutoff"))
        raw = dict(self.raw)
        for name, ts in (("orders_clean", "created_at"), ("events_clean", "event_ts")):
            raw[name] = (
                raw[name]
                .crossJoin(F.broadcast(cutoff))
                .where(F.coalesce(F.col(ts).cast("date") <= F.col("_cutoff"), F.lit(True)))
                .drop("_cutoff")
            )
        return RetentionWarehouse(self.spark, raw, self.cfg, self.pin_layers, self.enforced)

    # Clean layer -----------------------------------------------------------------

    def users_with(self, columns: list[str]) -> DataFrame:
        """Enforced users restricted to ``columns``."""
        # The kept row of a key is the same whichever columns are carried, so
        # each consumer enforces with only the columns it reads (a packed
        # struct would otherwise defeat column pruning at the scan).
        if self.enforced:
            return self.raw["users_clean"].select(*columns)
        return keys.enforced_users(self.raw["users_clean"], columns)

    @cached_property
    def users(self) -> DataFrame:
        """Enforced users with every declared column."""
        return self.users_with(schemas.USERS.fieldNames())

    @cached_property
    def profiles(self) -> DataFrame:
        """Enforced users with the columns the features carry."""
        return self.users_with(feat.PROFILE_COLUMNS)

    @cached_property
    def contacts(self) -> DataFrame:
        """Enforced users with the columns reports join for contact details."""
        return self.users_with(["user_id", "name", "email", "plan", "country"])

    @cached_property
    def orders(self) -> DataFrame:
        if self.enforced:
            return self.raw["orders_clean"].select(*feat.ORDER_COLUMNS)
        return keys.enforced_orders(self.raw["orders_clean"], feat.ORDER_COLUMNS)

    @cached_property
    def events(self) -> DataFrame:
        if self.enforced:
            return self.raw["events_clean"].select(*feat.EVENT_COLUMNS)
        return keys.enforced_events(self.raw["events_clean"], feat.EVENT_COLUMNS)

    # Analytics layer -------------------------------------------------------------

    @cached_property
    def snapshot(self) -> DataFrame:
        # A maximum is unchanged by exact copies, so the snapshot reads keyed rows
        # directly instead of waiting for the de-duplication shuffle.
        keyed = self.raw["orders_clean"].where(F.col("order_id").isNotNull())
        return feat.snapshot_anchor(keyed, self.cfg)

    @cached_property
    def order_aggregates(self) -> DataFrame:
        return feat.order_aggregates(self.orders, self.profiles, self.snapshot, self.cfg)

    @cached_property
    def features(self) -> DataFrame:
        return self._pin(feat.user_features(self.profiles, self.orders, self.events, self.cfg, self.snapshot))

    @cached_property
    def bounds(self) -> DataFrame:
        return self._pin(scoring.exact_bounds(self.features, self.cfg))

    @cached_property
    def scored(self) -> DataFrame:
        """Every feature column of scored users plus sub-scores, churn score and segment."""
        # Stored, since all reports read it: inlined into every condition on them, the
        # scores would be worked out many times for each user.
        return self._pin(scoring.score_features(self.features, self.bounds, self.cfg))

    @cached_property
    def scores(self) -> DataFrame:
        return self.scored.select(*scoring.CHURN_SCORE_COLUMNS)

    @cached_property
    def exposed(self) -> DataFrame:
        """``risk`` without the ranks, which cost a sort of all users."""
        return risk.exposed_users(self.scores, self.cfg)

    @cached_property
    def risk(self) -> DataFrame:
        return risk.revenue_at_risk(self.scores, self.cfg)

    # Business layer --------------------------------------------------------------

    def report(self, name: str) -> DataFrame:
        """One of the five published reports by name."""
        builders = {
            "churn_risk_users": lambda: reports.churn_risk_users(self.risk, self.contacts, self.cfg),
            "vip_customers": lambda: reports.vip_customers(self.features, self.scores, self.contacts, self.cfg),
            "reengagement_targets": lambda: reports.reengagement_targets(self.exposed, self.contacts, self.cfg),
            "revenue_loss_summary": lambda: reports.revenue_loss_summary(self.exposed),
            "cohort_revenue_analysis": lambda: reports.cohort_revenue_analysis(self.scored),
        }
        return builders[name]()


REPORT_NAMES = (
    "churn_risk_users",
    "vip_customers",
    "reengagement_targets",
    "revenue_loss_summary",
    "cohort_revenue_analysis",
)

DERIVED_TABLES = ("user_features", "churn_scores", "revenue_at_risk")

INPUT_TABLES = tuple(schemas.INPUTS)
