"""Release gate: check daily batches for freshness and quality before loading the curated table."""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.functions.columns import explode_variants, first_matching_label
from curbstone.functions.numbers import ratio_at_least
from curbstone.functions.times import (
    truncate_to_day,
    hours_between,
    truncate_to_month,
    time_literal,
    utc_now,
)
from curbstone.operators.lookup import Lookup
from curbstone.operators.rules import passes_all_rules, pass_counts
from curbstone.plans.trips.layers import CLEAN_TRIPS, CLEANING_RULES, clean, stage
from curbstone.sources.run_store import Run, RunStore
from curbstone.sources.tables import RAW_TRIPS, RELEASE_APPROVALS

_TRIPS_SCHEMA = f"{CLEAN_TRIPS.ddl}, load_date date"
_ARRIVALS_SCHEMA = "load_date date, total_rows bigint, last_loaded_at timestamp_ntz"
_DECISIONS_SCHEMA = """
    load_date date, total_rows bigint, fresh boolean, lowest_pass_rate double, status string,
    released_rows bigint
"""
_AUDIT_SCHEMA = """
    load_date date, checkpoint string, passed boolean, detail string, actor string,
    at_ts timestamp_ntz, approval_id bigint
"""


class ReleaseGate:
    """Releases or holds entire daily batches, and writes an audit record per check to `store`.

    A batch contains all rows with the same load date. It passes the freshness check if any trip
    was picked up at most `max_age_hours` before it was loaded. It passes the quality check if at
    least `min_pass_rate` of its rows pass each cleaning rule. The date lists collected to the
    driver are bounded by the number of calendar days.
    """

    def __init__(
        self, store: RunStore, max_age_hours: float = 24, min_pass_rate: float = 0.95
    ):
        self.store = store
        self.max_age_hours = max_age_hours
        self.min_pass_rate = min_pass_rate

    def submit(self, raw_df: DataFrame) -> bool:
        """Evaluate the new daily batches in `raw_df`. Return False if there is no new data.

        New batches must be complete. For previously evaluated batches, only the load timestamps
        are read. If such a batch has gained rows, its new trips are stored as `late_trips` and
        logged without blocking the other batches.
        """
        previous_counts_df = (
            self._arrivals()
            .groupBy("load_date")
            .agg(F.max("total_rows").alias("seen_rows"))
        )
        arrivals_df, changed_dates = runtime.checkpoint_with_metrics(
            raw_df.groupBy(truncate_to_day("loaded_at").alias("load_date"))
            .agg(
                F.count("*").alias("total_rows"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
            .join(previous_counts_df, "load_date", "left")
            .where(F.col("total_rows") > F.zeroifnull("seen_rows")),
            new=_collect_load_dates(F.isnull("seen_rows")),
            grown=_collect_load_dates(F.isnotnull("seen_rows")),
        )
        if not changed_dates["new"] and not changed_dates["grown"]:
            return False
        decisions_df, dates_by_status = runtime.checkpoint_with_metrics(
            self._judge(_filter_by_load_dates(raw_df, changed_dates["new"])),
            **{
                status: _collect_load_dates(F.col("status") == status)
                for status in ("released", "held")
            },
        )
        audit_df = _build_audit_records(
            decisions_df,
            freshness=(F.col("fresh"), f"a pickup within {self.max_age_hours} hours"),
            quality=(F.col("sound"), f"pass rates of at least {self.min_pass_rate}"),
        )
        late_audit_df = _build_audit_records(
            arrivals_df.where(F.isnotnull("seen_rows")),
            completeness=(F.lit(False), "rows arrived after the day was decided"),
        )
        with self.store.run("gate") as run:
            _write_by_month(
                run,
                "curated",
                _clean_trips(
                    _filter_by_load_dates(raw_df, dates_by_status["released"])
                ),
            )
            _write_by_month(
                run, "held", _filter_by_load_dates(raw_df, dates_by_status["held"])
            )
            if changed_dates["grown"]:
                _write_by_month(
                    run, "late", self._unseen_trips(raw_df, changed_dates["grown"])
                )
            run.write("arrivals", arrivals_df.drop("seen_rows"))
            run.write("decisions", decisions_df.select(*self.decisions().columns))
            run.write("audit", audit_df.union(late_audit_df))
        return True

    def approve(self, approvals_df: DataFrame) -> bool:
        """Release each pending batch using its earliest valid approval in `approvals_df`.

        An approval is valid if its batch was held, it has an actor, and it was issued once the
        batch had fully arrived. Invalid approvals go to `quarantine`. Return False if nothing is
        newly released or quarantined.
        """
        completion_times_df = (
            self._arrivals()
            .groupBy("load_date")
            .agg(F.min("last_loaded_at").alias("since"))
        )
        decision_lookup = Lookup.computed(
            self.decisions().join(completion_times_df, "load_date")
        )
        error = first_matching_label(
            {
                "unknown_day": F.isnull("status"),
                "not_held": F.col("status") != "held",
                "missing_actor": F.isnull("actor"),
                "premature": F.col("decided_at") < F.col("since"),
            }
        )
        validated_df = decision_lookup.join_to(
            approvals_df.distinct(), ["load_date"]
        ).withColumn("error", error)
        rejected_df = validated_df.where(F.isnotnull("error")).select(
            *self.quarantine().columns
        )
        rejected_df = runtime.checkpoint(rejected_df.subtract(self.quarantine()))
        earliest_approval = F.min(
            F.struct("decided_at", "approval_id", "actor", "reason")
        ).alias("first")
        approved_df, metrics = runtime.checkpoint_with_metrics(
            validated_df.where(F.isnull("error"))
            .groupBy("load_date")
            .agg(earliest_approval)
            .join(self._approvals(), "load_date", "left_anti"),
            days=F.collect_set("load_date"),
        )
        if not metrics["days"] and rejected_df.isEmpty():
            return False
        audit_df = approved_df.selectExpr(
            "load_date",
            "'approval' AS checkpoint",
            "true AS passed",
            "first.reason AS detail",
            "first.actor",
            "first.decided_at AS at_ts",
            "first.approval_id",
        )
        with self.store.run("approval") as run:
            _write_by_month(run, "curated", _clean_trips(self._held(metrics["days"])))
            run.write("audit", audit_df)
            run.write("quarantine", rejected_df)
        return True

    def admit_late_trips(self, actor: str, reason: str = "late trips admitted") -> bool:
        """Release `late_trips`, except those in `waiting_days`. Return False if none qualify."""
        pending_lookup = Lookup.computed(self.waiting_days().select("load_date"))
        trips_df = runtime.checkpoint(
            pending_lookup.join_to(self.late_trips(), ["load_date"], "left_anti")
        )
        if trips_df.isEmpty():
            return False
        audit_df = _build_audit_records(
            trips_df.select("load_date").distinct(), late=(F.lit(True), reason)
        )
        with self.store.run("late") as run:
            _write_by_month(run, "admitted", trips_df)
            run.write("audit", audit_df.withColumn("actor", F.lit(actor)))
        return True

    def status(self) -> DataFrame:
        """Return each batch's status (released, approved or held), row counts and approval."""
        curated_counts_df = self.curated().groupBy("load_date").count()
        batches_df = self.decisions().join(curated_counts_df, "load_date", "left")
        return batches_df.join(self._approvals(), "load_date", "left").selectExpr(
            "load_date",
            "if(passed, 'approved', status) AS status",
            "total_rows",
            "zeroifnull(count) AS released_rows",
            "approval_id",
            "actor AS approved_by",
            "at_ts AS approved_at",
            "detail AS approval_reason",
        )

    def decisions(self) -> DataFrame:
        """Return the metrics and release decision for each load date."""
        return self.store.appended("decisions", _DECISIONS_SCHEMA)

    def audit(self) -> DataFrame:
        """Return the audit log, with one record per load date and check."""
        return self.store.appended("audit", _AUDIT_SCHEMA)

    def curated(self) -> DataFrame:
        """Return the clean trips from released and approved batches, plus admitted late trips."""
        return self._stored("curated", _TRIPS_SCHEMA).union(
            self._stored("admitted", _TRIPS_SCHEMA)
        )

    def late_trips(self) -> DataFrame:
        """Return clean trips that arrived after their batch was evaluated and await admission."""
        return self._stored("late", _TRIPS_SCHEMA).exceptAll(
            self._stored("admitted", _TRIPS_SCHEMA)
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid approvals, with the rejection reason in ``error``."""
        return self.store.appended(
            "quarantine", f"{RELEASE_APPROVALS.ddl}, error string"
        )

    def waiting_days(self) -> DataFrame:
        """Return the decisions for held batches that are pending approval."""
        held_df = self.decisions().where(F.col("status") == "held")
        return held_df.join(self._approvals(), "load_date", "left_anti")

    def waiting_rows(self) -> DataFrame:
        """Return the raw rows of the batches in `waiting_days`."""
        return self._held(
            self.waiting_days().agg(F.collect_set("load_date")).first()[0]
        )

    def _approvals(self) -> DataFrame:
        return self.audit().where(F.col("checkpoint") == "approval")

    def _arrivals(self) -> DataFrame:
        return self.store.appended("arrivals", _ARRIVALS_SCHEMA)

    def _held(self, load_dates: list[date]) -> DataFrame:
        return self._stored("held", f"{RAW_TRIPS.ddl}, load_date date", load_dates)

    def _stored(
        self, table: str, ddl: str, load_dates: list[date] | None = None
    ) -> DataFrame:
        df = self.store.appended(table, f"{ddl}, load_month date")
        if load_dates is not None:
            months = list({load_date.replace(day=1) for load_date in load_dates})
            df = df.where(
                F.col("load_month").isin(months) & F.col("load_date").isin(load_dates)
            )
        return df.drop("load_month")

    def _unseen_trips(self, raw_df: DataFrame, load_dates: list[date]) -> DataFrame:
        existing_df = _clean_trips(self._held(load_dates))
        for table in ("curated", "late"):
            existing_df = existing_df.unionByName(
                self._stored(table, _TRIPS_SCHEMA, load_dates)
            )
        return _clean_trips(_filter_by_load_dates(raw_df, load_dates)).exceptAll(
            existing_df
        )

    def _judge(self, raw_df: DataFrame) -> DataFrame:
        is_recent = hours_between("pickup_ts", "loaded_at").between(
            0, self.max_age_hours
        )
        min_pass_count = F.least(*(rule.name for rule in CLEANING_RULES))
        passes_quality = ratio_at_least(
            min_pass_count, "total_rows", self.min_pass_rate
        )
        passes_checks = F.col("fresh") & passes_quality
        decision_columns = {
            "lowest_pass_rate": min_pass_count / F.col("total_rows"),
            "sound": passes_quality,
            "status": F.when(passes_checks, "released").otherwise("held"),
            "released_rows": F.when(passes_checks, F.col("clean_rows")).otherwise(0),
        }
        return (
            stage(raw_df, keep=["loaded_at"])
            .groupBy(truncate_to_day("loaded_at").alias("load_date"))
            .agg(
                *pass_counts(CLEANING_RULES),
                (F.count_if(is_recent) > 0).alias("fresh"),
                F.count_if(passes_all_rules(CLEANING_RULES)).alias("clean_rows"),
            )
            .withColumns(decision_columns)
        )


def _collect_load_dates(condition: Column) -> Column:
    return F.collect_set(F.when(condition, F.col("load_date")))


def _filter_by_load_dates(raw_df: DataFrame, load_dates: list[date]) -> DataFrame:
    """Filter to `load_dates` and add ``load_date``. The range predicate enables file skipping."""
    start_ts = datetime.combine(min(load_dates, default=date.max), time.min)
    end_ts = datetime.combine(max(load_dates, default=date.max), time.max)
    in_range_df = raw_df.where(
        F.col("loaded_at").between(time_literal(start_ts), time_literal(end_ts))
    )
    dated_df = in_range_df.withColumn("load_date", truncate_to_day("loaded_at"))
    return dated_df.where(F.col("load_date").isin(load_dates))


def _clean_trips(raw_df: DataFrame) -> DataFrame:
    return clean(stage(raw_df, keep=["load_date"]))


def _write_by_month(run: Run, table: str, df: DataFrame) -> None:
    run.write(
        table,
        df.withColumn("load_month", truncate_to_month("load_date")),
        ["load_month"],
    )


def _build_audit_records(
    batches_df: DataFrame, **checks: tuple[Column, str]
) -> DataFrame:
    """Build an audit record per load date and check. Each check is a (passed, detail) tuple."""
    records = (
        {"checkpoint": F.lit(name), "passed": passed, "detail": F.lit(detail)}
        for name, (passed, detail) in checks.items()
    )
    audit_columns = [
        F.lit("release_gate").alias("actor"),
        time_literal(utc_now()).alias("at_ts"),
    ]
    return batches_df.select("load_date", explode_variants(records), *audit_columns)
