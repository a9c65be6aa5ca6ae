"""Iterative migration: validate plans against the full snapshot and revise them until one passes."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.errors import (
    STATEMENT_ERRORS,
    ModelResponseError,
    MigrationError,
    error_text,
)
from tableferry.execution import prepend_literal_columns, create_local_df, union_all
from tableferry.functions.text import abbreviate
from tableferry.migration.migrate import SNAPSHOT_FOLDER, Migration, save_plan
from tableferry.migration.outcome import recorded_run
from tableferry.migration.runner import Converter
from tableferry.model import Database
from tableferry.operators.constraints import REASONS
from tableferry.operators.profiling import profile_tables
from tableferry.plans.advisors import (
    SOURCE_CONTEXT_MEASURES,
    Advisor,
    SourceContext,
    Finding,
    Trial,
    cautious_advisor,
)
from tableferry.plans.checking import check_plan
from tableferry.plans.conversions import MALFORMED
from tableferry.plans.drafting import get_required_measures, resolve_target_names
from tableferry.plans.plan import MigrationPlan
from tableferry.plans.routes import Route, find_route
from tableferry.sinks.target import Target
from tableferry.snapshots.snapshot import export_snapshot
from tableferry.storage import Location

MAX_ATTEMPTS = 10
HISTORY_COLUMNS = (
    "attempt int, table_name string, outcome string, broken_rows bigint, loaded_rows bigint, null_cells bigint, "
    "error_text string"
)

_EXAMPLE_WIDTH = 200

_log = logging.getLogger(__name__)


class Refinement(NamedTuple):
    """A successful migration and all of its trials, including the one that passed."""

    migration: Migration
    trials: Sequence[Trial]

    def history(self) -> DataFrame:
        """Return the ``outcome`` (no_plan, failed or loaded) and rejected row count per attempt and table.

        ``loaded_rows`` and ``null_cells`` are read from the target and set only for the successful attempt.
        """
        profile_df = profile_tables(
            self.migration.database().tables, ["total_rows", "null_cells"]
        )
        totals = (
            profile_df.groupBy("table_name")
            .agg(F.max("total_rows"), F.sum("null_cells"))
            .collect()
        )
        return _build_history(
            self.migration.target.spark,
            self.trials,
            {name: stats for name, *stats in totals},
        )


class PlanAttemptsExhausted(MigrationError):
    """Raised when no plan passes within the attempt limit. ``history`` holds the outcome of each attempt."""

    def __init__(self, message: str, history: DataFrame) -> None:
        super().__init__(message)
        self.history = history


def refine_migration(
    route: str | Route,
    source: Database,
    target: Target,
    work_dir: str,
    *,
    advisor: Advisor = cautious_advisor,
    max_attempts: int = MAX_ATTEMPTS,
    collation: str | None = None,
    snapshot_format: str = "csv",
) -> Refinement:
    """Export the source once, then try the advisor's plans until one passes validation and loads.

    A plan passes only if it rejects no rows. Each trial counts direct violations, not cascading rejections, and
    converts only the tables whose plan has changed. The target is not modified until a plan passes. Each attempt
    is logged under ``attempts`` in the migration folder. ``collation`` always overrides the advisor's choice.
    """
    route = find_route(route)
    folder = Location(source.spark, work_dir).fresh(route.name)
    with recorded_run(folder) as details:
        measures = sorted({*get_required_measures(route), *SOURCE_CONTEXT_MEASURES})
        snapshot = export_snapshot(
            source, (folder / SNAPSHOT_FOLDER).path, snapshot_format, measures
        )
        context = SourceContext(route, snapshot)
        converter = Converter.of_snapshot(snapshot)
        target_names = {
            name: resolved.table
            for name, resolved in resolve_target_names(route.engine, snapshot).items()
        }
        trials: list[Trial] = []
        while len(trials) < max_attempts:
            plan, results, run_dir = None, None, folder.fresh("run")
            try:
                plan = replace(advisor(context, tuple(trials)), collation=collation)
                _require_same_tables(plan, target_names, route)
                check_plan(
                    plan,
                    {
                        name: table.schema.names
                        for name, table in snapshot.tables.items()
                    },
                )
            except MigrationError as error:
                trial = Trial(plan, error=error_text(error))
            else:
                trial = Trial(plan, rejected_rows=Counter())
                try:
                    trial = _diagnose_plan(plan, converter.diagnose(plan, run_dir))
                    results = (
                        None
                        if trial.findings
                        else (conversion := converter.convert(plan, run_dir)).load(
                            target
                        )
                    )
                except (MigrationError, *STATEMENT_ERRORS) as error:
                    trial = trial._replace(error=error_text(error))
            trials.append(trial)
            _log_attempt(folder, len(trials), trial)
            if results:
                save_plan(folder, route, plan, snapshot)
                details.update(
                    attempts=len(trials),
                    tables=[result._asdict() for result in results],
                )
                return Refinement(
                    Migration(folder, target, conversion, results), trials
                )
        history = _build_history(
            source.spark, trials, dict.fromkeys(target_names.values())
        )
        raise PlanAttemptsExhausted(
            f"no plan passed in {max_attempts} attempts: {_describe_failure(trials[-1])}",
            history,
        )


def _require_same_tables(
    plan: MigrationPlan, target_names: Mapping[str, str], route: Route
) -> None:
    """Raise unless the plan uses the route's engine and the expected source-to-target table mapping."""
    engine = route.engine.name
    expected = sorted(target_names.items())
    if (
        sorted((table.source, table.name) for table in plan.tables) != expected
        or plan.engine != engine
    ):
        raise ModelResponseError(
            f"the plan must be for {engine} and have the source and target tables {expected}"
        )


def _diagnose_plan(
    plan: MigrationPlan, flagged_tables: Mapping[str, DataFrame]
) -> Trial:
    """Build a trial with one finding per table and rejection reason, plus each table's rejected row count."""
    rejections_df = union_all(
        prepend_literal_columns(
            df.select(F.posexplode(REASONS).alias("place", "reason"), MALFORMED),
            table=name,
        )
        for name, df in flagged_tables.items()
    )
    agg_exprs = (
        F.count("*"),
        F.min(abbreviate(F.col(MALFORMED), _EXAMPLE_WIDTH)),
        F.count_if(F.col("place") == 0),
    )
    findings, rejected_counts = [], Counter()
    for *finding_fields, first_reason_count in (
        rejections_df.groupBy("table", "reason").agg(*agg_exprs).collect()
    ):
        findings.append(Finding(*finding_fields))
        rejected_counts[findings[-1].table] += first_reason_count
    return Trial(plan, sorted(findings), rejected_rows=rejected_counts)


def _get_trial_outcome(trial: Trial) -> str:
    if trial.rejected_rows is None:
        return "no_plan"
    return "failed" if _describe_failure(trial) else "loaded"


def _describe_failure(trial: Trial) -> str | None:
    messages = [
        f"{finding.table}: {finding.reason} in {finding.rows} rows"
        for finding in trial.findings
    ]
    return trial.error or "; ".join(messages) or None


def _log_attempt(folder: Location, attempt: int, trial: Trial) -> None:
    _log.info(
        "attempt %d: %s %s",
        attempt,
        _get_trial_outcome(trial),
        _describe_failure(trial) or "",
    )
    record = {
        "outcome": _get_trial_outcome(trial),
        "problem": _describe_failure(trial),
        "plan": trial.plan and trial.plan.to_dict(),
    }
    (folder / "attempts" / f"{attempt:02d}.json").write_json(record)


def _build_history(
    spark: SparkSession,
    trials: Sequence[Trial],
    table_stats: Mapping[str, Sequence[int] | None],
) -> DataFrame:
    records = []
    for attempt, trial in enumerate(trials, 1):
        outcome = _get_trial_outcome(trial)
        for name, stats in table_stats.items():
            rejected_count = None if outcome == "no_plan" else trial.rejected_rows[name]
            target_stats = stats if outcome == "loaded" else (None, None)
            records.append(
                (
                    attempt,
                    name,
                    outcome,
                    rejected_count,
                    *target_stats,
                    _describe_failure(trial),
                )
            )
    return create_local_df(spark, records, HISTORY_COLUMNS)
