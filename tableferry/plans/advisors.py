"""Advisors that propose a migration plan and revise it based on the rows rejected in trial runs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql.types import StringType

from tableferry.errors import ModelResponseError
from tableferry.execution import parallel_map
from tableferry.functions.columns import columns_of_type
from tableferry.functions.nulls import NULL_POLICIES
from tableferry.language_model import LanguageModel, request_json
from tableferry.operators.kinds import infer_kinds
from tableferry.operators.profiling import sample_rows
from tableferry.plans.conversions import READERS, STEPS
from tableferry.plans.drafting import draft_plan, with_generated_key
from tableferry.plans.outlines import FORMAT_READERS, plan_from_outline
from tableferry.plans.plan import ColumnPlan, MigrationPlan, TablePlan
from tableferry.plans.routes import Route
from tableferry.snapshots.snapshot import Snapshot, SnapshotTable

SOURCE_CONTEXT_MEASURES = ("total_rows", "null_cells", "max_text_length")

_PLAN_PROMPT = """\
Plan the migration of these tables from {source} to {target}. Every source column must be kept.
Start from the latest plan and fix all that its trial found. Use only the listed
steps and readers. Reply with the whole plan as one JSON object of the same shape."""

_OUTLINE_PROMPT = """\
Plan the migration of these tables from {source} to {target} so that every row loads, and fix all that
earlier trials found. Reply with one JSON object. Its member "tables" has, for each table: "nulls", one of
the null policies; "columns", with any of "form", "lenient", "max_length" and "required" per column;
"primary_key"; and "foreign_keys", each with "columns", "parent" and "lenient"."""


class Finding(NamedTuple):
    """A rejection reason for one table in a trial run, with the malformed values from an example row."""

    table: str
    reason: str
    rows: int
    example: str | None


class Trial(NamedTuple):
    """The result of a trial run: the plan, and any rejections or error it produced."""

    plan: MigrationPlan | None
    findings: Sequence[Finding] = ()
    error: str | None = None
    rejected_rows: Mapping[str, int] | None = None


@dataclass(frozen=True)
class SourceContext:
    """Information about the source that is available to advisors. Properties are computed lazily and cached."""

    route: Route
    snapshot: Snapshot

    @cached_property
    def draft(self) -> MigrationPlan:
        """The route's draft plan, with the kinds of undeclared string columns inferred from a full scan."""
        tables = parallel_map(
            self.snapshot.folder.spark, self._with_inferred_kinds, self.snapshot.tables
        )
        return draft_plan(
            self.route,
            replace(self.snapshot, tables=dict(zip(self.snapshot.tables, tables))),
        )

    @cached_property
    def profile(self) -> list[dict]:
        return [
            row.asDict()
            for row in self.snapshot.profile(SOURCE_CONTEXT_MEASURES).collect()
        ]

    @cached_property
    def samples(self) -> dict[str, list[dict]]:
        tables = self.snapshot.database().tables
        return {
            name: [row.asDict() for row in sample_rows(df).collect()]
            for name, df in tables.items()
        }

    def _with_inferred_kinds(self, table_name: str) -> SnapshotTable:
        table = self.snapshot.tables[table_name]
        df = self.snapshot.read(table_name)
        spec = table.spec
        excluded_cols = {*spec.kinds, *spec.primary_key}.union(
            *(key.columns for key in spec.foreign_keys)
        )
        if not (
            cols_to_infer := [
                column
                for column in columns_of_type(df, StringType)
                if column not in excluded_cols
            ]
        ):
            return table
        inferred_kinds = {
            row.column_name: row.kind
            for row in infer_kinds(df, cols_to_infer).filter("kind <> 'text'").collect()
        }
        return replace(
            table, spec=replace(spec, kinds={**inferred_kinds, **spec.kinds})
        )


Advisor = Callable[[SourceContext, Sequence[Trial]], MigrationPlan]


@dataclass(frozen=True)
class ModelAdvisor:
    """Requests a plan from a language model. The response only names predefined steps, so it cannot execute code."""

    model: LanguageModel

    def __call__(
        self, briefing: SourceContext, trials: Sequence[Trial]
    ) -> MigrationPlan:
        latest_plan = (
            next((trial.plan for trial in reversed(trials) if trial.plan), None)
            or briefing.draft
        )
        prompt_context = _build_prompt_context(briefing, trials)
        prompt_context |= {
            "steps": list(STEPS),
            "readers": list(READERS),
            "latest_plan": latest_plan.to_dict(),
        }
        prompt = _PLAN_PROMPT.format(
            source=briefing.route.source_dialect, target=briefing.route.engine.name
        )
        try:
            return MigrationPlan.from_dict(
                request_json(self.model, prompt, prompt_context)
            )
        except (KeyError, TypeError) as error:
            raise ModelResponseError(
                f"the model's reply is not a plan: {error!r}"
            ) from error


@dataclass(frozen=True)
class OutlineAdvisor:
    """Requests a plan from a language model in the compact ``plans.outlines`` format, without a starting draft."""

    model: LanguageModel

    def __call__(
        self, briefing: SourceContext, trials: Sequence[Trial]
    ) -> MigrationPlan:
        latest_plan = next(
            (trial.plan.to_dict() for trial in reversed(trials) if trial.plan), None
        )
        prompt_context = _build_prompt_context(briefing, trials)
        prompt_context |= {
            "null_policies": list(NULL_POLICIES),
            "forms": list(FORMAT_READERS),
            "latest_plan_in_full": latest_plan,
        }
        prompt = _OUTLINE_PROMPT.format(
            source=briefing.route.source_dialect, target=briefing.route.engine.name
        )
        schemas = {
            name: table.schema for name, table in briefing.snapshot.tables.items()
        }
        try:
            return plan_from_outline(
                request_json(self.model, prompt, prompt_context, strict=True),
                schemas,
                briefing.route.engine.name,
            )
        except (AttributeError, KeyError, TypeError) as error:
            raise ModelResponseError(
                f"the model's reply is not a plan: {error!r}"
            ) from error


def cautious_advisor(briefing: SourceContext, trials: Sequence[Trial]) -> MigrationPlan:
    """Propose a plan without a model, starting from the inferred types and relaxing rules that reject rows.

    A column with malformed values first accepts more null and boolean representations, then falls
    back to text if that is not enough. Key constraints that the data violates are dropped.
    """
    if not trials:
        return briefing.draft
    plan, findings, error, _ = trials[-1]
    if error:
        raise ModelResponseError(f"no rule helps against this: {error}")
    rejections = {(finding.table, finding.reason) for finding in findings}
    tables = [
        _with_relaxed_rules(table, rejections, briefing.route) for table in plan.tables
    ]
    pk_changed_tables = {
        old.name
        for old, new in zip(plan.tables, tables)
        if old.primary_key != new.primary_key
    }
    # Rows may be orphaned only because their parent keys failed to parse, so retry foreign keys to revised parents.
    revised_tables = {old.name for old, new in zip(plan.tables, tables) if old != new}

    def drop_invalid_foreign_keys(table: TablePlan) -> TablePlan:
        violated_keys = {
            key
            for key in table.foreign_keys
            if (table.name, f"no_parent:{','.join(key.columns)}") in rejections
        }
        retained_keys = [
            key
            for key in table.foreign_keys
            if key not in violated_keys or key.parent in revised_tables
        ]
        return replace(
            table,
            foreign_keys=tuple(
                key for key in retained_keys if key.parent not in pk_changed_tables
            ),
        )

    return replace(plan, tables=tuple(map(drop_invalid_foreign_keys, tables)))


def _build_prompt_context(briefing: SourceContext, trials: Sequence[Trial]) -> dict:
    trial_results = [
        {
            "error": trial.error,
            "rejections": [finding._asdict() for finding in trial.findings],
        }
        for trial in trials
    ]
    return {
        "profile": briefing.profile,
        "sample_rows": briefing.samples,
        "trials": trial_results,
    }


def _with_relaxed_rules(
    table: TablePlan, rejections: set[tuple[str, str]], route: Route
) -> TablePlan:
    def relax_column(column_plan: ColumnPlan) -> ColumnPlan:
        if (table.name, f"malformed:{column_plan.name}") not in rejections:
            return column_plan
        if "null_broad" not in column_plan.steps:
            reader = (
                "flag" if column_plan.reader == "zero_or_one" else column_plan.reader
            )
            return replace(
                column_plan, steps=(*column_plan.steps, "null_broad"), reader=reader
            )
        text_steps = ("to_text", *route.steps["string"])
        return replace(column_plan, steps=text_steps, reader=None, native_type=None)

    table = replace(table, columns=tuple(map(relax_column, table.columns)))
    pk_violation_reasons = {
        "duplicate_key",
        *(f"null_key:{name}" for name in table.primary_key),
    }
    if not any((table.name, reason) in rejections for reason in pk_violation_reasons):
        return table
    return (
        with_generated_key(table)
        if route.engine.requires_primary_key
        else replace(table, primary_key=())
    )
