"""Detect stale monthly snapshots and published tables in a datamart.

Each snapshot has a version and records the input versions it was built from, so no explicit
invalidation is needed. If a recorded version differs from the current one, the output and everything
downstream of it are stale. These checks only read metadata and never write.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from hashlib import sha256

from lendlake.folders import Folder
from lendlake.months import as_date
from lendlake.plans.datamart import (
    DEFINITION,
    FEATURE_STORE,
    LABEL_STORE,
    NEXT_LABEL_STORE,
    Datamart,
    LabelDefinition,
    StaleTableError,
)
from lendlake.sources.feeds import (
    ALL_FEEDS,
    ATTRIBUTES,
    CLICKSTREAM,
    FINANCIALS,
    LOANS,
    Feed,
)
from lendlake.sources.snapshots import Increment, InputVersions, SnapshotMetadata

TRAINING_TABLE = "gold/labelled_features"
SERVING_TABLE = "gold/latest_customer_features"
OCCUPATION_TABLE = "gold/occupation_history"
FORWARD_FILLED_STORE = "gold/features_carried_forward"
SCORES_TABLE = "gold/customer_scores"
LOAN_SCORES_TABLE = "gold/default_scores"
SCORECARD = "models/scorecard"
DEFAULT_MODEL = "models/default_model"

# Sidecar file with a saved model's weights digest and training data lineage.
MODEL_METADATA_FILE = "_MODEL"


def bronze_name(feed: Feed) -> str:
    return f"bronze/{feed.name}"


def silver_name(feed: Feed) -> str:
    return f"silver/{feed.name}"


def quarantine_name(feed: Feed) -> str:
    return f"quarantine/{feed.name}"


# Each month is built from the same month of its sources, and is expected once the first has it.
MONTHLY_SOURCES: dict[str, tuple[str, ...]] = {
    **{silver_name(feed): (bronze_name(feed),) for feed in ALL_FEEDS},
    FEATURE_STORE: tuple(map(silver_name, (CLICKSTREAM, FINANCIALS, ATTRIBUTES))),
    LABEL_STORE: (silver_name(LOANS),),
}

# These stores are built on demand and only contain the months their jobs were run for.
OPTIONAL_SOURCES: dict[str, tuple[str, ...]] = {
    **{quarantine_name(feed): (bronze_name(feed),) for feed in ALL_FEEDS},
    FORWARD_FILLED_STORE: MONTHLY_SOURCES[FEATURE_STORE],
}
_SOURCES = MONTHLY_SOURCES | OPTIONAL_SOURCES

# Each published table depends on these feeds' silver data for every month in its period.
PUBLISHED_FEEDS: dict[str, tuple[Feed, ...]] = {
    TRAINING_TABLE: (LOANS, FINANCIALS, ATTRIBUTES, CLICKSTREAM),
    SERVING_TABLE: (FINANCIALS, ATTRIBUTES, CLICKSTREAM),
    OCCUPATION_TABLE: (ATTRIBUTES,),
    SCORES_TABLE: (FINANCIALS, ATTRIBUTES, CLICKSTREAM),
    LOAN_SCORES_TABLE: (LOANS, FINANCIALS, ATTRIBUTES, CLICKSTREAM),
}


class Lineage:
    """Version lineage for ``months`` (all by default). Snapshot metadata is read lazily and cached."""

    def __init__(self, mart: Datamart, months: Iterable[date] | None = None) -> None:
        self._mart = mart
        self._months = None if months is None else list(months)
        self._notes: dict[str, dict[date, SnapshotMetadata | None]] = {}

    def notes(self, store: str) -> dict[date, SnapshotMetadata | None]:
        if store not in self._notes:
            self._notes[store] = self._mart.named(store).snapshots(self._months)
        return self._notes[store]

    def inputs(
        self,
        store: str,
        months: Iterable[date],
        definition: LabelDefinition | None = None,
    ) -> InputVersions:
        """Return the current input versions for ``months`` of a store.

        Labels also depend on their definition, and forward-filled features on the earlier ``months``.
        """
        extra_inputs = {}
        if store == LABEL_STORE:
            extra_inputs[DEFINITION] = str(definition or self._mart.label_definition())
        sources = {name: self.notes(name) for name in _SOURCES[store]}
        inputs, history_hash = {}, sha256()
        for month in sorted(months):
            versions = {
                name: snapshots[month].version
                for name, snapshots in sources.items()
                if snapshots.get(month)
            }
            if store == FORWARD_FILLED_STORE:
                history_hash.update(
                    repr([versions.get(name) for name in _SOURCES[store][1:]]).encode()
                )
                extra_inputs["history"] = history_hash.hexdigest()
            inputs[month] = extra_inputs | versions
        return inputs

    def stale_months(self, store: str) -> list[date]:
        """Return the months that are incomplete, missing, or built from changed or stale inputs."""
        snapshots = self.notes(store)
        stale = {month for month, meta in snapshots.items() if meta is None}
        if sources := _SOURCES.get(store):
            upstream_stale = [set(self.stale_months(source)) for source in sources]
            expected_months = (
                {*self.notes(sources[0]), *upstream_stale[0]}
                if store in MONTHLY_SOURCES
                else ()
            )
            expected_inputs = self.inputs(store, {*snapshots, *expected_months})
            stale |= {
                *_find_stale_months(expected_inputs, snapshots),
                *(expected_inputs.keys() & set().union(*upstream_stale)),
            }
            if store == FORWARD_FILLED_STORE:
                first_stale_month = min(
                    set().union(*upstream_stale[1:]), default=date.max
                )
                stale |= {month for month in snapshots if month >= first_stale_month}
        return sorted(stale)

    def growth(self, store: str, month: date) -> dict[str, Sequence[Increment]] | None:
        """Return each source's appends since a month was built, or ``None`` after any other change."""
        meta = self.notes(store).get(month)
        expected_inputs = self.inputs(store, [month])[month]
        if not meta or meta.inputs.keys() - expected_inputs.keys():
            return None
        increments = {
            source: self.notes(source)[month].since(meta.inputs.get(source))
            for source in expected_inputs.keys() - {DEFINITION}
        }
        same_definition = meta.inputs.get(DEFINITION) == expected_inputs.get(DEFINITION)
        return (
            increments if same_definition and None not in increments.values() else None
        )

    def unstaged(
        self, months: Iterable[date], definition: LabelDefinition
    ) -> list[date]:
        """Return the months whose staged labels for a new definition are missing or stale."""
        expected_inputs = self.inputs(LABEL_STORE, months, definition)
        return _find_stale_months(expected_inputs, self.notes(NEXT_LABEL_STORE))

    def origin(self, table: str, months: Sequence[date]) -> dict:
        """Return the lineage metadata a table would have if published now for ``months``."""
        versions = {
            name: {
                str(m): meta and meta.version
                for m, meta in self.notes(name).items()
                if m in months
            }
            for name in map(silver_name, PUBLISHED_FEEDS[table])
        }
        return {"months": list(map(str, months)), "inputs": versions}

    def model_origin(self, path: str) -> dict:
        """Return a model's path and digest. Paths in the datamart are relative so it can be moved."""
        digest = self._model_note(path).get("sha256")
        return {"scorecard": self._mart.name_of(path), "sha256": digest}

    def model_of(self, table: str) -> str | None:
        """Return the path of the model that produced a scores table, if recorded."""
        name = (self._mart.origin(table) or {}).get("scorecard")
        return name and self._mart.path_of(name)

    def is_fresh(self, table: str, months: Sequence[date]) -> bool:
        """Return whether a table was published for exactly ``months`` from up-to-date silver data.

        Scores must also have been computed with their model's current weights.
        """
        stale = (
            m
            for feed in PUBLISHED_FEEDS[table]
            for m in self.stale_months(silver_name(feed))
        )
        model_path = self.model_of(table)
        expected_lineage = self.origin(table, months) | (
            self.model_origin(model_path) if model_path else {}
        )
        return self._mart.origin(table) == expected_lineage and not {*stale} & {*months}

    def outdated_models(self) -> list[str]:
        """Return the models whose silver inputs changed after training. A refresh never retrains."""
        outdated = []
        for name in (SCORECARD, DEFAULT_MODEL):
            fitted_on = self._model_note(self._mart.path_of(name)).get("fitted_on")
            if fitted_on and fitted_on != self.origin(
                TRAINING_TABLE, list(map(as_date, fitted_on["months"]))
            ):
                outdated.append(name)
        return outdated

    def stale_tables(self) -> list[str]:
        published = [name for name in PUBLISHED_FEEDS if self._mart.has(name)]
        return [
            name
            for name in published
            if not self.is_fresh(name, self._mart.period_of(name))
        ]

    def everything_stale(self) -> Mapping[str, list[date | None]]:
        """Return stale months by store, in build order. Stale published tables map to ``[None]``."""
        stale_by_store = {
            name: months for name in _SOURCES if (months := self.stale_months(name))
        }
        return stale_by_store | {name: [None] for name in self.stale_tables()}

    def require_fresh(self, store: str, excused: Iterable[date] = ()) -> None:
        if stale := sorted(set(self.stale_months(store)) - set(excused)):
            raise StaleTableError(f"{self._mart.root}/{store}", stale)

    def _model_note(self, path: str) -> dict:
        return Folder(self._mart.spark, path).read_note(MODEL_METADATA_FILE) or {}


def _find_stale_months(
    expected_inputs: InputVersions, snapshots: Mapping[date, SnapshotMetadata | None]
) -> list[date]:
    return [
        m
        for m, inputs in expected_inputs.items()
        if not snapshots.get(m) or snapshots[m].inputs != inputs
    ]
