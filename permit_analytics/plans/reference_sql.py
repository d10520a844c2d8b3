"""Reference SQL of the jobs, for checking them against an independent SQL engine (DuckDB dialect).

Each ``.sql`` file beside this module is one SELECT over the input tables or over other files' results, named
for what it computes. ``reference_sql(name)`` chains a file with the files it reads into one WITH query.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent

# The results each SQL file reads besides the input tables.
READS: dict[str, tuple[str, ...]] = {
    "tag_permits": ("scoped_permits",),
    "adu_candidates": ("scoped_permits",),
    "first_inspection": ("union_inspections",),
    "approved_inspection_count": ("union_inspections",),
    "inspection_features": ("tag_permits", "approved_inspection_count", "first_inspection"),
    "permit_performance": ("inspection_features",),
    "measured_permits": ("permit_performance",),
    "freshness_weights": ("measured_permits",),
    "distinct_licenses": ("measured_permits",),
    "yearly_activity": ("measured_permits",),
    "fastest_adu_builders": ("measured_permits",),
    "filter_funnel": ("tag_permits", "inspection_features", "permit_performance", "measured_permits"),
    "yearly_adu_trend": ("measured_permits",),
    "adu_permits_by_zip": ("measured_permits",),
    "double_counted_inspections": ("union_inspections",),
    "inspection_outcomes_by_type": ("union_inspections",),
    "candidate_coverage": ("adu_candidates",),
    "directory_features": ("dedupe_profiles",),
    "contractor_rollup": ("measured_permits",),
    "contractor_features_unfilled": ("contractor_rollup", "directory_features"),
    "contractor_features": ("contractor_features_unfilled",),
    "adu_builder_permits": ("contractor_features_unfilled", "measured_permits"),
    "training_cohort": ("contractor_features",),
    "scoring_cohort": ("contractor_features",),
    "feature_vectors": ("training_cohort",),
    "stand_in_folds": ("training_cohort",),
    "stand_in_rankings": ("stand_in_folds",),
    "stand_in_ap": ("stand_in_rankings",),
    "average_precision": ("stand_in_ap", "stand_in_folds"),
    "compare_rankers": ("stand_in_ap",),
    "top_k": ("stand_in_rankings",),
    "baseline_rankings": ("stand_in_rankings",),
    "rmse_report": ("stand_in_folds",),
    "rank_by_prediction": ("scoring_cohort",),
}


def _text(name: str) -> str:
    return (HERE / f"{name}.sql").read_text().strip().rstrip(";")


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in READS.get(name, ()):
        _order(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def reference_sql(name: str) -> str:
    """One SQL query computing ``name`` from the input tables."""
    chain = _order(name, [])
    if len(chain) == 1:
        return _text(name)
    ctes = ",\n".join(f"{n} AS (\n{_text(n)}\n)" for n in chain)
    return f"WITH {ctes}\nSELECT * FROM {name}"


def available() -> list[str]:
    """Names with reference SQL, excluding intermediate results that are not jobs."""
    internal = {"scoped_permits", "contractor_rollup", "contractor_features_unfilled", "stand_in_folds",
                "stand_in_rankings", "stand_in_ap"}
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem not in internal)
