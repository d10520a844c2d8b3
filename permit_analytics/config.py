"""Rules and constants that define the numbers: permit scope, ADU text and code rules, dates and feature lists."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Permit types that count as building work.
BUILDING_TYPES = ("Bldg-Alter/Repair", "Bldg-Addition", "Bldg-New")

# Permit statuses that mean the work is finished, spelled exactly as the feed spells them.
FINISHED_STATUSES = ("Permit Finaled", "CofO Issued", "CofC Issued", "CofO on progress", "OK for Cofc")

# The only permit sub-type in scope.
DWELLING_SUB_TYPE = "1 or 2 Family Dwelling"

# Short-description patterns (Java regular expressions over the lower-cased text) that make a permit an ADU
# candidate, and the patterns that rule it out.
CANDIDATE_INCLUDE = r"accessory dwelling|adu|a.d.u|accessory|dwlling|dewlling|convert|^ab\s*[0-9]|^sb\s*[0-9]"
CANDIDATE_EXCLUDE = r"fire|sprinkler|installation"

# Words in the lower-cased full description that rule out an ADU tag.
DESCRIPTION_EXCLUDE = r"supplemental|sprinkler|fire"

# Permit-id code rule for ADU work: application year codes, type codes, and the type code that needs the
# original-permit supplement code.
ADU_YEAR_CODES = ("17", "18", "19", "20")
ADU_TYPE_CODES = ("010", "014")
ADU_SUPPLEMENT_TYPE_CODE = "016"
ORIGINAL_SUPPLEMENT_CODE = "000"

# An ADU permit must be issued strictly after this date.
ADU_ISSUED_AFTER = dt.date(2017, 1, 1)

# Inspection result that counts as an approval, exactly.
APPROVED = "Approved"

# Plausible durations and the outlier band of days per approved inspection.
MIN_APPROVED_INSPECTIONS = 3  # strictly more are needed
MIN_CONSTRUCTION_DAYS = 30  # strictly more
MAX_CONSTRUCTION_DAYS = 1000  # strictly fewer
NORM_LOW = 8.0  # inclusive
NORM_HIGH = 50.0  # inclusive

# Origins of the recency weights, and the date experience is measured to.
ADU_WEIGHT_ORIGIN = dt.date(2017, 1, 1)
NON_ADU_WEIGHT_ORIGIN = dt.date(2013, 1, 1)
EXPERIENCE_AS_OF = dt.date(2020, 7, 1)

# Years with their own feature columns.
FEATURE_YEARS = tuple(range(2013, 2021))

# Inspection date text format (month/day/four-digit year, padding optional).
INSPECTION_DATE_FORMAT = "M/d/yyyy"

# Model inputs, in the one order used for training and scoring.
MODEL_FEATURES = (
    "bldg_new_count", "bldg_alter_repair_count", "bldg_addition_count", "avg_construction_time",
    "proj_count_2020", "proj_count_2019", "proj_count_2018", "proj_count_2017", "proj_count_2016",
    "proj_count_2015", "avg_numb_insp_2020", "avg_numb_insp_2019", "avg_numb_insp_2018", "avg_numb_insp_2017",
    "avg_numb_insp_2016", "avg_numb_insp_2015", "avg_numb_insp_2014", "avg_numb_insp_2013", "proj_count_2014",
    "proj_count_2013", "experience", "non_adu_proj_count", "non_adu_avg_insp", "w_avg_time_per_insp",
)
LABEL = "adu_performance_score"

# Directory profile columns holding project-count texts such as '12 projects'.
PROJECT_COUNT_COLUMNS = (
    "projects_2020", "projects_2019", "projects_2018", "projects_2017", "projects_2016", "home_additions",
    "new_constructions", "kitchen_remodels", "garage_constructions", "cost_under_5k", "cost_5k_20k",
    "cost_20k_50k", "cost_50k_100k", "cost_100k_250k", "cost_250k_500k", "cost_500k_1m",
)

# Directory count columns that join the contractor feature table.
DIRECTORY_COUNT_FEATURES = (
    "home_additions", "new_constructions", "garage_constructions", "cost_under_5k", "cost_5k_20k",
    "cost_20k_50k", "cost_50k_100k", "cost_250k_500k",
)

# Profile page activity-bar labels, in the order of the profile columns they fill.
ACTIVITY_LABELS = (
    ("2020", "projects_2020"), ("2019", "projects_2019"), ("2018", "projects_2018"), ("2017", "projects_2017"),
    ("2016", "projects_2016"), ("Home Additions", "home_additions"), ("New Constructions", "new_constructions"),
    ("Kitchen remodels", "kitchen_remodels"), ("Garage Constructions", "garage_constructions"),
    ("< $5k", "cost_under_5k"), ("$5k-$20k", "cost_5k_20k"), ("$20k-$50k", "cost_20k_50k"),
    ("$50k-$100k", "cost_50k_100k"), ("$100k-$250k", "cost_100k_250k"), ("$250k-$500k", "cost_250k_500k"),
    ("$500k-$1mil", "cost_500k_1m"),
)

# Profile page licence and insurance table keys, in the order of the profile columns they fill.
ATTRIBUTE_KEYS = (
    ("License #", "license_no"), ("Status", "status"), ("Insurer", "insurer"), ("Insured up to", "insured_up_to"),
    ("Bonded Agent", "bonded_agent"), ("Bonded Value", "bonded_value"),
    ("Workers Comp Value", "workers_comp_value"), ("Workers Comp", "workers_comp"),
)

# URL markers of the three kinds of stored page, and the URL templates of pages to fetch.
LISTING_URL_MARKER = "/general-contractors?page="
PROFILE_URL_MARKER = "/contractor/"
PERMIT_URL_MARKER = "PcisPermitDetail?"
PERMIT_PAGE_URL = "https://permits.example/PermitReport/PcisPermitDetail?id1={}&id2={}&id3={}"
LISTING_PAGE_URL = "https://directory.example/search/los-angeles-ca/general-contractors?page={}"
LISTING_PAGES = 10

# Batch sizes of the page work list and of the written extraction batches.
PERMIT_BATCH_SIZE = 5000
PROFILE_BATCH_SIZE = 20


@dataclass(frozen=True)
class ForestSettings:
    """Random forest and repeated-holdout settings of the ranker."""

    num_trees: int = 100
    max_depth: int = 7
    min_samples_split: int = 2
    repeats: int = 100
    test_fraction: float = 0.2
    k: int = 10
    seed: int = 42
    max_bins: int = 64
    parallel_fits: int = 16


@dataclass(frozen=True)
class ParameterGrid:
    """The grid searched by parameter selection, in grid order."""

    max_depth: tuple[int, ...] = (3, 5, 6, 7, 9, 11)
    min_samples_split: tuple[int, ...] = (6, 8, 10, 12)
    num_trees: tuple[int, ...] = (10, 100)
    settings: ForestSettings = field(default_factory=ForestSettings)
