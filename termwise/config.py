"""Run parameters and rule lists of the term roster.

Every literal the report rules test lives here, so that an institution can
correct a code spelling or move a threshold without touching the plans. The
defaults reproduce the report exactly as it was specified, including its
spelling slips (``Ppring``, ``Partner online``, ``Non-partnership`` in one rule
and ``Non-Partnership`` in another): each slip changes who receives which
label, so changing one is a business decision, not a bug fix.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace
from decimal import Decimal

# Term-code suffixes (last two digits of a YYYYSS code) and their season names.
SEASON_BY_SUFFIX = (("10", "Winter"), ("30", "Spring"), ("60", "Summer"), ("90", "Fall"))

# Suffixes of the regular terms (Winter, Spring, Fall): the no-summer calendar.
REGULAR_SUFFIXES = (10, 30, 90)

# Program codes of the education programs, shared by two advisor rules.
EDU_PROGRAMS = (
    "BA ECP", "BA ECE", "BA SS/ECE", "BA LAS/ECE", "BA ELED", "BA SS/ELED", "BA LAS/ELED",
    "BA SPE", "BA SS/SPE", "BA LAS/SPE", "BA_ECED", "00 PBECE", "ND_ECED_CERT",
)


@dataclass(frozen=True)
class AdvisorRule:
    """One routing rule: every non-empty test must hold; NULL values fail a test.

    ``levels``/``not_levels`` test the raw level, ``partnerships``/``not_partnerships``
    the raw partnership, ``campuses``/``not_campuses`` the campus and ``programs`` the
    program code. ``any_of`` holds alternative rules whose disjunction is added as a
    further test; it lets one advisor be reached by two routes.
    """

    advisor: str
    levels: tuple[str, ...] = ()
    not_levels: tuple[str, ...] = ()
    partnerships: tuple[str, ...] = ()
    not_partnerships: tuple[str, ...] = ()
    campuses: tuple[str, ...] = ()
    not_campuses: tuple[str, ...] = ()
    programs: tuple[str, ...] = ()
    any_of: tuple["AdvisorRule", ...] = ()


# The report's ordered advisor routing. Advisors' names are placeholders that a
# deployment replaces with its own staff list.
DEFAULT_ADVISOR_RULES = (
    AdvisorRule("Graduate/Alumni Advisor", levels=("GR",),
                not_partnerships=("Partner Online", "Univ Online"), not_campuses=("TA",)),
    AdvisorRule("ADVISOR_A", any_of=(
        AdvisorRule("", programs=("BS MGT", "BS HCL", "BA ABS", "BS MIS")),
        AdvisorRule("", campuses=("NT",), programs=EDU_PROGRAMS),
    )),
    AdvisorRule("ADVISOR_B", partnerships=("Partner online", "Univ Online")),
    AdvisorRule("ADVISOR_C", campuses=("WH",), not_levels=("GR",)),
    AdvisorRule("ADVISOR_D", not_campuses=("WH", "TA"), programs=EDU_PROGRAMS + ("BA GSE",)),
    AdvisorRule("ADVISOR_E", not_campuses=("WH", "TA"),
                programs=("BA BA", "BS CIS", "BA COMM", "BA AC", "BA_BUAD", "BA_BUAD_ONL", "BA_BUAD_PD")),
    AdvisorRule("ADVISOR_F", not_campuses=("WH", "TA"),
                programs=("BA CJ", "BA PSYCH", "BA HMS", "BA SOCSCI")),
    AdvisorRule("ADVISOR_G", programs=("AAS_CULA", "BA_HOSM", "BA_CULA", "AAS_CULAACL", "AAS_BAPA",
                                       "CRTU PC", "CRTU BAPA", "BA_CULA_PD", "BA_HOSM_PD")),
)


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of the roster and of every job derived from it.

    ``as_of`` fixes "today" for the current-term test; ``None`` means the wall
    clock date of the run. ``term_floor`` is independent of ``acyr`` on purpose:
    the report keeps every student whose latest term is at or after it.
    """

    acyr: int = 2021
    term_floor: int = 202060
    as_of: _dt.date | None = _dt.date(2021, 4, 15)
    credits_required: Decimal = Decimal("180")
    credits_per_term: Decimal = Decimal("15")
    # Degree-award year: terms of acyr starting with these prefixes ...
    award_year_prefixes: tuple[str, ...] = ("Fall", "Winter", "Ppring")
    # ... plus the terms of acyr - 1 starting with this one.
    prior_year_prefix: str = "Summer"
    flag_course: str = "CAR 218"
    flag_status: str = "RE"
    undergrad_level: str = "UG"
    masters_level: str = "GE"
    graduate_level: str = "GR"
    degree_seeking: str = "DS"
    first_term_nds: str = "DW"
    bachelor_degrees: tuple[str, ...] = ("BA", "BS")
    new_category: str = "New"
    returning_category: str = "Returning"
    cohort_partnership: str = "Pathways"
    # Partnerships projected on the full calendar and shown a transfer milestone.
    transfer_partnerships: tuple[str, ...] = (
        "Non-Partnership", "College Partnerships", "Day Time", "Partner Online", "Univ Online",
    )
    # Raw partnership type -> report group; other values pass through unchanged.
    partnership_groups: tuple[tuple[str, str], ...] = (
        ("Non-partnership", "Transfer"),
        ("College Partnerships", "Transfer"),
        ("Day Time", "Transfer"),
        ("Partner Online", "Univ Online"),
        ("Univ Online", "Univ Online"),
    )
    # Credit bands: label, inclusive lower bound, inclusive upper bound (None = open).
    credit_bands: tuple[tuple[str, Decimal, Decimal | None], ...] = (
        ("< 45", Decimal("0"), Decimal("44.9")),
        ("45 - 89.9", Decimal("45"), Decimal("89.9")),
        ("90 - 134.9", Decimal("90"), Decimal("134.9")),
        (">= 135", Decimal("135"), None),
    )
    # Cohort year code -> class standing for cohort students.
    cohort_standings: tuple[tuple[str, str], ...] = (
        ("Y1", "Freshman"), ("Y2", "Sophomore"), ("Y3", "Junior"), ("Y4", "Senior"),
        ("Y5", "Continuing Senior"), ("Y6", "Continuing Senior"), ("Y7+", "Continuing Senior"),
    )
    milestone_first: str = "First term at university"
    milestone_graduating: str = "Graduating term at university"
    milestone_mid: str = "Mid-Program at university"
    advisor_rules: tuple[AdvisorRule, ...] = DEFAULT_ADVISOR_RULES
    unassigned_advisor: str = "Unassigned"
    regular_suffixes: tuple[int, ...] = field(default=REGULAR_SUFFIXES)

    def with_(self, **changes) -> "ReportConfig":
        """Copy with some fields changed."""
        return replace(self, **changes)


DEFAULT_CONFIG = ReportConfig()
