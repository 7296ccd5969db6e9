"""Code lists and coded-concept rules used by the analyses.

Only the first coding of a concept, and the first category of an observation,
are read; the code system is ignored when matching codes. These defaults are
the values the marts and questions are defined with; every job takes them as
arguments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# CVX code of seasonal influenza vaccine; a vaccine also counts as influenza
# when its display text contains the term below, in any case.
INFLUENZA_CODES: tuple[str, ...] = ("140",)
INFLUENZA_TERM = "influenza"

# LOINC codes of the lipid labs: total cholesterol, LDL cholesterol, triglycerides.
LIPID_LAB_CODES: tuple[str, ...] = ("2093-3", "2089-1", "2571-8")

# Observation category code of vital signs, compared exactly (case-sensitive).
VITAL_SIGNS_CATEGORY = "vital-signs"

# Code system URI of CVX vaccine codes.
CVX_SYSTEM = "urn:oid:2.16.840.1.113883.12.292"


def is_influenza(display: Column, code: Column, codes: Sequence[str] = INFLUENZA_CODES,
                 term: str = INFLUENZA_TERM) -> Column:
    """Display contains the term in any case (missing display as ''), or the code is listed."""
    by_text = F.lower(F.coalesce(display, F.lit(""))).contains(term.lower())
    by_code = F.coalesce(code.isin(list(codes)), F.lit(False))
    return by_text | by_code


def vaccine_name(display: Column, code: Column) -> Column:
    """Warehouse vaccine label: the display, or the code when the display is NULL."""
    return F.coalesce(display, code)


def vaccine_label_direct(display: Column, code: Column) -> Column:
    """Direct vaccine label: non-empty display, else non-empty code, else 'Unknown'."""
    return F.coalesce(F.nullif(display, F.lit("")), F.nullif(code, F.lit("")), F.lit("Unknown"))
