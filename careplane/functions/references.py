"""Patient references (``Patient/<id>``) turned into join keys.

Two parsing rules exist and both are kept, because answers depend on them:

* warehouse rule: the second ``/``-separated field; ``''`` when there is no
  ``/`` (``urn:uuid:x`` and absolute URLs give ``''``, ``Patient/a/_history/2``
  gives ``a``, ``Group/g`` gives ``g``);
* direct rule: the text after the first ``/``; no ``/`` or an empty remainder
  means no patient (``Patient/a/_history/2`` gives ``a/_history/2``).

The resource type in a reference is never checked, so ``Group/g`` is patient ``g``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def warehouse_patient_id(reference: Column) -> Column:
    """Second '/'-separated field; '' without '/'. NULL only for a NULL reference."""
    return F.split_part(reference, F.lit("/"), F.lit(2))


def direct_patient_id(reference: Column) -> Column:
    """Text after the first '/'; NULL without '/' or when nothing follows it."""
    position = F.instr(reference, "/")
    tail = F.substr(reference, position + 1)
    return F.when((position > 0) & (F.length(reference) > position), tail)


def reference_form(reference: Column) -> Column:
    """Shape of a reference text: patient, history, urn, url, other_type or other."""
    return (
        F.when(reference.rlike(r"^Patient/[^/]+$"), F.lit("patient"))
        .when(reference.rlike(r"^Patient/[^/]+/_history/[^/]+$"), F.lit("history"))
        .when(reference.startswith("urn:"), F.lit("urn"))
        .when(reference.startswith("http://") | reference.startswith("https://"), F.lit("url"))
        .when(reference.rlike(r"^[A-Za-z]+/[^/]+$"), F.lit("other_type"))
        .otherwise(F.lit("other"))
    )
