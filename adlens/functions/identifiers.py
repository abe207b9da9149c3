"""Device identifiers of an event as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.schema import IDENTIFIER_PRIORITY

# The priority order starts with the raw identifiers; their hashed forms follow.
RAW_IDENTIFIERS = 5


def _present(name: str) -> Column:
    # Present means neither NULL nor the empty string; a space counts as a value.
    return F.col(name).isNotNull() & (F.col(name) != F.lit(""))


def prefixed_ids() -> list[Column]:
    """One column per identifier: its prefixed value when present, else NULL, in priority order."""
    return [F.when(_present(c), F.concat(F.lit(p), F.col(c))) for c, p in IDENTIFIER_PRIORITY]


def has_identity() -> Column:
    """True when the event carries at least one identifier."""
    cond = F.lit(False)
    for c, _ in IDENTIFIER_PRIORITY:
        cond = cond | _present(c)
    return cond


def primary_user_id() -> Column:
    """The first present identifier in priority order, prefixed; NULL when none."""
    return F.coalesce(*prefixed_ids())


def first_raw_id() -> Column:
    """The first present raw (unhashed) identifier, prefixed; NULL when none."""
    return F.coalesce(*prefixed_ids()[:RAW_IDENTIFIERS])


def all_user_ids() -> Column:
    """Every present identifier, prefixed, in priority order."""
    return F.array_compact(F.array(*prefixed_ids()))
