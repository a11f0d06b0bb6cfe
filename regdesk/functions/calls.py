"""Flags that tell internal phone calls from calls with outside parties.

The patterns are searches unless anchored. ``(?U)`` makes ``\\s`` match any
Unicode space and ``(?d)`` makes ``.`` stop only at ``\\n``; digits are written
``[0-9]`` so that only ASCII digits count. NULL inputs give ``false``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A caller that is an extension: ``Name (1234)`` or a bare ``1234``.
EXTENSION_CALLER = r"(?Ud)^(?:.+\s\([0-9]{4}\)|[0-9]{4})\z"
# Routing text of an internal call; any one of the four shapes suffices.
INTERNAL_ROUTES = (
    r".\([0-9]{4}\)\s→\sVia trunk: .+\s→\sEnded by .+\([0-9]{4}\)",
    r"^Dialed: .+?\([0-9]{4}\)(?:\s?\?| →)",
    r"^[0-9]{4}$",
    r"Inbound: .+?\([0-9]{4}\)(?:\s?\?| →)",
)
INTERNAL_ROUTE = "(?Ud)" + "|".join(f"(?:{p})" for p in INTERNAL_ROUTES)
BARE_EXTENSION = r"^[0-9]{4}\z"
ENDED_BY = "Ended by "
# Callers whose names start with this prefix are the registrar's own AGM lines.
AGM_PREFIX = "AGM"
# The last bracketed extension in the routing text: where the call ended up.
LAST_ROUTED_EXTENSION = r"(?s).*\(([0-9]{4})\)"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extension_caller(caller: Column | str) -> Column:
    """The caller is a desk extension: a bare four-digit number or a name followed by one in brackets."""
    return F.coalesce(_as_col(caller).rlike(EXTENSION_CALLER), F.lit(False))


def handling_extension(callee: Column | str, details: Column | str) -> Column:
    """The desk extension that took an incoming call: the last bracketed
    extension in the routing text (``... Ended by Registry (1064)``), else the
    callee or the whole routing text when it is a bare four-digit extension,
    else NULL."""
    routed = F.nullif(F.regexp_extract(_as_col(details), LAST_ROUTED_EXTENSION, 1), F.lit(""))
    bare_callee = F.when(_as_col(callee).rlike(BARE_EXTENSION), _as_col(callee))
    bare_details = F.when(_as_col(details).rlike(BARE_EXTENSION), _as_col(details))
    return F.coalesce(routed, bare_callee, bare_details)


def internal_route(details: Column | str) -> Column:
    """The routing text shows one of the four internal routes (trunk hop ended by an extension, dialled or inbound to an extension, a bare extension)."""
    return F.coalesce(_as_col(details).rlike(INTERNAL_ROUTE), F.lit(False))


def self_ended(caller: Column | str, details: Column | str) -> Column:
    """A bare-extension caller whose own extension ended the call: the details
    hold ``Ended by `` and, later, ``(<caller>)``. The caller is compared as plain
    text, never used as a pattern."""
    caller, details = _as_col(caller), _as_col(details)
    after = F.instr(details, ENDED_BY)
    tail = F.substr(details, after + len(ENDED_BY), F.lit(1 << 30))
    target = F.concat(F.lit("("), caller, F.lit(")"))
    hit = caller.rlike(BARE_EXTENSION) & (after > 0) & F.contains(tail, target)
    return F.coalesce(hit, F.lit(False))


def internal_call(caller: Column | str, details: Column | str) -> Column:
    """A call between two desks: an extension caller with an internal route, or that ended the call itself."""
    return extension_caller(caller) & (internal_route(details) | self_ended(caller, details))


def agm_caller(caller: Column | str) -> Column:
    """The caller is one of the registrar's own AGM lines (name starts with ``AGM``, case-sensitive)."""
    return F.coalesce(_as_col(caller).startswith(AGM_PREFIX), F.lit(False))
