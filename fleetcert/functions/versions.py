"""Dotted version text as columns: parts, major, sortable key, parseable flag.

A version such as ``6.3.2`` is split on dots. The first four parts are trimmed
of white space; a missing or empty part counts as 0 and parts after the fourth
are ignored. The text is *parseable* when each of those four parts is empty or
at most nine ASCII digits. For parseable text

    key = p1 * 10^9 + p2 * 10^6 + p3 * 10^3 + p4

so keys sort like versions as long as no part reaches 1000 (a larger part
carries into the one before, as the reporting rules have always done).

Everything here is a Catalyst expression: it runs inside whole-stage codegen,
and applied to a literal (a policy minimum) it is folded to a constant.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters trimmed from both ends of every version part.
WHITE_SPACE = " \t\n\r\f\u000b"
# Parseable text: up to four dot parts that are each, around optional white
# space, empty or at most nine digits. The groups nest so that free text is
# allowed only after a fourth part ("6.3.2.0.1"), never earlier ("3.5.3-rc1").
PART = r"\s*[0-9]{0,9}\s*"
PARSEABLE_PATTERN = rf"\A{PART}(?:\.{PART}(?:\.{PART}(?:\.{PART}(?:\.[\s\S]*)?)?)?)?\z"
# A strictly numeric version: digit groups joined by single dots, nothing else.
NUMERIC_VERSION_PATTERN = r"\A[0-9]+(\.[0-9]+)*\z"
# Weight of parts one to four in the sortable key.
PART_WEIGHTS = (1_000_000_000, 1_000_000, 1_000, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def version_part(version: Column | str, n: int) -> Column:
    """The n-th dot-separated part (from 1), trimmed; ``''`` past the end."""
    return F.btrim(F.split_part(_col(version), F.lit("."), F.lit(n)), F.lit(WHITE_SPACE))


def is_parseable(version: Column | str) -> Column:
    """True when the first four parts are each empty or at most nine digits.

    One anchored regular expression over the whole text; NULL text gives NULL,
    and callers decide what a missing version means.
    """
    return _col(version).rlike(PARSEABLE_PATTERN)


def _number(part: Column) -> Column:
    # Empty parts are the common case (the fourth part of "6.3.2"); casting
    # them would take the slow failure path of try_cast, so they map to 0 first.
    trimmed = F.btrim(F.coalesce(part, F.lit("")), F.lit(WHITE_SPACE))
    return F.coalesce(F.when(trimmed != "", trimmed.try_cast("long")), F.lit(0).cast("long"))


def version_major(version: Column | str) -> Column:
    """The first part as a number for parseable text, else NULL."""
    v = _col(version)
    return F.when(is_parseable(v), _number(F.split_part(v, F.lit("."), F.lit(1))))


def version_key(version: Column | str) -> Column:
    """The sortable key for parseable text, else NULL.

    The text is split once (at most five pieces, the fifth holding whatever
    follows the fourth part); the four parts are read from that one array,
    which the code generator evaluates once per row.
    """
    v = _col(version)
    pieces = F.split(v, r"\.", len(PART_WEIGHTS) + 1)
    weighted = [
        _number(F.try_element_at(pieces, F.lit(n))) * F.lit(w) for n, w in enumerate(PART_WEIGHTS, start=1)
    ]
    return F.when(is_parseable(v), weighted[0] + weighted[1] + weighted[2] + weighted[3])


def is_numeric_version(version: Column | str) -> Column:
    """Whole text is digit groups joined by single dots (no spaces, no newline)."""
    return _col(version).rlike(NUMERIC_VERSION_PATTERN)


def with_version_columns(df: DataFrame, column: str, prefix: str | None = None) -> DataFrame:
    """Add ``{prefix}major``, ``{prefix}key`` and ``{prefix}parseable`` for ``column``."""
    p = f"{column}_" if prefix is None else prefix
    return df.withColumns(
        {
            f"{p}major": version_major(column),
            f"{p}key": version_key(column),
            f"{p}parseable": F.coalesce(is_parseable(column), F.lit(False)),
        }
    )


def literal_key(text: str) -> int:
    """The key of a version literal (a policy minimum), by the same rules as ``version_key``.

    Policy minimums are configuration, parsed once on the driver; data rows are
    always parsed by the column expressions above.
    """
    parts = [p.strip(WHITE_SPACE) for p in text.split(".")[:4]]
    parts += [""] * (4 - len(parts))
    if not all(p == "" or (p.isascii() and p.isdigit() and len(p) <= 9) for p in parts):
        raise ValueError(f"not a parseable version: {text!r}")
    return sum((int(p) if p else 0) * w for p, w in zip(parts, PART_WEIGHTS))


@dataclass(frozen=True)
class VersionPolicy:
    """Minimum app version and minimum firmware version per major line.

    Firmware passes when it is parseable, its major has a listed minimum and its
    key reaches that minimum's key; unlisted majors always fail.
    """

    app_minimum: str = "6.3.2"
    firmware_minimums: Mapping[int, str] = field(
        default_factory=lambda: MappingProxyType({2: "2.5.3", 3: "3.5.3"})
    )

    @classmethod
    def parse(cls, text: str) -> VersionPolicy:
        """A policy from text: the app minimum, then one firmware minimum per major line, as ``6.3.2,2.5.3,3.5.3``."""
        app, *firmware = (part.strip() for part in text.split(","))
        return cls(app, MappingProxyType({literal_key(minimum) // PART_WEIGHTS[0]: minimum for minimum in firmware}))

    def app_meeting(self, app_version: Column | str) -> Column:
        """Never NULL: unparseable or missing text does not meet the minimum."""
        return self.app_key_meeting(version_key(app_version))

    def app_key_meeting(self, key: Column) -> Column:
        """``app_meeting`` for an already computed key."""
        return F.coalesce(key >= F.lit(literal_key(self.app_minimum)), F.lit(False))

    def firmware_meeting(self, firmware_version: Column | str) -> Column:
        """Never NULL: missing text, unparseable text and unlisted majors fail."""
        v = _col(firmware_version)
        return self.firmware_key_meeting(version_major(v), version_key(v))

    def firmware_key_meeting(self, major: Column, key: Column) -> Column:
        """``firmware_meeting`` for an already computed major and key.

        The minimum key of the row's major line comes from a constant map, so
        the check is one lookup whatever the number of lines.
        """
        pairs = []
        for line, minimum in sorted(self.firmware_minimums.items()):
            pairs += [F.lit(int(line)).cast("bigint"), F.lit(literal_key(minimum)).cast("bigint")]
        minimum_key = F.try_element_at(F.create_map(*pairs), major) if pairs else F.lit(None).cast("bigint")
        return F.coalesce(key >= minimum_key, F.lit(False))


# The minimums used by the non-compliance reports.
STRICT_POLICY = VersionPolicy("6.3.2", MappingProxyType({2: "2.5.3", 3: "3.5.3"}))
# The minimums used by the "ready but uncertified" report: four-part firmware.
FOUR_PART_POLICY = VersionPolicy("6.3.2", MappingProxyType({2: "2.5.0.3", 3: "3.5.0.3"}))
