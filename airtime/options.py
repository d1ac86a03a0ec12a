"""Options of the batch job, with two named presets.

The defaults follow the documented intent. Each option restores one
alternative behaviour; the presets bundle them:

- ``SCRIPT``: the plausibility filter on version bounds (which drops open
  versions), 100% completion when the duration is unknown, slot ends and
  version ends inclusive, and NULL tenants accepted.
- ``MODELS``: 100% for unknown durations, the version end compared as an open
  bound, NULL tenants accepted, three rules (no schedule rule), completion from
  unrounded minutes, times read in Europe/Vilnius, and no collapsing of equal
  snapshots.

``file_format`` names how the raw tables are stored, ``parquet`` or ``csv``.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from airtime.functions import rules as R
from airtime.operators.enrichment import VALIDITY_END_CLOSED, VALIDITY_END_DAY, VALIDITY_END_OPEN
from airtime.operators.staging import DEFAULT_VALIDITY_HI, DEFAULT_VALIDITY_LO


@dataclass(frozen=True)
class Options:
    validity_bounds: tuple[str, str] | None = None
    unknown_completion: float | None = None
    slot_end_inclusive: bool = False
    validity_end: str = VALIDITY_END_DAY
    null_tenant_valid: bool = False
    tenants: tuple[str, ...] = R.VALID_TENANTS
    rule_codes: tuple[str, ...] = field(default=R.ALL_CODES)
    completion_basis: str = "rounded"
    source_zone: str | None = None
    file_format: str = "parquet"
    collapse_unchanged: bool = True

    def rules(self) -> list[R.Rule]:
        return R.default_rules(self.tenants, self.null_tenant_valid, self.rule_codes)

    def with_(self, **changes) -> "Options":
        return replace(self, **changes)


DEFAULT = Options()
SCRIPT = Options(validity_bounds=(DEFAULT_VALIDITY_LO, DEFAULT_VALIDITY_HI), unknown_completion=100.0,
                 slot_end_inclusive=True, validity_end=VALIDITY_END_CLOSED, null_tenant_valid=True)
MODELS = Options(unknown_completion=100.0, validity_end=VALIDITY_END_OPEN, null_tenant_valid=True,
                 rule_codes=(R.MISSING_END_TIME, R.NEGATIVE_DURATION, R.INVALID_TENANT),
                 completion_basis="exact", source_zone="Europe/Vilnius", collapse_unchanged=False)
PRESETS = {"default": DEFAULT, "script": SCRIPT, "models": MODELS}
