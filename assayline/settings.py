"""Default business rules for the series and panel jobs. Each job takes its settings as an argument."""

import tomllib
from dataclasses import dataclass
from datetime import date
from pathlib import Path
from typing import NamedTuple

from assayline.functions.regimes import Regimes

# Trust tiers of rate sources, most trusted first.
OFFICIAL_TIER = "primario_oficial"
TRUST_TIERS = (OFFICIAL_TIER, "secundario", "mercado")

# Fixed run timestamps that the built-in queries write to their rows, so that their output is deterministic.
PREVIOUS_RUN_TIME = "2026-08-01T00:00:00"
RUN_TIME = "2026-09-01T00:00:00"


@dataclass(frozen=True)
class SeriesSettings:
    """Bronze quality thresholds: a series must start by ``covered_since`` and vary less than ``max_spread``-fold."""

    covered_since: date = date(2025, 1, 1)
    max_spread: float = 100
    required_lineage: tuple[str, ...] = (
        "source_system",
        "ingestion_timestamp",
        "trust_tier",
    )


@dataclass(frozen=True)
class PanelSettings:
    """Countries, units and regimes of the production panel, and the Silver quality thresholds."""

    anchor: str = "VEN"
    monitored: tuple[str, ...] = ("VEN", "BRA", "COL", "IRN", "SAU")
    calendar: tuple[str, str] = ("2009-01", "2026-12")
    # Conversion factors to barrels per day. Unlisted units are assumed to be barrels per day already.
    unit_factors: tuple[tuple[str, float], ...] = (("TBPD", 1000),)
    # Oil market regimes: the initial regime, then each later one with its start month.
    regimes: Regimes = Regimes(
        first="PRE_SANCTIONS",
        breaks=(
            ("2019-01", "POST_SANCTIONS"),
            ("2026-01", "POST_TRANSITION"),
            ("2026-03", "POST_HORMUZ"),
        ),
    )
    # The first N regimes must always have rows. Later ones are required once the table reaches their start month.
    established_regimes: int = 2
    required_columns: tuple[str, ...] = (
        "period",
        "country_id",
        "structural_break_flag",
        "silver_timestamp",
        "source",
    )
    min_rows: int = 300
    min_bpd: float = 0
    max_bpd: float = 20_000_000
    min_mom_share: float = 0.80
    min_yoy_share: float = 0.60


SERIES = SeriesSettings()
PANEL = PanelSettings()


class Settings(NamedTuple):
    """Settings for both jobs."""

    series: SeriesSettings = SERIES
    panel: PanelSettings = PANEL


def read_settings(path: str | None) -> Settings:
    """Return the defaults, overridden by a TOML file's ``[series]`` and ``[panel]`` tables. Unknown names are rejected.

    ``unit_factors`` maps units to factors. ``regimes`` holds ``first`` and ``breaks``, which maps periods to labels.
    """
    if path is None:
        return Settings()
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    if unknown_tables := config.keys() - set(Settings._fields):
        raise ValueError(f"{path}: unknown tables {sorted(unknown_tables)}")
    series, panel = (
        {
            key: tuple(value) if isinstance(value, list) else value
            for key, value in config.get(name, {}).items()
        }
        for name in Settings._fields
    )
    if "unit_factors" in panel:
        panel["unit_factors"] = tuple(panel["unit_factors"].items())
    if regimes := panel.get("regimes"):
        panel["regimes"] = Regimes(
            regimes["first"], tuple(sorted(regimes["breaks"].items()))
        )
    return Settings(SeriesSettings(**series), PanelSettings(**panel))
