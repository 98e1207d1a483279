"""Infer the weight, quantity and key columns of a raw table from its column names."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

# Keywords that identify a column's role, and key column names in order of precedence.
WEIGHT_KEYWORDS = ("part", "participacao", "peso")
PRICE_KEYWORDS = ("prc", "vol", "valor", "preco")
QUANTITY_KEYWORDS = ("qty", "qtd", "quantidade", "theorical")
VOLUME_KEYWORDS = ("vol", "qtd", "quantidade")
KEY_NAMES = ("cod", "asset", "acao", "type", "tipo", "segment", "segmento")
MAX_KEYS = 3

# Metadata columns added at landing. They are excluded from role inference, although one of them contains "part".
LANDING_METADATA_COLUMNS = ("data_processamento", "data_particao")


@dataclass(frozen=True)
class ColumnRoles:
    """Input columns of the refine step. If there is no weight or quantity column, every row uses the default value."""

    weight: str | None
    quantity: str | None
    keys: tuple[str, ...]

    @property
    def partition(self) -> str | None:
        """The key used to partition the refined table by asset."""
        return self.keys[0] if self.keys else None


def _filter_by_keywords(names: Iterable[str], keywords: Sequence[str]) -> list[str]:
    return [
        name for name in names if any(keyword in name.lower() for keyword in keywords)
    ]


def _pick_by_priority(*tiers: Sequence[str]) -> str | None:
    return next((tier[0] for tier in tiers if tier), None)


def discover_roles(
    columns: Sequence[str],
    *,
    weight: str | None = None,
    quantity: str | None = None,
    ignore: Sequence[str] = LANDING_METADATA_COLUMNS,
) -> ColumnRoles:
    """Infer roles from column names; ``weight`` and ``quantity`` override the inferred columns.

    Candidates are tried in priority order: role keywords, then price or volume keywords, then a fixed position.
    The leftmost column of the first non-empty tier is used. A column chosen for both roles is the weight only.
    """
    missing_cols = [
        name for name in (weight, quantity) if name is not None and name not in columns
    ]
    if missing_cols:
        raise ValueError(
            f"no column named {', '.join(missing_cols)} among {', '.join(columns)}"
        )

    names = [name for name in columns if name not in ignore]
    weight = weight or _pick_by_priority(
        _filter_by_keywords(names, WEIGHT_KEYWORDS),
        _filter_by_keywords(names, PRICE_KEYWORDS),
        names[:1],
    )
    volume_cols = [
        name for name in _filter_by_keywords(names, VOLUME_KEYWORDS) if name != weight
    ]
    quantity = quantity or _pick_by_priority(
        _filter_by_keywords(names, QUANTITY_KEYWORDS), volume_cols, names[1:2]
    )
    keys = [name for name in KEY_NAMES if name in names][:MAX_KEYS] or names[:2]
    return ColumnRoles(weight, None if quantity == weight else quantity, tuple(keys))
