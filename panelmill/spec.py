"""The specification of a panel dataset, from raw headers to gold table names."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

Names = str | Sequence[str]


def as_list(names: Names) -> list[str]:
    """Normalise one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


@dataclass(frozen=True)
class PanelSpec:
    """The column and table names of one panel in every layer.

    ``sources`` maps normalised raw headers to the ``entity``, ``period`` and ``value`` columns of the
    silver table. With ``decimals`` set, amounts are summed as decimals of that scale, which makes totals
    exactly reproducible regardless of partitioning.
    """

    sources: Mapping[str, str]
    entity: Sequence[str] = ("entity",)
    period: str = "period"
    value: str = "value"
    decimals: int | None = None

    entity_total: str = "entity_total"
    period_total: str = "period_total"
    previous: str = "previous_total"
    growth: str = "growth_percent"

    entity_table: str = "entity_totals"
    period_table: str = "period_totals"
    top_table: str = "top_entities"
    growth_table: str = "entity_growth"

    def __post_init__(self) -> None:
        required = [*self.key, self.value]
        if sorted(self.sources.values()) != sorted(required):
            raise ValueError(
                f"sources must fill each of {required} once, but fill {list(self.sources.values())}"
            )

    def source_of(self, column: str) -> str:
        """Return the normalised raw header that maps to a silver column."""
        return next(source for source, name in self.sources.items() if name == column)

    def total_in(self, table: str) -> str:
        """Return the name of a gold table's total column."""
        return self.period_total if table == self.period_table else self.entity_total

    @property
    def key(self) -> list[str]:
        """The columns that form the silver table's unique key."""
        return [*self.entity, self.period]

    @property
    def gold_tables(self) -> list[str]:
        """The gold table names in publication order (alphabetical)."""
        return sorted(
            [self.entity_table, self.period_table, self.top_table, self.growth_table]
        )
